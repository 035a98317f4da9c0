"""DuckDB queries over the source tables that reproduce the results of the search jobs."""

from sobremesa.operators.sql import tokens

_DESCRIPTION = "coalesce(nullif(descripcion, ''), 'Producto sin descripción')"

SEARCH_REINDEX = f"""
SELECT id::VARCHAR AS id, nombre, categoria, {_DESCRIPTION} AS descripcion, precio, disponible,
    coalesce(tiempo_preparacion, 0) AS tiempo_preparacion, restaurante_id::VARCHAR AS restaurante_id
FROM menus
"""

SEARCH_TERM_INDEX = f"""
WITH words AS (
    SELECT 'nombre' AS field, unnest({tokens("nombre")}) AS term, id AS menu_id FROM menus
    UNION ALL SELECT 'descripcion', unnest({tokens(_DESCRIPTION)}), id FROM menus
    UNION ALL SELECT 'categoria', categoria, id FROM menus WHERE categoria <> ''
)
SELECT field, term, menu_id, count(*)::INT AS tf, sum(count(*)) OVER (PARTITION BY field, menu_id)::INT AS field_length,
    count(*) OVER (PARTITION BY field, term) AS df
FROM words
GROUP BY field, term, menu_id
"""

MENU_SEARCH = f"""
WITH postings AS ({SEARCH_TERM_INDEX}),
fields AS (
    SELECT field, count(DISTINCT menu_id) AS n, sum(tf) / count(DISTINCT menu_id) AS mean_length
    FROM postings GROUP BY field
),
texts AS (SELECT DISTINCT q FROM search_requests),
words AS (
    SELECT q, 'nombre' AS field, unnest({tokens("q")}) AS term FROM texts
    UNION ALL SELECT q, 'descripcion', unnest({tokens("q")}) FROM texts
    UNION ALL SELECT q, 'categoria', q FROM texts
),
per_field AS (
    SELECT q, menu_id, field,
        sum(ln(1 + (n - df + 0.5) / (df + 0.5)) * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * field_length / mean_length)))
            AS score
    FROM words JOIN postings USING (field, term) JOIN fields USING (field) GROUP BY ALL
)
SELECT q, row_number() OVER (PARTITION BY q ORDER BY round(max(score), 6) DESC, menu_id)::INT AS rank, menu_id,
    max(score) AS score
FROM per_field
GROUP BY q, menu_id
QUALIFY rank <= 10
"""

MENU_CATEGORY_SEARCH = """
SELECT categoria, row_number() OVER (PARTITION BY categoria ORDER BY id)::INT AS rank, id AS menu_id, nombre, precio,
    count(*) OVER (PARTITION BY categoria) AS total_matches
FROM menus
WHERE categoria IN (SELECT categoria FROM search_requests)
QUALIFY rank <= 10
"""

RESTAURANT_FINDER = """
SELECT categoria, restaurante_id, r.nombre, rating, count(*) AS dishes, min(precio) AS min_price
FROM menus JOIN restaurants r ON r.id = restaurante_id
WHERE disponible AND categoria IS NOT NULL AND rating >= 4.5 AND '19:30:00' BETWEEN hora_apertura AND hora_cierre
GROUP BY ALL
"""
