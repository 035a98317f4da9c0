"""Tokenize dish fields and build the inverted index."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sobremesa.functions import as_column
from sobremesa.functions.text import tokens
from sobremesa.sources.scratch import materialize


def field_tokens(
    nombre: Column | str, descripcion: Column | str, categoria: Column | str
) -> Column:
    """Return an array of ``(field, tokens)`` structs with sorted tokens. The category is kept as a single token."""
    category_tokens = F.when(as_column(categoria) != "", F.array(categoria))
    fields = {
        "nombre": tokens(nombre),
        "descripcion": tokens(descripcion),
        "categoria": category_tokens,
    }
    structs = (
        F.struct(F.lit(name).alias("field"), F.sort_array(terms).alias("tokens"))
        for name, terms in fields.items()
    )
    return F.array(*structs)


def term_counts(fields: DataFrame, key: str) -> DataFrame:
    """Compute term frequencies as ``(field, key, term, tf, field_length)`` from rows with sorted ``tokens``.

    Equal tokens are adjacent, so run-length encoding counts them within each row without a shuffle.
    """
    run_bounds = "filter(sequence(0, size(tokens)), i -> get(tokens, i) IS DISTINCT FROM get(tokens, i - 1))"
    runs = "transform(slice(bounds, 2, size(bounds)), (stop, i) -> struct(tokens[stop - 1], stop - bounds[i]))"
    return (
        fields.where("size(tokens) > 0")
        .selectExpr("*", f"{run_bounds} AS bounds", "size(tokens) AS field_length")
        .selectExpr("field", key, f"inline({runs}) AS (term, tf)", "field_length")
    )


def build_term_index(documents: DataFrame) -> DataFrame:
    """Build ``(field, term, menu_id, tf, field_length, df)`` postings from the ``terms`` of search documents.

    Each row also has its field's ``dishes`` and ``tokens`` totals. ``documents`` should be a stored table because it
    is scanned twice: once to compute statistics and once to generate the postings, which are too large to materialize.
    """
    fields = documents.selectExpr("bigint(id) AS menu_id", "inline(terms)")
    # Count each dish only at its first term, so it contributes to a field's totals once.
    total_exprs = {
        "dishes": F.expr("count_if(place = 0)"),
        "tokens": F.expr("sum(if(place = 0, field_length, 0))"),
    }
    vocabulary = materialize(
        fields.selectExpr(
            "field", "size(tokens) AS field_length", "array_distinct(tokens) AS terms"
        )
        .selectExpr("field", "field_length", "posexplode(terms) AS (place, term)")
        .groupBy("field", "term")
        .agg(
            F.count("*").alias("df"),
            *(expr.alias(name) for name, expr in total_exprs.items()),
        )
    )
    field_totals = vocabulary.groupBy("field").agg(
        *(F.sum(name).alias(name) for name in total_exprs)
    )
    postings = term_counts(fields, "menu_id").join(
        vocabulary.drop(*total_exprs), ["field", "term"]
    )
    return postings.join(
        F.broadcast(field_totals), "field", "left"
    )  # safe to broadcast: one row per field
