"""DuckDB reference SQL that computes the expected output of an initial daily run from the source tables."""

from sobremesa.analyses.sql import CONSUMPTION_TRENDS, MONTHLY_GROWTH, PEAK_HOURS
from sobremesa.warehouse.sql import DASHBOARD_TABLES_PUBLISH, WAREHOUSE_LOAD

DAILY_REFRESH = f"""
SELECT 1 AS step, 'warehouse_load' AS task, 'done' AS status, sum(row_count)::BIGINT AS rows_written
FROM ({WAREHOUSE_LOAD})
UNION ALL SELECT 2, 'consumption_trends', 'done', count(*) FROM ({CONSUMPTION_TRENDS})
UNION ALL SELECT 3, 'peak_hours', 'done', count(*) FROM ({PEAK_HOURS})
UNION ALL SELECT 4, 'monthly_growth', 'done', count(*) FROM ({MONTHLY_GROWTH})
UNION ALL
SELECT 5, 'dashboard_tables_publish', 'done', sum(row_count)::BIGINT
FROM ({DASHBOARD_TABLES_PUBLISH}) WHERE position = 1
UNION ALL SELECT 6, 'catalog_change_gate', 'done', 0
UNION ALL SELECT 7, 'search_reindex', if(count(*) > 0, 'done', 'skipped'), count(*) FROM menus
"""
