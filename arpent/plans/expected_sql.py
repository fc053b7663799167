"""What the run queries return, stated in plain DuckDB SQL. The tests compare the two."""

from arpent.bronze.expected_sql import LINES_WITH_DEPARTMENT
from arpent.gold.expected_sql import monthly_stats_sql
from arpent.serving.expected_sql import SERVING_SELECT_LIST, SERVING_INIT
from arpent.silver.expected_sql import TYPED_LINES

# SQL cannot read gzip files, so this takes their records as ``deed_lines``.
SERVING_METRICS_FROM_LINES = (
    f"SELECT {SERVING_SELECT_LIST} FROM {monthly_stats_sql(TYPED_LINES)}"
)

APPLY_RESUME_AFTER_STOP = f"""
SELECT ingest_id, dep, annee, silver_rows, count(mois) AS gold_rows, count(mois) AS serving_rows,
       coalesce(sum(nb_ventes), 0)::BIGINT AS nb_ventes
FROM (SELECT ingest_id, dep, annee, count(*) AS silver_rows FROM {TYPED_LINES} GROUP BY ALL)
LEFT JOIN {monthly_stats_sql(TYPED_LINES)} USING (ingest_id, dep, annee)
GROUP BY ALL
"""

RESET_WAREHOUSE = f"""
SELECT object_name, row_count AS rows_before, false AS exists_after FROM ({SERVING_INIT})
UNION ALL SELECT 'silver_table', count(*), false FROM silver_lines
UNION ALL SELECT 'gold_folder', count(*), false FROM gold_months
"""

PLAN_RUN_SCOPES = r"""
WITH forms AS (
    SELECT *, coalesce(year_list LIKE '%-%' AND year_list NOT LIKE '%,%', false) AS is_range,
           try_cast(regexp_extract(year_list, '^\s*(\+?\d+)\s*-', 1) AS INTEGER) AS first_year,
           try_cast(regexp_extract(year_list, '^[^-]*-\s*([+-]?\d+)\s*$', 1) AS INTEGER)
               AS last_year
    FROM run_requests
),
judged AS (
    SELECT * REPLACE (coalesce(ingest_id, strftime(requested_at, '%Y-%m-%dT%H%M%SZ')) AS ingest_id),
           CASE WHEN single_year IS NOT NULL THEN CASE WHEN year_list IS NOT NULL THEN 'both' END
                WHEN regexp_full_match(coalesce(year_list, ''), '[\s,]*') THEN 'missing'
                WHEN is_range AND (first_year IS NULL OR last_year IS NULL) THEN 'unreadable'
                WHEN is_range THEN CASE WHEN last_year < first_year THEN 'descending' END
                WHEN NOT regexp_full_match(year_list || ',', '(\s*([+-]?\d+)?\s*,)*')
                     THEN 'unreadable' END AS error
    FROM forms
),
by_department AS (
    SELECT *, unnest(CASE WHEN dep_list = 'all' THEN [printf('%02d', n) FOR n IN range(1, 96)]
                          ELSE regexp_extract_all(coalesce(dep_list, '40'), '\S+') END) AS dep
    FROM judged WHERE error IS NULL
)
SELECT DISTINCT request_id, ingest_id, dep,
       unnest(CASE WHEN single_year IS NOT NULL THEN [single_year]
                   WHEN is_range THEN generate_series(first_year, last_year)::INTEGER[]
                   ELSE regexp_extract_all(year_list, '[+-]?\d+')::INTEGER[] END) AS annee,
       error
FROM by_department
UNION ALL
SELECT request_id, ingest_id, NULL, NULL, error FROM judged WHERE error IS NOT NULL
"""

PURGE_ALL_LAYERS = f"""
SELECT layer, dep, annee, count(*) AS rows_before,
       count(*) FILTER (dep <> '40' AND annee <> 2020) AS rows_after
FROM (
    SELECT 'bronze' AS layer, dep, file_year AS annee
    FROM {LINES_WITH_DEPARTMENT} SEMI JOIN departments USING (dep)
    UNION ALL SELECT 'silver', dep, annee FROM silver_lines
    UNION ALL SELECT 'gold', dep, annee FROM gold_months
    UNION ALL SELECT 'serving', dep, annee FROM price_months
)
GROUP BY ALL
"""
