"""What the audit queries return, stated in plain DuckDB SQL. The tests compare the two."""

from arpent.gold.expected_sql import (
    CURRENT_SALES,
    PLAUSIBLE_PRICE_FILTER,
    distinct_sales_sql,
    latest_ingest_sql,
    exact_quantile_sql,
)
from arpent.insights.expected_sql import MEDIAN_SQL
from arpent.serving.expected_sql import (
    CURRENT_MONTHS,
    LISTED_GOLD,
    LISTED_SCOPES,
    repeat_per_sale_sql,
)
from arpent.silver.expected_sql import TYPED_LINES

_SALE_KEY_SQL = (
    "date_mutation, valeur_fonciere, surface_reelle_bati, code_commune, type_local"
)
_COMMUNE_YEAR_KEY_SQL = "dep, code_commune, annee, type_local"


def _last_two_ingests_sql(table: str) -> str:
    return f"""(
        SELECT dep, annee, ingests[-2] AS old_ingest_id, ingests[-1] AS new_ingest_id
        FROM (
            SELECT dep, annee, list_sort(list(DISTINCT ingest_id)) AS ingests
            FROM {table} GROUP BY ALL
        )
        WHERE len(ingests) >= 2
    )"""


CLEANING_FUNNEL = f"""
SELECT dep, annee, ingest_id, sum(copies)::BIGINT AS line_count,
       (sum(copies) - count(*))::BIGINT AS duplicates,
       count(*) FILTER (price IS NULL) AS no_price,
       count(price) FILTER (area IS NULL) AS no_area,
       count(price) FILTER (area <= 0) AS area_not_positive,
       count(*) FILTER (area > 0 AND price / area <= 200) AS too_cheap,
       count(*) FILTER (area > 0 AND price / area >= 20000) AS too_dear,
       count(*) FILTER ({PLAUSIBLE_PRICE_FILTER}) AS kept
FROM (
    SELECT *, valeur_fonciere AS price, surface_reelle_bati AS area
    FROM {distinct_sales_sql("silver_lines")}
)
GROUP BY ALL
"""

DEDUP_COLLISIONS = f"""
WITH lines AS (
    SELECT ingest_id, dep, annee, id_mutation AS deed, struct_pack({_SALE_KEY_SQL}) AS sale
    FROM {TYPED_LINES} WHERE id_mutation IS NOT NULL AND {PLAUSIBLE_PRICE_FILTER}
)
SELECT ingest_id, dep, annee,
       count(DISTINCT sale) AS sale_count, count(DISTINCT deed) AS deed_count,
       count(DISTINCT sale) FILTER (deeds > 1) AS merged_sales,
       count(DISTINCT deed) FILTER (sales > 1) AS split_deeds
FROM (
    SELECT *, count(DISTINCT deed) OVER (PARTITION BY ingest_id, dep, annee, sale) AS deeds,
           count(DISTINCT sale) OVER (PARTITION BY ingest_id, dep, annee, deed) AS sales
    FROM lines
)
GROUP BY ALL
"""

COMMUNE_CODE_AUDIT = """
WITH usage AS (
    SELECT code_commune, count(*) AS line_count, count(*) - count(nom_commune) AS unnamed_lines,
           count(DISTINCT nom_commune) AS spellings
    FROM silver_lines WHERE code_commune IS NOT NULL GROUP BY ALL
),
usual AS (
    SELECT code_commune, nom_commune AS usual_name
    FROM silver_lines WHERE nom_commune IS NOT NULL
    GROUP BY code_commune, nom_commune
    QUALIFY row_number() OVER (PARTITION BY code_commune ORDER BY count(*) DESC, nom_commune) = 1
)
SELECT usage.*, usual_name, nom_commune AS listed_name,
       CASE WHEN dep IS NULL THEN 'unlisted'
            WHEN merged_into IS NOT NULL THEN 'merged'
            WHEN usual_name IS NULL OR usual_name <> nom_commune THEN 'other_name'
            WHEN spellings > 1 OR unnamed_lines > 0 THEN 'variants'
            ELSE 'ok' END AS status
FROM usage LEFT JOIN usual USING (code_commune) LEFT JOIN communes USING (code_commune)
"""

LOCAL_PRICE_OUTLIERS = f"""
WITH sales AS {CURRENT_SALES}
SELECT dep, code_commune, type_local, date_mutation, valeur_fonciere, surface_reelle_bati, prix_m2,
       local_median, group_ventes,
       CASE WHEN prix_m2 > local_median THEN 'high' ELSE 'low' END AS direction
FROM sales JOIN (
    SELECT {_COMMUNE_YEAR_KEY_SQL}, {exact_quantile_sql("prix_m2", 0.5)} AS local_median, count(*) AS group_ventes
    FROM sales GROUP BY ALL
) USING ({_COMMUNE_YEAR_KEY_SQL})
WHERE group_ventes >= 10 AND (prix_m2 > 2 * local_median OR 2 * prix_m2 < local_median)
"""

_TRUE_AND_VIEW_QUARTILES_SQL = ", ".join(
    f"{exact_quantile_sql(value, q)} AS {source}_{name}"
    for source, value in [("true", "prix_m2"), ("view", "month_median")]
    for name, q in [("p25", 0.25), ("median", 0.5), ("p75", 0.75)]
)

YEARLY_MEDIAN_BIAS = f"""
SELECT *, view_median / true_median AS median_ratio
FROM (
    SELECT {_COMMUNE_YEAR_KEY_SQL}, count(*) AS nb_ventes, {_TRUE_AND_VIEW_QUARTILES_SQL}
    FROM (
        SELECT *,
               quantile_disc(prix_m2, 0.5) OVER (PARTITION BY {_COMMUNE_YEAR_KEY_SQL}, mois) AS month_median
        FROM {CURRENT_SALES}
    )
    GROUP BY ALL
)
"""

INGEST_LINE_CHANGES = f"""
WITH compared AS (FROM silver_lines JOIN {_last_two_ingests_sql("silver_lines")} USING (dep, annee)),
sales AS (SELECT dep, annee, {_SALE_KEY_SQL}, old_ingest_id, new_ingest_id, ingest_id FROM compared),
older AS (SELECT * EXCLUDE (ingest_id) FROM sales WHERE ingest_id = old_ingest_id),
newer AS (SELECT * EXCLUDE (ingest_id) FROM sales WHERE ingest_id = new_ingest_id)
SELECT *, 'added' AS change_type FROM (FROM newer EXCEPT FROM older)
UNION ALL
SELECT *, 'removed' FROM (FROM older EXCEPT FROM newer)
"""

PRICE_REVISIONS = f"""
WITH sales AS (
    FROM {repeat_per_sale_sql("price_months")} JOIN {_last_two_ingests_sql("price_months")} USING (dep, annee)
),
older AS (
    SELECT {_COMMUNE_YEAR_KEY_SQL}, mois, count(*) AS old_ventes, {MEDIAN_SQL} AS old_prix_m2
    FROM sales WHERE ingest_id = old_ingest_id GROUP BY ALL
),
newer AS (
    SELECT {_COMMUNE_YEAR_KEY_SQL}, mois, count(*) AS new_ventes, {MEDIAN_SQL} AS new_prix_m2
    FROM sales WHERE ingest_id = new_ingest_id GROUP BY ALL
)
SELECT dep, annee, mois, code_commune, type_local,
       CASE WHEN old_ventes IS NULL THEN 'added' WHEN new_ventes IS NULL THEN 'removed'
            ELSE 'revised' END AS change_type,
       old_ventes, new_ventes, old_prix_m2, new_prix_m2
FROM older FULL JOIN newer USING ({_COMMUNE_YEAR_KEY_SQL}, mois)
WHERE old_ventes IS DISTINCT FROM new_ventes OR old_prix_m2 IS DISTINCT FROM new_prix_m2
"""

LATE_REPORTED_SALES = f"""
WITH lines AS (SELECT *, struct_pack(dep, {_SALE_KEY_SQL}) AS sale FROM silver_lines),
standing AS (
    SELECT sale, dep, annee, date_mutation, min(ingest_id) AS first_ingest_id
    FROM lines SEMI JOIN (SELECT sale AS current_sale FROM {latest_ingest_sql("lines")})
         ON sale IS NOT DISTINCT FROM current_sale
    GROUP BY ALL
)
SELECT *, sum(new_sales) OVER (PARTITION BY dep, annee, mois ORDER BY first_ingest_id)
              / sum(new_sales) OVER (PARTITION BY dep, annee, mois) AS known_share
FROM (
    SELECT dep, annee, month(date_mutation)::INTEGER AS mois, first_ingest_id,
           count(*) AS new_sales,
           avg(try_cast(left(first_ingest_id, 10) AS DATE) - date_mutation) AS mean_delay_days
    FROM standing GROUP BY ALL
)
"""

LOAD_COVERAGE = f"""
WITH expected AS (
    SELECT dep, dep_name, unnest(range(2020, 2026))::INTEGER AS annee FROM departments
),
versions AS (
    SELECT dep, annee, count(DISTINCT ingest_id) AS ingests FROM price_months GROUP BY ALL
),
newest AS (
    SELECT dep, annee, ingest_id, count(DISTINCT mois) AS months FROM {CURRENT_MONTHS} GROUP BY ALL
)
SELECT dep, annee, coalesce(ingests, 0)::INTEGER AS version_count, ingest_id AS latest_ingest_id,
       coalesce(months, 0)::INTEGER AS month_count,
       CASE WHEN dep_name IS NULL THEN 'unexpected'
            WHEN ingest_id IS NULL THEN 'missing'
            WHEN ingest_id = max(ingest_id) OVER () THEN 'current'
            ELSE 'stale' END AS status
FROM versions JOIN newest USING (dep, annee) FULL JOIN expected USING (dep, annee)
"""

GOLD_SERVING_RECONCILE = f"""
WITH figures AS (
    SELECT ingest_id, dep, annee, count(gold) AS in_gold, count(*) - count(gold) AS served,
           count(DISTINCT (nb_ventes, prix_m2_median, prix_m2_p25, prix_m2_p75)) AS variants
    FROM (SELECT *, true AS gold FROM {LISTED_GOLD} UNION ALL BY NAME FROM price_months)
    GROUP BY ingest_id, dep, annee, code_commune, nom_commune, mois, type_local
)
SELECT *, only_in_gold + only_in_serving + differing + doubled = 0
          AND gold_rows = serving_rows AS in_sync
FROM (
    SELECT ingest_id, dep, annee, coalesce(sum(in_gold), 0)::BIGINT AS gold_rows,
           coalesce(sum(served), 0)::BIGINT AS serving_rows,
           count(*) FILTER (served = 0) AS only_in_gold,
           count(*) FILTER (in_gold = 0) AS only_in_serving,
           count(*) FILTER (in_gold > 0 AND served > 0 AND variants > 1) AS differing,
           count(*) FILTER (in_gold > 0 AND served > in_gold) AS doubled
    FROM {LISTED_SCOPES} LEFT JOIN figures USING (ingest_id, dep, annee)
    GROUP BY ALL
)
"""
