"""What the silver queries return, stated in plain DuckDB SQL. The tests compare the two."""

from arpent.bronze.expected_sql import WHITESPACE_SQL, LINES_WITH_DEPARTMENT
from arpent.schemas import SILVER


def number(column: str) -> str:
    """SQL that reads a text column as a decimal number, or null."""
    form = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    return f"try_cast(regexp_extract(trim({column}, {WHITESPACE_SQL}), '^{form}$') AS DOUBLE)"


def date(column: str) -> str:
    """SQL that reads a text column as a date, or null."""
    form = "(?s)^([0-9]{4})(?:-([0-9]{1,2})(?:-([0-9]{1,2})(?:[T ].*)?)?)?$"
    year, month, day = (
        f"nullif(regexp_extract(trim({column}, {WHITESPACE_SQL}), '{form}', {part}), '')"
        for part in (1, 2, 3)
    )
    text = f"{year} || '-' || coalesce({month}, '1') || '-' || coalesce({day}, '1')"
    return f"try_strptime({text}, '%Y-%m-%d')::DATE"


COLUMNS = ", ".join(SILVER)

TYPED_LINES = f"""(
    SELECT *, year(date_mutation)::INTEGER AS annee
    FROM (
        SELECT * REPLACE ({date("date_mutation")} AS date_mutation,
                          {number("valeur_fonciere")} AS valeur_fonciere,
                          {number("surface_reelle_bati")} AS surface_reelle_bati)
        FROM {LINES_WITH_DEPARTMENT} SEMI JOIN departments USING (dep)
    )
    WHERE year(date_mutation) = file_year
)"""

BRONZE_TO_SILVER = f"SELECT {COLUMNS} FROM {TYPED_LINES}"

SILVER_APPEND = f"SELECT {COLUMNS} FROM silver_lines UNION ALL {BRONZE_TO_SILVER}"

SILVER_OVERWRITE_PARTITIONS = f"""
SELECT {COLUMNS} FROM silver_lines ANTI JOIN {TYPED_LINES} USING (dep, annee, ingest_id)
UNION ALL {BRONZE_TO_SILVER}
"""

SILVER_ADD_COLUMNS = f"""
SELECT {COLUMNS} FROM silver_lines UNION ALL BY NAME SELECT * FROM silver_legacy
"""

SILVER_LINE_PROBLEMS = f"""
SELECT line_id, ingest_id, file_year, reason,
       CASE reason WHEN 'unknown_department' THEN code_departement
                   WHEN 'bad_price' THEN valeur_fonciere
                   WHEN 'bad_area' THEN surface_reelle_bati
                   ELSE date_mutation END AS raw_value,
       reason NOT IN ('bad_price', 'bad_area') AS dropped
FROM (
    SELECT *,
           CASE WHEN dep_name IS NULL THEN 'unknown_department'
                WHEN {date("date_mutation")} IS NULL THEN 'bad_date'
                WHEN year({date("date_mutation")}) <> file_year THEN 'wrong_year'
                WHEN valeur_fonciere IS NOT NULL
                     AND {number("valeur_fonciere")} IS NULL THEN 'bad_price'
                WHEN surface_reelle_bati IS NOT NULL
                     AND {number("surface_reelle_bati")} IS NULL THEN 'bad_area' END AS reason
    FROM {LINES_WITH_DEPARTMENT} LEFT JOIN departments USING (dep)
)
WHERE reason IS NOT NULL
"""

SILVER_AS_OF_INGEST = f"""
SELECT {COLUMNS} FROM silver_lines
WHERE ingest_id <= '2025-12-31T235959Z'
QUALIFY ingest_id = max(ingest_id) OVER (PARTITION BY dep, annee)
"""

EXPIRE_OLD_INGESTS = """
SELECT *, CASE WHEN version_rank > 2 THEN 0 ELSE rows_before END AS rows_after
FROM (
    SELECT dep, annee, ingest_id,
           (rank() OVER (PARTITION BY dep, annee ORDER BY ingest_id DESC))::INTEGER AS version_rank,
           count(*) AS rows_before
    FROM silver_lines
    GROUP BY dep, annee, ingest_id
)
"""

QUARTERLY_FILES_MERGED = """
SELECT dep, annee, ingest_id, count(*) AS rows_before, count(*) AS rows_after,
       count(DISTINCT quarter(date_mutation)) AS files_before, 1::BIGINT AS files_after
FROM silver_lines GROUP BY ALL
"""
