"""What the bronze queries return, stated in plain DuckDB SQL. The tests compare the two."""

from arpent.bronze.manifests import MANIFEST_KEYS
from arpent.schemas import RAW_FIELDS

WHITESPACE_SQL = "' ' || chr(9) || chr(10) || chr(13)"

LINES_WITH_DEPARTMENT = (
    f"(SELECT *, trim(code_departement, {WHITESPACE_SQL}) AS dep FROM deed_lines)"
)

BRONZE_DEPARTMENT_EXTRACT = f"""
SELECT line_id, ingest_id, file_year, dep,
       {", ".join(f"nullif({name}, '') AS {name}" for name in RAW_FIELDS)}
FROM {LINES_WITH_DEPARTMENT}
WHERE dep IN ('01', '33', '40', '75') AND file_year BETWEEN 2020 AND 2025
"""

SOURCE_FILE_DIGESTS = """
SELECT file_id, url, ingest_id, octet_length(content)::BIGINT AS size_bytes,
       sha256(content) AS sha256, lag(file_id) OVER downloads AS previous_file_id,
       CASE WHEN lag(file_id) OVER downloads IS NULL THEN 'new'
            WHEN lag(content) OVER downloads = content THEN 'unchanged'
            ELSE 'changed' END AS status
FROM source_files
WINDOW downloads AS (PARTITION BY url ORDER BY ingest_id, file_id)
"""

INGEST_ROW_COUNTERS = f"""
WITH lines AS {LINES_WITH_DEPARTMENT},
cells AS (
    SELECT ingest_id, file_year, unnest((SELECT list(dep) FROM departments)) AS dep,
           total_rows_scanned, unassigned_rows
    FROM (
        SELECT ingest_id, file_year, count(*) AS total_rows_scanned,
               count(*) - count(dep_name) AS unassigned_rows
        FROM lines LEFT JOIN departments USING (dep)
        GROUP BY ALL
    )
)
SELECT ingest_id, file_year, dep, total_rows_scanned, count(line_id) AS kept_rows, unassigned_rows
FROM cells LEFT JOIN lines USING (ingest_id, file_year, dep)
GROUP BY ALL
"""

# The fingerprints without their value, which is an implementation's own.
SCOPE_CHANGES = f"""
SELECT ingest_id, file_year, dep, len(content) AS line_count,
       lag(ingest_id) OVER versions AS previous_ingest_id,
       CASE WHEN lag(ingest_id) OVER versions IS NOT NULL
            THEN content IS DISTINCT FROM lag(content) OVER versions END AS changed
FROM (
    SELECT ingest_id, file_year, dep,
           list_sort(list([date_mutation, valeur_fonciere, code_commune, nom_commune, type_local,
                           surface_reelle_bati])) AS content
    FROM {LINES_WITH_DEPARTMENT} SEMI JOIN departments USING (dep)
    GROUP BY ALL
)
WINDOW versions AS (PARTITION BY file_year, dep ORDER BY ingest_id)
"""

# The true numbers behind the estimated ones.
EXACT_DISTINCT_DEEDS = f"""
SELECT ingest_id, file_year, dep, count(*) AS line_count,
       count(DISTINCT id_mutation) AS deed_count, count(DISTINCT id_parcelle) AS parcel_count
FROM {LINES_WITH_DEPARTMENT} SEMI JOIN departments USING (dep)
GROUP BY ingest_id, file_year, ROLLUP (dep)
"""

RAW_COLUMN_PROFILE = " UNION ALL ".join(f"""
    SELECT ingest_id, '{name}' AS column_name, count(*) AS line_count,
           count(*) - count({name}) AS null_count,
           count(*) FILTER (regexp_matches({name}, '^[ \\t]|[ \\t]$')) AS padded_count,
           count(DISTINCT {name}) AS distinct_count, max(length({name}))::INTEGER AS max_length
    FROM deed_lines GROUP BY ingest_id
    """ for name in RAW_FIELDS)

MANIFEST_AUDIT = f"""
WITH entries AS (
    SELECT manifest_path, split_part(line, '=', 1) AS name,
           arg_max(substr(line, strpos(line, '=') + 1), line_number) AS stated
    FROM (
        SELECT manifest_path, unnest(string_split(body, chr(10))) AS line,
               generate_subscripts(string_split(body, chr(10)), 1) AS line_number
        FROM ingest_manifests
    )
    WHERE contains(line, '=') AND name IN {MANIFEST_KEYS}
    GROUP BY ALL
),
parsed AS (
    SELECT manifest_path, entry,
           substr(split_part(manifest_path, '/', 3), 8) AS ingest_id,
           substr(split_part(manifest_path, '/', 4), 6) AS year_text,
           substr(split_part(manifest_path, '/', 5), 5) AS dep,
           try_cast(regexp_extract(entry['total_rows_scanned'], '^[+-]?[0-9]+$') AS BIGINT)
               AS total,
           try_cast(regexp_extract(entry['kept_rows'], '^[+-]?[0-9]+$') AS BIGINT) AS kept
    FROM ingest_manifests
    LEFT JOIN (
        SELECT manifest_path, map(list(name), list(stated)) AS entry FROM entries GROUP BY ALL
    ) USING (manifest_path)
)
SELECT manifest_path, ingest_id, year_text::INTEGER AS file_year, dep, entry['url'] AS url,
       total AS total_rows_scanned, kept AS kept_rows,
       CASE WHEN total IS NULL OR kept IS NULL OR cardinality(entry) < 11 THEN 'incomplete'
            WHEN entry['ingest_id'] <> ingest_id OR entry['year'] <> year_text
                 OR entry['dep'] <> dep THEN 'wrong_scope'
            WHEN kept > total THEN 'kept_exceeds_total'
            WHEN kept = 0 THEN 'nothing_kept'
            ELSE 'ok' END AS status,
       count(DISTINCT entry['raw_sha256']) OVER (PARTITION BY ingest_id, year_text) > 1
           AS source_changed
FROM parsed
"""
