"""Test helpers for building small inputs and comparing results."""

import bisect
import csv
import gzip
import io
import math
import re
import zlib
from contextlib import contextmanager, redirect_stdout
from datetime import date
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from arpent import schemas
from arpent.functions.prices import QUARTILES
from arpent.operators.keysets import KeySet
from arpent.sources.downloads import DEPARTMENT_HEADERS
from arpent.sources.tables import INPUT_TABLES

FIRST = "2024-01-01T000000Z"
SECOND = "2024-06-01T000000Z"
THIRD = "2025-01-01T000000Z"

_DUCKDB_TO_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def make_arrow_table(schema, rows):
    """Build an Arrow table from tuples or dicts. The schema is a DDL string or a mapping."""
    struct = StructType.fromDDL(
        schema if isinstance(schema, str) else schemas.to_ddl(schema)
    )
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(struct))


def frame(spark, schema, rows):
    """Build a DataFrame from a schema and rows, as accepted by :func:`make_arrow_table`."""
    return spark.createDataFrame(make_arrow_table(schema, rows))


def departments(spark, *codes):
    return frame(spark, "dep string", [(code,) for code in codes])


def versions(spark, *rows):
    return KeySet(frame(spark, "dep string, annee int, ingest_id string", rows))


def make_raw_line(**fields):
    return {
        "ingest_id": FIRST,
        "file_year": 2024,
        "id_mutation": "2024-1",
        "date_mutation": "2024-03-05",
        "valeur_fonciere": "100000",
        "code_commune": "40001",
        "nom_commune": "Aubeville",
        "code_departement": "40",
        "id_parcelle": "P1",
        "type_local": "Maison",
        "surface_reelle_bati": "100",
    } | fields


def make_raw_lines_df(spark, *overrides):
    """Build deed lines with IDs from 1, applying each override dict to a default house sale."""
    rows = [
        {"line_id": n} | make_raw_line(**fields)
        for n, fields in enumerate(overrides, start=1)
    ]
    return frame(spark, schemas.DEED_LINES, rows)


def silver_lines(spark, *overrides):
    """Build one silver line per override dict, defaulting to a house at 1000 per m²."""
    defaults = {
        "date_mutation": date(2024, 3, 5),
        "valeur_fonciere": 100000.0,
        "code_commune": "40001",
        "nom_commune": "Aubeville",
        "type_local": "Maison",
        "surface_reelle_bati": 100.0,
        "dep": "40",
        "annee": 2024,
        "ingest_id": FIRST,
    }
    return frame(spark, schemas.SILVER, [defaults | fields for fields in overrides])


def make_serving_df(spark, *overrides):
    """Build one monthly serving row per override dict, defaulting to one house sale at 1000 per m²."""
    defaults = {
        "code_commune": "40001",
        "nom_commune": "Aubeville",
        "annee": 2024,
        "mois": 3,
        "type_local": "Maison",
        "nb_ventes": 1,
        **dict.fromkeys(QUARTILES, 1000.0),
        "ingest_id": FIRST,
        "dep": "40",
    }
    return frame(spark, schemas.SERVING, [defaults | fields for fields in overrides])


def make_gzipped_csv(*overrides):
    """Return a well-formed gzipped CSV download, with lines as in :func:`make_raw_lines_df`."""
    buffer = io.StringIO()
    writer = csv.DictWriter(buffer, schemas.RAW_FIELDS, extrasaction="ignore")
    writer.writeheader()
    writer.writerows(make_raw_line(**fields) for fields in overrides)
    return gzip.compress(buffer.getvalue().encode())


def downloads(spark, *contents, ingest_id=FIRST, year=2024, first_id=1):
    """Build a downloads DataFrame with sequential IDs. Strings are gzipped; bytes are used as is."""
    payloads = [
        gzip.compress(c.encode()) if isinstance(c, str) else c for c in contents
    ]
    rows = [
        (n, ingest_id, year, f"piece-{n}", c) for n, c in enumerate(payloads, first_id)
    ]
    return frame(spark, schemas.DOWNLOADS, rows)


def read_with_csv_module(content):
    """Return a file's status, department column, header and records, using the standard library."""
    try:
        text = gzip.decompress(content).decode("utf-8-sig", "replace")
    except (EOFError, OSError, zlib.error):
        return "unreadable", None, [], []
    if not text:
        return "empty", None, [], []
    header, *records = csv.reader(io.StringIO(text, newline=""))
    dep_column = next((name for name in DEPARTMENT_HEADERS if name in header), None)
    if dep_column is None:
        return "no_department_column", None, header, []
    return "ok", dep_column, header, records


def read_source_records(data_dir):
    """Read the records of all valid source files in ``data_dir`` as dicts with deed line fields."""
    files = connect_duckdb(data_dir).sql(
        "SELECT file_id, ingest_id, file_year, content FROM source_files"
    )
    result = []
    for file_id, ingest_id, file_year, content in files.fetchall():
        _, dep_column, header, records = read_with_csv_module(content)
        for record in records:
            row = dict(zip(header, record))
            row["code_departement"] = row.get(dep_column)
            fields = {name: row.get(name) or None for name in schemas.RAW_FIELDS}
            result.append(
                {"file_id": file_id, "ingest_id": ingest_id, "file_year": file_year}
            )
            result[-1].update(fields)
    return result


def read_listed_department_records(data_dir):
    """Add ``dep`` to :func:`read_source_records` and filter to the ``departments`` table."""
    listed_deps = {
        dep
        for (dep,) in connect_duckdb(data_dir)
        .sql("SELECT dep FROM departments")
        .fetchall()
    }
    records = (
        r | {"dep": (r["code_departement"] or "").strip()}
        for r in read_source_records(data_dir)
    )
    return [record for record in records if record["dep"] in listed_deps]


def connect_duckdb(data_dir):
    """Open a DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    for name in INPUT_TABLES:
        connection.read_parquet(str(Path(data_dir) / f"{name}.parquet")).create_view(
            name
        )
    return connection


def sort_rows(rows):
    """Return rows as sorted tuples. The order is null-safe and ignores floating-point noise."""

    def sort_key(value):
        if isinstance(value, float):
            return (2, 0) if math.isnan(value) else (1, float(f"{value:.9g}"))
        return (0, 0) if value is None else (1, value)

    return sorted(map(tuple, rows), key=lambda row: [sort_key(value) for value in row])


def collect_sorted_rows(df, *columns):
    """Collect a DataFrame as sorted tuples, optionally selecting only ``columns``."""
    return sort_rows((df.select(*columns) if columns else df).collect())


def assert_matches_sql(df, connection, sql):
    """Assert that columns, types and rows match the SQL result, within floating-point tolerance."""
    expected = connection.sql(sql)
    types = [
        _DUCKDB_TO_SPARK_TYPES.get(str(dtype), str(dtype).lower())
        for dtype in expected.types
    ]
    assert df.dtypes == list(zip(expected.columns, types))
    actual_rows = collect_sorted_rows(df)
    expected_rows = sort_rows(expected.fetchall())
    assert len(actual_rows) == len(expected_rows), (
        len(actual_rows),
        len(expected_rows),
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(map(_values_match, actual_row, expected_row)), (
            actual_row,
            expected_row,
        )


def query_prices_by_group(connection, sales_sql, keys):
    """Group ``sales_sql`` by ``keys`` and return each group's sorted prices per m²."""
    groups = connection.sql(
        f"SELECT {', '.join(keys)}, list(prix_m2) FROM {sales_sql} GROUP BY ALL"
    )
    return {tuple(key): sorted(prices) for *key, prices in groups.fetchall()}


def list_data_files(directory):
    """Recursively list the data files in a local directory, given as a path or ``file:`` URI."""
    return sorted(Path(str(directory).removeprefix("file:")).rglob("part-*"))


def assert_quartiles_within_rank_error(row, prices, accuracy=200):
    """Assert that each quartile is an input price within the rank error (zero for small groups)."""
    prices, size = sorted(prices), len(prices)
    assert row["nb_ventes"] == size
    tolerance = 0 if size < accuracy / 2 else size / accuracy + 1
    for name, q in QUARTILES.items():
        min_rank = bisect.bisect_left(prices, row[name]) + 1
        max_rank = bisect.bisect_right(prices, row[name])
        assert min_rank <= max_rank, f"{name} is none of the prices"
        assert min_rank - tolerance <= math.ceil(q * size) <= max_rank + tolerance, (
            name,
            row,
        )


def get_executed_plan(df, mode="simple"):
    """Execute a DataFrame and return its final query plan as text."""
    df.collect()
    buffer = io.StringIO()
    with redirect_stdout(buffer):
        df.explain(mode)
    return re.sub(r"(?s)== Initial Plan ==.*?\n\n", "", buffer.getvalue())


@contextmanager
def configured(spark, settings):
    """Temporarily apply Spark settings, restoring the previous values on exit."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _values_match(ours, theirs):
    if isinstance(ours, float) and isinstance(theirs, float):
        both_nan = math.isnan(ours) and math.isnan(theirs)
        return both_nan or math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-12)
    return ours == theirs
