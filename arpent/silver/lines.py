"""Parse raw deed lines into typed columns, and report dropped rows and invalid values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, when, year

from arpent.functions.text import parse_date, parse_number, strip
from arpent.operators.columns import with_columns_once
from arpent.operators.keysets import KeySet
from arpent.scopes import FETCH_KEYS, get_latest_versions
from arpent.sources.tables import Source, read_table

_NUMERIC_COLUMNS = ("valeur_fonciere", "surface_reelle_bati")


def parse_lines(lines: DataFrame, departments: DataFrame) -> DataFrame:
    """Parse date, price and area, keeping lines in a known department and in their file's year.

    Adds ``dep`` and ``annee``; other columns pass through. An invalid price or area becomes null
    and the line is kept, while a line without a valid date has no year and is dropped.
    Also supports streaming DataFrames.
    """
    return _parse_numeric_columns(
        _filter_in_scope(lines, KeySet(departments.select("dep")))
    )


def parse_latest_lines(lines: DataFrame, departments: DataFrame) -> DataFrame:
    """Return the parsed lines of each scope's latest ingest."""
    department_keys = KeySet(departments.select("dep"))
    # Dates repeat, so deduplicate first and parse each department's dates once to find the versions.
    dates = lines.select(
        "ingest_id", "file_year", "code_departement", "date_mutation"
    ).distinct()
    latest_keys = KeySet(get_latest_versions(_filter_in_scope(dates, department_keys)))
    in_scope = _filter_in_scope(lines, department_keys)
    # Year and ingest ID need no parsing, so the first filter is pushed down to the scan.
    return _parse_numeric_columns(
        latest_keys.keep(latest_keys.keep(in_scope, on=FETCH_KEYS))
    )


def read_latest_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Read and parse the deed lines of each scope's latest ingest, keeping all columns."""
    lines = read_table(spark, source, "deed_lines")
    return parse_latest_lines(lines, read_table(spark, source, "departments"))


def find_line_errors(lines: DataFrame, departments: DataFrame) -> DataFrame:
    """Return the lines that :func:`parse_lines` drops or whose price or area it sets to null.

    Each row has the first failure ``reason``, the offending ``raw_value`` and a ``dropped`` flag.
    """
    date, price, area = map(col, ("date_mutation", *_NUMERIC_COLUMNS))
    parsed = with_columns_once(
        lines,
        {
            "dep": strip("code_departement"),
            "annee": year(parse_date(date)),
            "price": parse_number(price),
            "area": parse_number(area),
        },
    )
    rules = [
        ("unknown_department", ~col("listed"), col("code_departement"), True),
        ("bad_date", isnull("annee"), date, True),
        ("wrong_year", col("annee") != col("file_year"), date, True),
        ("bad_price", price.isNotNull() & isnull("price"), price, False),
        ("bad_area", area.isNotNull() & isnull("area"), area, False),
    ]
    errors = (
        when(
            is_invalid,
            struct(
                lit(reason).alias("reason"),
                raw_value.alias("raw_value"),
                lit(dropped).alias("dropped"),
            ),
        )
        for reason, is_invalid, raw_value, dropped in rules
    )
    return (
        KeySet(departments.select("dep"))
        .mark(parsed, "listed")
        .withColumn("problem", coalesce(*errors))
        .filter(col("problem").isNotNull())
        .select("line_id", "ingest_id", "file_year", "problem.*")
    )


def _filter_in_scope(lines: DataFrame, department_keys: KeySet) -> DataFrame:
    parsed_columns = {
        "dep": strip("code_departement"),
        "date_mutation": parse_date("date_mutation"),
    }
    return (
        department_keys.keep(with_columns_once(lines, parsed_columns))
        .withColumn("annee", col("file_year"))
        .filter(year("date_mutation") == col("annee"))
    )


def _parse_numeric_columns(lines: DataFrame) -> DataFrame:
    return with_columns_once(
        lines, {name: parse_number(name) for name in _NUMERIC_COLUMNS}
    )
