"""Validate user-supplied run parameters and expand them into scopes."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    coalesce,
    col,
    exists,
    explode,
    get,
    isnull,
    lit,
    regexp_extract_all,
    sequence,
    split,
    transform,
    when,
    zeroifnull,
)

from arpent.functions.dates import format_ingest_id
from arpent.functions.text import parse_integer, strip
from arpent.schemas import DEPARTMENTS
from arpent.scopes import Selection

DEFAULT_DEPARTMENT = "40"

# The codes that "all" expands to in a stored request. Excludes 2A, 2B and the overseas codes.
NUMBERED_DEPARTMENTS = tuple(f"{number:02d}" for number in range(1, 96))

# All valid department codes: 2A and 2B replace 20 for Corsica, plus five overseas departments.
FRENCH_DEPARTMENTS = (
    *(code for code in NUMBERED_DEPARTMENTS if code != "20"),
    *("2A", "2B", "971", "972", "973", "974", "976"),
)


def plan_scopes(requests: DataFrame) -> DataFrame:
    """Expand each request into one row per scope, or a single row with its ``error`` if invalid.

    ``dep_list`` holds whitespace-separated codes. Years are given as ``single_year``, or in
    ``year_list`` as a range (``2020-2025``) or a list (``2020,2022``). The error codes are
    ``both``, ``missing``, ``unreadable`` and ``descending``. A missing ``ingest_id`` is derived
    from ``requested_at``.
    """
    dep_list = when(col("dep_list") == "all", " ".join(NUMBERED_DEPARTMENTS)).otherwise(
        coalesce("dep_list", lit(DEFAULT_DEPARTMENT))
    )
    departments = array_distinct(regexp_extract_all(dep_list, lit(r"(?U)(\S+)")))
    return (
        _explode_years(requests)
        .withColumn("dep", _explode_if_valid(departments))
        .withColumn(
            "ingest_id", coalesce("ingest_id", format_ingest_id(col("requested_at")))
        )
        .select("request_id", "ingest_id", "dep", "annee", "error")
    )


def parse_selection(
    spark: SparkSession, departments: str, years: str | None, ingest_id: str | None
) -> Selection:
    """Parse the parameters of a single run. Here ``all`` expands to ``FRENCH_DEPARTMENTS``."""
    codes = FRENCH_DEPARTMENTS if departments == "all" else tuple(departments.split())
    if not codes:
        raise ValueError("No department is given.")
    ingest_ids = None if ingest_id is None else [ingest_id]
    if years is None:
        return Selection(codes, None, ingest_ids)
    request_df = spark.sql("SELECT int(NULL) AS single_year, ? AS year_list", [years])
    year_rows = _explode_years(request_df).select("annee", "error").collect()
    if error := year_rows[0].error:
        raise ValueError(
            f"The years {years!r} are {error}. Write 2024, 2020-2025 or 2020,2022."
        )
    return Selection(codes, [row.annee for row in year_rows], ingest_ids)


def build_department_table(spark: SparkSession, codes: Collection[str]) -> DataFrame:
    """Build a departments table from ``codes``, with all other columns set to null."""
    null_columns = {
        name: lit(None).cast(dtype)
        for name, dtype in DEPARTMENTS.items()
        if name != "dep"
    }
    return spark.tvf.explode(lit(list(codes))).toDF("dep").withColumns(null_columns)


def _explode_years(requests: DataFrame) -> DataFrame:
    """Add ``error`` and explode each valid request into one row per requested ``annee``."""
    single_year = col("single_year")
    year_list = col("year_list")
    year_values = col("numbers")
    is_range = year_list.contains("-") & ~year_list.contains(",")
    tokens = when(is_range, split(year_list, "-", 2)).otherwise(
        F.filter(split(year_list, ","), lambda token: strip(token) != "")
    )
    parsed_years = when(single_year.isNotNull(), array(single_year)).otherwise(
        transform(tokens, lambda token: parse_integer(token, "int"))
    )
    first_year = get(year_values, 0)
    last_year = get(year_values, 1)
    error = (
        when(single_year.isNotNull() & year_list.isNotNull(), "both")
        .when(zeroifnull(array_size(year_values)) == 0, "missing")
        .when(exists(year_values, isnull), "unreadable")
        .when(is_range & (last_year < first_year), "descending")
    )
    years = when(is_range, sequence(first_year, last_year)).otherwise(
        array_distinct(year_values)
    )
    return (
        requests.withColumn("numbers", parsed_years)
        .withColumn("error", error)
        .withColumn("annee", _explode_if_valid(years))
    )


def _explode_if_valid(values: Column) -> Column:
    return explode(when(col("error").isNull(), values).otherwise(array(lit(None))))
