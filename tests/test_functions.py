"""Test column expressions against Python reference implementations. Malformed text is synthetic."""

import re
from datetime import date, datetime
from itertools import product

from pyspark.sql.functions import lit, make_timestamp_ntz

from arpent.functions.dates import format_ingest_id, month_number, month_start
from arpent.functions.predicates import matches_any
from arpent.functions.text import parse_date, parse_integer, parse_number, strip
from tests.support import configured, frame, collect_sorted_rows


def apply_column_function(spark, function, texts):
    df = frame(spark, "text string", [(text,) for text in texts])
    return dict(df.select("text", function("text")).collect())


def all_concatenations(*choices):
    return {"".join(parts) for parts in product(*choices)}


def reference_parse_number(text):
    match = re.fullmatch(
        r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text.strip(), re.ASCII
    )
    return float(match[0]) if match else None


def reference_parse_date(text):
    pattern = r"(\d{4})(?:-(\d\d?)(?:-(\d\d?)(?:[T ].*)?)?)?"
    match = re.fullmatch(pattern, text.strip(), re.ASCII | re.DOTALL)
    try:
        return match and date(*map(int, match.groups("1")))
    except ValueError:
        return None


def test_strip_matches_python_strip(spark):
    texts = all_concatenations(
        *[["", " ", "\t", "\n", "\xa0", "\u3000", "4", "é", "~", "\0"]] * 4
    )
    assert apply_column_function(spark, strip, texts) == {
        text: text.strip() for text in texts
    }


def test_parse_number_accepts_only_decimal_numbers(spark):
    tokens = [
        "",
        " ",
        "0",
        "15",
        ".",
        ",",
        "-",
        "+",
        "e",
        "d",
        "x",
        "p1",
        "\xa0",
        "\0",
        "\u0663",
    ]
    texts = all_concatenations(*[tokens] * 4) | {
        "NaN",
        "Infinity",
        "-inf",
        "1e999",
        "1_000",
        "1.5e-3",
    }
    assert apply_column_function(spark, parse_number, texts) == {
        text: reference_parse_number(text) for text in texts
    }


def test_parse_date_accepts_only_year_first_dates(spark):
    texts = all_concatenations(
        ["", " ", "+", "-", "\t"],
        ["2024", "2023", "24", "02024", "20240", "0999", "05/03/2024"],
        ["", "-", "-2", "-02", "-13", "-0", "-002"],
        ["", "-", "-5", "-29", "-30", "-005"],
        ["", " ", "T", "T10:00", " 10\n00", "x", "x1", "\xa0", "\0"],
    )
    assert apply_column_function(spark, parse_date, texts) == {
        text: reference_parse_date(text) for text in texts
    }


def test_parse_integer_returns_null_for_non_integers_and_overflow(spark):
    expected = {
        " 12 ": 12,
        "-3": -3,
        "1.0": None,
        "1e3": None,
        "9" * 20: None,
        "": None,
    }
    assert apply_column_function(spark, parse_integer, expected) == expected


def test_text_functions_propagate_nulls(spark):
    for function in (strip, parse_date, parse_number, parse_integer):
        assert apply_column_function(spark, function, [None]) == {None: None}


def test_month_number_round_trips_to_month_start(spark):
    months_df = frame(spark, "annee int, mois int", [(2023, 12), (2024, 1)])
    result = months_df.select(month_start(month_number()))
    assert collect_sorted_rows(result) == [(date(2023, 12, 1),), (date(2024, 1, 1),)]


def test_format_ingest_id_preserves_time_in_session_time_zone_dst_gap(spark):
    timestamp = make_timestamp_ntz(
        *map(lit, datetime(2025, 3, 30, 2, 30, 59).timetuple()[:6])
    )
    with configured(spark, {"spark.sql.session.timeZone": "Europe/Paris"}):
        assert collect_sorted_rows(
            spark.range(1).select(format_ingest_id(timestamp))
        ) == [("2025-03-30T023059Z",)]


def test_matches_any_handles_nulls_and_sql_special_characters(spark):
    keys = [("it's", 1), ("back\\slash", 1), ("${spark.master}", None), (None, 2)]
    df = frame(spark, "name string, number int", [*keys, ("it's", 2), (None, None)])
    assert set(collect_sorted_rows(df.filter(matches_any(df.columns, keys)))) == set(
        keys
    )
    assert df.filter(matches_any(df.columns, [])).isEmpty()
