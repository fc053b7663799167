"""Tests for text metrics against a reference, and for thresholds per language and source."""

import random
from collections import Counter

from pyspark.sql.functions import col, lit

from arpent.llm.frames import materialize
from arpent.llm.quality_rules import (
    drop_outliers,
    evaluate_quality,
    compute_text_metrics,
    merge_quantile_sketches,
    sketch,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, to_sorted_tuples, generate_text

GROUP = "lang string, source string"


def reference_quality_metrics(text: str | None) -> tuple:
    words = [word.decode() for word in (text or "").encode().split()]
    lines = [line for line in (text or "").split("\n") if line.encode().split()]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def make_symbol_heavy_text(seed: int) -> str:
    return generate_text(seed, 60).replace(" ", "* ", 25 + seed % 10)


def test_text_metrics_match_reference(spark):
    rng = random.Random(0)
    fragments = ["a ", "a ", "b ", "é#\n", "\r\n", " "]
    texts = ["".join(rng.choices(fragments, k=n)) for n in range(0, 200, 3)]
    texts += [
        "a " * 8,
        "a " * 9,
        "ab c " * 4 + "a bc " * 4,
        f"{generate_text(1, 100_000)} {generate_text(1, 50)}",
    ]
    texts += [
        f"{generate_text(2, 15)} {generate_text(3, n_filler)} {generate_text(2, 15)}"
        for n_filler in (69, 70)
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate(texts)]
    actual = compute_text_metrics(
        documents(spark, [(*row, None, None) for row in rows], GROUP)
    )
    expected = [(doc_id, *reference_quality_metrics(text)) for doc_id, text in rows]
    assert to_sorted_tuples(
        actual.drop("text_hash", "lang", "source")
    ) == to_sorted_tuples(expected)


def test_thresholds_are_per_group_with_language_fallback_for_small_groups(spark):
    rows = [
        *((n, generate_text(n, 60), "en", "news") for n in range(100, 400)),
        *((n, make_symbol_heavy_text(n), "en", None) for n in range(400, 455)),
        *((n, make_symbol_heavy_text(n), "fr", "wiki") for n in range(500, 555)),
        (1, make_symbol_heavy_text(1), "en", "news"),
        (1, make_symbol_heavy_text(1), "en", "news"),
        (2, make_symbol_heavy_text(1), "en", "tiny"),
        (3, make_symbol_heavy_text(1), "fr", "tiny"),
        (
            4,
            " ".join(generate_text(n, 4).replace(" ", "") for n in range(30)),
            "en",
            "news",
        ),
        *((*row, None, None) for row in EDGE_CASE_ROWS),
    ]
    docs = documents(spark, rows, GROUP).withColumns(
        {"kept": lit("mine"), "tokens": lit(0)}
    )
    rejected_df = (
        evaluate_quality(docs).filter("NOT kept").select("doc_id", "broken_rules")
    )
    expected = [
        (1, ["symbols"]),
        (1, ["symbols"]),
        (2, ["symbols"]),
        (4, ["word_length"]),
    ]
    assert to_sorted_tuples(rejected_df) == to_sorted_tuples(
        [*expected, *((doc_id, []) for doc_id, _ in EDGE_CASE_ROWS)]
    )
    filtered_df = drop_outliers(docs)
    assert filtered_df.columns == docs.columns and filtered_df.count() == len(
        rows
    ) - 4 - len(EDGE_CASE_ROWS)


def test_thresholds_are_data_driven_when_iqr_is_zero(spark):
    def make_text(words: int, symbols: int = 0, letters: int = 5) -> str:
        return " ".join(
            f"{'#' if n < symbols else 'w'}{n:0{letters - 1}}" for n in range(words)
        )

    rows = [
        *((n, make_text(1000), "en", "books") for n in range(100, 160)),
        *((n, make_text(25), "en", "notes") for n in range(200, 260)),
        (1, make_text(1000, symbols=40), "en", "books"),
        (2, make_text(25, symbols=1), "en", "notes"),
        (3, make_text(1000, symbols=1), "en", "books"),
        (4, make_text(1000, letters=6), "en", "books"),
    ]
    evaluated_df = evaluate_quality(documents(spark, rows, GROUP))
    rejected_df = evaluated_df.filter("NOT kept").select("doc_id", "broken_rules")
    assert to_sorted_tuples(rejected_df) == [(1, ["symbols"]), (4, ["word_length"])]


def test_merged_batch_sketches_match_full_sketch(spark):
    rows = [(n, make_symbol_heavy_text(n), "en", "ab"[n % 2]) for n in range(60)]
    metrics_df = materialize(compute_text_metrics(documents(spark, rows, GROUP)))
    batch_sketches = (
        sketch(metrics_df.filter(col("doc_id") % 3 == n)) for n in range(3)
    )
    assert to_sorted_tuples(
        merge_quantile_sketches(*batch_sketches)
    ) == to_sorted_tuples(sketch(metrics_df))


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(documents(spark, [], GROUP)).collect() == []
