"""Quality rules with adaptive thresholds per language and source, using only built-in functions.

Metrics are computed once per document and aggregated into quantile sketches per language and
source. Each group's thresholds are derived from the sketches and joined back to the metrics.

A sketch is a histogram with logarithmic bins (Masson et al., 2019). It has at most 1% relative
error, has a few hundred rows regardless of group size, and merges exactly by summing counts.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    exp,
    explode,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    map_from_entries,
    min_by,
    octet_length,
    replace,
    rint,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
)

from arpent.llm.frames import row_key, materialize, exclude_rows
from arpent.llm.text import evaluate_once, lines, null_to_empty, strip, words
from arpent.operators.joins import broadcast_if_small, join_null_safe

GROUP = ["lang", "source"]
SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

_BIN_WIDTH = log(1.02)
_ZERO_BIN = -(10**6)


@dataclass(frozen=True)
class OutlierRule:
    """An outlier check on the ratio of two metrics, relative to the group's quartiles.

    Distance is measured in interquartile ranges (IQRs). ``unit`` is what one occurrence adds to the
    numerator, so that a single symbol is not an outlier in a group where most documents have none.
    """

    numerator: str
    denominator: str
    unit: int = 1
    also_too_low: bool = False

    def value(self) -> Column:
        """Return the ratio for each row of :func:`compute_text_metrics`."""
        return try_divide(self.numerator, self.denominator)

    def single(self) -> Column:
        """Return the ratio for a single occurrence, or null if the text is too short for one."""
        return when(
            col(self.denominator) > self.unit, self.unit / col(self.denominator)
        )


RULES = {
    "word_length": OutlierRule("word_chars", "n_words", also_too_low=True),
    "symbols": OutlierRule("n_symbols", "n_words"),
    "duplicate_lines": OutlierRule("n_dup_lines", "n_lines"),
    "repeated_words": OutlierRule("n_repeat_words", "n_words", unit=2 * WINDOW_WORDS),
}


def evaluate_quality(
    docs: DataFrame, rules: Mapping[str, OutlierRule] = RULES
) -> DataFrame:
    """Return each row's metrics, the names of its ``broken_rules``, and a ``kept`` flag.

    Null text has no words and fails the base rules. A null language or source forms its own group.
    Duplicate rows are all counted and returned; other input columns are ignored. Texts are never
    truncated, thresholds are inclusive, and empty input returns an empty result.
    """
    metrics = materialize(compute_text_metrics(docs))
    return apply_thresholds(metrics, limits(sketch(metrics, rules), rules), rules)


def drop_outliers(
    docs: DataFrame, rules: Mapping[str, OutlierRule] = RULES
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, with all their columns."""
    return exclude_rows(docs, evaluate_quality(docs, rules).filter(~col("kept")))


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """Count each text's words, symbols, non-blank lines, duplicate lines and repeated words.

    ``base_failed`` flags texts that are too short or too repetitive regardless of group.
    """
    tokens = col("tokens")
    nonblank_lines = col("worded")
    text = null_to_empty("text")
    without_symbols = reduce(
        lambda acc, symbol: replace(acc, lit(symbol)), SYMBOLS, text
    )
    tokenized = docs.select(
        *row_key(),
        *GROUP,
        (octet_length(text) - octet_length(without_symbols)).alias("symbols"),
        words("text").alias("tokens"),
        F.filter(lines("text"), lambda line: strip(line) != "").alias("worded"),
    )
    counts = {
        "n_words": size(tokens),
        "word_chars": length(array_join(tokens, "")),
        "n_symbols": col("symbols"),
        "n_lines": size(nonblank_lines),
        "n_dup_lines": size(nonblank_lines) - size(array_distinct(nonblank_lines)),
        "n_repeat_words": _count_repeated_words(tokens),
    }
    metrics = tokenized.select(
        "doc_id",
        "text_hash",
        *GROUP,
        *(n.cast("bigint").alias(name) for name, n in counts.items()),
    )
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * col("n_words")
    return metrics.withColumn(
        "base_failed", (col("n_words") < MIN_WORDS) | is_repetitive
    )


def sketch(metrics: DataFrame, rules: Mapping[str, OutlierRule] = RULES) -> DataFrame:
    """Build quantile sketches over the documents that pass the base rules.

    Returns ``(lang, source, rule, single, bin, documents)``. Each rule has one sketch of
    :meth:`OutlierRule.value` and one, flagged as ``single``, of :meth:`OutlierRule.single`.
    """

    def build_bin(name: str, is_single: bool) -> Column:
        ratio = rules[name].single() if is_single else rules[name].value()
        bin_index = rint(F.log(ratio) / _BIN_WIDTH).cast("int")
        bin_index = bin_index if is_single else coalesce(bin_index, lit(_ZERO_BIN))
        keys = lit(name).alias("rule"), lit(is_single).alias("single")
        return struct(*keys, bin_index.alias("bin"))

    bins = inline(
        array(
            *(
                build_bin(name, is_single)
                for name in rules
                for is_single in (False, True)
            )
        )
    )
    binned = (
        metrics.filter(~col("base_failed")).select(*GROUP, bins).dropna(subset="bin")
    )
    return binned.groupBy(*GROUP, "rule", "single", "bin").agg(
        F.count("*").alias("documents")
    )


def merge_quantile_sketches(*sketches: DataFrame) -> DataFrame:
    """Merge the sketches of several document batches by summing their bin counts."""
    bins = reduce(DataFrame.unionByName, sketches).groupBy(
        *GROUP, "rule", "single", "bin"
    )
    return bins.agg(F.sum("documents").alias("documents"))


def limits(
    sketches: DataFrame,
    rules: Mapping[str, OutlierRule] = RULES,
    iqr_multiplier: float = 3,
    min_documents: int = 50,
) -> DataFrame:
    """Compute a ``limits`` map of rule to ``low`` and ``high`` thresholds per language and source.

    Thresholds lie ``iqr_multiplier`` IQRs outside the quartiles. A group with fewer than
    ``min_documents`` falls back to the merged sketch of its language, then of the whole corpus.

    The IQR is floored at one bin and at the shorter tail of that merged sketch (median to 5th or
    95th percentile), since low-quality documents inflate the longer tail. The thresholds also allow
    a single occurrence in 95% of the group's documents.
    """
    sketches = materialize(sketches)
    level = col("level")
    scoped_sketches = sketches.withColumn("level", explode(lit([0, 1, 2]))).withColumn(
        "scope",
        struct(
            level,
            when(level < 2, col("lang")).alias("lang"),
            when(level < 1, col("source")).alias("source"),
        ),
    )
    is_usable = (col("total") >= min_documents) | (col("scope.level") == 2)
    usable_quantiles = _compute_quantiles(scoped_sketches).filter(is_usable)

    def get_most_specific(col_name: str, condition: Column) -> Column:
        return min_by(col_name, when(condition, col("scope.level")))

    is_single = col("single")
    p25 = get_most_specific("p25", ~is_single)
    p75 = get_most_specific("p75", ~is_single)
    tail = get_most_specific("tail", ~is_single & (col("scope.level") > 0))
    iqr = greatest(p75 - p25, p75 * _BIN_WIDTH, tail)
    margin = greatest(
        iqr_multiplier * iqr, get_most_specific("p95", is_single) * (1 + _BIN_WIDTH)
    )
    is_two_sided = col("rule").isin(
        [name for name, rule in rules.items() if rule.also_too_low]
    )
    bounds = struct(
        when(is_two_sided, p25 - margin).otherwise(0.0).alias("low"),
        (p75 + margin).alias("high"),
    )
    return (
        scoped_sketches.select(*GROUP, "scope")
        .distinct()
        .join(usable_quantiles, "scope")
        .groupBy(*GROUP, "rule")
        .agg(bounds.alias("fences"))
        .groupBy(*GROUP)
        .agg(map_from_entries(collect_list(struct("rule", "fences"))).alias("limits"))
    )


def apply_thresholds(
    metrics: DataFrame, thresholds: DataFrame, rules: Mapping[str, OutlierRule] = RULES
) -> DataFrame:
    """Check metrics against :func:`limits`. Thresholds are inclusive, and unknown groups pass."""

    def flag_violation(name: str, rule: OutlierRule) -> Column:
        bounds = try_element_at("limits", lit(name))
        return when(~rule.value().between(bounds.low, bounds.high), name)

    violations = array_compact(
        array(*(flag_violation(name, rule) for name, rule in rules.items()))
    )
    return (
        join_null_safe(metrics, broadcast_if_small(thresholds), GROUP, "left")
        .withColumn("broken_rules", violations)
        .withColumn("kept", ~col("base_failed") & (size("broken_rules") == 0))
        .drop("limits")
    )


def _compute_quantiles(scoped_sketches: DataFrame) -> DataFrame:
    keys = ["scope", "rule", "single"]
    sketch_window = Window.partitionBy(*keys)
    merged = scoped_sketches.groupBy(*keys, "bin").agg(
        F.sum("documents").alias("documents")
    )
    cumulative = merged.withColumns(
        {
            "so_far": F.sum("documents").over(sketch_window.orderBy("bin")),
            "total": F.sum("documents").over(sketch_window),
        }
    )

    def quantile(fraction: float) -> Column:
        is_reached = col("so_far") >= fraction * col("total")
        return exp(F.min(when(is_reached, col("bin"))) * _BIN_WIDTH)

    tail = least(quantile(0.5) - quantile(0.05), quantile(0.95) - quantile(0.5))
    percentiles = (
        quantile(percent / 100).alias(f"p{percent}") for percent in (25, 75, 95)
    )
    return cumulative.groupBy(*keys, "total").agg(*percentiles, tail.alias("tail"))


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by a repeated n-gram. Most texts have none and skip the sort."""

    def count_covered(ngrams: Column) -> Column:
        ranked = sort_array(
            transform(
                ngrams,
                lambda ngram, index: struct(ngram.alias("words"), index.alias("at")),
            )
        )
        has_duplicates = size(array_distinct(ngrams)) < size(ngrams)
        return when(
            has_duplicates,
            _count_covered_words(evaluate_once(ranked, _find_repeated_ngram_starts)),
        ).otherwise(0)

    def build_ngram(start: Column) -> Column:
        return concat_ws(" ", F.slice(tokens, start, WINDOW_WORDS))

    starts = sequence(lit(1), size(tokens) - WINDOW_WORDS + 1)
    has_enough_words = size(tokens) > WINDOW_WORDS
    return when(
        has_enough_words, evaluate_once(transform(starts, build_ngram), count_covered)
    ).otherwise(0)


def _find_repeated_ngram_starts(ranked: Column) -> Column:
    def is_duplicate(ngram: Column, rank: Column) -> Column:
        return ngram.words.isin(
            get(ranked, rank - 1).words, get(ranked, rank + 1).words
        )

    return sort_array(F.filter(ranked, is_duplicate).at)


def _count_covered_words(starts: Column) -> Column:
    def build_state(count: Column, end: Column) -> Column:
        return struct(count.alias("count"), end.alias("end"))

    def merge_interval(acc: Column, start: Column) -> Column:
        end = start + WINDOW_WORDS
        return build_state(acc["count"] + end - greatest(start, acc.end), end)

    return aggregate(starts, build_state(lit(0), lit(0)), merge_interval)["count"]
