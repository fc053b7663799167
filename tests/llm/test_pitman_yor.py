"""Tests for the Pitman-Yor sampler against exact distributions, and scores against direct counts."""

import math
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from arpent.llm.parcels import pack, unpack
from arpent.llm.pitman_yor import SamplerConfig, score_documents
from arpent.llm.seating import PitmanYorParams
from tests.llm.corpus import EDGE_CASE_ROWS, documents, to_sorted_tuples, generate_text

SMALL_SAMPLER = SamplerConfig(sweeps=2, samples=2, min_shards=3)
END = None


def tokens(text: str | None) -> list:
    return [*(text or "").encode().lower().split(), END]


def exact_table_count_distribution(
    customers: int, discount: float, new_table_weight: float
) -> np.ndarray:
    """Return the probability of each table count, summed over all seating arrangements."""
    log_weights = np.zeros(1)
    for n_seated in range(1, customers):
        log_existing = log_weights + np.log(
            n_seated - discount * np.arange(1, n_seated + 1)
        )
        log_new = log_weights + math.log(new_table_weight)
        log_weights = np.logaddexp(
            np.append(log_existing, -np.inf), np.append(-np.inf, log_new)
        )
    return np.exp(log_weights - np.logaddexp.reduce(log_weights))


@pytest.mark.parametrize(
    ("customers", "opening"),
    [(1, 5.0), (2, 0.3), (40, 4.0), (1500, 30.0), (1500, 900.0)],
)
def test_sampled_table_counts_match_exact_distribution(customers, opening):
    probs = exact_table_count_distribution(customers, 0.75, opening)
    table_counts = np.arange(1, customers + 1)
    reseat_args = np.full(20_000, customers), np.full(20_000, opening)
    samples = PitmanYorParams(0.75, 1.0).reseat(*reseat_args, np.random.default_rng(0))
    mean = probs @ table_counts
    assert samples.mean() == pytest.approx(mean, rel=0.02)
    assert samples.var() == pytest.approx(
        probs @ (table_counts - mean) ** 2, rel=0.06, abs=1e-9
    )


def test_pack_unpack_preserves_columns():
    columns = np.array([[0, 0, 0], [1, 256, 70_000], [2**64 - 1, 0, 2**63]], np.uint64)
    assert np.array_equal(unpack(pack(*columns)), columns)
    assert unpack(pack(*columns[:, :0])).shape == (3, 0)


def test_counts_and_base_scores_are_exact_with_skewed_bigram(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *((n, generate_text(n, 80).title()) for n in range(40)),
        (50, "ha " * 30_000),
    ]
    docs = documents(spark, rows).withColumns(
        dict.fromkeys(["training", "score"], lit("mine"))
    )
    config = SamplerConfig(sweeps=1, samples=1, tokens_per_shard=7000, min_shards=1)
    actual = score_documents(docs, col("doc_id") % 3 > 0, config).collect()

    counts = Counter(token for n, text in rows if n and n % 3 for token in tokens(text))
    smoothed_total = counts.total() + len(counts) + 1
    expected = []
    for n, text in rows:
        token_counts = [counts[token] for token in tokens(text)]
        base_score = round(
            sum(math.log10((count + 1) / smoothed_total) for count in token_counts), 5
        )
        n_known = sum(map(bool, token_counts))
        expected.append(
            (
                n,
                bool(n and n % 3),
                len(token_counts),
                n_known,
                counts.total(),
                base_score,
            )
        )
    assert to_sorted_tuples(
        (*row[:5], round(row.base_score, 5)) for row in actual
    ) == to_sorted_tuples(expected)
    assert all(
        row.perplexity == pytest.approx(10 ** (-row.score / row.n_tokens))
        for row in actual
    )


def test_scores_match_closed_form_when_seating_is_unique(spark):
    docs = documents(spark, [(1, "a b c"), (2, "a c new")])
    actual = score_documents(docs, col("doc_id") == 1, SMALL_SAMPLER)
    (discount, strength), root = (
        SMALL_SAMPLER.contexts.discount,
        SMALL_SAMPLER.contexts.strength,
    ), SMALL_SAMPLER.root
    train_tokens = tokens("a b c")

    def probability(context, word) -> float:
        backoff_mass = (root.strength + 4 * root.discount) / 5
        unigram_prob = ((word in train_tokens) * (1 - root.discount) + backoff_mass) / (
            root.strength + 4
        )
        if context not in train_tokens:
            return unigram_prob
        bigram_seen = (context, word) in pairwise([END, *train_tokens])
        return (bigram_seen * (1 - discount) + (strength + discount) * unigram_prob) / (
            strength + 1
        )

    def score(text: str) -> float:
        return sum(
            math.log10(probability(*bigram))
            for bigram in pairwise([END, *tokens(text)])
        )

    expected = {1: score("a b c"), 2: score("a c new")}
    assert dict(actual.select("doc_id", "score").collect()) == pytest.approx(expected)


def test_text_probabilities_sum_to_one(spark):
    words = ["a", "b", "unknown"]
    test_texts = [
        "",
        *words,
        *(f"{first} {second}" for first in words for second in words),
    ]
    train_rows = [(100 + n, " ".join("aabab"[: n % 6] * n)) for n in range(40)]
    docs = documents(spark, [*enumerate(test_texts), *train_rows])
    scored_df = score_documents(docs, col("doc_id") >= 100, SMALL_SAMPLER)
    probs = {
        test_texts[row.doc_id]: 10**row.score
        for row in scored_df.filter("NOT training").collect()
    }
    # Texts of up to two words determine a bigram model: each extra word multiplies by this matrix.
    transitions = [
        [probs[f"{prev} {word}"] / probs[prev] for word in words] for prev in words
    ]
    nonempty_probs = np.array([probs[word] for word in words]) @ np.linalg.inv(
        np.eye(3) - transitions
    )
    assert probs[""] + nonempty_probs.sum() == pytest.approx(1, abs=1e-5)


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS])
def test_log_probabilities_are_zero_without_training_rows(spark, rows):
    config = SamplerConfig(sweeps=1, samples=1, min_shards=2)
    actual = score_documents(documents(spark, rows), lit(False), config).collect()
    assert [(row.n_known, row.base_score, row.score) for row in actual] == [
        (0, 0, 0)
    ] * len(rows)
