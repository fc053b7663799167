"""Tests for the queries on the sample corpus against SQL or Python reference implementations."""

import zlib
from hashlib import sha256

import duckdb
import pytest
import tiktoken

from arpent.llm import expected_sql, queries
from arpent.llm.bpe import Tokenizer
from arpent.llm.frames import materialize
from arpent.llm.splitting import SPLIT_PATTERN
from arpent.llm.tables import VOCABULARY_FILE
from tests.llm.corpus import to_sorted_tuples
from tests.llm.test_simhash import reference_duplicate_groups
from tests.llm.test_substring_dedup import reference_substring_dedup
from tests.support import assert_matches_sql


@pytest.fixture(scope="module")
def folder(samples) -> str:
    return str(samples / "sf0.001")


@pytest.fixture(scope="module")
def database(folder):
    connection = duckdb.connect()
    for name in ("documents", "benchmark", "conversations", "labels"):
        connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
    return connection


@pytest.fixture(scope="module")
def texts(database) -> list[tuple]:
    return database.sql("SELECT doc_id, coalesce(text, '') FROM documents").fetchall()


def digest(data: bytes) -> str:
    return sha256(data).hexdigest()


def test_bpe_round_trip(spark, folder, texts):
    ranks = {
        token: rank for rank, token in enumerate(Tokenizer.load(VOCABULARY_FILE).tokens)
    }
    reference_encoding = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    expected = []
    for doc_id, text in texts:
        token_ids = reference_encoding.encode_ordinary(text)
        serialized_ids = " ".join(map(str, token_ids)).encode()
        expected.append(
            (doc_id, len(token_ids), digest(serialized_ids), digest(text.encode()))
        )
    assert to_sorted_tuples(queries.bpe_round_trip(spark, folder)) == to_sorted_tuples(
        expected
    )


def test_simhash_groups(spark, folder, texts):
    expected = [
        (n, f"{fp % 2**64:016x}", group)
        for n, fp, group in reference_duplicate_groups(texts)
    ]
    assert to_sorted_tuples(queries.simhash_groups(spark, folder)) == to_sorted_tuples(
        expected
    )


def test_common_line_removal(spark, folder, database):
    result = queries.common_line_removal(spark, folder)
    assert_matches_sql(result, database, expected_sql.COMMON_LINE_REMOVAL)


def test_chats_without_quotes_preserve_turn_order(spark, folder, database):
    actual = queries.quote_linked_chats(spark, folder).select("conv_id", "chat")
    assert_matches_sql(actual, database, expected_sql.CHATS_IN_TURN_ORDER)


def test_language_model_beats_unigram_baseline_on_held_out_texts(
    spark, folder, database, texts
):
    expected_folds = [
        (doc_id, zlib.crc32(str(doc_id).encode()) % 7 == 2) for doc_id, _ in texts
    ]
    result = materialize(queries.language_model_scores(spark, folder))
    assert to_sorted_tuples(result.select("doc_id", "held_out")) == to_sorted_tuples(
        expected_folds
    )
    database.register("folds", result.select("doc_id", "held_out").toArrow())
    unigram_df = result.drop("held_out", "score", "perplexity")
    assert_matches_sql(unigram_df, database, expected_sql.UNIGRAM_SCORES)
    model_score, base_score = (
        result.filter("held_out").groupBy().sum("score", "base_score").first()
    )
    assert 0.95 * base_score < model_score < 0


def test_benchmark_leaks(spark, folder, database):
    expected = database.sql(expected_sql.VERBATIM_LEAKS).fetchall()
    actual = queries.benchmark_leaks(spark, folder).select("doc_id", "item_id")
    assert expected and to_sorted_tuples(actual) == to_sorted_tuples(expected)


def test_quality_verdicts(spark, folder, database):
    result = materialize(queries.quality_verdicts(spark, folder))
    assert_matches_sql(
        result.drop("kept", "broken_rules"), database, expected_sql.QUALITY_MEASURES
    )
    labels = dict(database.sql("SELECT doc_id, quality FROM labels").fetchall())
    labelled_rows = [
        row
        for row in result.filter("NOT base_failed").collect()
        if row.doc_id in labels
    ]
    assert sum(row.kept == labels[row.doc_id] for row in labelled_rows) > 0.95 * len(
        labelled_rows
    )


def test_repeated_span_removal(spark, folder, texts):
    sizes = {doc_id: len(text.encode()) for doc_id, text in texts}
    expected = [
        (
            doc_id,
            sizes[doc_id],
            sizes[doc_id] - len(kept_bytes),
            len(spans),
            digest(kept_bytes),
        )
        for doc_id, spans, kept_bytes in reference_substring_dedup(texts, 400)
    ]
    assert to_sorted_tuples(
        queries.repeated_span_removal(spark, folder)
    ) == to_sorted_tuples(expected)
