"""Queries that run each corpus operator on a full table with its production parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    format_string,
    length,
    octet_length,
    sha2,
    size,
)

from arpent.llm.bpe import Tokenizer, encode_and_decode
from arpent.llm.byte_cnn import train_network
from arpent.llm.decontamination import find_leaks
from arpent.llm.line_dedup import drop_common_lines
from arpent.llm.pitman_yor import score_documents
from arpent.llm.quality_rules import evaluate_quality
from arpent.llm.quotes import build_threaded_chats
from arpent.llm.simhash import find_near_duplicate_groups
from arpent.llm.substring_dedup import drop_repeated_spans
from arpent.llm.tables import (
    VOCABULARY_FILE,
    is_held_out,
    in_fold,
    read_table,
    read_training_labels,
)
from arpent.llm.text import null_to_empty
from arpent.llm.toxicity import learn_lexicon


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode each document, returning its token count and hashes of ids and bytes."""
    joined_ids = concat_ws(" ", col("token_ids").cast("array<string>"))
    return encode_and_decode(
        read_table(spark, folder, "documents"), Tokenizer.load(VOCABULARY_FILE)
    ).select(
        "doc_id",
        "n_tokens",
        sha2(joined_ids, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return find_near_duplicate_groups(read_table(spark, folder, "documents")).select(
        "doc_id",
        format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def common_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Drop lines common across the corpus, returning line counts and a hash of the cleaned text."""
    return drop_common_lines(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_lines",
        "n_dropped",
        sha2(null_to_empty("text"), 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a lexicon trained on 80% of the labels."""
    docs = read_table(spark, folder, "documents")
    lexicon = learn_lexicon(docs, read_training_labels(spark, folder, "toxic"))
    return _build_predictions(docs, lexicon.score("text"), threshold=0.5)


def quote_linked_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Render each conversation as a chat transcript, in thread order with quotes removed."""
    return build_threaded_chats(read_table(spark, folder, "conversations"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log probability under a model trained on six of seven folds."""
    scores = score_documents(
        read_table(spark, folder, "documents"), training=~in_fold(2, 7)
    )
    return scores.select(
        "doc_id", (~col("training")).alias("held_out"), *scores.columns[2:]
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find documents that contain a benchmark item, with the item, its similarity and position."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return find_leaks(docs, benchmark).drop("text_hash")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's metrics and whether it passes its language and source thresholds."""
    return evaluate_quality(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        array_join("broken_rules", ",").alias("broken_rules"),
    )


def repeated_span_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Drop long repeated spans, returning byte counts and a hash of the remaining text."""
    n_bytes = octet_length(null_to_empty("text")).cast("bigint")
    return drop_repeated_spans(read_table(spark, folder, "documents")).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept")).alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality with a network trained on 80% of the labels."""
    docs = read_table(spark, folder, "documents")
    network = train_network(docs, read_training_labels(spark, folder, "quality"))
    return _build_predictions(docs, network.score("text"), threshold=0.3)


def _build_predictions(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    scored = docs.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
