"""From raw documents to token ids: drop toxic texts, common lines, copies and benchmark leaks.

``sf_dir`` is a folder with the Parquet tables ``documents``, ``labels`` and ``benchmark``. Each
stage consumes the previous stage's output, and all but the last preserve the input schema.
Null and empty texts pass the filters, count as near duplicates of each other, and yield no tokens.
Identical rows are deduplicated. Texts are never truncated, extra columns pass through the filters
regardless of name, and empty input produces empty output.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <sf_dir> <output>
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit

from arpent.llm.bpe import Tokenizer, encode_and_decode
from arpent.llm.decontamination import drop_contaminated, add_fragments
from arpent.llm.frames import materialize
from arpent.llm.line_dedup import drop_common_lines
from arpent.llm.simhash import drop_near_duplicates
from arpent.llm.tables import VOCABULARY_FILE, read_table, read_training_labels
from arpent.llm.toxicity import drop_toxic, learn_lexicon
from arpent.session import build_session


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a lexicon learned from the labels."""
    return drop_toxic(
        docs, learn_lexicon(docs, read_training_labels(spark, sf_dir, "toxic"))
    )


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines shared by three or more documents, and recompute ``n_chars``."""
    cleaned_df = drop_common_lines(docs, with_counts=False)
    if "n_chars" not in docs.columns:
        return cleaned_df
    return cleaned_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each cluster of near duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, or a fragment left by line deduplication."""
    return drop_contaminated(
        docs, add_fragments(read_table(spark, sf_dir, "benchmark"))
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``token_ids``, ``n_tokens`` and a ``lossless`` round-trip flag."""
    is_lossless = col("decoded") == coalesce("text", lit("")).cast("binary")
    encoded_df = encode_and_decode(docs, Tokenizer.load(VOCABULARY_FILE))
    return encoded_df.select(
        "doc_id", "token_ids", "n_tokens", is_lossless.alias("lossless")
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_common_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each as Parquet in the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("sf_dir", help="the folder of the input tables")
    parser.add_argument("output", help="a new folder for the token ids")
    arguments = parser.parse_args()
    run(build_session("arpent-corpus"), arguments.sf_dir).write.parquet(
        arguments.output
    )
