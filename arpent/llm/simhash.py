"""Near-duplicate detection using SimHash and a meet-in-the-middle search.

Two fingerprints within a given Hamming distance share a variant within half that distance of both.
Each distinct fingerprint is therefore exploded into its half-radius Hamming ball, and fingerprints
that collide on a variant are verified as candidate pairs. Exact duplicates share a fingerprint and
are exploded only once, so the number of fingerprints per variant is bounded by the ball size.
"""

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    concat_ws,
    explode,
    first,
    get,
    greatest,
    isnull,
    lit,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from arpent.llm.components import connected_components
from arpent.llm.frames import integer_array, row_key, materialize, apply_findings
from arpent.llm.text import lower_ascii, words

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)
_ROWS_PER_CHUNK = 256


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``fingerprint`` and ``component_id`` for each input row.

    Fingerprints are connected if they differ in at most ``max_distance`` bits, and ``component_id``
    is the smallest id in the connected component. It is null only if all those ids are null.
    Null texts and texts without words have fingerprint zero and are matched like any other. Tied
    bits are set to zero. Texts are never truncated, duplicate rows are all returned, other columns
    are ignored, and empty input returns an empty result.
    """
    return _assign_duplicate_groups(docs, shingle_words, max_distance).select(
        "doc_id", "text_hash", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate to one row with the smallest id per group, preserving all columns."""
    grouped = _assign_duplicate_groups(docs, shingle_words, max_distance)
    canonical_keys = materialize(
        grouped.select("first.doc_id", "first.text_hash").distinct()
    )

    def filter_canonical(df: DataFrame, canonical_match: Column) -> DataFrame:
        return df.filter(canonical_match.isNotNull())

    canonical_docs = apply_findings(docs, canonical_keys, filter_canonical)
    if (
        grouped.groupBy("doc_id", "text_hash")
        .count()
        .filter(col("count") > 1)
        .isEmpty()
    ):
        return canonical_docs
    return canonical_docs.dropDuplicates(["doc_id", "text"])


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return ``(doc_id, text_hash, fingerprint)`` by bitwise majority vote over shingle hashes.

    ASCII letters are lowercased and shingles are hashed with XXH64. Repeated shingles count each
    time, and a text shorter than ``shingle_words`` is treated as a single shingle.
    """
    tokens = col("tokens")
    starts = sequence(lit(0), greatest(size(tokens) - shingle_words, lit(0)))

    def hash_shingle(start: Column) -> Column:
        shingle_tokens = (
            get(tokens, start + offset) for offset in range(shingle_words)
        )
        return xxhash64(concat_ws(" ", *shingle_tokens))

    return (
        docs.select(*row_key(), words(lower_ascii(col("text"))).alias("tokens"))
        .withColumn("hashes", when(size(tokens) > 0, transform(starts, hash_shingle)))
        .drop("tokens")
        .mapInArrow(
            _compute_simhash_batches,
            "doc_id bigint, text_hash bigint, fingerprint bigint",
        )
    )


def find_hamming_edges(
    distinct_fingerprints: DataFrame, max_distance: int
) -> DataFrame:
    """Return verified ``(fingerprint, hub)`` edges connecting fingerprints within ``max_distance``.

    Each fingerprint is paired only with the one nearest to their shared variant. This preserves
    connectivity: if a variant lies between two fingerprints, any fingerprint nearer to it than both
    is within ``max_distance`` of both.
    """
    if not 0 <= max_distance <= 6:
        raise ValueError(
            "max_distance must be 0 to 6; larger balls have over 600,000 variants."
        )
    masks = [
        sum(1 << bit for bit in bits)
        for n_flips in range((max_distance + 1) // 2 + 1)
        for bits in combinations(range(64), n_flips)
    ]
    signed_masks = np.array(masks, np.uint64).view(np.int64).tolist()
    exploded_mask = explode(integer_array(signed_masks)).alias("mask")
    fingerprint = col("fingerprint")
    mask = col("mask")
    variant = col("variant")
    variants = distinct_fingerprints.select(fingerprint, exploded_mask).select(
        fingerprint.bitwiseXOR(mask).alias("variant"), mask
    )
    nearest_mask = first(mask).over(
        Window.partitionBy(variant).orderBy(bit_count(mask), mask)
    )
    candidate_pairs = variants.select(
        variant.bitwiseXOR(mask).alias("fingerprint"),
        variant.bitwiseXOR(nearest_mask).alias("hub"),
    )
    return candidate_pairs.filter(
        bit_count(fingerprint.bitwiseXOR(col("hub"))).between(1, max_distance)
    )


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's fingerprint and the canonical row (``first``) of its group."""
    fingerprints = materialize(compute_fingerprints(docs, shingle_words))
    sort_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", "text_hash")
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    components = connected_components(
        find_hamming_edges(distinct_fingerprints, max_distance)
    )
    with_roots = materialize(
        distinct_fingerprints.join(
            components, col("fingerprint") == col("node"), "left"
        ).select("fingerprint", "first", coalesce("root", "fingerprint").alias("root"))
    )
    canonical_rows = materialize(
        with_roots.groupBy("root").agg(F.min("first").alias("first"))
    )
    return fingerprints.join(
        materialize(with_roots.drop("first").join(canonical_rows, "root")),
        "fingerprint",
    )


def _compute_simhash_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_CHUNK):
            chunk = batch.slice(start, _ROWS_PER_CHUNK)
            n_hashes = chunk["hashes"].value_lengths().fill_null(0).to_numpy()
            bin_offsets = np.repeat(256 * np.arange(len(chunk)), n_hashes)
            histograms = (
                np.bincount(
                    bin_offsets + byte_values, minlength=256 * len(chunk)
                ).reshape(-1, 256)
                for byte_values in chunk["hashes"]
                .flatten()
                .to_numpy()
                .view(np.uint8)
                .reshape(-1, 8)
                .T
            )
            majority_bits = (
                2 * np.hstack([hist @ _BYTE_TO_BITS for hist in histograms])
                > n_hashes[:, None]
            )
            fingerprints = np.packbits(majority_bits, bitorder="little").view(np.int64)
            yield chunk.drop_columns("hashes").append_column(
                "fingerprint", pa.array(fingerprints)
            )
