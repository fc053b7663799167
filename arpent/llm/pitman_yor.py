"""Score documents with a hierarchical Pitman-Yor bigram model (Teh, 2006) fit on the same corpus.

In Chinese restaurant process terms, each context word has a restaurant whose customers are the
tokens that follow it. Each of its tables adds a customer to the shared root restaurant, whose base
distribution is uniform.

No words or bigrams are pruned, so the model grows with the corpus and stays distributed. Bigrams
are hash-partitioned into shards, which avoids skew from frequent contexts. In each Gibbs sweep,
every shard resamples its bigrams' table counts given the previous totals. Each word's home shard
then aggregates the new totals, resamples the word's root table count, and sends the totals back.
Scores average the predictions of the last few samples.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from math import log10
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    try_element_at,
    xxhash64,
)

from arpent.llm.batches import (
    hash_pairs,
    hash_words,
    iter_batch_slices,
    find_run_starts,
    splitmix64,
)
from arpent.llm.frames import MAX_BUCKETS, integer_array, materialize, write_buckets
from arpent.llm.parcels import argsort_by_shard, pack_by_shard, pack, unpack, unpack_all
from arpent.llm.seating import PitmanYorParams
from arpent.llm.text import WHITE_SPACE
from arpent.storage.scratch import new_scratch_path

_IS_WORD_BYTE = np.array([chr(byte) not in WHITE_SPACE for byte in range(256)])
# Token 0 marks end of text and is also the first word's context. Word hashes have the top bit set.
_END, _HASHED = 0, np.uint64(1 << 63)
_MAX_SHORT_CODES = 1 << 22
_BLOCK_BYTES = 1 << 23
# Logarithms are summed in fixed point so that results do not depend on summation order.
_FIXED_POINT_SCALE = 2.0**32

_SHARD_SCHEMA = "shard bigint, words binary, pairs binary, requests bigint"
_REPLY_SCHEMA = "shard bigint, sender bigint, parcel binary, root_customers bigint, root_tables bigint"
_DOC_METADATA_FIELD = (
    "roster array<struct<doc_id: bigint, training: boolean, n_tokens: bigint>>"
)
_DOC_TOTALS_SCHEMA = "doc_id bigint, training boolean, n_tokens bigint, n_known bigint, counts double, cost double"


@dataclass(frozen=True)
class SamplerConfig:
    """Hyperparameters of both model levels, and the number of Gibbs sweeps to run and average."""

    contexts: PitmanYorParams = PitmanYorParams(discount=0.75, strength=1.0)
    root: PitmanYorParams = PitmanYorParams(discount=0.7, strength=100.0)
    sweeps: int = 4
    samples: int = 3
    seed: int = 0
    tokens_per_shard: int = 2_500_000
    min_shards: int = 16


def score_documents(
    docs: DataFrame, training: Column, config: SamplerConfig = SamplerConfig()
) -> DataFrame:
    """Train on the rows where ``training`` is true, then score every row.

    Text is split on whitespace, ASCII-lowercased and hashed to 63 bits per word, and an
    end-of-text token is appended. A null or empty text has only that token. Duplicate rows are
    each trained on and returned. With no training rows, every token has probability 1. Texts are
    never truncated, other columns are ignored, and empty input produces empty output.

    Returns ``doc_id``, ``training``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, the log10 probabilities ``base_score`` (unigram model with add-one smoothing)
    and ``score``, and ``perplexity``.
    """
    if not 1 <= config.samples <= config.sweeps:
        raise ValueError("At least one sweep must be averaged, and at most all.")
    is_training = coalesce(training, lit(False)).alias("training")
    texts = docs.select(col("doc_id").cast("bigint"), is_training, "text")
    corpus = _count_vocabulary(texts, config)
    shards_df = _count_pairs(texts, corpus)
    states = [_run_gibbs_sweep(shards_df, corpus, None)]
    for _ in range(config.sweeps):
        states.append(_run_gibbs_sweep(shards_df, corpus, states[-1]))

    doc_totals = _lookup_pair_scores(
        texts, shards_df, corpus, states[-config.samples - 1 :]
    )
    log_normalizer = log10(corpus.train_tokens + corpus.train_words + 1)
    return doc_totals.select(
        "doc_id",
        "training",
        "n_tokens",
        "n_known",
        lit(corpus.train_tokens).cast("bigint").alias("train_tokens"),
        (col("counts") - col("n_tokens") * log_normalizer).alias("base_score"),
        (0 - col("cost")).alias("score"),
        F.pow(10.0, col("cost") / col("n_tokens")).alias("perplexity"),
    )


class _RootTotals(NamedTuple):
    """Customer and table counts of the root restaurant after a sweep."""

    sweep: int
    customers: int
    tables: int


class _SweepState(NamedTuple):
    """Sampler state after a sweep: the word totals sent to each shard, and the root totals."""

    replies: DataFrame
    root: _RootTotals


class _WordTotals(NamedTuple):
    """Customer and table counts for each word in a shard, both as a context and in the root."""

    customers: np.ndarray
    tables: np.ndarray
    root_customers: np.ndarray
    root_tables: np.ndarray


@dataclass(frozen=True)
class _CorpusContext:
    """Configuration and corpus statistics shared by all tasks.

    ``short_codes`` dictionary-encodes frequent words, solely to reduce payload size.
    """

    sampler: SamplerConfig
    shards: int
    train_tokens: int
    train_words: int
    short_codes: Broadcast

    def random(self, *stream_key: int) -> np.random.Generator:
        """Return a generator seeded by ``stream_key``, so that task retries are deterministic."""
        return np.random.default_rng([self.sampler.seed, *stream_key])

    def pair_parcels(
        self, batches: Iterator[pa.RecordBatch], by_text: bool
    ) -> Iterator[tuple]:
        """Yield each block's document metadata and payloads of ``(context, word, tag, count)``.

        The tag is the document's index in its block if ``by_text``, otherwise its training flag.
        """
        frequent_words = pd.Index(self.short_codes.value)
        for block in _iter_blocks(batches):
            hashes, tokens, lengths = _tokenize(block["text"])
            short_codes = frequent_words.get_indexer(hashes)
            codes = np.where(short_codes >= 0, short_codes.astype(np.uint64), hashes)
            codes, ranks = np.unique(codes, return_inverse=True)
            tokens = ranks[tokens]
            tags = (
                np.arange(len(block)) if by_text else _flags_to_numpy(block["training"])
            )
            shape = (len(codes), len(codes), len(block) + 1)
            triples = (np.roll(tokens, 1), tokens, np.repeat(tags, lengths))
            keys = np.ravel_multi_index(triples, shape)
            keys, counts = np.unique(keys, return_counts=True)
            contexts, words, tags = np.unravel_index(keys, shape)
            records = [codes[contexts], codes[words], tags, counts]
            doc_metadata = block.drop_columns("text").append_column(
                "n_tokens", pa.array(lengths)
            )
            yield doc_metadata, pack_by_shard(
                hash_pairs(*records[:2]) % self.shards, records
            )


class _Shard:
    """The bigrams of one shard. Bigrams not seen in training are included with zero customers."""

    def __init__(self, row: pa.Table, corpus: _CorpusContext):
        self.corpus = corpus
        self.number = row["shard"][0].as_py()
        (self.words,) = unpack(row["words"][0].as_py())
        self.contexts, self.dishes, self.customers = unpack(
            row["pairs"][0].as_py()
        ).view(np.int64)
        self.homes = splitmix64(self.words) % corpus.shards

    def totals(self, replies: pa.Table) -> _WordTotals:
        """Decode the replies to :meth:`report`, which omit word ids but preserve word order."""
        columns, _ = unpack_all(replies.sort_by("sender")["parcel"])
        totals = np.empty(columns.shape, np.int64)
        totals[:, argsort_by_shard(self.homes)] = columns
        return _WordTotals(*totals)

    def opening(self, totals: _WordTotals, root: _RootTotals) -> np.ndarray:
        """Return the new-table weight for each bigram."""
        config = self.corpus.sampler
        new_table_weight = config.root.opening(
            root.tables, 1 / (self.corpus.train_words + 1)
        )
        root_counts = (totals.root_customers, totals.root_tables)
        parent_probs = config.root.predict(
            *root_counts, new_table_weight, root.customers
        )
        return config.contexts.opening(
            totals.tables[self.contexts], parent_probs[self.dishes]
        )

    def reseat(self, new_table_weights: np.ndarray, sweep: int) -> np.ndarray:
        """Resample each bigram's table count for the sweep after ``sweep``."""
        rng = self.corpus.random(0, sweep, self.number)
        return self.corpus.sampler.contexts.reseat(
            self.customers, new_table_weights, rng
        )

    def report(
        self, replies: pa.Table | None = None, root: _RootTotals | None = None
    ) -> pa.Table:
        """Resample table counts and emit partial sums for each word's home shard.

        Without ``root``, table counts are initialized to typical values instead of resampled.
        """
        if root is None:
            tables = np.ceil(self.customers**self.corpus.sampler.contexts.discount)
        else:
            tables = self.reseat(self.opening(self.totals(replies), root), root.sweep)
        keyed_counts = [
            (self.contexts, self.customers),
            (self.contexts, tables),
            (self.dishes, tables),
        ]
        partial_sums = [
            np.bincount(ids, n, len(self.words)).astype(np.int64)
            for ids, n in keyed_counts
        ]
        messages = pa.table(pack_by_shard(self.homes, [self.words, *partial_sums]))
        return messages.append_column("sender", pa.repeat(self.number, len(messages)))

    def answer(self, mail: pa.Table, roots: Sequence[_RootTotals]) -> pa.Table:
        """Sum the score terms of this shard's bigrams for each document in each request."""
        prob_sums, tables = 0, None
        for root in roots:
            totals = self.totals(mail.filter(pc.field("sweep") == root.sweep))
            new_table_weights = self.opening(totals, root)
            if tables is not None:
                context_totals = totals.customers[self.contexts]
                params = self.corpus.sampler.contexts
                prob_sums += params.predict(
                    self.customers, tables, new_table_weights, context_totals
                )
            if root != roots[-1]:
                tables = self.reseat(new_table_weights, root.sweep)
        # Every token has a successor, so a word's unigram count equals its count as a context.
        unigram_counts = totals.customers[self.dishes]
        costs = np.maximum(-np.log10(prob_sums / (len(roots) - 1)), 0)
        terms = [
            unigram_counts > 0,
            np.log10(unigram_counts + 1) * _FIXED_POINT_SCALE,
            costs * _FIXED_POINT_SCALE,
        ]

        vocab = pd.Index(self.words)
        pair_keys = self.contexts * len(self.words) + self.dishes
        requests = mail.filter(pc.field("sweep").is_null())
        responses = []
        for payload in requests["parcel"]:
            contexts, words, doc_indices, counts = unpack(payload.as_py())
            lookup_keys = vocab.get_indexer(contexts) * len(vocab) + vocab.get_indexer(
                words
            )
            pair_indices, doc_indices = pair_keys.searchsorted(
                lookup_keys
            ), doc_indices.view(np.int64)
            unique_docs = np.flatnonzero(np.bincount(doc_indices))
            sums = (
                np.rint(
                    np.bincount(doc_indices, term[pair_indices] * counts)[unique_docs]
                )
                for term in terms
            )
            responses.append(pack(unique_docs, *sums))
        request_metadata = requests.select(["sender", "roster"])
        return request_metadata.append_column(
            "parcel", pa.array(responses, pa.binary())
        )


def _count_vocabulary(texts: DataFrame, config: SamplerConfig) -> _CorpusContext:
    word_counts = texts.mapInArrow(
        _count_words, "word bigint, seen bigint, trained bigint"
    )
    word_counts = materialize(
        word_counts.groupBy("word").agg(
            *(F.sum(c).alias(c) for c in ("seen", "trained"))
        )
    )
    totals = word_counts.agg(
        F.sum("seen"), F.sum("trained"), count_if(col("trained") > 0)
    ).first()
    total_tokens, train_tokens, train_words = (total or 0 for total in totals)
    # At most _MAX_SHORT_CODES words can exceed this threshold, which bounds the dictionary size.
    is_frequent = (col("seen") > max(total_tokens / _MAX_SHORT_CODES, 1)) & (
        col("word") != _END
    )
    sort_keys = [("seen", "descending"), ("word", "ascending")]
    frequent_words = word_counts.where(is_frequent).toArrow().sort_by(sort_keys)
    short_codes = np.append(_END, frequent_words["word"].to_numpy()).view(np.uint64)
    num_shards = max(config.min_shards, total_tokens // config.tokens_per_shard + 1)
    broadcast_codes = texts.sparkSession.sparkContext.broadcast(short_codes)
    return _CorpusContext(
        config, num_shards, train_tokens, train_words, broadcast_codes
    )


def _count_pairs(texts: DataFrame, corpus: _CorpusContext) -> DataFrame:
    """Count bigrams into one row per shard, bucketed so that sweeps do not shuffle them."""

    def pack_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch(packed)
            for _, packed in corpus.pair_parcels(batches, by_text=False)
        )

    payloads_df = texts.mapInArrow(pack_pairs, "shard bigint, parcel binary")
    by_shard = payloads_df.repartition(corpus.shards, "shard").groupBy("shard")
    merged_df = by_shard.applyInArrow(_merge_shard_messages, _SHARD_SCHEMA)
    path = new_scratch_path(texts.sparkSession, "pairs")
    return write_buckets(merged_df, path, "shard", min(corpus.shards, MAX_BUCKETS))


def _run_gibbs_sweep(
    shards_df: DataFrame, corpus: _CorpusContext, prev_state: _SweepState | None
) -> _SweepState:
    by_shard = shards_df.groupBy("shard")
    schema = "shard bigint, parcel binary, sender bigint"
    if prev_state is None:
        root = _RootTotals(-1, 0, corpus.train_words)
        partial_sums = by_shard.applyInArrow(
            lambda row: _Shard(row, corpus).report(), schema
        )
    else:
        root = prev_state.root
        partial_sums = by_shard.cogroup(
            prev_state.replies.groupBy("shard")
        ).applyInArrow(
            lambda row, replies: _Shard(row, corpus).report(replies, root), schema
        )
    by_home_shard = partial_sums.groupBy("shard")
    replies = materialize(
        by_home_shard.applyInArrow(
            lambda mail: _resample_root(mail, corpus, root), _REPLY_SCHEMA
        )
    )
    totals = replies.agg(F.sum("root_customers"), F.sum("root_tables")).first()
    return _SweepState(
        replies, _RootTotals(root.sweep + 1, *(total or 0 for total in totals))
    )


def _lookup_pair_scores(
    texts: DataFrame,
    shards_df: DataFrame,
    corpus: _CorpusContext,
    states: Sequence[_SweepState],
) -> DataFrame:
    """Look up each document's bigrams in their shards and sum the scores per document.

    A shard skewed by a hot bigram is replicated, and its requests are salted across the replicas.
    """
    max_requests = 2 * corpus.sampler.tokens_per_shard
    skewed_shards = shards_df.where(col("requests") > max_requests)
    replica_counts = dict(
        skewed_shards.select("shard", ceil(col("requests") / max_requests)).collect()
    )
    replicas_by_shard = map_from_arrays(
        integer_array(replica_counts), integer_array(replica_counts.values())
    )
    num_replicas = coalesce(try_element_at(replicas_by_shard, "shard"), lit(1))

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base_id = TaskContext.get().partitionId() << 32
        for block_id, (doc_metadata, packed) in enumerate(
            corpus.pair_parcels(batches, by_text=True), base_id
        ):
            num_rows = len(packed["shard"])
            metadata_col = pa.ListArray.from_arrays(
                [0] + [len(doc_metadata)] * num_rows, doc_metadata.to_struct_array()
            )
            yield pa.record_batch(
                packed
                | {"sender": pa.repeat(block_id, num_rows), "roster": metadata_col}
            )

    # Sort so that a retried task produces the same blocks.
    sorted_texts = texts.sortWithinPartitions("doc_id", "training", "text")
    requests = sorted_texts.mapInArrow(
        build_requests,
        f"shard bigint, parcel binary, sender bigint, {_DOC_METADATA_FIELD}",
    )
    replies = reduce(
        DataFrame.unionByName,
        (state.replies.withColumn("sweep", lit(state.root.sweep)) for state in states),
    )
    replica_id = explode(sequence(lit(0), num_replicas - 1))
    messages_df = replies.withColumn("copy", replica_id).unionByName(
        requests.withColumn("copy", pmod(xxhash64("sender"), num_replicas)),
        allowMissingColumns=True,
    )
    roots = [state.root for state in states]
    partial_scores = (
        shards_df.withColumn("copy", replica_id)
        .groupBy("shard", "copy")
        .cogroup(messages_df.groupBy("shard", "copy"))
        .applyInArrow(
            lambda row, messages: _Shard(row, corpus).answer(messages, roots),
            f"sender bigint, {_DOC_METADATA_FIELD}, parcel binary",
        )
    )
    return partial_scores.groupBy("sender").applyInArrow(
        _sum_document_scores, _DOC_TOTALS_SCHEMA
    )


def _iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_batch_slices(batch["text"], _BLOCK_BYTES)
    )


def _flags_to_numpy(flags: pa.Array) -> np.ndarray:
    return flags.cast(pa.int64()).to_numpy()


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct token hashes, each token's index into them, and per-text token counts."""
    words = hash_words(pc.ascii_lower(texts), _IS_WORD_BYTE)
    tokens, vocab = pd.factorize(
        np.insert(words.hashes | _HASHED, words.offsets[1:], _END)
    )
    return vocab, tokens, np.diff(words.offsets) + 1


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in _iter_blocks(batches):
        vocab, tokens, lengths = _tokenize(block["text"])
        train_counts = np.bincount(
            tokens, np.repeat(_flags_to_numpy(block["training"]), lengths)
        )
        columns = [
            vocab.view(np.int64),
            np.bincount(tokens),
            train_counts.astype(np.int64),
        ]
        yield pa.record_batch(columns, ["word", "seen", "trained"])


def _merge_shard_messages(mail: pa.Table) -> pa.Table:
    records, _ = unpack_all(mail["parcel"])
    word_ids, vocab = pd.factorize(records[:2].ravel(), sort=True)
    contexts, words = word_ids.reshape(2, -1)
    order = np.argsort(contexts * len(vocab) + words, kind="stable")
    contexts, words = contexts[order], words[order]
    run_starts = find_run_starts(contexts, words)
    train_counts = np.add.reduceat((records[2] * records[3])[order], run_starts)
    return pa.table(
        {
            "shard": mail["shard"][:1],
            "words": [pack(vocab)],
            "pairs": [pack(contexts[run_starts], words[run_starts], train_counts)],
            "requests": [int(records[3].sum())],
        }
    )


def _resample_root(
    mail: pa.Table, corpus: _CorpusContext, root: _RootTotals
) -> pa.Table:
    """Aggregate the partial sums for a home shard's words and resample their root table counts."""
    records, sizes = unpack_all(mail["parcel"])
    word_ids, vocab = pd.factorize(records[0], sort=True)
    totals = [
        np.bincount(word_ids, column.astype(np.float64)).astype(np.int64)
        for column in records[1:]
    ]
    params = corpus.sampler.root
    new_table_weights = np.full(
        len(vocab), params.opening(root.tables, 1 / (corpus.train_words + 1))
    )
    rng = corpus.random(1, root.sweep + 1, mail["shard"][0].as_py())
    totals = _WordTotals(*totals, params.reseat(totals[2], new_table_weights, rng))
    is_first_row = np.arange(len(mail)) == 0
    word_ids_by_sender = np.split(word_ids, np.cumsum(sizes)[:-1])
    return pa.table(
        {
            "shard": mail["sender"],
            "sender": mail["shard"],
            "parcel": [
                pack(*(total[ids] for total in totals)) for ids in word_ids_by_sender
            ],
            "root_customers": is_first_row * totals.root_customers.sum(),
            "root_tables": is_first_row * totals.root_tables.sum(),
        }
    )


def _sum_document_scores(answers: pa.Table) -> pa.Table:
    doc_metadata = pa.Table.from_struct_array(pc.list_flatten(answers["roster"]))
    doc_indices, *terms = unpack_all(answers["parcel"])[0].view(np.int64)
    sums = np.zeros((len(terms), len(doc_metadata)), np.int64)
    for total, term in zip(sums, terms):
        np.add.at(total, doc_indices, term)
    score_columns = {
        "n_known": sums[0],
        "counts": sums[1] / _FIXED_POINT_SCALE,
        "cost": sums[2] / _FIXED_POINT_SCALE,
    }
    return pa.table(
        dict(zip(doc_metadata.column_names, doc_metadata.columns)) | score_columns
    )
