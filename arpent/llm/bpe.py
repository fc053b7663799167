"""Byte-level BPE encoding and decoding, using longest-match search with backtracking.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is
*compatible*: applying BPE to the pair's concatenated bytes yields the same two tokens. The encoder
tries the longest token at each position and falls back to shorter ones until one is compatible
with the previous token. Dead-end positions are never retried, so the running time is linear in
the length of the text.
"""

import base64
import os
from array import array
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, size

from arpent.llm.batches import to_flat_bytes, lengths_to_offsets, iter_batch_slices
from arpent.llm.splitting import SPLIT_PATTERN, split_texts

_NO_MERGE_RANK = 1 << 29
_CACHE_MAX_ENTRIES = 1_000_000
_CACHE_MAX_KEY_LENGTH = 64
_MAX_BATCH_ROWS = 512
_MAX_BATCH_BYTES = 1 << 21


@dataclass(frozen=True)
class Tokenizer:
    """A BPE vocabulary and its pre-tokenization pattern. A token's id is also its merge rank."""

    tokens: Sequence[bytes]
    pattern: str = SPLIT_PATTERN

    @classmethod
    def load(
        cls, name: str, folder: str | None = None, pattern: str = SPLIT_PATTERN
    ) -> Self:
        """Read a file of ``<base64 token> <rank>`` lines, by default from ``$TOKENIZER_DIR``."""
        with open(
            os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb"
        ) as file:
            vocab = {
                int(rank): base64.b64decode(token)
                for token, rank in map(bytes.split, file)
            }
        if sorted(vocab) != list(range(len(vocab))):
            raise ValueError(f"The ranks in {name} must run from 0 without gaps.")
        if len({token for token in vocab.values() if len(token) == 1}) < 256:
            raise ValueError(f"{name} must have a token for each of the 256 bytes.")
        return cls([vocab[rank] for rank in range(len(vocab))], pattern)

    def encode(self, text: Column | str) -> Column:
        """Encode the full text to ids, without special tokens. Null or empty text gives ``[]``."""

        @arrow_udf("array<int>")
        def bpe_encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoder = Encoder(self)
            return map(encoder.encode_all, _rebatch_by_bytes(batches))

        return bpe_encode(text)

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes. Return null if the array is null or has an unknown id."""

        @arrow_udf("binary")
        def bpe_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            tokens = pa.array(self.tokens, pa.binary())
            return (
                _decode_batch(id_lists, tokens)
                for id_lists in _rebatch_by_rows(batches)
            )

        return bpe_decode(ids)


def encode_and_decode(docs_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add ``token_ids``, their count ``n_tokens`` and the round-trip ``decoded`` bytes to each row.

    Rows are encoded independently and without truncation, regardless of ids, duplicates or length.
    Null or empty text gives no tokens and decodes to empty bytes. Input columns with those three
    names are overwritten, all others are preserved, and empty input gives empty output.
    """

    @arrow_udf("struct<token_ids: array<int>, decoded: binary>")
    def bpe_round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(tokenizer)
        tokens = pa.array(tokenizer.tokens, pa.binary())
        for texts in _rebatch_by_bytes(batches):
            ids = encoder.encode_all(texts)
            decoded = _decode_batch(ids, tokens)
            yield pc.make_struct(ids, decoded, field_names=["token_ids", "decoded"])

    round_trip = bpe_round_trip("text")
    return docs_df.withColumns(
        {
            "token_ids": round_trip.token_ids,
            "n_tokens": size(round_trip.token_ids).cast("bigint"),
            "decoded": round_trip.decoded,
        }
    )


class Encoder:
    """Per-task BPE encoder. Bytes are stored as Latin-1 because the automaton requires strings."""

    def __init__(self, tokenizer: Tokenizer):
        self._pattern = tokenizer.pattern
        self._spellings = [token.decode("latin-1") for token in tokenizer.tokens]
        self._ranks = {
            token_str: rank for rank, token_str in enumerate(self._spellings)
        }
        self._automaton = ahocorasick.Automaton()
        for token_str, rank in self._ranks.items():
            self._automaton.add_word(token_str, (rank, len(token_str)))
        self._automaton.make_automaton()
        self._reach = max(map(len, self._spellings))
        self._tokens_along = _BoundedCache(self._prefix_tokens)
        self._merges = _BoundedCache(self._merge_alone)
        self._compatible = _BoundedCache(self._stay_apart)
        self._packed_ids = _BoundedCache(self._encode_piece)

    def encode_all(self, texts: pa.Array | Sequence[str | None]) -> pa.ListArray:
        """Encode each text to token ids, looking up each distinct piece only once per batch."""
        pieces = split_texts(pa.array(texts, pa.large_string()), self._pattern)
        dict_encoded = pieces.values.dictionary_encode()
        distinct_pieces = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        packed_ids = pa.array(
            [self._packed_ids[piece] for piece in distinct_pieces], pa.large_binary()
        )
        ids, piece_offsets = to_flat_bytes(packed_ids.take(dict_encoded.indices))
        text_offsets = piece_offsets[pieces.offsets.to_numpy()] // 4
        return pa.ListArray.from_arrays(
            text_offsets.astype(np.int32), ids.view(np.int32)
        )

    def _encode_piece(self, piece: bytes) -> bytes:
        piece_str = piece.decode("latin-1")
        token_id = self._ranks.get(piece_str)
        return array(
            "i", self._backtrack(piece_str) if token_id is None else [token_id]
        ).tobytes()

    def _backtrack(self, piece_str: str) -> list[int]:
        compatible = self._compatible
        longest_match = self._automaton.longest_prefix
        # ``candidates`` maps each visited position to the untried tokens that start there.
        ids, position, candidates = [], 0, {}
        while position < len(piece_str):
            if position not in candidates:
                lookahead = piece_str[position : position + self._reach]
                candidates[position] = iter(
                    self._tokens_along[lookahead[: longest_match(lookahead)]]
                )
            for token_id, length in candidates[position]:
                if not ids or compatible[ids[-1], token_id]:
                    ids.append(token_id)
                    position += length
                    break
            else:
                position -= len(self._spellings[ids.pop()])
        return ids

    def _prefix_tokens(self, path: str) -> tuple[tuple[int, int], ...]:
        """Return ``(id, length)`` for each token that is a prefix of ``path``, longest first."""
        matches = (
            self._automaton.get(path[:length], None)
            for length in range(len(path), 0, -1)
        )
        return tuple(filter(None, matches))

    def _stay_apart(self, pair: tuple[int, int]) -> bool:
        """Check whether applying BPE to two tokens' concatenated bytes yields the same two tokens.

        Replays each token's merges, lowest rank first, and returns False if a merge across the
        token boundary takes priority.
        """
        left_steps, right_steps = (
            iter(self._merges[self._spellings[token_id]]) for token_id in pair
        )
        (left_rank, _, left_suffix), (right_rank, right_prefix, _) = next(
            left_steps
        ), next(right_steps)
        while True:
            boundary_rank = self._ranks.get(left_suffix + right_prefix, _NO_MERGE_RANK)
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if right_rank < left_rank:
                right_rank, right_prefix, _ = next(right_steps)
            elif left_rank < _NO_MERGE_RANK:
                left_rank, _, left_suffix = next(left_steps)
            else:
                return (self._ranks[left_suffix], self._ranks[right_prefix]) == pair

    def _merge_alone(self, token_str: str) -> list[tuple[int, str, str]]:
        """Apply BPE to one token and return ``(next rank, first part, last part)`` at each step."""
        parts, steps = list(token_str), []
        while True:
            ranks = [
                self._ranks.get(left + right, _NO_MERGE_RANK)
                for left, right in pairwise(parts)
            ]
            steps.append(
                (min_rank := min(ranks, default=_NO_MERGE_RANK), parts[0], parts[-1])
            )
            if min_rank == _NO_MERGE_RANK:
                return steps
            merge_idx = ranks.index(min_rank)
            parts[merge_idx] += parts.pop(merge_idx + 1)


class _BoundedCache(dict):
    """A cache that computes values on a miss, stores only short keys and is cleared when full."""

    def __init__(self, compute: Callable):
        self._compute = compute

    def __missing__(self, key):
        value = self._compute(key)
        if len(self) >= _CACHE_MAX_ENTRIES:
            self.clear()
        if len(key) <= _CACHE_MAX_KEY_LENGTH:
            self[key] = value
        return value


def _rebatch_by_bytes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    return (
        texts[rows]
        for texts in batches
        for rows in iter_batch_slices(texts, _MAX_BATCH_BYTES)
    )


def _rebatch_by_rows(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        for start in range(0, len(batch), _MAX_BATCH_ROWS):
            yield batch.slice(start, _MAX_BATCH_ROWS)


def _decode_batch(id_lists: pa.ListArray, tokens: pa.BinaryArray) -> pa.BinaryArray:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    token_bytes = tokens.take(pa.array(ids, mask=(ids < 0) | (ids >= len(tokens))))
    offsets = lengths_to_offsets(
        id_lists.value_lengths().fill_null(0).to_numpy()
    ).astype(np.int32)
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets, token_bytes, mask=id_lists.is_null()), b""
    )
