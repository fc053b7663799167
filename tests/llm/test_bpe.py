"""Test that the backtracking encoder matches reference BPE (tiktoken) and round-trips text."""

import base64
import random
import time

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from arpent.llm.bpe import Encoder, Tokenizer, encode_and_decode
from arpent.llm.splitting import SPLIT_PATTERN
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_extra_columns,
)


@pytest.fixture(
    scope="module", params=["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def tokenizer(request):
    return Tokenizer.load(request.param)


@pytest.fixture(scope="module")
def encode(tokenizer):
    encoder = Encoder(tokenizer)
    return lambda text: encoder.encode_all([text])[0].as_py()


@pytest.fixture(scope="module")
def merge(tokenizer):
    ranks = {token: rank for rank, token in enumerate(tokenizer.tokens)}
    reference = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return reference.encode_ordinary


@settings(max_examples=300, deadline=None, database=None)
@given(text=st.text() | st.text("ab e'stn\n\t\x1c\x85 1é=-", max_size=80))
def test_encoding_matches_reference_for_arbitrary_text(encode, merge, text):
    assert encode(text) == merge(text)


def test_encoding_matches_reference_for_all_unicode_scripts(encode, merge):
    characters = map(chr, [*range(0xD800), *range(0xE000, 0x33500)])
    text = "".join(f"{character}'s " for character in characters)
    assert encode(text) == merge(text)


def test_batch_encoding_respects_text_boundaries(tokenizer, merge):
    rng = random.Random(0)
    parts = [*"'''  stmdrvel1!\n\x1c\x85\xa0\u3000é²漢🙂", "'re", "'ll", "'ve"]
    texts = [
        None,
        *("".join(rng.choices(parts, k=rng.randrange(9))) for _ in range(20_000)),
    ]
    assert Encoder(tokenizer).encode_all(texts).to_pylist() == [
        merge(t or "") for t in texts
    ]


def test_supports_custom_split_pattern(tokenizer):
    pattern = r"\p{N}{1,3}|(\p{L})+|[^\p{L}\p{N}]"
    text = "It's 1234567 m² of forêt"
    ranks = {token: rank for rank, token in enumerate(tokenizer.tokens)}
    reference = tiktoken.Encoding(
        "", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    actual = Encoder(Tokenizer(tokenizer.tokens, pattern)).encode_all([None, text, ""])
    assert actual.to_pylist() == [[], reference.encode_ordinary(text), []]


@pytest.mark.parametrize("alphabet", ["a", " ", "=-", "etaoin", "0123456789"])
def test_encodes_long_pretoken_in_linear_time(encode, merge, alphabet):
    text = "".join(random.Random(1).choices(alphabet, k=50_000))
    start_time = time.process_time()
    ids = encode(text)
    assert time.process_time() - start_time < 5
    assert ids == merge(text)


def test_edge_case_rows_round_trip(spark, tokenizer, merge):
    rows = [
        *EDGE_CASE_ROWS,
        (1, generate_text(1, 60_000)),
        (2, "<|endoftext|> is ordinary text"),
    ]
    docs = with_extra_columns(documents(spark, rows), "decoded").withColumn(
        "ids", tokenizer.encode("text")
    )
    actual = encode_and_decode(docs, tokenizer).collect()
    assert len(actual) == len(rows)
    for row in actual:
        assert row.ids == row.token_ids == merge(row.text or "")
        assert row.n_tokens == len(row.ids)
        assert row.decoded == (row.text or "").encode()
    assert encode_and_decode(documents(spark, []), tokenizer).collect() == []


def test_unknown_ids_decode_to_null(spark, tokenizer):
    id_lists = [None, [], [0, 1], [0, None], [-1], [len(tokenizer.tokens)]]
    df = spark.createDataFrame([(ids,) for ids in id_lists], "ids array<int>").coalesce(
        1
    )
    decoded = [row[0] for row in df.select(tokenizer.decode("ids")).collect()]
    assert decoded == [None, b"", b'!"', None, None, None]


def test_rejects_incomplete_vocabulary(tmp_path):
    (tmp_path / "ranks").write_bytes(base64.b64encode(b"a") + b" 0\n")
    with pytest.raises(ValueError, match="256 bytes"):
        Tokenizer.load("ranks", str(tmp_path))
