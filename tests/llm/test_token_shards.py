"""Test that token IDs round-trip exactly through grammar compression and shards."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallymill.llm.grammar import compress
from tallymill.llm.token_shards import read_documents, read_range, write_token_shards
from tallymill.llm.tokenizing import Encoder, encoder_for
from tallymill.session import settings as session_settings
from tests.llm.corpus import documents, make_edge_case_rows, order_of
from tests.support import assert_same_rows, collect_rows


def get_tokenizer_path(name="word_bpe_49k"):
    return f"{os.environ['TOKENIZER_DIR']}/{name}.json"


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.sampled_from([0, 1, 2**32 - 1]), max_size=30),
    st.integers(1, 20),
    st.data(),
)
def test_grammar_expands_any_range_to_original_tokens(pattern, repeats, data):
    tokens = pattern * repeats
    grammar = compress(np.array(tokens, np.uint32))
    start, stop = (data.draw(st.integers(0, len(tokens) + 2)) for _ in range(2))
    assert grammar.expand().tolist() == tokens
    assert grammar.expand(start, stop).tolist() == tokens[start:stop]


def test_repeated_sequences_compress_to_nested_rules():
    grammar = compress(np.tile(np.arange(100, dtype=np.uint32), 64))
    assert (
        len(grammar.sequence) < 8
        and len(grammar.lefts) < 110
        and grammar.lengths.max() >= 800
    )


@pytest.mark.parametrize("name", ["word_bpe_49k", "byte_bpe_50k"])
def test_word_cache_preserves_token_ids(name):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    texts = [
        "It's 'll  we 've",
        "a <|endoftext|>b",
        "é ́x ΟΔΟΣ İ",
        "a\x85b c\x1cd",
        "",
    ]
    ids, offsets = Encoder(tokenizer.to_str()).encode(
        pa.array(["skipped", *texts * 2])[1:]
    )
    expected = [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts * 2
    ]
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == expected


@settings(max_examples=30, deadline=None, database=None)
@given(
    st.lists(
        st.text(st.characters(max_codepoint=0x4FF) | st.sampled_from(" .,'s")),
        min_size=30,
    )
)
def test_plain_word_fast_path_preserves_token_ids(texts):
    tokenizer_json = Path(get_tokenizer_path()).read_text(encoding="utf-8")
    ids, _ = encoder_for(tokenizer_json).encode(pa.array(texts))
    assert (
        ids.tolist() == Tokenizer.from_str(tokenizer_json).encode(" ".join(texts)).ids
    )


def test_edge_case_rows_round_trip_in_id_order(spark, tmp_path):
    rows = make_edge_case_rows()
    path = f"{tmp_path}/tokens"
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_shards(
            documents(spark, rows), path, get_tokenizer_path(), 1, shard_tokens=2000
        )
    tokenizer = Tokenizer.from_file(get_tokenizer_path())

    def encode_text(text):
        return np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )

    doc_ids, starts, lengths, ids = zip(
        *collect_rows(read_documents(spark, path).orderBy("start"))
    )
    assert_same_rows(
        zip(doc_ids, ids),
        [(doc_id, encode_text(text).tobytes()) for doc_id, text in rows],
    )
    assert list(doc_ids) == sorted(doc_ids, key=order_of)
    assert [4 * length for length in lengths] == list(map(len, ids))
    assert list(starts) == [0, *np.cumsum(lengths)[:-1]]
    chunks = sorted(collect_rows(read_range(spark, path, 1234, 9876)))
    assert b"".join(chunk for _, chunk in chunks) == b"".join(ids)[4 * 1234 : 4 * 9876]
