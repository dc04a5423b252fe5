"""Tests that word caching, grammar compression and storage preserve token ids exactly."""

import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfwise.llm import re_pair, tokenizing
from shelfwise.llm.token_shards import TokenShards, write_token_shards
from tests.compare import rows_of
from tests.llm import corpus

TEXT_FRAGMENTS = [
    *"  \n\n\t\r.,!'a1é×ßж漢😀\xa0 \x85\x1c\0<",
    "the",
    "'s",
    "'ll",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join),
    min_size=1,
    max_size=5,
)


def get_tokenizer_path(name="byte_bpe_50k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def unpack_token_ids(rows):
    sorted_rows = sorted(rows_of(rows), key=lambda row: row["start"])
    return np.frombuffer(
        b"".join(row["token_ids"] for row in sorted_rows), "<u4"
    ).tolist()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_encoding_matches_full_text_encoding(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "CACHE_BYTES", 20_000)
    tokenizer_json = Path(get_tokenizer_path(name)).read_text(encoding="utf-8")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    encoder = tokenizing.Encoder(tokenizer_json)

    @settings(max_examples=400, deadline=None)
    @given(TEXTS)
    @example(["ends in blank lines\n\n", "Next text"])
    def assert_encodings_match(texts):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
            encode(tokenizer, text) for text in texts
        ]

    assert_encodings_match()


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(
            st.lists(st.sampled_from([0, 2, 70_000]), max_size=5), st.integers(1, 40)
        )
    ),
    st.data(),
)
def test_grammar_round_trips_any_token_range(runs, data):
    ids = [token for run, repeats in runs for token in run * repeats] + [2]
    grammar = re_pair.Grammar.from_record(
        re_pair.compress(np.array(ids, np.uint32)).to_record()
    )
    start = data.draw(st.integers(0, len(ids)))
    end = data.draw(st.integers(start, len(ids)))
    assert grammar.expand(start, end).tolist() == ids[start:end]
    assert grammar.expand(0, len(ids)).tolist() == ids


@pytest.mark.parametrize("alphabet, symbol_bytes", [(1, 2), (300, 2), (70_000, 4)])
def test_repeated_sequences_compress_to_nested_rules(alphabet, symbol_bytes):
    ids = np.tile(
        np.random.default_rng(1).permutation(alphabet).astype(np.uint32),
        700_000 // alphabet,
    )
    grammar = re_pair.compress(ids)
    assert grammar.sequence.itemsize == symbol_bytes
    assert (
        len(grammar.sequence) + grammar.rules.size < len(ids) / 3
        and grammar.rules.max() >= alphabet
    )
    assert np.array_equal(
        grammar.lengths[alphabet:], grammar.lengths[grammar.rules].sum(axis=1)
    )
    assert np.array_equal(grammar.expand(0, len(ids)), ids)


def test_shards_store_edge_case_rows_in_order_and_support_range_reads(spark, tmp_path):
    rng = random.Random(19)
    rows = corpus.with_edge_case_rows(
        corpus.numbered(
            corpus.generate_text(rng, rng.randrange(1, 200), 50) for _ in range(60)
        )
    )
    write_token_shards(
        corpus.make_dataframe(spark, rows),
        str(tmp_path),
        get_tokenizer_path(),
        7,
        shard_text_bytes=2_000,
    )
    shards = TokenShards(spark, str(tmp_path))
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    rows.sort(key=lambda row: (row[0] is not None, row[0] or 0, row[1] or ""))
    ids = [token for _, text in rows for token in [*encode(tokenizer, text), 7]]

    documents = sorted(rows_of(shards.documents()), key=lambda row: row["start"])
    assert shards.index.count() > 10
    assert [row["doc_id"] for row in documents] == [doc_id for doc_id, _ in rows]
    assert all(
        unpack_token_ids([row]) == ids[row["start"] : row["start"] + row["n_tokens"]]
        for row in documents
    )
    assert unpack_token_ids(documents) == ids
    for start, end in [(5, 6), (9_000, 14_000), (len(ids) - 3, len(ids) + 10), (8, 8)]:
        assert unpack_token_ids(shards.tokens(start, end)) == ids[start:end]
