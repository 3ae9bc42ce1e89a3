from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fechadia.llm import encoding
from fechadia.llm.encoding import WordEncoder, tokenizer_path
from fechadia.llm.token_shards import Shard
from fechadia.llm.token_store import read_manifest, read_token_store, write_token_store
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
)

WORD_LEVEL = "word_bpe_49k.json"
BYTE_LEVEL = "byte_bpe_50k.json"
TEXTS = [
    *EDGE_CASE_TEXTS,
    generate_text(60_000, 0),
    "x" * 20_000,
    *[generate_text(n, n) for n in range(1, 60)],
]


def encode_texts(tokenizer_name, texts):
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        for text in texts
    ]


def read_stored_tokens(spark, path):
    rows = sorted(
        read_token_store(spark, str(path)).collect(), key=lambda row: row.start
    )
    return [
        (row.doc_id, row.start, np.frombuffer(row.ids, "<u4").tolist()) for row in rows
    ]


@pytest.fixture(scope="module")
def word_encoder():
    return WordEncoder(Path(tokenizer_path(WORD_LEVEL)).read_text())


@pytest.mark.parametrize("name, by_word", [(WORD_LEVEL, True), (BYTE_LEVEL, False)])
def test_round_trip_orders_by_doc_id(spark, tmp_path, name, by_word):
    shuffled_df = with_clashing_columns(documents(spark, TEXTS)).repartition(5)
    write_token_store(
        shuffled_df, f"{tmp_path}/a store", tokenizer_path(name), 2, 16, by_word
    )
    token_ids = encode_texts(name, TEXTS)
    offsets = accumulate(map(len, token_ids), initial=0)
    assert read_stored_tokens(spark, tmp_path / "a store") == list(
        zip(range(len(token_ids)), offsets, token_ids)
    )


def test_sequences_are_fixed_length_and_zero_copy(spark, tmp_path):
    path = f"{tmp_path}/store"
    write_token_store(
        documents(spark, TEXTS), path, tokenizer_path(WORD_LEVEL), 2, 128, True
    )
    unpadded_ids, n_sequences = [], 0
    for entry in read_manifest(spark, path).orderBy("shard").collect():
        assert (entry.first_token, entry.first_sequence) == (
            len(unpadded_ids),
            n_sequences,
        )
        buffer = pa.memory_map(f"{path}/shards/{entry.file}").read_buffer()
        shard = Shard(pa.BufferReader(buffer))
        for token_ids, mask in shard:
            assert (len(token_ids), len(mask), token_ids.dtype) == (128, 128, np.uint16)
            for address in (token_ids.ctypes.data, mask.buffers()[1].address):
                assert buffer.address <= address < buffer.address + buffer.size
            unpadded_ids += token_ids[mask.to_pylist()].tolist()
        n_sequences += len(shard)
        assert (
            pa.ipc.open_stream(buffer[8:]).read_all().num_rows
            == entry.n_sequences
            == len(shard)
        )
    assert unpadded_ids == sum(encode_texts(WORD_LEVEL, TEXTS), [])


def test_preserves_duplicate_rows_and_ignores_orphaned_shards(spark, tmp_path):
    corpus_df = documents(spark, ["b", "b", "a", "c"], [7, 7, None, -1])
    write_token_store(corpus_df, f"{tmp_path}/store", tokenizer_path(WORD_LEVEL), 2, 2)
    shard_path = next((tmp_path / "store/shards").iterdir())
    shard_path.with_name("000000-lost.arrow").write_bytes(shard_path.read_bytes())
    a, c, b = encode_texts(WORD_LEVEL, "acb")
    assert read_stored_tokens(spark, tmp_path / "store") == [
        (None, 0, a),
        (-1, 2, c),
        (7, 4, b),
        (7, 6, b),
    ]


def test_writes_empty_table_and_rejects_existing_directory(spark, tmp_path):
    args = documents(spark, []), f"{tmp_path}/store", tokenizer_path(WORD_LEVEL), 2
    write_token_store(*args)
    assert read_stored_tokens(spark, tmp_path / "store") == []
    with pytest.raises(FileExistsError):
        write_token_store(*args)


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.text(
            st.sampled_from(" \n\t'sA1.\u0301\u00a0") | st.characters(codec="utf-8")
        )
    )
)
def test_word_encoding_matches_full_text_encoding(word_encoder, texts):
    token_ids, offsets = word_encoder.encode(pa.array(texts, pa.string()))
    expected = [
        word_encoder.tokenizer.encode(text, add_special_tokens=False).ids
        for text in texts
    ]
    assert [
        token_ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == expected


def test_full_cache_does_not_change_token_ids(word_encoder, monkeypatch):
    monkeypatch.setattr(encoding, "_REMEMBERED_BYTES", 0)
    text = generate_text(900, "unseen")
    for _ in range(2):
        assert [*word_encoder.encode(pa.array([text]))[0], 2] == encode_texts(
            WORD_LEVEL, [text]
        )[0]


def test_word_encoder_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="blanks"):
        WordEncoder(Path(tokenizer_path(BYTE_LEVEL)).read_text())
