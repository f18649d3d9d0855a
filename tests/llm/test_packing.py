"""Tests for tokenization, chunking and sequence packing."""

import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    prose,
    read_pandas_table,
)
from tillhouse.llm import tokens
from tillhouse.llm.packing import (
    BestFitPacker,
    assemble_sequences,
    tokenize_and_chunk,
    pack_pieces,
)
from tillhouse.llm.queries import TOKENIZER_FILE, packed_pieces
from tillhouse.llm.tokens import Encoder

TEXT_FRAGMENTS = [
    "a",
    "B",
    "'s",
    " ",
    "\n",
    "\x1c",
    "\xa0",
    "\u0301",
    "Σ",
    "İ",
    "7",
    "?!",
    "<|endoftext|>",
    "数",
    "\x00",
]


def vocabulary(filename=TOKENIZER_FILE):
    return Path(os.environ["TOKENIZER_DIR"], filename)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(str(vocabulary()))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return Encoder(vocabulary().read_text(encoding="utf-8"))


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join)
        | st.text(max_size=20),
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, ids_of, texts):
    ids, counts = encoder.encode(pa.array(texts, pa.string()))
    assert encoder.by_word and counts.tolist() == [len(ids_of(text)) for text in texts]
    assert ids.tolist() == sum(map(ids_of, texts), [])


def test_word_cache_eviction_does_not_change_token_ids(ids_of, monkeypatch):
    monkeypatch.setattr(tokens, "_SLOTS", 64)
    encoder = Encoder(vocabulary().read_text(encoding="utf-8"))
    long_word = "k" * 24
    for text in (
        f"{prose(100, seed)} {long_word} {long_word}{seed} 1,2,3,4,5,6,7,8"
        for seed in range(4)
    ):
        assert encoder.encode(pa.array([text]))[0].tolist() == ids_of(text)


def test_whitespace_preserving_tokenizer_encodes_full_texts():
    path = vocabulary("byte_bpe_50k.json")
    text = "two  spaces\n"
    ids, _ = Encoder(path.read_text(encoding="utf-8")).encode(pa.array([text]))
    assert (
        ids.tolist()
        == Tokenizer.from_file(str(path)).encode(text, add_special_tokens=False).ids
    )


@settings(deadline=None)
@given(st.sampled_from([1, 7, 16]), st.lists(st.integers(0, 99)))
def test_packer_places_each_chunk_in_best_fit_sequence(capacity, raw_lengths):
    packer = BestFitPacker(capacity)
    sequence_lengths = {}
    for length in (1 + raw_length % capacity for raw_length in raw_lengths):
        sequence_id, offset = packer.place(length)
        candidate_offsets = [
            used for used in sequence_lengths.values() if used + length <= capacity
        ]
        assert (
            offset
            == sequence_lengths.get(sequence_id, 0)
            == max(candidate_offsets, default=0)
        )
        sequence_lengths[sequence_id] = offset + length


def test_packer_rejects_chunk_exceeding_capacity():
    with pytest.raises(ValueError, match="fits no sequence"):
        BestFitPacker(8).place(9)


def test_packing_covers_export_documents_exactly_with_little_padding(
    spark, medium_export, ids_of
):
    chunks_pdf = packed_pieces(spark, str(medium_export)).toPandas()
    expected = []
    for document in read_pandas_table(medium_export, "documents").itertuples():
        ids = np.array([*ids_of(document.text), 1], "<u4")
        for start in range(0, len(ids), 2048):
            chunk = ids[start : start + 2048]
            expected.append(
                [document.doc_id, start, len(chunk), zlib.crc32(chunk), len(ids)]
            )
    assert sorted(chunks_pdf.iloc[:, :5].to_numpy().tolist()) == sorted(expected)

    chunks_pdf = chunks_pdf.sort_values(["sequence_id", "offset"])
    end_offsets = chunks_pdf.groupby("sequence_id").length.cumsum()
    assert (
        end_offsets - chunks_pdf.length == chunks_pdf.offset
    ).all() and end_offsets.max() == 2048
    assert chunks_pdf.length.sum() / (2048 * chunks_pdf.sequence_id.nunique()) > 0.99


def test_edge_case_rows_round_trip_through_assembled_sequences(spark, ids_of):
    chunks_df = tokenize_and_chunk(
        create_documents_df(spark, EDGE_CASE_ROWS, "length", "ids"),
        vocabulary(),
        end_id=1,
        capacity=512,
    )
    packed_df = pack_pieces(
        chunks_df.selectExpr("*", "'stale' AS offset"), capacity=512, shard_pieces=100
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df, 0, 512).collect()
    }
    actual = [
        (
            row.doc_id,
            row.start,
            sequences[row.sequence_id][row.offset : row.offset + row.length].tolist(),
        )
        for row in packed_df.collect()
    ]
    documents = [(doc_id, [*ids_of(text), 1]) for doc_id, text in EDGE_CASE_ROWS]
    expected = [
        (doc_id, start, ids[start : start + 512])
        for doc_id, ids in documents
        for start in range(0, len(ids), 512)
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert len({sequence_id >> 32 for sequence_id in sequences}) > 3


def test_sequences_are_padded_unless_length_is_a_power_of_two(spark):
    chunks = [
        (0, 0, 3, b"\7\0\0\0" * 3),
        (0, 3, 1, b"\1\0\0\0"),
        (1, 0, 6, b"\7\0\0\0" * 6),
    ]
    packed_df = spark.createDataFrame(
        chunks, ["sequence_id", "offset", "length", "ids"]
    )
    sequences_df = assemble_sequences(packed_df, pad_id=9, capacity=8)
    assert [
        (np.frombuffer(ids, "<u4").tolist(), *rest)
        for _, ids, *rest in collect_sorted_rows(sequences_df)
    ] == [
        ([7, 7, 7, 1], 0, [0, 3]),
        ([7, 7, 7, 7, 7, 7, 9, 9], 2, [0]),
    ]


def test_empty_input_produces_no_chunks(spark):
    assert (
        pack_pieces(
            tokenize_and_chunk(create_documents_df(spark, []), vocabulary(), end_id=1)
        ).collect()
        == []
    )
