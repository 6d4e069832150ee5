import math
import os
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from landloom.llm import tokens
from landloom.llm.packing import (
    BestFitPacker,
    assemble_sequences,
    pack_documents,
    pack_pieces,
)
from landloom.llm.queries import packed_sequences
from landloom.llm.tokens import TOKENIZER_FILE, ChunkEncoder, split_token_sequences
from tests.llm.texts import EDGE_CASE_TEXTS, generate_prose, with_conflicting_columns

WHITESPACE_CHARS = " \n\t\r\x1f\x85\u00a0\u1680\u2003\u2029\u205f\u3000"
FRAGMENTS = [*WHITESPACE_CHARS, *" \n.,'!a1Zéàß©×漢", "'s", "the", "<|endoftext|>"]


def tokenizer_file(name: str = TOKENIZER_FILE) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(tokenizer_file())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return ChunkEncoder(Path(tokenizer_file()).read_text("utf-8"))


def assert_contiguous_packing(pieces, capacity) -> int:
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@settings(max_examples=400, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_chunked_encoding_matches_full_text_encoding(encoder, encode, texts):
    ids, sizes = encoder.encode(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, np.cumsum(sizes)[:-1])] == [
        *map(encode, texts)
    ]


def test_encoder_cache_evicts_entries_when_full(encoder, encode, monkeypatch):
    monkeypatch.setattr(tokens, "MEMO_BYTES", 100)
    for text in (generate_prose(1, 200), "fresh start"):
        assert encoder.encode(pa.array([text]))[0].tolist() == encode(text)
    assert encoder.chunks[:-2].nbytes + encoder.ids[:-2].nbytes <= 100


@given(st.lists(st.integers(1, 20)), st.integers(1, 4))
def test_packer_selects_best_fit_bin_and_closes_fullest_bin(lengths, max_open_bins):
    packer, free_space, next_bin_id = BestFitPacker(20, max_open_bins), {}, 0
    for length in lengths:
        selected_bin, offset = packer.place(length)
        if candidate_spaces := [
            space for space in free_space.values() if space >= length
        ]:
            assert free_space[selected_bin] == min(candidate_spaces) == 20 - offset
        else:
            assert (selected_bin, offset) == (next_bin_id, 0)
            next_bin_id += 1
            if length < 20 and len(free_space) == max_open_bins:
                open_bins = {
                    bin_id for bins in packer.bins_by_space.values() for bin_id in bins
                }
                (closed_bin,) = set(free_space) - open_bins
                assert min(free_space.values()) == free_space.pop(closed_bin)
        free_space[selected_bin] = 20 - offset - length
        free_space = {bin_id: space for bin_id, space in free_space.items() if space}
        assert packer.spaces == sum(1 << space for space in set(free_space.values()))


def test_job_packs_all_tokens_with_minimal_padding(spark, corpus_dir, corpus, encode):
    expected = set()
    for doc_id, row in corpus.items():
        ids = [*encode(row["text"]), 2]
        ends = range(len(ids), 0, -1024)[::-1]
        for piece, (start, end) in enumerate(zip([0, *ends], ends)):
            checksum = zlib.crc32(np.array(ids[start:end], "<u4").tobytes())
            expected.add((doc_id, piece, start, end - start, checksum))
    actual = packed_sequences(spark, corpus_dir).collect()
    assert sorted(tuple(row[:5]) for row in actual) == sorted(expected)
    assert assert_contiguous_packing(actual, 1024) <= 1.02 * math.ceil(
        sum(row.length for row in actual) / 1024
    )


def test_sequences_round_trip_edge_case_and_duplicate_documents(documents, encode):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(1, 40_000),
        " a" * 15,
        " a" * 16,
        " a" * 31,
    ]
    rows = [*texts, {"doc_id": None, "text": "no id"}, {"doc_id": 3, "text": texts[3]}]
    packed_df = pack_documents(
        with_conflicting_columns(documents(rows), "ids", "offset"), capacity=16
    )
    pieces = packed_df.collect()
    assert_contiguous_packing(pieces, 16)
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    actual = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.piece):
        assert piece.piece == 0 or piece.length == 16
        ids = np.frombuffer(sequences[piece.sequence_id], "<u4")[piece.offset :][
            : piece.length
        ]
        actual[piece.doc_id] += ids.tolist()
    expected = {
        doc_id: [*encode(text), 2]
        for doc_id, text in [*enumerate(texts), (None, "no id")]
    }
    assert actual == expected | {3: 2 * expected[3]}


def test_multi_stream_packing_is_independent_of_input_partitioning(spark):
    pieces_df = spark.range(40_000).selectExpr(
        "id AS doc_id", "0 AS piece", "id * id % 701 + 1 AS length"
    )
    pieces_df = with_conflicting_columns(pieces_df, "stream", "offset")
    first_run, second_run = (
        pack_pieces(pieces_df.repartition(n)).collect() for n in (2, 5)
    )
    assert (
        sorted(first_run) == sorted(second_run)
        and first_run[0]["stream"] == first_run[0]["a.b"] == "mine"
    )
    assert (
        assert_contiguous_packing(first_run, 1024)
        <= 1.01 * sum(row.length for row in first_run) / 1024
    )


def test_other_tokenizers_fall_back_to_full_text_encoding(documents):
    path = tokenizer_file("word_bpe_49k.json")
    text = "Hello,  wide\nworld."
    (piece,) = split_token_sequences(documents([text]), path).collect()
    expected = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert np.frombuffer(piece.ids, "<u4").tolist() == [*expected, 2]


def test_empty_input(documents):
    assert pack_documents(documents([])).collect() == []
