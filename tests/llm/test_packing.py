"""Tests for sequence packing, using a sequential reference and round-trip reconstruction of the documents."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from casemill.llm import queries
from casemill.llm.packing import (
    assemble_sequences,
    chunk_documents,
    pack_documents,
    assign_chunks_to_sequences,
    plan_packing_patterns,
)
from casemill.llm.tokens import TOKEN_ID_DTYPE
from tests.compare import assert_rows
from tests.llm.corpora import EDGE_CASE_DOCS, make_docs_df, prose, token_ids


def assert_gapless(chunks: list, capacity: int) -> dict[int, int]:
    """Assert that chunks fill each sequence from offset 0 without gaps or overlaps; return the unpadded lengths."""
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= capacity
    )
    return sequence_lengths


@given(st.dictionaries(st.integers(1, 24), st.integers(1, 30)))
def test_packing_patterns_match_worst_fit_decreasing(histogram):
    pack_lengths = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        if not pack_lengths or min(pack_lengths) + length > 24:
            pack_lengths.append(0)
        pack_lengths[pack_lengths.index(min(pack_lengths))] += length
    patterns = plan_packing_patterns(histogram, 24)
    assert [
        pattern.filled for pattern in patterns for _ in range(pattern.packs)
    ] == sorted(pack_lengths, reverse=True)
    chunk_lengths = (
        length
        for pattern in patterns
        for length, count in pattern.runs
        for _ in range(count * pattern.packs)
    )
    assert Counter(chunk_lengths) == histogram and len(patterns) <= 3 * len(histogram)


def test_plan_size_does_not_grow_with_chunk_counts():
    assert [
        pattern.packs
        for pattern in plan_packing_patterns({100: 4 * 10**12, 96: 10**11}, 4096)
    ] == [10**11]


def test_packs_every_token_exactly_once(spark, encoder):
    docs = [*EDGE_CASE_DOCS, *((100 + n, prose(n, n % 90)) for n in range(200))]
    docs += [(1000 + n, "same length") for n in range(300)]
    packed_df = pack_documents(make_docs_df(spark, docs), encoder, 128)
    chunks = packed_df.collect()
    sequence_lengths = assert_gapless(chunks, 128)
    encoded = [(doc_id, token_ids(text)) for doc_id, text in docs]
    expected = [
        (doc_id, start, len(ids), ids[start : start + 128])
        for doc_id, ids in encoded
        for start in range(0, len(ids), 128)
    ]

    sequence_rows = assemble_sequences(packed_df, 128, 9).collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, TOKEN_ID_DTYPE) for row in sequence_rows
    }
    unpacked_ids = (
        sequences[chunk.sequence_id][chunk.offset :][: chunk.length].tolist()
        for chunk in chunks
    )
    actual = [
        (chunk.doc_id, chunk.start, chunk.doc_tokens, ids)
        for chunk, ids in zip(chunks, unpacked_ids)
    ]
    assert_rows(actual, expected)
    assert all(
        ids[sequence_lengths[seq_id] :].tolist()
        == [9] * (128 - sequence_lengths[seq_id])
        for seq_id, ids in sequences.items()
    )


def test_empty_input_and_oversized_chunks(spark, encoder):
    assert pack_documents(make_docs_df(spark, []), encoder, 16).collect() == []
    with pytest.raises(ValueError, match="from 1 to 8"):
        assign_chunks_to_sequences(
            chunk_documents(make_docs_df(spark, [(1, prose(1, 50))]), encoder, 16), 8
        )


def test_padding_is_under_one_percent_on_sample_corpus(spark, sample_dir, sample_docs):
    chunks = queries.packed_pieces(spark, sample_dir).collect()
    tokens_by_doc = {
        doc_id: np.array(token_ids(row["text"]), TOKEN_ID_DTYPE)
        for doc_id, row in sample_docs.items()
    }
    sequence_lengths = assert_gapless(chunks, 4096)
    assert (
        sum(map(len, tokens_by_doc.values()))
        == sum(sequence_lengths.values())
        > 0.99 * 4096 * len(sequence_lengths)
    )
    assert all(
        chunk.ids_crc32
        == zlib.crc32(tokens_by_doc[chunk.doc_id][chunk.start :][: chunk.length])
        for chunk in chunks
    )
