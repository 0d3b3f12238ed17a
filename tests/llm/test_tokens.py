"""Tests for encoding, token counts and token files, using full-text tokenization as the reference."""

import random
import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from casemill.llm import queries, tokens
from casemill.llm.token_counts import (
    compute_length_histogram,
    compute_length_quantiles,
    compute_truncation_totals,
)
from casemill.llm.token_files import TokenShard, read_token_files, write_token_files
from casemill.llm.tokens import TOKEN_ID_DTYPE, Encoder
from tests.compare import assert_rows
from tests.llm.corpora import EDGE_CASE_DOCS, make_docs_df, prose, token_ids

DOCS = [*EDGE_CASE_DOCS, *((100 + i, prose(i, i * 7 % 300)) for i in range(80))]


@pytest.mark.parametrize(
    ("file", "drops_whitespace"),
    [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)],
)
def test_encoding_matches_tokenizer_after_cache_eviction(
    monkeypatch, file, drops_whitespace
):
    monkeypatch.setattr(tokens, "_CACHED_WORD_BYTES", 2000)
    texts = [text for _, text in DOCS]
    batches = pa.table({"text": texts}).to_batches(max_chunksize=3)
    _, ids, lengths = zip(*Encoder(file, 2, drops_whitespace).encode(batches))
    expected = [token_ids(text, file) for text in texts]
    assert np.concatenate(lengths).tolist() == list(map(len, expected))
    assert np.array_equal(np.concatenate(ids), np.concatenate(expected))


def test_per_word_encoding_matches_full_text_for_unicode_input(encoder):
    rng = random.Random(3)
    texts = [
        f"{c} {c}{c} Wo{c} {c}rd. wo{c}rd's{c}"
        for c in map(chr, (*range(0x2100), *range(0xFB00, 0xFB10)))
    ]
    fragments = [*"aAsSéßİΣςЖ'.,<=1 \n\u00a0\u0301\u0338\u0345", "'ll", "<|endoftext|>"]
    texts += ["".join(rng.choices(fragments, k=12)) for _ in range(5000)]
    ((_, ids, _),) = encoder.encode(pa.table({"text": texts}).to_batches())
    assert np.array_equal(ids, np.concatenate([token_ids(text) for text in texts]))


def test_per_word_encoding_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="white space"):
        Encoder("byte_bpe_50k.json", 2, drops_whitespace=True)


def test_length_histogram_truncation_totals_and_quantiles(spark, encoder):
    lengths = sorted(len(token_ids(text)) for _, text in DOCS)
    histogram_df = compute_length_histogram(make_docs_df(spark, DOCS), encoder)

    def build_histogram_row(length: int, count: int) -> tuple:
        tail_lengths = [n for n in lengths if n >= length]
        retained_tokens = sum(min(n, length) for n in lengths)
        quantile = sum(n <= length for n in lengths) / len(lengths)
        return (
            length,
            count,
            length * count,
            len(tail_lengths),
            sum(tail_lengths),
            retained_tokens,
            quantile,
            len(lengths),
            sum(lengths),
        )

    def build_truncation_row(limit: int) -> tuple:
        retained_tokens = sum(min(n, limit) for n in lengths)
        return (
            limit,
            sum(n > limit for n in lengths),
            retained_tokens,
            sum(lengths) - retained_tokens,
        )

    limits = [0, 1, 100, lengths[50], 10**9]
    probabilities = [0.0, 0.1, 0.5, 0.99, 1.0]
    assert_rows(
        histogram_df,
        [build_histogram_row(*bucket) for bucket in Counter(lengths).items()],
    )
    assert_rows(
        compute_truncation_totals(histogram_df, limits),
        map(build_truncation_row, limits),
    )
    quantiles = np.quantile(lengths, probabilities, method="inverted_cdf").tolist()
    assert_rows(
        compute_length_quantiles(histogram_df, probabilities),
        zip(probabilities, quantiles),
    )


def test_length_histogram_of_empty_input(spark, encoder):
    histogram_df = compute_length_histogram(make_docs_df(spark, []), encoder)
    assert histogram_df.collect() == []
    assert_rows(compute_truncation_totals(histogram_df, [8]), [(8, 0, 0, 0)])
    assert_rows(compute_length_quantiles(histogram_df, [0.5]), [(0.5, None)])


@pytest.mark.parametrize("end_id", [2, 70_000])
def test_token_files_round_trip_all_documents_in_order(spark, tmp_path, end_id):
    output_dir = str(tmp_path / "with space")
    encoder = Encoder("word_bpe_49k.json", end_id, drops_whitespace=True)
    manifest_df = write_token_files(
        make_docs_df(spark, DOCS), encoder, output_dir, 64, shard_tokens=3000
    )
    manifest = manifest_df.sort("first_token").collect()
    Path(output_dir, "shards", "left-by-a-lost-executor.arrows").write_bytes(b"cut off")
    rows = read_token_files(spark, output_dir).sort("start").collect()

    assert [row.doc_id for row in rows] == sorted(
        (doc_id for doc_id, _ in DOCS), key=lambda i: (i is None, i)
    )
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows[:-1]),
    ]
    actual = [
        (row.doc_id, np.frombuffer(row.ids, TOKEN_ID_DTYPE).tolist()) for row in rows
    ]
    assert_rows(
        actual, [(doc_id, token_ids(text, end_id=end_id)) for doc_id, text in DOCS]
    )

    shards = [TokenShard(f"{output_dir}/shards/{entry.file}") for entry in manifest]
    assert [entry.first_sequence for entry in manifest] == [
        0,
        *accumulate(map(len, shards[:-1])),
    ]
    sequences = [shard[i] for shard in shards for i in range(len(shard))]
    assert len(shards) > 4 and {(len(ids), len(mask)) for ids, mask in sequences} == {
        (64, 64)
    }
    unmasked_ids = np.concatenate([ids[mask.to_pylist()] for ids, mask in sequences])
    assert np.array_equal(unmasked_ids, np.concatenate([ids for _, ids in actual]))


def test_sequence_reads_are_zero_copy(spark, encoder, tmp_path):
    (entry,) = write_token_files(
        make_docs_df(spark, [(1, prose(1, 30_000))]), encoder, str(tmp_path), 64
    ).collect()
    allocated_before = pa.total_allocated_bytes()
    ids, _ = TokenShard(f"{tmp_path}/shards/{entry.file}")[700]
    assert ids.tolist() == token_ids(prose(1, 30_000))[700 * 64 : 701 * 64]
    assert not ids.flags.owndata and pa.total_allocated_bytes() <= allocated_before


def test_empty_dataset_is_readable_and_not_overwritten(spark, encoder, tmp_path):
    assert (
        write_token_files(make_docs_df(spark, []), encoder, str(tmp_path), 64).collect()
        == []
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []
    with pytest.raises(FileExistsError):
        write_token_files(make_docs_df(spark, DOCS), encoder, str(tmp_path), 64)


def test_token_queries_on_sample_corpus(spark, sample_dir, sample_docs):
    tokens_by_doc = {
        doc_id: token_ids(row["text"]) for doc_id, row in sorted(sample_docs.items())
    }
    lengths = list(map(len, tokens_by_doc.values()))
    checksums = [
        zlib.crc32(np.array(doc_tokens, TOKEN_ID_DTYPE))
        for doc_tokens in tokens_by_doc.values()
    ]
    assert_rows(
        queries.token_file_contents(spark, sample_dir),
        zip(tokens_by_doc, [0, *accumulate(lengths)], lengths, checksums),
    )
    assert_rows(
        queries.token_length_histogram(spark, sample_dir).select("length", "n_docs"),
        Counter(lengths).items(),
    )
