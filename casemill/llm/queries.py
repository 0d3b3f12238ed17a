"""Jobs that run the corpus operators with production parameters on the tables in a data directory.

A data directory contains ``documents.parquet`` (doc_id, text, lang), ``benchmark.parquet`` (item_id, text) and
``pages.parquet`` (page_id, url). Token ids are reported as CRC-32 checksums to keep results small.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, sha2, size

from casemill.llm.class_model import score_documents
from casemill.llm.decontamination import compute_contamination
from casemill.llm.jaccard.join import cluster_similar_documents
from casemill.llm.jaccard.segments import JaccardSimilarity
from casemill.llm.language_id import fit_centroids, predict_language
from casemill.llm.line_chunks import remove_repeated_chunks
from casemill.llm.packing import chunk_documents, assign_chunks_to_sequences
from casemill.llm.token_counts import compute_length_histogram
from casemill.llm.token_files import read_token_files, write_token_files
from casemill.llm.tokens import Encoder
from casemill.llm.url_rules import ALLOW, BLOCK, apply_url_rules
from casemill.sources.filesystem import escape_glob
from casemill.sources.scratch import scratch_path
from casemill.sources.tables import create_small_df

SEQUENCE_TOKENS = 4096
URL_RULES = [
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(escape_glob(f"{data_dir}/{name}.parquet"))


def production_encoder() -> Encoder:
    return Encoder("word_bpe_49k.json", end_id=2, drops_whitespace=True)


def _in_fold(fold: int, n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds == fold


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed 4096-token training sequences."""
    chunks = chunk_documents(
        read_table(spark, data_dir, "documents"), production_encoder(), SEQUENCE_TOKENS
    )
    chunk_checksums = chunks.select(
        "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return assign_chunks_to_sequences(chunk_checksums, SEQUENCE_TOKENS)


def texts_without_repeated_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate runs of lines across the corpus and return each document's cleaned text and removal counts."""
    cleaned = remove_repeated_chunks(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return cleaned.select("row.*", "n_chunks_removed", "n_lines_removed")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the longest rule matching its URL. Unmatched pages are allowed."""
    rules = create_small_df(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    return apply_url_rules(
        read_table(spark, data_dir, "pages").select("page_id", "url"), rules
    ).drop("url")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by a word 10-gram from a benchmark item."""
    overlap = compute_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def class_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a class-based trigram model trained on 90% of the documents."""
    return score_documents(
        read_table(spark, data_dir, "documents"), held_out=_in_fold(0, 10)
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents connected by pairs with at least 85% Jaccard similarity over four-word shingles."""
    return cluster_similar_documents(
        read_table(spark, data_dir, "documents"),
        JaccardSimilarity(shingle_words=4, percent=85),
    )


def token_file_contents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the corpus as Arrow token files, then read them back and return one summary row per document.

    Without an ``out_dir``, the files are written to a scratch directory that lasts until the application exits.
    """
    dataset_dir = out_dir or scratch_path(spark)
    write_token_files(
        read_table(spark, data_dir, "documents"),
        production_encoder(),
        dataset_dir,
        SEQUENCE_TOKENS,
    )
    return read_token_files(spark, dataset_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language from its text, training on the labels of two thirds of the documents."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, 3)
    prediction = predict_language(
        spark, col("text"), fit_centroids(docs.filter(~held_out))
    )
    predicted = docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("prediction")
    )
    return predicted.select("doc_id", "held_out", "prediction.*")


def token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents and tokens per encoded length, with the totals and quantiles for every context limit."""
    return compute_length_histogram(
        read_table(spark, data_dir, "documents"), production_encoder()
    )
