"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes the previous stage's
full output. All but the last preserve the columns of ``docs``. See the operators' docstrings for null and duplicate
handling. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, when

from casemill.llm.decontamination import drop_contaminated
from casemill.llm.jaccard.join import keep_one_per_group
from casemill.llm.jaccard.segments import JaccardSimilarity
from casemill.llm.language_id import drop_rejected, fit_centroids
from casemill.llm.line_chunks import remove_repeated_chunks
from casemill.llm.packing import pack_documents
from casemill.llm.queries import SEQUENCE_TOKENS, production_encoder, read_table
from casemill.sources.scratch import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit language centroids on the documents' labels and drop texts with no letters or far from every centroid."""
    return drop_rejected(docs, fit_centroids(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate line chunks, keeping the first occurrence; update ``n_chars`` and drop emptied documents."""
    cleaned = remove_repeated_chunks(docs, drop_emptied=True)
    row = col("row")
    if "n_chars" in docs.columns:
        n_chars = when(col("n_lines_removed") > 0, length(row["text"])).otherwise(
            row["n_chars"]
        )
        row = row.withField("n_chars", n_chars)
    return cleaned.select(row.alias("row")).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-ID document per near-duplicate cluster (80% Jaccard threshold on five-word shingles)."""
    return keep_one_per_group(docs, JaccardSimilarity(shingle_words=5, percent=80))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or the entire item if it is shorter."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document segment, with its position in a 4096-token sequence and its token ``ids``."""
    segments = pack_documents(docs, production_encoder(), SEQUENCE_TOKENS).withColumn(
        "ids_crc32", crc32("ids")
    )
    return segments.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
