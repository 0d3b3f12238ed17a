"""Corpus-wide deduplication of consecutive lines, using a rolling hash over per-line hashes.

Each position of the sliding window produces a chunk, so chunks overlap and are independent of the surrounding lines.
Every chunk in a duplicate passage is also a duplicate, and together they cover the whole passage regardless of its
position. Blank lines are neither hashed nor counted, so passages that differ only in line spacing still match.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    flatten,
    get,
    inline,
    lit,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from casemill.llm.frames import (
    DOC_KEY,
    to_keyed_documents,
    materialize_lookup,
    compute_lookup,
    stored,
)
from casemill.operators.joins import null_safe_join

MIN_CHUNK_LINES = 2

_CHUNK_LOCATION_COLUMNS = (*DOC_KEY, "first_line", "n_lines")


def _split_lines() -> Column:
    return split("text", "\n")


def _non_blank_line_indices(lines_col: str) -> Column:
    """Return the zero-based indices of the non-blank lines."""
    return array_compact(
        transform(lines_col, lambda line, index: when(line.rlike(r"\S"), index))
    )


def _rolling_hashes(hashes_col: str, window_size: int) -> Column:
    """Compute a cyclic polynomial hash over the window of line hashes ending at each line."""

    def hash_window(window_hash: Column, index: Column) -> Column:
        for lag in range(1, window_size):
            lagged = coalesce(get(hashes_col, index - lag), lit(0))
            window_hash = window_hash.bitwiseXOR(
                shiftleft(lagged, lag).bitwiseOR(shiftrightunsigned(lagged, 64 - lag))
            )
        return window_hash

    return transform(hashes_col, hash_window)


def extract_line_chunks(docs: DataFrame, min_lines: int = MIN_CHUNK_LINES) -> DataFrame:
    """Return one row per ``chunk`` of ``min_lines`` consecutive non-blank lines.

    Each row also has the document key, a zero-based ``first_line``, ``n_lines`` and ``chunk_hash``. Lines are split on
    line feeds. Blank (empty or whitespace-only) lines are excluded from ``chunk`` and do not count towards
    ``min_lines``. For ``first_line`` and ``n_lines`` they are assigned to the preceding line, or to the following line
    at the start of a text.
    """
    if min_lines < 2:
        raise ValueError("chunks need two lines or more")

    def build_chunk(start: Column) -> Column:
        first_line = when(start == 0, 0).otherwise(get("filled", start))
        end_line = coalesce(get("filled", start + min_lines), size("lines"))
        lines = (
            get("lines", get("filled", start + offset)) for offset in range(min_lines)
        )
        return struct(
            first_line.alias("first_line"),
            (end_line - first_line).alias("n_lines"),
            concat_ws("\n", *lines).alias("chunk"),
            get("marks", start + min_lines - 1).alias("chunk_hash"),
        )

    starts = when(
        size("marks") >= min_lines, sequence(lit(0), size("marks") - min_lines)
    )
    return (
        to_keyed_documents(docs)
        .filter(col("text").contains("\n"))
        .select(*DOC_KEY, _split_lines().alias("lines"))
        .withColumn("filled", _non_blank_line_indices("lines"))
        .withColumn(
            "hashes", transform("filled", lambda index: xxhash64(get("lines", index)))
        )
        .withColumn("marks", _rolling_hashes("hashes", min_lines))
        .select(*DOC_KEY, inline(transform(starts, build_chunk)))
    )


def find_repeated_chunks(
    docs: DataFrame, min_lines: int = MIN_CHUNK_LINES
) -> DataFrame:
    """Return the locations of chunks that exactly duplicate an earlier one, by ``doc_id`` (nulls last) and line.

    Hashes are counted first, and only chunks with a duplicate hash are grouped by text. Both steps use map-side
    aggregation and locations are unique, so very frequent chunks do not cause skew.
    """
    chunks = extract_line_chunks(docs, min_lines)
    duplicate_hashes = (
        chunks.groupBy("chunk_hash")
        .count()
        .filter(col("count") > 1)
        .select("chunk_hash")
    )
    candidates = stored(
        null_safe_join(
            chunks, materialize_lookup(duplicate_hashes), ["chunk_hash"], "semi"
        )
    )
    first_location = F.min(struct(col("doc_id").isNull(), *_CHUNK_LOCATION_COLUMNS))
    originals = (
        candidates.groupBy("chunk_hash", "chunk")
        .agg(first_location.alias("place"))
        .select("place.*")
    )
    return null_safe_join(
        candidates.select(*_CHUNK_LOCATION_COLUMNS).distinct(),
        originals,
        _CHUNK_LOCATION_COLUMNS,
        "anti",
    )


def remove_repeated_chunks(
    docs: DataFrame, min_lines: int = MIN_CHUNK_LINES, drop_emptied: bool = False
) -> DataFrame:
    """Remove from ``text`` every run of ``min_lines`` or more lines that also occurs earlier in the corpus.

    The two occurrences may overlap, so a long run of identical lines collapses to one. Chunks also overlap: a run of
    five lines counts as four two-line chunks. Blank lines are not compared, and are removed with the chunks that
    :func:`extract_line_chunks` assigns them to.

    Returns ``row`` (a struct of the input row with its updated text), ``n_chunks_removed`` and ``n_lines_removed``.
    Isolated duplicate lines are always kept, as are null and empty texts. A text with all its lines removed becomes
    empty; ``drop_emptied`` drops rows that had lines removed and have only whitespace left. Rows with the same id and
    text count as one document and get the same result. Different texts with the same id are ordered by text hash.
    """

    def compute_removed_lines() -> DataFrame:
        line_indices = sequence("first_line", col("first_line") + col("n_lines") - 1)
        duplicates_by_doc = find_repeated_chunks(docs, min_lines).groupBy(*DOC_KEY)
        removed_indices = array_distinct(flatten(collect_list(line_indices)))
        return duplicates_by_doc.agg(
            count("*").alias("n_chunks"), removed_indices.alias("lost")
        )

    removed_lines = compute_lookup(docs.sparkSession, compute_removed_lines)
    has_removals = col("lost").isNotNull()
    retained_indices = array_except(sequence(lit(0), size("lines") - 1), "lost")
    cleaned_text = array_join(
        transform(retained_indices, lambda index: get("lines", index)), "\n"
    )
    cleaned = (
        null_safe_join(
            to_keyed_documents(docs).drop("text"), removed_lines, DOC_KEY, "left"
        )
        .withColumn("text", col("row.text"))
        .withColumn("lines", when(has_removals, _split_lines()))
        .withColumn("text", when(has_removals, cleaned_text).otherwise(col("text")))
    )
    if drop_emptied:
        cleaned = cleaned.filter(~has_removals | col("text").rlike(r"\S"))
    return cleaned.select(
        col("row").withField("text", col("text")).alias("row"),
        coalesce("n_chunks", lit(0)).alias("n_chunks_removed"),
        when(has_removals, size("lost"))
        .otherwise(0)
        .cast("bigint")
        .alias("n_lines_removed"),
    )
