"""Read raw text files and zip archives into the input table schemas."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    decode,
    lit,
    make_valid_utf8,
    replace,
    url_decode,
    xxhash64,
)

from casemill.functions.delimited import clean_line
from casemill.functions.paths import last_segment
from casemill.functions.text import string_literal
from casemill.operators.keyed import number_presorted_rows

UTF8 = "UTF-8"


def _decode_uri(uri: str) -> Column:
    return url_decode(replace(uri, lit("+"), lit("%2B")))


def with_file_metadata(raw_lines: DataFrame, encoding: str = UTF8) -> DataFrame:
    """Decode lines from Spark's batch or streaming text source and add their file path and split offset.

    Invalid UTF-8 bytes are replaced with U+FFFD. For older files, ``encoding`` can be ``ISO-8859-1``.
    """
    line = (
        make_valid_utf8("value")
        if encoding == UTF8
        else decode(col("value").cast("binary"), encoding)
    )
    return raw_lines.select(
        line.alias("line"), "_metadata.file_path", "_metadata.file_block_start"
    )


def with_line_numbers(lines: DataFrame) -> DataFrame:
    """Add ``path``, ``file_name`` and ``line_no`` to the output of :func:`with_file_metadata`.

    Large files remain split across tasks.
    """
    numbered = number_presorted_rows(
        lines, ["file_path"], col("file_block_start"), "line_no"
    )
    with_paths = numbered.withColumn("path", _decode_uri("file_path")).withColumn(
        "file_name", last_segment("path")
    )
    return with_paths.drop("file_path", "file_block_start")


def read_lines(
    spark: SparkSession, paths: str | list[str], encoding: str = UTF8
) -> DataFrame:
    """Read one directory's text files into the ``lookup_lines`` schema: ``file_name``, ``line_no`` and ``line``."""
    lines = with_file_metadata(spark.read.text(paths, lineSep="\n"), encoding)
    return with_line_numbers(lines).select("file_name", "line_no", "line")


def read_release_files(
    spark: SparkSession,
    paths: str | list[str],
    era: str,
    *,
    names: str = "*",
    encoding: str = UTF8,
    header: bool = True,
) -> DataFrame:
    """Read an era's report files into the ``release_lines`` schema, plus ``path`` to disambiguate file names.

    Directories are searched recursively for files matching the ``names`` glob. Lines are split the same way as for
    archive members. Line 1 is treated as the header, so legacy files with ``header=False`` are numbered from 2.
    """
    raw_lines = spark.read.text(
        paths, lineSep="\n", pathGlobFilter=names, recursiveFileLookup=True
    )
    return with_line_numbers(with_file_metadata(raw_lines, encoding)).select(
        "file_name",
        lit(era).alias("era"),
        (col("line_no") + (0 if header else 1)).alias("line_no"),
        clean_line().alias("line"),
        "path",
    )


def read_archive_files(
    spark: SparkSession, paths: str | list[str], feed: str, names: str = "*"
) -> DataFrame:
    """Read the zip files of one feed (``current``, ``legacy`` or ``products``) into the ``downloads`` schema."""
    return spark.read.load(
        paths, "binaryFile", pathGlobFilter=names, recursiveFileLookup=True
    ).select(
        xxhash64("path").alias("download_id"),
        lit(feed).alias("feed"),
        lit("archive").alias("kind"),
        col("path").alias("url"),
        last_segment("path").alias("file_name"),
        col("modificationTime").alias("fetched_at"),
        string_literal().alias("html"),
        col("content").alias("zip_bytes"),
    )
