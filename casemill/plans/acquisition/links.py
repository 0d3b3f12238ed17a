"""Discover archives to download from the release pages and the legacy manifest."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, min_by

from casemill.functions.paths import last_segment, resolve_url
from casemill.operators.releases import pending_archives, saved_archives, saved_pages
from casemill.schemas import CURRENT, LEGACY
from casemill.sources.pages import extract_page_links
from casemill.sources.tables import InputTables, ensure_min_parallelism
from casemill.sources.warehouse import Warehouse

# Each release is published as delimited text and as XML. This label identifies links to the text edition.
TEXT_EDITION_LABEL = "ASCII"

# Base URL for resolving relative URLs in the legacy manifest.
LEGACY_BASE_URL = "https://reports.agency.example/files/"


def extract_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract archive links from each saved page, numbered in document order, with absolute URLs and file names."""
    links = extract_page_links(
        ensure_min_parallelism(saved_pages(InputTables(spark, data_dir)["downloads"]))
    )
    is_ascii = col("text").contains(TEXT_EDITION_LABEL)
    return links.select(
        "download_id", "link_no", "href", "url", "file_name", is_ascii.alias("is_ascii")
    )


def plan_downloads(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a manifest of text archives that are linked from the release pages but not yet downloaded."""
    downloads = InputTables(spark, data_dir)["downloads"]
    available = (
        extract_page_links(ensure_min_parallelism(saved_pages(downloads, CURRENT)))
        .filter(col("text").contains(TEXT_EDITION_LABEL))
        .groupBy("file_name")
        .agg(F.min("url").alias("url"), count_distinct("download_id").alias("pages"))
    )
    manifest = pending_archives(available, saved_archives(downloads, CURRENT))
    return Warehouse(spark, out_dir).replace_table("download_manifest", manifest)


def plan_legacy_downloads(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    base_url: str = LEGACY_BASE_URL
) -> DataFrame:
    """Write the list of archives in the manually maintained legacy manifest that are not yet downloaded.

    Archives are identified by file name only, because the manifest's directory paths are inconsistent. Duplicate
    file names use the URL of their first entry.
    """
    tables = InputTables(spark, data_dir)
    entries = (
        tables["legacy_manifest"]
        .withColumn("file_name", last_segment("url"))
        .filter(col("file_name") != "")
    )
    archives = entries.groupBy("file_name").agg(
        min_by("url", "entry_id").alias("url"), count("*").alias("entries")
    )
    pending = pending_archives(archives, saved_archives(tables["downloads"], LEGACY))
    manifest = pending.withColumn("url", resolve_url(lit(base_url), "url"))
    return Warehouse(spark, out_dir).replace_table("legacy_download_manifest", manifest)
