"""Jobs that validate downloaded product archives and load the latest valid one."""

import logging
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_except,
    col,
    collect_set,
    count,
    desc,
    explode,
    isnull,
    lit,
    size,
    when,
)

from casemill.operators.joins import null_safe_join, join_one_to_one
from casemill.operators.lookups import PRODUCT_COLUMNS, PRODUCT_FILE
from casemill.operators.releases import saved_archives, saved_pages
from casemill.plans.lookups.loading import store_products
from casemill.schemas import PRODUCT_FEED, text_schema
from casemill.sources.archives import block_lines, list_zip_members, read_zip_members
from casemill.sources.pages import first_link_per_page, extract_page_links
from casemill.sources.tables import InputTables, create_small_df
from casemill.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Files that a complete product archive must contain.
REQUIRED_MEMBERS = (PRODUCT_FILE, "patent.txt", "exclusivity.txt")


def _validate_archives(downloads: DataFrame) -> DataFrame:
    """Return each product archive with a ``readable`` flag and its ``missing`` required members."""
    metadata_columns = ["download_id", "file_name", "url", "fetched_at"]
    archives = saved_archives(downloads, PRODUCT_FEED).select(
        *metadata_columns, "zip_bytes"
    )
    members = list_zip_members(archives, "|".join(map(re.escape, REQUIRED_MEMBERS)))
    return members.groupBy(*metadata_columns).agg(
        (count("problem") == 0).alias("readable"),
        array_except(lit(list(REQUIRED_MEMBERS)), collect_set("member")).alias(
            "missing"
        ),
    )


def missing_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per required file missing from a product archive. Unreadable archives report all as missing."""
    validation_results = _validate_archives(InputTables(spark, data_dir)["downloads"])
    return validation_results.select(
        "download_id", "file_name", explode("missing").alias("member"), "readable"
    )


def _offered_editions(downloads: DataFrame) -> DataFrame:
    """Return each archive ``url`` that is the first link on a product page, with the count of such ``pages``."""
    links = first_link_per_page(
        extract_page_links(saved_pages(downloads, PRODUCT_FEED))
    )
    return links.groupBy("url").agg(count("*").alias("pages"))


def product_release_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the editions that product pages have listed as current, with their download counts.

    An edition with zero downloads has not been fetched yet.
    """
    downloads = InputTables(spark, data_dir)["downloads"]
    download_counts = (
        saved_archives(downloads, PRODUCT_FEED)
        .groupBy("url")
        .agg(count("*").alias("downloads"))
    )
    return join_one_to_one(
        _offered_editions(downloads), download_counts, ["url"], "left"
    ).fillna({"downloads": 0})


def refresh_products(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replace ``nda`` from the latest complete archive that is the first link on a product page.

    Rejection reasons are recorded in ``product_archives``. If every archive is rejected, ``nda`` is left
    unchanged and an empty DataFrame is returned.
    """
    downloads = InputTables(spark, data_dir)["downloads"]
    warehouse = Warehouse(spark, out_dir)
    status = (
        when(~col("readable"), "unreadable")
        .when(size("missing") > 0, "incomplete")
        .when(isnull("pages"), "not_offered")
        .otherwise("verified")
    )
    validation_results = null_safe_join(
        _validate_archives(downloads), _offered_editions(downloads), ["url"], "left"
    )
    validation_results = warehouse.replace_table(
        "product_archives",
        validation_results.withColumn("status", status).drop("readable"),
    )

    verified = validation_results.filter(col("status") == "verified")
    latest = (
        verified.orderBy(desc("fetched_at"), desc("download_id"))
        .select("download_id")
        .first()
    )
    if latest is None:
        log.warning("no verified product archive; the product list stays as it is")
        return create_small_df(
            spark, [], f"download_id bigint, {text_schema(PRODUCT_COLUMNS).toDDL()}"
        )
    archive = downloads.filter(col("download_id") == latest.download_id).select(
        "download_id", "zip_bytes"
    )
    blocks = read_zip_members(archive, re.escape(PRODUCT_FILE)).withColumnRenamed(
        "member", "file_name"
    )
    return store_products(
        block_lines(blocks, "download_id", "file_name"), warehouse, "download_id"
    )
