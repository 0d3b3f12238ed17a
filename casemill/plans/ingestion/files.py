"""Ingestion of raw files in the format published by the agency."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count_if, when

from casemill.functions.delimited import to_csv_record
from casemill.functions.paths import release_of
from casemill.operators import conform, lookups, releases
from casemill.operators.cleaners import Cleaners
from casemill.operators.countries import append_country_aliases, standard_countries
from casemill.operators.harmonize import union_by_name
from casemill.operators.joins import Lookup, null_safe_join
from casemill.schemas import (
    CURRENT,
    ERAS,
    LEGACY,
    PRODUCT_FEED,
    RELEASE,
    SUBJECTS,
    table_name,
)
from casemill.sources.filesystem import Folder, escape_glob
from casemill.sources.raw_files import (
    read_archive_files,
    read_lines,
    read_release_files,
)
from casemill.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_ZIP_FILES = "*.[zZ][iI][pP]"
_TEXT_FILES = "*.[tT][xX][tT]"


def _warn_on_skipped_input(files: DataFrame) -> None:
    is_unrouted = col("status") == "unrouted"
    malformed_count, unrouted_count = files.agg(
        F.sum(col("data_lines") - col("rows_written")), count_if(is_unrouted)
    ).first()
    if malformed_count or unrouted_count:
        log.warning(
            "%d malformed lines were quarantined, and %d files have no table",
            malformed_count,
            unrouted_count,
        )


def ingest(
    spark: SparkSession,
    paths: str | list[str],
    era: str,
    cleaners: Cleaners = None,
    **options,
) -> dict[str, DataFrame]:
    """Parse all quarters of an era's text files into its seven tables, applying any custom ``cleaners``.

    Returns the tables by name, plus ``quarantine`` (malformed lines) and ``files`` (routing status and line counts).
    ``options`` are passed to :func:`~casemill.sources.raw_files.read_release_files`.
    """
    release = conform.ParsedRelease(
        read_release_files(spark, paths, era, **options), cleaners
    )
    tables = {
        table: release[table]
        for table in (table_name(subject, era) for subject in SUBJECTS)
    }
    tables |= {
        "quarantine": conform.malformed(release.parsed),
        "files": conform.build_file_report(release.parsed),
    }
    _warn_on_skipped_input(tables["files"])
    return tables


def read_by_header(
    spark: SparkSession, paths: str | list[str], subject: str, **options
) -> DataFrame:
    """Read one subject, such as ``drug``, from current-era files, mapping columns by each file's header."""
    return ingest(spark, paths, CURRENT, **options)[table_name(subject, CURRENT)]


def read_by_position(
    spark: SparkSession, paths: str | list[str], subject: str, **options
) -> DataFrame:
    """Read one subject from legacy files, padding or truncating each line to fit the table schema."""
    return ingest(spark, paths, LEGACY, **options)[table_name(subject, LEGACY)]


def load_lookups(
    spark: SparkSession, lookup_lines: DataFrame | None
) -> dict[str, DataFrame]:
    """Return ``country_code`` with the built-in aliases added, plus ``nda`` if there are lookup files.

    Falls back to the standard country list if the country file is missing.
    """
    if lookup_lines is None:
        return {"country_code": append_country_aliases(standard_countries(spark))}
    countries = lookups.read_country_codes(lookup_lines)
    if countries.filter("NOT is_alias").isEmpty():
        countries = append_country_aliases(countries, standard_countries(spark))
    products = lookups.read_products(lookup_lines).select(*lookups.PRODUCT_COLUMNS)
    return {"country_code": append_country_aliases(countries), "nda": products}


def _read_raw_lines(
    folders: dict[str, str], warehouse: Warehouse, **options
) -> DataFrame:
    """Read lines from standalone text files and from any archive members they do not override."""
    spark = warehouse.spark
    eras = [era for era in ERAS if era in folders]
    standalone_lines = union_by_name(
        read_release_files(spark, folders[era], era, names=_TEXT_FILES, **options)
        for era in eras
    )
    downloads = union_by_name(
        read_archive_files(spark, path, feed, _ZIP_FILES)
        for feed, path in folders.items()
    )
    blocks = releases.report_blocks(
        releases.saved_archives(warehouse.replace_table("downloads", downloads), *ERAS)
    )
    warehouse.write_table("unreadable_archives", releases.unreadable_archives(blocks))
    member_lines = releases.extracted_lines(
        releases.latest_issue_only(blocks), "archive_name"
    )
    member_lines = member_lines.withColumn(
        "path", concat_ws("/", "archive_name", "member")
    ).select(*standalone_lines.columns)
    override_keys = Lookup.store(standalone_lines.select(*conform.FILE_KEY).distinct())
    return standalone_lines.union(
        null_safe_join(member_lines, override_keys, conform.FILE_KEY, "anti")
    )


def import_files(
    spark: SparkSession,
    raw_dir: str,
    data_dir: str | None,
    cleaners: Cleaners = None,
    **options,
) -> DataFrame:
    """Build the job input tables in ``data_dir`` from the files under ``raw_dir``.

    The ``current`` and ``legacy`` folders hold report archives or extracted text files at any depth; at least one must
    exist. Each standalone text file is parsed with its own header, even if file names repeat, and overrides any archive
    member of the same name. ``products`` holds product archives, and ``lookups`` holds the product and country files.
    ``options`` are passed to :func:`~casemill.sources.raw_files.read_release_files`.

    The fourteen tables include the columns declared by their ``cleaners`` and the release parsed from the file name.
    Malformed lines are written to ``import_quarantine``, and routing status and line counts to ``import_files``.
    Returns each data line's ``path``, ``line_no``, ``table_name``, ``status`` and stored ``record``.
    """
    raw_folder = Folder(spark, raw_dir)
    warehouse = Warehouse(spark, data_dir)
    folders = {
        feed: escape_glob(f"{raw_folder.path}/{feed}")
        for feed in (*ERAS, PRODUCT_FEED)
        if raw_folder.exists(feed)
    }
    if not folders.keys() & set(ERAS):
        raise FileNotFoundError(
            f"{raw_folder.path} has no folder {CURRENT} or {LEGACY}"
        )
    lookup_lines = None
    if raw_folder.exists("lookups"):
        lookup_lines = warehouse.replace_table(
            "lookup_lines", read_lines(spark, escape_glob(f"{raw_folder.path}/lookups"))
        )

    lines = warehouse.replace_table(
        "release_lines", _read_raw_lines(folders, warehouse, **options)
    )
    release = conform.ParsedRelease(lines, cleaners)
    parsed = release.parsed.withColumn(RELEASE, release_of("file_name"))
    stored = warehouse.replace_tables(
        **{
            table: conform.table_rows(parsed, table, RELEASE, columns=columns)
            for table, columns in release.columns.items()
        },
        **load_lookups(spark, lookup_lines),
        import_quarantine=conform.malformed(parsed),
        import_files=conform.build_file_report(parsed),
    )
    _warn_on_skipped_input(stored["import_files"])

    status = when(col("kind") == conform.RECORD, "stored").otherwise("quarantined")
    data_lines = parsed.filter(
        col("kind").isin(conform.RECORD, conform.MALFORMED)
    ).withColumn("status", status)
    return data_lines.select(
        "path",
        "line_no",
        "table_name",
        "status",
        to_csv_record("values").alias("record"),
    )
