"""Input table access and DataFrame helpers."""

import hashlib
from collections.abc import Iterable, Sequence
from typing import Protocol

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from casemill.schemas import INPUT_SCHEMAS
from casemill.sources.filesystem import Folder, escape_glob
from casemill.sources.scratch import materialize
from casemill.sources.warehouse import Warehouse

EXTRACTED_LINES = "extracted_lines"


class Tables(Protocol):
    """Any object that maps table names to DataFrames: input tables, a warehouse or a plain dict."""

    def __getitem__(self, name: str, /) -> DataFrame: ...


def _latest_lines(extracted_lines: DataFrame) -> DataFrame:
    return extracted_lines.where("is_latest").select(
        "file_name", "era", "line_no", "line"
    )


class InputTables:
    """The input tables in a data directory.

    A table is read from ``<table>.parquet`` with its declared schema, falling back to a warehouse table written
    by an upstream job. This lets one job's ``out_dir`` be the next job's ``data_dir``. If archives have been
    extracted, ``release_lines`` falls back to the latest version of each extracted file.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self.stored = Warehouse(spark, data_dir)

    def _plain_path(self, name: str) -> str | None:
        folder = self.stored.folder
        return (
            f"{folder.path}/{name}.parquet"
            if folder.exists(f"{name}.parquet")
            else None
        )

    def __getitem__(self, name: str) -> DataFrame:
        if path := self._plain_path(name):
            return self._spark.read.schema(INPUT_SCHEMAS[name]).parquet(
                escape_glob(path)
            )
        if name == "release_lines" and self._has_unpacked_lines():
            return _latest_lines(self.stored[EXTRACTED_LINES])
        return self.stored[name]

    def _has_unpacked_lines(self) -> bool:
        is_shadowed = self.is_plain("release_lines") or "release_lines" in self.stored
        return not is_shadowed and EXTRACTED_LINES in self.stored

    def era_lines(self, era: str) -> DataFrame:
        """Return the ``release_lines`` of one era, suitable for repeated reads.

        Extracted lines are partitioned by file. Only this era's partitions are listed, and they are scanned once
        into a scratch table.
        """
        if self._has_unpacked_lines():
            return materialize(
                _latest_lines(self.stored.partition(EXTRACTED_LINES, "era", era))
            )
        return self["release_lines"].where(col("era") == era)

    def is_plain(self, name: str) -> bool:
        """Return whether ``<table>.parquet`` exists. It takes precedence over a warehouse table of the same name."""
        return self._plain_path(name) is not None

    def signature(self, *names: str) -> str:
        """Return a short hash of the tables' file metadata, for change detection. No data is read."""
        paths = (self._plain_path(name) or self.stored.location(name) for name in names)
        digests = [
            f"{path.rpartition('/')[2]} {Folder(self._spark, path).summary()}"
            for path in paths
        ]
        return hashlib.sha256("\n".join(digests).encode()).hexdigest()[:16]


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small, possibly empty DataFrame via Arrow, so that reading it needs no Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def ensure_min_parallelism(df: DataFrame, *partition_keys: Column | str) -> DataFrame:
    """Repartition a scan that would use at most half of the cluster's cores, ahead of expensive per-row work.

    Rows with equal ``partition_keys`` go to the same partition, so each key should have few rows. A table that
    already has enough partitions is returned unchanged, without a shuffle.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, *partition_keys)
        if df.rdd.getNumPartitions() * 2 <= num_cores
        else df
    )
