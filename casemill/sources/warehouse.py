"""Versioned table storage for job outputs.

A table is a directory of numbered versions, ``<root>/<table>/v000001``. A version is committed once its
metadata file exists, and readers use the latest committed version. Replacing a table therefore never modifies
the previous version: a failed write leaves the old table intact, and a job may read the table that it
replaces. This module never deletes data; :meth:`Warehouse.superseded` lists the versions that can be expired.
Concurrent writes to the same table are not supported.
"""

import json
import logging
import uuid
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from casemill.session import run_concurrently
from casemill.sources.filesystem import Folder, escape_glob
from casemill.sources.scratch import shared_folder

COMMIT_FILE = "_table.json"

# By default Parquet buffers 100 rows before checking their size, and a single row can hold a whole archive.
_WRITE_OPTIONS = {"parquet.page.size.row.check.min": "1"}

log = logging.getLogger(__name__)


class Warehouse:
    """Versioned tables under ``root``, which defaults to a new directory on shared storage."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.folder = Folder(
            spark, root or f"{shared_folder(spark)}/casemill-output-{uuid.uuid4().hex}"
        )

    def _current_version(self, name: str) -> str | None:
        commits = self.folder.glob(f"{name}/v*/{COMMIT_FILE}")
        return commits[-1].removesuffix(f"/{COMMIT_FILE}") if commits else None

    def __contains__(self, name: str) -> bool:
        return self._current_version(name) is not None

    def __getitem__(self, name: str) -> DataFrame:
        location = self.location(name)
        description = self._description_at(location)
        return self._read(
            location, StructType.fromJson(description["schema"]), description["format"]
        )

    def partition(self, name: str, column: str, value: str) -> DataFrame:
        """Read one partition of a table without listing the other partition directories.

        ``column`` must be the first partition column, and ``value`` must not need path escaping.
        """
        location = self.location(name)
        partition_dir = f"{column}={value}"
        description = self._description_at(location)
        schema = StructType.fromJson(description["schema"])
        paths = (
            [escape_glob(f"{location}/{partition_dir}")]
            if Folder(self.spark, location).exists(partition_dir)
            else []
        )
        rows = self.spark.read.schema(schema).format(description["format"]).load(paths)
        return rows.withColumn(column, lit(value)).select(*schema.names)

    def _description_at(self, location: str) -> dict:
        return json.loads(Folder(self.spark, location).read_text(COMMIT_FILE))

    def description(self, name: str) -> dict:
        """Return a table's metadata: its ``schema``, ``format`` and any properties set by the job."""
        return self._description_at(self.location(name))

    def _read(self, location: str, schema: StructType, file_format: str) -> DataFrame:
        rows = (
            self.spark.read.schema(schema)
            .format(file_format)
            .load(escape_glob(location))
        )
        return rows if rows.columns == schema.names else rows.select(*schema.names)

    def location(self, name: str) -> str:
        """Return the directory of a table's current version, for external tools to read."""
        version = self._current_version(name)
        if version is None:
            raise KeyError(f"no table {name} under {self.folder.path}")
        return f"{self.folder.path}/{version}"

    def superseded(self, name: str) -> list[str]:
        """Return the directories of all versions older than the current one, including uncommitted ones."""
        current = self._current_version(name) or ""
        return [
            f"{self.folder.path}/{version}"
            for version in self.folder.glob(f"{name}/v*")
            if version < current
        ]

    def write_table(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
        **properties,
    ) -> str:
        """Write ``rows`` as a complete new version of a table, and return its location.

        Columns prefixed with an underscore are internal to the writing job and are omitted from the committed schema.
        """
        writer = (
            rows.write.options(**_WRITE_OPTIONS)
            .partitionBy(*partition_by)
            .format(file_format)
        )
        schema = StructType(
            [field for field in rows.schema if not field.name.startswith("_")]
        )
        return self.replace_with(
            name,
            writer.save,
            format=file_format,
            schema=schema.jsonValue(),
            **properties,
        )

    def replace_table(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
        **properties,
    ) -> DataFrame:
        """Like :meth:`write_table`, but return a DataFrame backed by the written files."""
        return self._read(
            self.write_table(name, rows, partition_by, file_format, **properties),
            rows.schema,
            file_format,
        )

    def replace_with(
        self, name: str, write_fn: Callable[[str], object], **description
    ) -> str:
        """Call ``write_fn`` with a new version's directory, commit the version, and return its location."""
        version_numbers = [
            int(version.rpartition("/v")[2])
            for version in self.folder.glob(f"{name}/v*")
        ]
        location = (
            f"{self.folder.path}/{name}/v{max(version_numbers, default=0) + 1:06d}"
        )
        write_fn(location)
        Folder(self.spark, location).publish_text(COMMIT_FILE, json.dumps(description))
        log.info("stored %s", location)
        return location

    def replace_tables(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Replace several tables concurrently."""
        writes = [
            partial(self.replace_table, name, rows) for name, rows in tables.items()
        ]
        return dict(zip(tables, run_concurrently(self.spark, *writes)))
