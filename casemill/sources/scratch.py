"""Materialize intermediate results to shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial
from weakref import WeakKeyDictionary

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from casemill.session import run_concurrently
from casemill.sources.filesystem import Folder, escape_glob

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Small row groups let the next stage read one task's output in parallel, such as the text of one huge archive.
# Rows can be several megabytes, so check the buffered size frequently.
_WRITE_OPTIONS = {
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 64,
}

# SparkContext local property, inherited by the threads that ``run_concurrently`` starts.
_SCOPE_PROPERTY = "casemill.scratch.scope"

_scratch_folders: WeakKeyDictionary[SparkContext, str] = WeakKeyDictionary()


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="casemill-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the application's scratch directory, which is deleted on application exit."""
    sc = spark.sparkContext
    if sc not in _scratch_folders:
        shared_dir = Folder(spark, shared_folder(spark))
        _scratch_folders[sc] = shared_dir.make_temporary(
            f"casemill-scratch-{uuid.uuid4().hex}"
        )
    return f"{sc.getLocalProperty(_SCOPE_PROPERTY) or _scratch_folders[sc]}/{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Write scratch tables to a new directory that is deleted on context exit. Results must be stored elsewhere."""
    sc, (parent, _, name) = spark.sparkContext, scratch_path(spark).rpartition("/")
    outer_scope = sc.getLocalProperty(_SCOPE_PROPERTY)
    with Folder(spark, parent).temporary(name) as scope:
        sc.setLocalProperty(_SCOPE_PROPERTY, scope)
        try:
            yield
        finally:
            sc.setLocalProperty(_SCOPE_PROPERTY, outer_scope)


def _write_and_reload(rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
    rows.write.options(**_WRITE_OPTIONS).partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(escape_glob(path))


def materialize(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, so that they are computed only once.

    This truncates the lineage and survives executor loss. Unlike a checkpoint, it also enables downstream
    column pruning and gives Spark accurate size statistics for choosing between broadcast and shuffle joins.
    """
    return _write_and_reload(rows, scratch_path(rows.sparkSession), *partition_by)


def materialize_with_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """:func:`materialize` the result of ``build_df`` and delete the intermediate scratch tables it created."""
    path = scratch_path(spark)
    with scratch_scope(spark):
        return _write_and_reload(build_df(), path)


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """:func:`materialize` several independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, *(partial(materialize, df) for df in dfs)
    )
