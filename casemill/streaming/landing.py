"""Helpers for streaming input tables from the landing directory and processing all available files."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from casemill.schemas import INPUT_SCHEMAS
from casemill.session import session_settings
from casemill.sources.filesystem import escape_glob
from casemill.sources.scratch import scratch_scope
from casemill.sources.warehouse import Warehouse

# Session setting that limits the number of files per table in each micro-batch. Unlimited by default.
FILES_PER_BATCH_SETTING = "spark.casemill.stream.filesPerBatch"

# One release file's lines can span any number of this table's files, so a micro-batch always reads all of them.
_WHOLE_FILE_TABLE = "release_lines"

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def stream_reader(spark: SparkSession):
    files_per_batch = spark.conf.get(FILES_PER_BATCH_SETTING, None)
    return (
        spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else spark.readStream
    )


class StreamingInputTables:
    """Reads a data directory's tables as streams. ``<table>.parquet`` is a single file or a landing directory."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._data_dir = escape_glob(str(data_dir))

    def __getitem__(self, name: str) -> DataFrame:
        # Using a glob lets the path refer to a single file or to a directory that does not exist yet.
        reader = (
            self._spark.readStream
            if name == _WHOLE_FILE_TABLE
            else stream_reader(self._spark)
        )
        return reader.schema(INPUT_SCHEMAS[name]).parquet(
            f"{self._data_dir}/{{{name}.parquet}}"
        )


def process_available_batches(
    stream_df: DataFrame,
    warehouse: Warehouse,
    job_name: str,
    apply_batch: Callable[[DataFrame, int], object],
    output_mode: str = "append",
) -> None:
    """Call ``apply_batch`` on every available micro-batch and block until the last one completes.

    On restart, Spark replays an unfinished batch with the same batch ID. Scratch tables are cleaned up
    after each batch.
    """
    spark = stream_df.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            apply_batch(batch_df, batch_id)

    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .trigger(availableNow=True)
        .foreachBatch(process_batch)
    )
    with session_settings(
        spark,
        {_STATE_STORE_SETTING: spark.conf.get(_STATE_STORE_SETTING, None) or _ROCKSDB},
    ):
        query = writer.start(
            checkpointLocation=f"{warehouse.folder.path}/_checkpoints/{job_name}"
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def stored(df: DataFrame | None) -> DataFrame:
    """Return a stream's output table, or raise if it does not exist because no input file has arrived yet."""
    if df is None:
        raise FileNotFoundError("no file has landed yet")
    return df
