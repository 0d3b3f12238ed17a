"""Tests for the DataFrame helpers shared by the corpus operators."""

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, repeat

from casemill.llm.arrays import SLICE_BYTES
from casemill.llm.frames import stored


def test_limits_arrow_batch_size_for_long_texts_and_restores_session_config(spark):
    original_conf = dict(spark.conf.getAll)
    texts = spark.range(0, 40, 1, 1).select(repeat(lit("x"), 1 << 20).alias("text"))
    batch_sizes = texts.mapInArrow(
        lambda batches: (pa.record_batch({"n": [len(batch)]}) for batch in batches),
        "n bigint",
    )
    assert stored(batch_sizes).agg(F.sum("n"), F.max("n")).first() == (
        40,
        SLICE_BYTES >> 20,
    )
    assert dict(spark.conf.getAll) == original_conf
