"""Tests for physical plans and for the code paths that handle large or skewed data, forced on small inputs."""

import base64
import random
import re
import zipfile

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    desc,
    lit,
    repeat,
    row_number,
    sequence,
    sha1,
    spark_partition_id,
    when,
    xxhash64,
)
from casemill.operators import dedup, skew
from casemill.operators.harmonize import harmonize_reports
from casemill.operators.impute import impute_single_missing
from casemill.operators.joins import Lookup, null_safe_join
from casemill.operators.keyed import number_rows
from casemill.operators.names import (
    LIST_SOURCE_COLUMNS,
    aggregate_names,
    union_name_rows,
)
from casemill.plans.ingestion.audit import ingest_audit
from casemill.plans.signals.interactions import drug_interaction_signals
from casemill.session import session_settings
from casemill.sources.logs import KeyedLog
from casemill.sources.tables import InputTables
from casemill.sources.warehouse import Warehouse
from tests.compare import assert_rows


def final_plan(df: DataFrame) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def count_shuffled_rows(df: DataFrame) -> int:
    df.collect()
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    counts = re.findall(
        r"ShuffleQueryStage \(\d+\), Statistics\(.*rowCount=([\d.E+]+)", plan
    )
    assert counts
    return round(sum(map(float, counts)))


@pytest.mark.parametrize("limit", [1, 6])
def test_hot_key_imputation_matches_default_path(spark, odd_dir, limit):
    reports_df = harmonize_reports(InputTables(spark, odd_dir))
    assert_rows(
        impute_single_missing(reports_df, limit=limit),
        impute_single_missing(reports_df),
    )


@pytest.mark.parametrize("shorten", [False, True])
@pytest.mark.parametrize("limit", [1, 16])
def test_hot_key_name_aggregation_matches_default_path(spark, odd_dir, limit, shorten):
    columns = [*LIST_SOURCE_COLUMNS, "drugs", "suspect_drugs", "outcomes"]
    names_df = union_name_rows(InputTables(spark, odd_dir), columns)
    assert_rows(
        aggregate_names(names_df, columns, shorten=shorten, limit=limit),
        aggregate_names(names_df, columns, shorten=shorten),
    )


def test_imputation_is_unchanged_when_hot_keys_exceed_max_listed_keys(
    spark, odd_dir, monkeypatch
):
    reports_df = harmonize_reports(InputTables(spark, odd_dir))
    monkeypatch.setattr(skew, "MAX_LISTED_KEYS", 3)
    assert_rows(
        impute_single_missing(reports_df, limit=6), impute_single_missing(reports_df)
    )


def test_tiled_co_occurrences_emit_each_combination_once(spark):
    rows = [
        (1, list("abcdefg"), list("uvwxy")),
        (2, ["a"], ["z"]),
        (3, [], list("uvwxyz")),
        (4, None, ["z"]),
    ]
    df = spark.createDataFrame(rows, "id int, left array<string>, right array<string>")
    expected = [
        (key, a, b) for key, left, right in rows for a in left or [] for b in right
    ]
    assert_rows(skew.co_occurrences(df, "id", side=2, a="left", b="right"), expected)


@pytest.mark.parametrize("cases", [500, 2000])
def test_combinations_per_task_stay_bounded_as_input_grows(spark, monkeypatch, cases):
    monkeypatch.setattr(skew, "COMBINATIONS_PER_TASK", 5000)
    df = spark.range(0, cases, 1, 1).withColumn("items", sequence("id", col("id") + 9))
    partition_counts = (
        skew.co_occurrences(df, a="items", b="items")
        .groupBy(spark_partition_id())
        .count()
        .collect()
    )
    counts = [count for _, count in partition_counts]
    assert sum(counts) == 100 * cases and max(counts) <= 5000


@pytest.mark.parametrize("limit", [1, 1000])
def test_number_rows_matches_row_number_across_partitions(spark, limit):
    key = when(col("id") % 3 > 0, col("id") % 50)
    df = spark.range(5000).select(key.alias("key"), xxhash64("id").alias("value"))
    expected_df = df.withColumn(
        "n", row_number().over(Window.partitionBy("key").orderBy(desc("value")))
    )
    many_partitions_conf = {
        "spark.sql.shuffle.partitions": "17",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, many_partitions_conf):
        assert_rows(number_rows(df, ["key"], [desc("value")], "n", limit), expected_df)


def test_skewed_partition_is_split_when_joined_to_own_aggregate(spark):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    df = spark.range(0, 60_000, 1, 8).select(
        key.alias("key"), sha1(col("id").cast("string")).alias("load")
    )
    small_partitions_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    }
    with session_settings(spark, small_partitions_conf):
        assert "skew=true" in final_plan(
            null_safe_join(df, df.groupBy("key").count(), ["key"])
        )


@pytest.mark.parametrize(
    ("threshold", "broadcast"), [("1m", True), ("10k", False), ("-1", False)]
)
def test_lookup_is_broadcast_only_if_uncompressed_size_is_within_threshold(
    spark, threshold, broadcast
):
    df = spark.range(0, 100, 1, 1).withColumn("text", repeat(lit("x"), 1000))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        assert (
            "BroadcastHashJoin"
            in final_plan(null_safe_join(spark.range(500), Lookup.store(df), ["id"]))
        ) == broadcast


def test_deduplication_plan_prunes_columns_pre_aggregates_and_avoids_python_udfs(
    spark, sample_dir
):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = final_plan(
            dedup.unique_cases(InputTables(spark, sample_dir), "drugs", "reactions")
        )
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 5
    assert plan.count("BroadcastExchange") == 1
    assert "partial_collect_list" in plan and re.search(
        r"WindowGroupLimit \[_match.*Partial", plan
    )
    assert "ReadSchema: struct<primaryid:string,drugname:string>" in plan
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", plan)


@pytest.mark.parametrize("history", [1000, 10_000])
def test_small_batch_shuffles_only_matching_history_rows(spark, out_dir, history):
    log = KeyedLog(Warehouse(spark, out_dir), "history", ["id"])
    log.append(0, spark.range(history))
    batch_df = spark.range(history - 2, history + 1)
    for result_df, expected_count in (
        (log.unseen(1, batch_df), 1),
        (log.current(among=batch_df), 2),
    ):
        assert result_df.count() == expected_count
        assert count_shuffled_rows(result_df) < 10


def test_lines_are_parsed_without_being_shuffled(spark, sample_dir):
    plan = final_plan(ingest_audit(spark, sample_dir))
    assert plan.count("Exchange hashpartitioning") == 1 and "partial_count" in plan
