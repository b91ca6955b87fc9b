from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cohortscore.operators.joins import fits_broadcast, join_lookup, salted_join
from cohortscore.session import MAX_BROADCAST_BYTES
from tests.comparison import assert_same_rows
from tests.event_log import count_join_output_rows, run_with_event_log


def make_skewed_join_inputs(session):
    """Build a DataFrame and a lookup table. Half the rows have key 0, and some have null or unmatched keys."""
    join_key = F.when(F.col("id") % 2 == 0, 0).when(F.col("id") % 101 != 0, F.col("id"))
    df = session.range(8000, numPartitions=20).select(join_key.alias("key"), "id")
    lookup = session.range(6000).select(
        F.floor(F.col("id") / 2).alias("key"), F.col("id").alias("found")
    )
    return df, lookup


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salting_does_not_change_the_result(spread_out, how):
    df, lookup = make_skewed_join_inputs(spread_out)
    assert_same_rows(
        join_lookup(df, lookup, ["key"], how), df.join(lookup, "key", how).collect()
    )


def test_hot_key_is_distributed_across_partitions(spread_out):
    df, lookup = make_skewed_join_inputs(spread_out)
    joined = (
        join_lookup(df, lookup, ["key"], "left_semi")
        .withColumn("task", F.spark_partition_id())
        .toPandas()
    )
    hot_rows_per_task = joined[joined["key"] == 0].groupby("task").size()
    assert hot_rows_per_task.sum() == 4000
    assert hot_rows_per_task.max() <= 2000


def test_hot_key_does_not_inflate_intermediate_join_output(spread_out, tmp_path):
    df, lookup = make_skewed_join_inputs(spread_out)
    joined, events = run_with_event_log(
        spread_out, tmp_path, lambda: salted_join(df, lookup, ["key"]).collect()
    )
    assert count_join_output_rows(events, tmp_path.name) == {
        "key": len(joined),
        "_salt": len(joined),
    }


def test_small_lookup_is_broadcast_without_shuffle(spark):
    df, lookup = make_skewed_join_inputs(spark)
    plan = (
        join_lookup(df, lookup, ["key"])._jdf.queryExecution().executedPlan().toString()
    )
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


@pytest.mark.parametrize("limit, is_salted", [(10**6, False), (10**5, True)])
def test_superset_size_determines_join_strategy(spark, limit, is_salted):
    session = spark.newSession()
    session.conf.set(MAX_BROADCAST_BYTES.setting, limit)
    df, superset = make_skewed_join_inputs(session)
    lookup = superset.where("found < 100")
    joined = join_lookup(df, lookup, ["key"], superset=superset)
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "Range (0, 6000" in plan and ("_salt" in plan) == is_salted
    assert_same_rows(joined, df.join(lookup, "key").collect())


def test_broadcast_limit_counts_bytes_not_rows(spark):
    session = spark.newSession()
    session.conf.set(MAX_BROADCAST_BYTES.setting, "5000")
    long_text = F.repeat(F.lit("x"), 6000)
    assert fits_broadcast(session.range(100))
    assert fits_broadcast(session.range(0))
    assert not fits_broadcast(session.range(1).select(long_text.alias("text")))
    assert not fits_broadcast(
        session.range(1).select(
            F.struct(F.array(long_text).alias("texts")).alias("nested")
        )
    )
