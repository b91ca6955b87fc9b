from __future__ import annotations

from datetime import date
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from cohortscore.operators.cohorts import label_cohorts
from cohortscore.plans.merges import CurrentScores, LabelStore
from cohortscore.queries.feed import UPSERT_CURRENT_SCORES_SQL
from cohortscore.schema import SCORE
from cohortscore.sources.partitioned import PartitionedTable
from cohortscore.sources.tables import load_table, small_table
from tests.comparison import assert_matches_sql, assert_same_rows

SCHEMA = "part int, key string, version int"


@pytest.fixture
def table(spark, tmp_path) -> PartitionedTable:
    table = PartitionedTable(spark, str(tmp_path), SCHEMA, "part")
    table.upsert(
        small_table(spark, [(1, "a", 5), (1, "b", 5), (2, "c", 5)], SCHEMA),
        ["key"],
        ["version"],
    )
    return table


def test_upsert_rewrites_only_affected_partitions(spark, table, tmp_path):
    unaffected_files = set((tmp_path / "part=2").iterdir())
    table.upsert(
        small_table(spark, [(1, "a", 4), (1, "b", 6), (3, "d", 1)], SCHEMA),
        ["key"],
        ["version"],
    )
    assert_same_rows(table.read(), [(1, "a", 5), (1, "b", 6), (2, "c", 5), (3, "d", 1)])
    assert set((tmp_path / "part=2").iterdir()) == unaffected_files
    assert spark.read.parquet(str(tmp_path)).count() == 4


def test_upsert_recovers_from_interrupted_partition_overwrite(spark, table, tmp_path):
    def truncate_partition_and_fail(*_):
        small_table(spark, [], SCHEMA).drop("part").write.parquet(
            f"{tmp_path}/part=1", mode="overwrite"
        )
        raise InterruptedError

    with patch.object(
        PartitionedTable, "replace", truncate_partition_and_fail
    ), pytest.raises(InterruptedError):
        table.upsert(small_table(spark, [(1, "b", 6)], SCHEMA), ["key"], ["version"])
    table.upsert(small_table(spark, [(1, "e", 1)], SCHEMA), ["key"], ["version"])
    assert_same_rows(table.read(), [(1, "a", 5), (1, "b", 6), (1, "e", 1), (2, "c", 5)])


def test_score_batches_are_idempotent_and_order_independent(
    spark, awkward_dir, tmp_path
):
    feed = load_table(spark, awkward_dir, "score_feed")
    store = CurrentScores(spark, str(tmp_path))
    is_newer = F.dayofmonth("scored_at") > 2
    for name, batch in [
        ("newer", feed.filter(is_newer)),
        ("older", feed.filter(~is_newer)),
        ("older", feed.filter(~is_newer)),
    ]:
        store.apply(batch, name)
    assert_matches_sql(store.table.read(), UPSERT_CURRENT_SCORES_SQL, awkward_dir)
    invalid_rows = [
        row for row in feed.collect() if row[SCORE] is None or not 0 <= row[SCORE] <= 1
    ]
    assert_same_rows(
        spark.read.parquet(store.quarantine_path).drop("batch"), invalid_rows
    )


def test_incremental_label_refresh_matches_full_run_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    recharges = load_table(spark, awkward_dir, "recharges")
    store = LabelStore(spark, str(tmp_path))
    before_cutoff = F.col("received_at") < "2026-02-10"
    store.refresh(recharges.filter(before_cutoff), date(2026, 2, 9))
    store.refresh(recharges.filter(~before_cutoff), date(2026, 2, 20))
    closed_window_changes = store.refresh(recharges.limit(0), date(2026, 2, 28))
    assert {
        (row.previous_label, row.change_type) for row in closed_window_changes.collect()
    } == {(None, "updated")}

    assert store.refresh(recharges.filter(before_cutoff), date(2026, 2, 9)).isEmpty()
    assert_same_rows(
        store.table.read(), label_cohorts(recharges, date(2026, 2, 28), [7]).collect()
    )
