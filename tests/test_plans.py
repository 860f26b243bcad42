"""Plan shape checks: pruning and pushdown reach the scan, batch queries run
without Python on executors."""

import gc
import os
import time

from gridiron.plans import lineup
from gridiron.session import checkpoint_root, folder_names, stored
from gridiron.sources.feed import read_feed


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, data_root):
    feed = read_feed(spark, os.path.join(data_root, "sf0.001")).select("msg_seq", "ingest_ts")
    plan = plan_of(feed)
    assert "ReadSchema: struct<msg_seq:bigint,ingest_ts:timestamp>" in plan


def test_small_price_table_is_broadcast(spark, data_root):
    plan = plan_of(lineup.top_candidates_by_window(spark, os.path.join(data_root, "sf0.001")))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_intermediates_are_deleted_once_unused(spark):
    folder = spark.sparkContext.getCheckpointDir() or checkpoint_root(spark) and spark.sparkContext.getCheckpointDir()
    kept = stored(spark.range(10))
    assert kept.count() == 10
    files = set(folder_names(spark, folder))
    fresh = stored(spark.range(20))
    mine = set(folder_names(spark, folder)) - files
    assert mine and fresh.count() == 20
    del fresh
    for _ in range(40):
        gc.collect()
        spark.sparkContext._jvm.System.gc()
        time.sleep(0.5)
        if not mine & set(folder_names(spark, folder)):
            return
    raise AssertionError("intermediate files were left behind")
