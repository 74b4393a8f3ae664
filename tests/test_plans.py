"""Physical plan shapes that matter at scale."""

from datetime import datetime

from aerolake.operators import ids, quality
from aerolake.plans import load as L
from aerolake.sources import pages as PG
from aerolake.sources import tables as TB


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_orphan_join_is_broadcast(spark, sf01):
    p = plan(quality.orphan_report(TB.measurements(spark, sf01), TB.stations(spark, sf01)))
    assert "BroadcastHashJoin" in p or "BroadcastExchange" in p


def test_ids_need_no_single_partition(spark, sf01):
    p = plan(ids.assign_ids(TB.measurements(spark, sf01)))
    assert "SinglePartition" not in p


def test_insert_decision_shuffles_first_arrivals_only(spark, sf01, tmp_path):
    PG.page_cells(TB.hourly_pages(spark, sf01), TB.stations(spark, sf01)).write.parquet(str(tmp_path / "cells"))
    p = plan(L.first_arrivals(spark.read.parquet(str(tmp_path / "cells")), TB.measurements(spark, sf01)))
    assert "SortMergeJoin" not in p and "Window" not in p and "collect_" not in p
    # Stored keys drop out before the one shuffle, and a partial aggregate shrinks what is left.
    assert p.count("Exchange hashpartitioning") == 1 and p.count("partial_min") == 1, p
