"""Plan shape of the jobs: no Python evaluation, no all-pairs joins, no unpartitioned window,
and single scans of the largest tables where the design promises them."""

import os

import pytest

from dayledger.plans import consolidation, documents, ingest, metrics, quality, sheets

JOBS = [
    (consolidation, "consolidate_stored_records"), (consolidation, "restatement_history"),
    (metrics, "monthly_rollup"), (metrics, "payment_mix"), (metrics, "mom_growth"),
    (metrics, "station_ranking"), (metrics, "month_pace"), (quality, "run_summary"),
    (quality, "diagnose_low_months"), (quality, "audit_flagged_sample"),
    (quality, "file_yield"), (ingest, "scope_reports"), (ingest, "changed_files"),
    (sheets, "sheet_records"), (sheets, "numbers_right_of_labels"),
    (documents, "document_records"), (documents, "document_payments"),
]


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("mod,name", JOBS, ids=[n for _, n in JOBS])
def test_plan_has_no_slow_shapes(spark, data_root, mod, name):
    plan = plan_of(getattr(mod, name)(spark, os.path.join(data_root, "sf0.001")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    # Every window is partitioned.
    assert unpartitioned_windows(getattr(mod, name)(spark, os.path.join(data_root, "sf0.001"))) == 0


def unpartitioned_windows(df) -> int:
    """Number of window operators without partition keys in the optimized plan."""
    count, stack = 0, [df._jdf.queryExecution().optimizedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "Window" and node.partitionSpec().isEmpty():
            count += 1
        children = node.children()
        stack.extend(children.apply(i) for i in range(children.size()))
    return count


def test_the_window_check_sees_an_unpartitioned_window(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    df = spark.range(10).withColumn("r", F.row_number().over(Window.orderBy("id")))
    assert unpartitioned_windows(df) == 1


def test_sheet_records_read_cells_once(spark, data_root):
    plan = plan_of(sheets.sheet_records(spark, os.path.join(data_root, "sf0.001")))
    assert plan.count("sheet_cells.parquet") == 1


def test_document_records_read_pages_once(spark, data_root):
    plan = plan_of(documents.document_records(spark, os.path.join(data_root, "sf0.001")))
    assert plan.count("document_pages.parquet") == 1


def shuffles(df) -> int:
    return plan_of(df).count("Exchange hashpartitioning")


def test_few_shuffles_without_broadcasts(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert shuffles(consolidation.consolidate_stored_records(spark, folder)) <= 7
        assert shuffles(sheets.numbers_right_of_labels(spark, folder)) <= 2
        assert shuffles(sheets.value_right_of_labels(spark, folder)) <= 2
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
