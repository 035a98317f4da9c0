from __future__ import annotations

from sobremesa import analyses, quality
from sobremesa.graph.model import table_name
from sobremesa.quality.validation import _co_purchase_orders
from sobremesa.session import get_shuffle_partitions
from sobremesa.sources import Store
from tests.tables import items, rows


def test_missing_table_fails_only_its_own_checks(spark, sample, output):
    analyses.monthly_growth(spark, sample, output)
    checks_df = quality.analysis_validation(spark, sample, output)
    assert rows(checks_df.where("status = 'OK'"), "check_name") == [
        ("growth_rows",),
        ("growth_values",),
    ]
    report = Store(spark, output).read_report("analysis_validation")
    assert report["totals"] == {"checks": 6, "ok": 2, "failed": 4, "passed": False}
    assert report["samples"]["top_trends"] is None
    assert len(report["samples"]["months"]) == Store(spark, output).count(
        "monthly_growth"
    )


def test_summary_of_empty_output_reports_failures_without_raising(
    spark, sample, output
):
    assert rows(quality.validation_summary(spark, sample, output)) == [
        ("all", 38, 5, 33, False),
        ("analysis_validation", 6, 0, 6, False),
        ("graph_validation", 14, 0, 14, False),
        ("warehouse_validation", 18, 5, 13, False),
    ]
    missing_df = quality.warehouse_validation(spark, sample, output).where(
        "layer <> 'source'"
    )
    assert set(rows(missing_df, "row_count", "status")) == {(None, "FAIL")}


def test_unreadable_report_fails_entire_suite(spark, sample, output, monkeypatch):
    monkeypatch.setattr(Store, "read_report", lambda *_: {})
    assert ("all", 38, 0, 38, False) in rows(
        quality.validation_summary(spark, sample, output)
    )


def test_co_purchase_order_count_uses_all_shuffle_partitions_for_single_file(
    spark, output
):
    store = Store(spark, output)
    tracker = spark.sparkContext.statusTracker()
    store.write(
        table_name("CONTIENE"),
        spark.range(601, numPartitions=1).selectExpr("id div 2 AS src"),
    )
    store.write(
        table_name("Pedido"),
        spark.range(301, numPartitions=1).selectExpr("id", "'listo' AS estado"),
    )
    previous_job_ids = set(tracker.getJobIdsForGroup())
    assert _co_purchase_orders(None, store) == 300
    jobs = map(tracker.getJobInfo, set(tracker.getJobIdsForGroup()) - previous_job_ids)
    stages = filter(
        None,
        (tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds),
    )
    assert max(stage.numTasks for stage in stages) == get_shuffle_partitions(spark)
