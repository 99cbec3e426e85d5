"""Plan shape: no Python evaluation or cartesian products in the batch
plans, pruned scans, and a per-task limit before the preview's shuffle."""

from brandpulse.operators import reports
from brandpulse.plans.model import kpi_rows, stored_kpi
from folders import data_dir


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_kpi_plan_is_jvm_only_and_has_no_cartesian(spark):
    p = plan(kpi_rows(spark, data_dir("sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in p


def test_report_scan_reads_only_needed_columns(spark):
    p = plan(reports.platform_engagement(stored_kpi(spark, data_dir("sf0.001"))))
    schema = p[p.index("ReadSchema"):].split("\n")[0]
    assert "platform_name" in schema and "campaign_name" not in schema


def test_preview_limits_rows_per_goal_before_the_shuffle(spark):
    p = plan(reports.kpi_preview(stored_kpi(spark, data_dir("sf0.001"))))
    assert "WindowGroupLimit" in p
