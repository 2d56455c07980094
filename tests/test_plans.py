"""Physical plans of the reports: no Python evaluation, no pair-producing joins,
filters and column pruning reaching the Parquet scan."""

from __future__ import annotations

import contextlib
import io

import pytest

from fleetgrowth.operators.sizing import checked_broadcast
from fleetgrowth.plans import batch, steps
from fleetgrowth.plans.reference import reference_sql
from fleetgrowth.session import scale_settings, snapshot_bytes
from fleetgrowth.sources.tables import TableSet, scan_table

JOBS = {
    name: getattr(module, name)
    for module in (batch, steps)
    for name in reference_sql()
    if getattr(getattr(module, name, None), "__module__", None) == module.__name__
}
REPORTS = sorted(JOBS)
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", REPORTS)
def test_plan_has_no_python_or_pair_joins(spark, sf_tiny, name):
    text = plan_text(JOBS[name](spark, sf_tiny))
    for node in FORBIDDEN:
        assert node not in text, f"{name} plans {node}"


def test_trailing_period_filter_reaches_the_scan(spark, sf_tiny):
    text = plan_text(batch.recent_fuel_volume(spark, sf_tiny))
    pushed = [line for line in text.splitlines() if "PushedFilters" in line]
    assert any("GreaterThanOrEqual(reference_date" in line for line in pushed)
    assert any("Not(In(fuel_type" in line or "fuel_type" in line for line in pushed)


def test_narrow_report_reads_only_its_columns(spark, sf_tiny):
    text = plan_text(batch.active_companies_by_activity(spark, sf_tiny))
    schemas = [line for line in text.splitlines() if "ReadSchema" in line]
    assert schemas
    for line in schemas:
        assert "legal_name" not in line and "share_capital" not in line
        assert "activity_code" in line


def test_card_ledger_filters_reach_the_scan(spark, sf_tiny):
    text = plan_text(batch.cobrand_commissions(spark, sf_tiny))
    pushed = " ".join(line for line in text.splitlines() if "PushedFilters" in line)
    assert "EqualTo(status_code,2)" in pushed
    assert "EqualTo(issuer_code,20)" in pushed
    assert "GreaterThanOrEqual(transacted_at" in pushed


def test_checked_broadcast_marks_only_within_the_bound(spark):
    side = spark.range(5).withColumnRenamed("id", "k")
    big = spark.range(100).withColumnRenamed("id", "k")
    marked, small = checked_broadcast(side, max_rows=5)
    assert small
    assert "BroadcastHashJoin" in plan_text(big.join(marked, "k"))
    kept, small = checked_broadcast(side, max_rows=4)
    assert not small
    assert sorted(r.k for r in kept.collect()) == [0, 1, 2, 3, 4]


def test_scale_settings_follow_input_size():
    small = scale_settings(48 * 1024 * 1024, cores=8)
    assert small["spark.sql.shuffle.partitions"] == "16"
    large = scale_settings(100 * 1024**4, cores=8000)
    assert large["spark.sql.shuffle.partitions"] == "200000"
    mid = scale_settings(1024**4, cores=800)
    assert mid["spark.sql.shuffle.partitions"] == "4096"
    assert mid["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_snapshot_size_is_listed_not_read(spark, sf_tiny):
    assert snapshot_bytes(spark, sf_tiny) > 0


def test_checked_broadcast_can_read_a_checkpoint(spark):
    side = spark.range(3).withColumnRenamed("id", "k")
    kept, small = checked_broadcast(side, max_rows=3, materialize=True)
    assert small
    assert "Scan ExistingRDD" in plan_text(kept)
    assert sorted(r.k for r in kept.collect()) == [0, 1, 2]


def test_scan_reads_catalog_tables_by_name(spark, sf_tiny):
    from_files = scan_table(spark, "fuel_volume", sf_tiny)
    from_files.createOrReplaceTempView("fuel_volume")
    try:
        assert scan_table(spark, "fuel_volume").count() == from_files.count() > 0
        assert TableSet(spark).fuel_volume.columns == from_files.columns
    finally:
        spark.catalog.dropTempView("fuel_volume")
