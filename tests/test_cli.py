"""The command-line runner: it lists every report and writes one as Parquet."""

from __future__ import annotations

from snapshot_rows import sorted_rows
from fleetgrowth.__main__ import main, reports
from fleetgrowth.plans import batch


def test_lists_reports_and_steps(capsys):
    assert main(["list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "customer_fuel_report" in listed and "join_semi" in listed and "fuel_volume_late_loads" in listed
    assert listed == list(reports())


def test_run_writes_the_report(spark, sf_small, tmp_path):
    out = str(tmp_path / "paid_topups")
    keys = ["spark.sql.shuffle.partitions", "spark.sql.files.maxPartitionBytes"]
    before = {k: spark.conf.get(k) for k in keys}
    try:
        assert main(["run", "paid_topups", "--root", sf_small, "--out", out, "--size-session"]) == 0
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    written = spark.read.parquet(out)
    assert sorted_rows(written.collect()) == sorted_rows(batch.paid_topups(spark, sf_small).collect())
