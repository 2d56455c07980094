"""Second loads into maintained tables: stored rows that the load leaves out stay, stale versions lose.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from fleetgrowth.plans import ingest
from fleetgrowth.sources import schemas, sinks
from fleetgrowth.streaming import funnel, ledger, volume

DAY = dt.datetime(2024, 5, 3)


def rows_of(spark, schema, *rows):
    """Rows with the given fields; the others are NULL."""
    return spark.createDataFrame([tuple(r.get(n) for n in schema.fieldNames()) for r in rows], schema)


def folder() -> str:
    return os.path.join(tempfile.mkdtemp(prefix="maintained-"), "table")


CURRENT = [
    (ingest.merge_current_registrations, ingest.read_current_registrations, schemas.REGISTRATIONS, "registration_sk", "version_start", int),
    (ingest.merge_current_billing_codes, ingest.read_current_billing_codes, schemas.BILLING_CODES, "billing_id", "modified_at", str),
    (ingest.merge_register, ingest.read_register, schemas.COMPANY_REGISTER, "tax_id", "updated_at", str),
]


@pytest.mark.parametrize("merge, read, schema, key, version, kind", CURRENT, ids=lambda x: getattr(x, "__name__", ""))
def test_a_refresh_keeps_stored_keys_and_newer_versions(spark, merge, read, schema, key, version, kind):
    path = folder()
    merge(spark, rows_of(spark, schema, *({key: kind(i), version: DAY, "status": "old"} for i in range(200))), path)
    stale = {key: kind(1), version: DAY - dt.timedelta(days=900), "status": "stale"}
    fresh = {key: kind(2), version: DAY + dt.timedelta(days=1), "status": "new"}
    merge(spark, rows_of(spark, schema, stale, fresh), path)
    found = {r[key]: r["status"] for r in read(spark, path).collect()}
    assert found == {kind(i): "new" if i == 2 else "old" for i in range(200)}


def test_later_files_of_a_month_add_to_it(spark):
    clean, rest = folder(), folder()
    for number, contract in ((1, 7), (2, None), (3, 7), (4, None)):
        raw = folder()
        row = {"auth_id": number, "contract_no": contract, "txn_type": "PURCHASE", "authorized_at": DAY if number < 4 else None}
        rows_of(spark, schemas.CARD_AUTHORIZATIONS, row).write.parquet(raw)
        ingest.ingest_card_authorizations(spark, raw, clean, rest)
    assert {r.auth_id for r in ingest.read_card_authorizations(spark, clean).collect()} == {1, 3}
    assert {r.auth_id for r in ingest.read_card_authorizations(spark, rest).collect()} == {2, 4}


def test_rows_of_an_unknown_month_stay(spark):
    path = folder()
    for key in (1, 2):
        sinks.upsert_partitions(spark, spark.createDataFrame([(key, None)], "k int, month date"), path, ["k"], ["month"])
    assert sinks.read_table(spark, path, spark.createDataFrame([], "k int, month date").schema).count() == 2


def test_late_volume_rows_add_to_their_month(spark):
    path = folder()
    for registration in (1, 2):
        raw = folder()
        rows_of(spark, schemas.FUEL_VOLUME, {"registration_sk": registration, "reference_date": DAY.date()}).write.parquet(raw)
        ingest.ingest_fuel_volume(spark, raw, path)
    assert ingest.read_fuel_volume(spark, path).count() == 2


def test_a_stopped_write_is_finished_by_the_next(spark, monkeypatch):
    path, schema = folder(), "k int, month int"
    rows = spark.createDataFrame([(k, k % 2) for k in range(10)], schema)
    sinks.upsert_partitions(spark, rows, path, ["k"], ["month"])
    update = spark.createDataFrame([(20, 1)], schema)

    def stop(staged, table, partition_by):
        shutil.rmtree(os.path.join(table, "month=1"))  # as if the old partition were gone and the new one not yet there
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(sinks, "_replace", stop)
        with pytest.raises(KeyboardInterrupt):
            sinks.upsert_partitions(spark, update, path, ["k"], ["month"])
    sinks.upsert_partitions(spark, spark.createDataFrame([(30, 1)], schema), path, ["k"], ["month"])
    assert {r.k for r in spark.read.parquet(path).collect()} == {*range(10), 20, 30}
    sinks.upsert_partitions(spark, update, path, ["k"], ["month"])
    assert spark.read.parquet(path).count() == 12


def test_streams_keep_groups_that_a_batch_leaves_out_and_count_late_rows(spark):
    jobs = [
        (ledger.stream_net_authorizations, ledger.read_net_authorizations, schemas.CARD_AUTHORIZATIONS, "contract_no",
         lambda i: {"auth_id": i, "contract_no": i, "txn_type": "PURCHASE", "amount": None, "authorized_at": DAY, "received_at": DAY - dt.timedelta(days=31 * i)}),
        (volume.stream_monthly_volume, volume.read_monthly_volume, schemas.FUEL_VOLUME, "registration_sk",
         lambda i: {"registration_sk": i, "reference_date": DAY.date()}),
        (funnel.stream_messaging_funnel, funnel.read_messaging_funnel, schemas.MESSAGE_SENDS, "communication_name",
         lambda i: {"send_id": i, "communication_name": str(i), "started_at": DAY, "sent_at": DAY - dt.timedelta(days=31 * i)}),
    ]
    for start, read, schema, key, row in jobs:
        landing, table, checkpoint = folder(), folder(), folder()
        for batch in ((1, 2), (3, 3)):
            rows_of(spark, schema, *map(row, batch)).coalesce(1).write.mode("append").parquet(landing)
            start(spark, landing, table, checkpoint).awaitTermination()
        assert sorted(str(r[key]) for r in read(spark, table).select(F.col(key)).collect()) == ["1", "2", "3"]


def authorizations(*months):
    """A purchase in each of the given months of 2024."""
    row = {"contract_no": 7, "txn_type": "PURCHASE", "amount": Decimal(1)}
    return [row | {"auth_id": 10 * m + i, "authorized_at": dt.datetime(2024, m, 3)} for i, m in enumerate(months)]


def test_a_batch_reads_only_the_months_that_it_touches(spark):
    landing, table, checkpoint = folder(), folder(), folder()
    for months in ((1, 2), (2, 2)):
        rows_of(spark, schemas.CARD_AUTHORIZATIONS, *authorizations(*months)).coalesce(1).write.mode("append").parquet(landing)
        ledger.stream_net_authorizations(spark, landing, table, checkpoint).awaitTermination()
        with open(os.path.join(f"{table}_rows", "auth_month=2024-01-01", "part-broken.parquet"), "w") as file:
            file.write("no Parquet file: made up for the test, any read of this month fails on it")
    assert {(r.month, r.authorized) for r in ledger.read_net_authorizations(spark, table).collect()} == {(1, 1), (2, 2)}  # one purchase came twice


def test_a_stream_writes_new_months_once_and_recovers_from_a_stop(spark, monkeypatch):
    landing, table, checkpoint = folder(), folder(), folder()
    rows_of(spark, schemas.CARD_AUTHORIZATIONS, *authorizations(1, 2, 2)).coalesce(1).write.parquet(landing)
    replace = sinks._replace

    def stop(rows, path, partition_by):
        replace(rows, path, partition_by)
        shutil.rmtree(os.path.join(path, "auth_month=2024-01-01"))  # as if this month had not been written yet
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(sinks, "_replace", stop)
        with pytest.raises(StreamingQueryException):
            ledger.stream_net_authorizations(spark, landing, table, checkpoint).awaitTermination()
    assert not os.path.exists(f"{table}_rows_staged")
    ledger.stream_net_authorizations(spark, landing, table, checkpoint).awaitTermination()
    assert {(r.month, r.authorized) for r in ledger.read_net_authorizations(spark, table).collect()} == {(1, 1), (2, 2)}


def test_an_upsert_without_rows_changes_nothing(spark):
    path, schema = folder(), "k int, month int"
    for rows in ([(1, 1), (2, None)], []):
        sinks.upsert_partitions(spark, spark.createDataFrame(rows, schema), path, ["k"], ["month"])
    assert {tuple(r) for r in spark.read.parquet(path).collect()} == {(1, 1), (2, None)}
