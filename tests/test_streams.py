"""Maintained tables across restarts: files land in a folder in several steps, the
jobs run after each step with the same checkpoint, and the result must equal
the batch computation over everything that landed, each row counted once.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from snapshot_rows import sorted_rows
from fleetgrowth.operators.ledger import net_authorizations
from fleetgrowth.plans import ingest
from fleetgrowth.sources import schemas
from fleetgrowth.streaming import ledger as ledger_stream
from fleetgrowth.streaming import volume as volume_stream

AUTH_SCHEMA = pa.schema(
    [
        ("auth_id", pa.int64()),
        ("contract_no", pa.int64()),
        ("card_no", pa.string()),
        ("authorized_at", pa.timestamp("us")),
        ("txn_type", pa.string()),
        ("amount", pa.decimal128(18, 2)),
        ("network", pa.string()),
        ("merchant_id", pa.string()),
        ("received_at", pa.timestamp("us")),
    ]
)
VOLUME_SCHEMA = pa.schema(
    [
        ("registration_sk", pa.int64()),
        ("reference_date", pa.date32()),
        ("product_type", pa.string()),
        ("fuel_type", pa.string()),
        ("volume", pa.decimal128(18, 2)),
        ("liters", pa.decimal128(18, 3)),
        ("loaded_at", pa.timestamp("us")),
    ]
)


def _auth(auth_id, contract, authorized, kind, amount, received, network="NET_A"):
    return (auth_id, contract, f"card{auth_id}", authorized, kind, Decimal(amount), network, "m1", received)


def _land(folder: str, name: str, rows, schema: pa.Schema) -> None:
    columns = list(zip(*rows))
    table = pa.table({f.name: pa.array(list(col), type=f.type) for f, col in zip(schema, columns)}, schema=schema)
    pq.write_table(table, os.path.join(folder, name))


def _folders():
    run = tempfile.mkdtemp(prefix="stream-test-")
    landing = os.path.join(run, "landing")
    os.makedirs(landing)
    return landing, os.path.join(run, "table"), os.path.join(run, "checkpoint")


def test_ledger_stream_counts_each_authorisation_once_across_restarts(spark):
    landing, table, checkpoint = _folders()
    oct5, oct6 = dt.datetime(2023, 10, 5), dt.datetime(2023, 10, 6)
    first = [
        _auth(1, 7, oct5, "PURCHASE", "100.00", dt.datetime(2023, 10, 5, 1)),
        _auth(2, 7, oct5, "BILL_PAYMENT", "40.00", dt.datetime(2023, 10, 5, 2), "NET_B"),
    ]
    second = [
        # A re-delivered copy of the first purchase, identical to it.
        _auth(1, 7, oct5, "PURCHASE", "100.00", dt.datetime(2023, 10, 5, 1)),
        _auth(3, 7, oct6, "BILL_PAYMENT_REVERSAL", "15.00", dt.datetime(2023, 10, 7)),
        # Arrives months after its authorisation and still counts in October.
        _auth(4, 7, oct6, "PURCHASE", "10.00", dt.datetime(2024, 2, 1)),
        _auth(5, None, oct6, "PURCHASE", "5.00", dt.datetime(2024, 2, 1)),
    ]

    def run():
        ledger_stream.stream_net_authorizations(spark, landing, table, checkpoint).awaitTermination()
        return sorted_rows(ledger_stream.read_net_authorizations(spark, table).collect())

    _land(landing, "part-1.parquet", first, AUTH_SCHEMA)
    assert run() == [(7, 2023, 10, 140.0, 0.76)]
    _land(landing, "part-2.parquet", second, AUTH_SCHEMA)
    after = run()
    everything = spark.read.schema(schemas.CARD_AUTHORIZATIONS).parquet(landing).dropDuplicates(["auth_id"])
    assert after == sorted_rows(net_authorizations(everything).collect())
    assert after == sorted_rows([(7, 2023, 10, 135.0, 0.836), (None, 2023, 10, 5.0, 0.038)])
    # A restart with nothing new leaves the table as it is.
    assert run() == after


def _vol(reg, month, volume, loaded):
    return (reg, month, "Card", "Diesel S10", Decimal(volume), Decimal("1.000"), loaded)


def test_volume_stream_updates_late_months_without_double_counting(spark):
    landing, table, checkpoint = _folders()
    sep, oct_ = dt.date(2023, 9, 1), dt.date(2023, 10, 1)

    def run():
        volume_stream.stream_monthly_volume(spark, landing, table, checkpoint).awaitTermination()
        return sorted_rows(volume_stream.read_monthly_volume(spark, table).collect())

    _land(landing, "load-1.parquet", [_vol(1, sep, "10.00", dt.datetime(2023, 10, 2))], VOLUME_SCHEMA)
    assert run() == [(1, "2023-09-01", 10.0, 1.0, 1)]
    _land(
        landing,
        "load-2.parquet",
        [_vol(1, sep, "-2.00", dt.datetime(2023, 12, 2)), _vol(1, oct_, "5.00", dt.datetime(2023, 11, 2))],
        VOLUME_SCHEMA,
    )
    assert run() == [(1, "2023-09-01", 8.0, 2.0, 2), (1, "2023-10-01", 5.0, 1.0, 1)]
    assert run() == [(1, "2023-09-01", 8.0, 2.0, 2), (1, "2023-10-01", 5.0, 1.0, 1)]


def test_volume_load_is_idempotent_and_merges_late_months(spark):
    landing, table, _ = _folders()
    sep = dt.date(2023, 9, 1)
    row = _vol(1, sep, "10.00", dt.datetime(2023, 10, 2))
    _land(landing, "load-1.parquet", [row, row], VOLUME_SCHEMA)
    ingest.ingest_fuel_volume(spark, landing, table)
    ingest.ingest_fuel_volume(spark, landing, table)
    stored = ingest.read_fuel_volume(spark, table)
    assert stored.count() == 1
    late = os.path.join(os.path.dirname(landing), "late")
    os.makedirs(late)
    _land(late, "load-2.parquet", [_vol(1, sep, "3.00", dt.datetime(2024, 1, 2)), row], VOLUME_SCHEMA)
    ingest.ingest_fuel_volume(spark, late, table)
    total = ingest.read_fuel_volume(spark, table).agg(F.sum("volume"), F.count(F.lit(1))).first()
    assert (total[0], total[1]) == (Decimal("13.00"), 2)


def test_current_billing_codes_upsert_is_idempotent_and_newer_wins(spark):
    _, table, _ = _folders()
    names = schemas.BILLING_CODES.fieldNames()

    def extract(rows):
        full = [tuple(r.get(n) for n in names) for r in rows]
        return spark.createDataFrame(full, schemas.BILLING_CODES)

    old = {"billing_id": "b1", "billing_code": "1", "status": "Active", "modified_at": dt.datetime(2024, 1, 1)}
    other = {"billing_id": "b2", "billing_code": "2", "status": "Active", "modified_at": dt.datetime(2024, 1, 1)}
    newer = {**old, "status": "Cancelled", "modified_at": dt.datetime(2024, 3, 1)}
    stale = {**old, "status": "Blocked", "modified_at": dt.datetime(2023, 12, 1)}

    def current():
        return sorted((r.billing_id, r.status) for r in ingest.read_current_billing_codes(spark, table).collect())

    ingest.merge_current_billing_codes(spark, extract([old, other, old]), table)
    first = current()
    assert first == [("b1", "Active"), ("b2", "Active")]
    ingest.merge_current_billing_codes(spark, extract([old, other]), table)
    assert current() == first
    ingest.merge_current_billing_codes(spark, extract([newer, stale]), table)
    assert current() == [("b1", "Cancelled"), ("b2", "Active")]
