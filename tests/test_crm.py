"""Hand-computed cases for the referred billing-code report, plus whole-table
properties that hold whatever the data: a pre-aggregated lookup keeps the fact
rows and totals, and results depend on neither the session's ANSI mode nor its time zone.

Billing ids, tax ids and names below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from snapshot_rows import data_root, sorted_rows
from fleetgrowth.plans import batch, crm, steps
from fleetgrowth.sources.schemas import TABLES
from fleetgrowth.sources.tables import TableSet

SINCE = dt.datetime(2023, 8, 1)


def table(spark, name, rows):
    schema = TABLES[name]
    names = [f.name for f in schema.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def _code(billing_id, **kw):
    row = {
        "billing_id": billing_id,
        "billing_code": "2000" + billing_id[-1],
        "created_at": SINCE,
        "modified_at": SINCE,
        "product_record_type": "Fuel card",
        "status": "Active",
        "cards_generated": 3,
        "account": ("acc-" + billing_id, "11222333000144", "11.222.333/0001-44", "12 OFICINA"),
    }
    row.update(kw)
    return row


def test_referred_billing_codes_signals_and_exclusions(spark):
    rows = [
        _code("b1", lead_source="Referral", origin_name="store-ref", product_profile=""),
        _code("b2", lead_source="Referral", account=None),
        _code("b3", lead_source="Referral", account=("acc3", "12345679000131", None, "OWN COMPANY")),
        _code("a0F00000000035QAA", lead_source="Referral"),
        _code("b5", lead_source="Referral", created_at=dt.datetime(2023, 6, 30, 23, 59)),
        _code("b6", lead_source="Outbound", origin_name="ads", coupon="refapp", product_profile=" ",
              cards_embossed=9),
        _code("b7", billing_code="1000033"),
        _code("b8", lead_source="Outbound", origin_name="ads"),
    ]
    register = table(
        spark,
        "company_register",
        [{"tax_id": "11222333000144", "legal_name": "X", "size_code": "Micro", "activity_code": "1234567",
          "activity_start_date": dt.date(2010, 1, 1), "status": "Active", "updated_at": SINCE}],
    )
    out = crm.referral_billing_codes(table(spark, "billing_codes", rows), register).orderBy("billing_id").collect()
    got = [(r.billing_id, r.channel, r.campaign, r.product_profile, r.cards_embossed, r.final_size) for r in out]
    # No account, the company's own tax id, the test record and an early creation all drop out.
    assert got == [
        ("b1", "direct", "store-ref", "Fuel card", 3, "MEI"),
        ("b6", "Outbound", None, " ", 9, "MEI"),
        ("b7", None, None, "Fuel card", 3, "MEI"),
    ]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_preaggregated_lookup_keeps_fact_rows_and_totals(spark, folder):
    root = os.path.join(data_root(), folder)
    if not os.path.isdir(root):
        pytest.skip(f"no {folder} snapshot")
    facts = TableSet(spark, root).fuel_volume.agg(F.count(F.lit(1)), F.sum("volume")).first()
    joined = steps.join_left_preaggregated(spark, root).agg(F.count(F.lit(1)), F.sum("volume")).first()
    assert tuple(joined) == tuple(facts)


ANSI_SENSITIVE = [
    (steps, "agg_ratio"),
    (steps, "cast_columns"),
    (steps, "math_arithmetic"),
    (steps, "math_mod"),
    (batch, "messaging_funnel"),
    (batch, "campaign_funnel_by_label"),
    (batch, "service_funnel_monthly"),
    (batch, "fuel_volume_late_loads"),
    (batch, "net_authorizations"),
    (batch, "tax_id_list_cleanup"),
]


@pytest.mark.parametrize("module,name", ANSI_SENSITIVE)
def test_results_do_not_depend_on_ansi_mode(spark, sf_small, module, name):
    job = getattr(module, name)
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.ansi.enabled", "true")
        strict = sorted_rows(job(spark, sf_small).collect())
        spark.conf.set("spark.sql.ansi.enabled", "false")
        lenient = sorted_rows(job(spark, sf_small).collect())
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert strict == lenient


ZONE_SENSITIVE = [
    (steps, "date_trunc_month"),
    (steps, "date_to_text"),
    (steps, "date_parts"),
    (steps, "math_floor"),
    (batch, "net_authorizations"),
    (batch, "messaging_funnel"),
    (batch, "fuel_volume_late_loads"),
    (batch, "topup_payment_monthly"),
    (batch, "recent_fuel_volume"),
]


@pytest.mark.parametrize("module,name", ZONE_SENSITIVE)
def test_results_do_not_depend_on_session_time_zone(spark, sf_small, module, name):
    job = getattr(module, name)
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = sorted_rows(job(spark, sf_small).collect())
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        local = sorted_rows(job(spark, sf_small).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc == local
