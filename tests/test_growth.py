"""Hand-computed cases for the growth, call and audit reports, and what learned scores may depend on.

Every id, name and date below is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fleetgrowth.plans import audit, batch, growth, messaging, scoring
from fleetgrowth.sources.schemas import TABLES
from fleetgrowth.sources.tables import TableSet, require_columns

DAY = dt.datetime(2024, 3, 5)


def table(spark, name, *rows):
    schema = TABLES[name]
    return spark.createDataFrame([tuple(r.get(n) for n in schema.fieldNames()) for r in rows], schema)


def at(hour, minute=0, second=0.0):
    return DAY + dt.timedelta(hours=hour, minutes=minute, seconds=second)


def test_overlapping_calls_count_once_and_pauses_lie_between_them(spark):
    spans = [(9, 0, 9, 30), (9, 10, 9, 20), (9, 25, 9, 40), (10, 0, 10, 5), (9, 50, 9, 50), (10, 30, 10, 10), (23, 50, 24, 10)]
    rows = [{"call_id": k, "agent": "a", "started_at": at(a, b), "ended_at": at(c, d), "outcome": "Answered" if k % 2 else None} for k, (a, b, c, d) in enumerate(spans)]
    rows += [{"call_id": 8, "agent": "a", "started_at": at(11), "outcome": "answered"}, {"call_id": 9, "started_at": at(9)}]
    found = messaging.agent_workday_summary(table(spark, "calls", *rows)).collect()
    minutes = 40 + 5 + 20
    pause = (23 * 60 + 50) - (10 * 60 + 5)
    assert [tuple(r) for r in found] == [("a", DAY.date(), 8, 3, at(9), minutes * 60.0, pause * 60.0)]


def test_missing_columns_are_all_named(spark, tmp_path):
    whole = table(spark, "billing_codes", {"billing_id": "b"})
    whole.drop("contract_no").withColumn("account", F.struct(F.lit("x").alias("account_id"))).write.parquet(str(tmp_path / "billing_codes.parquet"))
    table(spark, "leads").drop("email").write.parquet(str(tmp_path / "leads.parquet"))
    with pytest.raises(ValueError) as error:
        require_columns(spark, ["billing_codes", "leads"], str(tmp_path))
    for name in ("billing_codes.contract_no", "billing_codes.account.tax_id", "leads.email"):
        assert name in str(error.value)
    assert "billing_id" not in str(error.value)


def test_audit_counts_rows_that_joins_lose_or_multiply(spark):
    tables = {name: table(spark, name) for name in audit.linked_tables()}
    near = 9_007_199_254_740_993  # equal to the next key as a double
    tables["fuel_volume"] = table(spark, "fuel_volume", *[{"registration_sk": k} for k in (near, near, near - 1, None, 5, 5, 6)])
    tables["registrations"] = table(spark, "registrations", *[{"registration_sk": k} for k in (near, near, 6)])
    cards = [("c1", None, None), ("c1", None, None), ("c2", None, None)]
    tables["card_contracts"] = table(spark, "card_contracts", {"contract_no": 1, "cards": cards}, {"contract_no": 2, "cards": []})
    tables["cobrand_transactions"] = table(spark, "cobrand_transactions", {"card_no": "c1"}, {"card_no": "c2"}, {"card_no": "c3"})
    found = {r.child: tuple(r)[2:] for r in audit.source_link_audit(tables).collect()}
    assert found["fuel_volume.registration_sk"] == (7, 1, 3, 2, 2)
    assert found["cobrand_transactions.card_no"] == (3, 0, 1, 1, 1)
    assert found["leads.tax_id"] == (0, 0, 0, 0, 0)
    assert len(found) == len(audit.LINKS)


def test_cohorts_have_a_row_for_every_month(spark):
    buy = lambda contract, month: {"auth_id": contract * 100 + month, "contract_no": contract, "card_no": "c", "txn_type": "PURCHASE", "amount": Decimal(1), "authorized_at": dt.datetime(2024, month, 9)}
    auths = table(spark, "card_authorizations", buy(1, 1), buy(1, 4), buy(2, 1), buy(3, 3), buy(9, 6))
    contracts = table(spark, "card_contracts", *[{"contract_no": k} for k in (1, 2, 3)])
    ledger = spark.createDataFrame([(1, 2024, 2, Decimal(5), Decimal(1)), (3, 2024, 3, Decimal(2), Decimal(0))], "contract_no long, year int, month int, client_revenue decimal(29,2), network_revenue decimal(34,6)")
    codes = table(spark, "billing_codes", {"billing_id": "b", "contract_no": 3, "lead_source": "Referral", "created_at": DAY, "modified_at": DAY})
    found = growth.channel_cohort_retention(ledger, auths, contracts, codes)
    rows = sorted((r.channel or "", r.cohort_month.month, r.months_since, r.contracts, r.active, r.retention, int(r.revenue)) for r in found.collect())
    assert rows == [("", 1, 0, 2, 2, 1.0, 0), ("", 1, 1, 2, 0, 0.0, 6), ("", 1, 2, 2, 0, 0.0, 0), ("", 1, 3, 2, 1, 0.5, 0), ("direct", 3, 0, 1, 1, 1.0, 2), ("direct", 3, 1, 1, 0, 0.0, 0)]


def test_leads_of_one_prospect_are_linked_through_others(spark):
    leads = [
        ("d", "00000000000191", None, "Ana@x.example ", 3), ("b", None, "191", None, 2), ("c", "", "0.1-91", "", 2), ("a", None, None, " ana@X.example", 5),
        ("e", None, "no digits", "  ", 1), ("f", "", "123456789012345", "", 1), ("g", None, "", None, 1),
    ]
    chain = [(f"k{n:02}", None, str(7000 + n // 2), f"{(n + 1) // 2}@y.example", 40 - n) for n in range(30)]
    rows = [{"lead_id": k, "tax_id": t, "tax_id_masked": m, "email": e, "created_at": DAY + dt.timedelta(days=d)} for k, t, m, e, d in leads + chain]
    found = {r.lead_id: tuple(r)[1:] for r in growth.lead_deduplication(table(spark, "leads", *rows)).collect()}
    expected = {k: ("a", 4, k == "b") for k in "abcd"} | {k: (k, 1, True) for k in "efg"} | {k: ("k00", 30, k == "k29") for k, *_ in chain}
    assert found == expected
    assert growth.lead_deduplication(table(spark, "leads")).count() == 0


def test_scores_ignore_what_comes_after_the_cutoff(spark, sf_small):
    t, cutoff = TableSet(spark, sf_small), dt.date(2024, 7, 1)
    before = lambda df, column: df.where(F.col(column) < F.lit(cutoff))
    churn = [scoring.registration_churn_risk(v, r, cutoff) for v, r in ((t.fuel_volume, t.fuel_revenue), (before(t.fuel_volume, "reference_date"), before(t.fuel_revenue, "reference_date")))]
    leads = [scoring.lead_conversion_score(a, b, dt.date(2023, 7, 1), cutoff) for a, b in ((t.leads, t.billing_codes), (before(t.leads, "created_at"), before(t.billing_codes, "created_at")))]
    for now, cut in (churn, leads):
        now, cut = (sorted(map(tuple, df.repartition(3).collect())) for df in (now, cut))
        assert now == cut and now
        assert all(0 <= score <= 1 for _, score in now)


def test_churn_risk_ranks_as_well_as_the_months_with_purchases(spark, sf_small):
    volume, cutoff = TableSet(spark, sf_small.replace("sf0.01", "sf0.1")).fuel_volume, dt.date(2024, 7, 1)
    month = F.col("reference_date")
    known = volume.groupBy("registration_sk").agg(
        F.count_distinct(F.when(month < F.lit(cutoff), month)).alias("months"), F.max((month >= F.lit(cutoff)) & (month < F.lit(dt.date(2024, 10, 1)))).alias("stayed")
    )
    scores = batch.registration_churn_risk(spark, sf_small.replace("sf0.01", "sf0.1"))
    rows = scores.join(known, "registration_sk").toPandas()

    def auc(values):
        ranks, churned = values.rank(), ~rows["stayed"]
        n = churned.sum()
        return (ranks[churned].sum() - n * (n + 1) / 2) / (n * (len(rows) - n))

    assert auc(rows["churn_risk"]) >= auc(-rows["months"]) - 0.03


def test_scores_without_a_past_are_alike(spark):
    rows = table(spark, "fuel_volume", *[{"registration_sk": k, "reference_date": dt.date(2024, 6, 1)} for k in (1, 2)])
    found = scoring.registration_churn_risk(rows, table(spark, "fuel_revenue"), dt.date(2024, 7, 1)).collect()
    assert sorted(map(tuple, found)) == [(1, 0.5), (2, 0.5)]
    assert scoring.registration_churn_risk(table(spark, "fuel_volume"), table(spark, "fuel_revenue"), dt.date(2024, 7, 1)).count() == 0


def test_outcomes_are_counted_by_many_tasks_and_meet_in_one(spark):
    past = spark.range(900).selectExpr("cast(id % 2 as double) outcome", "cast(id % 5 as int) a", "cast(id % 3 as int) b")
    counted = scoring.counted_outcomes(past, ["a", "b"])
    assert [tuple(r) for r in counted.collect()] == [(o, a, b, 30.0) for o in (0.0, 1.0) for a in range(5) for b in range(3)]
    plan = counted._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" in plan or "RoundRobinPartitioning(1)" in plan
    assert "Coalesce" not in plan
