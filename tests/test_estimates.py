"""The distinct-card estimate against the exact count on a whole snapshot."""

from __future__ import annotations

from pyspark.sql import functions as F

from fleetgrowth.plans import batch, cards
from fleetgrowth.sources.tables import TableSet


def test_estimate_covers_the_same_groups_within_the_bound(spark, sf_small):
    exact = batch.active_cards_by_contract_month(spark, sf_small)
    estimate = batch.approx_active_cards_by_contract_month(spark, sf_small)
    both = exact.join(estimate, ["contract_no", "month"], "full_outer")
    error = F.abs(F.col("active_cards_est") - F.col("active_cards"))
    row = both.select(
        F.count(F.lit(1)).alias("groups"),
        F.count_if(F.col("active_cards").isNull() | F.col("active_cards_est").isNull()).alias("unmatched"),
        F.count_if(error > F.greatest(F.lit(1.0), F.col("active_cards") * 0.1)).alias("outside"),
    ).first()
    assert row.groups == exact.count() > 0
    assert row.unmatched == 0
    assert row.outside == 0


def test_repeated_rows_do_not_raise_the_estimate(spark, sf_small):
    auths = TableSet(spark, sf_small).card_authorizations
    once = cards.approx_active_cards_by_contract_month(auths)
    twice = cards.approx_active_cards_by_contract_month(auths.unionByName(auths))
    diff = once.join(twice.withColumnRenamed("active_cards_est", "twice"), ["contract_no", "month"])
    assert diff.where(F.col("active_cards_est") != F.col("twice")).count() == 0
