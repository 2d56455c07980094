"""Scores learned from how earlier periods turned out.

Each model is fitted on snapshots of the past: what was known at an earlier
cutoff, and what happened in the three months after it.  Nothing dated from the
cutoff on is read.  Histories are described by a few small numbers, so the
training rows are counted by their features first and a model is fitted on
those counts, whose number does not grow with the data.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgrowth.functions.dates import add_months

HORIZON_MONTHS = 3
SCORE_PLACES = 9
STEPS = 48  # of the share of months in which a registration bought


def counted_outcomes(past: DataFrame, features: list[str]) -> DataFrame:
    """How many ``rows`` of ``past`` have each outcome and features, in one order, so that equal input gives equal scores.

    The counts are finished in many tasks, and only then do the few rows meet
    in one: a task that finishes all of them holds a table for each partition.
    """
    counted = past.groupBy("outcome", *features).agg(F.count("*").cast("double").alias("rows"))
    return counted.repartition(1).sortWithinPartitions("outcome", *features)


def learned_scores(past: DataFrame, current: DataFrame, key: str, kinds: list[str], amounts: list[str], score: str) -> DataFrame:
    """``key`` and ``score``, the chance of ``outcome`` for each row of ``current`` as ``past`` suggests it.

    All features are small whole numbers from 0 on.  Each value of one of
    ``kinds`` has a weight of its own, and one that the past never had adds
    none; ``amounts`` have one weight for every unit.  If all past outcomes are
    alike, or there are none, every row gets the same score.
    """
    features = kinds + amounts
    counted = counted_outcomes(past, features).cache()
    totals = {r["outcome"]: r["n"] for r in counted.groupBy("outcome").agg(F.sum("rows").alias("n")).collect()}
    if len(totals) < 2:
        counted.unpersist()
        return current.select(key, F.lit(float(next(iter(totals), 0.5))).alias(score))
    codes = [f"{f} code" for f in kinds]
    steps = [
        OneHotEncoder(inputCols=kinds, outputCols=codes, handleInvalid="keep", dropLast=False),
        VectorAssembler(inputCols=codes + amounts, outputCol="features"),
        LogisticRegression(labelCol="outcome", weightCol="rows", regParam=1e-4, standardization=False, maxIter=200),
    ]
    model = Pipeline(stages=steps).fit(counted)
    counted.unpersist()
    chance = F.round(vector_to_array("probability")[1], SCORE_PLACES)
    return model.transform(current).select(key, chance.alias(score))


def _past(snapshot: Callable[[dt.date], DataFrame], outcome: Callable[[DataFrame, dt.date], DataFrame], cutoff: dt.date, periods: int) -> DataFrame:
    """Snapshots at earlier cutoffs, each with what happened in the months up to the next."""
    found = None
    for period in range(1, periods + 1):
        then = add_months(cutoff, -period * HORIZON_MONTHS)
        rows = outcome(snapshot(then), then)
        found = rows if found is None else found.unionByName(rows)
    return found


def registration_churn_risk(fuel_volume: DataFrame, fuel_revenue: DataFrame, cutoff: dt.date, periods: int = 2) -> DataFrame:
    """Each registration that bought fuel in the three months before ``cutoff``, by its risk of buying none in the next three.

    A registration is described by how steadily it bought: the share of months
    since the data begin, the last twelve months and the last three, how long
    ago it last did, and in how many of the last three it brought revenue.
    """
    months = fuel_volume.where(F.col("reference_date") < F.lit(cutoff)).select("registration_sk", "reference_date").distinct()
    paid = fuel_revenue.where((F.col("reference_date") < F.lit(cutoff)) & (F.col("revenue_total") > 0)).select("registration_sk", "reference_date").distinct()
    both = months.withColumn("bought", F.lit(1)).unionByName(paid.withColumn("bought", F.lit(0)))
    begin = months.agg(F.min("reference_date")).first()[0]

    def snapshot(then: dt.date) -> DataFrame:
        ago = F.months_between(F.lit(then), F.col("reference_date")).cast("int")  # 1 in the month before
        bought = F.col("bought") == 1
        known = both.where(F.col("reference_date") < F.lit(then)).groupBy("registration_sk").agg(
            F.count_if(bought).alias("months"),
            F.count_if(bought & (ago <= 12)).cast("int").alias("year"),
            F.count_if(bought & (ago <= HORIZON_MONTHS)).cast("int").alias("recent"),
            F.min(F.when(bought, ago)).alias("gap"),
            F.least(F.count_if(~bought & (ago <= HORIZON_MONTHS)), F.lit(3)).cast("int").alias("paying"),
        )
        span = max((then.year - begin.year) * 12 + then.month - begin.month, 1) if begin else 1
        steady = F.least(F.round(F.col("months") * STEPS / span), F.lit(STEPS)).cast("int")
        recent = F.least("recent", F.lit(31))
        return known.where("recent > 0").select("registration_sk", steady.alias("steady"), F.least("year", F.lit(31)).alias("year"), recent.alias("recent"), "gap", "paying")

    def outcome(rows: DataFrame, then: dt.date) -> DataFrame:
        until = add_months(then, HORIZON_MONTHS)
        stayed = months.where((F.col("reference_date") >= F.lit(then)) & (F.col("reference_date") < F.lit(until)))
        stayed = stayed.select("registration_sk").distinct().withColumn("stayed", F.lit(1))
        return rows.join(stayed, "registration_sk", "left").select("*", F.when(F.col("stayed").isNull(), 1.0).otherwise(0.0).alias("outcome")).drop("stayed")

    return learned_scores(_past(snapshot, outcome, cutoff, periods), snapshot(cutoff), "registration_sk", ["recent", "gap", "paying"], ["steady", "year"], "churn_risk")


def lead_conversion_score(leads: DataFrame, billing_codes: DataFrame, since: dt.date, cutoff: dt.date) -> DataFrame:
    """Each company with leads since ``since``, by its chance of getting a billing code in the three months from ``cutoff`` on.

    A company is described by how many billing codes it had, and how many leads.
    """
    asked = leads.where(F.col("tax_id").isNotNull() & (F.col("created_at") < F.lit(cutoff))).select("tax_id", "created_at")
    codes = billing_codes.where(F.col("created_at") < F.lit(cutoff)).select(F.col("account.tax_id").alias("tax_id"), "billing_id", "created_at")
    codes = codes.where("tax_id is not null").groupBy("tax_id", "billing_id").agg(F.min("created_at").alias("created_at"))
    few = lambda count: F.least(count, F.lit(20)).cast("int")

    def snapshot(then: dt.date, start: dt.date = since) -> DataFrame:
        companies = asked.where((F.col("created_at") >= F.lit(start)) & (F.col("created_at") < F.lit(then))).groupBy("tax_id")
        held = codes.where(F.col("created_at") < F.lit(then)).groupBy("tax_id").agg(few(F.count("*")).alias("codes"))
        found = companies.agg(F.least(F.count("*"), F.lit(4)).cast("int").alias("leads")).join(held, "tax_id", "left")
        return found.select("tax_id", "leads", F.coalesce("codes", F.lit(0)).alias("codes"))

    def outcome(rows: DataFrame, then: dt.date) -> DataFrame:
        until = add_months(then, HORIZON_MONTHS)
        won = billing_codes.where((F.col("created_at") >= F.lit(then)) & (F.col("created_at") < F.lit(until)))
        won = won.select(F.col("account.tax_id").alias("tax_id")).distinct().withColumn("won", F.lit(1.0))
        return rows.join(won, "tax_id", "left").withColumn("outcome", F.coalesce("won", F.lit(0.0))).drop("won")

    earlier = lambda then: snapshot(then, add_months(since, -HORIZON_MONTHS))
    return learned_scores(_past(earlier, outcome, cutoff, 1), snapshot(cutoff), "tax_id", ["codes", "leads"], [], "score")
