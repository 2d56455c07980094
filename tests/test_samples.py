"""The consultant sample: the right size, no repeats, only members of the user set."""

from __future__ import annotations

from pyspark.sql import functions as F

from fleetgrowth.plans import crm
from fleetgrowth.sources.tables import TableSet


def _user_set(billing_codes):
    return {
        (r.user_id, r.name)
        for r in billing_codes.where(F.col("consultant").isNotNull())
        .select("consultant.user_id", "consultant.name")
        .distinct()
        .collect()
    }


def test_sample_size_membership_and_no_repeats(spark, sf_small):
    codes = TableSet(spark, sf_small).billing_codes
    users = _user_set(codes)
    for n in (1, 7, 1000):
        rows = [(r.user_id, r.name) for r in crm.crm_user_sample(codes, n).collect()]
        assert len(rows) == min(n, len(users))
        assert len(set(rows)) == len(rows)
        assert set(rows) <= users
