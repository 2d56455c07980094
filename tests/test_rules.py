"""Hand-computed cases for the column rules: tax ids, durations, size classes,
channels, blanks, message families and rates.

Company names, tax ids and sources below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetgrowth.functions.dates import add_months, trailing_start
from fleetgrowth.functions.durations import duration_clock_text, duration_seconds, duration_text
from fleetgrowth.functions.rules import (
    acquisition_campaign,
    acquisition_channel,
    fill_blank,
    final_size,
    message_campaign,
    online_sales_flag,
    sole_trader_flag,
)
from fleetgrowth.functions.tax_ids import digits_only, padded_tax_id, strip_punctuation
from fleetgrowth.operators.customers import tax_id_list_cleanup
from fleetgrowth.plans.messaging import rate
from fleetgrowth.sources.uploads import read_tax_id_upload


def _one_column(spark, values, dtype=T.StringType()):
    return spark.createDataFrame([(v,) for v in values], T.StructType([T.StructField("v", dtype)]))


def _apply(spark, values, expr, dtype=T.StringType()):
    df = _one_column(spark, values, dtype)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_tax_id_cleanings(spark):
    # The last id carries a non-breaking space and an en dash, as hand-typed lists do.
    raw = ["00.012.345/0001-90", "12345000190", "1234567800019099", "n/a", "", None, "12 345\u00a0678/0001\u201390"]
    assert _apply(spark, raw, digits_only) == [
        "00012345000190", "12345000190", "1234567800019099", "", "", None, "123456780001" "90",
    ]
    # Longer ids are cut to their first 14 digits; digit-free text pads to zeros.
    assert _apply(spark, raw, padded_tax_id) == [
        "00012345000190", "00012345000190", "12345678000190", "00000000000000", "00000000000000", None,
        "12345678000190",
    ]
    assert _apply(spark, raw, strip_punctuation) == [
        "00012345000190", "12345000190", "1234567800019099", "na", "", None, "12 345\u00a06780001\u201390",
    ]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet="0123456789./- abc", max_size=20)), min_size=1, max_size=15))
def test_padded_tax_id_is_idempotent_and_fourteen_wide(spark, values):
    df = _one_column(spark, values).select(padded_tax_id("v").alias("p"))
    twice = df.select("p", padded_tax_id("p").alias("pp")).collect()
    for p, pp in twice:
        assert p == pp
        assert p is None or (len(p) == 14 and p.isdigit())


def test_duration_parsing_reads_fixed_positions(spark):
    raw = ["1900-01-01 01:02:03.250", "1900-01-01 00:00:07.5", "1900-01-01 00:01:07", "garbage", None]
    got = _apply(spark, raw, duration_seconds)
    assert got[0] == 3723.25
    # A one-digit fraction reads as milliseconds, a missing fraction gives NULL.
    assert got[1] == 7.005
    assert got[2] is None
    assert got[3] is None and got[4] is None


def test_duration_text_forces_two_characters(spark):
    got = _apply(spark, [67.0, 7530.0, 59.0, 0.0, None], duration_text, T.DoubleType())
    assert got == ["01:7.", "12:30", "00:59", "00:0.", None]


def test_duration_clock_text_pads_whole_parts(spark):
    got = _apply(spark, [67.0, 7530.0, 59.9, 0.0, None], duration_clock_text, T.DoubleType())
    assert got == ["01:07", "125:30", "00:59", "00:00", None]


def test_size_classes(spark):
    rows = [
        ("Micro", "12 OFICINA"),
        ("Micro", "OFICINA 99"),
        ("Micro", "OFICINA"),
        ("Micro", None),
        ("Micro", "7"),
        ("Small", "12 OFICINA"),
        (None, "12 OFICINA"),
    ]
    df = spark.createDataFrame(rows, "size string, name string")
    out = df.select(sole_trader_flag("size", "name").alias("flag"), "size").select(
        "flag", final_size("size", F.col("flag")).alias("final")
    )
    assert [tuple(r) for r in out.collect()] == [
        ("MEI", "MEI"),
        ("MEI", "MEI"),
        ("não MEI", "ME"),
        ("não MEI", "ME"),
        ("MEI", "MEI"),
        ("não MEI", "Small"),
        ("não MEI", None),
    ]


def test_channel_and_campaign_first_match_wins(spark):
    rows = [
        ("Referral", "store-ref", "camp"),
        ("Referral Qualified", "refapp", "camp"),
        ("Online Sales", None, "camp"),
        ("Outbound", "refapp", "camp"),
        ("Outbound", "store-ref", "camp"),
        ("Outbound", None, "camp"),
        (None, None, "camp"),
    ]
    df = spark.createDataFrame(rows, "source string, origin string, utm string")
    out = df.select(
        acquisition_channel("source", "origin").alias("channel"),
        acquisition_campaign("source", "origin", "utm").alias("campaign"),
    )
    assert [tuple(r) for r in out.collect()] == [
        ("direct", "store-ref"),
        ("direct", None),
        ("store_self_service", "camp"),
        ("store_self_service", None),
        ("store_abandonment", "camp"),
        ("Outbound", None),
        (None, None),
    ]


def test_online_sales_flag_is_case_sensitive(spark):
    got = _apply(spark, ["Online Sales", "web store", "Store", None, "online sales"], online_sales_flag)
    assert got == ["OLS", "OLS", "OUTRO", "OUTRO", "OUTRO"]


def test_blank_means_null_or_empty_only(spark):
    df = spark.createDataFrame([("a", "x"), ("", "x"), (" ", "x"), (None, "x")], "p string, f string")
    assert [r[0] for r in df.select(fill_blank("p", "f")).collect()] == ["a", "x", " ", "x"]
    counts = spark.createDataFrame([(3, 9), (None, 9)], "p int, f int")
    assert [r[0] for r in counts.select(fill_blank("p", "f")).collect()] == [3, 9]


def test_message_families(spark):
    names = [
        "Base Usuarios Novembro",
        "Aviso usuários",
        "Clientes ativos",
        "Parceiro Card  Promo",
        "Canais digitais",
        "TESTE interno",
        "RefCard lançamento",
        "Outra coisa",
        None,
    ]
    assert _apply(spark, names, message_campaign) == [
        "users", "users", "customers", "partner", "channels", "test", "card", "other", "other",
    ]


def test_rates_guard_zero_and_null(spark):
    df = spark.createDataFrame([(5, 10), (5, 0), (None, 4), (5, None)], "n bigint, d bigint")
    got = [r[0] for r in df.select(rate(F.col("n"), F.col("d"))).collect()]
    assert got == [0.5, None, None, None]


def test_trailing_period_starts_two_months_back():
    assert add_months(dt.date(2024, 1, 31), -2) == dt.date(2023, 11, 30)
    assert add_months(dt.date(2024, 3, 31), -1) == dt.date(2024, 2, 29)


def test_trailing_start_literal(spark):
    row = spark.range(1).select(
        trailing_start(dt.date(2023, 11, 15)).alias("a"),
        trailing_start(dt.date(2024, 1, 31)).alias("b"),
        trailing_start(dt.date(2024, 1, 1), 1).alias("c"),
    ).first()
    assert (row.a, row.b, row.c) == (dt.date(2023, 9, 1), dt.date(2023, 11, 1), dt.date(2024, 1, 1))


def test_uploaded_list_keeps_leading_zeros_and_padded_header(spark, tmp_path):
    # A made-up upload: the header has spaces around the name, ids keep leading zeros.
    upload = tmp_path / "list.csv"
    upload.write_text(' CNPJ ,listed_by\n00012345000190,ana\n 00.012.345/0001-90 ,bia\n,caio\n', encoding="utf-8")
    listed = read_tax_id_upload(spark, str(upload))
    rows = [tuple(r) for r in tax_id_list_cleanup(listed).collect()]
    assert rows == [
        ("00012345000190", "00012345000190", "00012345000190", 14),
        (" 00.012.345/0001-90 ", "00012345000190", "00012345000190", 14),
        (None, None, None, None),
    ]
