"""Hand-computed cases for the reports' semantics on tiny tables built here.

Every id, name and amount below is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetgrowth.config import OpportunityReferralRules
from fleetgrowth.operators import ledger
from fleetgrowth.operators.latest import latest_billing_code_per_contract, latest_per_key
from fleetgrowth.operators.referral import referred_opportunities
from fleetgrowth.plans import cards, messaging, usage
from fleetgrowth.sources.schemas import TABLES

AS_OF = dt.date(2023, 11, 15)


def table(spark, name, rows):
    schema = TABLES[name]
    names = [f.name for f in schema.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def D(x):
    return Decimal(str(x))


def _volume(reg, month, fuel, product="Card", volume=0, liters=0):
    return {
        "registration_sk": reg,
        "reference_date": month,
        "product_type": product,
        "fuel_type": fuel,
        "volume": D(volume),
        "liters": D(liters),
        "loaded_at": dt.datetime(2024, 1, 1),
    }


def test_recent_fuel_volume_period_and_exclusions(spark):
    rows = [
        _volume(1, dt.date(2023, 8, 1), "Diesel S10", volume=1),
        _volume(1, dt.date(2023, 9, 1), "Diesel S10", volume=2),
        _volume(1, dt.date(2023, 10, 1), "Others", volume=3),
        _volume(1, dt.date(2023, 10, 1), None, volume=4),
        _volume(1, dt.date(2024, 1, 1), "Gasoline", volume=5),
    ]
    out = usage.recent_fuel_volume(table(spark, "fuel_volume", rows), AS_OF).collect()
    # The period has no upper bound; Others and an unknown fuel type are both left out.
    assert [r.volume for r in out] == [D(5), D(2)]


def _fuel_inputs(spark):
    tax_list = table(
        spark,
        "tax_id_list",
        [{"tax_id": "00.012.345/0001-90"}, {"tax_id": "12345000190"}, {"tax_id": "n/a"}, {"tax_id": None}],
    )
    customers = table(
        spark,
        "fleet_customers",
        [{"customer_sk": 1, "tax_id": "00012345000190", "customer_name": "A", "created_on": dt.date(2020, 1, 1)}],
    )
    regs = table(
        spark,
        "registrations",
        [
            {
                "registration_sk": 10,
                "customer_sk": 1,
                "billing_code": "500",
                "activation_date": dt.date(2021, 1, 1),
                "status": "Active",
                "is_last_version": "true",
                "version_start": dt.datetime(2021, 1, 1),
            }
        ],
    )
    october = dt.date(2023, 10, 1)
    volume = table(
        spark,
        "fuel_volume",
        [
            _volume(10, october, "Diesel S10", "A", 100, 50),
            _volume(10, october, "Gasoline", "B", 30, 10),
            _volume(10, dt.date(2023, 11, 1), "Gasoline", "B", 1, 1),
        ],
    )
    revenue = table(
        spark,
        "fuel_revenue",
        [
            {"registration_sk": 10, "reference_date": october, "product_name": "Fuel", "revenue_total": D(7)},
            {"registration_sk": 10, "reference_date": october, "product_name": "Tolls", "revenue_total": D(3)},
        ],
    )
    return tax_list, customers, regs, volume, revenue


def test_customer_fuel_report_counts_each_spelling(spark):
    out = usage.customer_fuel_report(*_fuel_inputs(spark), AS_OF).orderBy("reference_date", "product_type").collect()
    got = [(r.tax_id, str(r.reference_date), r.product_type, r.volume, r.liters, r.revenue) for r in out]
    # Two spellings of one tax id double the sums; the month's revenue repeats on
    # every product row and is not doubled; a month without revenue gets NULL.
    assert got == [
        ("00012345000190", "2023-10-01", "A", D(200), D(100), D(10)),
        ("00012345000190", "2023-10-01", "B", D(60), D(20), D(10)),
        ("00012345000190", "2023-11-01", "B", D(2), D(2), None),
    ]


def test_customer_fuel_report_distinct_counts_once(spark):
    out = usage.customer_fuel_report_distinct(*_fuel_inputs(spark), AS_OF).orderBy("reference_date", "product_type")
    assert [r.volume for r in out.collect()] == [D(100), D(30), D(1)]


def test_customer_fuel_matched_drops_months_without_revenue(spark):
    out = usage.customer_fuel_matched(*_fuel_inputs(spark), AS_OF).orderBy("product_type").collect()
    # Each volume row meets both revenue rows, so volume is counted twice per spelling.
    assert [(r.product_type, r.volume, r.revenue) for r in out] == [("A", D(400), D(20)), ("B", D(120), D(20))]


def _ledger_sources(spark):
    auths = table(
        spark,
        "card_authorizations",
        [
            {"auth_id": 1, "contract_no": 1, "authorized_at": dt.datetime(2023, 10, 5), "txn_type": "PURCHASE",
             "amount": D(100), "network": "NET_A"},
            {"auth_id": 2, "contract_no": 1, "authorized_at": dt.datetime(2023, 10, 6), "txn_type": "BILL_PAYMENT",
             "amount": D(40), "network": "NET_B"},
            {"auth_id": 3, "contract_no": 1, "authorized_at": dt.datetime(2023, 10, 7),
             "txn_type": "BILL_PAYMENT_REVERSAL", "amount": D(15), "network": "NET_A"},
            {"auth_id": 4, "contract_no": 1, "authorized_at": dt.datetime(2023, 10, 8), "txn_type": "WITHDRAWAL",
             "amount": D(999), "network": "NET_A"},
        ],
    )
    topups = table(
        spark,
        "topup_invoices",
        [
            {"invoice_id": 1, "contract_no": 1, "issued_at": dt.datetime(2023, 10, 1),
             "paid_at": dt.datetime(2023, 11, 2), "amount": D(50), "commission": D(2), "fees": None},
            {"invoice_id": 2, "contract_no": 1, "issued_at": dt.datetime(2023, 10, 1), "paid_at": None,
             "amount": D(80), "commission": D(9), "fees": D(9)},
        ],
    )
    cobrand = spark.createDataFrame(
        [(1, 2023, 12, D(300), D(6))],
        "contract_no bigint, year int, month int, cobrand_amount decimal(28,2), cobrand_commission decimal(28,2)",
    )
    return ledger.net_authorizations(auths), ledger.paid_topups(topups), cobrand


def test_net_authorizations_and_fee(spark):
    auth, _, _ = _ledger_sources(spark)
    row = auth.collect()[0]
    assert (row.contract_no, row.year, row.month) == (1, 2023, 10)
    assert row.authorized == D(125)
    assert row.network_fee == Decimal("0.760000")


def test_merge_drops_contract_of_commission_without_authorisations(spark):
    auth, topups, cobrand = _ledger_sources(spark)
    got = [
        (r.contract_no, r.month, r.authorized, r.topup, r.client_revenue, r.network_revenue)
        for r in ledger.merge_card_ledgers(auth, topups, cobrand).collect()
    ]

    def key(t):
        return (t[0] is None, tuple(str(x) for x in t))

    assert sorted(got, key=key) == sorted(
        [
            (1, 10, D(125), D(0), D(0), Decimal("0.76")),
            (1, 11, D(0), D(50), D(2), D(0)),
            (None, 12, D(0), D(0), D(0), D(6)),
        ],
        key=key,
    )
    kept = ledger.merge_card_ledgers_all_keys(auth, topups, cobrand).where("month = 12").collect()
    assert [(r.contract_no, r.cobrand_commission) for r in kept] == [(1, D(6))]


def test_opportunity_date_limits_only_the_source_signal(spark):
    rows = [
        ("O1", "Referral", None, None, dt.datetime(2023, 8, 1)),
        ("O2", "Referral", None, None, dt.datetime(2023, 9, 1)),
        ("O5", None, "x-refapp-y", None, dt.datetime(2022, 1, 1)),
        ("O6", None, None, "refapp", dt.datetime(2022, 1, 1)),
        ("O3", None, None, None, dt.datetime(2020, 1, 1)),
        ("O7", "Outbound", "ads", None, dt.datetime(2024, 1, 1)),
        ("O8", None, None, None, None),
    ]
    df = spark.createDataFrame(rows, "opportunity_id string, lead_source string, origin_name string, coupon string, "
                                     "created_at timestamp_ntz")
    ids = sorted(r.opportunity_id for r in referred_opportunities(df).collect())
    assert ids == ["O2", "O3", "O5", "O6"]
    strict = OpportunityReferralRules(date_applies_to_all=True)
    assert sorted(r.opportunity_id for r in referred_opportunities(df, strict).collect()) == ["O2"]


def test_funnel_rates_guard_null_and_zero(spark):
    rows = [
        {"send_id": 1, "communication_name": "Clientes", "started_at": dt.datetime(2024, 1, 1), "service": "Email",
         "message_count": 4, "status": "Delivered", "opens": 2, "clicks": 3, "sent_at": dt.datetime(2024, 1, 1)},
        {"send_id": 2, "communication_name": "Clientes", "started_at": dt.datetime(2024, 1, 1), "service": "Email",
         "message_count": None, "status": "delivered", "opens": None, "clicks": None,
         "sent_at": dt.datetime(2024, 1, 1)},
        {"send_id": 3, "communication_name": None, "started_at": None, "service": "Chat", "message_count": None,
         "status": "Rejected", "opens": None, "clicks": 1, "sent_at": dt.datetime(2024, 1, 1),
         "seen_at": dt.datetime(2024, 1, 2)},
    ]
    out = messaging.messaging_funnel(table(spark, "message_sends", rows)).orderBy("service").collect()
    chat, email = out
    # Status matching is exact; clicks may exceed opens, so the rate exceeds 1.
    assert (email.messages, email.delivered, email.delivery_rate, email.opens, email.open_rate) == (4, 1, 0.25, 2, 2.0)
    assert email.click_rate == 1.5 and email.campaign == "customers"
    # No message counts: the denominator becomes 1; no deliveries: the open rate is NULL.
    assert (chat.messages, chat.delivered, chat.delivery_rate, chat.open_rate) == (0, 0, 0.0, None)
    assert (chat.click_rate, chat.views, chat.rejected, chat.campaign) == (1.0, 1, 1, "other")


def test_latest_billing_code_breaks_ties_by_id(spark):
    same = dt.datetime(2024, 5, 1)
    rows = [
        {"billing_id": "b1", "billing_code": "1", "contract_no": 7, "created_at": same, "modified_at": same},
        {"billing_id": "b2", "billing_code": "2", "contract_no": 7, "created_at": same, "modified_at": same},
        {"billing_id": "b0", "billing_code": "0", "contract_no": 7, "created_at": dt.datetime(2023, 1, 1),
         "modified_at": same},
        {"billing_id": "b9", "billing_code": "9", "contract_no": None, "created_at": dt.datetime(2025, 1, 1),
         "modified_at": same},
    ]
    out = latest_billing_code_per_contract(table(spark, "billing_codes", rows)).collect()
    assert [(r.contract_no, r.billing_id) for r in out] == [(7, "b2")]


@settings(max_examples=15, deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 4), st.integers(0, 50), st.integers(0, 10**6)), min_size=1, max_size=60,
             unique_by=lambda t: t[2]),
    st.integers(1, 9),
)
def test_latest_per_key_one_row_per_key_under_any_partitioning(spark, rows, parts):
    df = spark.createDataFrame(rows, "k int, ts int, id int").repartition(parts)
    got = {r.k: (r.ts, r.id) for r in latest_per_key(df, ["k"], [F.col("ts").desc(), F.col("id").desc()]).collect()}
    want: dict[int, tuple[int, int]] = {}
    for k, ts, i in rows:
        if k not in want or (ts, i) > want[k]:
            want[k] = (ts, i)
    assert got == want


def test_registration_lookup_matches_exact_64_bit_keys(spark):
    near = 4_000_000_000_000_000_001
    # The two keys differ by 1 but are the same number as doubles.
    assert float(near) == float(near + 1)
    september = dt.date(2023, 9, 1)
    rows = [_volume(near, september, "Diesel S10", volume=1), _volume(near + 1, september, "Diesel S10", volume=2)]
    out = usage.rows_for_registrations(table(spark, "fuel_volume", rows), [near + 1]).collect()
    assert [(r.registration_sk, r.volume) for r in out] == [(near + 1, D(2))]


def test_card_utilization_counts_each_held_card_once(spark):
    issued = dt.date(2023, 1, 1)
    contracts = table(
        spark,
        "card_contracts",
        [
            {"contract_no": 1, "opened_on": issued, "status": "Active",
             "cards": [("c1", issued, False), ("c1", issued, True), ("c2", issued, False), ("c3", issued, None)]},
            {"contract_no": 2, "opened_on": issued, "status": "Active", "cards": []},
        ],
    )
    day = dt.datetime(2023, 5, 1)
    auths = table(
        spark,
        "card_authorizations",
        [
            {"auth_id": 1, "contract_no": 1, "card_no": "c1", "authorized_at": day, "txn_type": "PURCHASE",
             "amount": D(1)},
            {"auth_id": 2, "contract_no": 1, "card_no": "c1", "authorized_at": day, "txn_type": "PURCHASE",
             "amount": D(1)},
            # A purchase with c2 on another contract does not count for contract 1.
            {"auth_id": 3, "contract_no": 9, "card_no": "c2", "authorized_at": day, "txn_type": "PURCHASE",
             "amount": D(1)},
            {"auth_id": 4, "contract_no": 1, "card_no": "c3", "authorized_at": day, "txn_type": "WITHDRAWAL",
             "amount": D(1)},
        ],
    )
    out = cards.card_utilization(contracts, auths).orderBy("contract_no").collect()
    got = [(r.contract_no, r.cards, r.blocked_cards, r.used_cards, r.usage_rate) for r in out]
    assert got == [(1, 3, 1, 1, 1 / 3), (2, 0, 0, 0, None)]


def test_topup_payment_monthly_splits_paid_and_open(spark):
    def invoice(n, contract, issued, paid, amount):
        return {"invoice_id": n, "contract_no": contract, "issued_at": issued, "paid_at": paid, "amount": D(amount)}

    rows = [
        invoice(1, 1, dt.datetime(2023, 10, 30, 23), dt.datetime(2023, 11, 4, 1), 50),
        invoice(2, 1, dt.datetime(2023, 10, 2), dt.datetime(2023, 10, 3), 20),
        invoice(3, 2, dt.datetime(2023, 10, 9), None, 7),
    ]
    out = cards.topup_payment_monthly(table(spark, "topup_invoices", rows)).collect()
    got = [(str(r.month), r.invoices, r.paid_invoices, r.paid_amount, r.open_amount, r.avg_days_to_pay) for r in out]
    # Days count calendar dates: 30 October to 4 November is 5 days whatever the hours.
    assert got == [("2023-10-01", 3, 2, D(70), D(7), 3.0)]


def test_referral_volume_by_channel_uses_newest_channel_and_current_versions(spark):
    account = ("acc", "11222333000144", None, "OFICINA")
    created = dt.datetime(2023, 8, 1)

    def code(billing_id, billing_code, modified, **kw):
        return {"billing_id": billing_id, "billing_code": billing_code, "created_at": created,
                "modified_at": modified, "account": account, "cards_generated": 1,
                "product_record_type": "Fuel card", "status": "Active", **kw}

    codes = table(spark, "billing_codes", [
        code("b1", "500", dt.datetime(2024, 1, 1), lead_source="Referral"),
        code("b1", "500", dt.datetime(2024, 2, 1), lead_source="Outbound", origin_name="refapp"),
        code("b2", "600", dt.datetime(2024, 1, 1), lead_source="Outbound", origin_name="ads"),
    ])

    def reg(sk, billing_code, start):
        return {"registration_sk": sk, "customer_sk": 1, "billing_code": billing_code, "status": "Active",
                "is_last_version": "true", "version_start": start}

    regs = table(spark, "registrations", [
        reg(10, "500", dt.datetime(2021, 1, 1)),
        reg(10, "500", dt.datetime(2022, 1, 1)),
        reg(11, "500", dt.datetime(2021, 1, 1)),
        reg(20, "600", dt.datetime(2021, 1, 1)),
    ])
    sep = dt.date(2023, 9, 1)
    volume = table(spark, "fuel_volume", [
        _volume(10, sep, "Diesel S10", volume=100, liters=10),
        _volume(11, sep, "Gasoline", volume=50, liters=5),
        _volume(11, sep, "Others", volume=5, liters=1),
        _volume(20, sep, "Gasoline", volume=7, liters=1),
        _volume(10, dt.date(2023, 6, 1), "Diesel S10", volume=1000, liters=100),
    ])
    out = usage.referral_volume_by_channel(volume, regs, codes).collect()
    # The newest referred row of code 500 came through the platform tag; registration 10 counts
    # once although it has two versions, and code 600 is not referred.
    assert [(r.channel, str(r.reference_date), r.billing_codes, r.volume, r.liters) for r in out] == [
        ("store_self_service", "2023-09-01", 1, D(150), D(15))
    ]


def test_late_loads_start_at_the_second_month_after(spark):
    sep = dt.date(2023, 9, 1)
    rows = [
        {**_volume(1, sep, "Diesel S10", volume=10), "loaded_at": dt.datetime(2023, 10, 31, 23, 59, 59, 999999)},
        {**_volume(1, sep, "Diesel S10", volume=30), "loaded_at": dt.datetime(2023, 11, 1)},
        {**_volume(1, sep, "Diesel S10", volume=-40), "loaded_at": dt.datetime(2023, 12, 5)},
    ]
    out = usage.fuel_volume_late_loads(table(spark, "fuel_volume", rows)).collect()
    got = [(r.rows, r.volume, r.late_rows, r.late_volume, r.late_share, r.latest_load) for r in out]
    # The month's volume nets to zero, so the late share is undefined.
    assert got == [(3, D(0), 2, D(-10), None, dt.datetime(2023, 12, 5))]
