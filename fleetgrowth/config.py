"""Business rules and run settings, kept apart from the code that applies them.

Every label, tag, list and date the reports depend on lives in a frozen
dataclass here, so a team can change a campaign tag or an exclusion without
touching a transformation.  The defaults are the values of the standard
reporting run.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from decimal import Decimal


@dataclass(frozen=True)
class ReferralRules:
    """Signals that mark a CRM billing code as acquired through referral.

    A record qualifies when it was created on or after ``since``, its account
    tax id is known and not excluded, and any one signal holds.  All
    comparisons are exact and case-sensitive.
    """

    since: dt.date = dt.date(2023, 7, 1)
    # Lead sources: the plain and the qualified referral source.
    referral_sources: tuple[str, ...] = ("Referral", "Referral Qualified")
    # Origin tags: the referral platform tag and the store tag.
    origin_tags: tuple[str, ...] = ("refapp", "store-ref")
    # Coupon that only the referral platform hands out.
    coupons: tuple[str, ...] = ("refapp",)
    # Billing codes referred by hand, outside any tagged flow.
    listed_billing_codes: tuple[str, ...] = ("1000033", "1000039")
    # The company's own tax id, never counted as a referral.
    excluded_tax_ids: tuple[str, ...] = ("12345679000131",)
    # A test billing record kept out of the billing-code report.
    excluded_billing_ids: tuple[str, ...] = ("a0F00000000035QAA",)


@dataclass(frozen=True)
class OpportunityReferralRules:
    """Referral test for CRM opportunities.

    The date bounds only the lead-source signal: ``(created >= since and
    source in sources) or origin contains a tag or coupon matches or the id
    is listed``.
    """

    since: dt.date = dt.date(2023, 9, 1)
    referral_sources: tuple[str, ...] = ("Referral",)
    origin_substrings: tuple[str, ...] = ("refapp", "store-ref")
    coupons: tuple[str, ...] = ("refapp",)
    listed_opportunity_ids: tuple[str, ...] = ("O3", "O4")
    date_applies_to_all: bool = False


@dataclass(frozen=True)
class ChannelRules:
    """Ordered rules that attribute a billing code to an acquisition channel."""

    referral_sources: tuple[str, ...] = ("Referral", "Referral Qualified")
    plain_referral_source: str = "Referral"
    online_source: str = "Online Sales"
    platform_origin: str = "refapp"
    store_origin: str = "store-ref"
    # Channel labels: direct referral, store self-service, store abandonment.
    direct_label: str = "direct"
    self_service_label: str = "store_self_service"
    abandonment_label: str = "store_abandonment"


@dataclass(frozen=True)
class OnlineSalesRules:
    """Substrings of a lead source that flag an online or store sale."""

    needles: tuple[str, ...] = ("Online Sales", "store")
    flag: str = "OLS"
    other: str = "OUTRO"


@dataclass(frozen=True)
class CompanySizeRules:
    """Size labels of the company register and the sole-trader split."""

    micro: str = "Micro"
    sole_trader: str = "MEI"
    not_sole_trader: str = "não MEI"
    small_firm: str = "ME"


@dataclass(frozen=True)
class MessageRules:
    """Ordered campaign-family rules over a lower-cased communication name.

    Each rule is ``(label, kind, needles)``: ``regex`` needles are searched as
    regular expressions, ``contains`` needles as substrings, and
    ``contains_nospace`` needles as substrings of the name with its ordinary
    spaces removed.  The first rule that holds wins; otherwise ``other``.
    """

    rules: tuple[tuple[str, str, tuple[str, ...]], ...] = (
        ("users", "regex", ("usu[áa]rios",)),
        ("customers", "contains", ("clientes", "refappoficial")),
        ("partner", "contains_nospace", ("parceirocard",)),
        ("channels", "contains", ("canais",)),
        ("test", "contains", ("teste",)),
        ("card", "contains", ("refcard", "brandcard", "refappcard")),
    )
    other: str = "other"
    chat_service: str = "Chat"


@dataclass(frozen=True)
class CardLedgerRules:
    """Transaction types, fee network and partner-network filters of the card ledger."""

    purchase: str = "PURCHASE"
    bill_payment: str = "BILL_PAYMENT"
    bill_reversal: str = "BILL_PAYMENT_REVERSAL"
    fee_network: str = "NET_A"
    # Interchange rate on purchases of the fee network: 0.76 %.
    fee_rate: Decimal = Decimal("0.0076")
    cobrand_status: int = 2
    cobrand_issuer: int = 20
    cobrand_since: dt.date = dt.date(2023, 9, 1)
    valid_txn_types: tuple[str, ...] = (
        "PURCHASE",
        "BILL_PAYMENT",
        "BILL_PAYMENT_REVERSAL",
        "PURCHASE_REVERSAL",
        "WITHDRAWAL",
        "FEE",
    )


@dataclass(frozen=True)
class UsageRules:
    """Filters of the fuel, freight and toll usage reports."""

    excluded_fuel_types: tuple[str, ...] = ("Others",)
    fuelling_product: str = "Fuel"
    trailing_months: int = 3
    revenue_since: dt.date = dt.date(2023, 7, 1)


@dataclass(frozen=True)
class RunSettings:
    """Parameters of the standard reporting run.

    ``as_of`` is the business date the trailing-period reports are anchored
    on; ``None`` means the date of the run.  The lookups are the records the
    ad-hoc inspection reports show.
    """

    as_of: dt.date | None = dt.date(2024, 11, 15)
    lookup_tax_id: str = "12345679000131"
    lookup_billing_code: str = "1000000"
    lookup_registration_keys: tuple[int, ...] = (-3282714644247601167, 5108557407294062127)
    agent: str = "agent1"
    calls_since: dt.date = dt.date(2024, 1, 15)
    user_sample_size: int = 1000
    # Scores learn from what was known before this date and look three months ahead.
    score_cutoff: dt.date = dt.date(2024, 7, 1)
    referral: ReferralRules = field(default_factory=ReferralRules)
    opportunities: OpportunityReferralRules = field(default_factory=OpportunityReferralRules)
    channels: ChannelRules = field(default_factory=ChannelRules)
    online: OnlineSalesRules = field(default_factory=OnlineSalesRules)
    sizes: CompanySizeRules = field(default_factory=CompanySizeRules)
    messages: MessageRules = field(default_factory=MessageRules)
    cards: CardLedgerRules = field(default_factory=CardLedgerRules)
    usage: UsageRules = field(default_factory=UsageRules)


STANDARD_RUN = RunSettings()
