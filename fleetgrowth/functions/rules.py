"""Ordered business rules as Column expressions.

Each rule set is a ``CASE WHEN`` chain: the first branch that holds wins and
a NULL operand makes its test false.  Everything stays a built-in expression,
so the rules run inside whole-stage code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetgrowth.config import (
    ChannelRules,
    CompanySizeRules,
    MessageRules,
    OnlineSalesRules,
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: Column | str) -> Column:
    """NULL or exactly empty; whitespace is not blank.  Numbers are tested as text."""
    col = _col(c)
    return col.isNull() | (col.cast("string") == F.lit(""))


def fill_blank(c: Column | str, fallback: Column | str) -> Column:
    """``c`` unless it is blank, else ``fallback``."""
    return F.when(is_blank(c), _col(fallback)).otherwise(_col(c))


def _only_digits(c: Column) -> Column:
    return (F.length(c) > 0) & (F.translate(c, "0123456789", "") == F.lit(""))


def sole_trader_flag(size: Column | str, name: Column | str, rules: CompanySizeRules = CompanySizeRules()) -> Column:
    """Sole-trader flag of a company: micro size and a name starting or ending with digits.

    The head and the tail are the first and the last two characters of the
    name (one character gives that character for both); either must be
    non-empty and made only of ASCII digits.
    """
    n = _col(name)
    head = F.substring(n, 1, 2)
    tail = F.substring(n, -2, 2)
    is_sole = (_col(size) == F.lit(rules.micro)) & (_only_digits(head) | _only_digits(tail))
    return F.when(is_sole, F.lit(rules.sole_trader)).otherwise(F.lit(rules.not_sole_trader))


def final_size(size: Column | str, flag: Column, rules: CompanySizeRules = CompanySizeRules()) -> Column:
    """Size class: micro companies split into sole traders and small firms, other sizes kept."""
    micro_class = F.when(flag == F.lit(rules.sole_trader), F.lit(rules.sole_trader)).otherwise(F.lit(rules.small_firm))
    return F.when(_col(size) == F.lit(rules.micro), micro_class).otherwise(_col(size))


def acquisition_channel(source: Column | str, origin: Column | str, rules: ChannelRules = ChannelRules()) -> Column:
    """Channel of a billing code: referral, online or platform tag, store tag, else the source."""
    s, o = _col(source), _col(origin)
    return (
        F.when(s.isin(*rules.referral_sources), F.lit(rules.direct_label))
        .when((s == F.lit(rules.online_source)) | (o == F.lit(rules.platform_origin)), F.lit(rules.self_service_label))
        .when(o == F.lit(rules.store_origin), F.lit(rules.abandonment_label))
        .otherwise(s)
    )


def acquisition_campaign(
    source: Column | str,
    origin: Column | str,
    utm_campaign: Column | str,
    rules: ChannelRules = ChannelRules(),
) -> Column:
    """Campaign behind a billing code: the origin tag for plain referrals, the analytics
    campaign for online and store-tag sales, else NULL."""
    s, o = _col(source), _col(origin)
    return (
        F.when(s == F.lit(rules.plain_referral_source), o)
        .when(s == F.lit(rules.online_source), _col(utm_campaign))
        .when(o == F.lit(rules.store_origin), _col(utm_campaign))
    )


def online_sales_flag(source: Column | str, rules: OnlineSalesRules = OnlineSalesRules()) -> Column:
    """``OLS`` when the lead source mentions an online or store sale (case-sensitive), else ``OUTRO``."""
    s = _col(source)
    hit = F.lit(False)
    for needle in rules.needles:
        hit = hit | s.contains(needle)
    return F.when(hit, F.lit(rules.flag)).otherwise(F.lit(rules.other))


def message_campaign(name: Column | str, rules: MessageRules = MessageRules()) -> Column:
    """Campaign family of a communication name by ordered rules over its lower case."""
    n = F.lower(_col(name))
    squeezed = F.translate(n, " ", "")
    chain = None
    for label, kind, needles in rules.rules:
        test = F.lit(False)
        for needle in needles:
            if kind == "regex":
                test = test | n.rlike(needle)
            elif kind == "contains":
                test = test | n.contains(needle)
            elif kind == "contains_nospace":
                test = test | squeezed.contains(needle)
            else:
                raise ValueError(f"unknown rule kind {kind!r}")
        chain = F.when(test, F.lit(label)) if chain is None else chain.when(test, F.lit(label))
    return chain.otherwise(F.lit(rules.other)) if chain is not None else F.lit(rules.other)
