"""Messaging funnel and call reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetgrowth.config import MessageRules
from fleetgrowth.functions.dates import month_start
from fleetgrowth.functions.durations import duration_clock_text, duration_seconds, duration_text
from fleetgrowth.functions.rules import message_campaign

FUNNEL_KEYS = ["communication_name", "started_at", "service"]
FUNNEL_COLUMNS = [
    "communication_name", "started_at", "service", "messages", "delivered", "delivery_rate", "rejected",
    "undeliverable", "expired", "opens", "open_rate", "clicks", "click_rate", "views", "campaign",
]
FUNNEL_SCHEMA = T.StructType(
    [
        T.StructField("communication_name", T.StringType()),
        T.StructField("started_at", T.TimestampNTZType()),
        T.StructField("service", T.StringType()),
        T.StructField("messages", T.LongType()),
        T.StructField("delivered", T.LongType()),
        T.StructField("delivery_rate", T.DoubleType()),
        T.StructField("rejected", T.LongType()),
        T.StructField("undeliverable", T.LongType()),
        T.StructField("expired", T.LongType()),
        T.StructField("opens", T.LongType()),
        T.StructField("open_rate", T.DoubleType()),
        T.StructField("clicks", T.LongType()),
        T.StructField("click_rate", T.DoubleType()),
        T.StructField("views", T.LongType()),
        T.StructField("campaign", T.StringType()),
    ]
)


def rate(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a double, NULL when the denominator is 0 or NULL."""
    return F.try_divide(numerator.cast(T.DoubleType()), denominator.cast(T.DoubleType()))


def classify_messages(message_sends: DataFrame, rules: MessageRules = MessageRules()) -> DataFrame:
    """Each distinct communication name (NULL included) with its campaign family."""
    names = message_sends.select("communication_name").distinct()
    return names.select("communication_name", message_campaign("communication_name", rules).alias("campaign"))


def funnel_counts(message_sends: DataFrame, keys: list[str | Column], rules: MessageRules = MessageRules()) -> DataFrame:
    """Additive funnel counts per group: sums and row counts only, so partial results merge.

    ``message_total`` and ``open_total`` keep NULL when every value was NULL,
    because the rates treat that case apart from a zero.
    """
    status = F.col("status")

    def rows_with(cond: Column) -> Column:
        return F.count_if(F.coalesce(cond, F.lit(False)))

    return message_sends.groupBy(*keys).agg(
        F.sum("message_count").cast(T.LongType()).alias("message_total"),
        rows_with(status == F.lit("Delivered")).alias("delivered"),
        rows_with(status == F.lit("Rejected")).alias("rejected"),
        rows_with(status == F.lit("Undeliverable")).alias("undeliverable"),
        rows_with(status == F.lit("Expired")).alias("expired"),
        F.sum("opens").cast(T.LongType()).alias("open_total"),
        F.sum("clicks").cast(T.LongType()).alias("click_total"),
        rows_with(F.col("seen_at").isNotNull() & (F.col("service") == F.lit(rules.chat_service))).alias("views"),
    )


def funnel_from_counts(counts: DataFrame, rules: MessageRules = MessageRules()) -> DataFrame:
    """Funnel rows with rates and campaign label from :func:`funnel_counts` output."""
    messages = F.coalesce(F.col("message_total"), F.lit(0))
    opens = F.coalesce(F.col("open_total"), F.lit(0))
    clicks = F.coalesce(F.col("click_total"), F.lit(0))
    return counts.select(
        "communication_name",
        "started_at",
        "service",
        messages.cast(T.LongType()).alias("messages"),
        F.col("delivered").cast(T.LongType()).alias("delivered"),
        rate(F.col("delivered"), F.coalesce(F.col("message_total"), F.lit(1))).alias("delivery_rate"),
        F.col("rejected").cast(T.LongType()).alias("rejected"),
        F.col("undeliverable").cast(T.LongType()).alias("undeliverable"),
        F.col("expired").cast(T.LongType()).alias("expired"),
        opens.cast(T.LongType()).alias("opens"),
        rate(opens, F.col("delivered")).alias("open_rate"),
        clicks.cast(T.LongType()).alias("clicks"),
        rate(clicks, F.coalesce(F.col("open_total"), F.lit(1))).alias("click_rate"),
        F.col("views").cast(T.LongType()).alias("views"),
        message_campaign("communication_name", rules).alias("campaign"),
    )


def messaging_funnel(message_sends: DataFrame, rules: MessageRules = MessageRules()) -> DataFrame:
    """Per communication, start time and service: sends, outcomes, opens, clicks, rates, views, label.

    Counts are combined on the map side, so a national mass send holding a
    large share of the rows is reduced before the shuffle.  The label is
    computed once per group, after the reduction.
    """
    return funnel_from_counts(funnel_counts(message_sends, FUNNEL_KEYS, rules), rules)


def campaign_funnel_by_label(message_sends: DataFrame, rules: MessageRules = MessageRules()) -> DataFrame:
    """Monthly funnel totals per campaign family.

    Two reductions: first per communication (which also yields the count of
    distinct communications, NULLs included, without a distinct aggregate),
    then per label and month.
    """
    per_comm = funnel_counts(message_sends, FUNNEL_KEYS, rules)
    labelled = per_comm.select(
        message_campaign("communication_name", rules).alias("campaign"),
        month_start("started_at").alias("month"),
        F.coalesce(F.col("message_total"), F.lit(0)).alias("messages"),
        "delivered",
        F.coalesce(F.col("open_total"), F.lit(0)).alias("opens"),
        F.coalesce(F.col("click_total"), F.lit(0)).alias("clicks"),
    )
    totals = labelled.groupBy("campaign", "month").agg(
        F.count(F.lit(1)).alias("communications"),
        F.sum("messages").cast(T.LongType()).alias("messages"),
        F.sum("delivered").cast(T.LongType()).alias("delivered"),
        F.sum("opens").cast(T.LongType()).alias("opens"),
        F.sum("clicks").cast(T.LongType()).alias("clicks"),
    )
    return totals.select(
        "campaign",
        "month",
        "communications",
        "messages",
        "delivered",
        "opens",
        "clicks",
        rate(F.col("delivered"), F.col("messages")).alias("delivery_rate"),
        rate(F.col("opens"), F.col("delivered")).alias("open_rate"),
        rate(F.col("clicks"), F.col("opens")).alias("click_rate"),
    )


def service_funnel_monthly(message_sends: DataFrame, rules: MessageRules = MessageRules()) -> DataFrame:
    """Monthly funnel totals per send service across all communications.

    Reduced per communication first (which also counts communications
    without a distinct aggregate), then per service and month of the
    communication's start.
    """
    per_comm = funnel_counts(message_sends, FUNNEL_KEYS, rules)
    monthly = per_comm.groupBy("service", month_start("started_at").alias("month")).agg(
        F.count(F.lit(1)).alias("communications"),
        F.coalesce(F.sum("message_total"), F.lit(0)).cast(T.LongType()).alias("messages"),
        F.sum("delivered").cast(T.LongType()).alias("delivered"),
        F.coalesce(F.sum("open_total"), F.lit(0)).cast(T.LongType()).alias("opens"),
        F.coalesce(F.sum("click_total"), F.lit(0)).cast(T.LongType()).alias("clicks"),
        F.sum("views").cast(T.LongType()).alias("views"),
    )
    return monthly.select(
        "service",
        "month",
        "communications",
        "messages",
        "delivered",
        "opens",
        "clicks",
        "views",
        rate(F.col("delivered"), F.col("messages")).alias("delivery_rate"),
        rate(F.col("opens"), F.col("delivered")).alias("open_rate"),
        rate(F.col("clicks"), F.col("opens")).alias("click_rate"),
    )


def parse_call_durations(calls: DataFrame) -> DataFrame:
    """Each call's duration text and its value in seconds."""
    return calls.select("call_id", "duration", duration_seconds("duration").alias("duration_seconds"))


def format_call_durations(calls: DataFrame, *, clock_format: bool = False) -> DataFrame:
    """Each call's duration in seconds and as minutes and seconds text.

    ``clock_format`` writes the text as a zero-padded ``MM:SS`` clock instead
    of the established two-character parts.
    """
    seconds = duration_seconds("duration")
    text = duration_clock_text if clock_format else duration_text
    return calls.select("call_id", seconds.alias("duration_seconds"), text(seconds).alias("duration_text"))


def agent_call_log(calls: DataFrame, agent: str, since: dt.date, *, clock_format: bool = False) -> DataFrame:
    """One agent's calls since a date, with durations in seconds and as text (``clock_format`` as
    in :func:`format_call_durations`)."""
    start = F.lit(f"{since.isoformat()} 00:00:00").cast(T.TimestampNTZType())
    kept = calls.where((F.col("agent") == F.lit(agent)) & (F.col("started_at") >= start))
    seconds = duration_seconds("duration")
    text = duration_clock_text if clock_format else duration_text
    return kept.select("*", seconds.alias("duration_seconds")).withColumn("duration_text", text("duration_seconds"))


def agent_workday_summary(calls: DataFrame, answered: str = "Answered") -> DataFrame:
    """Per agent and day: calls, answered calls, time spent on calls and the longest pause between them.

    Calls may overlap, so a call adds only the time after the latest end so
    far, and a pause lies between that end and a later start.  A call without
    an end after its start counts but takes no time.  A call that runs past
    midnight belongs to the day it started on.
    """
    day = F.col("started_at").cast("date")
    earlier = Window.partitionBy("agent", "day").orderBy("started_at", "ended_at").rowsBetween(Window.unboundedPreceding, -1)
    lasting = F.col("ended_at") > F.col("started_at")
    known = F.max(F.when(lasting, F.col("ended_at"))).over(earlier)
    rows = calls.where(F.col("agent").isNotNull()).withColumn("day", day).withColumn("until", known)
    seconds = lambda start, end: (F.col(end) - start).cast("interval second").cast("decimal(24,6)")
    after = F.greatest("started_at", "until")
    busy = F.when(lasting & (F.col("ended_at") > after), seconds(after, "ended_at"))
    pause = F.when(lasting & (F.col("started_at") > F.col("until")), seconds(F.col("until"), "started_at"))
    total = lambda measure: F.coalesce(measure, F.lit(0)).cast("double")
    return rows.groupBy("agent", "day").agg(
        F.count("*").alias("calls"),
        F.count_if(F.coalesce(F.col("outcome") == answered, F.lit(False))).alias("answered"),
        F.min("started_at").alias("first_call_at"),
        total(F.sum(busy)).alias("busy_seconds"),
        total(F.max(pause)).alias("longest_pause_seconds"),
    )
