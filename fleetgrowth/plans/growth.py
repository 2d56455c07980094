"""Growth reports that follow companies and contracts across several sources.

Each source is first reduced to the grain at which it is compared, so no
source's rows multiply another's.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetgrowth.config import CardLedgerRules, ChannelRules, MessageRules, OpportunityReferralRules, ReferralRules, UsageRules
from fleetgrowth.functions.dates import month_start
from fleetgrowth.functions.rules import acquisition_channel, message_campaign
from fleetgrowth.functions.tax_ids import TAX_ID_WIDTH, digits_only
from fleetgrowth.operators.components import components
from fleetgrowth.operators.latest import current_registrations, latest_per_key, register_latest_per_tax_id
from fleetgrowth.operators.referral import referred_billing_rows, referred_leads, referred_opportunities
from fleetgrowth.plans.cards import contract_channels, purchases

REVENUE = T.DecimalType(38, 6)


def _ratio(part: str, whole: str) -> Column:
    return F.try_divide(F.col(part).cast("double"), F.col(whole).cast("double"))


def opportunity_tax_id(masked: str = "tax_id_masked") -> Column:
    """The padded tax id behind one typed by hand; NULL without digits or with too many."""
    digits = digits_only(masked)
    return F.when(F.length(digits).between(1, TAX_ID_WIDTH), F.lpad(digits, TAX_ID_WIDTH, "0"))


def fuel_facts(fuel_volume: DataFrame, rules: UsageRules = UsageRules()) -> DataFrame:
    """Fuel volume rows of the reported fuel types; an unknown type is left out too."""
    return fuel_volume.where(~F.col("fuel_type").isin(*rules.excluded_fuel_types))


# Companies -----------------------------------------------------------------


def referral_company_journey(
    leads: DataFrame,
    opportunities: DataFrame,
    billing_codes: DataFrame,
    card_authorizations: DataFrame,
    referral: ReferralRules = ReferralRules(),
    opportunity_rules: OpportunityReferralRules = OpportunityReferralRules(),
    cards: CardLedgerRules = CardLedgerRules(),
) -> DataFrame:
    """Per referred company, when it first was a lead, an opportunity, a customer and a buyer, and how far it got.

    The sources are stacked with one date column each, and one grouped minimum
    gives the whole journey.
    """
    codes = referred_billing_rows(billing_codes, referral).select(F.col("account.tax_id").alias("tax_id"), "contract_no", "created_at")
    bought = purchases(card_authorizations, cards).groupBy("contract_no").agg(F.min("authorized_at").alias("at"))
    owners = codes.select("tax_id", "contract_no").distinct()
    stages = {
        "first_lead_at": referred_leads(leads, referral).select("tax_id", F.col("created_at").alias("at")),
        "first_opportunity_at": referred_opportunities(opportunities, opportunity_rules).select(opportunity_tax_id().alias("tax_id"), F.col("created_at").alias("at")),
        "first_code_at": codes.select("tax_id", F.col("created_at").alias("at")),
        "first_purchase_at": owners.join(bought, "contract_no").select("tax_id", "at"),
    }
    stacked = None
    for name, rows in stages.items():
        dated = rows.where("tax_id is not null").select("tax_id", F.lit(name).alias("stage"), "at")
        stacked = dated if stacked is None else stacked.unionByName(dated)
    found = stacked.groupBy("tax_id").agg(*[F.min(F.when(F.col("stage") == n, F.col("at"))).alias(n) for n in stages])
    furthest = F.when(F.col("first_purchase_at").isNotNull(), "purchase").when(F.col("first_code_at").isNotNull(), "billing_code")
    return found.withColumn("furthest_stage", furthest.when(F.col("first_opportunity_at").isNotNull(), "opportunity").otherwise("lead"))


def referral_lead_conversion(
    leads: DataFrame, billing_codes: DataFrame, referral: ReferralRules = ReferralRules(), channels: ChannelRules = ChannelRules()
) -> DataFrame:
    """Per creation month and channel: referred leads, their companies, and how many of these got a billing code later.

    A company converted if its latest billing code is later than its first lead
    of the group, so one date a company is enough.
    """
    groups = [month_start("created_at").alias("month"), acquisition_channel("lead_source", "origin_name", channels).alias("channel")]
    companies = referred_leads(leads, referral).groupBy(*groups, "tax_id").agg(F.count("*").alias("n"), F.min("created_at").alias("first_at"))
    latest = billing_codes.groupBy(F.col("account.tax_id").alias("tax_id")).agg(F.max("created_at").alias("latest_at")).where("tax_id is not null")
    counted = companies.join(latest, "tax_id", "left").groupBy("month", "channel").agg(
        F.sum("n").alias("leads"), F.count("tax_id").alias("companies"), F.count_if(F.col("latest_at") > F.col("first_at")).alias("converted")
    )
    return counted.withColumn("conversion_rate", _ratio("converted", "companies"))


def market_penetration(company_register: DataFrame, fleet_customers: DataFrame, active: str = "Active") -> DataFrame:
    """Per state and economic activity: active companies, how many are customers, and their share."""
    companies = register_latest_per_tax_id(company_register).where(F.col("status") == active)
    customers = fleet_customers.where("tax_id is not null").select("tax_id").distinct().withColumn("customer", F.lit(1))
    counted = companies.join(customers, "tax_id", "left").groupBy("state", "activity_code").agg(
        F.count("*").alias("companies"), F.count("customer").alias("customers")
    )
    return counted.withColumn("penetration", _ratio("customers", "companies"))


def cross_sell_offers(
    fleet_customers: DataFrame,
    registrations: DataFrame,
    fuel_revenue: DataFrame,
    freight_daily: DataFrame,
    billing_codes: DataFrame,
    card_authorizations: DataFrame,
    cards: CardLedgerRules = CardLedgerRules(),
) -> DataFrame:
    """For each customer company, the product line it lacks that users of its own lines most often have.

    Companies with the same lines get the same offer, so offers are worked out
    once for each set of lines.
    """
    known = fleet_customers.where("tax_id is not null").select("tax_id", "customer_sk")
    owned = current_registrations(registrations).select("registration_sk", "customer_sk").join(known, "customer_sk").select("registration_sk", "tax_id")
    lines = fuel_revenue.select("registration_sk", F.col("product_name").alias("line")).distinct()
    lines = lines.unionByName(freight_daily.select("registration_sk").distinct().withColumn("line", F.lit("Freight")))
    bought = purchases(card_authorizations, cards).select("contract_no").distinct()
    holders = billing_codes.select("contract_no", F.col("account.tax_id").alias("tax_id")).distinct().join(bought, "contract_no", "left_semi")
    by_card = holders.join(known, "tax_id", "left_semi").select("tax_id", F.lit("Card").alias("line"))
    used = owned.join(lines, "registration_sk").select("tax_id", "line").unionByName(by_card).distinct()
    baskets = used.groupBy("tax_id").agg(F.array_sort(F.collect_set("line")).alias("lines"))  # as long as the product list at most
    kinds = baskets.groupBy("lines").agg(F.count("*").alias("companies"))
    pairs = kinds.select("companies", F.explode("lines").alias("because_of"), "lines").select("companies", "because_of", F.explode("lines").alias("offer"))
    pairs = pairs.groupBy("because_of", "offer").agg(F.sum("companies").alias("both"))
    users = pairs.where("because_of = offer").select("because_of", F.col("both").alias("users"))
    shares = pairs.join(users, "because_of").select("because_of", "offer", (F.col("both") / F.col("users")).alias("score"))
    offered = users.select(F.col("because_of").alias("offer")).agg(F.collect_list("offer")).scalar()
    wanted = kinds.select("lines", offered.alias("offers")).select("lines", F.explode("lines").alias("because_of"), "offers")
    wanted = wanted.select("lines", "because_of", F.explode(F.array_except("offers", "lines")).alias("offer"))
    rated = wanted.join(shares, ["because_of", "offer"], "left").withColumn("score", F.coalesce("score", F.lit(0.0)))
    best = latest_per_key(rated, ["lines"], [F.col("score").desc(), F.col("offer").asc(), F.col("because_of").asc()])
    return baskets.join(best, "lines").select("tax_id", "offer", "because_of", "score")


# Cards ---------------------------------------------------------------------


def _dated(ledger: DataFrame, card_contracts: DataFrame) -> DataFrame:
    """The ledger rows of existing contracts with their month as a date."""
    existing = ledger.join(card_contracts.select("contract_no"), "contract_no", "left_semi")
    return existing.withColumn("active_month", F.make_date("year", "month", F.lit(1)))


def channel_cohort_retention(
    ledger: DataFrame,
    card_authorizations: DataFrame,
    card_contracts: DataFrame,
    billing_codes: DataFrame,
    channels: ChannelRules = ChannelRules(),
    cards: CardLedgerRules = CardLedgerRules(),
) -> DataFrame:
    """Per channel and month of first purchase, how many contracts still purchase in each later month, and their revenue.

    Every cohort has a row for each month up to the latest purchase of all,
    also for months in which nothing happened.
    """
    bought = purchases(card_authorizations, cards).select("contract_no", "month").distinct()
    bought = bought.join(card_contracts.select("contract_no"), "contract_no", "left_semi")
    first = bought.groupBy("contract_no").agg(F.min("month").alias("cohort_month"))
    members = first.join(contract_channels(billing_codes, channels), "contract_no", "left")
    since = lambda month: F.months_between(month, "cohort_month").cast("int").alias("months_since")
    money = (F.col("client_revenue") + F.col("network_revenue")).cast(REVENUE)
    active = bought.withColumnRenamed("month", "active_month").select("contract_no", "active_month", F.lit(1).alias("active"), F.lit(0).cast(REVENUE).alias("revenue"))
    earned = _dated(ledger, card_contracts).select("contract_no", "active_month", F.lit(0).alias("active"), money.alias("revenue"))
    facts = active.unionByName(earned).join(members, "contract_no").groupBy("channel", "cohort_month", since("active_month")).agg(
        F.sum("active").alias("active"), F.sum("revenue").cast(REVENUE).alias("revenue")
    )
    latest = bought.agg(F.max("month")).scalar()
    cohorts = members.groupBy("channel", "cohort_month").agg(F.count("*").alias("contracts")).withColumn("latest", latest)
    grid = cohorts.select("channel", "cohort_month", "contracts", F.explode(F.sequence(F.lit(0), F.months_between("latest", "cohort_month").cast("int"))).alias("months_since"))
    g, f = grid.alias("g"), facts.alias("f")
    same = F.col("g.channel").eqNullSafe(F.col("f.channel")) & (F.col("g.cohort_month") == F.col("f.cohort_month")) & (F.col("g.months_since") == F.col("f.months_since"))
    out = g.join(f, same, "left").select("g.*", F.coalesce("active", F.lit(0)).alias("active"), F.coalesce("revenue", F.lit(0)).cast(REVENUE).alias("revenue"))
    return out.select("channel", "cohort_month", "months_since", "contracts", "active", _ratio("active", "contracts").alias("retention"), "revenue")


def consultant_portfolio_monthly(
    ledger: DataFrame, card_authorizations: DataFrame, card_contracts: DataFrame, billing_codes: DataFrame, cards: CardLedgerRules = CardLedgerRules()
) -> DataFrame:
    """Per CRM consultant and month: contracts with card activity, active cards and card revenue.

    A contract belongs to the consultant of its newest billing code.
    """
    newest = latest_per_key(
        billing_codes.where("contract_no is not null"), ["contract_no"], [F.col("created_at").desc(), F.col("billing_id").desc(), F.col("modified_at").desc()]
    )
    owners = newest.select("contract_no", F.col("consultant.user_id").alias("consultant_id"))
    names = billing_codes.groupBy(F.col("consultant.user_id").alias("named_id")).agg(F.min("consultant.name").alias("consultant_name")).where("named_id is not null")
    rows = _dated(ledger, card_contracts).join(owners, "contract_no", "left")
    sums = {"authorized": T.DecimalType(38, 2), "topup": T.DecimalType(38, 2), "client_revenue": T.DecimalType(38, 2), "network_revenue": REVENUE}
    money = rows.groupBy("consultant_id", "year", "month").agg(F.countDistinct("contract_no").alias("contracts"), *[F.sum(c).cast(t).alias(c) for c, t in sums.items()])
    used = purchases(card_authorizations, cards).select("contract_no", "card_no", "month").distinct()
    used = used.join(card_contracts.select("contract_no"), "contract_no", "left_semi").join(owners, "contract_no", "left")
    used = used.groupBy(F.col("consultant_id").alias("by"), F.year("month").alias("y"), F.month("month").alias("m")).agg(F.countDistinct("card_no").alias("active_cards"))
    same = F.col("consultant_id").eqNullSafe(F.col("by")) & (F.col("year") == F.col("y")) & (F.col("month") == F.col("m"))
    out = money.join(used, same, "left").join(names, F.col("consultant_id") == F.col("named_id"), "left")
    return out.select("consultant_id", "consultant_name", "year", "month", "contracts", F.coalesce("active_cards", F.lit(0)).alias("active_cards"), *sums)


def channel_revenue_attribution(
    ledger: DataFrame, leads: DataFrame, opportunities: DataFrame, billing_codes: DataFrame, card_contracts: DataFrame, channels: ChannelRules = ChannelRules()
) -> DataFrame:
    """Card revenue of companies, credited to the channels that touched them before they became customers.

    A company's touches are its first billing code and the leads and
    opportunities before it.  Revenue goes to the first touch, to the billing
    code, and in equal parts to all touches.
    """
    codes = billing_codes.withColumn("tax_id", F.col("account.tax_id"))
    newest = latest_per_key(codes.where("contract_no is not null"), ["contract_no"], [F.col("created_at").desc(), F.col("billing_id").desc(), F.col("modified_at").desc()])
    earned = _dated(ledger, card_contracts).join(newest.select("contract_no", "tax_id").where("tax_id is not null"), "contract_no")
    revenue = earned.groupBy("tax_id").agg(F.sum(F.col("client_revenue") + F.col("network_revenue")).cast("double").alias("revenue"))
    won = latest_per_key(codes.where("tax_id is not null"), ["tax_id"], [F.col("created_at").asc(), F.col("billing_id").asc(), F.col("modified_at").desc()])
    channel = acquisition_channel("lead_source", "origin_name", channels).alias("channel")
    won = won.select("tax_id", channel, F.col("created_at").alias("at"))
    contacts = leads.select("tax_id", channel, F.col("created_at").alias("at")).unionByName(opportunities.select(opportunity_tax_id().alias("tax_id"), channel, F.col("created_at").alias("at")))
    before = contacts.join(won.select("tax_id", F.col("at").alias("won_at")), "tax_id").where("at < won_at").drop("won_at")
    touches = before.withColumn("last", F.lit(0)).unionByName(won.withColumn("last", F.lit(1)))
    touches = touches.groupBy("tax_id", "channel", "at").agg(F.count("*").alias("n"), F.max("last").alias("last"))
    company = Window.partitionBy("tax_id")
    first = F.when(F.col("at") == F.min("at").over(company), F.col("n")).otherwise(0)
    touches = touches.withColumn("first", first).withColumn("all", F.sum("n").over(company)).withColumn("firsts", F.sum("first").over(company))
    shares = touches.groupBy("tax_id", "channel").agg(F.sum(F.col("first") / F.col("firsts")).alias("first"), F.max("last").alias("last"), F.sum(F.col("n") / F.col("all")).alias("all"))
    credited = shares.join(revenue, "tax_id", "left").withColumn("revenue", F.coalesce("revenue", F.lit(0.0)))
    return credited.groupBy("channel").agg(
        F.count("*").alias("companies"), *[F.sum(F.col(c) * F.col("revenue")).alias(n) for c, n in (("first", "first_touch_revenue"), ("last", "last_touch_revenue"), ("all", "linear_revenue"))]
    )


# Usage ---------------------------------------------------------------------


def customer_usage_monthly(
    fleet_customers: DataFrame, registrations: DataFrame, fuel_volume: DataFrame, freight_daily: DataFrame, fuel_revenue: DataFrame, rules: UsageRules = UsageRules()
) -> DataFrame:
    """Fuel, freight and revenue of every customer side by side per month.

    The fact tables are stacked, each with its own measures, and summed once by
    registration and month and once more by customer.
    """
    kinds = {
        "volume": T.DecimalType(28, 2), "liters": T.DecimalType(28, 3), "freight_value": T.DecimalType(28, 2), "emission_amount": T.LongType(), "revenue": T.DecimalType(28, 2),
    }
    sums = [F.sum(c).cast(t).alias(c) for c, t in kinds.items()]
    facts = (
        fuel_facts(fuel_volume, rules).select("registration_sk", month_start("reference_date").alias("month"), "volume", "liters")
        .unionByName(freight_daily.select("registration_sk", month_start("issue_date").alias("month"), "freight_value", "emission_amount"), True)
        .unionByName(fuel_revenue.select("registration_sk", month_start("reference_date").alias("month"), F.col("revenue_total").alias("revenue")), True)
        .groupBy("registration_sk", "month").agg(*sums)
    )
    owners = current_registrations(registrations).select("registration_sk", "customer_sk")
    usage = facts.join(owners, "registration_sk", "left").groupBy("customer_sk", "month").agg(*sums)
    return usage.join(fleet_customers.select("customer_sk", "tax_id"), "customer_sk", "left").select("customer_sk", "tax_id", "month", *kinds)


def fuel_volume_by_status_in_force(fuel_volume: DataFrame, registrations: DataFrame, rules: UsageRules = UsageRules()) -> DataFrame:
    """Monthly fuel volume by the status that each registration had at the end of the month.

    Months and status changes of a registration are sorted into one line of
    time, along which the last status is carried forward.
    """
    measures = {"volume": T.DecimalType(28, 2), "liters": T.DecimalType(28, 3)}
    sums = [F.sum(c).cast(t).alias(c) for c, t in measures.items()]
    months = fuel_facts(fuel_volume, rules).groupBy("registration_sk", "reference_date").agg(*sums)
    end = F.add_months(month_start("reference_date"), 1).cast("timestamp_ntz")
    changes = registrations.select("registration_sk", F.col("version_start").alias("at"), F.struct("status").alias("version"))
    line = months.withColumn("at", end).withColumn("fact", F.lit(0)).unionByName(changes.withColumn("fact", F.lit(1)), True)
    before = Window.partitionBy("registration_sk").orderBy("at", "fact").rowsBetween(Window.unboundedPreceding, 0)
    placed = line.withColumn("status", F.last("version", ignorenulls=True).over(before)["status"]).where("fact = 0")
    return placed.groupBy("reference_date", "status").agg(F.count("*").alias("registrations"), *sums)


def won_deal_forecast_accuracy(opportunities: DataFrame, registrations: DataFrame, fuel_volume: DataFrame, rules: UsageRules = UsageRules(), months: int = 3) -> DataFrame:
    """Per owner, the spend forecast of won opportunities against the fuel that their registrations bought in the months after.

    Volume is summed by billing code and month before it meets the deals.
    """
    newest = fuel_volume.agg(month_start(F.max("reference_date"))).scalar()
    deals = opportunities.where((F.col("stage") == "Won") & F.col("billing_code").isNotNull() & F.col("monthly_forecast").isNotNull() & F.col("stage_changed_on").isNotNull())
    start = month_start("stage_changed_on")
    deals = deals.withColumn("newest", newest).where(F.add_months(start, months) <= F.col("newest")).select("opportunity_id", "owner_name", "billing_code", "monthly_forecast", start.alias("start"))
    owned = registrations.select("registration_sk", "billing_code").distinct()
    bought = fuel_facts(fuel_volume, rules).groupBy("registration_sk", month_start("reference_date").alias("month")).agg(F.sum("volume").alias("volume"))
    bought = bought.join(owned, "registration_sk").groupBy("billing_code", "month").agg(F.sum("volume").alias("volume"))
    money = T.DecimalType(38, 2)
    after = deals.withColumn("month", F.explode(F.transform(F.sequence(F.lit(1), F.lit(months)), lambda k: F.add_months("start", k))))
    met = after.join(bought, ["billing_code", "month"], "left").groupBy("owner_name").agg(
        F.count_if(F.col("month") == F.add_months("start", 1)).alias("deals"),
        F.sum("monthly_forecast").cast(money).alias("forecast"),
        F.coalesce(F.sum("volume"), F.lit(0)).cast(money).alias("actual"),
    )
    return met.withColumn("accuracy", _ratio("actual", "forecast"))


# Messages ------------------------------------------------------------------


def communication_lead_uplift(
    message_sends: DataFrame, leads: DataFrame, referral: ReferralRules = ReferralRules(), messages: MessageRules = MessageRules(), days: int = 7
) -> DataFrame:
    """Per communication, referred leads in the days after its start against the days before.

    Leads before a moment are those of all earlier days plus those earlier on
    its day.  Two such counts give the leads of any period, so no communication
    is paired with its leads.
    """
    sent = message_sends.where("started_at is not null").groupBy("communication_name", "started_at").agg(
        F.count_if(F.coalesce(F.col("status") == "Delivered", F.lit(False))).alias("delivered")
    )
    signal = F.col("lead_source").isin(*referral.referral_sources) | F.col("origin_name").isin(*referral.origin_tags)
    counted = leads.where(signal).groupBy(F.col("created_at").alias("at")).agg(F.count("*").alias("n"))
    shifts = [F.col("started_at") + F.make_dt_interval(days=F.lit(k)) for k in (-days, 0, days)]
    asked = sent.select(F.explode(F.array(*shifts)).alias("at")).distinct().withColumn("n", F.lit(None).cast("long"))
    points = asked.unionByName(counted).withColumn("day", F.col("at").cast("date"))
    totals = points.groupBy("day").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"))  # a row a day
    totals = totals.select("day", (F.sum("n").over(Window.orderBy("day")) - F.col("n")).alias("earlier"))
    own = Window.partitionBy("day").orderBy("at", F.col("n").isNotNull()).rowsBetween(Window.unboundedPreceding, -1)
    before = points.withColumn("own", F.coalesce(F.sum("n").over(own), F.lit(0))).where("n is null").join(totals, "day").select("at", (F.col("own") + F.col("earlier")).alias("leads"))
    for name, shift in zip(("low", "mid", "high"), shifts):
        sent = sent.join(before.select(F.col("at").alias(f"{name} at"), F.col("leads").alias(name)), shift == F.col(f"{name} at"))
    sent = sent.select(
        "communication_name", "started_at", message_campaign("communication_name", messages).alias("campaign"), "delivered",
        (F.col("mid") - F.col("low")).alias("leads_before"), (F.col("high") - F.col("mid")).alias("leads_after"),
    )
    return sent.withColumn("uplift", _ratio("leads_after", "leads_before"))


# Leads ---------------------------------------------------------------------


def lead_deduplication(leads: DataFrame) -> DataFrame:
    """Per lead, the prospect behind it, how many leads that prospect has, and whether this one came first.

    Leads are of one prospect if they share a tax id or an email, directly or
    through other leads.  Each lead is linked only to the smallest lead with
    the same value, so a value that very many leads share adds one link for
    each of them.  Missing and empty values link nothing.
    """
    tax_id = F.coalesce(F.nullif("tax_id", F.lit("")), opportunity_tax_id())
    values = F.create_map(F.lit("tax id"), tax_id, F.lit("email"), F.lower(F.trim("email")))
    signs = leads.select("lead_id", F.explode(values).alias("kind", "value")).where("value <> ''")
    first = signs.groupBy("kind", "value").agg(F.min("lead_id").alias("first"), F.max("lead_id").alias("last")).where("first < last").drop("last")
    links = signs.join(first, ["kind", "value"]).where("lead_id <> first")
    prospects = components(links, "lead_id", "first").select(F.col("node").alias("lead_id"), "component")
    rows = leads.select("lead_id", "created_at").join(prospects, "lead_id", "left")
    rows = rows.select("lead_id", "created_at", F.coalesce("component", "lead_id").alias("prospect_id"))
    known = rows.groupBy("prospect_id").agg(F.count("*").alias("prospect_leads"), F.min(F.struct("created_at", "lead_id")).alias("earliest"))
    return rows.join(known, "prospect_id").select("lead_id", "prospect_id", "prospect_leads", (F.col("lead_id") == F.col("earliest.lead_id")).alias("is_first"))
