"""The standard run: every report and maintained table over one snapshot folder.

Each function takes a Spark session and the folder holding the snapshot's
tables (``<root>/<table>.parquet``) and returns the result as a DataFrame.
Parameters come from :data:`fleetgrowth.config.STANDARD_RUN`.  Jobs that
maintain a table write it below the session's shared checkpoint folder
(``spark.checkpoint.dir``), in a folder of their own per run, and return
the table as written.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from fleetgrowth.config import STANDARD_RUN as RUN
from fleetgrowth.operators import customers as cust
from fleetgrowth.operators import latest, nested
from fleetgrowth.operators import ledger as ledger_ops
from fleetgrowth.plans import audit, cards, crm, growth, ingest, messaging, scoring, usage
from fleetgrowth.session import new_run_folder
from fleetgrowth.sources.sinks import read_table, replace_partitions
from fleetgrowth.sources.tables import TableSet, require_columns, table_path
from fleetgrowth.streaming import funnel as funnel_stream
from fleetgrowth.streaming import ledger as ledger_stream
from fleetgrowth.streaming import volume as volume_stream

# Usage -------------------------------------------------------------------


def fuel_volume_history(spark: SparkSession, root: str) -> DataFrame:
    return usage.fuel_volume_history(TableSet(spark, root).fuel_volume)


def recent_fuel_volume(spark: SparkSession, root: str) -> DataFrame:
    return usage.recent_fuel_volume(TableSet(spark, root).fuel_volume, RUN.as_of, RUN.usage)


def trailing_months_revenue(spark: SparkSession, root: str) -> DataFrame:
    return usage.trailing_months_revenue(TableSet(spark, root).fuel_revenue, RUN.as_of, RUN.usage.trailing_months)


def revenue_by_registration(spark: SparkSession, root: str) -> DataFrame:
    return usage.rows_for_registrations(TableSet(spark, root).fuel_revenue, RUN.lookup_registration_keys)


def volume_by_registration(spark: SparkSession, root: str) -> DataFrame:
    return usage.rows_for_registrations(TableSet(spark, root).fuel_volume, RUN.lookup_registration_keys)


def customer_by_tax_id(spark: SparkSession, root: str) -> DataFrame:
    return usage.customer_by_tax_id(TableSet(spark, root).fleet_customers, RUN.lookup_tax_id)


def registration_by_billing_code(spark: SparkSession, root: str) -> DataFrame:
    return usage.registration_by_billing_code(TableSet(spark, root).registrations, RUN.lookup_billing_code)


def registration_listing(spark: SparkSession, root: str) -> DataFrame:
    return usage.registration_listing(TableSet(spark, root).registrations)


def tax_id_list_cleanup(spark: SparkSession, root: str) -> DataFrame:
    return cust.tax_id_list_cleanup(TableSet(spark, root).tax_id_list)


def normalize_tax_ids(spark: SparkSession, root: str) -> DataFrame:
    return cust.normalize_tax_ids(TableSet(spark, root).tax_id_list)


def match_customer_list(spark: SparkSession, root: str) -> DataFrame:
    t = TableSet(spark, root)
    return cust.match_customer_list(t.tax_id_list, t.fleet_customers, t.registrations)


def customer_fuel_report(spark: SparkSession, root: str) -> DataFrame:
    t = TableSet(spark, root)
    return usage.customer_fuel_report(
        t.tax_id_list, t.fleet_customers, t.registrations, t.fuel_volume, t.fuel_revenue, RUN.as_of, RUN.usage
    )


def customer_fuel_report_distinct(spark: SparkSession, root: str) -> DataFrame:
    t = TableSet(spark, root)
    return usage.customer_fuel_report_distinct(
        t.tax_id_list, t.fleet_customers, t.registrations, t.fuel_volume, t.fuel_revenue, RUN.as_of, RUN.usage
    )


def customer_fuel_matched(spark: SparkSession, root: str) -> DataFrame:
    t = TableSet(spark, root)
    return usage.customer_fuel_matched(
        t.tax_id_list, t.fleet_customers, t.registrations, t.fuel_volume, t.fuel_revenue, RUN.as_of, RUN.usage
    )


def volume_revenue_check(spark: SparkSession, root: str) -> DataFrame:
    t = TableSet(spark, root)
    return usage.volume_revenue_check(t.fuel_volume, t.fuel_revenue, t.registrations, RUN.lookup_billing_code, RUN.usage)


def volume_revenue_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    t = TableSet(spark, root)
    return usage.volume_revenue_reconciliation(t.fuel_volume, t.fuel_revenue, RUN.usage)


def fuel_revenue_detail(spark: SparkSession, root: str) -> DataFrame:
    t = TableSet(spark, root)
    return usage.fuel_revenue_detail(t.fuel_revenue, t.registrations, RUN.usage)


def referral_fuel_volume(spark: SparkSession, root: str) -> DataFrame:
    t = TableSet(spark, root)
    return usage.referral_fuel_volume(t.fuel_volume, t.registrations, t.billing_codes, RUN.referral, RUN.usage)


def referral_fuel_revenue(spark: SparkSession, root: str) -> DataFrame:
    t = TableSet(spark, root)
    return usage.referral_fuel_revenue(t.fuel_revenue, t.registrations, t.billing_codes, RUN.referral, RUN.usage)


def referral_volume_monthly(spark: SparkSession, root: str) -> DataFrame:
    t = TableSet(spark, root)
    return usage.referral_volume_monthly(t.fuel_volume, t.registrations, t.billing_codes, RUN.referral, RUN.usage)


def fuel_volume_late_loads(spark: SparkSession, root: str) -> DataFrame:
    return usage.fuel_volume_late_loads(TableSet(spark, root).fuel_volume)


def referral_volume_by_channel(spark: SparkSession, root: str) -> DataFrame:
    t = TableSet(spark, root)
    return usage.referral_volume_by_channel(
        t.fuel_volume, t.registrations, t.billing_codes, RUN.referral, RUN.usage, RUN.channels
    )


def registration_activity_monthly(spark: SparkSession, root: str) -> DataFrame:
    return usage.registration_activity_monthly(TableSet(spark, root).registrations)


def tax_id_list_enrichment(spark: SparkSession, root: str) -> DataFrame:
    t = TableSet(spark, root)
    return usage.tax_id_list_enrichment(t.tax_id_list, t.fleet_customers, t.registrations, t.company_register)


def fuel_volume_quality(spark: SparkSession, root: str) -> DataFrame:
    """Write the monthly quality counts to a data-quality table and return it."""
    t = TableSet(spark, root)
    counts = usage.fuel_volume_quality(t.fuel_volume, t.registrations)
    out = os.path.join(new_run_folder(spark, "fuel_volume_quality"), "table")
    replace_partitions(counts, out, ["reference_date"])
    return read_table(spark, out, counts.schema)


# Card revenue --------------------------------------------------------------


def _ledger(t: TableSet, all_keys: bool = False) -> DataFrame:
    return cards.card_ledger(
        t.card_authorizations, t.topup_invoices, t.cobrand_transactions, t.card_contracts, RUN.cards, all_keys=all_keys
    )


def net_authorizations(spark: SparkSession, root: str) -> DataFrame:
    return ledger_ops.net_authorizations(TableSet(spark, root).card_authorizations, RUN.cards)


def paid_topups(spark: SparkSession, root: str) -> DataFrame:
    return ledger_ops.paid_topups(TableSet(spark, root).topup_invoices)


def cobrand_commissions(spark: SparkSession, root: str) -> DataFrame:
    t = TableSet(spark, root)
    return ledger_ops.cobrand_commissions(t.cobrand_transactions, t.card_contracts, RUN.cards)


def card_contract_lookup(spark: SparkSession, root: str) -> DataFrame:
    return nested.contract_cards(TableSet(spark, root).card_contracts)


def cobrand_installment_lines(spark: SparkSession, root: str) -> DataFrame:
    return nested.installment_lines(TableSet(spark, root).cobrand_transactions)


def merge_card_ledgers(spark: SparkSession, root: str) -> DataFrame:
    """Write the ledger partitioned by year and month and return it."""
    ledger = _ledger(TableSet(spark, root))
    out = os.path.join(new_run_folder(spark, "card_ledger"), "table")
    replace_partitions(ledger, out, ["year", "month"])
    return read_table(spark, out, ledger_ops.LEDGER_SCHEMA)


def merge_card_ledgers_all_keys(spark: SparkSession, root: str) -> DataFrame:
    return _ledger(TableSet(spark, root), all_keys=True)


def card_revenue_report(spark: SparkSession, root: str) -> DataFrame:
    """Write the report table partitioned by year and month and return it."""
    t = TableSet(spark, root)
    report = cards.card_revenue_report(_ledger(t), t.card_contracts, t.billing_codes)
    out = os.path.join(new_run_folder(spark, "card_revenue_report"), "table")
    replace_partitions(report, out, ["year", "month"])
    return read_table(spark, out, report.schema)


def card_revenue_monthly_totals(spark: SparkSession, root: str) -> DataFrame:
    return cards.card_revenue_monthly_totals(_ledger(TableSet(spark, root)))


def referral_card_revenue(spark: SparkSession, root: str) -> DataFrame:
    t = TableSet(spark, root)
    return cards.referral_card_revenue(_ledger(t), t.card_contracts, t.billing_codes, RUN.channels)


def card_revenue_by_size_class(spark: SparkSession, root: str) -> DataFrame:
    t = TableSet(spark, root)
    return cards.card_revenue_by_size_class(_ledger(t), t.card_contracts, t.billing_codes, t.company_register, RUN.sizes)


def card_utilization(spark: SparkSession, root: str) -> DataFrame:
    t = TableSet(spark, root)
    return cards.card_utilization(t.card_contracts, t.card_authorizations, RUN.cards)


def contract_last_purchase_monthly(spark: SparkSession, root: str) -> DataFrame:
    return cards.contract_last_purchase_monthly(TableSet(spark, root).card_authorizations, RUN.cards)


def topup_payment_monthly(spark: SparkSession, root: str) -> DataFrame:
    return cards.topup_payment_monthly(TableSet(spark, root).topup_invoices)


def active_cards_by_contract_month(spark: SparkSession, root: str) -> DataFrame:
    return cards.active_cards_by_contract_month(TableSet(spark, root).card_authorizations, RUN.cards)


def approx_active_cards_by_contract_month(spark: SparkSession, root: str) -> DataFrame:
    return cards.approx_active_cards_by_contract_month(TableSet(spark, root).card_authorizations, RUN.cards)


# CRM and referrals ---------------------------------------------------------


def fill_blank_profile(spark: SparkSession, root: str) -> DataFrame:
    return crm.fill_blank_profile(TableSet(spark, root).billing_codes)


def classify_company_size(spark: SparkSession, root: str) -> DataFrame:
    return crm.classify_company_size(TableSet(spark, root).company_register, RUN.sizes)


def attribute_channel(spark: SparkSession, root: str) -> DataFrame:
    return crm.attribute_channel(TableSet(spark, root).billing_codes, RUN.channels)


def attribute_campaign(spark: SparkSession, root: str) -> DataFrame:
    return crm.attribute_campaign(TableSet(spark, root).billing_codes, RUN.channels)


def flag_online_sales(spark: SparkSession, root: str) -> DataFrame:
    return crm.flag_online_sales(TableSet(spark, root).billing_codes, RUN.online)


def latest_billing_code_per_contract(spark: SparkSession, root: str) -> DataFrame:
    return latest.latest_billing_code_per_contract(TableSet(spark, root).billing_codes)


def referral_cohort_billing_codes(spark: SparkSession, root: str) -> DataFrame:
    return crm.referral_cohort_billing_codes(TableSet(spark, root).billing_codes, RUN.referral)


def referral_billing_codes(spark: SparkSession, root: str) -> DataFrame:
    t = TableSet(spark, root)
    return crm.referral_billing_codes(t.billing_codes, t.company_register, RUN.referral, RUN.channels, RUN.sizes)


def channel_monthly_acquisitions(spark: SparkSession, root: str) -> DataFrame:
    return crm.channel_monthly_acquisitions(referral_billing_codes(spark, root))


def active_companies_by_activity(spark: SparkSession, root: str) -> DataFrame:
    return crm.active_companies_by_activity(TableSet(spark, root).company_register)


def active_companies_by_state_size(spark: SparkSession, root: str) -> DataFrame:
    return crm.active_companies_by_state_size(TableSet(spark, root).company_register, sizes=RUN.sizes)


def latest_contract_profile(spark: SparkSession, root: str) -> DataFrame:
    t = TableSet(spark, root)
    return crm.latest_contract_profile(t.billing_codes, t.card_contracts, t.company_register, RUN.online, RUN.sizes)


def crm_user_sample(spark: SparkSession, root: str) -> DataFrame:
    return crm.crm_user_sample(TableSet(spark, root).billing_codes, RUN.user_sample_size)


# Messaging -----------------------------------------------------------------


def messaging_funnel(spark: SparkSession, root: str) -> DataFrame:
    return messaging.messaging_funnel(TableSet(spark, root).message_sends, RUN.messages)


def classify_messages(spark: SparkSession, root: str) -> DataFrame:
    return messaging.classify_messages(TableSet(spark, root).message_sends, RUN.messages)


def service_funnel_monthly(spark: SparkSession, root: str) -> DataFrame:
    return messaging.service_funnel_monthly(TableSet(spark, root).message_sends, RUN.messages)


def campaign_funnel_by_label(spark: SparkSession, root: str) -> DataFrame:
    return messaging.campaign_funnel_by_label(TableSet(spark, root).message_sends, RUN.messages)


# Growth ---------------------------------------------------------------------


def referral_company_journey(spark: SparkSession, root: str) -> DataFrame:
    t = TableSet(spark, root)
    return growth.referral_company_journey(t.leads, t.opportunities, t.billing_codes, t.card_authorizations, RUN.referral, RUN.opportunities, RUN.cards)


def referral_lead_conversion(spark: SparkSession, root: str) -> DataFrame:
    t = TableSet(spark, root)
    return growth.referral_lead_conversion(t.leads, t.billing_codes, RUN.referral, RUN.channels)


def market_penetration(spark: SparkSession, root: str) -> DataFrame:
    t = TableSet(spark, root)
    return growth.market_penetration(t.company_register, t.fleet_customers)


def cross_sell_offers(spark: SparkSession, root: str) -> DataFrame:
    t = TableSet(spark, root)
    return growth.cross_sell_offers(t.fleet_customers, t.registrations, t.fuel_revenue, t.freight_daily, t.billing_codes, t.card_authorizations, RUN.cards)


def channel_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    t = TableSet(spark, root)
    return growth.channel_cohort_retention(_ledger(t), t.card_authorizations, t.card_contracts, t.billing_codes, RUN.channels, RUN.cards)


def consultant_portfolio_monthly(spark: SparkSession, root: str) -> DataFrame:
    t = TableSet(spark, root)
    return growth.consultant_portfolio_monthly(_ledger(t), t.card_authorizations, t.card_contracts, t.billing_codes, RUN.cards)


def channel_revenue_attribution(spark: SparkSession, root: str) -> DataFrame:
    t = TableSet(spark, root)
    return growth.channel_revenue_attribution(_ledger(t), t.leads, t.opportunities, t.billing_codes, t.card_contracts, RUN.channels)


def customer_usage_monthly(spark: SparkSession, root: str) -> DataFrame:
    t = TableSet(spark, root)
    return growth.customer_usage_monthly(t.fleet_customers, t.registrations, t.fuel_volume, t.freight_daily, t.fuel_revenue, RUN.usage)


def fuel_volume_by_status_in_force(spark: SparkSession, root: str) -> DataFrame:
    t = TableSet(spark, root)
    return growth.fuel_volume_by_status_in_force(t.fuel_volume, t.registrations, RUN.usage)


def won_deal_forecast_accuracy(spark: SparkSession, root: str) -> DataFrame:
    t = TableSet(spark, root)
    return growth.won_deal_forecast_accuracy(t.opportunities, t.registrations, t.fuel_volume, RUN.usage)


def lead_deduplication(spark: SparkSession, root: str) -> DataFrame:
    return growth.lead_deduplication(TableSet(spark, root).leads)


def communication_lead_uplift(spark: SparkSession, root: str) -> DataFrame:
    t = TableSet(spark, root)
    return growth.communication_lead_uplift(t.message_sends, t.leads, RUN.referral, RUN.messages)


def registration_churn_risk(spark: SparkSession, root: str) -> DataFrame:
    t = TableSet(spark, root)
    return scoring.registration_churn_risk(t.fuel_volume, t.fuel_revenue, RUN.score_cutoff)


def lead_conversion_score(spark: SparkSession, root: str) -> DataFrame:
    t = TableSet(spark, root)
    return scoring.lead_conversion_score(t.leads, t.billing_codes, RUN.referral.since, RUN.score_cutoff)


def source_link_audit(spark: SparkSession, root: str) -> DataFrame:
    """Check that the linked tables have all their columns, then count what the reports' joins lose or multiply."""
    names = audit.linked_tables()
    require_columns(spark, names, root)
    t = TableSet(spark, root)
    return audit.source_link_audit({name: t.table(name) for name in names})


def agent_workday_summary(spark: SparkSession, root: str) -> DataFrame:
    return messaging.agent_workday_summary(TableSet(spark, root).calls)


# Maintained tables ---------------------------------------------------------


def current_registrations(spark: SparkSession, root: str) -> DataFrame:
    """Merge the snapshot's registration versions into a fresh current table and return it."""
    out = os.path.join(new_run_folder(spark, "current_registrations"), "table")
    ingest.merge_current_registrations(spark, TableSet(spark, root).registrations, out)
    return ingest.read_current_registrations(spark, out)


def current_billing_codes(spark: SparkSession, root: str) -> DataFrame:
    """Merge the snapshot's CRM extract rows into a fresh current table and return it."""
    out = os.path.join(new_run_folder(spark, "current_billing_codes"), "table")
    ingest.merge_current_billing_codes(spark, TableSet(spark, root).billing_codes, out)
    return ingest.read_current_billing_codes(spark, out)


def register_latest_per_tax_id(spark: SparkSession, root: str) -> DataFrame:
    """Merge the snapshot's register into a fresh one-row-per-tax-id table and return it."""
    out = os.path.join(new_run_folder(spark, "register_latest_per_tax_id"), "table")
    ingest.merge_register(spark, TableSet(spark, root).company_register, out)
    return ingest.read_register(spark, out)


def ingest_card_authorizations(spark: SparkSession, root: str) -> DataFrame:
    """Load the snapshot's authorisation files; return the clean table."""
    run = new_run_folder(spark, "ingest_card_authorizations")
    clean = os.path.join(run, "clean")
    ingest.ingest_card_authorizations(
        spark, table_path(root, "card_authorizations"), clean, os.path.join(run, "quarantine"), RUN.cards
    )
    return ingest.read_card_authorizations(spark, clean)


def ingest_fuel_volume(spark: SparkSession, root: str) -> DataFrame:
    """Load the snapshot's volume files into a curated table and return it."""
    out = os.path.join(new_run_folder(spark, "ingest_fuel_volume"), "table")
    ingest.ingest_fuel_volume(spark, table_path(root, "fuel_volume"), out)
    return ingest.read_fuel_volume(spark, out)


# Streams -------------------------------------------------------------------


def _stream_folders(spark: SparkSession, job: str) -> tuple[str, str]:
    run = new_run_folder(spark, job)
    return os.path.join(run, "table"), os.path.join(run, "checkpoint")


def authorizations_stream_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Stream the snapshot's authorisations through the maintained ledger and return the table."""
    table, checkpoint = _stream_folders(spark, "authorizations_stream_ledger")
    query = ledger_stream.stream_net_authorizations(
        spark, table_path(root, "card_authorizations"), table, checkpoint, RUN.cards
    )
    query.awaitTermination()
    return ledger_stream.read_net_authorizations(spark, table)


def message_funnel_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream the snapshot's send records through the maintained funnel and return the table."""
    table, checkpoint = _stream_folders(spark, "message_funnel_stream")
    query = funnel_stream.stream_messaging_funnel(
        spark, table_path(root, "message_sends"), table, checkpoint, RUN.messages
    )
    query.awaitTermination()
    return funnel_stream.read_messaging_funnel(spark, table)


def monthly_volume_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Stream the snapshot's volume rows through the maintained monthly table and return it."""
    table, checkpoint = _stream_folders(spark, "monthly_volume_incremental")
    query = volume_stream.stream_monthly_volume(spark, table_path(root, "fuel_volume"), table, checkpoint)
    query.awaitTermination()
    return volume_stream.read_monthly_volume(spark, table)
