"""Declared schemas of the input tables.

Reading with a declared schema keeps ids as text (leading zeros survive),
surrogate keys as exact 64-bit integers and timestamps without a time zone,
whatever a file's writer inferred.  Money is ``decimal(18,2)``.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_I = T.IntegerType()
_D = T.DateType()
_TS = T.TimestampNTZType()
_B = T.BooleanType()
MONEY = T.DecimalType(18, 2)
LITERS = T.DecimalType(18, 3)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


TAX_ID_LIST = _struct(("tax_id", _S), ("listed_by", _S))

FLEET_CUSTOMERS = _struct(
    ("customer_sk", _L), ("tax_id", _S), ("customer_name", _S), ("segment", _S), ("created_on", _D)
)

REGISTRATIONS = _struct(
    ("registration_sk", _L),
    ("customer_sk", _L),
    ("billing_code", _S),
    ("activation_date", _D),
    ("last_transaction_date", _D),
    ("status", _S),
    ("is_last_version", _S),
    ("version_start", _TS),
)

FUEL_VOLUME = _struct(
    ("registration_sk", _L),
    ("reference_date", _D),
    ("product_type", _S),
    ("fuel_type", _S),
    ("volume", MONEY),
    ("liters", LITERS),
    ("loaded_at", _TS),
)

FUEL_REVENUE = _struct(
    ("registration_sk", _L),
    ("reference_date", _D),
    ("product_name", _S),
    ("revenue_total", MONEY),
    ("revenue_merchant", MONEY),
    ("revenue_client", MONEY),
)

CARD = _struct(("card_no", _S), ("issued_on", _D), ("blocked", _B))

CARD_CONTRACTS = _struct(
    ("contract_no", _L), ("opened_on", _D), ("status", _S), ("cards", T.ArrayType(CARD, True))
)

CARD_AUTHORIZATIONS = _struct(
    ("auth_id", _L),
    ("contract_no", _L),
    ("card_no", _S),
    ("authorized_at", _TS),
    ("txn_type", _S),
    ("amount", MONEY),
    ("network", _S),
    ("merchant_id", _S),
    ("received_at", _TS),
)

TOPUP_INVOICES = _struct(
    ("invoice_id", _L),
    ("contract_no", _L),
    ("issued_at", _TS),
    ("paid_at", _TS),
    ("amount", MONEY),
    ("commission", MONEY),
    ("fees", MONEY),
)

INSTALLMENT = _struct(("installment_no", _I), ("commission", MONEY))

COBRAND_TRANSACTIONS = _struct(
    ("txn_id", _L),
    ("card_no", _S),
    ("transacted_at", _TS),
    ("amount", MONEY),
    ("status_code", _I),
    ("issuer_code", _I),
    ("installments", T.ArrayType(INSTALLMENT, True)),
)

ACCOUNT = _struct(("account_id", _S), ("tax_id", _S), ("tax_id_masked", _S), ("legal_name", _S))
CONSULTANT = _struct(("user_id", _S), ("name", _S))

BILLING_CODES = _struct(
    ("billing_id", _S),
    ("billing_code", _S),
    ("contract_no", _L),
    ("billing_type", _S),
    ("account", ACCOUNT),
    ("lead_source", _S),
    ("origin_name", _S),
    ("coupon", _S),
    ("created_at", _TS),
    ("activated_on", _D),
    ("last_transaction_on", _D),
    ("product_profile", _S),
    ("product_record_type", _S),
    ("status", _S),
    ("cards_embossed", _I),
    ("cards_generated", _I),
    ("cards_active", _I),
    ("cards_active_month", _I),
    ("utm_campaign", _S),
    ("utm_content", _S),
    ("utm_medium", _S),
    ("business_unit", _S),
    ("sales_structure", _S),
    ("relationship_structure", _S),
    ("migrated_on", _D),
    ("days_idle", _I),
    ("consultant", CONSULTANT),
    ("modified_at", _TS),
)

COMPANY_REGISTER = _struct(
    ("tax_id", _S),
    ("legal_name", _S),
    ("share_capital", MONEY),
    ("size_code", _S),
    ("activity_code", _S),
    ("state", _S),
    ("activity_start_date", _D),
    ("status", _S),
    ("updated_at", _TS),
)

MESSAGE_SENDS = _struct(
    ("send_id", _L),
    ("communication_name", _S),
    ("started_at", _TS),
    ("service", _S),
    ("message_count", _I),
    ("status", _S),
    ("opens", _I),
    ("clicks", _I),
    ("sent_at", _TS),
    ("seen_at", _TS),
)

LEADS = _struct(
    ("lead_id", _S),
    ("business_unit", _S),
    ("created_at", _TS),
    ("first_name", _S),
    ("email", _S),
    ("legal_name", _S),
    ("company", _S),
    ("tax_id_masked", _S),
    ("tax_id", _S),
    ("status", _S),
    ("disqualify_reason", _S),
    ("reason", _S),
    ("lead_source", _S),
    ("origin_name", _S),
    ("utm_campaign", _S),
    ("utm_medium", _S),
    ("closed_on", _D),
)

OPPORTUNITIES = _struct(
    ("opportunity_id", _S),
    ("lead_source", _S),
    ("tax_id_masked", _S),
    ("name", _S),
    ("legal_name", _S),
    ("owner_name", _S),
    ("client_code", _S),
    ("billing_code", _S),
    ("stage", _S),
    ("created_at", _TS),
    ("stage_changed_on", _D),
    ("monthly_forecast", MONEY),
    ("reason", _S),
    ("loss_reason", _S),
    ("loss_note", _S),
    ("contact", _S),
    ("vehicles_forecast", _I),
    ("vehicles", _I),
    ("origin_name", _S),
    ("utm_campaign", _S),
    ("utm_medium", _S),
    ("coupon", _S),
)

CALLS = _struct(
    ("call_id", _L),
    ("started_at", _TS),
    ("ended_at", _TS),
    ("reference_date", _D),
    ("duration", _S),
    ("outcome", _S),
    ("agent", _S),
)

FREIGHT_DAILY = _struct(("registration_sk", _L), ("issue_date", _D), ("freight_value", MONEY), ("emission_amount", _I))

TABLES: dict[str, T.StructType] = {
    "tax_id_list": TAX_ID_LIST,
    "fleet_customers": FLEET_CUSTOMERS,
    "registrations": REGISTRATIONS,
    "fuel_volume": FUEL_VOLUME,
    "fuel_revenue": FUEL_REVENUE,
    "card_contracts": CARD_CONTRACTS,
    "card_authorizations": CARD_AUTHORIZATIONS,
    "topup_invoices": TOPUP_INVOICES,
    "cobrand_transactions": COBRAND_TRANSACTIONS,
    "billing_codes": BILLING_CODES,
    "company_register": COMPANY_REGISTER,
    "message_sends": MESSAGE_SENDS,
    "leads": LEADS,
    "opportunities": OPPORTUNITIES,
    "calls": CALLS,
    "freight_daily": FREIGHT_DAILY,
}
