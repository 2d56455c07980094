"""Flattening the nested card lists of contracts and partner transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def contract_cards(card_contracts: DataFrame) -> DataFrame:
    """One row per card element of each contract, with the contract's number and status.

    Contracts with an empty or NULL list give no rows; a card listed by two
    contracts appears for both.
    """
    return card_contracts.select(
        "contract_no", "status", F.explode("cards").alias("card")
    ).select(
        F.col("card.card_no").alias("card_no"),
        "contract_no",
        F.col("card.issued_on").alias("issued_on"),
        F.col("card.blocked").alias("blocked"),
        "status",
    )


def card_owners(card_contracts: DataFrame) -> DataFrame:
    """Distinct (card_no, contract_no) pairs: which contracts hold each card."""
    return (
        card_contracts.select("contract_no", F.explode("cards.card_no").alias("card_no"))
        .where(F.col("card_no").isNotNull())
        .distinct()
    )


def installment_lines(cobrand_transactions: DataFrame) -> DataFrame:
    """One row per instalment of each partner-network transaction.

    A transaction with an empty or NULL instalment list keeps one row whose
    instalment number and commission are NULL.
    """
    return cobrand_transactions.select(
        "txn_id",
        "card_no",
        "transacted_at",
        "amount",
        "status_code",
        "issuer_code",
        F.explode_outer("installments").alias("inst"),
    ).select(
        "txn_id",
        "card_no",
        "transacted_at",
        "amount",
        "status_code",
        "issuer_code",
        F.col("inst.installment_no").alias("installment_no"),
        F.col("inst.commission").alias("commission"),
    )
