"""From raw documents to packed training sequences, in five steps.

Each step takes the session, the documents that the steps before it left, and
the folder of the snapshot, and works on all of those documents.  Between steps
the documents are written and read again, so a restart or a lost executor costs
one step at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetgrowth.llm import exact_copies, fluency, packing, queries, repeats, simhash
from fleetgrowth.llm.storage import corpus_table, share_library, staged

SHARED_BYTES = 250  # fifty short words; what is as long and occurs twice is no coincidence


def keep_fluent(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that are too odd or too repetitive for their language."""
    share_library(spark)
    return fluency.fluent_documents(docs, corpus_table(spark, folder, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_copies.without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    share_library(spark)
    return simhash.without_near_copies(docs, queries.SHINGLE_WORDS, queries.FINGERPRINT_BITS)


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that several places of the corpus share out of the texts."""
    share_library(spark)
    return repeats.without_repeats(docs, passage=SHARED_BYTES)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise what is left and pack it into sequences."""
    share_library(spark)
    return packing.pack_documents(docs, queries.vocabulary("word_bpe_49k.json"), queries.TOKEN_LIMIT)


STAGES = [
    ("quality", keep_fluent),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeats),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All steps over the snapshot's documents; returns the packed pieces."""
    docs = corpus_table(spark, folder, "documents")
    for _, step in STAGES[:-1]:
        docs = staged(step(spark, docs, folder), "corpus")
    return STAGES[-1][1](spark, docs, folder)
