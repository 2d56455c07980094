"""The corpus operators over the tables of a snapshot, with the settings they run with in production."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgrowth.llm import embeddings, exact_copies, fluency, packing, pieces, repeats, sharding, simhash, warc
from fleetgrowth.llm.main_text import main_texts
from fleetgrowth.llm.storage import corpus_table
from fleetgrowth.llm.token_counts import octets, prefix_token_counts, text_within, total_tokens

TOKEN_LIMIT = 2048
SHARDS = 16
PASSAGE_BYTES = 400
SHINGLE_WORDS = 4
FINGERPRINT_BITS = 4
LEAST_COSINE = 0.93


def vocabulary(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What removing every repeated passage of 400 bytes would leave of each document."""
    return repeats.removal_report(corpus_table(spark, folder, "documents"), passage=PASSAGE_BYTES)


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each document, whether they pass the limit, and how many characters fit within it."""
    docs = prefix_token_counts(corpus_table(spark, folder, "documents"), vocabulary("word_bpe_49k.json"))
    tokens = total_tokens(F.col("prefix_tokens"))
    fits = text_within(F.col("prefix_tokens"), TOKEN_LIMIT)
    return docs.select("doc_id", "n_bytes", tokens.alias("n_tokens"), (tokens > TOKEN_LIMIT).alias("over_limit"), fits.alias("fitting_chars"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's perplexity under the model of trusted text, and whether it is kept."""
    return fluency.quality_scores(corpus_table(spark, folder, "documents"), corpus_table(spark, folder, "labels"))


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's SentencePiece ids and of the text decoded from them."""
    return pieces.piece_digests(corpus_table(spark, folder, "documents"), vocabulary("piece_bpe_32k.model"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The documents' tokens in as few sequences of 2048 as best-fit decreasing gives."""
    return packing.pack_documents(corpus_table(spark, folder, "documents"), vocabulary("word_bpe_49k.json"), TOKEN_LIMIT)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The pages as read back from normalised web archives."""
    return warc.archived_pages(corpus_table(spark, folder, "pages"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint and its group of near copies."""
    return simhash.near_copies(corpus_table(spark, folder, "documents"), SHINGLE_WORDS, FINGERPRINT_BITS)


def equal_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of equal texts and the one that stays."""
    return exact_copies.exact_copies(corpus_table(spark, folder, "documents"))


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding's links to near duplicates with its label, and its group."""
    return embeddings.near_vectors(corpus_table(spark, folder, "embeddings"), LEAST_COSINE)


def shuffled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents in random order in 16 shards whose row counts differ by one at most."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = corpus_table(spark, folder, "documents").select("doc_id", (octets(text) + 1).alias("size"), F.crc32(text).alias("text_crc32"))
    dealt = sharding.shuffled_shards(docs, SHARDS)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page, without menus, adverts, forms and comments."""
    return main_texts(corpus_table(spark, folder, "pages"))
