"""The corpus operators over the tables of one folder, with production parameters.

Each function takes a session and a folder that holds `documents.parquet` and
the other tables, runs one operator over a whole table and returns its result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walletguard.llm import bpe, byte_model, collocations, exact_dedup, lattice_dedup, mixing, quality, simhash, site_style, token_store
from walletguard.llm.staging import shared_path

END_OF_DOCUMENT = 2


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def tokenizer_file() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document and decode it again; digests of ids and text."""
    return bpe.round_trip_digests(documents(spark, folder), tokenizer_file())


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of embeddings with equal labels and a cosine of 0.93 or more."""
    return lattice_dedup.similar_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"), threshold=0.93)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document, by a model learned from the quality labels that are not held out."""
    return quality.score_documents(documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"))


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents to a store and read from it where each document lies, with a checksum."""
    store = shared_path(spark, "token-store")
    token_store.write_tokens(documents(spark, folder), store, tokenizer_file(), END_OF_DOCUMENT)
    return token_store.read_tokens(spark, store).select("doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of equal texts of every document, and which copy stays."""
    return exact_dedup.duplicate_groups(documents(spark, folder))


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return site_style.extract_main_text(spark.read.parquet(f"{folder}/pages.parquet"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the weighted mix of sources takes of every document."""
    return mixing.mix_report(documents(spark, folder))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.simhash_groups(documents(spark, folder))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document by a byte model of the four fifths of them that are not held out."""
    return byte_model.score_documents(documents(spark, folder), F.crc32(F.col("doc_id").cast("string")) % 5 == 1)


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language that occur more often than their parts explain."""
    return collocations.find_collocations(documents(spark, folder))
