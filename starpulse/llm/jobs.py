"""Jobs that run the operators over whole tables: ``(spark, root)`` to a DataFrame.

``root`` is the folder that holds the tables as ``<table>.parquet``.  Tokenizer
files are read from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starpulse.llm import (
    byte_bpe, collocations, cotraining, impact_search, language_id, length_strata, line_spread, ngram_join, packing, toxicity,
)
from starpulse.sources.tables import read_table


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A tokenizer file's content, read on the driver and sent to the executors."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents into sequences of 1,024 tokens: one row per piece with its place."""
    tokens = byte_bpe.ranks_from_json(tokenizer_file("byte_bpe_50k.json"))
    pieces = packing.token_pieces(read_table(spark, root, "documents"), tokens)
    summed = pieces.select("doc_id", "piece", "start", F.col("length").cast("long"), F.crc32("ids").alias("ids_crc32"))
    return packing.pack_best_fit(summed)


def encode_and_decode_documents(spark: SparkSession, root: str) -> DataFrame:
    """Encode all documents, decode the ids again, and give the hashes of both."""
    tokens = byte_bpe.ranks_from_tiktoken(tokenizer_file("byte_bpe_50k.tiktoken"))
    encoded = byte_bpe.encode_texts(read_table(spark, root, "documents"), tokens)
    return byte_bpe.decode_tokens(encoded, tokens).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 best inner products of every twentieth vector with all others, over components in steps of 1/64."""
    return impact_search.top_k(read_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)


def ngram_similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose sets of four-word shingles have a Jaccard similarity of 0.85 or more."""
    return ngram_join.ngram_groups(read_table(spark, root, "documents"), size=4, numerator=85)


def score_document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from the labels that are not held out."""
    return toxicity.score_toxicity(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def remove_site_boilerplate(spark: SparkSession, root: str) -> DataFrame:
    """Documents without the lines that ten sites or more share."""
    return line_spread.remove_shared_lines(read_table(spark, root, "documents"))


def score_document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learned from the labelled ones by two views."""
    return cotraining.score_quality(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 strongest phrases of two to five words in each language."""
    return collocations.collocations(read_table(spark, root, "documents"))


def documents_for_benchmark_items(spark: SparkSession, root: str) -> DataFrame:
    """The 20 documents that match each benchmark item best, to find where its text comes from."""
    return length_strata.ranked_search(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def identify_document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from the rows that are not held out."""
    return language_id.identify_language(read_table(spark, root, "documents"))
