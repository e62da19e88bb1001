"""Jobs of ``(spark, folder)`` that apply the operators to whole landed tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmirror.llm.common import saved
from cellmirror.llm.leaks import find_leaks
from cellmirror.llm.mixing import sized_documents, words_taken
from cellmirror.llm.pages import extract_main_text
from cellmirror.llm.passages import remove_repeated_passages
from cellmirror.llm.quality import score_quality
from cellmirror.llm.quotations import link_quotations
from cellmirror.llm.scoring import score_texts
from cellmirror.llm.sharding import document_digests, shuffle_into_shards
from cellmirror.llm.simhash import near_duplicates
from cellmirror.llm.tokens import token_ids
from cellmirror.llm.vectors import near_duplicate_vectors

TOKENIZER = "byte_bpe_50k.json"
SHARDS = 8


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_file(folder: str | None = None) -> str:
    """The tokenizer's path; its folder defaults to the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER)


def document_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's token ids lie in the written files, how many there are, and their checksum."""
    return token_ids(_table(spark, folder, "documents"), tokenizer_file())


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from the labelled ones."""
    return score_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def linked_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """All messages without quotes, with the message each one replies to."""
    return link_quotations(_table(spark, folder, "conversations"))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint and group of every document."""
    return near_duplicates(_table(spark, folder, "documents"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts and a checksum of every document's text after repeated passages are removed."""
    cleaned = remove_repeated_passages(_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources to target weights takes."""
    return words_taken(saved(sized_documents(_table(spark, folder, "documents")), "sizes"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return extract_main_text(_table(spark, folder, "pages"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that hold benchmark items."""
    return find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def vector_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The number of near-duplicates and the group of every vector."""
    return near_duplicate_vectors(_table(spark, folder, "embeddings"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """A shard and slot for every document, from a reproducible shuffle with equal row counts."""
    digests = saved(document_digests(_table(spark, folder, "documents")), "digests")
    placed = shuffle_into_shards(digests, "doc_id", SHARDS)
    law, grown = F.lit("rows").alias("law"), F.lit(None).cast("int").alias("grown_shard")
    return placed.select("doc_id", "size", "text_crc32", law, "shard", "slot", grown)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document's text is under a model learned from six sevenths of all documents."""
    return score_texts(_table(spark, folder, "documents"), "crc32(CAST(doc_id AS STRING)) % 7 = 2")
