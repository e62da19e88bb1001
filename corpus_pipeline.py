"""A training corpus from raw documents: good, distinct, free of benchmark items, mixed to weights and tokenised.

Documents without a doc_id take part in every stage and keep their null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmirror.llm.common import saved
from cellmirror.llm.jobs import tokenizer_file
from cellmirror.llm.leaks import find_leaks
from cellmirror.llm.mixing import sized_documents, words_taken
from cellmirror.llm.quality import is_held_out, score_quality
from cellmirror.llm.simhash import near_duplicates
from cellmirror.llm.tokens import token_ids


def _told_apart(docs: DataFrame) -> DataFrame:
    """Each document as ``doc``, whatever its columns, and ``id``, a hash that only rows of the same doc_id and text share."""
    return docs.select(F.struct("*").alias("doc"), F.xxhash64(F.col("doc_id").isNull(), "doc_id", "text").alias("id"))


def _by_id(rows: DataFrame) -> DataFrame:
    """The documents as an operator reads them, with the hash as their doc_id."""
    return rows.select(F.col("id").alias("doc_id"), "doc.text", "doc.source")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier, learned from ``labels``, rejects."""
    rows = _told_apart(docs)
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~is_held_out(F.col("doc_id")))
    labels = rows.select(F.col("doc.doc_id").alias("doc_id"), "id").join(labels.select("doc_id", "quality"), "doc_id")
    scored = score_quality(_by_id(rows), labels.select(F.col("id").alias("doc_id"), "quality"))
    good = scored.where("predicted = 1").select(F.col("doc_id").alias("id"))
    return rows.join(good, "id", "left_semi").select("doc.*")


def keep_distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near-duplicates, the one with the smallest doc_id."""
    rows = _told_apart(docs)
    groups = near_duplicates(_by_id(rows)).select(F.col("doc_id").alias("id"), "component_id").distinct()
    members = groups.join(rows.select("id", "doc.doc_id").distinct(), "id")
    first = F.min_by("id", F.struct(F.col("doc_id").isNull(), "doc_id", "id")).alias("id")
    kept = members.groupBy("component_id").agg(first).select("id")
    return rows.join(kept, "id", "left_semi").dropDuplicates(["id"]).select("doc.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold an item of ``benchmark``."""
    rows = _told_apart(docs)
    leaks = find_leaks(_by_id(rows), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return rows.join(leaks.select(F.col("doc_id").alias("id")).distinct(), "id", "left_anti").select("doc.*")


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or drop documents so that every source comes near its target weight.

    A document occurs as often as the mix reads its words, rounded to whole
    documents.  Documents without words are not part of a mix.
    """
    rows = _told_apart(docs)
    taken = words_taken(saved(sized_documents(_by_id(rows)), "sizes")).groupBy("doc_id").agg(F.sum("taken"), F.sum("size"))
    copies = taken.where("`sum(size)` > 0")
    copies = copies.select(F.col("doc_id").alias("id"), F.round(F.expr("`sum(taken)` / `sum(size)`")).cast("int").alias("copies"))
    mixed = rows.join(copies.where("copies > 0"), "id")
    return mixed.select("doc", F.explode(F.sequence(F.lit(1), "copies")).alias("copy")).select("doc.*")


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the documents as token-id files; one row says where each document is in them."""
    return token_ids(docs, tokenizer_file())


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near-duplicates", keep_distinct_documents),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_to_weights),
    ("token ids", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``, each to what the one before it has written."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
