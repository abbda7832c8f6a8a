"""From raw documents to packed training sequences.

Each stage takes the session, the documents that its predecessor kept and the folder
of tables, and returns a DataFrame.  All but the last return the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskspark.llm.exact import exact_duplicates
from riskspark.llm.language import held_out
from riskspark.llm.leaks import benchmark_leaks
from riskspark.llm.near import near_duplicates
from riskspark.llm.packing import pack_documents
from riskspark.llm.quality import THRESHOLD, fit_quality_model, score_quality
from riskspark.llm.selection import drop_ids, with_row_keys, written
from riskspark.llm.tokens import tokenizer_path
from riskspark.sources.tables import read_table

#: Numbers the rows within a stage, since ids can be NULL or repeated.
ROW = "__row"


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject."""
    model = fit_quality_model(docs, read_table(spark, sf_dir, "labels").where(~held_out()))
    return score_quality(docs, model, score_out="__quality").where(F.col("__quality") >= THRESHOLD).drop("__quality")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    found = written(exact_duplicates(docs), "exact-copies")
    ids = written(found.groupBy("doc_id").agg(F.count("*").alias("rows"), F.count_if("kept").alias("kept")).where(
        "kept < rows"), "exact-copies")
    distinct = drop_ids(docs, ids.select("doc_id"))
    repeated = ids.where("kept > 0")  # ids of several rows, of which some stay
    if repeated.isEmpty():
        return distinct
    text = F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " ")
    stay = found.where("kept").join(repeated.select(F.col("doc_id").alias("id")), F.col("doc_id").eqNullSafe(F.col("id")))
    rows = docs.withColumn("__digest", F.sha2(text.cast("binary"), 256)).alias("d").join(
        stay.select(F.col("id").alias("__id"), F.col("text_sha256").alias("__kept")),
        F.col("doc_id").eqNullSafe(F.col("__id")) & (F.col("__digest") == F.col("__kept")), "left_semi")
    return distinct.unionByName(rows.dropDuplicates(["doc_id", "__digest"]).drop("__digest"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: that of the smallest id, a NULL id after all others."""
    rows = with_row_keys(docs, ROW)
    classes = near_duplicates(rows, id_col=ROW).select(F.col("doc_id").alias(ROW), "class_id")
    members = written(classes.join(rows.select(ROW, "doc_id"), ROW), "near-copies")
    least = members.groupBy("class_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", ROW)).alias("least"))
    gone = members.select(ROW).join(least.select(F.col(f"least.{ROW}").alias(ROW)), ROW, "left_anti")
    return drop_ids(rows, written(gone, "near-copies"), ROW).drop(ROW)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without items of the benchmark."""
    rows = with_row_keys(docs, ROW)
    found = benchmark_leaks(rows, read_table(spark, sf_dir, "benchmark"), id_col=ROW)
    return drop_ids(rows, written(found.select("doc_id").distinct(), "leaks"), ROW).drop(ROW)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of documents that make up each training sequence."""
    return pack_documents(docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents, writing what each one returns."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), "corpus-pipeline")
    return docs
