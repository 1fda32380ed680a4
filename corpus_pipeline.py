"""From raw documents to training shards, in five stages.

Each stage takes what the one before it kept.  All but the last return rows of
the documents table; the last returns the shard manifest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sharestats.llm.decontaminate import find_contamination
from sharestats.llm.kd_shards import kd_shards
from sharestats.llm.mixing import mix_sources
from sharestats.llm.order_minhash import keep_one_per_class
from sharestats.llm.quality import judge_quality, text_features
from sharestats.llm.tables import read_table, store


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the base rules and the cutoffs learned from the labels."""
    judged = judge_quality(store(text_features(docs)), read_table(spark, sf_dir, "labels"))
    return judged.where("kept").select(docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate class."""
    return keep_one_per_class(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that share no ten-word passage with the benchmark."""
    keyed = docs.select(F.xxhash64("text").alias("_key"), "text")
    found = find_contamination(keyed, read_table(spark, sf_dir, "benchmark"), id_col="_key")
    hit = found.where(F.size("spans") > 0).select("_key").distinct()
    return docs.withColumn("_key", F.xxhash64("text")).join(hit, "_key", "left_anti").select(docs.columns)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated, kept or left out so that the sources meet their weights."""
    copies = F.explode(F.array_repeat(F.lit(0), F.col("mix.copies").cast("int")))
    return mix_sources(docs).select(*docs.columns, copies.alias("_copy")).select(docs.columns)


def shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The manifest: for each document its shard of 16 and its place in it."""
    return kd_shards(docs, shards=16)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("source mix", source_mix),
    ("shards", shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table, each stored before the next one reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
