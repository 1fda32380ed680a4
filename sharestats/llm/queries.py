"""The operators applied to the tables of a corpus folder.

Each function takes (spark, location) and reads whole tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sharestats.llm.decontaminate import find_contamination
from sharestats.llm.katz import score_texts
from sharestats.llm.kd_shards import kd_shards
from sharestats.llm.licenses import scan_licenses
from sharestats.llm.mixing import mix_sources
from sharestats.llm.nearest import nearest
from sharestats.llm.order_minhash import near_duplicate_classes
from sharestats.llm.quality import judge_quality, text_features
from sharestats.llm.repeats import remove_repeats
from sharestats.llm.tables import read_table, store
from sharestats.llm.warc import archive_folder, read_records, write_archives


def benchmark_contamination(spark: SparkSession, location: str) -> DataFrame:
    """Per document the words that lie in passages of ten words shared with the benchmark."""
    found = find_contamination(read_table(spark, location, "documents"),
                               read_table(spark, location, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", "n_words", hit.alias("n_hit"),
                        F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
                        (hit > 0).alias("contaminated"))


def near_duplicates(spark: SparkSession, location: str) -> DataFrame:
    """Per document the smallest doc_id of its near-duplicate class."""
    found = near_duplicate_classes(read_table(spark, location, "documents"))
    return found.select("doc_id", "class_id")


def mixed_sources(spark: SparkSession, location: str) -> DataFrame:
    """Per document how many words the weighted mix of all sources takes from it."""
    mixed = mix_sources(read_table(spark, location, "documents"))
    return mixed.select("doc_id", "mix.size", "mix.source_size", "mix.target",
                        (F.col("mix.size") * F.col("mix.copies")).alias("taken"))


def quality_verdicts(spark: SparkSession, location: str) -> DataFrame:
    """Per document the measured features and whether the quality rules keep it."""
    measured = text_features(read_table(spark, location, "documents")).select("doc_id", "lang", "features")
    judged = judge_quality(store(measured), read_table(spark, location, "labels"))
    return judged.select("doc_id", *[f"features.{c}" for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")], "base_failed", "kept")


def balanced_shards(spark: SparkSession, location: str) -> DataFrame:
    """Per document its place in one of 16 shards of nearly equal bytes."""
    placed = kd_shards(read_table(spark, location, "documents"), shards=16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def archived_pages(spark: SparkSession, location: str) -> DataFrame:
    """Every page as read back from WARC archives, with what its record says."""
    pages = read_table(spark, location, "pages")
    folder = archive_folder(pages)
    return read_records(write_archives(pages, folder), folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def licensed_documents(spark: SparkSession, location: str) -> DataFrame:
    """Every licence statement found in the documents, by document and line."""
    return scan_licenses(read_table(spark, location, "documents")).select("doc_id", "line", "family", "score")


def repeats_removed(spark: SparkSession, location: str) -> DataFrame:
    """Per document the bytes left when strings of 50 bytes seen in earlier documents are cut."""
    cut = remove_repeats(read_table(spark, location, "documents"))
    gone = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return cut.select("doc_id", "n_bytes", gone.alias("n_removed"),
                      F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def text_scores(spark: SparkSession, location: str) -> DataFrame:
    """Every document's log10 probability under a model learned from about four fifths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    return score_texts(read_table(spark, location, "documents"), held_out)


def nearest_vectors(spark: SparkSession, location: str) -> DataFrame:
    """The five nearest embeddings by cosine of every fiftieth one."""
    return nearest(read_table(spark, location, "embeddings"), F.col("vec_id") % 50 == 0)
