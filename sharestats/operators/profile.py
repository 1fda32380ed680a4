"""Profiling and validation of the raw fact table.

Every check aggregates in one pass with map-side partial aggregation; the
only shuffle of record-sized data is the one that counts re-delivered
copies once (:func:`~sharestats.sources.tables.distinct_records`), and it
runs on the pruned columns a check needs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sharestats.functions.columns import (
    BANDS, exact_total, half_up, norm_bands, raw_band, raw_bands, strict_total,
)
from sharestats.sources.tables import distinct_records


def row_count(facts: DataFrame) -> DataFrame:
    """Number of distinct records."""
    return facts.agg(F.count_distinct("stat_id").alias("total_disease_records"))


def distinct_count(facts: DataFrame, column: str = "disease_id") -> DataFrame:
    """Exact number of distinct non-NULL values of one column."""
    return facts.agg(F.count_distinct(column).alias("num_distinct_diseases"))


def top_frequencies(facts: DataFrame, diseases: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` disease names with the most records (two ids with one name merge)."""
    records = distinct_records(facts.select("stat_id", "disease_id"))
    named = records.join(F.broadcast(diseases.select("disease_id", "disease_name")), "disease_id")
    counts = named.groupBy("disease_name").agg(F.count(F.lit(1)).alias("records_per_disease"))
    return counts.orderBy(F.desc("records_per_disease"), F.asc("disease_name")).limit(k)


def distinct_values(facts: DataFrame, column: str = "gender") -> DataFrame:
    """Values of one column in use, NULL included, exactly as stored."""
    return facts.select(column).distinct()


def observed_years(facts: DataFrame, country_year: DataFrame) -> DataFrame:
    """Years of the country-year rows that at least one fact refers to."""
    used = facts.select("cy_id").distinct()
    years = used.join(country_year.select("cy_id", "year"), "cy_id").select("year").distinct()
    return years.orderBy("year")


def null_counts(facts: DataFrame, bands: Sequence[str] = BANDS,
                weight: str = "pop_affected") -> DataFrame:
    """Missing values per band and of the weight, in one pass over distinct records."""
    records = distinct_records(facts.select("stat_id", *raw_bands(bands), weight))
    return records.agg(*[F.count_if(F.col(raw_band(b)).isNull()).alias(f"miss_{b}") for b in bands],
                       F.count_if(F.col(weight).isNull()).alias(f"miss_{weight}"))


def audit_aggregates(sum_col: str, target: float, tolerances: Sequence[float]) -> list:
    """Mean, minimum and maximum (3 decimals) and tolerance counts of an exact band total."""
    s = F.col(sum_col)
    aggs = [half_up(F.avg(s), 3).cast("double").alias("avg_sum_ages"),
            half_up(F.min(s), 3).cast("double").alias("min_sum_ages"),
            half_up(F.max(s), 3).cast("double").alias("max_sum_ages")]
    aggs += [F.count_if(F.abs(s - target) > t).alias(f"num_records_off_by_more_than_{int(t)}_pct")
             for t in tolerances]
    return aggs


def share_sum_audit(facts: DataFrame, bands: Sequence[str] = BANDS, target: float = 100.0,
                    tolerances: Sequence[float] = (5, 1)) -> DataFrame:
    """How far each record's band total (NULL as 0) is from ``target``."""
    records = distinct_records(facts.select("stat_id", *raw_bands(bands)))
    sums = records.select(exact_total(raw_bands(bands)).alias("sum_ages"))
    return sums.agg(F.count(F.lit(1)).alias("total_records"),
                    *audit_aggregates("sum_ages", target, tolerances))


def share_sum_violations(facts: DataFrame, country_year: DataFrame, diseases: DataFrame,
                         bands: Sequence[str] = BANDS, target: float = 100.0,
                         tolerance: float = 5, k: int = 50) -> DataFrame:
    """The ``k`` lowest-id records whose band total is more than ``tolerance`` off ``target``.

    The filter runs before the joins and the copy removal, so only
    offending rows are joined and shuffled; the top-k is a per-partition
    take-ordered followed by one merge.
    """
    total = exact_total(raw_bands(bands))
    offending = (facts.select("stat_id", "cy_id", "disease_id", *raw_bands(bands))
                 .withColumn("sum_ages", total)
                 .filter(F.abs(F.col("sum_ages") - target) > tolerance)
                 .withColumn("sum_ages", F.col("sum_ages").cast("double")))
    joined = (offending.join(country_year.select("cy_id", "country_id", "year"), "cy_id")
              .join(F.broadcast(diseases.select("disease_id", "disease_name")), "disease_id"))
    rows = distinct_records(joined)
    return rows.orderBy("stat_id").limit(k).select(
        "stat_id", "disease_name", "country_id", "year", *raw_bands(bands), "sum_ages")


def normalized_sum_check(norm: DataFrame, bands: Sequence[str] = BANDS) -> DataFrame:
    """Statistics of the normalized band total; NULL totals are counted but not measured."""
    s = strict_total(norm_bands(bands))
    checked = norm.select(s.alias("s"))
    return checked.agg(F.count(F.lit(1)).alias("rows_checked"),
                       half_up(F.avg("s"), 3).alias("avg_norm_sum"),
                       half_up(F.min("s"), 3).alias("min_norm_sum"),
                       half_up(F.max("s"), 3).alias("max_norm_sum"))


def quality_profile(facts: DataFrame, bands: Sequence[str] = BANDS, weight: str = "pop_affected",
                    target: float = 100.0, tolerances: Sequence[float] = (5, 1)) -> DataFrame:
    """Row count, distinct diseases, missing values and the band-total audit in one pass."""
    records = distinct_records(facts.select("stat_id", "disease_id", *raw_bands(bands), weight))
    with_sum = records.withColumn("sum_ages", exact_total(raw_bands(bands)))
    return with_sum.agg(
        F.count(F.lit(1)).alias("total_disease_records"),
        F.count_distinct("disease_id").alias("num_distinct_diseases"),
        *[F.count_if(F.col(raw_band(b)).isNull()).alias(f"miss_{b}") for b in bands],
        F.count_if(F.col(weight).isNull()).alias(f"miss_{weight}"),
        *audit_aggregates("sum_ages", target, tolerances))
