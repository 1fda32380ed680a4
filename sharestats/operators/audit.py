"""Referential, key and label audits, and the per-record validity flags."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sharestats.functions.columns import BANDS, NATURAL_KEY, exact_total, raw_band, raw_bands
from sharestats.sources.tables import distinct_records

VALUE_COLUMNS: tuple[str, ...] = tuple(raw_bands()) + ("pop_affected", "prevalence_pct")


def orphan_reference_audit(facts: DataFrame, country_year: DataFrame,
                           diseases: DataFrame) -> DataFrame:
    """Fact references to missing country-years or diseases, with how many records use each.

    One pass over the de-duplicated (id, reference) rows: each is left-joined
    to the distinct known ids of both dimensions (distinct, so a repeated
    dimension key cannot multiply records), and only rows with a missing
    reference reach the counting aggregation.  A NULL reference never
    matches, so it is reported as missing.
    """
    refs = distinct_records(facts.select("stat_id", "cy_id", "disease_id"))
    known_cy = country_year.select(F.col("cy_id").alias("_known_cy")).distinct()
    # ids of the fixed-size disease dimension
    known_disease = F.broadcast(diseases.select(F.col("disease_id").alias("_known_d")).distinct())
    flagged = (refs.join(known_cy, F.col("cy_id") == F.col("_known_cy"), "left")
               .join(known_disease, F.col("disease_id") == F.col("_known_d"), "left")
               .filter(F.col("_known_cy").isNull() | F.col("_known_d").isNull()))
    misses = F.array(
        F.when(F.col("_known_cy").isNull(), F.struct(F.lit("cy_id").alias("reference"),
                                                     F.col("cy_id").alias("missing_id"))),
        F.when(F.col("_known_d").isNull(), F.struct(F.lit("disease_id").alias("reference"),
                                                    F.col("disease_id").alias("missing_id"))))
    exploded = flagged.select(F.explode(F.filter(misses, lambda m: m.isNotNull())).alias("_m"))
    counted = exploded.groupBy("_m.reference", "_m.missing_id").agg(
        F.count(F.lit(1)).alias("records"))
    return counted.orderBy("reference", "missing_id")


def _differs(column: str) -> F.Column:
    """True when a group holds two different values, NULL counting as one more value."""
    c = F.col(column)
    some_null = (F.count(c) > 0) & (F.count(c) < F.count(F.lit(1)))
    return F.coalesce(F.min(c) != F.max(c), F.lit(False)) | some_null


def duplicate_key_audit(facts: DataFrame, country_year: DataFrame,
                        key: Sequence[str] = NATURAL_KEY,
                        values: Sequence[str] = VALUE_COLUMNS) -> DataFrame:
    """Natural keys held by two or more records, the kept and last ids, and whether values differ."""
    records = distinct_records(facts.select("stat_id", "cy_id", "disease_id", "gender", *values))
    keyed = records.join(country_year.select("cy_id", "country_id", "year"), "cy_id")
    full = None
    for part in key:
        cond = F.col(part).isNotNull()
        full = cond if full is None else (full & cond)
    differ = None
    for v in values:
        term = _differs(v)
        differ = term if differ is None else (differ | term)
    grouped = keyed.filter(full).groupBy(*key).agg(
        F.count(F.lit(1)).alias("records"),
        F.min("stat_id").alias("kept_stat_id"),
        F.max("stat_id").alias("last_stat_id"),
        differ.alias("values_differ"))
    return grouped.filter(F.col("records") >= 2)


def name_key(column: str = "disease_name") -> F.Column:
    """Label with outer white space (Unicode) removed, lower-cased."""
    return F.lower(F.regexp_replace(F.col(column), r"(?U)^\s+|\s+$", ""))


def disease_name_collision_audit(facts: DataFrame, diseases: DataFrame) -> DataFrame:
    """Names that several ids share once case and outer spaces are ignored.

    The dimension is small; the fact side is first restricted to the
    colliding ids (a broadcast semi join) so only their records are counted.
    """
    keyed = diseases.select("disease_id", "disease_name", name_key().alias("name_key"))
    groups = keyed.groupBy("name_key").agg(
        F.count_distinct("disease_id").alias("n_ids"),
        F.array_sort(F.collect_set("disease_id")).alias("disease_ids"),
        F.array_sort(F.collect_set("disease_name")).alias("spellings"))
    colliding = groups.filter(F.col("n_ids") >= 2)
    ids = keyed.join(colliding.select("name_key"), "name_key").select("disease_id", "name_key")
    records = distinct_records(
        facts.select("stat_id", "disease_id").join(F.broadcast(ids), "disease_id"))
    counts = records.groupBy("name_key").agg(F.count(F.lit(1)).alias("records"))
    out = colliding.join(counts, "name_key", "left")
    return out.select("name_key", F.col("n_ids").cast("long").alias("n_ids"), "disease_ids",
                      "spellings", F.coalesce(F.col("records"), F.lit(0)).cast("long")
                      .alias("records"))


FLAGS: tuple[str, ...] = ("orphan_cy", "orphan_disease", "bad_band", "bad_total", "bad_weight",
                          "bad_prevalence")


def _out_of_range(column: str, lo: float, hi: float) -> F.Column:
    c = F.col(column)
    return F.coalesce(F.isnan(c) | (c < lo) | (c > hi), F.lit(False))


def validity_flags(facts: DataFrame, country_year: DataFrame, diseases: DataFrame,
                   bands: Sequence[str] = BANDS, target: float = 100.0,
                   tolerance: float = 5) -> DataFrame:
    """Every record with its six validity flags (never NULL).

    ``facts`` is the feed as stored, NaN kept: a NaN band or prevalence is
    itself a reason to set a record aside.  NULL values raise no flag.
    """
    cy_ids = country_year.select("cy_id").withColumn("_cy_found", F.lit(True))
    d_ids = diseases.select("disease_id").withColumn("_d_found", F.lit(True))
    with_refs = (facts.join(cy_ids, "cy_id", "left")
                 .join(F.broadcast(d_ids), "disease_id", "left"))
    total = exact_total([raw_band(b) for b in bands])
    bad_band = None
    for b in bands:
        term = _out_of_range(raw_band(b), 0.0, 100.0)
        bad_band = term if bad_band is None else (bad_band | term)
    return with_refs.withColumns({
        "orphan_cy": F.col("_cy_found").isNull(),
        "orphan_disease": F.col("_d_found").isNull(),
        "bad_band": bad_band,
        "bad_total": F.abs(total - target) > tolerance,
        "bad_weight": F.coalesce(F.col("pop_affected") < 0, F.lit(False)),
        "bad_prevalence": _out_of_range("prevalence_pct", 0.0, 100.0),
    }).drop("_cy_found", "_d_found")


def any_flag(flags: Sequence[str] = FLAGS) -> F.Column:
    cond = None
    for f in flags:
        cond = F.col(f) if cond is None else (cond | F.col(f))
    return cond


def invalid_row_quarantine(raw_facts: DataFrame, country_year: DataFrame,
                           diseases: DataFrame) -> DataFrame:
    """One row per record with at least one validity flag set, with all six flags."""
    records = distinct_records(raw_facts)
    flagged = validity_flags(records, country_year, diseases)
    return flagged.filter(any_flag()).select("stat_id", *FLAGS)


def late_report_audit(facts: DataFrame, country_year: DataFrame, diseases: DataFrame,
                      grace_years: int = 1) -> DataFrame:
    """Per disease, records filed more than ``grace_years`` after the end of their reference year.

    All years; facts need a known country-year and disease.  A record is
    late when ``reported_at`` is on or after 1 January of ``year + 1 +
    grace_years``.  ``max_delay_days`` is the longest gap between the end of
    the reference year and the filing, over all of the disease's records.
    """
    rows = distinct_records(
        facts.select("stat_id", "cy_id", "disease_id", "reported_at")
        .join(country_year.select("cy_id", "year"), "cy_id")
        .join(F.broadcast(diseases.select("disease_id", "disease_name")), "disease_id"))
    year_end = F.make_date(F.col("year"), F.lit(12), F.lit(31))
    cutoff = F.make_timestamp(F.col("year") + 1 + grace_years, F.lit(1), F.lit(1), F.lit(0),
                              F.lit(0), F.lit(0), F.lit("UTC"))
    filed_on = F.date_from_unix_date(F.floor(F.unix_seconds("reported_at") / 86400).cast("int"))
    flagged = rows.select("disease_name", (F.col("reported_at") >= cutoff).alias("late"),
                          F.datediff(filed_on, year_end).alias("delay"))
    out = flagged.groupBy("disease_name").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("late")).alias("late_records"),
        F.max("delay").alias("max_delay_days"))
    return out.select("disease_name", "records", "late_records",
                      F.round(F.col("late_records") * 100.0 / F.col("records"), 2)
                      .alias("late_share_pct"),
                      F.col("max_delay_days").cast("long")).orderBy("disease_name")


# Spellings read as each cohort once outer white space is removed and case ignored.
COHORT_SPELLINGS: dict[str, tuple[str, ...]] = {"Male": ("male", "m"), "Female": ("female", "f")}


def band_completeness(window: DataFrame, bands: Sequence[str] = BANDS) -> DataFrame:
    """Per disease and year: records reporting every band, some bands or none, and NULL weights.

    ``window`` holds one row per record (the analysis window).  The share of
    complete records tells how much of a year's shares rests on imputed
    values.  One aggregation with a map-side partial step.
    """
    reported = [F.col(raw_band(b)).isNotNull().cast("int") for b in bands]
    count = reported[0]
    for term in reported[1:]:
        count = count + term
    counted = window.withColumn("_reported", count)
    out = counted.groupBy("disease_name", "year").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("_reported") == len(bands)).alias("complete_records"),
        F.count_if(F.col("_reported").between(1, len(bands) - 1)).alias("partial_records"),
        F.count_if(F.col("_reported") == 0).alias("empty_records"),
        F.count_if(F.col("pop_affected").isNull()).alias("null_weight_records"))
    out = out.withColumn("pct_complete", F.round(
        F.col("complete_records") / F.col("records") * 100, 2))
    return out.orderBy("disease_name", "year")


def gender_spelling_audit(facts: DataFrame, cohorts: dict[str, tuple[str, ...]] | None = None
                          ) -> DataFrame:
    """Gender values other than the exact cohort labels, with record counts and a likely cohort.

    Reports compare gender exactly, so ``' Male'`` or ``'F'`` fall outside
    both cohorts; this lists such values (NULL included) for a data owner to
    map.  ``suggested_cohort`` is the cohort whose spellings match the value
    trimmed and lower-cased, else NULL.
    """
    spellings = cohorts or COHORT_SPELLINGS
    records = distinct_records(facts.select("stat_id", "gender"))
    other = records.filter(F.col("gender").isNull() | ~F.col("gender").isin(list(spellings)))
    counts = other.groupBy("gender").agg(F.count(F.lit(1)).alias("records"))
    folded = F.lower(F.regexp_replace(F.col("gender"), r"(?U)^\s+|\s+$", ""))
    suggestion = None
    for label, forms in spellings.items():
        cond = folded.isin(list(forms))
        suggestion = (F.when(cond, F.lit(label)) if suggestion is None
                      else suggestion.when(cond, F.lit(label)))
    return counts.select("gender", "records", suggestion.alias("suggested_cohort")) \
        .orderBy(F.desc("records"), F.asc_nulls_first("gender"))
