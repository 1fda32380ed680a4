"""Plain and population-weighted band shares, head counts, rankings and trends.

Every report here reads the normalized rows (``norm``) or the zero-filled
rows, both keyed by record.  A weighted share is
``round(sum(w * p / 100) / sum(w) * 100, 2)`` with ``w = pop_affected``:
a record without shares keeps its weight in the denominator, so shares can
total less than 100.  Reports that drop NULL weights first lose groups whose
weights are all NULL; the trend and zero-fill reports keep them with NULL
results.

All aggregations are hash aggregates with a map-side partial step, so the
few, very large groups (one disease holds a large part of the records) are
reduced before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sharestats.functions.columns import (
    BANDS, COHORTS, FOCUS_DISEASES, TREND_DISEASE, exact_mean, exact_weighted_share, half_up,
    norm_band, orig_band, rounded_long, weight_total, weighted_numerator, weighted_share,
)
from sharestats.functions.joins import checked_lookup, materialized

WEIGHT = "pop_affected"
GROUP = ("disease_name", "gender")


def _weighted(df: DataFrame) -> DataFrame:
    return df.filter(F.col(WEIGHT).isNotNull())


def _in_focus(df: DataFrame, focus: Sequence[str] | None) -> DataFrame:
    return df if focus is None else df.filter(F.col("disease_name").isin(list(focus)))


def _sorted(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.orderBy(*[F.asc_nulls_first(k) for k in keys])


def mean_shares(norm: DataFrame, focus: Sequence[str] | None = FOCUS_DISEASES,
                by: Sequence[str] = GROUP, bands: Sequence[str] = BANDS) -> DataFrame:
    """Unweighted mean share per group, to 2 decimals; every row counts in ``records_used``."""
    out = _in_focus(norm, focus).groupBy(*by).agg(
        *[half_up(F.avg(norm_band(b)), 2).alias(f"avg_pct_{b}_unweighted") for b in bands],
        F.count(F.lit(1)).alias("records_used"))
    return _sorted(out, by)


def weighted_shares(norm: DataFrame, focus: Sequence[str] | None = FOCUS_DISEASES,
                    by: Sequence[str] = GROUP, bands: Sequence[str] = BANDS) -> DataFrame:
    """Percent of affected people in each band per group; NULL weights dropped first."""
    out = _weighted(_in_focus(norm, focus)).groupBy(*by).agg(
        *[weighted_share(WEIGHT, norm_band(b)).alias(f"weighted_pct_{b}") for b in bands],
        F.sum(WEIGHT).alias("total_pop_affected_in_group"))
    return _sorted(out, by)


def absolute_burden(norm: DataFrame, focus: Sequence[str] | None = FOCUS_DISEASES,
                    by: Sequence[str] = GROUP, bands: Sequence[str] = BANDS) -> DataFrame:
    """People per band, rounded after summing; bands need not add up to the total."""
    out = _weighted(_in_focus(norm, focus)).groupBy(*by).agg(
        *[rounded_long(weighted_numerator(WEIGHT, norm_band(b))).alias(f"affected_{b}")
          for b in bands],
        F.sum(WEIGHT).alias("total_estimated_affected"))
    return _sorted(out, by)


def rank_by_band(norm: DataFrame, band: str = "0_18", k: int = 20,
                 by: str = "disease_name") -> DataFrame:
    """Diseases by weighted share of one band, genders pooled, highest ``k`` first.

    Ranking uses the rounded share; ties go to the name in ascending order.
    """
    cand = _weighted(norm).groupBy(by).agg(
        weighted_share(WEIGHT, norm_band(band)).alias("pct_children_weighted"),
        F.sum(WEIGHT).alias("total_affected"))
    cand = cand.filter(F.col("pct_children_weighted").isNotNull())
    return cand.orderBy(F.desc("pct_children_weighted"), F.asc(by)).limit(k)


def cohort_shares(norm: DataFrame, bands: Sequence[str] = ("0_18",),
                  cohorts: Sequence[str] = COHORTS, cohort_col: str = "gender",
                  by: str = "disease_name") -> DataFrame:
    """Weighted shares and totals of two cohorts side by side, one row per disease.

    Built as one conditional aggregation, not ``pivot``: an absent cohort
    must give total 0 and share NULL, and a disease with neither cohort
    still gets its row.
    """
    aggs = []
    for value in cohorts:
        member = F.col(cohort_col) == F.lit(value)
        prefix = value.lower()
        aggs += [weighted_share(WEIGHT, norm_band(b), where=member).alias(f"{prefix}_pct_{b}")
                 for b in bands]
    for value in cohorts:
        member = F.col(cohort_col) == F.lit(value)
        aggs.append(weight_total(WEIGHT, where=member).alias(f"{value.lower()}_total_affected"))
    out = _weighted(norm).groupBy(by).agg(*aggs)
    return out.orderBy(by)


def gender_gap_by_band(norm: DataFrame, cohorts: Sequence[str] = COHORTS,
                       cohort_col: str = "gender", bands: Sequence[str] = BANDS) -> DataFrame:
    """Per disease and band: each cohort's weighted share, their gap and record counts.

    One conditional aggregation per disease (NULL weights dropped), then one
    row per band.  ``gap`` is the first cohort's share minus the second's,
    rounded after subtracting; NULL when either share is NULL.
    """
    first, second = cohorts
    aggs = []
    for value in cohorts:
        member = F.col(cohort_col) == F.lit(value)
        aggs.append(F.count_if(member).alias(f"_n_{value}"))
        aggs += [weighted_share(WEIGHT, norm_band(b), where=member, digits=None)
                 .alias(f"_s_{value}_{b}") for b in bands]
    per_disease = _weighted(norm).groupBy("disease_name").agg(*aggs)
    rows = F.array(*[F.struct(
        F.lit(b).alias("band"),
        F.col(f"_s_{first}_{b}").alias("a"),
        F.col(f"_s_{second}_{b}").alias("b")) for b in bands])
    long = per_disease.select("disease_name", F.col(f"_n_{first}").alias("n_a"),
                              F.col(f"_n_{second}").alias("n_b"),
                              F.posexplode(rows).alias("_pos", "_r"))
    out = long.select(
        "disease_name", F.col("_r.band").alias("band"),
        half_up(F.col("_r.a"), 2).alias(f"{first.lower()}_pct"),
        half_up(F.col("_r.b"), 2).alias(f"{second.lower()}_pct"),
        half_up(F.col("_r.a") - F.col("_r.b"), 2).alias("gap"),
        F.col("n_a").alias(f"{first.lower()}_records"),
        F.col("n_b").alias(f"{second.lower()}_records"), "_pos")
    return out.orderBy("disease_name", "_pos").drop("_pos")


def share_trend(norm: DataFrame, country_year: DataFrame, disease: str = TREND_DISEASE,
                band: str = "0_18") -> DataFrame:
    """Weighted share of one band per year for one disease; no weight filter.

    A record counts once for every country-year row with its (country,
    year), so a pair held by two ``cy_id`` counts twice, as in the
    reporting SQL this reproduces.  Records are added up per pair before
    that join, which then sees one row per unit and year.
    """
    pair = ["country_id", "year"]
    units = norm.filter(F.col("disease_name") == F.lit(disease)).groupBy(*pair).agg(
        weighted_numerator(WEIGHT, norm_band(band)).alias("part"), F.sum(WEIGHT).alias("weight"))
    out = units.join(country_year.select(*pair), pair).groupBy("year").agg(
        half_up(F.try_divide(F.sum("part"), F.sum("weight")) * 100, 2).alias(f"pct_{band}_weighted"),
        F.sum("weight").alias("total_affected"))
    return out.orderBy("year")


def burden_summary(norm: DataFrame, by: Sequence[str] = GROUP,
                   bands: Sequence[str] = BANDS) -> DataFrame:
    """The reporting summary: weighted shares and total per disease and gender, all diseases."""
    return _weighted(norm).groupBy(*by).agg(
        *[weighted_share(WEIGHT, norm_band(b)).alias(f"pct_{b}_weighted") for b in bands],
        F.sum(WEIGHT).alias("total_estimated_affected"))


def top_burden(summary: DataFrame, k: int = 50) -> DataFrame:
    """Summary rows with the largest total affected."""
    return summary.orderBy(F.desc("total_estimated_affected"), F.asc("disease_name"),
                           F.asc_nulls_first("gender")).limit(k)


def share_trend_all(norm: DataFrame, bands: Sequence[str] = BANDS) -> DataFrame:
    """Weighted shares per disease and year, genders pooled; NULL weights dropped."""
    out = _weighted(norm).groupBy("disease_name", "year").agg(
        *[weighted_share(WEIGHT, norm_band(b)).alias(f"pct_{b}_weighted") for b in bands],
        F.sum(WEIGHT).alias("total_affected"))
    return out.orderBy("disease_name", "year")


def late_filing_revision(norm: DataFrame, facts: DataFrame, band: str = BANDS[0]) -> DataFrame:
    """Per disease and year, the weighted share of timely records next to that of all records.

    A record is timely if it was filed before the second 1 January after its reference
    year.  The revision shows how far late filings move a published trend.
    """
    filed = facts.groupBy("stat_id").agg(F.max("reported_at").alias("reported_at"))
    deadline = F.make_timestamp(F.col("year") + 2, F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))
    timely = F.col("reported_at") < deadline
    shares = _weighted(norm).join(filed, "stat_id").withColumn("timely_weight", F.when(timely, F.col(WEIGHT)))
    early, total = f"pct_{band}_timely", f"pct_{band}_all"
    out = shares.groupBy("disease_name", "year").agg(
        weighted_share("timely_weight", norm_band(band)).alias(early),
        weighted_share(WEIGHT, norm_band(band)).alias(total),
        F.count("timely_weight").alias("records_timely"), F.count(F.lit(1)).alias("records_all"))
    return out.select("disease_name", "year", early, total, F.round(F.col(total) - F.col(early), 2)
                      .alias("revision_pct_points"), "records_timely", "records_all")


def share_trend_by_gender(norm: DataFrame, bands: Sequence[str] = BANDS) -> DataFrame:
    """Weighted shares per disease, gender and year; NULL weights dropped."""
    out = _weighted(norm).groupBy("disease_name", "gender", "year").agg(
        *[weighted_share(WEIGHT, norm_band(b)).alias(f"pct_{b}_weighted") for b in bands],
        F.sum(WEIGHT).alias("total_affected"))
    return out.orderBy(F.asc("disease_name"), F.asc_nulls_first("gender"), F.asc("year"))


def weighted_prevalence_by_region(window: DataFrame, countries: DataFrame,
                                  value: str = "prevalence_pct", digits: int = 3) -> DataFrame:
    """Population-weighted mean prevalence per disease and region.

    Rows need both a weight and a prevalence.  Like :func:`region_burden`,
    additive sums are taken per (disease, unit) before the unit-to-region
    join, so the join sees one row per cell instead of one per record.
    """
    rows = window.filter(F.col(WEIGHT).isNotNull() & F.col(value).isNotNull())
    per_unit = rows.groupBy("disease_name", "country_id").agg(
        F.sum(F.col(WEIGHT) * F.col(value)).alias("num"), F.sum(WEIGHT).alias("den"),
        F.count(F.lit(1)).alias("records"))
    with_region = per_unit.join(countries.select("country_id", "region"), "country_id", "left")
    out = with_region.groupBy("disease_name", "region").agg(
        F.sum("num").alias("num"), F.sum("den").alias("den"), F.sum("records").alias("records"))
    return out.select("disease_name", "region",
                      half_up(F.try_divide(F.col("num"), F.col("den")), digits)
                      .alias("weighted_prevalence_pct"),
                      F.col("records").cast("long"), F.col("den").alias("total_affected"))


def year_over_year_change(trend: DataFrame, share: str = "pct_0_18_weighted") -> DataFrame:
    """Change of a yearly share against the calendar year before; gaps break the chain.

    ``trend`` has one row per disease and year, so each window partition
    holds at most one row per year.
    """
    present = trend.filter(F.col(share).isNotNull()).select("disease_name", "year", share)
    w = Window.partitionBy("disease_name").orderBy("year")
    lagged = present.select("disease_name", "year", share,
                            F.lag("year").over(w).alias("_prev_year"),
                            F.lag(share).over(w).alias(f"prev_{share}"))
    out = lagged.filter(F.col("_prev_year") == F.col("year") - 1).select(
        "disease_name", "year", share, f"prev_{share}",
        half_up(F.col(share) - F.col(f"prev_{share}"), 2).alias("change_pct_points"))
    return out.orderBy("disease_name", "year")


def yearly_child_share(norm: DataFrame, band: str = "0_18") -> DataFrame:
    """Unrounded weighted share per disease and year, genders pooled, NULL weights dropped."""
    return _weighted(norm).groupBy("disease_name", "year").agg(
        weighted_share(WEIGHT, norm_band(band), digits=None).alias("s"))


def share_trend_slope(norm: DataFrame, band: str = "0_18") -> DataFrame:
    """Least-squares slope of the yearly weighted share on the year, per disease."""
    yearly = yearly_child_share(norm, band).filter(F.col("s").isNotNull())
    out = yearly.groupBy("disease_name").agg(
        F.count(F.lit(1)).alias("n_years"),
        F.try_divide(F.covar_samp("s", F.col("year").cast("double")),
                     F.var_samp(F.col("year").cast("double"))).alias("slope_pct_points_per_year"))
    return out.orderBy("disease_name")


def country_child_burden(norm: DataFrame, countries: DataFrame, band: str = "0_18") -> DataFrame:
    """Weighted share of one band and total per disease and reporting unit.

    Aggregates first and joins the unit names after, so the join sees one
    row per (disease, unit) instead of one per record.
    """
    cells = _weighted(norm).groupBy("disease_name", "country_id").agg(
        weighted_share(WEIGHT, norm_band(band)).alias(f"pct_{band}_weighted"),
        F.sum(WEIGHT).alias("total_affected"))
    names = countries.select("country_id", "country_name")
    out = cells.join(names, "country_id", "left")
    return out.select("disease_name", "country_id", "country_name", f"pct_{band}_weighted",
                      "total_affected")


def rank_within(df: DataFrame, group: str, value: str, rank_name: str) -> DataFrame:
    """``1 +`` the number of rows of the same group with a strictly higher ``value``.

    Ranks come from a histogram of distinct values per group instead of a
    window over all rows of a group, so a group with very many rows is not
    sorted in one task: the histogram is pre-aggregated map-side and holds
    one row per distinct (group, value).
    """
    hist = df.groupBy(group, value).agg(F.count(F.lit(1)).alias("_n"))
    w = (Window.partitionBy(group).orderBy(F.desc(value))
         .rowsBetween(Window.unboundedPreceding, -1))
    ranks = hist.select(group, value,
                        (F.coalesce(F.sum("_n").over(w), F.lit(0)) + 1).cast("int").alias(rank_name))
    # Common values such as 0 and 100 would otherwise gather many rows in one task.
    return df.join(checked_lookup(ranks), [group, value])


def country_rank_within_disease(child_burden: DataFrame,
                                share: str = "pct_0_18_weighted") -> DataFrame:
    """Rank units within each disease by their rounded weighted child share, highest first.

    The per-unit shares (one row per disease and unit) are materialized
    once, since the ranking reads them twice.
    """
    present = materialized(child_burden.filter(F.col(share).isNotNull()))
    ranked = rank_within(present, "disease_name", share, "child_share_rank")
    return ranked.select("disease_name", "country_id", "country_name", share, "total_affected",
                         "child_share_rank")


# Modified z-score outliers (Iglewicz and Hoaglin): 0.6745 scales the median
# absolute deviation to a normal standard deviation; 3.5 is the usual cut.
MAD_SCALE = 0.6745
OUTLIER_Z = 3.5


def unit_share_outliers(norm: DataFrame, countries: DataFrame, band: str = "0_18",
                        threshold: float = OUTLIER_Z, accuracy: int = 10_000) -> DataFrame:
    """Units whose weighted share of one band lies far from the other units of the disease.

    Per disease, each unit's share is the weighted share of its records
    (NULL weights dropped).  The median of the unit shares and the median
    absolute deviation from it come from ``percentile_approx`` (a bounded
    sketch per disease, exact while a disease has fewer than ``accuracy``
    units), so no disease's units are gathered in one task.  A unit is
    returned when its modified z-score ``0.6745 * (share - median) / MAD``
    exceeds ``threshold`` in absolute value; a zero MAD flags nothing.
    """
    share = f"pct_{band}_weighted"
    # one row per disease and unit, read three times below: materialized once
    cells = materialized(_weighted(norm).groupBy("disease_name", "country_id").agg(
        weighted_share(WEIGHT, norm_band(band), digits=None).alias("_s"),
        F.sum(WEIGHT).alias("total_affected")).filter(F.col("_s").isNotNull()))
    # one row per disease name: bounded by the fixed-size disease dimension
    medians = F.broadcast(cells.groupBy("disease_name").agg(
        F.percentile_approx("_s", 0.5, accuracy).alias("_median"),
        F.count(F.lit(1)).alias("units")))
    spread = cells.join(medians, "disease_name").withColumn(
        "_dev", F.abs(F.col("_s") - F.col("_median")))
    mads = F.broadcast(spread.groupBy("disease_name").agg(
        F.percentile_approx("_dev", 0.5, accuracy).alias("_mad")))
    scored = spread.join(mads, "disease_name").withColumn(
        "modified_z", F.try_divide(F.lit(MAD_SCALE) * (F.col("_s") - F.col("_median")),
                                   F.when(F.col("_mad") > 0, F.col("_mad"))))
    flagged = scored.filter(F.abs(F.col("modified_z")) > F.lit(float(threshold)))
    named = flagged.join(countries.select("country_id", "country_name"), "country_id", "left")
    out = named.select(
        "disease_name", "country_id", "country_name", "units",
        half_up(F.col("_s"), 2).alias(share),
        half_up(F.col("_median"), 2).alias(f"median_{share}"),
        half_up(F.col("_mad"), 2).alias("median_abs_deviation"),
        half_up(F.col("modified_z"), 2).alias("modified_z"),
        "total_affected")
    return out.orderBy(F.asc("disease_name"), F.desc(F.abs(F.col("modified_z"))),
                       F.asc("country_id"))


def region_burden(norm: DataFrame, countries: DataFrame, bands: Sequence[str] = BANDS,
                  extra_keys: Sequence[str] = ()) -> DataFrame:
    """Weighted shares and total per disease and region, genders pooled.

    Two-level aggregation: additive sums per (disease, unit) first, then the
    unit-to-region join on that much smaller table, then the roll-up and the
    division.  A unit without a countries row, or with a NULL region, lands
    in the NULL region.  ``extra_keys`` (such as ``year``) split every
    group further.
    """
    keys = list(extra_keys)
    per_unit = _weighted(norm).groupBy("disease_name", "country_id", *keys).agg(
        *[weighted_numerator(WEIGHT, norm_band(b)).alias(f"num_{b}") for b in bands],
        F.sum(WEIGHT).alias("den"))
    regions = countries.select("country_id", "region")
    with_region = per_unit.join(regions, "country_id", "left")
    out = with_region.groupBy("disease_name", "region", *keys).agg(
        *[F.sum(f"num_{b}").alias(f"num_{b}") for b in bands],
        F.sum("den").alias("den"))
    return out.select(
        "disease_name", "region", *keys,
        *[half_up(F.try_divide(F.col(f"num_{b}"), F.col("den")) * 100, 2).alias(f"pct_{b}_weighted")
          for b in bands],
        F.col("den").alias("total_affected"))


def region_share_trend(norm: DataFrame, countries: DataFrame,
                       bands: Sequence[str] = BANDS) -> DataFrame:
    """Weighted shares and total per disease, region and year; NULL weights dropped."""
    out = region_burden(norm, countries, bands, extra_keys=("year",))
    return _sorted(out, ("disease_name", "region", "year"))


def doctors_vs_child_share(norm: DataFrame, country_year: DataFrame,
                           band: str = "0_18") -> DataFrame:
    """Per disease, correlation and slope of country-year child share against doctors per 1,000.

    Cells are (disease, unit, year) with the unrounded weighted share; the
    doctor density of a (unit, year) is the mean over its country-year rows.
    Variances and covariance are Spark's sample moments; a zero variance or
    fewer than two cells give NULL instead of a division error.
    """
    cells = _weighted(norm).groupBy("disease_name", "country_id", "year").agg(
        weighted_share(WEIGHT, norm_band(band), digits=None).alias("s"))
    doctors = country_year.groupBy("country_id", "year").agg(F.avg("doctors_per_1000").alias("d"))
    paired = (cells.join(doctors, ["country_id", "year"])
              .filter(F.col("s").isNotNull() & F.col("d").isNotNull()))
    stats = paired.groupBy("disease_name").agg(
        F.count(F.lit(1)).alias("n_cells"),
        F.covar_samp("s", "d").alias("cov"),
        F.var_samp("s").alias("var_s"),
        F.var_samp("d").alias("var_d"))
    return stats.select(
        "disease_name", "n_cells",
        F.try_divide(F.col("cov"), F.sqrt(F.col("var_s")) * F.sqrt(F.col("var_d")))
        .alias("corr_child_share_doctors"),
        F.try_divide(F.col("cov"), F.col("var_d")).alias("slope_child_share_per_doctor"))


def imputation_effect(norm: DataFrame, by: Sequence[str] = GROUP,
                      bands: Sequence[str] = BANDS) -> DataFrame:
    """Weighted shares under hierarchical imputation next to zero fill, per group.

    Both come from the normalized rows in one aggregation: the imputed share
    uses ``norm_{b}_pct``, the zero-filled one the original band with a
    missing value read as 0 and no rescaling.  ``shift_{b}`` is the imputed
    minus the zero-filled share, rounded after subtracting.  NULL weights
    are dropped first.
    """
    aggs = [F.count(F.lit(1)).alias("weighted_records")]
    for b in bands:
        imputed = weighted_share(WEIGHT, norm_band(b), digits=None)
        zero_term = F.col(WEIGHT) * F.coalesce(F.col(orig_band(b)), F.lit(0.0)) / 100
        zero = F.try_divide(F.sum(zero_term), F.sum(WEIGHT)) * 100
        aggs += [half_up(imputed, 2).alias(f"pct_{b}_imputed"),
                 half_up(zero, 2).alias(f"pct_{b}_zero_filled"),
                 half_up(imputed - zero, 2).alias(f"shift_{b}")]
    return _sorted(_weighted(norm).groupBy(*by).agg(*aggs), by)


# Doctor-density bands in physicians per 1,000 inhabitants, by lower bound:
# under 1, 1 to 2, 2 to 3, 3 to 5, and 5 or more.
DOCTOR_DENSITY_BOUNDS: tuple[float, ...] = (0.0, 1.0, 2.0, 3.0, 5.0)


def _density_band(density: str, bounds: Sequence[float]) -> tuple[Column, Column]:
    """Lower and upper bound of the band holding ``density`` (upper NULL for the last band).

    Values under the second bound fall into the first band; a NULL density
    has NULL bounds.
    """
    lower = F.lit(float(bounds[0]))
    upper = F.lit(float(bounds[1])) if len(bounds) > 1 else F.lit(None).cast("double")
    for i, lo in enumerate(bounds[1:], start=1):
        hi = bounds[i + 1] if i + 1 < len(bounds) else None
        hit = F.col(density) >= F.lit(float(lo))
        lower = F.when(hit, F.lit(float(lo))).otherwise(lower)
        upper = F.when(hit, F.lit(hi).cast("double")).otherwise(upper)
    known = F.col(density).isNotNull()
    return F.when(known, lower), F.when(known, upper)


def band_share_by_doctor_density(norm: DataFrame, country_year: DataFrame,
                                 bounds: Sequence[float] = DOCTOR_DENSITY_BOUNDS,
                                 bands: Sequence[str] = BANDS) -> DataFrame:
    """Weighted band shares per disease and doctor-density band; NULL weights dropped.

    A record's density is the mean ``doctors_per_1000`` over the
    country-year rows of its (country, year); records of a country-year
    without a known density form their own band with NULL bounds.  The
    records are first reduced to one cell per (disease, country, year)
    holding weighted sums, so the join with the densities and the second
    aggregation only see cells, never records.
    """
    cells = _weighted(norm).groupBy("disease_name", "country_id", "year").agg(
        *[weighted_numerator(WEIGHT, norm_band(b)).alias(f"_n_{b}") for b in bands],
        F.sum(WEIGHT).alias("_w"), F.count(F.lit(1)).alias("_records"))
    doctors = country_year.groupBy("country_id", "year").agg(
        F.avg("doctors_per_1000").alias("_d"))
    lower, upper = _density_band("_d", bounds)
    banded = (cells.join(doctors, ["country_id", "year"], "left")
              .withColumns({"doctors_from": lower, "doctors_to": upper}))
    out = banded.groupBy("disease_name", "doctors_from", "doctors_to").agg(
        F.count(F.lit(1)).alias("unit_years"),
        F.sum("_records").alias("records"),
        *[half_up(F.try_divide(F.sum(f"_n_{b}"), F.sum("_w")) * 100, 2).alias(f"pct_{b}_weighted")
          for b in bands],
        F.sum("_w").alias("total_pop_affected"))
    return _sorted(out, ("disease_name", "doctors_from"))


def mean_shares_zero_fill(zero_filled: DataFrame, focus: Sequence[str] | None = FOCUS_DISEASES,
                          bands: Sequence[str] = BANDS) -> DataFrame:
    """Unweighted mean of zero-filled shares per focus disease and gender, 2 decimals."""
    out = _in_focus(zero_filled, focus).groupBy(*GROUP).agg(
        *[half_up(exact_mean(norm_band(b)), 2).cast("double").alias(f"avg_{b}") for b in bands])
    return _sorted(out, GROUP)


def weighted_shares_zero_fill(zero_filled: DataFrame,
                              focus: Sequence[str] | None = FOCUS_DISEASES,
                              bands: Sequence[str] = BANDS) -> DataFrame:
    """Weighted zero-filled shares per focus disease and gender; no weight filter."""
    out = _in_focus(zero_filled, focus).groupBy(*GROUP).agg(
        *[exact_weighted_share(WEIGHT, norm_band(b)).alias(f"weighted_pct_{b}") for b in bands])
    return _sorted(out, GROUP)


def rank_by_band_zero_fill(zero_filled: DataFrame, band: str = "0_18", k: int = 10) -> DataFrame:
    """Top ``k`` diseases by weighted zero-filled child share; NULL shares sort last."""
    cand = zero_filled.groupBy("disease_name").agg(
        exact_weighted_share(WEIGHT, norm_band(band)).alias("pct_children"))
    return cand.orderBy(F.desc_nulls_last("pct_children"), F.asc("disease_name")).limit(k)


def share_trend_zero_fill(zero_filled: DataFrame, country_year: DataFrame,
                          disease: str = TREND_DISEASE, band: str = "0_18") -> DataFrame:
    """Yearly weighted zero-filled share of one band for one disease (pairs joined as in
    :func:`share_trend`), in decimal arithmetic on the stored shares."""
    rows = zero_filled.filter(F.col("disease_name") == F.lit(disease))
    joined = rows.join(country_year.select("country_id", "year"), ["country_id", "year"])
    out = joined.groupBy("year").agg(
        exact_weighted_share(WEIGHT, norm_band(band)).alias("pct_children"))
    return out.orderBy("year")
