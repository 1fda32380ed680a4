"""De-duplication, imputation and rescaling of band shares.

Two imputations exist and they differ on purpose:

* :func:`impute_hierarchical` works inside the analysis window.  Each band
  takes its own value, else the mean of its disease and gender, else the
  mean of its disease, else 0.  Both means are plain per-column means over
  window facts (NULL-weight facts included).  A NULL gender never matches a
  gender mean, so such rows fall through to the disease mean, while still
  feeding that disease mean.
* :func:`impute_complete_case` works on all years and learns one mean per
  disease from the records that report all four bands; a disease without
  such a record keeps its NULLs.

The group means are computed once at the (disease, gender) level as sums
and counts and rolled up to the disease level, so the window is aggregated
in one pass; means are never averaged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sharestats.functions.columns import (
    BANDS, IMPUTED_NAMES, NATURAL_KEY, YEARS, norm_band, orig_band, raw_band, raw_bands,
    strict_total,
)
from sharestats.functions.joins import checked_lookup, materialized
from sharestats.operators.window import star_join, year_window
from sharestats.sources.tables import first_in_group

FINE_KEYS: tuple[str, ...] = ("disease_id", "gender")
COARSE_KEYS: tuple[str, ...] = ("disease_id",)


def _mean_name(band: str) -> str:
    return f"avg_{band}_pct"


def band_sums(window: DataFrame, by: Sequence[str], bands: Sequence[str] = BANDS) -> DataFrame:
    """Per group: sum and non-NULL count of each band, and the row count."""
    aggs = []
    for b in bands:
        aggs += [F.sum(raw_band(b)).alias(f"s_{b}"), F.count(raw_band(b)).alias(f"n_{b}")]
    aggs.append(F.count(F.lit(1)).alias("records_used"))
    return window.groupBy(*by).agg(*aggs)


def means_from_sums(sums: DataFrame, by: Sequence[str], bands: Sequence[str] = BANDS) -> DataFrame:
    """Roll band sums up to ``by`` and divide: the mean over rows, not over group means."""
    rolled = sums.groupBy(*by).agg(
        *[F.sum(f"s_{b}").alias(f"s_{b}") for b in bands],
        *[F.sum(f"n_{b}").alias(f"n_{b}") for b in bands],
        F.sum("records_used").alias("records_used"))
    return _divide(rolled, by, bands)


def _divide(sums: DataFrame, by: Sequence[str], bands: Sequence[str]) -> DataFrame:
    return sums.select(*by, *[F.try_divide(F.col(f"s_{b}"), F.col(f"n_{b}")).alias(_mean_name(b))
                              for b in bands],
                       F.col("records_used").cast("long").alias("records_used"))


def group_means(window: DataFrame, by: Sequence[str], bands: Sequence[str] = BANDS) -> DataFrame:
    """Mean of each band per group, each band skipping its own NULLs, and the group's row count."""
    return _divide(band_sums(window, by, bands), by, bands)


def group_means_fine(facts: DataFrame, country_year: DataFrame,
                     years: Sequence[int] = YEARS) -> DataFrame:
    """Band means per disease and gender over the window years (orphan diseases kept)."""
    window = year_window(facts, country_year, years, ["disease_id", "gender", *raw_bands()])
    return group_means(window, FINE_KEYS)


def group_means_coarse(facts: DataFrame, country_year: DataFrame,
                       years: Sequence[int] = YEARS) -> DataFrame:
    """Band means per disease over the window years, taken over facts."""
    window = year_window(facts, country_year, years, ["disease_id", *raw_bands()])
    return group_means(window, COARSE_KEYS)


def top_supported_groups(fine: DataFrame, diseases: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` disease-and-gender mean groups with the most records."""
    named = fine.join(F.broadcast(diseases.select("disease_id", "disease_name")), "disease_id")
    top = named.orderBy(F.desc("records_used"), F.asc("disease_id"),
                        F.asc_nulls_first("gender")).limit(k)
    return top.select("disease_name", "gender", *[_mean_name(b) for b in BANDS], "records_used")


def with_group_means(window: DataFrame, bands: Sequence[str] = BANDS) -> DataFrame:
    """Window rows with the disease-and-gender (``fine_*``) and disease (``coarse_*``) band means.

    The window is materialized once in the shared folder: the means and the rows
    both read it, and the feed is scanned and freed of copies a single time.

    Both levels come from one aggregation of the window: per (disease,
    gender) sums and counts, rolled up per disease.  That aggregate has one
    row per disease and gender spelling, so it is materialized once and,
    after a size check, broadcast: the fact rows are then never shuffled by
    the skewed disease key.  The join on gender is a plain equi-join, so a
    NULL gender finds no gender mean.
    """
    window = materialized(window)
    sums = checked_lookup(band_sums(window, FINE_KEYS, bands))
    fine = _divide(sums, FINE_KEYS, bands).select(
        *FINE_KEYS, *[F.col(_mean_name(b)).alias(f"fine_{b}") for b in bands])
    coarse = means_from_sums(sums, COARSE_KEYS, bands).select(
        *COARSE_KEYS, *[F.col(_mean_name(b)).alias(f"coarse_{b}") for b in bands])
    return (window.join(fine, list(FINE_KEYS), "left")
            # one row per disease of the fixed-size disease dimension
            .join(F.broadcast(coarse), list(COARSE_KEYS), "left"))


def impute_hierarchical(window: DataFrame, bands: Sequence[str] = BANDS,
                        default: float = 0.0, extra: Sequence[str] = ()) -> DataFrame:
    """Fill each missing band: own value, else disease-and-gender mean, else disease mean, else 0.

    ``window`` is the output of :func:`~sharestats.operators.window.star_join`;
    its ``extra`` columns are kept as they are.
    """
    joined = with_group_means(window.select(
        "stat_id", "disease_id", "disease_name", "gender", "country_id", "year", "pop_affected",
        *raw_bands(bands), *extra), bands)
    return joined.select(
        "stat_id", "disease_id", "disease_name", "gender", "country_id", "year", "pop_affected",
        *[F.col(raw_band(b)).alias(orig_band(b)) for b in bands],
        *[F.coalesce(F.col(raw_band(b)), F.col(f"fine_{b}"), F.col(f"coarse_{b}"),
                     F.lit(float(default))).alias(IMPUTED_NAMES[b]) for b in bands], *extra)


def imputation_source_counts(window: DataFrame, bands: Sequence[str] = BANDS) -> DataFrame:
    """Per disease, gender and band: how many values were own, fine mean, coarse mean or zero."""
    joined = with_group_means(window, bands)
    aggs = []
    for b in bands:
        own = F.col(raw_band(b)).isNotNull()
        fine = ~own & F.col(f"fine_{b}").isNotNull()
        coarse = ~own & F.col(f"fine_{b}").isNull() & F.col(f"coarse_{b}").isNotNull()
        zero = ~own & F.col(f"fine_{b}").isNull() & F.col(f"coarse_{b}").isNull()
        aggs.append(F.struct(F.lit(b).alias("band"), F.count_if(own).alias("own"),
                             F.count_if(fine).alias("fine_mean"),
                             F.count_if(coarse).alias("coarse_mean"),
                             F.count_if(zero).alias("zero")).alias(f"_src_{b}"))
    per_group = joined.groupBy("disease_name", "gender").agg(*aggs)
    exploded = per_group.select("disease_name", "gender", F.explode(
        F.array(*[F.col(f"_src_{b}") for b in bands])).alias("_s"))
    return exploded.select("disease_name", "gender", "_s.band", "_s.own", "_s.fine_mean",
                           "_s.coarse_mean", "_s.zero")


def normalize_shares(imputed: DataFrame, bands: Sequence[str] = BANDS) -> DataFrame:
    """Scale the imputed bands to total 100; all NULL unless their sum is above 0."""
    names = [IMPUTED_NAMES[b] for b in bands]
    total = strict_total(names)
    with_sum = imputed.withColumn("sum_imputed", total)
    return with_sum.withColumns({
        norm_band(b): F.when(F.col("sum_imputed") > 0,
                             F.col(IMPUTED_NAMES[b]) / F.col("sum_imputed") * 100)
        for b in bands})


def normalized_view(facts: DataFrame, country_year: DataFrame, diseases: DataFrame,
                    years: Sequence[int] = YEARS,
                    disease_names: Sequence[str] | None = None) -> DataFrame:
    """Window rows -> hierarchical imputation -> shares scaled to 100.

    ``disease_names`` keeps only those diseases.  A disease's means depend
    on its own records alone, so restricting the disease dimension before
    the join gives the same rows for those diseases, while the scan, the
    copy-removal shuffle and the means job only see their records.
    """
    if disease_names is not None:
        diseases = diseases.filter(F.col("disease_name").isin(list(disease_names)))
    return normalize_shares(impute_hierarchical(star_join(facts, country_year, diseases, years)))


def zero_fill_shares(window: DataFrame, bands: Sequence[str] = BANDS) -> DataFrame:
    """Window rows with missing bands set to 0 and no rescaling."""
    return window.select(
        "stat_id", "disease_id", "disease_name", "gender", "country_id", "year", "pop_affected",
        *[F.coalesce(F.col(raw_band(b)), F.lit(0.0)).alias(norm_band(b)) for b in bands])


def attach_natural_key(facts: DataFrame, country_year: DataFrame) -> DataFrame:
    """Facts with ``country_id`` and ``year`` of their country-year (NULL when unknown)."""
    joined = facts.join(country_year.select("cy_id", "country_id", "year"), "cy_id", "left")
    return joined.select(*facts.columns, "country_id", "year")


def keep_first(keyed: DataFrame, key: Sequence[str] = NATURAL_KEY,
               order: str = "stat_id") -> DataFrame:
    """Keep the row with the lowest ``order`` per fully non-NULL ``key``; other rows all stay.

    One pass does both jobs: rows are grouped by the key plus a tie-breaker
    that is the record id when a key part is NULL (so such rows only merge
    with their own copies) and NULL otherwise, and each group keeps the row of
    its lowest ``order``; re-delivered copies collapse in the same step.
    Few records share a key, so rows are shuffled as they are and only sorted
    afterwards, in partitions of bounded size.  The operation is associative and
    idempotent: merging batches in any order and split gives the same rows.
    """
    any_null = None
    for part in key:
        cond = F.col(part).isNull()
        any_null = cond if any_null is None else (any_null | cond)
    marked = keyed.withColumn("_tiebreak", F.when(any_null, F.col(order)))
    return first_in_group(marked, [*key, "_tiebreak"], order).drop("_tiebreak")


def dedup_keep_first(facts: DataFrame, country_year: DataFrame,
                     key: Sequence[str] = NATURAL_KEY, order: str = "stat_id") -> DataFrame:
    """Remove repeated records of one natural key, keeping the lowest ``stat_id``.

    The key is (country, disease, year, gender), with country and year taken
    from the fact's country-year; records with a NULL key part are never
    removed, and copies of one record count once.
    """
    return keep_first(attach_natural_key(facts, country_year), key, order)


def complete_case_means(facts: DataFrame, bands: Sequence[str] = BANDS,
                        by: str = "disease_id") -> DataFrame:
    """Per group, band means over the rows that report every band."""
    complete = None
    for b in bands:
        cond = F.col(raw_band(b)).isNotNull()
        complete = cond if complete is None else (complete & cond)
    return (facts.filter(complete).groupBy(by)
            .agg(*[F.avg(raw_band(b)).alias(f"cc_{b}") for b in bands]))


def impute_complete_case(facts: DataFrame, bands: Sequence[str] = BANDS,
                         by: str = "disease_id") -> DataFrame:
    """Fill NULL bands with the group's complete-case mean; groups without one keep NULLs.

    ``facts`` must hold one row per record.  The means have one row per
    disease id; they are materialized and broadcast after a size check, and
    the left join keeps every fact.
    """
    means = checked_lookup(complete_case_means(facts, bands, by))
    joined = facts.join(means, by, "left")
    filled = {raw_band(b): F.coalesce(F.col(raw_band(b)), F.col(f"cc_{b}")) for b in bands}
    return joined.select(*[filled.get(c, F.col(c)).alias(c) for c in facts.columns])


def rescale_shares(facts: DataFrame, bands: Sequence[str] = BANDS) -> DataFrame:
    """Replace each band by ``band / total * 100`` and add ``total``.

    ``total`` is the sum of the bands as given, NULL if one is NULL; a NULL
    or zero total makes all bands NULL.  Negative totals are rescaled too.
    """
    total = strict_total(raw_bands(bands))
    with_total = facts.withColumn("total", total)
    return with_total.withColumns({
        raw_band(b): F.when(F.col("total") != 0, F.col(raw_band(b)) / F.col("total") * 100)
        for b in bands})


def clean_records(facts: DataFrame, country_year: DataFrame) -> DataFrame:
    """The cleaning chain: keep-first de-duplication, complete-case fill, rescale to 100.

    The kept records are written once, since the fill reads them for its means and its rows.
    """
    return rescale_shares(impute_complete_case(materialized(dedup_keep_first(facts, country_year))))
