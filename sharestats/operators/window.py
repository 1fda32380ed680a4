"""The analysis window: facts joined to their country-year and disease.

Broadcast policy: ``diseases`` is a fixed-size dimension (one row per
disease, independent of data volume), so it is always broadcast.
``country_year_stats`` grows with the number of reporting units, so it gets
no hint; Spark broadcasts it only while its (filtered) size is under
``spark.sql.autoBroadcastJoinThreshold`` and otherwise plans a sort-merge
join, which adaptive execution may still turn into a broadcast at run time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sharestats.functions.columns import YEARS, raw_bands
from sharestats.sources.tables import distinct_records

FACT_VALUE_COLUMNS: tuple[str, ...] = tuple(raw_bands()) + ("pop_affected", "prevalence_pct")


def country_years_in(country_year: DataFrame, years: Sequence[int] = YEARS) -> DataFrame:
    lo, hi = years
    return (country_year.filter(F.col("year").between(lo, hi))
            .select("cy_id", "country_id", "year"))


def year_window(facts: DataFrame, country_year: DataFrame, years: Sequence[int] = YEARS,
                columns: Sequence[str] | None = None) -> DataFrame:
    """Facts whose country-year lies in ``years`` (orphan diseases kept), one row per record.

    ``columns`` prunes the fact columns before the join and the
    de-duplication shuffle; ``stat_id`` and ``cy_id`` are always kept.
    """
    wanted = ["stat_id", "cy_id"] + [c for c in (columns or facts.columns)
                                    if c not in ("stat_id", "cy_id")]
    joined = facts.select(*wanted).join(country_years_in(country_year, years), "cy_id")
    return distinct_records(joined)


def star_join(facts: DataFrame, country_year: DataFrame, diseases: DataFrame,
              years: Sequence[int] = YEARS, columns: Sequence[str] | None = None,
              dedup: bool = True) -> DataFrame:
    """Window rows: facts in ``years`` whose country-year and disease both exist.

    Adds ``country_id``, ``year`` and ``disease_name``; drops orphans.  Both
    joins run before the de-duplication shuffle, so only window rows are
    shuffled.  ``dedup=False`` skips that shuffle for callers whose result
    does not depend on repeated copies (distinct counts).
    """
    base = ["stat_id", "cy_id", "disease_id", "gender", *FACT_VALUE_COLUMNS]
    keep = base if columns is None else ["stat_id", "cy_id", "disease_id"] + [
        c for c in columns if c in facts.columns and c not in ("stat_id", "cy_id", "disease_id")]
    joined = (facts.select(*keep)
              .join(country_years_in(country_year, years), "cy_id")
              .join(F.broadcast(diseases.select("disease_id", "disease_name")), "disease_id"))
    rows = distinct_records(joined) if dedup else joined
    order = ["stat_id", "cy_id", "disease_id", "disease_name", "gender", "country_id", "year",
             *FACT_VALUE_COLUMNS]
    return rows.select(*[c for c in order if c in rows.columns])
