"""The three reporting views as SQL definitions, so every read sees the tables as they are.

A view stores its statement, not rows.  Spark plans it anew on each read and
lists the tables' files again, so records that arrive after publication count at
once, also in the means that fill missing bands.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sharestats.functions.columns import BANDS, IMPUTED_NAMES, YEARS
from sharestats.sources.tables import table_path

FINE_VIEW = "vw_disease_gender_age_avg_2010_2020"
COARSE_VIEW = "vw_disease_overall_age_avg_2010_2020"
NORMALIZED_VIEW = "vw_disease_age_normalized_2010_2020"
# What tells one view's rows at a glance: the mean of its first band.
FIRST_BAND = {FINE_VIEW: "avg_0_18_pct", COARSE_VIEW: "avg_0_18_pct", NORMALIZED_VIEW: "norm_0_18_pct"}


def _each(template: str, separator: str = ", ") -> str:
    return separator.join(template.format(band=b, short=IMPUTED_NAMES[b]) for b in BANDS)


def _window(location: str, years: Sequence[int], collation: str | None) -> str:
    """Facts of the years, one row per record (copies are equal), NaN read as NULL."""
    source = {name: f"parquet.`{table_path(location, name)}`"
              for name in ("disease_statistics", "country_year_stats", "diseases")}
    as_text = f" COLLATE {collation}" if collation else ""
    return f"""
window_facts AS (
  SELECT f.stat_id, f.disease_id, f.gender{as_text} AS gender, any_value(c.country_id) AS country_id,
         any_value(c.year) AS year, any_value(f.pop_affected) AS pop_affected,
         {_each("any_value(nanvl(f.ages_{band}_pct, NULL)) AS ages_{band}_pct")}
  FROM {source["disease_statistics"]} f JOIN {source["country_year_stats"]} c ON f.cy_id = c.cy_id
  WHERE c.year BETWEEN {int(years[0])} AND {int(years[1])}
  GROUP BY f.stat_id, f.disease_id, f.gender),
names AS (SELECT disease_id, disease_name{as_text} AS disease_name FROM {source["diseases"]})"""


def _means(keys: str) -> str:
    return (f"SELECT {keys}, {_each('avg(ages_{band}_pct) AS avg_{band}_pct')}, count(*) AS records_used "
            f"FROM window_facts GROUP BY {keys}")


def view_definitions(location: str, years: Sequence[int] = YEARS, collation: str | None = None) -> dict[str, str]:
    """Each view's name and its SELECT statement over the tables at ``location``."""
    window = _window(location, years, collation)
    total = " + ".join(IMPUTED_NAMES.values())
    normalized = f"""WITH {window},
fine AS ({_means("disease_id, gender")}),
coarse AS ({_means("disease_id")}),
imputed AS (
  SELECT f.stat_id, f.disease_id, n.disease_name, f.gender, f.country_id, f.year, f.pop_affected,
         {_each("f.ages_{band}_pct AS orig_{band}_pct")},
         {_each("coalesce(f.ages_{band}_pct, fine.avg_{band}_pct, coarse.avg_{band}_pct, 0D) AS {short}")}
  FROM window_facts f JOIN names n ON f.disease_id = n.disease_id
  LEFT JOIN fine ON f.disease_id = fine.disease_id AND f.gender = fine.gender
  LEFT JOIN coarse ON f.disease_id = coarse.disease_id)
SELECT *, {total} AS sum_imputed,
       {_each(f"CASE WHEN {total} > 0 THEN {{short}} / ({total}) * 100 END AS norm_{{band}}_pct")}
FROM imputed"""
    return {FINE_VIEW: f"WITH {window} {_means('disease_id, gender')}",
            COARSE_VIEW: f"WITH {window} {_means('disease_id')}", NORMALIZED_VIEW: normalized}


def publish_views(spark: SparkSession, location: str, schema: str | None = None, years: Sequence[int] = YEARS,
                  collation: str | None = None) -> list[str]:
    """Create or replace the views over the tables at ``location``; returns their names.

    With ``schema`` they are views of the catalog, for every session that uses it;
    without, they last as long as the session.
    """
    kind, prefix = ("VIEW", f"{schema}.") if schema else ("TEMPORARY VIEW", "")
    names = []
    for name, query in view_definitions(location, years, collation).items():
        spark.sql(f"CREATE OR REPLACE {kind} {prefix}{name} AS {query}")
        names.append(prefix + name)
    return names


def read_views(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    """One row per view: its name, the rows it gives now and the mean of its first band."""
    rows = None
    for name in names:
        short = name.rsplit(".", 1)[-1]
        row = spark.table(name).agg(F.count(F.lit(1)).alias("rows"), F.avg(FIRST_BAND[short]).alias("mean_0_18")).select(
            F.lit(short).alias("view_name"), "rows", "mean_0_18")
        rows = row if rows is None else rows.unionByName(row)
    return rows
