"""A 15-record fixture whose answers were worked out by hand.

The rows are made up for the tests; each one exercises one rule (a NULL
gender skipping the gender mean, a zero band total, an orphan country-year,
a group without weights, and so on).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from sharestats.sources.tables import COUNTRY_SCHEMA, COUNTRY_YEAR_SCHEMA, DISEASE_SCHEMA, FACT_SCHEMA

T0 = dt.datetime(2021, 3, 1, tzinfo=dt.timezone.utc)

DISEASES = [(1, "Malaria"), (2, "Diabetes"), (3, "Cancer")]
COUNTRY_YEARS = [(1, 10, 2010, 2.0), (2, 10, 2020, 3.0), (3, 20, 2010, None), (4, 10, 2009, 1.0)]
COUNTRIES = [(10, "Alpha", "North"), (20, "Beta", None)]
N = None
FACTS = [
    (1, 1, 1, "Male", 60.0, 20.0, 10.0, 10.0, 1000, 10.0),
    (2, 2, 1, "Male", 40.0, 20.0, 10.0, 10.0, 3000, 14.0),
    (3, 3, 1, "Male", N, 20.0, 20.0, 10.0, 1000, 12.0),
    (4, 1, 1, "Female", N, 30.0, 10.0, 10.0, 2000, 6.0),
    (5, 2, 1, "Female", N, 30.0, 10.0, 10.0, N, 8.0),
    (6, 1, 1, N, 50.0, N, 10.0, 15.0, 500, N),
    (7, 1, 1, N, 50.0, 30.0, 15.0, 10.0, 500, N),
    (8, 4, 1, "Male", 90.0, 5.0, 3.0, 2.0, 9000, 50.0),
    (9, 1, 2, "Male", 10.0, 30.0, 40.0, N, 400, 5.0),
    (10, 1, 2, "Male", 10.0, 30.0, 40.0, N, 600, 5.0),
    (11, 1, 2, "Female", 0.0, 0.0, 0.0, N, 1000, 5.0),
    (12, 2, 2, "Female", 20.0, 20.0, 40.0, N, 1000, 5.0),
    (13, 1, 3, "Male", 5.0, 15.0, 30.0, 51.0, 0, 2.0),
    (14, 1, 3, "Female", 5.0, 15.0, 30.0, 50.0, N, 3.0),
    (15, 99, 1, "Male", 25.0, 25.0, 25.0, 25.0, 100, 1.0),
]


def write_golden(spark: SparkSession, folder: str, facts=None, diseases=None) -> str:
    """Write the four tables as Parquet below ``folder``; returns ``folder``."""
    rows = [r + (T0,) for r in (FACTS if facts is None else facts)]
    spark.createDataFrame(rows, FACT_SCHEMA).write.parquet(f"{folder}/disease_statistics.parquet")
    spark.createDataFrame(COUNTRY_YEARS, COUNTRY_YEAR_SCHEMA).write.parquet(
        f"{folder}/country_year_stats.parquet")
    spark.createDataFrame(COUNTRIES, COUNTRY_SCHEMA).write.parquet(f"{folder}/countries.parquet")
    spark.createDataFrame(DISEASES if diseases is None else diseases, DISEASE_SCHEMA).write.parquet(
        f"{folder}/diseases.parquet")
    return folder
