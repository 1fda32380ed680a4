"""Reports on reporting units, with answers worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sharestats import jobs
from sharestats.operators.clean import dedup_keep_first
from sharestats.operators.reporting import reporting_continuity, submission_history
from sharestats.operators.uncertainty import share_change_drivers, weighted_share_confidence
from sharestats.plans.incremental import PARTITION, KeepFirstMerger
from sharestats.sources.tables import COUNTRY_YEAR_SCHEMA, FACT_SCHEMA, load_tables

NORM = "disease_name string, gender string, country_id long, year int, pop_affected long, " + ", ".join(
    f"norm_{b}_pct double" for b in ("0_18", "19_35", "36_60", "61_plus"))


def day(n):
    return dt.datetime(2020, 1, n, tzinfo=dt.timezone.utc)


def test_submission_history(spark):
    def filed(stat_id, on, child, gender="Male", cy=1):
        return (stat_id, cy, 1, gender, child, 20.0, 30.0, 40.0, 100, None, day(on))
    # A, B, A again; then twice the same; and two records without gender, which have no common key.
    rows = [filed(1, 1, 10.0), filed(2, 2, 11.0), filed(3, 3, 10.0), filed(4, 4, 10.0), filed(5, 5, None), filed(6, 6, None),
            filed(7, 1, 9.0, None), filed(8, 2, 9.0, None), filed(9, 9, 1.0, "Female"), filed(0, 9, 2.0, "Female"),
            filed(10, 3, 5.0, cy=77)]
    years = spark.createDataFrame([(1, 10, 2015, None)], COUNTRY_YEAR_SCHEMA)
    for order in (rows + rows[:4], rows[::-1]):
        got = submission_history(spark.createDataFrame(order, FACT_SCHEMA), years).collect()
        assert sorted((r.stat_id, r.version, r.valid_from.day, r.valid_to and r.valid_to.day, r.is_current) for r in got) == [
            (0, 1, 9, 9, False), (1, 1, 1, 2, False), (2, 2, 2, 3, False), (3, 3, 3, 5, False), (5, 4, 5, None, True),
            (7, 1, 1, None, True), (8, 1, 2, None, True), (9, 2, 9, None, True), (10, 1, 3, None, True)]


def test_reporting_continuity(spark):
    columns = "disease_id int, disease_name string, country_id int, year int, gender string, " + ", ".join(
        f"ages_{b}_pct double" for b in ("0_18", "19_35", "36_60", "61_plus"))
    def row(unit, year, gender="Male", last=1.0):
        return (1, "Flu", unit, year, gender, 1.0, 1.0, 1.0, last)
    rows = [row(1, y) for y in (2010, 2011, 2015, 2017, 2017)] + [row(2, y) for y in range(2010, 2021)]
    rows += [row(3, 2012, "Other"), row(3, 2013, None), row(3, 2014, last=None), row(4, 2020, "Female")]
    got = reporting_continuity(spark.createDataFrame(rows, columns)).orderBy("country_id").collect()
    assert [tuple(r)[2:] for r in got] == [(1, 4, 2010, 2017, 3, 3), (2, 11, 2010, 2020, 1, 0), (3, 0, None, None, 0, None),
                                          (4, 1, 2020, 2020, 1, 0)]


def test_weighted_share_confidence(spark):
    rows = [("Flu", None, 1, 2015, 100, 10.0, 90.0, 0.0, None), ("Flu", None, 2, 2015, 100, 20.0, 80.0, 0.0, None),
            ("Flu", None, 3, 2015, 150, 60.0, 40.0, 0.0, None), ("Flu", None, 3, 2016, 50, 60.0, 40.0, 0.0, None),
            ("Flu", "Male", 1, 2015, 100, 10.0, 90.0, 0.0, None), ("Flu", "Male", 2, 2015, 0, 10.0, 90.0, 0.0, None),
            ("Flu", "Female", 1, 2015, None, 10.0, 90.0, 0.0, None)]
    for factor in (1, 1000):
        norm = spark.createDataFrame([(*r[:4], r[4] and r[4] * factor, *r[5:]) for r in rows], NORM)
        got = {(r.gender, r.band): tuple(r)[3:] for r in weighted_share_confidence(norm).collect()}
        # Without each unit the child share is 140/3, 130/3 and 15; their squared deviations add up to 605.5556.
        assert got[None, "0_18"] == (3, 37.5, 20.09, -1.88, 76.88)
        assert got[None, "61_plus"] == (3, None, None, None, None)
        assert got["Male", "0_18"] == (2, 10.0, None, None, None)  # without the first unit nothing is left
        assert len(got) == 8


def test_share_change_drivers(spark):
    def row(unit, year, weight, child):
        return ("Flu", "Male", unit, year, weight, child, 0.0, 0.0, 0.0)
    rows = [row(1, 2015, 100, 10.0), row(2, 2015, 100, 30.0), row(3, 2015, 0, 99.0),
            row(1, 2016, 100, 20.0), row(1, 2016, 200, 20.0), row(3, 2016, 100, None), row(1, 2018, 5, 50.0)]
    got = share_change_drivers(spark.createDataFrame(rows, NORM)).collect()
    # 20 to 15: unit 1 rose by 10 at a mean weight of 0.625.
    assert [tuple(r) for r in got] == [("Flu", 2016, -5.0, 6.25, -11.25, 1, 1, 1)]


def test_parts_of_a_change_add_up(spark, odd_dir):
    for r in jobs.child_share_change_drivers(spark, odd_dir).where("within_units IS NOT NULL").collect():
        assert r.within_units + r.composition == pytest.approx(r.change, abs=0.011)


def partition_files(spark, merger):
    files = spark.read.schema(f"stat_id long, {PARTITION} string").parquet(merger.table).select(
        PARTITION, F.col("_metadata.file_path").alias("file")).distinct().collect()
    return {(r[0], r.file) for r in files}


def test_a_merge_replaces_only_its_partitions(spark, small_dir, scratch_dir):
    t = load_tables(spark, small_dir)
    merger = KeepFirstMerger(spark, f"{scratch_dir}/merged", t.country_year, slices=4)
    one_unit = t.facts.join(t.country_year.where("year = 2012 AND country_id = 1").select("cy_id"), "cy_id", "left_semi")
    rest = t.facts.join(one_unit.select("stat_id"), "stat_id", "left_anti")
    merger.merge(rest, "most")
    before = partition_files(spark, merger)
    merger.merge(one_unit, "unit")
    changed = {part for part, _ in before ^ partition_files(spark, merger)}
    assert len(changed) == 1 and changed.pop().startswith("2012-")
    expected = {tuple(r) for r in dedup_keep_first(t.facts, t.country_year).collect()}
    assert {tuple(r) for r in merger.current().collect()} == expected


def test_a_stopped_merge_is_finished_by_the_next_reader(spark, small_dir, scratch_dir, monkeypatch):
    t = load_tables(spark, small_dir)
    merger = KeepFirstMerger(spark, f"{scratch_dir}/merged", t.country_year, slices=2)
    merger.merge(t.facts.where("stat_id % 2 = 0"), "even")
    with monkeypatch.context() as stopped:
        stopped.setattr(KeepFirstMerger, "_place_last", lambda self: None)
        merger.merge(t.facts.where("stat_id % 2 = 1"), "odd")
    again = KeepFirstMerger(spark, f"{scratch_dir}/merged", t.country_year, slices=2)
    assert again.merge(t.facts.where("stat_id % 2 = 1"), "odd") is False
    assert {tuple(r) for r in again.current().collect()} == {
        tuple(r) for r in dedup_keep_first(t.facts, t.country_year).collect()}
