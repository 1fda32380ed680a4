"""Dashboard tables, findings, the backtest of imputation rules and summary editions, worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from sharestats.operators.additive import summary_editions, summary_from_sums, summary_sums
from sharestats.operators.backtest import imputation_backtest
from sharestats.operators.dashboard import dashboard_cube, disease_findings, gap_filled_trend
from sharestats.operators.reporting import submission_history
from sharestats.sources.tables import COUNTRY_SCHEMA, COUNTRY_YEAR_SCHEMA, DISEASE_SCHEMA, FACT_SCHEMA

BANDS = ("0_18", "19_35", "36_60", "61_plus")
NORM = "disease_name string, gender string, country_id long, year int, pop_affected long, " + ", ".join(
    f"norm_{b}_pct double" for b in BANDS) + ", prevalence_pct double"


def norm_row(unit, year, weight, child, gender="Male", prevalence=None, name="Flu"):
    rest = None if child is None else 100.0 - child
    return (name, gender, unit, year, weight, child, rest, None if child is None else 0.0, None if child is None else 0.0, prevalence)


def test_cube_tells_null_values_from_open_filters(spark):
    rows = [norm_row(1, 2015, 100, 10.0), norm_row(2, 2015, 300, 50.0, None), norm_row(9, 2016, 0, 50.0), norm_row(1, 2016, None, 5.0)]
    countries = spark.createDataFrame([(1, "A", "North"), (2, "B", None)], COUNTRY_SCHEMA)
    cube = dashboard_cube(spark.createDataFrame(rows, NORM), countries).collect()
    cells = {tuple(r)[:5]: r for r in cube}
    assert len(cells) == len(cube)
    assert cells["disease_name,gender,region,year", None, None, None, None].pct_0_18_weighted == 40.0
    assert cells["gender,region,year", "Flu", None, None, None].records == 3
    # Two units without a region: one has no row among the countries.
    assert cells["disease_name,gender,year", None, None, None, None].total_affected == 300
    assert cells["", "Flu", "Male", None, 2016].pct_0_18_weighted is None
    kinds = {}
    for r in cube:
        kinds[r.open_filters] = kinds.get(r.open_filters, 0) + r.records
    assert len(kinds) == 16 and set(kinds.values()) == {3}
    assert dashboard_cube(spark.createDataFrame([], NORM), countries).count() == 0


def test_gap_filled_trend(spark):
    rows = [norm_row(1, 2012, 100, 10.0), norm_row(1, 2016, 300, 50.0), norm_row(1, 2014, 0, 99.0), norm_row(2, 2020, 50, None),
            norm_row(3, 2015, 0, 10.0, name="Cold"), norm_row(3, 2016, None, 10.0, name="Cold")]
    for factor in (1, 1000):
        scaled = [(*r[:4], r[4] and r[4] * factor, *r[5:]) for r in rows]
        got = {r.year: tuple(r)[2:] for r in gap_filled_trend(spark.createDataFrame(scaled, NORM)).collect()}
        assert sorted(got) == list(range(2010, 2021))
        # Halfway: weight 200 with 80 children, beside the other unit's 50 people of unknown age.
        assert got[2014] == (pytest.approx(32.0), pytest.approx(48.0), 0.0, 0.0, 250.0 * factor, 0, 2)
        assert got[2010][0] == pytest.approx(100 * 10 / 150) and got[2010][5:] == (0, 2)
        assert got[2016][4:] == (350.0 * factor, 1, 1) and got[2020][5:] == (1, 1)


def test_disease_findings(spark):
    rows = [norm_row(1, 2012, 100, 50.0, "Male", 2.0), norm_row(1, 2018, 100, 50.0, "Female", 3.0), norm_row(1, 2019, None, 50.0, "Female", 9.0),
            norm_row(1, 2018, 100, 80.0, "Other", 50.0),
            norm_row(1, 2012, 0, 50.0, name="Cold"), norm_row(1, 2012, None, 50.0, name="Pox"),
            norm_row(1, 2012, 10, None, name="Gout")]
    got = {r[0]: tuple(r)[1:] for r in disease_findings(spark.createDataFrame(rows, NORM)).collect()}
    # Four groups of 50 people: the youngest band wins, then 'Female'.
    assert got.pop("Flu") == ("Female", "0_18", 50.0, 60.0, True, "Female", 15.0)
    assert got == {"Cold": (None,) * 7, "Gout": (None,) * 7}


def fact(stat_id, bands, gender="Male", cy=1, weight=100, filed=None):
    return (stat_id, cy, 1, gender, *bands, weight, None, filed or dt.datetime(2016, 5, 1, tzinfo=dt.timezone.utc))


def test_backtest_never_learns_from_the_hidden_value(spark):
    facts = [fact(1, (10.0, 30.0, 30.0, 30.0)), fact(2, (20.0, None, 40.0, 40.0)), fact(3, (60.0, 20.0, 10.0, 10.0), None),
             fact(4, (90.0, 5.0, 5.0, 0.0), cy=2), fact(4, (90.0, 5.0, 5.0, 0.0), cy=2)]
    feed = spark.createDataFrame(facts, FACT_SCHEMA)
    window = spark.createDataFrame([("Flu", *f) for f in facts[:3]], "disease_name string, " + ", ".join(
        f"{f.name} {f.dataType.simpleString()}" for f in FACT_SCHEMA))
    got = {(r.band, r.rule): (r.n_hidden, r.n_filled, r.mean_abs_error) for r in imputation_backtest(window, feed).collect()}
    assert len(got) == 12
    assert got["0_18", "zero"] == (3, 3, 30.0)
    # Record 1 is filled with 20, record 2 with 10; the one without gender with their mean, 15.
    assert got["0_18", "hierarchical"] == (3, 3, pytest.approx((10 + 10 + 45) / 3, abs=1e-6))
    # Complete are 1, 3 and 4 (outside the window): filled with 75, 160/3 and 50.
    assert got["0_18", "complete_case"] == (3, 3, pytest.approx((65 + 100 / 3 + 10) / 3, abs=1e-6))
    alone = imputation_backtest(window.where("stat_id = 2"), feed.where("stat_id = 2")).where("rule = 'complete_case'").collect()
    assert [(r.band, r.n_hidden, r.n_filled, r.rmse) for r in alone if r.band == "0_18"] == [("0_18", 1, 0, None)]


def test_editions_hold_what_was_filed_by_then(spark):
    def at(year, month=1, day=1):
        return dt.datetime(year, month, day, tzinfo=dt.timezone.utc)
    # The second is a correction filed exactly at the turn of the year; the third takes its missing band from the mean.
    facts = [fact(1, (10.0, 90.0, 0.0, 0.0), filed=at(2016, 3)), fact(2, (30.0, 70.0, 0.0, 0.0), filed=at(2018)),
             fact(3, (None, 90.0, 0.0, 0.0), filed=at(2019, 12, 31), cy=2)]
    years = spark.createDataFrame([(1, 10, 2015, None), (2, 11, 2015, None)], COUNTRY_YEAR_SCHEMA)
    diseases = spark.createDataFrame([(1, "Flu")], DISEASE_SCHEMA)
    for rows in (facts, facts[::-1]):
        history = submission_history(spark.createDataFrame(rows, FACT_SCHEMA), years)
        got = {r.edition.year: (r.pct_0_18_weighted, r.total_estimated_affected) for r in summary_editions(history, diseases).collect()}
        assert sorted(got) == list(range(2017, 2028))
        assert got[2017] == got[2018] == (pytest.approx(10.0), 100)
        assert got[2019] == (pytest.approx(30.0), 100)
        assert got[2020] == got[2027] == (pytest.approx((30 + 30 / 120 * 100) / 2), 200)


def test_sums_of_parts_give_the_summary_of_the_whole(spark):
    facts = [fact(i, (float(i), None if i % 3 == 0 else 20.0, 5.0, None if i % 5 == 0 else 1.0), (None, "Male", "Female")[i % 3],
                  weight=None if i % 7 == 0 else i) for i in range(60)]
    rows, diseases = spark.createDataFrame(facts, FACT_SCHEMA), spark.createDataFrame([(1, "Flu")], DISEASE_SCHEMA)
    whole = summary_from_sums(summary_sums(rows), diseases)
    parts = summary_sums(rows.where("stat_id % 4 = 0")).unionByName(summary_sums(rows.where("stat_id % 4 != 0")))
    assert sorted(whole.collect(), key=str) == sorted(summary_from_sums(parts, diseases).collect(), key=str)
