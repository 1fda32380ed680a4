"""Reference SQL for DuckDB that states what each query returns.

The tests run these statements in DuckDB over the same Parquet tables
(registered as views under their table names) and compare the rows with
the Spark queries.  They are written independently of the DataFrame code:
plain joins, correlated lookups and window functions as a SQL analyst would
write them.  Spark's ``round`` rounds the shortest decimal form of a double
half away from zero; DuckDB rounds the binary value, so every rounded value
goes through ``DECIMAL(38, 12)`` first.
"""

BANDS = ("0_18", "19_35", "36_60", "61_plus")
SHORT = {"0_18": "a0", "19_35": "a19", "36_60": "a36", "61_plus": "a61"}
FOCUS = "('Malaria', 'Diabetes', 'HIV/AIDS', 'Tuberculosis', 'COVID-19')"


def _r(expr: str, digits: int) -> str:
    return f"CAST(round(CAST({expr} AS DECIMAL(38, 12)), {digits}) AS DOUBLE)"


def _rlong(expr: str) -> str:
    return f"CAST(round(CAST({expr} AS DECIMAL(38, 6)), 0) AS BIGINT)"


def _wshare(band: str, cond: str | None = None, digits: int | None = 2) -> str:
    p = f"norm_{band}_pct"
    if cond is None:
        value = f"sum(pop_affected * {p} / 100) / NULLIF(sum(pop_affected), 0) * 100"
    else:
        value = (f"sum(CASE WHEN {cond} THEN pop_affected * {p} / 100 ELSE 0 END)"
                 f" / NULLIF(sum(CASE WHEN {cond} THEN pop_affected ELSE 0 END), 0) * 100")
    return value if digits is None else _r(value, digits)


def _exact_wshare(band: str) -> str:
    value = (f"sum(pop_affected * CAST(norm_{band}_pct AS DECIMAL(28, 10)))"
             f" / NULLIF(sum(pop_affected), 0)")
    return f"CAST(round(CAST({value} AS DECIMAL(38, 12)), 2) AS DOUBLE)"


def _nan(col: str) -> str:
    return f"CASE WHEN isnan({col}) THEN NULL ELSE {col} END AS {col}"


_BAND_COLS = ", ".join(f"ages_{b}_pct" for b in BANDS)
_NAN_BANDS = ", ".join(_nan(f"ages_{b}_pct") for b in BANDS)

# One row per record, NaN read as NULL.
FACTS_CTE = f"""facts AS (
  SELECT DISTINCT stat_id, cy_id, disease_id, gender, {_NAN_BANDS}, pop_affected,
         {_nan('prevalence_pct')}, reported_at
  FROM disease_statistics)"""

# Facts of the 2010-2020 country-years (orphan diseases kept).
CY_WINDOW_CTE = f"""{FACTS_CTE},
cywin AS (
  SELECT f.*, c.country_id, c.year FROM facts f JOIN country_year_stats c ON f.cy_id = c.cy_id
  WHERE c.year BETWEEN 2010 AND 2020)"""

# Window rows: both dimensions found, 2010-2020.
WINDOW_CTE = f"""{CY_WINDOW_CTE},
win AS (
  SELECT w.stat_id, w.cy_id, w.disease_id, d.disease_name, w.gender, w.country_id, w.year,
         {", ".join("w.ages_%s_pct" % b for b in BANDS)}, w.pop_affected, w.prevalence_pct
  FROM cywin w JOIN diseases d ON w.disease_id = d.disease_id)"""

_FINE_COLS = ", ".join(f"avg(ages_{b}_pct) AS avg_{b}_pct" for b in BANDS)

NORM_CTE = f"""{WINDOW_CTE},
fine AS (SELECT disease_id, gender, {_FINE_COLS}, count(*) AS records_used
         FROM cywin GROUP BY disease_id, gender),
coarse AS (SELECT disease_id, {_FINE_COLS}, count(*) AS records_used
           FROM cywin GROUP BY disease_id),
imputed AS (
  SELECT w.stat_id, w.disease_id, w.disease_name, w.gender, w.country_id, w.year, w.pop_affected,
         {", ".join("w.ages_%s_pct AS orig_%s_pct" % (b, b) for b in BANDS)},
         {", ".join("coalesce(w.ages_%s_pct, fi.avg_%s_pct, co.avg_%s_pct, 0.0) AS %s" % (b, b, b, SHORT[b]) for b in BANDS)}
  FROM win w
  LEFT JOIN fine fi ON fi.disease_id = w.disease_id AND fi.gender = w.gender
  LEFT JOIN coarse co ON co.disease_id = w.disease_id),
norm AS (
  SELECT *, a0 + a19 + a36 + a61 AS sum_imputed,
         {", ".join("CASE WHEN a0 + a19 + a36 + a61 > 0 THEN %s / (a0 + a19 + a36 + a61) * 100 END AS norm_%s_pct" % (SHORT[b], b) for b in BANDS)}
  FROM imputed)"""

ZERO_FILL_CTE = f"""{WINDOW_CTE},
zf AS (
  SELECT stat_id, disease_id, disease_name, gender, country_id, year, pop_affected,
         {", ".join("coalesce(ages_%s_pct, 0.0) AS norm_%s_pct" % (b, b) for b in BANDS)}
  FROM win)"""

# Band totals are exact decimal sums of the stored values.
_SUM_AGES = " + ".join(f"coalesce(TRY_CAST(ages_{b}_pct AS DECIMAL(28, 10)), 0)" for b in BANDS)

LOAD_HEALTH_TABLES_SQL = f"WITH {FACTS_CTE} SELECT * FROM facts"

STAR_JOIN_SQL = f"WITH {WINDOW_CTE} SELECT * FROM win"

ROW_COUNT_SQL = "SELECT count(DISTINCT stat_id) AS total_disease_records FROM disease_statistics"

DISTINCT_COUNT_SQL = ("SELECT count(DISTINCT disease_id) AS num_distinct_diseases "
                      "FROM disease_statistics")

TOP_FREQUENCIES_SQL = f"""WITH {FACTS_CTE}
SELECT d.disease_name, count(*) AS records_per_disease
FROM facts f JOIN diseases d ON f.disease_id = d.disease_id
GROUP BY d.disease_name ORDER BY records_per_disease DESC, d.disease_name LIMIT 20"""

DISTINCT_VALUES_SQL = "SELECT DISTINCT gender FROM disease_statistics"

OBSERVED_YEARS_SQL = """SELECT DISTINCT c.year FROM country_year_stats c
WHERE c.cy_id IN (SELECT cy_id FROM disease_statistics) ORDER BY c.year"""

NULL_COUNTS_SQL = f"""WITH {FACTS_CTE}
SELECT {", ".join("count(*) FILTER (WHERE ages_%s_pct IS NULL) AS miss_%s" % (b, b) for b in BANDS)},
       count(*) FILTER (WHERE pop_affected IS NULL) AS miss_pop_affected
FROM facts"""

_AUDIT_SELECT = f"""{_r('avg(sum_ages)', 3)} AS avg_sum_ages,
       {_r('min(sum_ages)', 3)} AS min_sum_ages,
       {_r('max(sum_ages)', 3)} AS max_sum_ages,
       count(*) FILTER (WHERE abs(sum_ages - 100) > 5) AS num_records_off_by_more_than_5_pct,
       count(*) FILTER (WHERE abs(sum_ages - 100) > 1) AS num_records_off_by_more_than_1_pct"""

SHARE_SUM_AUDIT_SQL = f"""WITH {FACTS_CTE},
s AS (SELECT {_SUM_AGES} AS sum_ages FROM facts)
SELECT count(*) AS total_records, {_AUDIT_SELECT} FROM s"""

SHARE_SUM_VIOLATIONS_SQL = f"""WITH {FACTS_CTE}
SELECT f.stat_id, d.disease_name, c.country_id, c.year, {_BAND_COLS}, CAST({_SUM_AGES} AS DOUBLE) AS sum_ages
FROM facts f JOIN country_year_stats c ON f.cy_id = c.cy_id
JOIN diseases d ON f.disease_id = d.disease_id
WHERE abs({_SUM_AGES} - 100) > 5
ORDER BY f.stat_id LIMIT 50"""

NORMALIZED_SUM_CHECK_SQL = f"""WITH {NORM_CTE},
s AS (SELECT {" + ".join("norm_%s_pct" % b for b in BANDS)} AS s FROM norm)
SELECT count(*) AS rows_checked, {_r('avg(s)', 3)} AS avg_norm_sum,
       {_r('min(s)', 3)} AS min_norm_sum, {_r('max(s)', 3)} AS max_norm_sum FROM s"""

DATA_QUALITY_PROFILE_SQL = f"""WITH {FACTS_CTE},
s AS (SELECT *, {_SUM_AGES} AS sum_ages FROM facts)
SELECT count(*) AS total_disease_records, count(DISTINCT disease_id) AS num_distinct_diseases,
       {", ".join("count(*) FILTER (WHERE ages_%s_pct IS NULL) AS miss_%s" % (b, b) for b in BANDS)},
       count(*) FILTER (WHERE pop_affected IS NULL) AS miss_pop_affected,
       {_AUDIT_SELECT}
FROM s"""

ORPHAN_REFERENCE_AUDIT_SQL = f"""WITH {FACTS_CTE}
SELECT 'cy_id' AS reference, f.cy_id AS missing_id, count(*) AS records FROM facts f
WHERE NOT EXISTS (SELECT 1 FROM country_year_stats c WHERE c.cy_id = f.cy_id) GROUP BY f.cy_id
UNION ALL
SELECT 'disease_id', f.disease_id, count(*) FROM facts f
WHERE NOT EXISTS (SELECT 1 FROM diseases d WHERE d.disease_id = f.disease_id) GROUP BY f.disease_id"""

_VALUES = [f"ages_{b}_pct" for b in BANDS] + ["pop_affected", "prevalence_pct"]

DUPLICATE_KEY_AUDIT_SQL = f"""WITH {FACTS_CTE},
k AS (SELECT f.*, c.country_id, c.year FROM facts f JOIN country_year_stats c ON f.cy_id = c.cy_id
      WHERE c.country_id IS NOT NULL AND f.disease_id IS NOT NULL AND c.year IS NOT NULL
        AND f.gender IS NOT NULL)
SELECT country_id, disease_id, year, gender, count(*) AS records, min(stat_id) AS kept_stat_id,
       max(stat_id) AS last_stat_id,
       ({" OR ".join("count(DISTINCT %s) > 1 OR (count(%s) > 0 AND count(%s) < count(*))" % (v, v, v) for v in _VALUES)}) AS values_differ
FROM k GROUP BY country_id, disease_id, year, gender HAVING count(*) >= 2"""

DISEASE_NAME_COLLISION_AUDIT_SQL = r"""WITH k AS (
  SELECT disease_id, disease_name,
         lower(regexp_replace(disease_name, '^\s+|\s+$', '', 'g')) AS name_key FROM diseases),
g AS (
  SELECT name_key, count(DISTINCT disease_id) AS n_ids,
         list_sort(list(DISTINCT disease_id)) AS disease_ids,
         list_sort(list(DISTINCT disease_name)) AS spellings
  FROM k GROUP BY name_key HAVING count(DISTINCT disease_id) >= 2)
SELECT g.name_key, g.n_ids, g.disease_ids, g.spellings,
       (SELECT count(DISTINCT s.stat_id) FROM disease_statistics s JOIN k ON s.disease_id = k.disease_id
        WHERE k.name_key = g.name_key) AS records
FROM g"""

_RAW_CTE = "raw AS (SELECT DISTINCT ON (stat_id) * FROM disease_statistics)"
_BAD = "coalesce(isnan({c}) OR {c} < 0 OR {c} > 100, false)"
_FLAGS_CTE = f"""{_RAW_CTE},
flags AS (
  SELECT r.*,
    NOT EXISTS (SELECT 1 FROM country_year_stats c WHERE c.cy_id = r.cy_id) AS orphan_cy,
    NOT EXISTS (SELECT 1 FROM diseases d WHERE d.disease_id = r.disease_id) AS orphan_disease,
    ({" OR ".join(_BAD.format(c="ages_%s_pct" % b) for b in BANDS)}) AS bad_band,
    abs({" + ".join("CASE WHEN ages_%s_pct IS NULL OR isnan(ages_%s_pct) THEN 0 ELSE CAST(ages_%s_pct AS DECIMAL(28, 10)) END" % (b, b, b) for b in BANDS)} - 100) > 5 AS bad_total,
    coalesce(pop_affected < 0, false) AS bad_weight,
    {_BAD.format(c="prevalence_pct")} AS bad_prevalence
  FROM raw r)"""
_ANY_FLAG = "orphan_cy OR orphan_disease OR bad_band OR bad_total OR bad_weight OR bad_prevalence"

INVALID_ROW_QUARANTINE_SQL = f"""WITH {_FLAGS_CTE}
SELECT stat_id, orphan_cy, orphan_disease, bad_band, bad_total, bad_weight, bad_prevalence
FROM flags WHERE {_ANY_FLAG}"""

INGEST_DISEASE_STATISTICS_SQL = f"""WITH {_FLAGS_CTE}
SELECT stat_id, cy_id, disease_id, gender, {_NAN_BANDS}, pop_affected, {_nan('prevalence_pct')},
       reported_at
FROM flags WHERE NOT ({_ANY_FLAG})"""

_FACT_COLS = f"stat_id, cy_id, disease_id, gender, {_BAND_COLS}, pop_affected, prevalence_pct, reported_at"
_NULL_KEY = "country_id IS NULL OR disease_id IS NULL OR year IS NULL OR gender IS NULL"

DEDUP_CTE = f"""{FACTS_CTE},
keyed AS (SELECT f.*, c.country_id, c.year FROM facts f
          LEFT JOIN country_year_stats c ON f.cy_id = c.cy_id),
dedup AS (
  SELECT {_FACT_COLS}, country_id, year FROM keyed WHERE {_NULL_KEY}
  UNION ALL
  SELECT {_FACT_COLS}, country_id, year FROM keyed k WHERE NOT ({_NULL_KEY})
    AND NOT EXISTS (SELECT 1 FROM keyed k2 WHERE k2.country_id = k.country_id
                    AND k2.disease_id = k.disease_id AND k2.year = k.year
                    AND k2.gender = k.gender AND k2.stat_id < k.stat_id))"""

DEDUP_KEEP_FIRST_SQL = f"WITH {DEDUP_CTE} SELECT * FROM dedup"


def _complete_case(source: str, cols: str) -> str:
    complete = " AND ".join(f"ages_{b}_pct IS NOT NULL" for b in BANDS)
    means = ", ".join(f"avg(ages_{b}_pct) AS m_{b}" for b in BANDS)
    filled = ", ".join(f"coalesce(s.ages_{b}_pct, m.m_{b}) AS ages_{b}_pct" for b in BANDS)
    return f"""cc AS (SELECT disease_id, {means} FROM {source} WHERE {complete} GROUP BY disease_id),
filled AS (
  SELECT s.stat_id, s.cy_id, s.disease_id, s.gender, {filled}, s.pop_affected, s.prevalence_pct,
         s.reported_at{cols}
  FROM {source} s LEFT JOIN cc m ON s.disease_id = m.disease_id)"""


IMPUTE_COMPLETE_CASE_SQL = f"WITH {FACTS_CTE}, {_complete_case('facts', '')} SELECT * FROM filled"


def _rescaled(source: str, extra: str) -> str:
    total = " + ".join(f"ages_{b}_pct" for b in BANDS)
    bands = ", ".join(f"CASE WHEN {total} <> 0 THEN ages_{b}_pct / ({total}) * 100 END AS ages_{b}_pct"
                      for b in BANDS)
    return f"""SELECT stat_id, cy_id, disease_id, gender, {bands}, pop_affected, prevalence_pct,
       reported_at{extra}, {total} AS total FROM {source}"""


RESCALE_SHARES_SQL = f"WITH {FACTS_CTE} {_rescaled('facts', '')}"

CLEAN_DISEASE_STATISTICS_SQL = (f"WITH {DEDUP_CTE}, {_complete_case('dedup', ', s.country_id, s.year')} "
                                f"{_rescaled('filled', ', country_id, year')}")

GROUP_MEANS_FINE_SQL = f"""WITH {CY_WINDOW_CTE}
SELECT disease_id, gender, {_FINE_COLS}, count(*) AS records_used FROM cywin GROUP BY disease_id, gender"""

GROUP_MEANS_COARSE_SQL = f"""WITH {CY_WINDOW_CTE}
SELECT disease_id, {_FINE_COLS}, count(*) AS records_used FROM cywin GROUP BY disease_id"""

TOP_SUPPORTED_GROUPS_SQL = f"""WITH {CY_WINDOW_CTE},
fine AS (SELECT disease_id, gender, {_FINE_COLS}, count(*) AS records_used
         FROM cywin GROUP BY disease_id, gender)
SELECT d.disease_name, fi.gender, {", ".join("fi.avg_%s_pct" % b for b in BANDS)}, fi.records_used
FROM fine fi JOIN diseases d ON fi.disease_id = d.disease_id
ORDER BY fi.records_used DESC, fi.disease_id, fi.gender NULLS FIRST LIMIT 20"""

IMPUTE_HIERARCHICAL_SQL = f"WITH {NORM_CTE} SELECT * FROM imputed"

NORMALIZE_SHARES_SQL = f"WITH {NORM_CTE} SELECT * FROM norm"

ZERO_FILL_SHARES_SQL = f"WITH {ZERO_FILL_CTE} SELECT * FROM zf"

IMPUTATION_SOURCE_COUNTS_SQL = f"""WITH {NORM_CTE},
j AS (
  SELECT w.disease_name, w.gender, {", ".join("w.ages_%s_pct AS o_%s, fi.avg_%s_pct AS f_%s, co.avg_%s_pct AS c_%s" % ((b,) * 6) for b in BANDS)}
  FROM win w
  LEFT JOIN fine fi ON fi.disease_id = w.disease_id AND fi.gender = w.gender
  LEFT JOIN coarse co ON co.disease_id = w.disease_id)
{" UNION ALL ".join('''SELECT disease_name, gender, '%s' AS band,
  count(*) FILTER (WHERE o_%s IS NOT NULL) AS own,
  count(*) FILTER (WHERE o_%s IS NULL AND f_%s IS NOT NULL) AS fine_mean,
  count(*) FILTER (WHERE o_%s IS NULL AND f_%s IS NULL AND c_%s IS NOT NULL) AS coarse_mean,
  count(*) FILTER (WHERE o_%s IS NULL AND f_%s IS NULL AND c_%s IS NULL) AS zero
FROM j GROUP BY disease_name, gender''' % ((b,) * 10) for b in BANDS)}"""

MEAN_SHARES_SQL = f"""WITH {NORM_CTE}
SELECT disease_name, gender,
       {", ".join("%s AS avg_pct_%s_unweighted" % (_r("avg(norm_%s_pct)" % b, 2), b) for b in BANDS)},
       count(*) AS records_used
FROM norm WHERE disease_name IN {FOCUS} GROUP BY disease_name, gender
ORDER BY disease_name, gender NULLS FIRST"""

WEIGHTED_SHARES_SQL = f"""WITH {NORM_CTE}
SELECT disease_name, gender, {", ".join("%s AS weighted_pct_%s" % (_wshare(b), b) for b in BANDS)},
       CAST(sum(pop_affected) AS BIGINT) AS total_pop_affected_in_group
FROM norm WHERE disease_name IN {FOCUS} AND pop_affected IS NOT NULL
GROUP BY disease_name, gender ORDER BY disease_name, gender NULLS FIRST"""

ABSOLUTE_BURDEN_SQL = f"""WITH {NORM_CTE}
SELECT disease_name, gender,
       {", ".join("%s AS affected_%s" % (_rlong("sum(pop_affected * norm_%s_pct / 100)" % b), b) for b in BANDS)},
       CAST(sum(pop_affected) AS BIGINT) AS total_estimated_affected
FROM norm WHERE disease_name IN {FOCUS} AND pop_affected IS NOT NULL
GROUP BY disease_name, gender ORDER BY disease_name, gender NULLS FIRST"""

RANK_BY_BAND_SQL = f"""WITH {NORM_CTE},
cand AS (SELECT disease_name, {_wshare('0_18')} AS pct_children_weighted,
                CAST(sum(pop_affected) AS BIGINT) AS total_affected
         FROM norm WHERE pop_affected IS NOT NULL GROUP BY disease_name)
SELECT * FROM cand WHERE pct_children_weighted IS NOT NULL
ORDER BY pct_children_weighted DESC, disease_name LIMIT 20"""


def _cohorts(bands) -> str:
    shares = [f"{_wshare(b, "gender = 'Male'")} AS male_pct_{b}" for b in bands]
    shares += [f"{_wshare(b, "gender = 'Female'")} AS female_pct_{b}" for b in bands]
    return f"""WITH {NORM_CTE}
SELECT disease_name, {", ".join(shares)},
       CAST(sum(CASE WHEN gender = 'Male' THEN pop_affected ELSE 0 END) AS BIGINT) AS male_total_affected,
       CAST(sum(CASE WHEN gender = 'Female' THEN pop_affected ELSE 0 END) AS BIGINT) AS female_total_affected
FROM norm WHERE pop_affected IS NOT NULL GROUP BY disease_name ORDER BY disease_name"""


COHORT_SHARES_SQL = _cohorts(("0_18",))

COHORT_SHARES_ALL_BANDS_SQL = _cohorts(BANDS)

SHARE_TREND_SQL = f"""WITH {NORM_CTE}
SELECT c.year, {_wshare('0_18')} AS pct_0_18_weighted, CAST(sum(pop_affected) AS BIGINT) AS total_affected
FROM norm v JOIN country_year_stats c ON v.country_id = c.country_id AND v.year = c.year
WHERE v.disease_name = 'Malaria' GROUP BY c.year ORDER BY c.year"""

SHARE_TREND_ALL_SQL = f"""WITH {NORM_CTE}
SELECT disease_name, year, {", ".join("%s AS pct_%s_weighted" % (_wshare(b), b) for b in BANDS)},
       CAST(sum(pop_affected) AS BIGINT) AS total_affected
FROM norm WHERE pop_affected IS NOT NULL GROUP BY disease_name, year ORDER BY disease_name, year"""

YEAR_OVER_YEAR_CHILD_SHARE_CHANGE_SQL = f"""WITH {NORM_CTE},
t AS (SELECT disease_name, year, {_wshare('0_18')} AS pct_0_18_weighted
      FROM norm WHERE pop_affected IS NOT NULL GROUP BY disease_name, year)
SELECT cur.disease_name, cur.year, cur.pct_0_18_weighted,
       prev.pct_0_18_weighted AS prev_pct_0_18_weighted,
       {_r('cur.pct_0_18_weighted - prev.pct_0_18_weighted', 2)} AS change_pct_points
FROM t cur JOIN t prev ON cur.disease_name = prev.disease_name AND prev.year = cur.year - 1
WHERE cur.pct_0_18_weighted IS NOT NULL AND prev.pct_0_18_weighted IS NOT NULL
ORDER BY cur.disease_name, cur.year"""

CHILD_SHARE_TREND_SLOPE_SQL = f"""WITH {NORM_CTE},
t AS (SELECT disease_name, year, {_wshare('0_18', digits=None)} AS s
      FROM norm WHERE pop_affected IS NOT NULL GROUP BY disease_name, year)
SELECT disease_name, count(*) AS n_years,
       CASE WHEN count(*) >= 2 THEN covar_samp(s, year) / NULLIF(var_samp(year), 0) END
         AS slope_pct_points_per_year
FROM t WHERE s IS NOT NULL GROUP BY disease_name ORDER BY disease_name"""

BURDEN_SUMMARY_SQL = f"""WITH {NORM_CTE}
SELECT disease_name, gender, {", ".join("%s AS pct_%s_weighted" % (_wshare(b), b) for b in BANDS)},
       CAST(sum(pop_affected) AS BIGINT) AS total_estimated_affected
FROM norm WHERE pop_affected IS NOT NULL GROUP BY disease_name, gender"""

TOP_BURDEN_SQL = f"""{BURDEN_SUMMARY_SQL}
ORDER BY total_estimated_affected DESC, disease_name, gender NULLS FIRST LIMIT 50"""

_CHILD_CELLS = f"""cells AS (
  SELECT disease_name, country_id, {_wshare('0_18')} AS pct_0_18_weighted,
         CAST(sum(pop_affected) AS BIGINT) AS total_affected
  FROM norm WHERE pop_affected IS NOT NULL GROUP BY disease_name, country_id)"""

COUNTRY_CHILD_BURDEN_SQL = f"""WITH {NORM_CTE}, {_CHILD_CELLS}
SELECT c.disease_name, c.country_id, k.country_name, c.pct_0_18_weighted, c.total_affected
FROM cells c LEFT JOIN countries k ON c.country_id = k.country_id"""

COUNTRY_RANK_WITHIN_DISEASE_SQL = f"""WITH {NORM_CTE}, {_CHILD_CELLS}
SELECT c.disease_name, c.country_id, k.country_name, c.pct_0_18_weighted, c.total_affected,
       CAST(rank() OVER (PARTITION BY c.disease_name ORDER BY c.pct_0_18_weighted DESC) AS INTEGER)
         AS child_share_rank
FROM cells c LEFT JOIN countries k ON c.country_id = k.country_id
WHERE c.pct_0_18_weighted IS NOT NULL"""

REGION_CHILD_BURDEN_SQL = f"""WITH {NORM_CTE}
SELECT v.disease_name, k.region, {", ".join("%s AS pct_%s_weighted" % (_wshare(b), b) for b in BANDS)},
       CAST(sum(pop_affected) AS BIGINT) AS total_affected
FROM norm v LEFT JOIN countries k ON v.country_id = k.country_id
WHERE v.pop_affected IS NOT NULL GROUP BY v.disease_name, k.region"""

REGION_SHARE_TREND_SQL = f"""WITH {NORM_CTE}
SELECT v.disease_name, k.region, v.year,
       {", ".join("%s AS pct_%s_weighted" % (_wshare(b), b) for b in BANDS)},
       CAST(sum(pop_affected) AS BIGINT) AS total_affected
FROM norm v LEFT JOIN countries k ON v.country_id = k.country_id
WHERE v.pop_affected IS NOT NULL GROUP BY v.disease_name, k.region, v.year"""

DOCTORS_VS_CHILD_SHARE_SQL = f"""WITH {NORM_CTE},
cells AS (SELECT disease_name, country_id, year, {_wshare('0_18', digits=None)} AS s
          FROM norm WHERE pop_affected IS NOT NULL GROUP BY disease_name, country_id, year),
doc AS (SELECT country_id, year, avg(doctors_per_1000) AS d FROM country_year_stats
        GROUP BY country_id, year),
p AS (SELECT c.disease_name, c.s, d.d FROM cells c JOIN doc d
      ON c.country_id = d.country_id AND c.year = d.year
      WHERE c.s IS NOT NULL AND d.d IS NOT NULL)
SELECT disease_name, count(*) AS n_cells,
       CASE WHEN count(*) >= 2 THEN covar_samp(s, d) / NULLIF(sqrt(var_samp(s)) * sqrt(var_samp(d)), 0) END
         AS corr_child_share_doctors,
       CASE WHEN count(*) >= 2 THEN covar_samp(s, d) / NULLIF(var_samp(d), 0) END
         AS slope_child_share_per_doctor
FROM p GROUP BY disease_name"""

# Doctor-density bands by lower bound: under 1, 1-2, 2-3, 3-5, 5 or more.
BAND_SHARE_BY_DOCTOR_DENSITY_SQL = f"""WITH {NORM_CTE},
doc AS (SELECT country_id, year, avg(doctors_per_1000) AS d FROM country_year_stats
        GROUP BY country_id, year),
rows AS (
  SELECT n.*, CASE WHEN doc.d IS NULL THEN NULL WHEN doc.d >= 5 THEN 5.0 WHEN doc.d >= 3 THEN 3.0
                WHEN doc.d >= 2 THEN 2.0 WHEN doc.d >= 1 THEN 1.0 ELSE 0.0 END AS doctors_from
  FROM norm n LEFT JOIN doc ON n.country_id = doc.country_id AND n.year = doc.year
  WHERE n.pop_affected IS NOT NULL)
SELECT disease_name, doctors_from,
       CASE doctors_from WHEN 0.0 THEN 1.0 WHEN 1.0 THEN 2.0 WHEN 2.0 THEN 3.0
                         WHEN 3.0 THEN 5.0 END AS doctors_to,
       count(DISTINCT (country_id, year)) AS unit_years, count(*) AS records,
       {", ".join(_wshare(b) + f" AS pct_{b}_weighted" for b in BANDS)},
       sum(pop_affected) AS total_pop_affected
FROM rows GROUP BY disease_name, doctors_from"""

def _effect_cols(band: str) -> str:
    imputed = _wshare(band, digits=None)
    zero = (f"sum(pop_affected * coalesce(orig_{band}_pct, 0) / 100)"
            f" / NULLIF(sum(pop_affected), 0) * 100")
    return (f"{_r(imputed, 2)} AS pct_{band}_imputed, {_r(zero, 2)} AS pct_{band}_zero_filled, "
            f"{_r(f'({imputed}) - ({zero})', 2)} AS shift_{band}")


IMPUTATION_EFFECT_ON_SHARES_SQL = f"""WITH {NORM_CTE}
SELECT disease_name, gender, count(*) AS weighted_records,
       {", ".join(_effect_cols(b) for b in BANDS)}
FROM norm WHERE pop_affected IS NOT NULL GROUP BY disease_name, gender"""

BAND_COMPLETENESS_BY_YEAR_SQL = f"""WITH {WINDOW_CTE},
c AS (SELECT disease_name, year, pop_affected,
             CASE WHEN ages_0_18_pct IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN ages_19_35_pct IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN ages_36_60_pct IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN ages_61_plus_pct IS NOT NULL THEN 1 ELSE 0 END AS reported
      FROM win)
SELECT disease_name, year, count(*) AS records,
       count(*) FILTER (WHERE reported = 4) AS complete_records,
       count(*) FILTER (WHERE reported BETWEEN 1 AND 3) AS partial_records,
       count(*) FILTER (WHERE reported = 0) AS empty_records,
       count(*) FILTER (WHERE pop_affected IS NULL) AS null_weight_records,
       {_r("count(*) FILTER (WHERE reported = 4) * 100.0 / count(*)", 2)} AS pct_complete
FROM c GROUP BY disease_name, year"""

def _gap_rows(band: str) -> str:
    male = _wshare(band, "gender = 'Male'", digits=None)
    female = _wshare(band, "gender = 'Female'", digits=None)
    return (f"SELECT disease_name, '{band}' AS band, {_r(male, 2)} AS male_pct, "
            f"{_r(female, 2)} AS female_pct, {_r(f'({male}) - ({female})', 2)} AS gap, "
            f"count(*) FILTER (WHERE gender = 'Male') AS male_records, "
            f"count(*) FILTER (WHERE gender = 'Female') AS female_records "
            f"FROM norm WHERE pop_affected IS NOT NULL GROUP BY disease_name")


GENDER_GAP_BY_BAND_SQL = f"""WITH {NORM_CTE}
{" UNION ALL ".join(_gap_rows(b) for b in BANDS)}"""

COHORT_STATS_CTE = f"""{WINDOW_CTE},
stats AS (
  SELECT disease_id, disease_name, gender, avg(prevalence_pct) AS mean_prev,
         stddev_samp(prevalence_pct) AS sd_prev, count(*) AS n_records
  FROM win WHERE prevalence_pct IS NOT NULL GROUP BY disease_id, disease_name, gender)"""

COHORT_STATS_SQL = f"WITH {COHORT_STATS_CTE} SELECT * FROM stats"

WELCH_T_SQL = f"""WITH {COHORT_STATS_CTE},
t AS (
  SELECT m.disease_id, m.disease_name, m.mean_prev AS mean_prev_male, f.mean_prev AS mean_prev_female,
         m.sd_prev AS sd_prev_male, f.sd_prev AS sd_prev_female, m.n_records AS n_male,
         f.n_records AS n_female,
         (m.mean_prev - f.mean_prev)
           / NULLIF(sqrt(pow(m.sd_prev, 2) / m.n_records + pow(f.sd_prev, 2) / f.n_records), 0)
           AS approx_t_stat
  FROM (SELECT * FROM stats WHERE gender = 'Male') m
  JOIN (SELECT * FROM stats WHERE gender = 'Female') f ON m.disease_id = f.disease_id)
SELECT disease_name, mean_prev_male, mean_prev_female, sd_prev_male, sd_prev_female, n_male,
       n_female, approx_t_stat
FROM t ORDER BY abs(approx_t_stat) DESC NULLS LAST, disease_name, disease_id LIMIT 30"""

COHORT_MEANS_SQL = f"""WITH {WINDOW_CTE}
SELECT disease_name, gender, avg(prevalence_pct) AS mean_prev, count(*) AS n
FROM win GROUP BY disease_name, gender ORDER BY disease_name, gender NULLS FIRST"""

MEAN_SHARES_ZERO_FILL_SQL = f"""WITH {ZERO_FILL_CTE}
SELECT disease_name, gender, {", ".join("CAST(round(sum(CAST(norm_%s_pct AS DECIMAL(28, 10))) / count(*), 2) AS DOUBLE) AS avg_%s" % (b, b) for b in BANDS)}
FROM zf WHERE disease_name IN {FOCUS} GROUP BY disease_name, gender
ORDER BY disease_name, gender NULLS FIRST"""

WEIGHTED_SHARES_ZERO_FILL_SQL = f"""WITH {ZERO_FILL_CTE}
SELECT disease_name, gender, {", ".join("%s AS weighted_pct_%s" % (_exact_wshare(b), b) for b in BANDS)}
FROM zf WHERE disease_name IN {FOCUS} GROUP BY disease_name, gender
ORDER BY disease_name, gender NULLS FIRST"""

RANK_BY_BAND_ZERO_FILL_SQL = f"""WITH {ZERO_FILL_CTE}
SELECT disease_name, {_exact_wshare('0_18')} AS pct_children FROM zf GROUP BY disease_name
ORDER BY pct_children DESC NULLS LAST, disease_name LIMIT 10"""

SHARE_TREND_ZERO_FILL_SQL = f"""WITH {ZERO_FILL_CTE}
SELECT c.year, {_exact_wshare('0_18')} AS pct_children
FROM zf v JOIN country_year_stats c ON v.country_id = c.country_id AND v.year = c.year
WHERE v.disease_name = 'Malaria' GROUP BY c.year ORDER BY c.year"""

REGISTER_VIEWS_SQL = f"""WITH {NORM_CTE}
SELECT 'vw_disease_gender_age_avg_2010_2020' AS view_name, count(*) AS rows FROM fine
UNION ALL SELECT 'vw_disease_overall_age_avg_2010_2020', count(*) FROM coarse
UNION ALL SELECT 'vw_disease_age_normalized_2010_2020', count(*) FROM norm"""

LATE_REPORT_AUDIT_SQL = f"""WITH {FACTS_CTE},
r AS (SELECT d.disease_name, c.year, f.reported_at FROM facts f
      JOIN country_year_stats c ON f.cy_id = c.cy_id JOIN diseases d ON f.disease_id = d.disease_id)
SELECT disease_name, count(*) AS records,
       count(*) FILTER (WHERE reported_at >= make_timestamptz(year + 2, 1, 1, 0, 0, 0, 'UTC')) AS late_records,
       {_r("count(*) FILTER (WHERE reported_at >= make_timestamptz(year + 2, 1, 1, 0, 0, 0, 'UTC')) * 100.0 / count(*)", 2)} AS late_share_pct,
       CAST(max(CAST(reported_at AS DATE) - make_date(year, 12, 31)) AS BIGINT) AS max_delay_days
FROM r GROUP BY disease_name ORDER BY disease_name"""

GENDER_SPELLING_AUDIT_SQL = r"""WITH g AS (SELECT DISTINCT stat_id, gender FROM disease_statistics)
SELECT gender, count(*) AS records,
       CASE WHEN lower(regexp_replace(gender, '^\s+|\s+$', '', 'g')) IN ('male', 'm') THEN 'Male'
            WHEN lower(regexp_replace(gender, '^\s+|\s+$', '', 'g')) IN ('female', 'f') THEN 'Female'
       END AS suggested_cohort
FROM g WHERE gender IS NULL OR gender NOT IN ('Male', 'Female')
GROUP BY gender ORDER BY records DESC, gender NULLS FIRST"""

SHARE_TREND_BY_GENDER_SQL = f"""WITH {NORM_CTE}
SELECT disease_name, gender, year, {", ".join("%s AS pct_%s_weighted" % (_wshare(b), b) for b in BANDS)},
       CAST(sum(pop_affected) AS BIGINT) AS total_affected
FROM norm WHERE pop_affected IS NOT NULL GROUP BY disease_name, gender, year
ORDER BY disease_name, gender NULLS FIRST, year"""

WEIGHTED_PREVALENCE_BY_REGION_SQL = f"""WITH {WINDOW_CTE}
SELECT w.disease_name, k.region,
       {_r("sum(w.pop_affected * w.prevalence_pct) / NULLIF(sum(w.pop_affected), 0)", 3)} AS weighted_prevalence_pct,
       count(*) AS records, CAST(sum(w.pop_affected) AS BIGINT) AS total_affected
FROM win w LEFT JOIN countries k ON w.country_id = k.country_id
WHERE w.pop_affected IS NOT NULL AND w.prevalence_pct IS NOT NULL
GROUP BY w.disease_name, k.region"""

# Query name -> reference SQL.  Queries whose result is approximate, a
# clustering, or a p-value (DuckDB has no t distribution) have no entry.
_HISTORY_KEY = "country_id, disease_id, year, gender"
_HISTORY_VALUES = f"{_BAND_COLS}, pop_affected, prevalence_pct"
_HISTORY_CHANGED = " OR ".join(f"{c} IS DISTINCT FROM lag({c}) OVER w" for c in _HISTORY_VALUES.split(", "))

SUBMISSION_HISTORY_SQL = f"""WITH {FACTS_CTE},
keyed AS (
  SELECT f.*, c.country_id, c.year,
         CASE WHEN c.country_id IS NULL OR f.disease_id IS NULL OR c.year IS NULL OR f.gender IS NULL
              THEN f.stat_id END AS own
  FROM facts f LEFT JOIN country_year_stats c ON f.cy_id = c.cy_id),
marked AS (
  SELECT *, lag(stat_id) OVER w IS NULL OR {_HISTORY_CHANGED} AS opens FROM keyed
  WINDOW w AS (PARTITION BY {_HISTORY_KEY}, own ORDER BY reported_at, stat_id))
SELECT stat_id, {_HISTORY_KEY}, {_HISTORY_VALUES}, CAST(row_number() OVER w AS INTEGER) AS version,
       reported_at AS valid_from, lead(reported_at) OVER w AS valid_to, lead(stat_id) OVER w IS NULL AS is_current
FROM marked WHERE opens
WINDOW w AS (PARTITION BY {_HISTORY_KEY}, own ORDER BY reported_at, stat_id)"""

_ALL_BANDS = " AND ".join(f"ages_{b}_pct IS NOT NULL" for b in BANDS)

REPORTING_CONTINUITY_SQL = f"""WITH {WINDOW_CTE},
reported AS (SELECT DISTINCT disease_id, country_id, year FROM win
             WHERE gender IN ('Male', 'Female') AND {_ALL_BANDS}),
steps AS (SELECT *, year - lag(year) OVER (PARTITION BY disease_id, country_id ORDER BY year) - 1 AS missed FROM reported),
spans AS (SELECT disease_id, country_id, count(*) AS years_reported, min(year) AS first_year, max(year) AS last_year,
                 1 + count(*) FILTER (WHERE missed > 0) AS spells, coalesce(max(missed), 0) AS longest_gap
          FROM steps GROUP BY disease_id, country_id)
SELECT p.disease_id, p.disease_name, p.country_id, CAST(coalesce(years_reported, 0) AS INTEGER), first_year, last_year,
       CAST(coalesce(spells, 0) AS INTEGER), longest_gap
FROM (SELECT DISTINCT disease_id, disease_name, country_id FROM win) p LEFT JOIN spans USING (disease_id, country_id)"""

WEIGHTED_SHARE_CONFIDENCE_SQL = f"""WITH {NORM_CTE},
long AS ({" UNION ALL ".join(f"SELECT disease_name, gender, '{b}' AS band, country_id, pop_affected AS w, norm_{b}_pct AS p FROM norm WHERE pop_affected IS NOT NULL" for b in BANDS)}),
units AS (SELECT DISTINCT disease_name, gender, band, country_id FROM long),
without AS (  -- the share of all rows but those of one unit
  SELECT u.disease_name, u.gender, u.band, u.country_id, coalesce(sum(l.w), 0) AS weight,
         coalesce(sum(l.w * l.p / 100), 0) / NULLIF(sum(l.w), 0) * 100 AS share
  FROM units u LEFT JOIN long l ON l.disease_name = u.disease_name AND l.gender IS NOT DISTINCT FROM u.gender
       AND l.band = u.band AND l.country_id <> u.country_id
  GROUP BY ALL),
errors AS (SELECT disease_name, gender, band, count(*) AS n, bool_or(weight = 0) AS empty,
                  sqrt((count(*) - 1) * var_pop(share)) AS error FROM without GROUP BY ALL),
shares AS (SELECT disease_name, gender, band, sum(w * p / 100) / NULLIF(sum(w), 0) * 100 AS share FROM long GROUP BY ALL),
both_ AS (SELECT s.*, e.n, CASE WHEN NOT e.empty AND s.share IS NOT NULL THEN e.error END AS error
          FROM shares s JOIN errors e ON s.disease_name = e.disease_name AND s.gender IS NOT DISTINCT FROM e.gender
          AND s.band = e.band)
SELECT disease_name, gender, band, n AS n_units, {_r("share", 2)} AS share_pct, {_r("error", 2)} AS std_error,
       {_r("share - 1.96 * error", 2)} AS ci_low, {_r("share + 1.96 * error", 2)} AS ci_high FROM both_"""

CHILD_SHARE_CHANGE_DRIVERS_SQL = f"""WITH {NORM_CTE},
units AS (SELECT disease_name, year, country_id, sum(pop_affected) AS w,
                 coalesce(sum(pop_affected * norm_0_18_pct / 100), 0) AS n
          FROM norm WHERE pop_affected IS NOT NULL GROUP BY ALL),
years AS (SELECT disease_name, year, sum(w) AS w, sum(n) AS n FROM units GROUP BY ALL HAVING sum(w) <> 0),
pairs AS (SELECT t.disease_name, t.year, t.w AS w1, b.w AS w0, 100 * t.n / t.w - 100 * b.n / b.w AS change
          FROM years t JOIN years b ON t.disease_name = b.disease_name AND b.year = t.year - 1),
moves AS (
  SELECT p.disease_name, p.year, t.country_id IS NOT NULL AS here, b.country_id IS NOT NULL AS there,
         (t.w / p.w1 + b.w / p.w0) / 2 * (100 * t.n / t.w - 100 * b.n / b.w) AS moved
  FROM pairs p
  JOIN (SELECT DISTINCT disease_name, country_id FROM units) u ON u.disease_name = p.disease_name
  LEFT JOIN units t ON t.disease_name = p.disease_name AND t.year = p.year AND t.country_id = u.country_id AND t.w <> 0
  LEFT JOIN units b ON b.disease_name = p.disease_name AND b.year = p.year - 1 AND b.country_id = u.country_id AND b.w <> 0),
sums AS (SELECT disease_name, year, sum(moved) AS within_, count(*) FILTER (WHERE here AND there) AS units_both,
                count(*) FILTER (WHERE here AND NOT there) AS entered, count(*) FILTER (WHERE there AND NOT here) AS gone
         FROM moves GROUP BY ALL)
SELECT p.disease_name, p.year, {_r("p.change", 2)}, {_r("s.within_", 2)}, {_r("p.change - s.within_", 2)},
       s.units_both, s.entered, s.gone
FROM pairs p JOIN sums s ON s.disease_name = p.disease_name AND s.year = p.year"""

def _pct(band: str) -> str:
    return f"100 * sum(pop_affected * norm_{band}_pct / 100) / NULLIF(sum(pop_affected), 0) AS pct_{band}_weighted"


DASHBOARD_CUBE_SQL = f"""WITH {NORM_CTE},
r AS (SELECT n.*, k.region FROM norm n LEFT JOIN countries k ON n.country_id = k.country_id WHERE pop_affected IS NOT NULL)
SELECT concat_ws(',', CASE WHEN grouping(disease_name) = 1 THEN 'disease_name' END, CASE WHEN grouping(gender) = 1 THEN 'gender' END,
                 CASE WHEN grouping(region) = 1 THEN 'region' END, CASE WHEN grouping(year) = 1 THEN 'year' END) AS open_filters,
       disease_name, gender, region, year, {", ".join(_pct(b) for b in BANDS)},
       CAST(sum(pop_affected) AS BIGINT) AS total_affected, count(*) AS records
FROM r GROUP BY CUBE (disease_name, gender, region, year) HAVING count(*) > 0"""

DISEASE_FINDINGS_SQL = f"""WITH {NORM_CTE},
w AS (SELECT * FROM norm WHERE pop_affected IS NOT NULL),
people AS (
  {" UNION ALL ".join(f"SELECT disease_name, gender, {i} AS age, '{b}' AS band, sum(pop_affected * norm_{b}_pct / 100) AS people FROM w WHERE gender IN ('Male', 'Female') GROUP BY ALL" for i, b in enumerate(BANDS))}),
main AS (SELECT * FROM people WHERE people > 0
         QUALIFY row_number() OVER (PARTITION BY disease_name ORDER BY round(people, 6) DESC, age, gender) = 1),
child AS (
  SELECT disease_name, 100 * sum(pop_affected * norm_0_18_pct / 100) / NULLIF(sum(pop_affected), 0) AS share,
         100 * sum(pop_affected * norm_0_18_pct / 100) FILTER (WHERE year >= 2016) / NULLIF(sum(pop_affected) FILTER (WHERE year >= 2016), 0)
         - 100 * sum(pop_affected * norm_0_18_pct / 100) FILTER (WHERE year < 2016) / NULLIF(sum(pop_affected) FILTER (WHERE year < 2016), 0) AS change
  FROM w GROUP BY disease_name),
prevalence AS (
  SELECT disease_name, round(avg(prevalence_pct) FILTER (WHERE gender = 'Male'), 6) AS male,
         round(avg(prevalence_pct) FILTER (WHERE gender = 'Female'), 6) AS female FROM win GROUP BY disease_name)
SELECT c.disease_name, m.gender, m.band, m.people, c.share, c.share > 50,
       CASE WHEN p.male > p.female THEN 'Male' WHEN p.female > p.male THEN 'Female' END, {_r("c.change", 4)}
FROM child c LEFT JOIN main m USING (disease_name) LEFT JOIN prevalence p USING (disease_name)"""


def _on_line(value: str) -> str:
    return (f"CASE WHEN b.year IS NULL THEN a.{value} WHEN a.year IS NULL OR a.year = b.year THEN b.{value}"
            f" ELSE b.{value} + (a.{value} - b.{value}) * (g.year - b.year) / (a.year - b.year) END AS {value}")


# For each series and year, b is the nearest report up to it and a the nearest one from it on.
GAP_FILLED_TREND_SQL = f"""WITH {NORM_CTE},
reports AS (
  SELECT disease_name, country_id, coalesce('=' || gender, '') AS gender, year, CAST(sum(pop_affected) AS DOUBLE) AS w,
         {", ".join(f"coalesce(sum(pop_affected * norm_{b}_pct / 100), 0) AS a_{b}" for b in BANDS)}
  FROM norm GROUP BY ALL HAVING sum(pop_affected) > 0),
grid AS (SELECT s.*, CAST(y.year AS INTEGER) AS year FROM (SELECT DISTINCT disease_name, country_id, gender FROM reports) s,
         range(2010, 2021) y(year)),
near AS (
  SELECT g.*, max(r.year) FILTER (WHERE r.year <= g.year) AS before, min(r.year) FILTER (WHERE r.year >= g.year) AS after
  FROM grid g JOIN reports r USING (disease_name, country_id, gender) GROUP BY ALL),
filled AS (
  SELECT g.disease_name, g.year, coalesce(g.before = g.year, false) AS reported, {_on_line("w")}, {", ".join(_on_line(f"a_{b}") for b in BANDS)}
  FROM near g
  LEFT JOIN reports b ON b.disease_name = g.disease_name AND b.country_id = g.country_id AND b.gender = g.gender AND b.year = g.before
  LEFT JOIN reports a ON a.disease_name = g.disease_name AND a.country_id = g.country_id AND a.gender = g.gender AND a.year = g.after)
SELECT disease_name, year, {", ".join(f"100 * sum(a_{b}) / sum(w)" for b in BANDS)}, sum(w),
       count(*) FILTER (WHERE reported), count(*) FILTER (WHERE NOT reported)
FROM filled GROUP BY disease_name, year"""


def _hidden(band: str) -> str:
    """Every known value of one band with the means of the other records."""
    v = f"ages_{band}_pct"
    def others(table: str, match: str) -> str:
        return f"(SELECT avg(o.{v}) FROM {table} o WHERE o.disease_id = w.disease_id AND o.stat_id <> w.stat_id{match})"
    fine, coarse = others("win", " AND o.gender = w.gender"), others("win", "")
    return (f"SELECT disease_name, '{band}' AS band, {v} AS v, coalesce({fine}, {coarse}, 0) AS hierarchical,"
            f" {others('whole', '')} AS complete_case, 0 AS zero FROM win w WHERE {v} IS NOT NULL")


# Compares all records of a disease with each other: for small tables only.
IMPUTATION_BACKTEST_SQL = f"""WITH {WINDOW_CTE},
whole AS (SELECT * FROM facts WHERE {_ALL_BANDS}),
hidden AS ({" UNION ALL ".join(_hidden(b) for b in BANDS)}),
errors AS ({" UNION ALL ".join(f"SELECT disease_name, band, '{r}' AS rule, {r} - v AS e FROM hidden" for r in ("hierarchical", "complete_case", "zero"))})
SELECT disease_name, band, rule, count(*) AS n_hidden, count(e) AS n_filled, {_r("avg(abs(e))", 6)}, {_r("sqrt(avg(e * e))", 6)}
FROM errors GROUP BY disease_name, band, rule"""

SUMMARY_EDITIONS_SQL = f"""WITH history AS ({SUBMISSION_HISTORY_SQL}),
v AS (
  SELECT make_date(CAST(e.y AS INTEGER), 1, 1) AS edition, d.disease_name, h.*
  FROM range(2012, 2028) e(y)
  JOIN history h ON h.valid_from < make_timestamptz(e.y, 1, 1, 0, 0, 0, 'UTC')
    AND (h.valid_to IS NULL OR h.valid_to >= make_timestamptz(e.y, 1, 1, 0, 0, 0, 'UTC'))
  JOIN diseases d ON d.disease_id = h.disease_id WHERE h.year BETWEEN 2010 AND 2020),
imputed AS (
  SELECT edition, disease_name, gender, pop_affected,
         {", ".join(f"coalesce(ages_{b}_pct, CASE WHEN gender IS NOT NULL THEN avg(ages_{b}_pct) OVER g END, avg(ages_{b}_pct) OVER d, 0) AS {SHORT[b]}" for b in BANDS)}
  FROM v WINDOW g AS (PARTITION BY edition, disease_id, gender), d AS (PARTITION BY edition, disease_id)),
norm AS (SELECT *, {", ".join(f"CASE WHEN a0 + a19 + a36 + a61 > 0 THEN {SHORT[b]} / (a0 + a19 + a36 + a61) * 100 END AS norm_{b}_pct" for b in BANDS)}
         FROM imputed)
SELECT edition, disease_name, gender, {", ".join(_pct(b) for b in BANDS)}, CAST(sum(pop_affected) AS BIGINT)
FROM norm WHERE pop_affected IS NOT NULL GROUP BY edition, disease_name, gender"""


def _instead_of_facts(rows: str, statement: str) -> str:
    """``statement`` with ``rows`` in place of the fact table."""
    rows = rows.replace("FROM disease_statistics", "FROM main.disease_statistics")
    return f"WITH disease_statistics AS ({rows}) SELECT * FROM ({statement})"


_VALID_SQL = f"""WITH {_FLAGS_CTE}
SELECT {_FACT_COLS} FROM flags WHERE NOT ({_ANY_FLAG.replace(" OR bad_total", "")})"""
_KEPT_SQL = _VALID_SQL.replace("WITH ", "WITH valid AS (WITH ", 1) + f""")
SELECT {_FACT_COLS} FROM valid JOIN country_year_stats USING (cy_id)
QUALIFY {_NULL_KEY} OR stat_id = min(stat_id) OVER (PARTITION BY country_id, disease_id, year, gender)"""
INCREMENTAL_BURDEN_REPORT_SQL = _instead_of_facts(_KEPT_SQL, BURDEN_SUMMARY_SQL)


def _long(report: str, statement: str, keys: str, values: list[str]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{report}' AS report, {keys}, '{v}' AS measure, CAST({v} AS DOUBLE) AS value FROM ({statement})" for v in values)


_CLEANED_ANALYSES = " UNION ALL ".join([
    _long("mean_shares_zero_fill", MEAN_SHARES_ZERO_FILL_SQL, "disease_name, gender, NULL AS year", [f"avg_{b}" for b in BANDS]),
    _long("weighted_shares_zero_fill", WEIGHTED_SHARES_ZERO_FILL_SQL, "disease_name, gender, NULL", [f"weighted_pct_{b}" for b in BANDS]),
    _long("rank_by_band_zero_fill", RANK_BY_BAND_ZERO_FILL_SQL, "disease_name, NULL, NULL", ["pct_children"]),
    _long("cohort_means", COHORT_MEANS_SQL, "disease_name, gender, NULL", ["mean_prev", "n"]),
    _long("share_trend_zero_fill", SHARE_TREND_ZERO_FILL_SQL, "NULL, NULL, year", ["pct_children"])])
CLEANED_BURDEN_REPORT_SQL = _instead_of_facts(
    f"SELECT {_FACT_COLS} FROM ({CLEAN_DISEASE_STATISTICS_SQL})", _CLEANED_ANALYSES)

REFERENCE_SQL: dict[str, str] = {
    "dashboard_cube": DASHBOARD_CUBE_SQL,
    "disease_findings": DISEASE_FINDINGS_SQL,
    "gap_filled_trend": GAP_FILLED_TREND_SQL,
    "imputation_backtest": IMPUTATION_BACKTEST_SQL,
    "summary_editions": SUMMARY_EDITIONS_SQL,
    "incremental_burden_report": INCREMENTAL_BURDEN_REPORT_SQL,
    "cleaned_burden_report": CLEANED_BURDEN_REPORT_SQL,
    "load_health_tables": LOAD_HEALTH_TABLES_SQL,
    "star_join": STAR_JOIN_SQL,
    "row_count": ROW_COUNT_SQL,
    "distinct_count": DISTINCT_COUNT_SQL,
    "top_frequencies": TOP_FREQUENCIES_SQL,
    "distinct_values": DISTINCT_VALUES_SQL,
    "observed_years": OBSERVED_YEARS_SQL,
    "null_counts": NULL_COUNTS_SQL,
    "share_sum_audit": SHARE_SUM_AUDIT_SQL,
    "share_sum_violations": SHARE_SUM_VIOLATIONS_SQL,
    "normalized_sum_check": NORMALIZED_SUM_CHECK_SQL,
    "data_quality_profile": DATA_QUALITY_PROFILE_SQL,
    "orphan_reference_audit": ORPHAN_REFERENCE_AUDIT_SQL,
    "duplicate_key_audit": DUPLICATE_KEY_AUDIT_SQL,
    "disease_name_collision_audit": DISEASE_NAME_COLLISION_AUDIT_SQL,
    "invalid_row_quarantine": INVALID_ROW_QUARANTINE_SQL,
    "ingest_disease_statistics": INGEST_DISEASE_STATISTICS_SQL,
    "dedup_keep_first": DEDUP_KEEP_FIRST_SQL,
    "incremental_dedup_merge": DEDUP_KEEP_FIRST_SQL,
    "stream_dedup_keep_first": DEDUP_KEEP_FIRST_SQL,
    "impute_complete_case": IMPUTE_COMPLETE_CASE_SQL,
    "rescale_shares": RESCALE_SHARES_SQL,
    "clean_disease_statistics": CLEAN_DISEASE_STATISTICS_SQL,
    "group_means_fine": GROUP_MEANS_FINE_SQL,
    "group_means_coarse": GROUP_MEANS_COARSE_SQL,
    "top_supported_groups": TOP_SUPPORTED_GROUPS_SQL,
    "impute_hierarchical": IMPUTE_HIERARCHICAL_SQL,
    "normalize_shares": NORMALIZE_SHARES_SQL,
    "save_normalized_facts": NORMALIZE_SHARES_SQL,
    "zero_fill_shares": ZERO_FILL_SHARES_SQL,
    "imputation_source_counts": IMPUTATION_SOURCE_COUNTS_SQL,
    "mean_shares": MEAN_SHARES_SQL,
    "weighted_shares": WEIGHTED_SHARES_SQL,
    "absolute_burden": ABSOLUTE_BURDEN_SQL,
    "rank_by_band": RANK_BY_BAND_SQL,
    "cohort_shares": COHORT_SHARES_SQL,
    "cohort_shares_all_bands": COHORT_SHARES_ALL_BANDS_SQL,
    "share_trend": SHARE_TREND_SQL,
    "share_trend_all": SHARE_TREND_ALL_SQL,
    "year_over_year_child_share_change": YEAR_OVER_YEAR_CHILD_SHARE_CHANGE_SQL,
    "child_share_trend_slope": CHILD_SHARE_TREND_SLOPE_SQL,
    "burden_summary": BURDEN_SUMMARY_SQL,
    "save_summary": BURDEN_SUMMARY_SQL,
    "export_csv": BURDEN_SUMMARY_SQL,
    "full_burden_report": BURDEN_SUMMARY_SQL,
    "stream_burden_summary": BURDEN_SUMMARY_SQL,
    "top_burden": TOP_BURDEN_SQL,
    "country_child_burden": COUNTRY_CHILD_BURDEN_SQL,
    "country_rank_within_disease": COUNTRY_RANK_WITHIN_DISEASE_SQL,
    "region_child_burden": REGION_CHILD_BURDEN_SQL,
    "doctors_vs_child_share": DOCTORS_VS_CHILD_SHARE_SQL,
    "cohort_stats": COHORT_STATS_SQL,
    "welch_t": WELCH_T_SQL,
    "cohort_means": COHORT_MEANS_SQL,
    "mean_shares_zero_fill": MEAN_SHARES_ZERO_FILL_SQL,
    "weighted_shares_zero_fill": WEIGHTED_SHARES_ZERO_FILL_SQL,
    "rank_by_band_zero_fill": RANK_BY_BAND_ZERO_FILL_SQL,
    "share_trend_zero_fill": SHARE_TREND_ZERO_FILL_SQL,
    "register_views": REGISTER_VIEWS_SQL,
    "stream_ingest_disease_statistics": LOAD_HEALTH_TABLES_SQL,
    "stream_share_sum_audit": SHARE_SUM_AUDIT_SQL,
    "late_report_audit": LATE_REPORT_AUDIT_SQL,
    "gender_spelling_audit": GENDER_SPELLING_AUDIT_SQL,
    "share_trend_by_gender": SHARE_TREND_BY_GENDER_SQL,
    "weighted_prevalence_by_region": WEIGHTED_PREVALENCE_BY_REGION_SQL,
    "band_share_by_doctor_density": BAND_SHARE_BY_DOCTOR_DENSITY_SQL,
    "imputation_effect_on_shares": IMPUTATION_EFFECT_ON_SHARES_SQL,
    "region_share_trend": REGION_SHARE_TREND_SQL,
    "band_completeness_by_year": BAND_COMPLETENESS_BY_YEAR_SQL,
    "gender_gap_by_band": GENDER_GAP_BY_BAND_SQL,
    "bucketed_star_join": STAR_JOIN_SQL,
    "submission_history": SUBMISSION_HISTORY_SQL,
    "reporting_continuity": REPORTING_CONTINUITY_SQL,
    "weighted_share_confidence": WEIGHTED_SHARE_CONFIDENCE_SQL,
    "child_share_change_drivers": CHILD_SHARE_CHANGE_DRIVERS_SQL,
}
