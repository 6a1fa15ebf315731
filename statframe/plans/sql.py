"""Reference SQL (DuckDB dialect) stating what several jobs return, over tables registered
under their own names.  The tests run each statement and compare its rows with the job's."""

# Split and fold draws: md5 of '<seed>:<id>' (split) or '<seed>:fold:<id>' (fold), first 8
# hex digits over 2^32.
_TRAINING = """
clean AS (
  SELECT * REPLACE (
      TRY_CAST(height AS DOUBLE) AS height,
      CASE WHEN income = '-1' THEN NULL ELSE TRY_CAST(income AS DOUBLE) END AS income,
      coalesce(sex, 'missing') AS sex, coalesce(drinks, 'missing') AS drinks,
      coalesce(drugs, 'missing') AS drugs, coalesce(job, 'missing') AS job,
      coalesce(religion, 'missing') AS religion, coalesce(ethnicity, 'missing') AS ethnicity),
    CASE WHEN job IN ('student', 'unemployed', 'retired') THEN 1 ELSE 0 END AS not_working,
    ('0x' || substr(md5('42:' || CAST(profile_id AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0 AS u_split,
    CAST(floor(('0x' || substr(md5('42:fold:' || CAST(profile_id AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0 * 10) + 1 AS INTEGER) AS fold
  FROM profiles),
train AS (SELECT * FROM clean WHERE u_split < 0.8)
"""

CAR_COLUMN_MEANS = """
SELECT avg(mpg) AS mpg, avg(cyl) AS cyl, avg(disp) AS disp, avg(hp) AS hp, avg(drat) AS drat,
       avg(wt) AS wt, avg(qsec) AS qsec, avg(vs) AS vs, avg(am) AS am, avg(gear) AS gear, avg(carb) AS carb
FROM car_tests
"""

CAR_DESCRIBE_COLUMNS = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count({c}) AS count, avg({c}::DOUBLE) AS mean,
       CASE WHEN count({c}) >= 2 THEN stddev_samp({c}::DOUBLE) END AS stddev,
       min({c})::DOUBLE AS min, max({c})::DOUBLE AS max FROM car_tests"""
    for c in ["mpg", "cyl", "disp", "hp", "drat", "wt", "qsec", "vs", "am", "gear", "carb"]
)

MPG_FIRST_QUARTILE = "SELECT quantile_cont(mpg, 0.25) AS mpg_percentile FROM car_tests"

MPG_QUARTILES = " UNION ALL ".join(
    f"SELECT {p}::DOUBLE AS p, quantile_cont(mpg, {p}) AS mpg_percentile FROM car_tests" for p in (0.25, 0.5, 0.75)
)

MPG_QUARTILES_BY_CYL = " UNION ALL ".join(
    f"SELECT cyl, {p}::DOUBLE AS p, count(mpg) AS n, quantile_cont(mpg, {p}) AS mpg_percentile FROM car_tests GROUP BY cyl"
    for p in (0.25, 0.5, 0.75)
)

# One row per test, the first delivery, with gaps in the model's specifications filled by its most frequent values.
_SPECIFICATIONS = ["cyl", "disp", "drat", "vs", "am", "gear", "carb"]

CLEAN_CAR_TESTS = (
    """WITH kept AS (SELECT * FROM car_tests
  QUALIFY row_number() OVER (PARTITION BY test_id ORDER BY arrived_at, batch_file) = 1),
"""
    + ",\n".join(
        f"""usual_{c} AS (SELECT model, {c} FROM kept WHERE {c} IS NOT NULL GROUP BY model, {c}
  QUALIFY row_number() OVER (PARTITION BY model ORDER BY count(*) DESC, {c}) = 1)"""
        for c in _SPECIFICATIONS
    )
    + "\nSELECT kept.* REPLACE ("
    + ", ".join(f"coalesce(kept.{c}, usual_{c}.{c}) AS {c}" for c in _SPECIFICATIONS)
    + ")\nFROM kept "
    + " ".join(f"LEFT JOIN usual_{c} ON usual_{c}.model = kept.model" for c in _SPECIFICATIONS)
)

_CAR_COLS = ["mpg", "cyl", "disp", "hp", "drat", "wt", "qsec", "vs", "am", "gear", "carb"]


def _corr_sql(source: str, diagonal: bool, with_n: bool) -> str:
    parts = []
    for a in _CAR_COLS:
        for b in _CAR_COLS:
            if a == b and not diagonal:
                continue
            r = (
                f"CASE WHEN regr_count({b}, {a}) >= 2 AND regr_sxx({b}, {a}) > 0 AND regr_syy({b}, {a}) > 0 "
                f"THEN regr_sxy({b}, {a}) / sqrt(regr_sxx({b}, {a}) * regr_syy({b}, {a})) END"
            )
            n = f", regr_count({b}, {a})::BIGINT AS n" if with_n else ""
            parts.append(f"SELECT '{a}' AS x, '{b}' AS y{n}, {r} AS r FROM {source}")
    return " UNION ALL ".join(parts)


CAR_CORR_MATRIX = "WITH complete AS (SELECT * FROM car_tests WHERE " + " AND ".join(
    f"{c} IS NOT NULL" for c in _CAR_COLS
) + ") " + _corr_sql("complete", True, False)

CAR_CORR_PAIRWISE = _corr_sql("car_tests", False, True)

CAR_CORR_LOWER_TRIANGLE = (
    "WITH pairs AS (" + _corr_sql("car_tests", False, True) + "), ord AS (SELECT * FROM (VALUES "
    + ", ".join(f"('{c}', {i})" for i, c in enumerate(_CAR_COLS))
    + ") t(name, pos)) SELECT x, y, n, r FROM pairs JOIN ord ox ON ox.name = x JOIN ord oy ON oy.name = y WHERE ox.pos > oy.pos"
)

MPG_HISTOGRAM_WIDTH3 = """
WITH v AS (SELECT mpg AS x FROM car_tests WHERE mpg IS NOT NULL),
b AS (SELECT min(x) AS lo, max(x) AS hi FROM v),
k AS (SELECT greatest(1, ceil((hi - lo) / 3.0)) AS nb, lo FROM b)
SELECT CAST(least(floor((x - lo) / 3.0), nb - 1) AS INTEGER) AS bin,
       lo + least(floor((x - lo) / 3.0), nb - 1) * 3.0 AS bin_start,
       lo + least(floor((x - lo) / 3.0), nb - 1) * 3.0 + 3.0 AS bin_end,
       count(*) AS n
FROM v, k GROUP BY ALL
"""

MPG_WT_RASTER = """
WITH v AS (SELECT mpg, wt FROM car_tests WHERE mpg IS NOT NULL AND wt IS NOT NULL),
b AS (SELECT min(mpg) AS mlo, max(mpg) AS mhi, min(wt) AS wlo, max(wt) AS whi FROM v),
c AS (SELECT CAST(CASE WHEN mhi = mlo THEN 0 ELSE least(floor((mpg - mlo) / ((mhi - mlo) / 16.0)), 15) END AS INTEGER) AS mpg_bin,
             CAST(CASE WHEN whi = wlo THEN 0 ELSE least(floor((wt - wlo) / ((whi - wlo) / 16.0)), 15) END AS INTEGER) AS wt_bin,
             mlo, mhi, wlo, whi FROM v, b)
SELECT mpg_bin, wt_bin, mlo + mpg_bin * ((mhi - mlo) / 16.0) AS mpg_start, wlo + wt_bin * ((whi - wlo) / 16.0) AS wt_start,
       count(*) AS n
FROM c GROUP BY ALL
"""

MPG_HP_LINREG = """
SELECT regr_count(mpg, hp)::BIGINT AS n,
       CASE WHEN regr_sxx(mpg, hp) > 0 THEN regr_avgy(mpg, hp) - regr_sxy(mpg, hp) / regr_sxx(mpg, hp) * regr_avgx(mpg, hp) END AS intercept,
       CASE WHEN regr_sxx(mpg, hp) > 0 THEN regr_sxy(mpg, hp) / regr_sxx(mpg, hp) END AS slope,
       CASE WHEN regr_sxx(mpg, hp) > 0 AND regr_syy(mpg, hp) > 0 THEN regr_sxy(mpg, hp) * regr_sxy(mpg, hp) / (regr_sxx(mpg, hp) * regr_syy(mpg, hp)) END AS r_squared
FROM car_tests
"""

CYL_MPG_SUM = "SELECT cyl, count(*) AS n, sum(mpg) AS mpg FROM car_tests GROUP BY cyl"

CAR_COUNT_SQL = "SELECT count(*) AS n FROM car_tests"

CLEAN_PROFILES = "WITH " + _TRAINING + " SELECT * EXCLUDE (u_split, fold) FROM clean"

NOT_WORKING_COUNTS = "WITH " + _TRAINING + " SELECT not_working, count(*) AS n FROM clean GROUP BY ALL"

PROFILE_TRAIN_TEST_SPLIT = (
    "WITH " + _TRAINING + " SELECT profile_id, CASE WHEN u_split < 0.8 THEN 'training' ELSE 'testing' END AS split FROM clean"
)

PROFILE_KFOLD_ASSIGN = "WITH " + _TRAINING + " SELECT profile_id, fold FROM train"

TRAIN_LABEL_SHARE = (
    "WITH " + _TRAINING + " SELECT not_working, count(*) AS n, count(*) / sum(count(*)) OVER () AS frac FROM train GROUP BY ALL"
)

DESCRIBE_AGE_INCOME = "WITH " + _TRAINING + " " + " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count({c}) AS count, avg({c}::DOUBLE) AS mean,
       CASE WHEN count({c}) >= 2 THEN stddev_samp({c}::DOUBLE) END AS stddev,
       min({c})::DOUBLE AS min, max({c})::DOUBLE AS max FROM train"""
    for c in ["age", "income"]
)


def _hist_sql(source_cte: str, col: str, bins: int) -> str:
    return f"""{source_cte},
v AS (SELECT {col}::DOUBLE AS x FROM src WHERE {col} IS NOT NULL),
b AS (SELECT min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / {bins}.0 AS w FROM v)
SELECT CAST(CASE WHEN w = 0 THEN 0 ELSE least(floor((x - lo) / w), {bins - 1}) END AS INTEGER) AS bin,
       lo + CASE WHEN w = 0 THEN 0 ELSE least(floor((x - lo) / w), {bins - 1}) END * w AS bin_start,
       lo + (CASE WHEN w = 0 THEN 0 ELSE least(floor((x - lo) / w), {bins - 1}) END + 1) * w AS bin_end,
       count(*) AS n
FROM v, b GROUP BY ALL"""


INCOME_HISTOGRAM = _hist_sql("WITH " + _TRAINING + ", src AS (SELECT income FROM train)", "income", 30)

_RELIGION = "coalesce(regexp_extract(religion, '^[A-Za-z0-9_]+', 0), '')"

RELIGION_LABEL_RATE = "WITH " + _TRAINING + f""",
g AS (SELECT {_RELIGION} AS religion, count(*) AS count, avg(not_working::DOUBLE) AS prop FROM train GROUP BY ALL)
SELECT religion, count, prop, sqrt(prop * (1 - prop) / count) AS se,
       prop - 1.96 * sqrt(prop * (1 - prop) / count) AS lower, prop + 1.96 * sqrt(prop * (1 - prop) / count) AS upper
FROM g"""

RELIGION_POOLED_RATE = "WITH " + _TRAINING + f""",
g AS (SELECT {_RELIGION} AS religion, count(*) AS count, avg(not_working::DOUBLE) AS prop FROM train GROUP BY ALL)
SELECT sum(prop * count) / sum(count) AS pooled_rate, count(*) AS groups, sum(count)::BIGINT AS rows FROM g"""

LABEL_RATE_BY_CATEGORY = "WITH " + _TRAINING + f""",
long AS (
  SELECT 'sex' AS variable, sex AS level, not_working FROM train UNION ALL
  SELECT 'drinks', drinks, not_working FROM train UNION ALL
  SELECT 'drugs', drugs, not_working FROM train UNION ALL
  SELECT 'ethnicity', ethnicity, not_working FROM train UNION ALL
  SELECT 'religion', {_RELIGION}, not_working FROM train),
g AS (SELECT variable, level, count(*) AS count, avg(not_working::DOUBLE) AS prop FROM long GROUP BY ALL)
SELECT variable, level, count, prop, sqrt(prop * (1 - prop) / count) AS se FROM g"""

DRINKS_DRUGS_CROSSTAB = "WITH " + _TRAINING + """
SELECT drinks AS drinks_drugs,
       count(*) FILTER (WHERE drugs = 'missing') AS missing, count(*) FILTER (WHERE drugs = 'never') AS never,
       count(*) FILTER (WHERE drugs = 'often') AS often, count(*) FILTER (WHERE drugs = 'sometimes') AS sometimes
FROM train GROUP BY drinks"""

AGE_SCALE_VALUES = "WITH " + _TRAINING + """
SELECT avg(age::DOUBLE) AS mean_age, CASE WHEN count(age) >= 2 THEN stddev_samp(age::DOUBLE) END AS sd_age FROM train"""

SCALED_AGE_TRAIN = "WITH " + _TRAINING + """,
s AS (SELECT avg(age::DOUBLE) AS m, CASE WHEN count(age) >= 2 THEN stddev_samp(age::DOUBLE) END AS sd FROM train)
SELECT profile_id, age, CASE WHEN sd > 0 THEN (age - m) / sd END AS scaled_age FROM train, s"""

SCALED_AGE_HISTOGRAM = _hist_sql(
    "WITH " + _TRAINING + """,
s AS (SELECT avg(age::DOUBLE) AS m, CASE WHEN count(age) >= 2 THEN stddev_samp(age::DOUBLE) END AS sd FROM train),
src AS (SELECT CASE WHEN sd > 0 THEN (age - m) / sd END AS scaled_age FROM train, s)""",
    "scaled_age",
    30,
)

ETHNICITY_COUNTS = "WITH " + _TRAINING + " SELECT ethnicity, count(*) AS n FROM train GROUP BY ALL"

_ETHNICITY = [
    "asian", "middle eastern", "black", "native american", "indian",
    "pacific islander", "hispanic / latin", "white", "other",
]

ETHNICITY_INDICATORS = "WITH " + _TRAINING + " SELECT profile_id, " + ", ".join(
    f"CASE WHEN ethnicity = '{e}' THEN 1 ELSE 0 END AS ethnicity_{e.replace(' ', '').replace('/', '')}" for e in _ETHNICITY
) + " FROM train"

_ESSAY_JOIN = "concat_ws(' ', " + ", ".join(f"essay{i}" for i in range(10)) + ")"

ESSAY_LENGTH = "WITH " + _TRAINING + f" SELECT profile_id, CAST(length({_ESSAY_JOIN}) AS INTEGER) AS essay_length FROM train"

ESSAY_LENGTH_HISTOGRAM = _hist_sql(
    "WITH " + _TRAINING + f", src AS (SELECT length({_ESSAY_JOIN}) AS essay_length FROM train)", "essay_length", 100
)

AGE_SCALER_PER_FOLD = "WITH " + _TRAINING + """,
f AS (SELECT DISTINCT fold FROM train),
p AS (SELECT f.fold, avg(t.age::DOUBLE) AS mean_age,
             CASE WHEN count(t.age) >= 2 THEN stddev_samp(t.age::DOUBLE) END AS sd_age
      FROM f JOIN train t ON t.fold <> f.fold GROUP BY f.fold)
SELECT t.profile_id, t.fold, p.mean_age, p.sd_age,
       CASE WHEN p.sd_age > 0 THEN (t.age - p.mean_age) / p.sd_age END AS scaled_age
FROM train t JOIN p USING (fold)"""

PROFILE_NUMERIC_CORRELATIONS = "WITH " + _TRAINING + f""",
v AS (SELECT age::DOUBLE AS age, height, income, length({_ESSAY_JOIN})::DOUBLE AS essay_length FROM clean)
""" + " UNION ALL ".join(
    f"""SELECT '{a}' AS x, '{b}' AS y, regr_count({b}, {a})::BIGINT AS n,
       CASE WHEN regr_count({b}, {a}) >= 2 AND regr_sxx({b}, {a}) > 0 AND regr_syy({b}, {a}) > 0
            THEN regr_sxy({b}, {a}) / sqrt(regr_sxx({b}, {a}) * regr_syy({b}, {a})) END AS r FROM v"""
    for i, a in enumerate(["age", "height", "income", "essay_length"])
    for b in ["age", "height", "income", "essay_length"][i + 1:]
)

FOLD_LABEL_BALANCE = "WITH " + _TRAINING + """
SELECT 'Fold' || lpad(CAST(fold AS VARCHAR), 2, '0') AS resample, count(*) AS n, sum(not_working)::BIGINT AS positives,
       sum(not_working) / count(*) AS share
FROM train GROUP BY fold"""

ESSAY_WORDS = "WITH " + _TRAINING + """
SELECT profile_id,
       regexp_replace(concat_ws(' ', """ + ", ".join(
    f"CASE WHEN essay{i} = 'missing' THEN '' ELSE essay{i} END" for i in range(10)
) + """), '\\n|&nbsp;|<[^>]*>|[^A-Za-z|'']', ' ', 'g') AS words
FROM clean"""

_DRINKS_DRUGS_CELLS = "WITH " + _TRAINING + """,
ct AS (SELECT drinks, drugs, count(*) AS n FROM train GROUP BY ALL),
dr AS (SELECT DISTINCT drinks FROM train),
dg AS (SELECT DISTINCT drugs FROM (SELECT unnest(['missing', 'never', 'often', 'sometimes']) AS drugs
                                   UNION ALL SELECT drugs FROM train)),
cells AS (SELECT dr.drinks, dg.drugs, coalesce(ct.n, 0)::BIGINT AS count
          FROM dr CROSS JOIN dg LEFT JOIN ct ON ct.drinks = dr.drinks AND ct.drugs = dg.drugs),
dpos AS (SELECT drinks, CAST(row_number() OVER (ORDER BY coalesce(nullif(list_position(
             ['missing', 'not at all', 'rarely', 'socially', 'very often', 'desperately'], drinks), 0), 7), drinks) AS INTEGER) AS drinks_pos
         FROM dr),
gpos AS (SELECT drugs, CAST(row_number() OVER (ORDER BY coalesce(nullif(list_position(
             ['missing', 'never', 'sometimes', 'often'], drugs), 0), 5), drugs) AS INTEGER) AS drugs_pos
         FROM dg),
long AS (SELECT drinks, drugs, count, drinks_pos, drugs_pos FROM cells JOIN dpos USING (drinks) JOIN gpos USING (drugs))
"""

DRINKS_DRUGS_LONG = _DRINKS_DRUGS_CELLS + " SELECT drinks, drugs, count, drinks_pos, drugs_pos FROM long"

DRINKS_DRUGS_MOSAIC = _DRINKS_DRUGS_CELLS + """,
tot AS (SELECT sum(count) AS total FROM long),
gx AS (SELECT drugs, drugs_pos, sum(count) AS xn FROM long GROUP BY drugs, drugs_pos),
gx2 AS (SELECT drugs, xn, sum(xn) OVER (ORDER BY drugs_pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - xn AS xbefore FROM gx),
c2 AS (SELECT *, sum(count) OVER (PARTITION BY drugs ORDER BY drinks_pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - count AS ybefore FROM long)
SELECT c2.drinks, c2.drugs, c2.count,
       gx2.xbefore / tot.total AS xmin, (gx2.xbefore + gx2.xn) / tot.total AS xmax,
       c2.ybefore / gx2.xn AS ymin, (c2.ybefore + c2.count) / gx2.xn AS ymax
FROM c2 JOIN gx2 ON gx2.drugs = c2.drugs, tot
WHERE c2.count > 0
"""

MPG_HP_GRID_PREDICTIONS = """
WITH line AS (SELECT regr_sxy(mpg, hp) / regr_sxx(mpg, hp) AS slope,
                     regr_avgy(mpg, hp) - regr_sxy(mpg, hp) / regr_sxx(mpg, hp) * regr_avgx(mpg, hp) AS intercept
              FROM car_tests),
grid AS (SELECT (250.0 + 10.0 * g)::DOUBLE AS hp FROM range(1, 11) t(g)),
pred AS (SELECT hp, intercept + slope * hp AS mpg FROM grid, line),
obs AS (SELECT hp, mpg FROM car_tests)
SELECT coalesce(pred.hp, obs.hp) AS hp, coalesce(pred.mpg, obs.mpg) AS mpg
FROM pred FULL OUTER JOIN obs ON pred.hp = obs.hp AND pred.mpg = obs.mpg
"""

# (name, SQL type as reported by Spark) of the profiles columns, in table order.
_PROFILE_TYPES = [("profile_id", "bigint"), ("age", "int")] + [
    (c, "timestamp" if c == "last_online" else "string")
    for c in [
        "body_type", "diet", "drinks", "drugs", "education",
        "essay0", "essay1", "essay2", "essay3", "essay4", "essay5", "essay6", "essay7", "essay8", "essay9",
        "ethnicity", "height", "income", "job", "last_online", "location", "offspring", "orientation",
        "pets", "religion", "sex", "sign", "smokes", "speaks", "status",
    ]
]


def _preview_text(col: str, kind: str) -> str:
    if kind == "timestamp":
        return f"coalesce(strftime(timezone('UTC', {col}), '%Y-%m-%d %H:%M:%S'), 'NA')"
    return f"coalesce(CAST({col} AS VARCHAR), 'NA')"


PROFILE_PREVIEW = "WITH first AS (SELECT * FROM profiles ORDER BY profile_id LIMIT 5) " + " UNION ALL ".join(
    f"SELECT {i} AS position, '{c}' AS column_name, '{k}' AS data_type, "
    f"string_agg({_preview_text(c, k)}, ', ' ORDER BY profile_id) AS sample FROM first"
    for i, (c, k) in enumerate(_PROFILE_TYPES, start=1)
)
