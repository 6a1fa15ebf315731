"""Car road-test jobs: summaries, percentiles, correlations, chart data and regressions.

``car_tests`` holds one row per road test, with repeated and resent rows; every job
here uses every row as it is.  Most jobs are a single aggregation pass over the
measurement columns, which the Parquet scan reads alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statframe.functions import prefix_label
from statframe.operators.binning import histogram_width, raster_counts
from statframe.operators.common import attach_row
from statframe.operators.correlation import complete_case_correlation, lower_triangle, pairwise_correlation
from statframe.operators.joins import full_join_keys
from statframe.operators.models import ols_fit, ols_influence, ols_terms
from statframe.operators.quantiles import approx_percentiles, exact_percentiles
from statframe.operators.repair import fill_from_group, first_delivery
from statframe.operators.reshape import collect_nested, value_grid
from statframe.operators.sampling import sample_rows
from statframe.operators.summaries import column_means, describe_columns, group_sum
from statframe.session import read_table
from statframe.sources.files import materialize, save_and_reload

# Measurement columns of a road test, in table order.
MEASURES = ["mpg", "cyl", "disp", "hp", "drat", "wt", "qsec", "vs", "am", "gear", "carb"]
PREDICTORS = [c for c in MEASURES if c != "mpg"]
QUARTILES = [0.25, 0.5, 0.75]
# Measurements that a model fixes, so that its other tests tell a missing one.
SPECIFICATIONS = ["cyl", "disp", "drat", "vs", "am", "gear", "carb"]


def cars(spark: SparkSession, folder: str, columns: list[str] | None = None) -> DataFrame:
    """The car_tests table, optionally pruned to ``columns``."""
    return read_table(spark, folder, "car_tests", columns)


def car_column_means(spark: SparkSession, folder: str) -> DataFrame:
    """One row: the mean of every measurement column."""
    return column_means(cars(spark, folder, MEASURES), MEASURES)


def car_describe_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, sample sd, min and max per measurement column."""
    return describe_columns(cars(spark, folder, MEASURES), MEASURES)


def mpg_first_quartile(spark: SparkSession, folder: str) -> DataFrame:
    """Exact 25th percentile of mpg."""
    q = exact_percentiles(cars(spark, folder, ["mpg"]), "mpg", [0.25], value_name="mpg_percentile")
    return q.select("mpg_percentile")


def mpg_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Exact quartiles of mpg, one row per percentile."""
    q = exact_percentiles(cars(spark, folder, ["mpg"]), "mpg", QUARTILES, value_name="mpg_percentile")
    return q.select("p", "mpg_percentile")


def mpg_quartiles_by_cyl(spark: SparkSession, folder: str) -> DataFrame:
    """Exact quartiles of mpg per cylinder count (NULL cylinders form a group)."""
    q = exact_percentiles(cars(spark, folder, ["cyl", "mpg"]), "mpg", QUARTILES, by=["cyl"], value_name="mpg_percentile")
    return q.select("cyl", "p", F.col("n").cast("bigint"), "mpg_percentile")


def mpg_quartiles_approx(spark: SparkSession, folder: str, relative_error: float = 0.0005) -> DataFrame:
    """Approximate quartiles of mpg from a mergeable sketch (rank error below 0.001 n)."""
    q = approx_percentiles(cars(spark, folder, ["mpg"]), "mpg", QUARTILES, relative_error=relative_error, value_name="mpg_percentile")
    return q.select("p", "mpg_percentile")


def mpg_median_by_model_approx(spark: SparkSession, folder: str, relative_error: float = 0.002) -> DataFrame:
    """Approximate median mpg per model; sketches merge per task, so a hot model is no bottleneck."""
    q = approx_percentiles(cars(spark, folder, ["model", "mpg"]), "mpg", [0.5], by=["model"], relative_error=relative_error, value_name="mpg_median")
    return q.select("model", F.col("n_rows").cast("bigint").alias("n"), F.col("m").cast("bigint").alias("m"), "mpg_median")


def car_corr_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Correlation matrix over the tests with every measurement present (121 ordered pairs)."""
    return complete_case_correlation(cars(spark, folder, MEASURES), MEASURES)


def car_corr_pairwise(spark: SparkSession, folder: str) -> DataFrame:
    """Correlation of every ordered pair of different measurements, each over its complete pairs."""
    return pairwise_correlation(cars(spark, folder, MEASURES), MEASURES)


def car_corr_lower_triangle(spark: SparkSession, folder: str) -> DataFrame:
    """The 55 unordered pairs of the pairwise correlation matrix once each."""
    return lower_triangle(car_corr_pairwise(spark, folder), MEASURES)


def mpg_histogram_width3(spark: SparkSession, folder: str) -> DataFrame:
    """mpg in bins three units wide starting at the minimum."""
    return histogram_width(cars(spark, folder, ["mpg"]), "mpg", 3.0)


def mpg_wt_raster(spark: SparkSession, folder: str) -> DataFrame:
    """Test counts on a 16 x 16 grid of mpg against weight."""
    return raster_counts(cars(spark, folder, ["mpg", "wt"]), "mpg", "wt", 16)


def _regression_rows(spark: SparkSession, folder: str) -> DataFrame:
    df = cars(spark, folder, MEASURES)
    return df.select(*[F.col(c).cast("double").alias(c) for c in MEASURES]).dropna(how="any")


def mpg_linreg_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    """OLS of mpg on the ten other measurements: estimate, std_error, t_value, p_value per term."""
    return ols_terms(spark, ols_fit(_regression_rows(spark, folder), "mpg", PREDICTORS))


def mpg_linreg_fit_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Rows used, R squared, adjusted R squared, RMSE and residual quantiles of that regression."""
    fit = ols_fit(_regression_rows(spark, folder), "mpg", PREDICTORS)
    summary = fit.model.summary
    residuals = fit.model.transform(fit.encoded).select((F.col("label") - F.col("prediction")).alias("residual"))
    residuals = save_and_reload(residuals, "residuals")  # exact percentiles read them several times
    probs = [0.0, 0.25, 0.5, 0.75, 1.0]
    q = {r["p"]: r["value"] for r in exact_percentiles(residuals, "residual", probs).collect()}
    row = (
        int(summary.numInstances),
        float(summary.r2),
        float(summary.r2adj),
        float(summary.rootMeanSquaredError),
        *[q.get(p) for p in probs],
    )
    return spark.createDataFrame(
        [row],
        "n bigint, r_squared double, adj_r_squared double, rmse double, residual_min double, "
        "residual_q1 double, residual_median double, residual_q3 double, residual_max double",
    )


def mpg_linreg_influence(spark: SparkSession, folder: str) -> DataFrame:
    """Leverage, residual and Cook's distance of every test in that regression, to find wrongly recorded ones."""
    columns = [F.col(c).cast("double").alias(c) for c in MEASURES]
    rows = cars(spark, folder, ["test_id", "batch_file", *MEASURES]).select("test_id", "batch_file", *columns)
    return ols_influence(rows.dropna(subset=MEASURES), "mpg", PREDICTORS, ["test_id", "batch_file"])


def mpg_linreg_cyl_label(spark: SparkSession, folder: str) -> DataFrame:
    """Relabel cylinders as 'cyl_<n>', keep that table as ``cached_cars``, then regress mpg on
    all measurements with cylinders dummy-coded.

    The kept table has every road test; only the fit leaves out tests with a missing
    measurement.  The caller releases it with ``spark.catalog.uncacheTable``.
    """
    relabelled = cars(spark, folder, MEASURES).select(
        *[prefix_label("cyl_", "cyl").alias("cyl") if c == "cyl" else F.col(c).cast("double").alias(c) for c in MEASURES]
    )
    materialize(relabelled, "cached_cars")
    fit = ols_fit(spark.table("cached_cars").dropna(how="any"), "mpg", ".")
    return ols_terms(spark, fit)


def mpg_hp_line(df: DataFrame) -> DataFrame:
    """One row: rows used, intercept, slope and R squared of the least-squares line mpg ~ hp.

    Closed form from one aggregation (Spark's regr_* aggregates skip rows with a NULL).
    """
    y, x = F.col("mpg").cast("double"), F.col("hp").cast("double")
    agg = df.agg(
        F.regr_count(y, x).alias("n"),
        F.regr_sxx(y, x).alias("sxx"),
        F.regr_syy(y, x).alias("syy"),
        F.regr_sxy(y, x).alias("sxy"),
        F.regr_avgx(y, x).alias("mx"),
        F.regr_avgy(y, x).alias("my"),
    )
    slope = F.try_divide(F.col("sxy"), F.col("sxx"))
    return agg.select(
        F.col("n").cast("bigint").alias("n"),
        (F.col("my") - slope * F.col("mx")).alias("intercept"),
        slope.alias("slope"),
        F.try_divide(F.col("sxy") * F.col("sxy"), F.col("sxx") * F.col("syy")).alias("r_squared"),
    )


def mpg_hp_linreg(spark: SparkSession, folder: str) -> DataFrame:
    """Simple linear regression of mpg on horsepower over all tests."""
    return mpg_hp_line(cars(spark, folder, ["mpg", "hp"]))


def mpg_hp_grid_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted mpg on the horsepower grid 260..350, full-joined with the observed (hp, mpg) pairs."""
    observed = cars(spark, folder, ["hp", "mpg"])
    line = mpg_hp_line(observed)
    grid = value_grid(spark, "hp", 250.0, 10.0, 10)
    pred = attach_row(grid, line, ["intercept", "slope"]).select(
        "hp", (F.col("intercept") + F.col("slope") * F.col("hp")).alias("mpg")
    )
    return full_join_keys(pred, observed, ["hp", "mpg"])


def cyl_nested_hp(spark: SparkSession, folder: str) -> DataFrame:
    """Per cylinder group: rows and the list of {hp} records, one per test."""
    return collect_nested(cars(spark, folder, ["cyl", "hp"]), "cyl", ["hp"])


def cyl_mpg_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Per cylinder group: rows and the sum of mpg skipping NULLs."""
    return group_sum(cars(spark, folder, ["cyl", "mpg"]), ["cyl"], "mpg").select("cyl", F.col("n").cast("bigint"), "mpg")


def car_count_sql(spark: SparkSession, folder: str) -> DataFrame:
    """Register the table as ``car_tests`` and count its rows with SQL text."""
    cars(spark, folder).createOrReplaceTempView("car_tests")
    return spark.sql("SELECT count(*) FROM car_tests").toDF("n")


def hp_mpg_sample(spark: SparkSession, folder: str, n: int = 100, seed: int | None = 42) -> DataFrame:
    """100 tests drawn uniformly without replacement: their hp and mpg."""
    return sample_rows(cars(spark, folder, ["hp", "mpg"]), n, seed)


def car_tests_dedup_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day of arrival: rows, repeated tests within a batch file, resent files and their other rows.

    Tells how many rows an analysis keeps if it leaves out copies, resent files or both.
    """
    micros = F.unix_micros("arrived_at")
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(micros / 86_400_000_000).cast("int"))
    rows = cars(spark, folder, ["batch_file", "test_id", "arrived_at"]).withColumn("arrival_day", day)
    resent = F.col("batch_file").endswith("_resent.csv")
    tests = rows.groupBy("arrival_day", "batch_file", "test_id").agg(F.count(F.lit(1)).alias("n"))
    files = tests.groupBy("arrival_day", "batch_file").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("tests"))
    return files.groupBy("arrival_day").agg(
        F.sum("n").alias("n"),
        F.sum(F.col("n") - F.col("tests")).alias("copies"),
        F.count(F.when(resent, 1)).alias("resent_files"),
        F.sum(F.when(resent, F.col("tests")).otherwise(0)).alias("resent_rows"),
    )


def clean_tests(tests: DataFrame) -> DataFrame:
    """Each test once, as it first arrived, with missing specifications filled from other tests of its model."""
    kept = save_and_reload(first_delivery(tests, "test_id", ["arrived_at", "batch_file"]), "first_deliveries")
    return fill_from_group(kept, "model", SPECIFICATIONS)


def clean_car_tests(spark: SparkSession, folder: str) -> DataFrame:
    """The road tests cleaned for analysis, saved and read back."""
    return save_and_reload(clean_tests(cars(spark, folder)), "clean_car_tests")
