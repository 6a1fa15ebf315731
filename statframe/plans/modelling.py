"""Not-working classifiers over the training profiles, with exact held-out evaluation.

Rows: the training profiles with their fold; for fold v the analysis set is the other
nine folds and the assessment set is fold v.  Inputs are the standardised age (with
the training mean and sd), sex, drinks, drugs and essay length; text inputs become
0/1 columns per level of the analysis set except the rarest.  Assessment rows with a
level unseen in analysis, and rows with a NULL input, are left out.

Fits run on Spark ML (IRLS for logistic models, L-BFGS for the network).  The ten
cross-validation fits run four at a time from a thread pool (Spark schedules their
jobs side by side) over the model input, which is written once.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statframe.functions import padded_label
from statframe.operators.drift import input_drift
from statframe.operators.models import (
    design_rows,
    fit_design,
    glm_terms,
    logistic_coefficients,
    logistic_fit,
    logistic_scores,
    mlp_fit,
    mlp_scores,
    save_model,
    stored_model_scores,
)
from statframe.operators.ranking import auc_score, roc_curve, threshold_metrics
from statframe.operators.scaling import apply_scaler, fit_scaler
from statframe.operators.significance import chi_square_p_value
from statframe.plans.ingest import export_files
from statframe.plans.profiles import (
    FOLDS,
    clean,
    clean_profiles,
    essay_length_column,
    training_rows,
    with_fold,
    with_scaled_age,
    with_split,
)
from statframe.session import work_dir
from statframe.sources.export_csv import parse_export_files
from statframe.sources.files import save_and_reload

LABEL = "not_working"
MODEL_TERMS = ["scaled_age", "sex", "drinks", "drugs", "essay_length"]
GLM_TERMS = ["scaled_age", "sex", "drinks", "drugs"]
TEXT_TERMS = ["sex", "drinks", "drugs"]
HOLDOUT_FOLD = 1
CURVE_STEPS = 100  # even steps of the false-positive rate at which curves are compared
# Fold fits run at once; each caches its encoded rows while it runs, so this also
# bounds how many fold copies are cached together.
CV_PARALLELISM = 4


def model_input_frame(spark: SparkSession, folder: str) -> DataFrame:
    """(profile_id, not_working, scaled_age, sex, drinks, drugs, essay_length, fold) per training row."""
    train = training_rows(spark, folder)
    rows = with_scaled_age(train).select(
        "profile_id", LABEL, "scaled_age", "sex", "drinks", "drugs", essay_length_column().alias("essay_length")
    )
    return with_fold(rows)


def model_input(spark: SparkSession, folder: str) -> DataFrame:
    """The model input, written to the shared work folder and read back.

    Level discovery, encoding, the iterations of each solver and the scoring read this narrow
    table and never replay the cleaning, splitting, scaling and essay work.
    """
    return save_and_reload(model_input_frame(spark, folder), "model_input")


def _complete(df: DataFrame, terms: list[str]) -> DataFrame:
    return df.dropna(subset=terms)


def analysis_set(df: DataFrame, fold: int) -> DataFrame:
    """Rows of every fold but ``fold``."""
    return df.where(F.col("fold") != fold)


def assessment_set(df: DataFrame, fold: int) -> DataFrame:
    """Rows of ``fold``."""
    return df.where(F.col("fold") == fold)


def formula_design_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """(profile_id, label, features) for each analysis row of the fold-1 split."""
    rows = _complete(model_input(spark, folder), MODEL_TERMS)
    analysis = analysis_set(rows, HOLDOUT_FOLD)
    design = fit_design(analysis, LABEL, MODEL_TERMS)
    return design_rows(design.transform(analysis), ["profile_id"])


def _fold_logistic(rows: DataFrame, fold: int):
    """Fit the logistic model on every fold of ``rows`` but ``fold``; returns it with the scores of ``fold``."""
    rows = _complete(rows, MODEL_TERMS)
    fit = logistic_fit(analysis_set(rows, fold), LABEL, MODEL_TERMS)
    scored = logistic_scores(fit, assessment_set(rows, fold), keep=["profile_id"]).withColumn("fold", F.lit(fold))
    return fit, scored


def logreg_fold1_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    """(term, estimate) of the fold-1 logistic model."""
    return logistic_coefficients(spark, _fold_logistic(model_input(spark, folder), HOLDOUT_FOLD)[0])


def logreg_fold1_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """(profile_id, label, probability, prediction) for each kept fold-1 row."""
    scored = _fold_logistic(model_input(spark, folder), HOLDOUT_FOLD)[1]
    return scored.select("profile_id", "label", "probability", "prediction")


def logreg_fold1_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy, precision, recall and F1 of the fold-1 model at threshold 0.5."""
    return threshold_metrics(logreg_fold1_predictions(spark, folder))


def logreg_fold1_roc(spark: SparkSession, folder: str) -> DataFrame:
    """Exact ROC points of the fold-1 model on its held-out fold."""
    return roc_curve(logreg_fold1_predictions(spark, folder), "probability", "label")


def logreg_fold1_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Exact ROC area of the fold-1 model on its held-out fold."""
    return auc_score(logreg_fold1_predictions(spark, folder), "probability", "label").select("auc")


def cross_validated_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out scores of all ten fold models: (profile_id, label, probability, prediction, fold).

    The model input is written once; the fold fits then run ``CV_PARALLELISM`` at a time over it.
    """
    rows = model_input(spark, folder)
    with ThreadPoolExecutor(max_workers=CV_PARALLELISM) as pool:
        scored = [s for _, s in pool.map(lambda fold: _fold_logistic(rows, fold), range(1, FOLDS + 1))]
    return reduce(DataFrame.unionByName, scored)


def logreg_cross_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Per fold: 'FoldNN', rows scored and the exact held-out AUC."""
    scores = cross_validated_scores(spark, folder)
    auc = auc_score(scores, "probability", "label", by=["fold"])
    folds = spark.range(1, FOLDS + 1).select(F.col("id").cast("int").alias("fold"))
    out = folds.join(auc, "fold", "left")
    return out.select(
        padded_label("Fold", "fold").alias("resample"),
        F.coalesce(F.col("n_scored"), F.lit(0)).cast("bigint").alias("n_scored"),
        "auc",
    )


def cv_roc_curves(spark: SparkSession, folder: str) -> DataFrame:
    """All ten held-out ROC curves in one long table, labelled 'Fold01'..'Fold10'."""
    scores = cross_validated_scores(spark, folder)
    roc = roc_curve(scores, "probability", "label", by=["fold"])
    return roc.select(padded_label("Fold", "fold").alias("resample"), "point", "threshold", "fpr", "tpr")


def cv_mean_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Folds with an AUC and the unweighted mean of their AUCs."""
    per_fold = logreg_cross_validation(spark, folder)
    return per_fold.agg(F.count("auc").cast("bigint").alias("folds"), F.avg("auc").alias("mean_auc"))


def glm_binomial_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Binomial GLM on folds 2-10 without essay length: estimate, std_error, z statistic, p-value and 95% interval."""
    rows = _complete(model_input(spark, folder), GLM_TERMS)
    fit = logistic_fit(analysis_set(rows, HOLDOUT_FOLD), LABEL, GLM_TERMS)
    return glm_terms(spark, fit)


def _fold1_mlp(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    rows = _complete(model_input(spark, folder), MODEL_TERMS)
    fit = mlp_fit(analysis_set(rows, HOLDOUT_FOLD), LABEL, MODEL_TERMS, seed=seed)
    return mlp_scores(fit, assessment_set(rows, HOLDOUT_FOLD), keep=["profile_id"])


def mlp_fold1_scores(spark: SparkSession, folder: str) -> DataFrame:
    """(profile_id, label, probability) from the fold-1 neural classifier on its held-out fold."""
    return _fold1_mlp(spark, folder)


def mlp_fold1_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Rows scored and exact held-out AUC of the fold-1 neural classifier."""
    return auc_score(_fold1_mlp(spark, folder), "probability", "label").select("n_scored", "auc")


def fold_results(scores: DataFrame) -> DataFrame:
    """(fold, n_scored, auc, curve): one row per fold that has an AUC, with its ROC curve as a nested table.

    A curve can have as many points as there are scores.  Of those between two even steps of the
    false-positive rate the first and the last are kept (fpr, and the lowest and highest tpr there), so that every
    step keeps its neighbours on the curve and a fold has at most two points a step.
    """
    scores = save_and_reload(scores, "fold_scores")
    curves = roc_curve(scores, "probability", "label", by=["fold"])
    corners = curves.groupBy("fold", "fpr").agg(F.min("tpr").alias("low"), F.max("tpr").alias("high"))
    point = F.struct("fpr", "low", "high")
    ends = corners.groupBy("fold", F.floor(F.col("fpr") * CURVE_STEPS).alias("part")).agg(F.array(F.min(point), F.max(point)).alias("ends"))
    nested = ends.groupBy("fold").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("ends")))).alias("curve"))
    return auc_score(scores, "probability", "label", by=["fold"]).where("auc is not null").join(nested, "fold")


def cv_mean_roc_curve(spark: SparkSession, folder: str) -> DataFrame:
    """The ten held-out ROC curves averaged at 101 even steps of the false-positive rate.

    The curves are unnested from the table of fold results.  Between two points a curve is a
    straight line.
    """
    folds = save_and_reload(fold_results(cross_validated_scores(spark, folder)), "fold_results")
    steps = F.transform(F.sequence(F.lit(0), F.lit(CURVE_STEPS)), lambda s: F.struct(s.alias("step"), (s / CURVE_STEPS).alias("at")))
    curves = folds.select("fold", F.inline("curve")).join(folds.select("fold", F.inline(steps)), "fold")
    below = curves.groupBy("fold", "step", "at").agg(
        F.max(F.when(F.col("fpr") <= F.col("at"), F.struct("fpr", "high"))).alias("left"),
        F.min(F.when(F.col("fpr") >= F.col("at"), F.struct("fpr", "low"))).alias("right"),
    )
    share = (F.col("at") - F.col("left.fpr")) / (F.col("right.fpr") - F.col("left.fpr"))
    line = F.col("left.high") + share * (F.col("right.low") - F.col("left.high"))
    points = below.select("fold", "step", F.when(F.col("left.fpr") == F.col("at"), F.col("left.high")).otherwise(line).alias("tpr"))
    mean = points.groupBy("step").agg(
        F.count("tpr").cast("int").alias("folds"), F.avg("tpr").alias("tpr_mean"), F.stddev_samp("tpr").alias("tpr_sd")
    )
    every = spark.range(CURVE_STEPS + 1).select(F.col("id").cast("int").alias("step"))
    return every.join(mean, "step", "left").select(
        "step", (F.col("step") / CURVE_STEPS).alias("fpr"), F.coalesce("folds", F.lit(0)).alias("folds"), "tpr_mean", "tpr_sd"
    )


def test_set_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of the not-working model, fitted to all training rows, there and on the untouched testing set."""
    rows = with_split(clean_profiles(spark, folder)).withColumn("essay_length", essay_length_column())
    params = fit_scaler(rows.where("split = 'training'"), "age", "mean_age", "sd_age")
    rows = apply_scaler(rows, params, "age", "scaled_age", "mean_age", "sd_age")
    rows = save_and_reload(rows.select("profile_id", "split", LABEL, *MODEL_TERMS), "split_model_input")
    complete = _complete(rows, MODEL_TERMS)
    fit = logistic_fit(complete.where("split = 'training'"), LABEL, MODEL_TERMS)
    scored = save_and_reload(logistic_scores(fit, complete, keep=["split"]), "split_scores")
    counts = spark.createDataFrame([("training",), ("testing",)], "split string")
    counts = counts.join(rows.groupBy("split").agg(F.count(F.lit(1)).alias("n_rows")), "split", "left")
    quality = threshold_metrics(scored, by=["split"]).join(auc_score(scored, "probability", "label", by=["split"]), "split")
    return counts.join(quality, "split", "left").select(
        F.col("split").alias("data_set"),
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_rows", "n_scored")],
        *["accuracy", "precision", "recall", "f1", "auc"],
    )


def save_not_working_model(spark: SparkSession, folder: str, path: str) -> str:
    """Fit the not-working model to all training rows and store it with its levels and age scale; returns ``path``."""
    train = training_rows(spark, folder).select(
        "profile_id", LABEL, "age", "sex", "drinks", "drugs", essay_length_column().alias("essay_length")
    )
    train = save_and_reload(train, "training_input")
    scale = fit_scaler(train, "age").first()
    mean, sd = (f"{value!r}D" if value is not None else "CAST(NULL AS DOUBLE)" for value in scale)
    scaled = f"SELECT *, try_divide(age - {mean}, {sd}) AS scaled_age FROM __THIS__"
    rows = train.selectExpr("*", f"try_divide(age - {mean}, {sd}) AS scaled_age")
    fit = logistic_fit(_complete(rows, MODEL_TERMS), LABEL, MODEL_TERMS)
    return save_model(fit, path, scaled)


def score_members(members: DataFrame, path: str, key: list[str]) -> DataFrame:
    """``key``, probability and prediction for each raw profile row, from the model stored in ``path`` alone."""
    inputs = clean(members).select(*key, LABEL, "age", "sex", "drinks", "drugs", essay_length_column().alias("essay_length"))
    # read for the scores and again for the rows that have none
    inputs = save_and_reload(inputs, "member_input")
    return stored_model_scores(path, inputs, key).select(*key, "probability", "prediction")


def new_member_scores(spark: SparkSession, folder: str) -> DataFrame:
    """(profile_id, probability, prediction) of not working for every exported record.

    The model is fitted to the training profiles, stored, and read back for scoring.
    """
    path = save_not_working_model(spark, folder, f"{work_dir(spark, 'not_working')}/model")
    records = parse_export_files(export_files(spark, folder)).where("reason is null")
    scores = score_members(records, path, ["file_name", "record_no", "profile_id"])
    return scores.select("profile_id", "probability", "prediction")


def not_working_input_tests(spark: SparkSession, folder: str) -> DataFrame:
    """(input, df, deviance, lrt, p_value): likelihood-ratio test of each whole input of the not-working model.

    The fits without one input run ``CV_PARALLELISM`` at a time over the rows that the full model uses.
    """
    rows = save_and_reload(analysis_set(_complete(model_input(spark, folder), MODEL_TERMS), HOLDOUT_FOLD), "complete_rows")
    levels = rows.agg(*[F.countDistinct(term).alias(term) for term in TEXT_TERMS]).first()
    usable = [term for term in MODEL_TERMS if term not in TEXT_TERMS or levels[term] > 1]

    def fitted(left_out: str | None) -> tuple[int, float]:
        fit = logistic_fit(rows, LABEL, [term for term in usable if term != left_out])
        return len(fit.terms), float(fit.model[1].summary.deviance)

    with ThreadPoolExecutor(max_workers=CV_PARALLELISM) as pool:
        fits = dict(zip([None, *usable], pool.map(fitted, [None, *usable])))
    columns, full = fits[None]
    tests = []
    for term in MODEL_TERMS:
        left, deviance = fits.get(term, fits[None])  # a text with one level has no columns to lose
        tests.append((term, columns - left, deviance, deviance - full, chi_square_p_value(deviance - full, columns - left)))
    return spark.createDataFrame(tests, "input string, df int, deviance double, lrt double, p_value double")


def new_member_drift(spark: SparkSession, folder: str) -> DataFrame:
    """(input, bands, psi, unseen): how far newly exported members differ from the training profiles in each model input."""
    columns = [*TEXT_TERMS, "age", essay_length_column().alias("essay_length")]
    old = save_and_reload(training_rows(spark, folder).select(*columns), "training_inputs")
    records = parse_export_files(export_files(spark, folder)).where("reason is null")
    return input_drift(old, clean(records).select(*columns), TEXT_TERMS, ["age", "essay_length"])
