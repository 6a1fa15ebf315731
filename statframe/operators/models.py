"""Formula encoding, regression and classification on Spark ML.

Design matrices come from ``RFormula``: string terms become 0/1 columns for every level
but the rarest (levels ordered by falling count, ties by code point), and term names
come from the feature metadata, e.g. ``drinks_socially``.  Fits use Spark's
distributed solvers: ordinary least squares through the normal equations (one pass
to build X'X), logistic regression and the binomial GLM through iteratively
reweighted least squares (one pass per iteration).  Only coefficient vectors reach
the Spark driver; they come back as small DataFrames.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.feature import RFormula, RFormulaModel, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statframe.operators.correlation import complete_moments

INTERCEPT = "(Intercept)"


def formula(label: str, terms: Sequence[str]) -> str:
    """R-style formula text: ``label ~ a + b``."""
    return f"{label} ~ {' + '.join(terms)}"


def fit_design(df: DataFrame, label: str, terms: Sequence[str] | str) -> RFormulaModel:
    """Fit the encoding of ``label ~ terms`` (``terms`` may be ``"."``) on ``df``.

    Unseen levels and NULL text at transform time drop the row (``handleInvalid="skip"``).
    """
    text = f"{label} ~ ." if terms == "." else formula(label, terms)
    rf = RFormula(formula=text, featuresCol="features", labelCol="label", handleInvalid="skip")
    return rf.fit(df)


def feature_names(df: DataFrame, col: str = "features") -> list[str]:
    """Names of the vector's slots, in slot order, from its ML attribute metadata."""
    meta = df.schema[col].metadata.get("ml_attr", {})
    attrs = [a for group in meta.get("attrs", {}).values() for a in group]
    if attrs:
        return [a.get("name", f"x{a['idx']}") for a in sorted(attrs, key=lambda a: a["idx"])]
    return [f"x{i}" for i in range(int(meta.get("num_attrs", 0)))]


def design_rows(encoded: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The encoded rows as plain columns: ``keep``..., label (double), features (array<double>)."""
    return encoded.select(*keep, F.col("label").cast("double").alias("label"), vector_to_array("features").alias("features"))


def _fit_input(encoded: DataFrame) -> DataFrame:
    """Cache the (label, features) rows an iterative solver passes over once per iteration.

    The partitioning is the input's own (scan partitions are sized by bytes), so each
    iteration's tasks are neither near-empty nor oversized.
    """
    return encoded.select("label", "features").persist(StorageLevel.MEMORY_AND_DISK)


@dataclass
class FitResult:
    """A fitted model with its term names (intercept first) and the rows it was fitted on."""

    model: object
    terms: list[str]
    encoded: DataFrame


def _coef_rows(model, names: list[str]) -> tuple[list[str], list[float]]:
    return [INTERCEPT, *names], [float(model.intercept), *[float(c) for c in model.coefficients]]


def ols_fit(df: DataFrame, label: str, terms: Sequence[str] | str) -> FitResult:
    """Ordinary least squares with an intercept via the normal equations."""
    design = fit_design(df, label, terms)
    encoded = design.transform(df)
    lr = LinearRegression(featuresCol="features", labelCol="label", solver="normal", regParam=0.0, elasticNetParam=0.0, standardization=False)
    model = lr.fit(encoded)
    return FitResult(model, [INTERCEPT, *feature_names(encoded)], encoded)


def ols_terms(spark: SparkSession, fit: FitResult) -> DataFrame:
    """One row per term: estimate, std_error, t_value and p_value (Student's t, n - p df)."""
    summary = fit.model.summary
    names, est = _coef_rows(fit.model, fit.terms[1:])
    # Spark lists the intercept's statistics last; reorder to intercept first.
    se = [summary.coefficientStandardErrors[-1], *summary.coefficientStandardErrors[:-1]]
    tv = [summary.tValues[-1], *summary.tValues[:-1]]
    pv = [summary.pValues[-1], *summary.pValues[:-1]]
    rows = [(n, e, float(s), float(t), float(p)) for n, e, s, t, p in zip(names, est, se, tv, pv)]
    return spark.createDataFrame(rows, "term string, estimate double, std_error double, t_value double, p_value double")


def ols_influence(df: DataFrame, label: str, terms: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """``keep`` with fitted, residual, leverage, std_residual and cooks_distance of each row of a least-squares fit.

    ``df`` has no NULL in ``label`` and ``terms``.  The means and centred products of the terms give a
    matrix W with leverage = 1/n + |W (x - mean)|^2, a sum of squares in every row's own task.  Directions in which the
    terms don't vary, such as copies of a term, take no part.  The standardised residual and Cook's
    distance are NULL for a leverage of 1 and for a fit without any spread or freedom left.
    """
    n, mean, squares, products, _ = complete_moments(df, [*terms, label])
    k = len(terms)
    scale = np.sqrt([s or 1.0 for s in squares])
    related = np.array(products) / np.outer(scale, scale)
    sizes, directions = np.linalg.eigh(related[:k, :k])
    varied = sizes > k * 1e-13
    whiten = (directions[:, varied] / np.sqrt(sizes[varied])).T / scale[:k]
    slopes = whiten.T @ (whiten @ np.array(products)[:k, k])
    rank = 1 + int(varied.sum())

    centred = [F.col(term) - F.lit(float(m)) for term, m in zip(terms, mean)]
    parts = [sum(F.lit(float(w)) * x for w, x in zip(row, centred)) for row in whiten]
    fitted = sum((F.lit(float(b)) * x for b, x in zip(slopes, centred)), F.lit(float(mean[k])))
    rows = df.select(*keep, label, fitted.alias("fitted"), F.array(*parts).cast("array<double>").alias("_parts"))
    leverage = F.aggregate("_parts", F.lit(1 / n if n else None).cast("double"), lambda total, x: total + x * x)
    rows = rows.select(*keep, "fitted", (F.col(label) - F.col("fitted")).alias("residual"), F.least(leverage, F.lit(1.0)).alias("leverage"))
    spread = rows.agg(F.sqrt(F.try_divide(F.sum(F.col("residual") * F.col("residual")), F.lit(n - rank))).alias("s")).scalar()
    free = 1 - F.col("leverage")
    standard = F.when((free > 1e-9) & (F.lit(n) > rank), F.try_divide(F.col("residual"), spread * F.sqrt(free)))
    rows = rows.withColumn("std_residual", standard)
    distance = F.col("std_residual") * F.col("std_residual") * F.col("leverage") / (rank * free)
    return rows.withColumn("cooks_distance", F.when(F.col("std_residual").isNotNull(), distance))


def logistic_fit(
    df: DataFrame, label: str, terms: Sequence[str], max_iter: int = 25, tol: float = 1e-9, cache: bool = True
) -> FitResult:
    """Unpenalised logistic regression (maximum likelihood) with an intercept, by IRLS.

    With ``cache`` the encoded rows are cached for the fit, since every iteration is a
    pass over them; callers whose input is already cached (several fits over one
    cached table) pass ``cache=False`` so that the encoding is recomputed per pass
    instead of keeping one more copy of the rows per fit.
    A level whose rows all share one label has no finite estimate; its coefficient keeps
    growing until ``max_iter``, while the other coefficients converge.
    """
    design = fit_design(df, label, terms)
    encoded = design.transform(df)
    glm = GeneralizedLinearRegression(
        family="binomial", link="logit", featuresCol="features", labelCol="label",
        maxIter=max_iter, tol=tol, regParam=0.0, predictionCol="probability",
    )
    if not cache:
        model = glm.fit(encoded)
        return FitResult((design, model), [INTERCEPT, *feature_names(encoded)], encoded)
    cached = _fit_input(encoded)
    try:
        model = glm.fit(cached)
    finally:
        cached.unpersist()
    return FitResult((design, model), [INTERCEPT, *feature_names(encoded)], encoded)


def logistic_coefficients(spark: SparkSession, fit: FitResult) -> DataFrame:
    """(term, estimate) for a logistic fit, intercept first."""
    _, model = fit.model
    names, est = _coef_rows(model, fit.terms[1:])
    return spark.createDataFrame(list(zip(names, est)), "term string, estimate double")


def glm_terms(spark: SparkSession, fit: FitResult, z: float = 1.96) -> DataFrame:
    """Per term: estimate, std_error (inverse Fisher information), statistic, two-sided
    normal p_value, and the interval estimate -/+ z * std_error."""
    _, model = fit.model
    summary = model.summary
    names, est = _coef_rows(model, fit.terms[1:])
    se = [summary.coefficientStandardErrors[-1], *summary.coefficientStandardErrors[:-1]]
    tv = [summary.tValues[-1], *summary.tValues[:-1]]
    pv = [summary.pValues[-1], *summary.pValues[:-1]]
    rows = [
        (n, e, float(s), float(t), float(p), e - z * float(s), e + z * float(s))
        for n, e, s, t, p in zip(names, est, se, tv, pv)
    ]
    return spark.createDataFrame(
        rows,
        "term string, estimate double, std_error double, statistic double, p_value double, conf_low double, conf_high double",
    )


def logistic_scores(fit: FitResult, df: DataFrame, keep: Sequence[str] = (), threshold: float = 0.5) -> DataFrame:
    """Score new rows: ``keep``..., label, probability of class 1 and prediction (probability > threshold)."""
    design, model = fit.model
    scored = model.transform(design.transform(df))
    return scored.select(
        *keep,
        F.col("label").cast("int").alias("label"),
        F.col("probability").alias("probability"),
        (F.col("probability") > F.lit(threshold)).cast("int").alias("prediction"),
    )


def save_model(fit: FitResult, path: str, prepare: str = "SELECT * FROM __THIS__") -> str:
    """Store a fitted model with its levels; returns ``path``.

    ``prepare`` is SQL over ``__THIS__`` that derives the model's inputs from raw columns, such as
    a scaled value with the scale learnt in training.  It is stored with the model, so that scoring needs nothing else.
    """
    PipelineModel([SQLTransformer(statement=prepare), *fit.model]).write().save(path)
    return path


def stored_model_scores(path: str, df: DataFrame, key: Sequence[str], threshold: float = 0.5) -> DataFrame:
    """``df`` with the probability of class 1 and the prediction of the model stored in ``path``.

    Rows that the model can't score, for a NULL input or a level it hasn't seen, stay with NULLs.
    ``key`` names columns that tell the rows of ``df`` apart.
    """
    scored = PipelineModel.load(path).transform(df).select(*key, "probability")
    prediction = (F.col("probability") > F.lit(threshold)).cast("int")
    return df.join(scored, list(key), "left").withColumn("prediction", prediction)


def mlp_fit(df: DataFrame, label: str, terms: Sequence[str], hidden: Sequence[int] = (64, 64), seed: int = 42, max_iter: int = 100) -> FitResult:
    """Feed-forward classifier; the input width is read from the encoded features."""
    design = fit_design(df, label, terms)
    encoded = design.transform(df)
    width = len(feature_names(encoded))
    mlp = MultilayerPerceptronClassifier(
        layers=[width, *hidden, 2], seed=seed, maxIter=max_iter, featuresCol="features", labelCol="label"
    )
    cached = _fit_input(encoded)
    try:
        model = mlp.fit(cached)
    finally:
        cached.unpersist()
    return FitResult((design, model), feature_names(encoded), encoded)


def mlp_scores(fit: FitResult, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Score new rows with the classifier: ``keep``..., label and probability of class 1."""
    design, model = fit.model
    scored = model.transform(design.transform(df))
    return scored.select(
        *keep,
        F.col("label").cast("int").alias("label"),
        vector_to_array("probability")[1].alias("probability"),
    )
