"""Member-profile jobs: cleaning, labelling, repeatable splits, exploration and features.

The raw ``profiles`` table is one row per exported member profile, with dirty text.
Cleaning types height and income, gives NULL categories a 'missing' level and adds
the ``not_working`` label (job is student, unemployed or retired).  Training and
testing rows and the ten cross-validation folds come from keyed draws on
``profile_id``, so they are repeatable and never need a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statframe.functions import (
    char_count,
    clean_words,
    first_word,
    flag_in,
    join_text,
    match_flags,
    missing_level,
    padded_label,
    replace_value,
    sentinel_to_null,
    to_double,
)
from statframe.operators.binning import histogram_bins
from statframe.operators.correlation import pairwise_correlation
from statframe.operators.correspondence import correspondence_coordinates
from statframe.operators.reshape import cell_counts, crosstab, level_positions, mosaic_rectangles, select_prefixed
from statframe.operators.sampling import assign_folds, sample_rows, weighted_split
from statframe.operators.scaling import apply_scaler, fit_scaler, fold_complement_scaler, scaled
from statframe.operators.summaries import (
    describe_columns,
    group_count,
    label_rate,
    label_rate_long,
    pooled_rate,
    share_of_total,
)
from statframe.session import cut_lineage, read_table, work_dir
from statframe.sources.files import read_csv, write_csv, write_parquet

# Categorical columns whose NULL becomes its own 'missing' level.
FILLED_CATEGORIES = ["sex", "drinks", "drugs", "job", "religion", "ethnicity"]
# Jobs that make a member count as not working.
NOT_WORKING_JOBS = ["student", "unemployed", "retired"]
ESSAY_COLUMNS = [f"essay{i}" for i in range(10)]
# Ethnicity labels that get their own 0/1 indicator column.
ETHNICITY_LABELS = [
    "asian", "middle eastern", "black", "native american", "indian",
    "pacific islander", "hispanic / latin", "white", "other",
]
# Plotting order of the drinks and drugs levels; other levels follow by code point.
DRINKS_ORDER = ["missing", "not at all", "rarely", "socially", "very often", "desperately"]
DRUGS_ORDER = ["missing", "never", "sometimes", "often"]

SPLIT_SEED = 42
SPLIT_WEIGHTS = {"training": 0.8, "testing": 0.2}
FOLDS = 10
HISTOGRAM_BINS = 30
ESSAY_LENGTH_BINS = 100


def clean(raw: DataFrame) -> DataFrame:
    """Typed and labelled profiles: one row per raw row, every column kept in place.

    height becomes a double (NULL when not a number); income becomes NULL for the text
    '-1' and otherwise a double (NULL when not a number, such as 'n/a'); six categories
    get a 'missing' level; ``not_working`` is 1 for an exact student/unemployed/retired job.
    """
    replaced = {
        "height": to_double("height"),
        "income": sentinel_to_null("income", "-1"),
        **{c: missing_level(c) for c in FILLED_CATEGORIES},
    }
    cols = [replaced[c].alias(c) if c in replaced else F.col(c) for c in raw.columns]
    return raw.select(*cols, flag_in("job", NOT_WORKING_JOBS).alias("not_working"))


def clean_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Clean every row of the profiles table."""
    return clean(read_table(spark, folder, "profiles"))


def with_split(df: DataFrame) -> DataFrame:
    """Add ``split``: 'training' (weight 0.8) or 'testing' (0.2), drawn from profile_id with seed 42."""
    return weighted_split(df, "profile_id", SPLIT_WEIGHTS, SPLIT_SEED)


def training_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned profiles that fall in the training split (copies kept)."""
    return with_split(clean_profiles(spark, folder)).where(F.col("split") == "training").drop("split")


def with_fold(df: DataFrame) -> DataFrame:
    """Add ``fold`` 1..10 from a draw independent of the train/test split."""
    return assign_folds(df, "profile_id", FOLDS, SPLIT_SEED)


def not_working_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per not_working label over all cleaned profiles."""
    return group_count(clean_profiles(spark, folder).select("not_working"), ["not_working"])


def profile_train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """(profile_id, split) for every cleaned profile row."""
    return with_split(read_table(spark, folder, "profiles", ["profile_id"])).select("profile_id", "split")


def profile_kfold_assign(spark: SparkSession, folder: str) -> DataFrame:
    """(profile_id, fold) for every training row."""
    ids = with_split(read_table(spark, folder, "profiles", ["profile_id"]))
    return with_fold(ids.where(F.col("split") == "training")).select("profile_id", "fold")


def train_label_share(spark: SparkSession, folder: str) -> DataFrame:
    """Training rows per not_working label and each label's share of the training rows."""
    counts = group_count(training_rows(spark, folder).select("not_working"), ["not_working"])
    return share_of_total(counts)


def describe_age_income(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, sample sd, min and max of age and income over the training rows."""
    return describe_columns(training_rows(spark, folder), ["age", "income"])


def income_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Training incomes in 30 equal-width bins."""
    return histogram_bins(training_rows(spark, folder), "income", HISTOGRAM_BINS)


def religion_label_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Not-working rate per leading religion word, with standard error and 95% interval."""
    rows = training_rows(spark, folder).select(first_word("religion").alias("religion"), "not_working")
    return label_rate(rows, ["religion"], "not_working")


def religion_pooled_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Count-weighted mean of the per-religion rates (the overall training rate)."""
    return pooled_rate(religion_label_rate(spark, folder))


def label_rate_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Not-working rate and standard error per level of sex, drinks, drugs, ethnicity and religion."""
    variables = {
        "sex": F.col("sex"),
        "drinks": F.col("drinks"),
        "drugs": F.col("drugs"),
        "ethnicity": F.col("ethnicity"),
        "religion": first_word("religion"),
    }
    return label_rate_long(training_rows(spark, folder), variables, "not_working")


def drinks_drugs_crosstab(spark: SparkSession, folder: str) -> DataFrame:
    """Training rows by drinks (rows) and drugs (one count column per level, alphabetical)."""
    return crosstab(training_rows(spark, folder).select("drinks", "drugs"), "drinks", "drugs", always=DRUGS_ORDER)


def drinks_drugs_long(spark: SparkSession, folder: str) -> DataFrame:
    """The drinks-by-drugs table in long form with both factors' manual plotting positions."""
    long = cell_counts(training_rows(spark, folder).select("drinks", "drugs"), "drinks", "drugs", always=DRUGS_ORDER)
    long = cut_lineage(long)  # small, and read several times below
    drinks_pos = level_positions(long, "drinks", DRINKS_ORDER, "drinks_pos")
    drugs_pos = level_positions(long, "drugs", DRUGS_ORDER, "drugs_pos")
    return long.join(drinks_pos, "drinks").join(drugs_pos, "drugs").select(
        "drinks", "drugs", F.col("count").cast("bigint"), "drinks_pos", "drugs_pos"
    )


def drinks_drugs_mosaic(spark: SparkSession, folder: str) -> DataFrame:
    """Mosaic rectangles: drugs levels left to right, drinks stacked within each."""
    long = drinks_drugs_long(spark, folder)
    return mosaic_rectangles(long, "drugs", "drinks", "drugs_pos", "drinks_pos").select(
        "drinks", "drugs", "count", "xmin", "xmax", "ymin", "ymax"
    )


def drinks_drugs_correspondence(spark: SparkSession, folder: str) -> DataFrame:
    """Correspondence analysis coordinates of the drinks and drugs levels."""
    rows = training_rows(spark, folder).select("drinks", "drugs")
    long = rows.groupBy("drinks", "drugs").agg(F.count(F.lit(1)).alias("count"))
    return correspondence_coordinates(spark, long, "drinks", "drugs", sign_by="col")


def age_scale_values(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and sample sd of age over the training rows."""
    return fit_scaler(training_rows(spark, folder), "age", "mean_age", "sd_age")


def with_scaled_age(train: DataFrame) -> DataFrame:
    """Add ``scaled_age`` standardised with the mean and sd of ``train`` itself."""
    params = fit_scaler(train, "age", "mean_age", "sd_age")
    return apply_scaler(train, params, "age", "scaled_age", "mean_age", "sd_age")


def scaled_age_train(spark: SparkSession, folder: str) -> DataFrame:
    """(profile_id, age, scaled_age) for every training row."""
    train = training_rows(spark, folder).select("profile_id", "age")
    return with_scaled_age(train).select("profile_id", "age", "scaled_age")


def scaled_age_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Scaled training ages in 30 equal-width bins."""
    return histogram_bins(scaled_age_train(spark, folder), "scaled_age", HISTOGRAM_BINS)


def ethnicity_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Training rows per ethnicity text as written."""
    return group_count(training_rows(spark, folder).select("ethnicity"), ["ethnicity"])


def ethnicity_flags(df: DataFrame) -> dict:
    """The nine exact-match ethnicity indicator columns."""
    return match_flags("ethnicity", ETHNICITY_LABELS, "ethnicity_", mode="exact")


def ethnicity_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """profile_id and one 0/1 column per listed ethnicity label, per training row."""
    train = training_rows(spark, folder)
    flags = ethnicity_flags(train)
    with_flags = train.select("*", *[expr.alias(name) for name, expr in flags.items()])
    return select_prefixed(with_flags, "ethnicity_", keep=["profile_id"])


def essay_length_column():
    """Characters of the non-NULL essays joined with single spaces."""
    return char_count(join_text(ESSAY_COLUMNS)).cast("int")


def essay_length(spark: SparkSession, folder: str) -> DataFrame:
    """(profile_id, essay_length) per training row."""
    return training_rows(spark, folder).select("profile_id", essay_length_column().alias("essay_length"))


def essay_length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Training essay lengths in 100 equal-width bins."""
    return histogram_bins(essay_length(spark, folder), "essay_length", ESSAY_LENGTH_BINS)


def feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """Training rows with every cleaned column, scaled age, ethnicity flags and essay length."""
    train = with_scaled_age(training_rows(spark, folder))
    flags = ethnicity_flags(train)
    return train.select("*", *[e.alias(n) for n, e in flags.items()], essay_length_column().alias("essay_length"))


def profile_feature_table(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Build the training feature table, save it as Parquet and return it read back."""
    path = out_path or work_dir(spark, "profile_feature_table")
    write_parquet(feature_table(spark, folder), path)
    return spark.read.parquet(path)


def age_scaler_per_fold(spark: SparkSession, folder: str) -> DataFrame:
    """Per training row: its fold, the age mean and sd of the other nine folds, and the scaled age."""
    rows = with_fold(training_rows(spark, folder).select("profile_id", "age"))
    params = fold_complement_scaler(rows, "age", "fold").select(
        "fold", F.col("mean").alias("mean_age"), F.col("sd").alias("sd_age")
    )
    joined = rows.join(F.broadcast(params), "fold")
    return joined.select("profile_id", "fold", "mean_age", "sd_age", scaled("age", "mean_age", "sd_age").alias("scaled_age"))


def fold_label_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Per fold: label 'FoldNN', rows, not-working rows and their share."""
    rows = with_fold(training_rows(spark, folder).select("profile_id", "not_working"))
    agg = rows.groupBy("fold").agg(F.count(F.lit(1)).alias("n"), F.sum("not_working").cast("bigint").alias("positives"))
    return agg.select(
        padded_label("Fold", "fold").alias("resample"),
        F.col("n").cast("bigint"),
        "positives",
        F.try_divide(F.col("positives").cast("double"), F.col("n")).alias("share"),
    )


def profile_numeric_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Pairwise correlations of age, height, income and essay length over all cleaned profiles."""
    cols = ["age", "height", "income", "essay_length"]
    df = clean_profiles(spark, folder).select("age", "height", "income", essay_length_column().alias("essay_length"))
    pairs = pairwise_correlation(cut_lineage(df), cols)  # four numbers a row: the essays are read once
    order = F.array(*[F.lit(c) for c in cols])
    return pairs.where(F.array_position(order, F.col("x")) < F.array_position(order, F.col("y")))


def essay_words_frame(df: DataFrame, key: str = "profile_id") -> DataFrame:
    """(``key``, words): essays joined ('missing' read as empty) and cleaned of markup."""
    essays = [replace_value(c, "missing", "") for c in ESSAY_COLUMNS]
    return df.select(key, clean_words(join_text(essays)).alias("words"))


def profile_preview(spark: SparkSession, folder: str, rows: int = 5) -> DataFrame:
    """Glimpse: per column its position, SQL type and the first rows' values (by profile_id) as text."""
    raw = read_table(spark, folder, "profiles")
    first = raw.orderBy("profile_id").limit(rows)
    cells = []
    for pos, field in enumerate(raw.schema.fields, start=1):
        value = F.col(field.name)
        if field.dataType.simpleString() == "timestamp":
            # seconds since 1970 in UTC, added to a time without zone: no local clock change can touch it
            seconds = F.make_dt_interval(secs=F.unix_seconds(value).cast("decimal(18,6)"))
            text = F.date_format(F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + seconds, "yyyy-MM-dd HH:mm:ss")
        else:
            text = value.cast("string")
        cells.append(
            F.struct(
                F.lit(pos).alias("position"),
                F.lit(field.name).alias("column_name"),
                F.lit(field.dataType.simpleString()).alias("data_type"),
                F.coalesce(text, F.lit("NA")).alias("v"),
            )
        )
    long = first.select(F.col("profile_id").alias("_k"), F.inline(F.array(*cells)))
    ordered = F.transform(F.array_sort(F.collect_list(F.struct(F.col("_k"), F.col("v")))), lambda s: s["v"])
    return long.groupBy("position", "column_name", "data_type").agg(F.array_join(ordered, ", ").alias("sample")).select(
        F.col("position").cast("int"), "column_name", "data_type", "sample"
    )


def profile_csv_sample(spark: SparkSession, folder: str, n: int = 1000, seed: int | None = 42, out_path: str | None = None) -> DataFrame:
    """Draw n profile rows uniformly, save them as one CSV file with a header, read it back."""
    raw = read_table(spark, folder, "profiles")
    path = out_path or work_dir(spark, "profile_csv_sample")
    write_csv(sample_rows(raw, n, seed), path, single_file=True)
    return read_csv(spark, path, raw.schema)


def profile_income_by_location(spark: SparkSession, folder: str) -> DataFrame:
    """Per location: training rows and the count, mean, sample sd, min and max of their incomes.

    Shows whether the one city with a tenth of all profiles skews the overall summary.
    """
    income = F.col("income")
    return training_rows(spark, folder).select("location", "income").groupBy("location").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(income).alias("count"),
        F.avg(income).alias("mean"),
        F.stddev_samp(income).alias("stddev"),
        F.min(income).alias("min"),
        F.max(income).alias("max"),
    )
