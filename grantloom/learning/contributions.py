"""Estimate typical grant amounts in order to impute unparseable values and detect outliers."""

from pyspark.ml import Pipeline
from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantloom.learning.classification import is_held_out
from grantloom.operators.curation import unique_projects
from grantloom.operators.relational import join_skewed, join_null_safe
from grantloom.scratch import materialise

_CATEGORICAL_COLUMNS = [
    "programme",
    "country",
    "activity_type",
    "sme",
    "partner_role",
    "funding_scheme",
    "start_year",
    "years",
]

_NUM_HASHED_FEATURES = 1 << 15


def estimate_contribution(
    participations_df: DataFrame, projects_df: DataFrame
) -> DataFrame:
    """Return an `estimate` in euros for each participation, alongside its actual `amount`.

    Features such as role or funding scheme have a multiplicative effect on grants, so the model is a ridge
    regression on log amounts. All features are categorical, so it is fitted and scored on distinct feature
    combinations instead of individual rows. Estimates are clipped to the range of the training labels.
    """
    project_features_df = unique_projects(projects_df).select(
        "project_id",
        "funding_scheme",
        F.year("start_date").cast("string").alias("start_year"),
        F.round(F.datediff("end_date", "start_date") / 365.25)
        .cast("int")
        .cast("string")
        .alias("years"),
    )
    examples_df = materialise(
        join_skewed(participations_df, project_features_df, "project_id", "left")
        .withColumns(
            {"amount": F.col("ec_contribution"), "held_out": is_held_out("project_id")}
        )
        .select("row_id", "amount", "held_out", *_CATEGORICAL_COLUMNS)
    )
    log_amount = F.when((F.col("amount") > 0) & ~F.col("held_out"), F.log("amount"))
    groups_df = materialise(
        examples_df.groupBy(*_CATEGORICAL_COLUMNS).agg(
            F.avg(log_amount).alias("label"), F.count(log_amount).alias("grants")
        )
    )
    min_label, max_label = groups_df.agg(F.min("label"), F.max("label")).first()
    scored_df = (
        _fit_and_predict(groups_df)
        if min_label != max_label
        else groups_df.withColumn("prediction", F.lit(min_label).cast("double"))
    )
    estimate = F.round(
        F.exp(F.greatest(F.least("prediction", F.lit(max_label)), F.lit(min_label))), 2
    )
    estimates = scored_df.select(*_CATEGORICAL_COLUMNS, estimate.alias("estimate"))
    return join_null_safe(examples_df, estimates, _CATEGORICAL_COLUMNS, "left").drop(
        *_CATEGORICAL_COLUMNS
    )


def held_out_error(estimates: DataFrame) -> DataFrame:
    """Return one row with the held-out mean of |ln(estimate / amount)| for the model and a training-median baseline."""
    amount = F.col("amount").cast("double")
    grants_df = estimates.filter(amount > 0)
    train_median = (
        grants_df.filter(~F.col("held_out"))
        .agg(F.percentile_approx(amount, 0.5))
        .scalar()
    )
    return (
        grants_df.filter("held_out")
        .withColumn("baseline", train_median)
        .agg(
            F.count("*").alias("held_out_rows"),
            F.avg(F.abs(F.log(F.col("estimate") / amount))).alias("log_error"),
            F.avg(F.abs(F.log(F.col("baseline") / amount))).alias("baseline_log_error"),
        )
    )


def _fit_and_predict(groups_df: DataFrame) -> DataFrame:
    """Fit a regression on hashed categorical features, treating null as its own value, and add a `prediction` column."""
    terms = F.array(
        *(F.concat_ws("=", F.lit(name), name) for name in _CATEGORICAL_COLUMNS)
    )
    terms_df = groups_df.withColumn("terms", terms)
    stages = [
        HashingTF(
            inputCol="terms", outputCol="features", numFeatures=_NUM_HASHED_FEATURES
        ),
        LinearRegression(
            solver="l-bfgs", maxIter=30, regParam=1e-3, weightCol="grants"
        ),
    ]
    return (
        Pipeline(stages=stages)
        .fit(terms_df.filter(F.col("grants") > 0))
        .transform(terms_df)
    )
