"""Short-text classifiers that predict a project's cluster from its title and an organisation's type from its name."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantloom.functions.measures import (
    count_distinct_projects,
    sum_amounts,
    positive_funding,
)
from grantloom.functions.text import words
from grantloom.operators.catalogue import project_parents
from grantloom.operators.relational import join_skewed
from grantloom.scratch import materialise

# The model uses 2 MB of driver memory per class.
MAX_CLASSES = 256


def is_held_out(id_col: str) -> Column:
    """Return whether a row is held out from training."""
    return F.coalesce(F.col(id_col) % 5 == 0, F.lit(False))


def classify_project_cluster(
    projects_df: DataFrame, clusters_df: DataFrame
) -> DataFrame:
    """Predict each project's parent cluster, training on the titles of projects whose call maps to one."""
    examples_df = project_parents(projects_df, clusters_df).select(
        "project_id",
        "title",
        F.col("parent_name").alias("known_parent"),
        is_held_out("project_id").alias("held_out"),
    )
    return predict_labels(
        examples_df, "title", "known_parent", "predicted_parent"
    ).drop("title")


def aggregate_cluster_funding(
    participations_df: DataFrame, classified_df: DataFrame
) -> DataFrame:
    """Aggregate funding by programme and parent cluster, and report the portion attributed by prediction."""
    inferred_amount = F.when(
        F.col("known_parent").isNull(), F.greatest("ec_contribution", F.lit(0))
    )
    return (
        join_skewed(participations_df, classified_df, "project_id")
        .groupBy(
            "programme",
            F.coalesce("known_parent", "predicted_parent").alias("parent_name"),
        )
        .agg(
            count_distinct_projects().alias("project_count"),
            positive_funding().alias("funding"),
            sum_amounts(inferred_amount).alias("inferred_funding"),
        )
    )


def infer_activity_type(participations_df: DataFrame) -> DataFrame:
    """Predict each organisation's activity type, training on the names of organisations with a known type."""

    def first_non_null(column: str) -> Column:
        return F.min_by(column, F.when(F.col(column).isNotNull(), F.col("row_id")))

    examples_df = (
        participations_df.filter(F.col("organisation_id").isNotNull())
        .groupBy("organisation_id")
        .agg(
            first_non_null("org_name").alias("org_name"),
            first_non_null("activity_type").alias("known_type"),
        )
        .withColumn("held_out", is_held_out("organisation_id"))
    )
    return predict_labels(examples_df, "org_name", "known_type", "predicted_type")


def predict_labels(
    examples_df: DataFrame, text_col: str, label_col: str, prediction_col: str
) -> DataFrame:
    """Add `prediction_col` using a naive Bayes model trained on the words of labelled rows that are not `held_out`.

    Feature hashing retains even the rarest words and keeps the model size fixed for a small number of classes.
    Raise ValueError for more than `MAX_CLASSES` labels, which indicates free text rather than a categorical column.
    """
    tokenized_df = materialise(examples_df.withColumn("words", words(F.col(text_col))))
    train_df = tokenized_df.filter(F.col(label_col).isNotNull() & ~F.col("held_out"))
    labels = sorted(
        row[0]
        for row in train_df.select(label_col)
        .distinct()
        .limit(MAX_CLASSES + 1)
        .collect()
    )
    if len(labels) > MAX_CLASSES:
        raise ValueError(f"{label_col} has more than {MAX_CLASSES} different labels")
    if not labels:
        return examples_df.withColumn(prediction_col, F.lit(None).cast("string"))
    indexed_df = StringIndexerModel.from_labels(
        labels, inputCol=label_col, outputCol="label"
    ).transform(train_df)
    stages = [
        HashingTF(inputCol="words", outputCol="features", binary=True),
        NaiveBayes(smoothing=0.05),
    ]
    scored_df = Pipeline(stages=stages).fit(indexed_df).transform(tokenized_df)
    return scored_df.select(
        *examples_df.columns,
        F.get(F.lit(labels), F.col("prediction").cast("int")).alias(prediction_col),
    )


def evaluate_held_out_accuracy(
    predictions_df: DataFrame, label_col: str, prediction_col: str
) -> DataFrame:
    """Return one row with the held-out accuracy of the model and of a majority-class baseline from the training set."""
    held_out = F.col("held_out")
    label_counts_df = (
        predictions_df.filter(F.col(label_col).isNotNull())
        .groupBy(label_col)
        .agg(
            F.count_if(~held_out).alias("trained"),
            F.count_if(held_out).alias("tested"),
            F.count_if(held_out & (F.col(label_col) == F.col(prediction_col))).alias(
                "right"
            ),
        )
    )
    return label_counts_df.agg(
        F.coalesce(F.sum("tested"), F.lit(0)).alias("held_out_rows"),
        F.try_divide(F.sum("right"), F.sum("tested")).alias("accuracy"),
        F.try_divide(
            F.max_by("tested", F.struct("trained", label_col)), F.sum("tested")
        ).alias("baseline_accuracy"),
    )
