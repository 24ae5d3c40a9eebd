"""Discover research themes by topic modelling on project titles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantloom.functions.measures import collect_ordered_list, sum_amounts
from grantloom.functions.text import words
from grantloom.operators.aggregates import country_project_funding
from grantloom.operators.curation import unique_projects
from grantloom.operators.relational import join_skewed, top_per_key
from grantloom.scratch import IterationCheckpoint, materialise, staged

# Words in more than this share of titles tend to be stop words, such as "of", and are down-weighted by frequency.
STOP_WORD_SHARE = 0.05

# Sum in fixed point (integer millionths) so that results do not depend on partitioning.
_FIXED_POINT_SCALE = 1_000_000


def summarise_project_themes(
    projects: DataFrame, participations: DataFrame, count: int = 12
) -> DataFrame:
    """Return project counts and funding by theme and country, with each theme's top words."""
    assignments = assign_themes(projects, count)
    return (
        country_project_funding(participations)
        .join(assignments.select("project_id", "theme"), "project_id", "left")
        .groupBy("theme", "country")
        .agg(
            F.count("*").alias("project_count"),
            sum_amounts("positive_funding").alias("funding"),
        )
        .join(describe_themes(assignments), "theme", "left")
        .select("theme", "theme_words", "country", "project_count", "funding")
    )


def assign_themes(
    projects: DataFrame, count: int = 12, iterations: int = 10, seed: int = 1
) -> DataFrame:
    """Return the `theme` and weighted `words` of each project with at least one word in its title.

    Titles are too short to span several themes, so the model is a mixture of unigrams, fitted by expectation
    maximisation. It is stored as a table of per-theme word counts, which each iteration joins to the titles.
    """
    theme_cols = [f"theme_{index}" for index in range(count)]
    checkpoint = IterationCheckpoint()
    titles = materialise(
        unique_projects(projects).select(
            "project_id", F.array_distinct(words(F.col("title")))
        )
    )
    occurrences = titles.toDF("project_id", "words").select(
        "project_id", F.explode("words").alias("word")
    )
    weight = F.least(
        F.pow(STOP_WORD_SHARE * titles.count() / F.count("*"), 2), F.lit(1.0)
    )
    initial_counts = (
        F.pmod(F.xxhash64("word", F.lit(theme), F.lit(seed)), F.lit(_FIXED_POINT_SCALE))
        / _FIXED_POINT_SCALE
        for theme in theme_cols
    )
    word_counts = (
        occurrences.groupBy("word")
        .agg(weight, *initial_counts)
        .toDF("word", "weight", *theme_cols)
    )
    for _ in range(iterations):
        posteriors = _compute_theme_probabilities(
            occurrences, checkpoint.advance(word_counts), theme_cols
        ).select(F.inline("words"), *theme_cols)
        word_counts = posteriors.groupBy("word", "weight").agg(
            *(_exact_sum(F.col(theme)).alias(theme) for theme in theme_cols)
        )
    most_likely_theme = (
        F.array_position(F.array(*theme_cols), F.array_max(F.array(*theme_cols))) - 1
    ).cast("int")
    with staged(word_counts) as model:
        posteriors = _compute_theme_probabilities(occurrences, model, theme_cols)
        return materialise(
            posteriors.select("project_id", most_likely_theme.alias("theme"), "words")
        )


def describe_themes(assignments: DataFrame, count: int = 8) -> DataFrame:
    """Return the top `count` title words for each theme, ranked by weighted frequency."""
    word_counts = (
        assignments.select("theme", F.inline("words"))
        .groupBy("theme", "word", "weight")
        .count()
    )
    top_words = top_per_key(
        word_counts,
        ["theme"],
        [F.desc(F.col("count") * F.col("weight")), "word"],
        count,
    )
    return top_words.groupBy("theme").agg(
        collect_ordered_list("word", "place").alias("theme_words")
    )


def _compute_theme_probabilities(
    occurrences: DataFrame, word_counts: DataFrame, theme_cols: list[str]
) -> DataFrame:
    """Return each title's `words` and its posterior probability for each theme."""
    weight = F.col("weight")
    totals = word_counts.agg(
        *(_exact_sum(weight * (F.col(theme) + 1)) for theme in theme_cols)
    ).first()
    log_likelihoods = (
        _exact_sum(weight * F.log((F.col(theme) + 1) / total))
        for theme, total in zip(theme_cols, totals)
    )
    return (
        join_skewed(occurrences, word_counts, "word")
        .groupBy("project_id")
        .agg(
            F.collect_list(F.struct("word", "weight")).alias("words"),
            F.array(*log_likelihoods).alias("evidence"),
        )
        .withColumn("best", F.array_max("evidence"))
        .withColumns(
            {
                theme: F.exp(F.get("evidence", index) - F.col("best"))
                for index, theme in enumerate(theme_cols)
            }
        )
        .withColumn("odds", sum(map(F.col, theme_cols)))
        .select(
            "project_id",
            "words",
            *((F.col(theme) / F.col("odds")).alias(theme) for theme in theme_cols),
        )
    )


def _exact_sum(value: Column) -> Column:
    return F.sum(F.rint(value * _FIXED_POINT_SCALE).cast("bigint")) / _FIXED_POINT_SCALE
