"""Match topics to similar funded projects using title text only."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grantloom.functions.text import words
from grantloom.operators.catalogue import project_parents, with_cluster
from grantloom.operators.curation import unique_projects
from grantloom.operators.relational import (
    join_skewed,
    estimate_num_partitions,
    top_per_key,
)
from grantloom.scratch import materialise

ACTIVE_STATUSES = ("Open", "Forthcoming")

# Maximum distance, in distinct words, between the two words of a word-pair feature.
WORD_PAIR_WINDOW = 8


def match_topics_to_projects(
    catalogue: DataFrame, projects: DataFrame, top_k: int = 5
) -> DataFrame:
    """Return the `top_k` most similar projects for each open or forthcoming topic.

    A feature (the `clue` column) is a word or a pair of nearby words. The match score is the contribution of
    the best shared feature to the titles' TF-IDF cosine similarity. The score has one factor per title, so a
    topic's top projects are among the top projects of its features. This avoids joining a topic to every
    project that shares a word with it.
    """
    project_titles = materialise(
        unique_projects(projects).select("project_id", "title").dropna()
    )
    active_topics = catalogue.filter(F.col("status").isin(*ACTIVE_STATUSES))
    topic_titles = materialise(
        active_topics.select("ccm2_id", F.col("topic_title").alias("title")).dropna()
    )
    squared_idf = F.log1p(project_titles.count() / F.count("*")) ** 2
    weights = materialise(
        _tokenize_titles(project_titles)
        .groupBy("word")
        .agg(squared_idf.alias("weight"))
    )

    topic_features = materialise(
        _extract_title_features(topic_titles, "ccm2_id", weights)
    )
    project_features = join_skewed(
        _extract_title_features(project_titles, "project_id", weights),
        topic_features.select("clue").distinct(),
        "clue",
    )
    candidates = top_per_key(
        project_features, ["clue"], ["norm", "project_id"], top_k
    ).select("clue", "project_id", F.col("norm").alias("project_norm"))
    scores = (
        join_skewed(topic_features, candidates, "clue")
        .repartition(
            estimate_num_partitions(
                topic_features.sparkSession, topic_features.count() * top_k
            ),
            "ccm2_id",
        )
        .groupBy("ccm2_id", "project_id")
        .agg(
            F.max(F.col("weight") / F.col("norm") / F.col("project_norm")).alias(
                "score"
            )
        )
    )
    top_matches = top_per_key(
        scores, ["ccm2_id"], [F.desc("score"), "project_id"], top_k
    )
    return top_matches.select("ccm2_id", "place", "project_id", "score")


def evaluate_parent_agreement(
    matches: DataFrame, catalogue: DataFrame, projects: DataFrame, clusters: DataFrame
) -> DataFrame:
    """Return one row with the number of matches with both parent clusters known, and the share that agree."""
    topics = with_cluster(catalogue, clusters, "parent_name").selectExpr(
        "ccm2_id", "parent_name AS topic_parent"
    )
    same_parent = (F.col("topic_parent") == F.col("parent_name")).cast("int")
    pairs = join_skewed(
        matches.join(topics, "ccm2_id"),
        project_parents(projects, clusters),
        "project_id",
    )
    return pairs.agg(
        F.count(same_parent).alias("pairs_with_parents"),
        F.avg(same_parent).alias("equal_parent_share"),
    )


def _tokenize_titles(titles: DataFrame) -> DataFrame:
    distinct_words = F.array_distinct(words(F.col("title")))
    return titles.select("*", F.posexplode(distinct_words).alias("index", "word")).drop(
        "title"
    )


def _extract_title_features(
    titles: DataFrame, key: str, weights: DataFrame
) -> DataFrame:
    """Return each title's hashed features (`clue`) with their `weight` and the title's `norm`.

    Every title also gets a zero-weight fallback feature, which pads the results of topics with too few matches.
    """
    title_window = Window.partitionBy(key).orderBy("index")
    full_title_window = title_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    word, other = F.col("word"), F.col("other")
    # Estimate the output size from title length: a word yields roughly one feature per character.
    (total_length,) = titles.agg(F.sum(F.length("title"))).first()
    features = (
        join_skewed(_tokenize_titles(titles), weights, "word")
        .repartition(estimate_num_partitions(titles.sparkSession, total_length), key)
        .withColumns(
            {
                "norm": F.sqrt(F.sum("weight").over(full_title_window)),
                "nearby": F.collect_list(F.struct(word, "weight")).over(
                    title_window.rowsBetween(0, WORD_PAIR_WINDOW)
                ),
            }
        )
        .withColumn("other", F.explode("nearby"))
        .select(
            key,
            F.xxhash64(
                F.least(word, other["word"]), F.greatest(word, other["word"])
            ).alias("clue"),
            (
                F.col("weight")
                + F.when(word == other["word"], 0).otherwise(other["weight"])
            ).alias("weight"),
            "norm",
        )
    )
    return features.unionByName(
        titles.selectExpr(key, "0L AS clue", "0D AS weight", "1D AS norm")
    )
