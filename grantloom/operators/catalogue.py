"""Flatten nested feed listings into the catalogue of funding topics.

A poll is one full snapshot of the feed, identified by `polled_at`. Catalogues keep `polled_at` and
`row_id` for downstream steps; `select_published_columns` gives the user-facing schema.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantloom.functions.calls import (
    extract_call_year,
    cluster_code,
    extract_dest_code,
    select_destination,
)
from grantloom.functions.dates import extract_deadline_dates, epoch_ms_to_date
from grantloom.functions.links import LinkBases, entity_link
from grantloom.operators.curation import unique_projects
from grantloom.operators.relational import first_per_key

# Division codes of the thematic pillar. The dot matches any separator.
THEMATIC_PILLAR_PATTERN = "(?s)HORIZON.2"

CATALOGUE_COLUMNS = [
    "ccm2_id",
    "call_year",
    "cluster_code",
    "cluster_name",
    "destination",
    "dest_code",
    "pub_date",
    "open_date",
    "close_date",
    "s2_date",
    "status",
    "process",
    "action_type",
    "call_id",
    "call_title",
    "topic_id",
    "topic_title",
]


def filter_pillar(
    topics: DataFrame, pattern: str = THEMATIC_PILLAR_PATTERN
) -> DataFrame:
    """Return the listings whose first programme division matches `pattern`."""
    return topics.filter(F.get("programme_division", 0)["abbreviation"].rlike(pattern))


def filter_latest_poll(df: DataFrame) -> DataFrame:
    """Return the rows of the latest poll."""
    return df.filter(F.col("polled_at") == df.agg(F.max("polled_at")).scalar())


def flatten_topics(topics: DataFrame) -> DataFrame:
    """Derive the catalogue columns for each listing. Missing fields are null."""
    call_id = F.col("call_identifier")
    close_date, s2_date = extract_deadline_dates(F.col("deadlines_ms"))
    return topics.select(
        "polled_at",
        "row_id",
        "ccm2_id",
        extract_call_year(call_id).alias("call_year"),
        cluster_code(call_id).alias("cluster_code"),
        select_destination(F.col("programme_division")).alias("destination"),
        extract_dest_code(call_id).alias("dest_code"),
        epoch_ms_to_date(F.col("publication_ms")).alias("pub_date"),
        epoch_ms_to_date(F.col("planned_opening_ms")).alias("open_date"),
        close_date.alias("close_date"),
        s2_date.alias("s2_date"),
        F.col("status.abbreviation").alias("status"),
        F.col("submission_procedure.abbreviation").alias("process"),
        F.get("topic_actions", 0)["abbreviation"].alias("action_type"),
        call_id.alias("call_id"),
        "call_title",
        F.col("topic_identifier").alias("topic_id"),
        F.col("title").alias("topic_title"),
    )


def build_catalogues_by_poll(
    topics: DataFrame, pattern: str = THEMATIC_PILLAR_PATTERN
) -> DataFrame:
    """Build each poll's catalogue, keeping the first pillar listing per topic because the feed contains duplicates."""
    return flatten_topics(
        first_per_key(filter_pillar(topics, pattern), ["polled_at", "ccm2_id"])
    )


def calls_catalogue(
    topics: DataFrame, pattern: str = THEMATIC_PILLAR_PATTERN
) -> DataFrame:
    """Build the catalogue of the latest poll."""
    return build_catalogues_by_poll(filter_latest_poll(topics), pattern)


def catalogue_ids(topics: DataFrame) -> DataFrame:
    """Return the distinct topic ids in each poll's catalogue."""
    return filter_pillar(topics).select("polled_at", "ccm2_id").distinct()


def with_cluster(df: DataFrame, clusters: DataFrame, *attributes: str) -> DataFrame:
    """Add `cluster_name`, `parent_name` or `colour` by joining on `cluster_code`; null for an unknown code."""
    return df.join(clusters.select("cluster_code", *attributes), "cluster_code", "left")


def select_published_columns(
    catalogue: DataFrame,
    clusters: DataFrame,
    *,
    before: tuple[str, ...] = (),
    after: tuple[str, ...] = (),
) -> DataFrame:
    """Select the seventeen catalogue columns in their published order, between the `before` and `after` columns."""
    return with_cluster(catalogue, clusters, "cluster_name").select(
        *before, *CATALOGUE_COLUMNS, *after
    )


def with_topic_links(catalogue: DataFrame, link_bases: LinkBases) -> DataFrame:
    """Replace topic ids with link formulas."""
    return catalogue.withColumn(
        "topic_id", entity_link("topic", F.col("topic_id"), link_bases)
    )


def all_topic_actions(topics: DataFrame) -> DataFrame:
    """Explode to one row per listing and action, with the first two divisions. Listings without actions are kept."""
    division_cols = [
        F.get("programme_division", index)[field].alias(f"division{index}_{label}")
        for index in (0, 1)
        for field, label in (("abbreviation", "code"), ("description", "name"))
    ]
    actions = F.posexplode_outer("topic_actions.abbreviation").alias(
        "action_index", "action_type"
    )
    return topics.select("*", actions).select(
        "row_id", "action_index", "polled_at", "ccm2_id", "action_type", *division_cols
    )


def project_clusters(projects: DataFrame) -> DataFrame:
    """Deduplicate projects and add the `cluster_code` of the call that funded each."""
    return unique_projects(projects).withColumn(
        "cluster_code", cluster_code(F.col("sub_call"))
    )


def project_parents(projects: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return each project's id, title and `parent_name`, which is null if the call's cluster is unknown."""
    return with_cluster(project_clusters(projects), clusters, "parent_name").select(
        "project_id", "title", "parent_name"
    )
