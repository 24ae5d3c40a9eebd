"""Build the four participation reports for a selection of countries.

`selected` holds the participations returned by `countries.filter_countries`. To report on multiple
selections in one pass, add a label column to the rows and pass its name in `by`. With `in_order`, report
rows are sorted by their first occurrence in the exports.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantloom.functions.links import LinkBases, entity_link, entity_url
from grantloom.functions.measures import (
    collect_ordered_list,
    sum_amounts,
    positive_funding,
    merge_programme_lists,
)
from grantloom.functions.numbers import normalise_pic
from grantloom.operators.aggregates import (
    first_seen,
    collect_ordered_distinct,
    programme_pivot,
)
from grantloom.operators.bloom import BloomFilter
from grantloom.operators.countries import with_country_name
from grantloom.operators.curation import unique_projects
from grantloom.operators.relational import join_skewed, union_all, with_position
from grantloom.schemas import MONEY_COLUMNS, PROGRAMMES
from grantloom.scratch import materialise

# Published names of the four reports.
PARTICIPATION_REPORT = "FP_participation"
ORGANISATION_REPORT = "Orgs_summary"
PROJECT_REPORT = "FP_projects"
COUNTRY_REPORT = "Countries_summary"

_METRICS = ("projects", "funded", "funding")
_PROGRAMME_METRIC_COLUMNS = [
    f"{prefix}_{metric}" for prefix in PROGRAMMES.values() for metric in _METRICS
]
_PROJECT_DATE_COLUMNS = ["ec_signature_date", "start_date", "end_date"]
_PROJECT_DETAIL_COLUMNS = [
    "title",
    *_PROJECT_DATE_COLUMNS,
    "type_of_action",
    "sub_call",
]

_PARTICIPATION_COLUMNS = [
    "programme",
    "project_id",
    "project_acronym",
    "title",
    *_PROJECT_DATE_COLUMNS,
    "country",
    "country_name",
    "pic",
    "org_name",
    "short_name",
    "activity_type",
    "sme",
    "type_of_action",
    "sub_call",
    "partner_order",
    "partner_role",
    *MONEY_COLUMNS,
    "row_id",
    "project_row_id",
]
ORGANISATION_COLUMNS = [
    "pic",
    "org_name",
    "short_name",
    "country",
    "country_name",
    "activity_type",
    "sme",
    "project_count",
    "programmes",
    "total_funding",
    *_PROGRAMME_METRIC_COLUMNS,
]
COUNTRY_COLUMNS = [
    "country",
    "country_name",
    "project_acronyms",
    *_PROGRAMME_METRIC_COLUMNS,
    *(f"total_{metric}" for metric in _METRICS),
]
_PROJECT_COLUMNS = [
    "programme",
    "project_id",
    "project_acronym",
    *_PROJECT_DETAIL_COLUMNS,
    "country_ec_contribution",
    "total_ec_contribution",
    "matched_countries",
    "all_countries",
]


def enrich_with_projects(selected: DataFrame, projects: DataFrame) -> DataFrame:
    """Left-join project details to participations. Duplicate project ids produce duplicate output rows."""
    return selected.join(_select_project_details(projects), "project_id", "left")


def participation_report(
    selected: DataFrame,
    projects: DataFrame,
    countries: DataFrame,
    by: Sequence[str] = (),
    in_order: bool = False,
) -> DataFrame:
    """Return the selected participations enriched with project details and country names."""
    enriched = with_country_name(
        enrich_with_projects(_with_pic(selected), projects), countries
    )
    return (
        enriched.orderBy("row_id", "project_row_id") if in_order else enriched
    ).select(*by, *_PARTICIPATION_COLUMNS)


def organisation_details_struct() -> Column:
    """Build a struct of organisation attributes. Reports use its minimum, which has the lowest `row_id`."""
    return F.struct(
        "row_id", "org_name", "short_name", "country", "activity_type", "sme"
    )


def organisation_summary(
    selected: DataFrame,
    countries: DataFrame,
    by: Sequence[str] = (),
    in_order: bool = False,
) -> DataFrame:
    """Return each organisation's first-seen attributes, with project counts and funding overall and per programme."""
    extra_aggs = [
        (
            F.min(organisation_details_struct()).alias("first"),
            F.min("first").alias("first"),
        ),
        (
            F.sort_array(F.collect_set("programme")).alias("listed"),
            merge_programme_lists("listed").alias("programmes"),
        ),
    ]
    metrics = programme_pivot(_with_pic(selected), [*by, "pic"], further=extra_aggs)
    organisations = metrics.select(
        "*", "first.*", F.col("total_projects").alias("project_count")
    )
    return _select_report_columns(
        with_country_name(organisations, countries),
        [*by, *ORGANISATION_COLUMNS],
        in_order,
    )


def project_summary(
    selected: DataFrame,
    participations: DataFrame,
    projects: DataFrame,
    by: Sequence[str] = (),
    in_order: bool = False,
) -> DataFrame:
    """Summarise funding and countries per project acronym, for both the selection and the full consortium.

    Projects that share an acronym are merged into one row: the country lists cover all of them, but the details
    and funding come from the first. Use `project_summary_by_id` to report them separately.

    The selection is aggregated once, by project and country. A Bloom filter on its acronyms and ids then prunes
    unrelated participations during the scan, so shuffle size scales with the selection rather than the full
    table. The joins drop the few false positives.
    """
    selected_funding = materialise(
        selected.groupBy(*by, "project_acronym", "project_id", "country").agg(
            F.min(F.struct("row_id", "programme", "project_id")).alias("first"),
            positive_funding().alias("funding"),
        )
    )
    prefilter = BloomFilter(selected_funding, ["project_acronym", "project_id"]).narrow
    acronyms = (
        selected_funding.groupBy(*by, "project_acronym", "country")
        .agg(F.min("first").alias("first"))
        .repartition("project_acronym")
        .groupBy(*by, "project_acronym")
        .agg(
            F.min("first").alias("shown"),
            collect_ordered_list("country", "first.row_id").alias("matched"),
        )
        .withColumn(
            "matched_countries",
            F.when(F.col("project_acronym").isNotNull(), F.col("matched")),
        )
        .select(*by, "project_acronym", "shown.*", "matched_countries")
    )
    acronym_matches = prefilter(participations, "project_acronym")
    id_matches = prefilter(participations, "project_id")
    all_countries = collect_ordered_distinct(
        acronym_matches, ["project_acronym"], "country", "all_countries"
    )
    # Collect funding into a map keyed by selection, so project details are shuffled once rather than per selection.
    selection_key = F.struct(*by) if by else F.lit(0)
    details = (
        selected_funding.groupBy(*by, "project_id")
        .agg(sum_amounts("funding").alias("funding"))
        .groupBy("project_id")
        .agg(
            F.map_from_entries(
                F.collect_list(F.struct(selection_key, "funding"))
            ).alias("by_label")
        )
        .join(
            id_matches.groupBy("project_id").agg(
                positive_funding().alias("total_ec_contribution")
            ),
            "project_id",
        )
        .join(
            _select_project_details(unique_projects(prefilter(projects, "project_id"))),
            "project_id",
            "left",
        )
    )
    summary = join_skewed(
        acronyms.join(all_countries, "project_acronym", "left"),
        details,
        "project_id",
        "left",
    )
    summary = summary.withColumn(
        "country_ec_contribution", F.try_element_at("by_label", selection_key)
    )
    return _select_report_columns(summary, [*by, *_PROJECT_COLUMNS], in_order)


def project_summary_by_id(
    participations: DataFrame, projects: DataFrame, country_codes: Sequence[str]
) -> DataFrame:
    """Build the project report for `country_codes`, with one row per project id.

    As in `project_summary`, a Bloom filter prunes unrelated projects from both tables before the shuffle.
    """
    is_selected = F.col("country").isin(list(country_codes))
    project_ids = materialise(
        participations.filter(is_selected).select("project_id").distinct()
    )
    prefilter = BloomFilter(project_ids, ["project_id"]).narrow
    return (
        prefilter(participations, "project_id")
        .filter(F.col("project_id").isNotNull())
        .groupBy("project_id", "country")
        .agg(
            F.min(F.struct("row_id", "programme", "project_acronym")).alias("first"),
            positive_funding().alias("funding"),
        )
        .groupBy("project_id")
        .agg(
            F.min(F.when(is_selected, F.col("first"))).alias("shown"),
            sum_amounts(F.when(is_selected, F.col("funding"))).alias(
                "country_ec_contribution"
            ),
            sum_amounts("funding").alias("total_ec_contribution"),
            collect_ordered_list("country", "first.row_id").alias("all_countries"),
        )
        .filter(F.col("shown").isNotNull())
        .withColumn(
            "matched_countries",
            F.filter(
                "all_countries", lambda country: country.isin(list(country_codes))
            ),
        )
        .select("*", "shown.programme", "shown.project_acronym")
        .join(
            _select_project_details(unique_projects(prefilter(projects, "project_id"))),
            "project_id",
            "left",
        )
        .select(*_PROJECT_COLUMNS)
    )


def country_summary(
    selected: DataFrame,
    countries: DataFrame,
    by: Sequence[str] = (),
    in_order: bool = False,
    acronym_lists: bool = True,
) -> DataFrame:
    """Return each country's project counts and funding per programme and in total, with a list of its acronyms.

    The list is unbounded. If it would be too large for a single row, pass `acronym_lists=False` and get the
    same acronyms from `country_acronyms`.
    """
    keys = [*by, "country"]
    min_row_id = F.min("row_id").alias("row_id")
    summary = with_country_name(
        programme_pivot(selected, keys, further=[(min_row_id, min_row_id)]), countries
    )
    if acronym_lists:
        summary = summary.join(
            collect_ordered_distinct(
                selected, keys, "project_acronym", "project_acronyms"
            ),
            keys,
        )
    return _select_report_columns(
        summary,
        [*by, *(name for name in COUNTRY_COLUMNS if name in summary.columns)],
        in_order,
    )


def country_acronyms(participations: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per country and acronym, numbered in first-seen order."""
    keys = [*by, "country"]
    acronyms = first_seen(
        participations.filter(F.col("country").isNotNull()), keys, "project_acronym"
    )
    return with_position(acronyms, keys, ["first_row_id"]).select(
        *keys, "position", "project_acronym", "first_row_id"
    )


def with_links(
    reports: Mapping[str, DataFrame], base_urls: LinkBases
) -> dict[str, DataFrame]:
    """Replace ids with hyperlink formulas in the participation and project reports."""
    project_link = {
        "project_id": entity_link("project", F.col("project_id"), base_urls)
    }
    organisation_link = {"pic": entity_link("organisation", F.col("pic"), base_urls)}
    return {
        **reports,
        PARTICIPATION_REPORT: reports[PARTICIPATION_REPORT].withColumns(
            project_link | organisation_link
        ),
        PROJECT_REPORT: reports[PROJECT_REPORT].withColumns(project_link),
    }


def entity_links(
    participations: DataFrame, catalogue: DataFrame, base_urls: LinkBases
) -> DataFrame:
    """Return the URL and hyperlink formula for every organisation, project and topic."""
    ids_by_kind = {
        "organisation": participations.select(normalise_pic(F.col("organisation_id"))),
        "project": participations.select("project_id"),
        "topic": catalogue.select("topic_id"),
    }
    entity_id = F.col("entity")
    return union_all(
        ids.toDF("entity")
        .filter(entity_id.isNotNull())
        .distinct()
        .select(
            F.lit(kind).alias("kind"),
            entity_id.cast("string").alias("entity_id"),
            entity_url(kind, entity_id, base_urls).alias("url"),
            entity_link(kind, entity_id, base_urls).alias("formula"),
        )
        for kind, ids in ids_by_kind.items()
    )


def _select_report_columns(
    df: DataFrame, columns: Sequence[str], in_order: bool
) -> DataFrame:
    return (df.orderBy("row_id") if in_order else df).select(*columns)


def _with_pic(participations: DataFrame) -> DataFrame:
    return participations.withColumn("pic", normalise_pic(F.col("organisation_id")))


def _select_project_details(projects: DataFrame) -> DataFrame:
    renamed = projects.withColumnsRenamed(
        {"funding_scheme": "type_of_action", "row_id": "project_row_id"}
    )
    return renamed.select("project_id", "project_row_id", *_PROJECT_DETAIL_COLUMNS)
