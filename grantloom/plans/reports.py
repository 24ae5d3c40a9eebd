"""Participation reports for a selection of countries."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from grantloom.functions.links import LinkBases
from grantloom.jobs.country_reports import (
    BUNDLE_DESCRIPTION,
    describe_bundle,
    run_country_reports,
    write_per_country_bundles,
)
from grantloom.jobs.sheets import read_sheet_rows, write_sheets
from grantloom.jobs.summaries import run_summary_upkeep
from grantloom.operators import countries, reports, requests, sketches
from grantloom.operators.catalogue import calls_catalogue
from grantloom.operators.countries import HOME_REGION
from grantloom.operators.relational import empty_table
from grantloom.scratch import new_scratch_path
from grantloom.sinks.folder import OutputFolder
from grantloom.sources.tables import Tables

RUN_DATE = date(2025, 9, 1)
MEMBERS_AND_ASSOCIATES = ("eu_members", "associated_countries")


def participation_report(
    spark: SparkSession, data_dir: str, tokens: Sequence[str] = HOME_REGION
) -> DataFrame:
    """Return the selected countries' participations, enriched with project details."""
    tables = Tables(spark, data_dir)
    return reports.participation_report(
        tables.selected(tokens), tables["projects"], tables["countries"]
    )


def organisation_summary(
    spark: SparkSession, data_dir: str, tokens: Sequence[str] = HOME_REGION
) -> DataFrame:
    """Summarise projects and funding per programme for each organisation in the selected countries."""
    tables = Tables(spark, data_dir)
    return reports.organisation_summary(tables.selected(tokens), tables["countries"])


def project_summary(
    spark: SparkSession, data_dir: str, tokens: Sequence[str] = HOME_REGION
) -> DataFrame:
    """Summarise the selected countries' projects by acronym, with funding and all participating countries."""
    tables = Tables(spark, data_dir)
    return reports.project_summary(
        tables.selected(tokens), tables.curated(), tables["projects"]
    )


def project_summary_by_id(
    spark: SparkSession, data_dir: str, tokens: Sequence[str] = ("eu_members",)
) -> DataFrame:
    """Summarise the selected countries' projects by id, so that projects sharing an acronym are not merged."""
    tables = Tables(spark, data_dir)
    return reports.project_summary_by_id(
        tables.curated(), tables["projects"], tables.country_codes(tokens)
    )


def country_summary(
    spark: SparkSession, data_dir: str, tokens: Sequence[str] = HOME_REGION
) -> DataFrame:
    """Summarise each selected country's acronyms, projects and funding, per programme and in total."""
    tables = Tables(spark, data_dir)
    return reports.country_summary(tables.selected(tokens), tables["countries"])


def country_acronyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's project acronyms in first-seen order, one per row."""
    return reports.country_acronyms(Tables(spark, data_dir)["participations"])


def entity_links(
    spark: SparkSession, data_dir: str, bases: LinkBases = LinkBases()
) -> DataFrame:
    """Build the spreadsheet hyperlink for each organisation, project and current topic."""
    tables = Tables(spark, data_dir)
    return reports.entity_links(
        tables["participations"], calls_catalogue(tables["feed_topics"]), bases
    )


def country_report_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_date: date = RUN_DATE,
    **options
) -> DataFrame:
    """Load newer exports, write the home country's four reports, and return a summary of the output.

    `options` are passed to `run_country_reports`: tokens, new_only, local, force and style.
    """
    output = output or new_scratch_path(spark, "country-reports")
    bundle = run_country_reports(Tables(spark, data_dir), output, run_date, **options)
    return describe_bundle(bundle) if bundle else empty_table(spark, BUNDLE_DESCRIPTION)


def local_report_bundle(
    spark: SparkSession, data_dir: str, output: str | None = None, **options
) -> DataFrame:
    """Write the four reports for member and associated countries from stored data, and return a summary."""
    return country_report_job(
        spark, data_dir, output, tokens=MEMBERS_AND_ASSOCIATES, local=True, **options
    )


def summary_upkeep_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokens: Sequence[str] = MEMBERS_AND_ASSOCIATES,
) -> DataFrame:
    """Update the organisation and country summaries in weekly increments, and return their change log."""
    return run_summary_upkeep(
        Tables(spark, data_dir), output or new_scratch_path(spark, "upkeep"), tokens
    ).log()


def per_country_bundles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the four reports separately for each country, and return a summary of the output."""
    tables = Tables(spark, data_dir)
    output = output or new_scratch_path(spark, "country-bundles")
    bundles = write_per_country_bundles(
        tables.curated(), tables["projects"], tables["countries"], output
    )
    return describe_bundle(
        bundles, ["selection"], "total_ec_contribution"
    ).withColumnRenamed("selection", "country")


def export_report_sheets(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokens: Sequence[str] = HOME_REGION,
) -> DataFrame:
    """Write the four reports and the catalogue as CSV sheets in first-seen order, and return the rows written."""
    return read_sheet_rows(
        write_sheets(
            Tables(spark, data_dir), tokens, output or new_scratch_path(spark, "sheets")
        )
    )


def resolve_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each report request's tokens and expand them into country codes."""
    tables = Tables(spark, data_dir)
    requests_df = tables["report_requests"].select("request_id", "tokens")
    return countries.resolve_countries(
        requests_df, tables["countries"], tables["country_sets"]
    ).drop("tokens")


def request_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact row, project and organisation counts and total funding for each valid report request."""
    return requests.request_totals(
        resolve_countries(spark, data_dir), Tables(spark, data_dir).curated()
    )


def approx_distinct_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a sketch per country and programme, then use the sketches to estimate each request's distinct counts."""
    folder = OutputFolder(spark, output or new_scratch_path(spark, "country-sketches"))
    folder.commit(
        {
            "sketches": sketches.country_sketches(
                Tables(spark, data_dir)["participations"]
            )
        }
    )
    return sketches.estimate_request_totals(
        resolve_countries(spark, data_dir), folder.read("sketches")
    )
