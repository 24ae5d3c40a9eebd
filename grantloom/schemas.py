"""Input table schemas and shared domain constants."""

AMOUNT_TYPE = "decimal(20,2)"
TOTAL_TYPE = "decimal(30,2)"

# Funding programmes, oldest first, mapped to their column prefix in reports.
PROGRAMMES = {"FP7": "fp7", "H2020": "h2020", "HORIZON": "heu"}
CURRENT_PROGRAMME = "HORIZON"

COORDINATOR_ROLE = "coordinator"
MONEY_COLUMNS = ("ec_contribution", "net_ec_contribution", "total_cost")

TABLES = {
    "participations": """
        row_id bigint, source_id bigint, programme string, project_id bigint, project_acronym string,
        organisation_id bigint, org_name string, short_name string, country string, activity_type string,
        sme string, partner_order int, partner_role string,
        ec_contribution string, net_ec_contribution string, total_cost string""",
    "projects": """
        row_id bigint, source_id bigint, programme string, project_id bigint, title string,
        funding_scheme string, sub_call string, ec_signature_date date, start_date date, end_date date""",
    "export_archives": "check_id bigint, source_id bigint, programme string, landed_at timestamp, content binary",
    "release_feeds": "check_id bigint, source_id bigint, programme string, checked_at timestamp, rss string",
    "stored_versions": "load_seq bigint, source_id bigint, version_text string",
    "feed_topics": """
        row_id bigint, polled_at timestamp, ccm2_id bigint, topic_identifier string, title string,
        call_identifier string, call_title string, planned_opening_ms bigint, publication_ms bigint,
        deadlines_ms array<bigint>, programme_division array<struct<abbreviation:string,description:string>>,
        topic_actions array<struct<abbreviation:string>>, status struct<abbreviation:string>,
        submission_procedure struct<abbreviation:string>""",
    "feed_documents": "doc_id bigint, polled_at timestamp, body string",
    "catalogue_files": "file_id bigint, folder string, file_name string, modified_at timestamp, polled_at timestamp",
    "catalogue_workbooks": "file_id bigint, content binary",
    "report_requests": "request_id bigint, requested_at timestamp, tokens array<string>",
    "countries": "country string, country_name string",
    "country_sets": "set_name string, country string",
    "call_clusters": "cluster_code string, cluster_name string, parent_name string, colour string",
}
