"""Tests for raw feed page parsing and downstream jobs. The malformed pages are synthetic."""

import json
from collections import Counter, defaultdict
from datetime import UTC, date

import pytest
from grantloom.plans import calendars, calls
from grantloom.plans.sql import build_statement
from grantloom.sources import topic_feed
from tests import brute_force
from tests.building import (
    make_arrow_table,
    make_timestamp,
    make_feed_page,
    make_topic,
    write_tables,
)
from tests.comparing import assert_same, to_records, rows

JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    float: "number",
    bool: "boolean",
    type(None): "null",
}


def test_valid_pages_yield_topics_and_malformed_pages_are_quarantined(table):
    page = make_feed_page(
        [make_topic(1, make_timestamp(1)), make_topic(2, make_timestamp(1))]
    )
    truncated = [page[:-1], page[: page.index("}, {") + 1]]
    malformed = [
        *truncated,
        page + " x",
        page + "}",
        page + page,
        page.replace('"', "'"),
        "",
    ]
    malformed += [page + ',"x":1', page + ',"complete":true}', page + ",1]"]
    bodies = [
        page.replace('"ccm2Id": 1', '"ccm2Id": "one"'),
        make_feed_page([]),
        None,
        "null",
        f"[{page}]",
        "{}",
        *malformed,
    ]
    pages_df = topic_feed.parse_pages(
        table("feed_documents", [{"body": body} for body in bodies])
    )
    assert rows(
        topic_feed.explode_page_topics(pages_df), "doc_id", "position", "ccm2_id"
    ) == [(1, 0, None), (1, 1, 2)]
    reasons = [
        "no body",
        *["no list of topics"] * 3,
        *["not complete JSON"] * len(malformed),
    ]
    quarantined = rows(
        topic_feed.filter_unreadable_pages(pages_df), "doc_id", "reason", "body"
    )
    assert [row[1:] for row in quarantined] == list(zip(reasons, bodies[2:]))


def test_non_object_elements_do_not_affect_other_topics(table):
    body = '{"fundingData": {"GrantTenderObj": [{"ccm2Id": 1}, 7, null, [{"ccm2Id": 9}], "x", {"ccm2Id": 2}]}}'
    topics_df = topic_feed.read_topic_feed(table("feed_documents", [{"body": body}]))
    assert rows(topics_df, "position", "ccm2_id") == list(
        enumerate([1, None, None, None, None, 2])
    )


def test_key_profile_reports_schema_drift_and_nested_keys(spark, tmp_path):
    raw_topics = [
        '{"ccm2Id": 1, "ccm2Id": "1", "t\\u0061gs": [[true], {"a": null}, {"a": null}]}',
        '{"ccm2Id": 2.5}',
    ]
    pages = [
        f'{{"fundingData": {{"GrantTenderObj": [{topics_json}]}}}}'
        for topics_json in (raw_topics[1], ",".join(raw_topics))
    ]
    documents = [
        {"polled_at": make_timestamp(1), "body": body}
        for body in [pages[1][:-1], *pages, pages[0]]
    ]
    profile_df = calls.feed_key_profile(
        spark, write_tables(tmp_path, feed_documents=documents)
    ).drop("polled_at")
    assert rows(profile_df.filter("json_type != 'absent'")) == [
        ("ccm2Id", "number", 3, 0.75, 2),
        ("ccm2Id", "string", 1, 0.25, 3),
        ("tags", "array", 1, 0.25, 3),
        ("tags[]", "array", 1, 0.25, 3),
        ("tags[]", "object", 1, 0.25, 3),
        ("tags[].a", "null", 1, 0.25, 3),
        ("tags[][]", "boolean", 1, 0.25, 3),
    ]
    expected_absent = [
        (key, "absent", 4, 1, 2)
        for key in sorted(topic_feed.FEED_KEYS)
        if key != "ccm2Id"
    ]
    assert rows(profile_df.filter("json_type = 'absent'")) == expected_absent


def test_elements_and_values_preserve_json_types(spark, tmp_path):
    deeply_nested_json = '{"a":' * 40 + "[[]]" + "}" * 40
    raw_topics = [
        r'"{\"ccm2Id\":5}"',
        '{"ccm2Id": 1e999, "title": "1e999", "deadlineDatesLong": [7, "8", 9.5, true, null]}',
        '{"ccm2Id": 1, "ccm2Id": 2, "status": "Open", "topicActions": [{"abbreviation": "IA"}, 3]}',
        '["null"]',
        deeply_nested_json,
    ]
    body = f'{{"fundingData": {{"GrantTenderObj": [{",".join(raw_topics)}]}}}}'
    input_dir = write_tables(
        tmp_path, feed_documents=[{"polled_at": make_timestamp(1), "body": body}]
    )
    session = spark.newSession()
    assert rows(
        calls.read_topic_feed(session, input_dir),
        "position",
        "ccm2_id",
        "deadlines_ms",
        "topic_actions",
    )[:3] == [
        (0, None, None, None),
        (1, None, [7, None, None, None, None], None),
        (2, 2, None, [{"abbreviation": "IA"}, None]),
    ]
    profile = rows(
        calls.feed_key_profile(session, input_dir),
        "key_path",
        "json_type",
        "topic_count",
    )
    assert [row[1:] for row in profile if row[0] == "ccm2Id"] == [
        ("absent", 3),
        ("number", 2),
    ]
    assert [row[1] for row in profile if row[0] == "deadlineDatesLong[]"] == [
        "boolean",
        "null",
        "number",
        "string",
    ]
    assert {
        ("title", "string", 1),
        ("[]", "string", 1),
        (".".join("a" * 40) + "[]", "array", 1),
    } <= set(profile)


def test_feed_key_profile(spark, data_dir):
    def iter_path_types(value, path: str | None):
        if isinstance(value, dict):
            children = [
                (key if path is None else f"{path}.{key}", child)
                for key, child in value.items()
            ]
        else:
            children = (
                [(f"{path or ''}[]", child) for child in value]
                if isinstance(value, list)
                else []
            )
        for child_path, child in children:
            yield child_path, JSON_TYPES[type(child)]
            yield from iter_path_types(child, child_path)

    pages = {}
    doc_ids_by_key = defaultdict(list)
    topics_per_poll = Counter()
    bodies = {
        document["doc_id"]: document["body"]
        for document in brute_force.load(data_dir, "feed_documents")
    }
    for row in brute_force.feed_topics(data_dir):
        page = pages.setdefault(
            row["doc_id"], json.loads(bodies[row["doc_id"]], parse_int=float)
        )
        raw_topic = page["fundingData"]["GrantTenderObj"][row["position"]]
        topics_per_poll[row["polled_at"]] += 1
        for path_and_type in {
            *iter_path_types(raw_topic, None),
            *((key, "absent") for key in topic_feed.FEED_KEYS if key not in raw_topic),
        }:
            doc_ids_by_key[row["polled_at"], *path_and_type].append(row["doc_id"])
    expected = [
        (*key, len(doc_ids), len(doc_ids) / topics_per_poll[key[0]], min(doc_ids))
        for key, doc_ids in doc_ids_by_key.items()
    ]
    assert rows(calls.feed_key_profile(spark, data_dir)) == sorted(expected)


def test_read_topic_feed(spark, data_dir):
    topics = brute_force.feed_topics(data_dir)
    typed_topics = (
        make_arrow_table("feed_topics", topics).drop_columns("row_id").to_pylist()
    )
    assert_same(
        calls.read_topic_feed(spark, data_dir),
        [raw | typed for raw, typed in zip(topics, typed_topics)],
    )


def test_replay_archived_feed(spark, data_dir):
    expected = (
        brute_force.build_feed_database(data_dir)
        .sql(build_statement("catalogues"))
        .select("* EXCLUDE (row_id)")
    )
    assert_same(calls.replay_archived_feed(spark, data_dir), expected)


def get_latest_poll_date(data_dir: str) -> date:
    poll_timestamps = [
        document["polled_at"]
        for document in brute_force.load(data_dir, "feed_documents")
    ]
    return max(poll_timestamps, default=make_timestamp(1)).astimezone(UTC).date()


def test_calendar_job(spark, data_dir):
    expected = brute_force.build_feed_database(data_dir).sql(f"""
        WITH axis AS ({build_statement("calendar_axis")})
        SELECT calendar_year, '{get_latest_poll_date(data_dir):%Y%m%d}' AS run_date, count(*) AS bar_count,
               count(s2_date) AS marker_count, min(open_date) AS axis_start, max(close_date) AS axis_end,
               (SELECT count(*) FROM axis WHERE calendar_year = bars.calendar_year) AS month_count,
               (SELECT count(*) FROM axis WHERE calendar_year = bars.calendar_year AND year_divider) AS divider_count
        FROM ({build_statement("calendar_bars")}) bars
        GROUP BY bars.calendar_year""")
    assert_same(calendars.calendar_job(spark, data_dir), expected)


def test_calls_update_job(spark, data_dir, db):
    current_ids = {
        row["ccm2_id"]
        for row in to_records(
            brute_force.build_feed_database(data_dir).sql(
                build_statement("calls_catalogue")
            )
        )
    }
    saved_topics = rows(db.sql(build_statement("catalogues")), "polled_at", "ccm2_id")
    files = brute_force.load(data_dir, "catalogue_files")
    polled_at_by_file = {
        (row["folder"], row["file_name"], row["modified_at"]): row["polled_at"]
        for row in files
    }
    expected = []
    latest_poll_date = get_latest_poll_date(data_dir)
    for file_key in rows(
        db.sql(build_statement("compare_file_choice")),
        "folder",
        "latest_file",
        "modified_at",
    ):
        new_count = (
            len(
                current_ids
                - {
                    ccm2_id
                    for polled_at, ccm2_id in saved_topics
                    if polled_at == polled_at_by_file[file_key]
                }
            )
            if file_key[1]
            else None
        )
        expected.append(
            (
                *file_key[:2],
                len(current_ids),
                new_count,
                bool(new_count),
                latest_poll_date if new_count else None,
            )
        )
    assert rows(calls.calls_update_job(spark, data_dir)) == expected
