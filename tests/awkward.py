"""Small random input tables with low-cardinality values, so nulls, ties, duplicates and orphaned IDs are common.

All names, feeds and corrupt files here are synthetic test data.
"""

import random
from datetime import date, datetime, timedelta
from itertools import product

from grantloom.schemas import PROGRAMMES
from grantloom.sources.exports import ORGANISATION_SHEET, PROJECT_SHEET, SheetLayout
from tests.building import (
    make_timestamp,
    epoch_ms,
    make_feed_page,
    make_rss_feed,
    make_topic,
    workbook,
    make_zip,
)

COUNTRIES = (
    "NZ",
    "NZ",
    "UK",
    "UK",
    "DE",
    "DE",
    "FR",
    "FJ",
    "WS",
    "GB",
    "nz",
    "uk",
    "NZ ",
    "EL",
    "NA",
    "",
)
VALID_AMOUNTS = (
    "100",
    "100",
    "2500.5",
    " 40 ",
    "0",
    "-20",
    "-2.005",
    "0.004",
    ".75",
    "1.5E5",
)
AMOUNTS = (*VALID_AMOUNTS, "12,50", "NaN", "", "1e30")
NAMES = (
    "Uni A",
    " uni  a",
    "Uni\nB",
    "Uni Ab",
    "Unia",
    "Lab Öst",
    "lab ost",
    "Школа",
    "ШКОЛЫ",
    '"Q", Ltd',
    " ",
    "X",
)
TITLES = (
    "Solar power storage",
    "Rail power lines",
    "Care for rare diseases",
    "Rare solar storms",
    "",
    "?!",
)
CALLS = [
    *map(
        "".join,
        product(
            ["HORIZON-"],
            ["CL5", "RAIL", "HLTH", "cl5"],
            ["-2024", "-2025"],
            ["", "-01", "-é"],
        ),
    ),
    *("H2020-AB-2019-1", "HORIZON-NOYEAR", "HORIZON-JU-SNS-2024-2026-02", ""),
]
DAYS = [
    date(2019, 12, 31),
    date(2020, 1, 1),
    date(2020, 2, 29),
    date(2020, 3, 31),
    date(2025, 9, 1),
    date(2026, 7, 15),
]
INSTANTS = [
    epoch_ms(day) + offset_ms
    for day in ("2024-11-01", "2025-01-01", "2025-01-08", "2025-04-09", "2026-02-01")
    for offset_ms in (-1, 0)
]
POLLS = [
    make_timestamp(1),
    make_timestamp(2, 1),
    make_timestamp(2, 23),
    make_timestamp(5),
    make_timestamp(9, 20),
]
RELEASES = [
    f"Wed, {day} May 2025 {time}"
    for day in (13, 14, 15)
    for time in ("00:30:00 +0200", "23:30:00 -0330")
]
VERSIONS = (
    "2025-05-14 00:30:00 +0200",
    " 2025-05-13 22:30:00 +0000\n",
    "2025-05-16 01:00:00 +1200",
    "none",
)
FILE_NAMES = [
    "HE_calls_2025-04-08.xlsx",
    "HE_calls_b.xlsx",
    "HE_calls_new.xlsx",
    "~$HE_calls.xlsx",
    "he_calls.xlsx",
]
ID_CELLS = (1, 2, 3, "3.0", "pending", 2.5)
DATE_CELLS = (44927, 44927.75, "44927", "2023-01-31", "2023-02-30", "1/2/23")
CELLS = {
    **dict.fromkeys(["id", "projectID", "organisationID"], ID_CELLS),
    **dict.fromkeys(["startDate", "endDate"], DATE_CELLS),
    "country": COUNTRIES,
    "ecContribution": (*AMOUNTS, 9.125),
}


class EdgeCaseTables:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def draw(self) -> dict[str, list[dict]]:
        topics = [self.listing(polled_at) for polled_at in POLLS for _ in range(80)]
        unchanged_topics = [
            row | {"polled_at": make_timestamp(6)}
            for row in topics
            if row["polled_at"] == make_timestamp(5)
        ][:30]
        non_thematic_topics = [make_topic(1, make_timestamp(7), programme_division=[])]
        checks = [self.check() for _ in range(50)]
        unrecorded_check = self.check() | {"source_id": 99}
        downloads = [
            (check_id, check)
            for check_id, check in enumerate([*checks, unrecorded_check], 1)
            if check_id % 4
        ]
        files = [
            self.file(folder_id, name)
            for folder_id in range(20)
            for name in self.random.sample(FILE_NAMES, 2)
        ]
        return {
            "participations": self.with_copies(
                [self.participation() for _ in range(330)]
            ),
            "projects": self.with_copies([self.project() for _ in range(130)]),
            "release_feeds": checks,
            "export_archives": [self.archive(*download) for download in downloads],
            "stored_versions": self.with_copies(
                [self.stored_version(load_seq) for load_seq in range(16)]
            ),
            "feed_topics": self.with_copies(
                topics + unchanged_topics + non_thematic_topics
            ),
            "feed_documents": self.with_copies(
                [
                    self.document(self.pick(make_timestamp(10), make_timestamp(11, 20)))
                    for _ in range(30)
                ]
            ),
            "catalogue_files": files,
            "report_requests": self.with_copies(
                [self.request(request_id) for request_id in range(50)]
            ),
        }

    def pick(self, *values):
        return self.random.choice(values)

    def maybe(self, *values):
        return None if self.random.random() < 0.12 else self.pick(*values)

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + rows[::7]
        return self.random.sample(rows, len(rows))

    def participation(self) -> dict:
        organisation_id = self.maybe(1, 1, 1, *range(1, 60))
        return {
            "source_id": self.pick(*range(1, 9)),
            "programme": self.pick(*PROGRAMMES),
            "project_id": self.maybe(*[1] * 24, *range(1, 90)),
            "project_acronym": self.maybe("A", "a", "", *map(str, range(60))),
            "organisation_id": organisation_id,
            "org_name": self.maybe(
                *NAMES, *([f"Body {organisation_id}"] * 20 if organisation_id else [])
            ),
            "short_name": self.maybe("U", ""),
            "country": self.maybe(*COUNTRIES),
            "activity_type": self.maybe("HES", "PRC", "REC"),
            "sme": self.maybe("true", "false", "True"),
            "partner_order": self.maybe(1, 2),
            "partner_role": self.maybe("coordinator", "participant"),
            "ec_contribution": self.maybe(*AMOUNTS),
            "net_ec_contribution": self.maybe("1", "1", "1", "n/a"),
            "total_cost": self.maybe(*VALID_AMOUNTS),
        }

    def project(self) -> dict:
        return {
            "source_id": self.pick(*range(2, 10)),
            "programme": self.pick(*PROGRAMMES),
            "project_id": self.maybe(*range(1, 95)),
            "title": self.maybe(*TITLES),
            "funding_scheme": self.maybe("RIA", "CSA"),
            "sub_call": self.maybe(*CALLS),
            **{
                name: self.maybe(*DAYS)
                for name in ("ec_signature_date", "start_date", "end_date")
            },
        }

    def listing(self, polled_at: datetime) -> dict:
        """Generate a topic listing. About half use default values, so some topics are unchanged between polls."""
        ccm2_id = self.maybe(*range(1, 20 + 2 * polled_at.day))
        if self.pick(True, False):
            return make_topic(ccm2_id, polled_at)
        return {
            "polled_at": polled_at,
            "ccm2_id": ccm2_id,
            "topic_identifier": self.maybe("T-1", "t-1", "T-Ü"),
            "title": self.maybe(*TITLES),
            "call_identifier": self.maybe(*CALLS),
            "call_title": self.maybe('Call "x"\n'),
            "planned_opening_ms": self.maybe(*INSTANTS[:6]),
            "publication_ms": self.maybe(-1, *INSTANTS),
            "deadlines_ms": self.maybe(
                [self.maybe(*INSTANTS[2:]) for _ in range(self.pick(0, 1, 1, 2, 2, 3))]
            ),
            "programme_division": self.maybe(
                [self.division() for _ in range(self.pick(0, 1, 1, 2, 2, 2, 2, 3))]
            ),
            "topic_actions": self.maybe(
                [self.coded("RIA", "IA") for _ in range(self.pick(0, 1, 1, 2))]
            ),
            "status": self.coded("Open", "Forthcoming", "Closed"),
            "submission_procedure": self.coded("two-stage"),
        }

    def coded(self, *codes: str) -> dict | None:
        return self.maybe({"abbreviation": self.maybe(*codes)})

    def division(self) -> dict | None:
        code = self.maybe(
            "HORIZON.2.5", "HORIZON.2.5", "HORIZON.2.5.1", "x HORIZON-2", "HORIZON.1.2"
        )
        return self.maybe(
            {"abbreviation": code, "description": self.maybe("Power", "Énergie")}
        )

    def document(self, polled_at: datetime) -> dict:
        listings = [self.listing(polled_at) for _ in range(self.pick(0, 8, 15))]
        page = make_feed_page(
            listings, indent=self.pick(None, 2), ensure_ascii=self.pick(True, False)
        )
        return {
            "polled_at": polled_at,
            "body": self.maybe(*[page] * 12, page[:-2], page + "}", "<html>", "{}"),
        }

    def check(self) -> dict:
        feed = make_rss_feed(
            *(
                self.pick(*RELEASES * 2, "soon")
                for _ in range(self.pick(0, 1, 1, 2, 2, 3))
            )
        )
        return {
            "source_id": self.pick(*range(3, 12)),
            "programme": self.pick(*PROGRAMMES),
            "checked_at": make_timestamp(self.pick(1, 2), self.pick(0, 23.5)),
            "rss": self.maybe(*[feed] * 9, feed[:-9]),
        }

    def sheet(self, layout: SheetLayout) -> bytes:
        headers = self.random.sample([*layout.columns, "extra"], len(layout.columns))
        choices = [CELLS.get(header, ("NA", " x ", "", 7)) for header in headers]
        return workbook(
            headers,
            *(
                [self.maybe(*values) for values in choices]
                for _ in range(self.pick(0, 3, 6))
            ),
        )

    def archive(self, check_id: int, check: dict) -> dict:
        members = {
            "old/": b"",
            "old/organization.xlsx": b"an earlier member with the same base name",
            "organization.xlsx": self.sheet(ORGANISATION_SHEET),
            "a/b/project.xlsx": self.sheet(PROJECT_SHEET),
        }
        members.pop(
            self.pick(*[None] * 12, "organization.xlsx", "a/b/project.xlsx"), None
        )
        content = make_zip(members)
        return {
            "check_id": check_id,
            "source_id": check["source_id"],
            "programme": check["programme"],
            "landed_at": check["checked_at"]
            + timedelta(minutes=self.pick(-1, 0, 30, 60, 61)),
            "content": self.pick(*[content] * 12, content[:-30], b"<html>busy</html>"),
        }

    def stored_version(self, load_seq: int) -> dict:
        return {
            "load_seq": load_seq,
            "source_id": self.pick(*range(1, 11), 13),
            "version_text": self.maybe(*VERSIONS),
        }

    def file(self, folder_id: int, name: str) -> dict:
        timestamps = {
            "modified_at": make_timestamp(self.pick(1, 2)),
            "polled_at": self.maybe(*POLLS, make_timestamp(30)),
        }
        return {"folder": f"new/{folder_id}", "file_name": name, **timestamps}

    def request(self, request_id: int) -> dict:
        valid_tokens = (
            "NZ",
            "nz",
            "GB",
            "uk",
            "XK",
            "DE",
            "pacific",
            "eu_members",
            "associated_countries",
        )
        tokens = [
            self.pick(*valid_tokens * 3, "Pacific", " NZ", "WS", None)
            for _ in range(self.pick(0, 1, 2, 3))
        ]
        return {
            "request_id": request_id,
            "requested_at": make_timestamp(self.pick(1, 2, 3)),
            "tokens": self.maybe(tokens),
        }
