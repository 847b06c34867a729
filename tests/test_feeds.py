"""Feed parsing rules on hand-made response bodies (all bodies here are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

import pytest

from seriesbay.operators import feeds as ops
from seriesbay.schemas import FEED_PAYLOADS

H = "DATE,SERIES,VALUE\n"
R = "31 Jan 2024,A,5.25\n"
THE_ROW = ("A", dt.date(2024, 1, 31), Decimal("5.25000000"))
LANDED = dt.datetime(2025, 1, 1)

CASES = {
    "plain": (H + R, [THE_ROW]),
    "bom_notes_crlf": ("\ufeffNotes\r\n\r\n" + H.replace("\n", "\r\n") + R.replace("\n", "\r\n"), [THE_ROW]),
    "reordered_extra": ("value, Series ,date,x\n5.25,A,31 Jan 2024,y", [THE_ROW]),
    "unknown_names": ("when,code,obs\n" + R, [THE_ROW]),
    "no_header": ("31 Dec 2023,A,5\n" + R, [THE_ROW]),
    "missing_values": (H + R + "29 Feb 2024,A,..\n31 Mar 2024,A,n/a\n30 Apr 2024,A,NA\n31 May 2024,A,\n30 Jun 2024,A,\"1,234\"\n", [THE_ROW]),
    "long_and_short": (H + R + "29 Feb 2024,A,1,x\n31 Mar 2024,A", [THE_ROW]),
    "short_but_complete": ("DATE,SERIES,VALUE,NOTE\n" + R, [THE_ROW]),
    "all_day_first": (H + "02/03/2024,A,1", [("A", dt.date(2024, 3, 2), Decimal("1.00000000"))]),
    "mixed_dates": (H + R + "02/03/2024,A,1", [THE_ROW]),
    "header_only": (H, []),
    "empty": ("", []),
    "lower_case_month": (H + "2 feb 2024,A,7", [("A", dt.date(2024, 2, 2), Decimal("7.00000000"))]),
}

SHAPE_ERRORS = {
    "two_columns": "DATE,A\n31 Jan 2024,5.25",
    "note_as_header": "Series values, updated daily\n" + H + R,
    "header_too_late": "note\n" * 200 + H + R,
    "late_tag": "x" * 2000 + "<html>",
}

HTML = {"block_page": "  <!DOCTYPE html><html></html>", "header_tag": "<header>", "upper": "\n<HTML>"}


def _payloads(spark, bodies: dict[str, str | None], attempts: dict[str, int] | None = None):
    rows = [(rid, (attempts or {}).get(rid, 1), 1, LANDED, body) for rid, body in bodies.items()]
    return spark.createDataFrame(rows, FEED_PAYLOADS)


def test_parse_cases(spark):
    profiles = ops.profile_attempts(_payloads(spark, {k: v[0] for k, v in CASES.items()}))
    got = {}
    for r in ops.parsed_observations(profiles).collect():
        got.setdefault(r.request_id, []).append((r.series_id, r.date_id, r.value))
    for name, (_, expected) in CASES.items():
        assert sorted(got.get(name, [])) == sorted(expected), name


def test_shape_errors_and_html(spark):
    bodies = {**SHAPE_ERRORS, **HTML, "null_body": None}
    outcomes = {r.request_id: r.outcome for r in ops.profile_attempts(_payloads(spark, bodies)).collect()}
    for name in SHAPE_ERRORS:
        assert outcomes[name] == "shape", name
    for name in HTML:
        assert outcomes[name] == "html", name
    assert outcomes["null_body"] == "usable"


def test_first_good_payload(spark):
    rows = [
        ("r1", 1, 1, LANDED, HTML["block_page"]),
        ("r1", 2, 1, LANDED, SHAPE_ERRORS["two_columns"]),
        ("r1", 3, 1, LANDED, H + R),
        ("r2", 1, 1, LANDED, H),
        ("r2", 2, 1, LANDED, H + R),
        ("r3", 1, 1, LANDED, SHAPE_ERRORS["two_columns"]),
        ("r3", 2, 1, LANDED, HTML["block_page"]),
        ("r3", 2, 1, LANDED, HTML["block_page"]),
    ]
    profiles = ops.profile_attempts(spark.createDataFrame(rows, FEED_PAYLOADS))
    status = {r.request_id: (r.chosen_attempt, r.outcome, r.last_error) for r in ops.first_good_payload(profiles).collect()}
    assert status == {"r1": (3, "ok", None), "r2": (1, "ok", None), "r3": (None, "failed", "html")}
    parsed = ops.parsed_observations(profiles).collect()
    assert [(r.request_id, r.attempt, r.line_no) for r in parsed] == [("r1", 3, 2)]


def test_csv_fields_and_profile(spark):
    body = 'DATE,SERIES,VALUE\n31 Jan 2024,A,"1,5"\n31 Jan 2024,"say ""hi""",2\n,,\n'
    profiles = ops.profile_attempts(_payloads(spark, {"q": body}))
    rows = ops.data_row_fields(profiles).orderBy("line_no").collect()
    assert [r.fields for r in rows] == [
        ["31 Jan 2024", "A", "1,5"],
        ["31 Jan 2024", 'say "hi"', "2"],
        [None, None, None],
    ]
    prof = ops.payload_profile(profiles).collect()[0]
    assert (prof.clean_lines, prof.header_line, prof.resolved_by, prof.data_rows) == (4, 1, "name", 3)


@pytest.mark.parametrize(
    "text,expected",
    [
        ("  <!doctype html>", True),
        ("<Head>", True),
        ("x" * 1996 + "<html>", False),
        ("x" * 1995 + "<html>", True),
        ("", False),
        ("DATE,SERIES,VALUE", False),
    ],
)
def test_is_html(spark, text, expected):
    profiles = ops.profile_attempts(_payloads(spark, {"h": text}))
    assert profiles.collect()[0].is_html is expected


def test_fields_of_hard_lines(spark):
    """Unclosed quotes, thousands of doubled quotes and very long lines; all lines are made up."""
    from seriesbay.functions.feeds import csv_fields

    quoted = '"' + 'say ""x"", ' * 5000 + '"'
    lines = {
        'a,"b,c': ["a", '"b,c'],
        'a,"b""c,d",,"",e': ["a", 'b"c,d', None, None, "e"],
        f"1,{quoted},2": ["1", quoted[1:-1].replace('""', '"'), "2"],
        '{"error": "' + "x" * 200_000 + '"}': ['{"error": "' + "x" * 200_000 + '"}'],
        '"q",' * 20_000: ["q"] * 20_000 + [None],
        "": [None],
    }
    rows = spark.createDataFrame([(line,) for line in lines], "line string")
    found = {r.line: r.fields for r in rows.select("line", csv_fields(rows.line).alias("fields")).collect()}
    assert found == lines


def test_bodies_stay_in_the_task_that_reads_them(spark, sf001):
    from seriesbay.plans import feeds

    for job in (feeds.html_reject, feeds.payload_preview, feeds.header_locate, feeds.column_resolve, feeds.first_good_payload, feeds.run_summary, feeds.payload_profile):
        plan = job(spark, sf001)._jdf.queryExecution().optimizedPlan()
        exchanged = [line for line in plan.toString().splitlines() if "Aggregate" in line]
        assert exchanged and not any(re.search(r"\b(body|lines)#", line) for line in exchanged), job.__name__
