"""Feed jobs against a plain-Python parser of the same rules, over every landed body of a table set.

The Python version works on one body at a time with ordinary string methods; it is slow and
only meant for checking the Spark jobs on small tables.
"""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pytest

from seriesbay.plans import feeds
from seriesbay.sources.tables import read_table

NAMES = ("DATE", "SERIES", "VALUE")
NUMBER = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
PRIMARY = re.compile(r"^[0-9]{1,2}\s+[A-Za-z]{3}\s+[0-9]{4}$")
FALLBACKS = ("%d/%m/%Y", "%d/%b/%Y", "%d-%b-%Y", "%d %B %Y", "%Y-%m-%d")
FALLBACK_SHAPES = (
    r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$",
    r"^[0-9]{1,2}/[A-Za-z]{3}/[0-9]{4}$",
    r"^[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}$",
    r"^[0-9]{1,2} [A-Za-z]+ [0-9]{4}$",
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$",
)


LINE_END = re.compile("\r\n|[\n\r\v\f\x1c\x1d\x1e\x85\u2028\u2029]")


def is_html(body):
    """A doctype leads the text, or the first html or head tag begins and ends in its first 2,000 characters."""
    page = re.sub(r"\A\s+", "", body or "")
    tag = re.search("<h(tml|ead)", page, re.IGNORECASE)
    return bool(re.match("<!doctype", page, re.IGNORECASE)) or (tag is not None and tag.end() <= 2000)


def clean_lines(body):
    """What lies between line ends, if anything visible does, without marks around it or blanks behind it."""
    shown = filter(re.compile(r"\S").search, LINE_END.split(body))
    return [re.fullmatch("(?s)\ufeff*(.*?)\ufeff*", line)[1].rstrip() for line in shown]


def header_index(lines):
    """The best candidate of the first 200 lines: all three names first, then two commas, then any line."""

    def rank(line):
        names = sum(name in line.upper().replace(" ", "") for name in NAMES)
        commas = line.count(",")
        return 0 if names == 3 and commas else 1 if commas > 1 else 2

    ranks = list(map(rank, lines[:200]))
    return ranks.index(min(ranks))


def fields(line):
    out, cur, quoted = [], [], False
    for ch in line:
        if ch == '"':
            quoted = not quoted
        if ch == "," and not quoted:
            out.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    out.append("".join(cur))
    result = []
    for f in out:
        if len(f) >= 2 and f.startswith('"') and f.endswith('"'):
            f = f[1:-1].replace('""', '"')
        result.append(f or None)
    return result


def resolve(header_fields):
    names = [(f or "").strip().upper() for f in header_fields]
    if all(n in names for n in NAMES):
        return tuple(names.index(n) + 1 for n in NAMES) + ("name",)
    if len(header_fields) >= 3:
        return (1, 2, 3, "position")
    return (None, None, None, "shape_error")


def primary_date(text):
    if text is None or not PRIMARY.match(text):
        return None
    try:
        return dt.datetime.strptime(" ".join(text.split()), "%d %b %Y").date()
    except ValueError:
        return None


def fallback_date(text):
    if text is None:
        return None
    for fmt, shape in zip(FALLBACKS, FALLBACK_SHAPES):
        if re.match(shape, text):
            try:
                return dt.datetime.strptime(text, fmt).date()
            except ValueError:
                continue
    return None


def value(text):
    if text is None or not NUMBER.match(text):
        return None
    try:
        v = Decimal(text).quantize(Decimal("1e-8"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return v if abs(v) < Decimal(10) ** 12 else None


def parse(body):
    """(outcome, header_line, resolution, rows) of one body; rows are (line_no, fields, series, date, value)."""
    if is_html(body):
        return "html", None, None, []
    lines = clean_lines(body) if body is not None else []
    if not lines:
        return "usable", None, None, []
    h = header_index(lines)
    header = fields(lines[h])
    res = resolve(header)
    rows = []
    for j in range(h + 1, len(lines)):
        f = fields(lines[j])
        if len(f) <= len(header):
            rows.append((j + 1, f + [None] * (len(header) - len(f))))
    if res[3] == "shape_error":
        return "shape", h + 1, res, [(n, f, None, None, None) for n, f in rows]
    d, s, v = res[:3]

    def text(f, pos):
        return None if f[pos - 1] is None else f[pos - 1].strip()

    primary = any(primary_date(text(f, d)) is not None for _, f in rows)
    typed = []
    for n, f in rows:
        series = text(f, s) or None
        date = primary_date(text(f, d)) if primary else fallback_date(text(f, d))
        typed.append((n, f, series, date, value(text(f, v))))
    return "usable", h + 1, res, typed


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def landed(request, spark, data_root):
    tables_dir = f"{data_root}/{request.param}"
    payloads = read_table(spark, tables_dir, "feed_payloads").dropDuplicates(["request_id", "attempt"]).collect()
    parsed = {(p.request_id, p.attempt): parse(p.body) for p in payloads}
    return tables_dir, payloads, parsed


def test_resolution_and_rows(spark, landed):
    tables_dir, _, parsed = landed
    resolved = {(r.request_id, r.attempt): (r.date_pos, r.series_pos, r.value_pos, r.resolved_by) for r in feeds.column_resolve(spark, tables_dir).collect()}
    assert resolved == {k: v[2] for k, v in parsed.items() if v[2] is not None}
    headers = {(r.request_id, r.attempt): r.header_line for r in feeds.header_locate(spark, tables_dir).collect()}
    assert headers == {k: v[1] for k, v in parsed.items() if v[1] is not None}
    rows = Counter((r.request_id, r.attempt, r.line_no, tuple(r.fields)) for r in feeds.csv_rows(spark, tables_dir).collect())
    assert rows == Counter((k[0], k[1], n, tuple(f)) for k, v in parsed.items() for n, f, *_ in v[3])


def test_typed_rows(spark, landed):
    tables_dir, _, parsed = landed
    got = Counter(
        (r.request_id, r.attempt, r.line_no, r.series_id, r.date_id, r.value)
        for r in feeds.observation_project(spark, tables_dir).collect()
    )
    want = Counter(
        (k[0], k[1], n, s, d, v) for k, p in parsed.items() if p[0] == "usable" and p[2] is not None for n, _, s, d, v in p[3]
    )
    assert got == want


def test_attempt_choice_and_parse(spark, landed):
    tables_dir, _, parsed = landed
    by_request = {}
    for (rid, att), p in parsed.items():
        by_request.setdefault(rid, []).append((att, p[0]))
    want_status, want_rows = {}, Counter()
    for rid, attempts in by_request.items():
        attempts.sort()
        usable = [a for a, o in attempts if o == "usable"]
        if usable:
            want_status[rid] = (usable[0], "ok", None)
            for n, _, s, d, v in parsed[(rid, usable[0])][3]:
                if s is not None and d is not None and v is not None:
                    want_rows[(rid, usable[0], n, s, d, v)] += 1
        else:
            want_status[rid] = (None, "failed", attempts[-1][1])
    got_status = {r.request_id: (r.chosen_attempt, r.outcome, r.last_error) for r in feeds.first_good_payload(spark, tables_dir).collect()}
    assert got_status == want_status
    got_rows = Counter(
        (r.request_id, r.attempt, r.line_no, r.series_id, r.date_id, r.value) for r in feeds.feed_parse(spark, tables_dir).collect()
    )
    assert got_rows == want_rows


def _chosen(parsed):
    by_request = {}
    for (rid, att), p in parsed.items():
        by_request.setdefault(rid, []).append((att, p[0]))
    return {rid: min((a for a, o in atts if o == "usable"), default=None) for rid, atts in by_request.items()}


def test_profile_quarantine_and_summaries(spark, landed):
    tables_dir, payloads, parsed = landed
    bodies = {(p.request_id, p.attempt): p for p in payloads}
    profile = {
        (r.request_id, r.attempt): (r.is_html, r.clean_lines, r.header_line, r.resolved_by, r.data_rows)
        for r in feeds.payload_profile(spark, tables_dir).collect()
    }
    want_profile = {}
    for k, p in parsed.items():
        body = bodies[k].body
        lines = clean_lines(body) if body is not None else []
        has_header = p[1] is not None
        want_profile[k] = (
            is_html(body),
            len(lines),
            p[1],
            p[2][3] if has_header else None,
            len(p[3]) if has_header else None,
        )
    assert profile == want_profile

    quarantined = {(r.request_id, r.attempt): (r.reason, r.preview) for r in feeds.payload_quarantine(spark, tables_dir).collect()}
    want_q = {
        k: (p[0], bodies[k].body[:200].replace("\n", " "))
        for k, p in parsed.items()
        if p[0] != "usable"
    }
    assert quarantined == want_q

    requests = read_table(spark, tables_dir, "feed_requests").collect()
    chosen = _chosen(parsed)
    returned = {}
    for rid, att in chosen.items():
        if att is not None:
            returned[rid] = {s for _, _, s, d, v in parsed[(rid, att)][3] if s is not None and d is not None and v is not None}
    want_cov = {}
    for r in requests:
        if chosen.get(r.request_id) is not None:
            asked = {c for c in r.series_codes if c is not None}
            got = returned[r.request_id]
            want_cov[r.request_id] = (len(asked), len(got), sorted(asked - got), sorted(got - asked))
    coverage = {
        r.request_id: (r.asked, r.returned, list(r.missing_codes), list(r.unasked_codes))
        for r in feeds.request_coverage(spark, tables_dir).collect()
    }
    assert coverage == want_cov

    runs = {}
    for r in requests:
        atts = [(a, p[0]) for (rid, a), p in parsed.items() if rid == r.request_id]
        run = runs.setdefault(r.run_id, [0, 0, 0, 0, 0, 0, 0])
        run[0] += 1
        if not atts:
            run[3] += 1
        elif any(o == "usable" for _, o in atts):
            run[1] += 1
        else:
            run[2] += 1
        run[4] += len(atts)
        run[5] += sum(o == "html" for _, o in atts)
        run[6] += sum(o == "shape" for _, o in atts)
    summary = {
        r.run_id: [r.requests, r.ok_requests, r.failed_requests, r.unanswered_requests, r.attempts, r.html_attempts, r.shape_attempts]
        for r in feeds.run_summary(spark, tables_dir).collect()
    }
    assert summary == runs
