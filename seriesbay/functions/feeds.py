"""Column expressions that read one landed response body.

A body is processed inside one task: its lines come from ``split`` on line boundaries, the
header and column positions from array functions over those lines, and data rows from exploding
the lines. Lambdas here only ever refer to their own element; a lambda that referred to a
per-body value would have that value's whole expression re-evaluated for every element.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from seriesbay.functions.conform import decimal_value
from seriesbay.functions.text import (
    LINE_BOUNDARY,
    WHITE_SPACE,
    count_char,
    empty_to_null,
    is_blank,
    lstrip_ws,
    rstrip_ws,
    strip_ws,
)

# A page is HTML if, after leading white space, it starts with a doctype, or if one of these
# tags appears within the first HTML_SCAN_CHARS characters.
HTML_DOCTYPE = "<!doctype"
HTML_TAGS = ("<html", "<head")
HTML_SCAN_CHARS = 2000

# Rejected pages keep a one-line preview of this many characters for error messages.
PREVIEW_CHARS = 200

# The header is searched for among the first HEADER_SCAN_LINES clean lines.
HEADER_SCAN_LINES = 200
HEADER_NAMES = ("DATE", "SERIES", "VALUE")

# A field behind its comma: text and quoted stretches; an unclosed quote runs to the line's end. The
# possessive quantifiers never go back, so long lines take linear time and no stack.
CSV_FIELD = r',((?:[^",]++|"[^"]*+(?:"|$))*+)'

# Primary feed date form: day, English month abbreviation and four-digit year, e.g. 31 Jan 1990.
PRIMARY_DATE_SHAPE = rf"^[0-9]{{1,2}}{WHITE_SPACE}+[A-Za-z]{{3}}{WHITE_SPACE}+[0-9]{{4}}$"
PRIMARY_DATE_FORMAT = "d MMM yyyy"
# Day-first forms tried in order when no row of a body has the primary form.
FALLBACK_DATE_FORMATS = ("d/M/yyyy", "d/MMM/yyyy", "d-MMM-yyyy", "d MMMM yyyy", "yyyy-MM-dd")

# Attempt outcomes.
USABLE, HTML, SHAPE = "usable", "html", "shape"


def is_html(body: Column) -> Column:
    """True when a body is a web page rather than data; null and empty bodies are not."""
    head = F.lower(lstrip_ws(body))
    scanned = F.substring(head, 1, HTML_SCAN_CHARS)
    hit = head.startswith(HTML_DOCTYPE)
    for tag in HTML_TAGS:
        hit = hit | scanned.contains(tag)
    return F.coalesce(hit, F.lit(False))


def preview(body: Column) -> Column:
    """First characters of a body on one line, for error messages."""
    return F.replace(F.substring(body, 1, PREVIEW_CHARS), F.lit("\n"), F.lit(" "))


def clean_lines(body: Column) -> Column:
    """Non-blank lines of a body, each without byte-order marks at its ends and trailing blanks."""
    parts = F.filter(F.split(body, LINE_BOUNDARY, -1), lambda line: ~is_blank(line))
    return F.transform(
        parts, lambda line: rstrip_ws(F.regexp_replace(line, r"^\uFEFF+|\uFEFF+$", ""))
    )


def _names_header(line: Column) -> Column:
    squeezed = F.upper(F.replace(line, F.lit(" "), F.lit("")))
    hit = line.contains(",")
    for name in HEADER_NAMES:
        hit = hit & squeezed.contains(name)
    return hit


def header_position(lines: Column) -> Column:
    """1-based position of the header among clean lines; null when there is no line.

    First line naming DATE, SERIES and VALUE (with a comma), else the first with two or more
    commas, else line 1, all among the first HEADER_SCAN_LINES lines.
    """
    head = F.slice(lines, 1, HEADER_SCAN_LINES)
    by_name = F.array_position(F.transform(head, _names_header), True)
    by_commas = F.array_position(F.transform(head, lambda l: count_char(l, ",") >= 2), True)
    pos = F.when(by_name > 0, by_name).when(by_commas > 0, by_commas).otherwise(F.lit(1))
    return F.when(F.size(lines) > 0, pos.cast("int"))


def _unquote(field: Column) -> Column:
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    return empty_to_null(F.when(quoted, inner).otherwise(field))


def csv_fields(line: Column) -> Column:
    """Fields of one CSV line: split at unquoted commas, quotes removed, empty fields null."""
    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(CSV_FIELD), F.lit(1)), _unquote)


def header_names(fields: Column) -> Column:
    """Header fields trimmed and upper-cased for matching by name."""
    return F.transform(fields, lambda f: F.upper(strip_ws(F.coalesce(f, F.lit("")))))


def resolve_columns(header_fields: Column) -> Column:
    """Struct(date_pos, series_pos, value_pos, resolved_by) from a body's header fields."""
    names = header_names(header_fields)
    date_pos, series_pos, value_pos = (F.array_position(names, n).cast("int") for n in HEADER_NAMES)
    by_name = (date_pos > 0) & (series_pos > 0) & (value_pos > 0)
    by_position = F.size(header_fields) >= 3

    def pick(named: Column, fixed: int) -> Column:
        return F.when(by_name, named).when(by_position, F.lit(fixed))

    return F.struct(
        pick(date_pos, 1).cast("int").alias("date_pos"),
        pick(series_pos, 2).cast("int").alias("series_pos"),
        pick(value_pos, 3).cast("int").alias("value_pos"),
        F.when(by_name, F.lit("name"))
        .when(by_position, F.lit("position"))
        .otherwise(F.lit("shape_error"))
        .alias("resolved_by"),
    )


def pad_fields(fields: Column, width: Column) -> Column:
    """Fields padded with nulls up to ``width`` entries."""
    return F.concat(fields, F.array_repeat(F.lit(None).cast("string"), width - F.size(fields)))


def field_text(fields: Column, pos: Column) -> Column:
    """Trimmed text of the field at a 1-based position; null when absent."""
    return strip_ws(F.try_element_at(fields, pos))


def primary_date(text: Column) -> Column:
    """Date in the primary form (31 Jan 1990, any case); null otherwise."""
    normalized = F.regexp_replace(text, f"{WHITE_SPACE}+", " ")
    return F.when(text.rlike(PRIMARY_DATE_SHAPE), F.try_to_date(normalized, PRIMARY_DATE_FORMAT))


def fallback_date(text: Column) -> Column:
    """Date read day-first by the first fallback format that fits."""
    return F.coalesce(*(F.try_to_date(text, fmt) for fmt in FALLBACK_DATE_FORMATS))


def feed_date(text: Column, body_uses_primary: Column) -> Column:
    """A row's date, by the form chosen once for its whole body."""
    return F.when(body_uses_primary, primary_date(text)).otherwise(fallback_date(text))


def feed_value(text: Column) -> Column:
    """A row's value; missing-value tokens, non-numbers and oversized values are null."""
    return decimal_value(text)


def feed_series(text: Column) -> Column:
    """A row's series code: trimmed, case kept, empty as null."""
    return empty_to_null(strip_ws(text))
