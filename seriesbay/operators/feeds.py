"""Operators over landed feed responses (``feed_payloads``: one row per request attempt).

Each body is parsed in the task that reads it, by the column expressions of
``seriesbay.functions.feeds``. Landed copies of an attempt are removed afterwards, from the narrow
results, so bodies are never shuffled; only the quarantine, which keeps them, moves the unusable ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriesbay.functions import feeds as fx
from seriesbay.functions.calendar import utc_date
from seriesbay.operators.columns import pinned, pinned_struct
from seriesbay.operators.facts import repair_fact_keys

ATTEMPT = ["request_id", "attempt"]


ROW = [*ATTEMPT, "line_no"]


def profile_attempts(payloads: DataFrame) -> DataFrame:
    """Per landed attempt, copies included, the layout of its body.

    Columns: request_id, attempt, landed_at, body, is_html, lines, header_line, header_text,
    header_fields, header_width, date_pos, series_pos, value_pos, resolved_by and outcome (usable,
    html or shape). HTML bodies and bodies without a clean line have null header and resolution.
    """
    a = payloads.select(*ATTEMPT, "landed_at", "body", fx.is_html(F.col("body")).alias("is_html"))
    a = pinned(a, "lines", F.when(F.col("body").isNotNull(), fx.clean_lines(F.col("body"))))
    parsed = ~F.col("is_html") & (F.coalesce(F.size("lines"), F.lit(0)) > 0)
    a = pinned(a, "header_line", F.when(parsed, fx.header_position(F.col("lines"))))
    a = a.withColumn("header_text", F.try_element_at("lines", F.col("header_line")))
    a = a.withColumn("header_fields", fx.csv_fields(F.col("header_text")))
    a = a.withColumn("header_width", F.size("header_fields"))
    a = pinned(a, "_r", F.when(F.col("header_line").isNotNull(), fx.resolve_columns(F.col("header_fields"))))
    a = a.select("*", *(F.col(f"_r.{c}").alias(c) for c in ("date_pos", "series_pos", "value_pos", "resolved_by")))
    outcome = (
        F.when(F.col("is_html"), F.lit(fx.HTML))
        .when(F.col("resolved_by") == "shape_error", F.lit(fx.SHAPE))
        .otherwise(F.lit(fx.USABLE))
    )
    return a.drop("_r").withColumn("outcome", outcome)


def data_row_fields(profiles: DataFrame, with_attempts: bool = False) -> DataFrame:
    """One row per data line after a body's header: line_no (1-based among clean lines) and fields.

    Lines with more fields than the header are skipped; shorter ones are padded with nulls. Each
    row also carries the column positions and ``uses_primary_dates``, whether any data row of the
    body has a date in the primary form; the form is chosen once per body, before exploding, so
    no window or shuffle is needed. Rows of landed copies repeat. ``with_attempts`` adds one row
    without line_no and fields for each attempt, so that those without data rows aren't lost.
    """
    if not with_attempts:
        profiles = profiles.where(F.col("header_line").isNotNull())
    b = pinned(profiles.drop("body", "header_text", "header_fields"), "line_fields", F.transform("lines", fx.csv_fields)).drop("lines")
    data = F.filter(
        F.slice("line_fields", F.col("header_line") + 1, F.greatest(F.size("line_fields"), F.lit(1))),
        lambda f: F.size(f) <= F.col("header_width"),
    )
    uses_primary = F.exists(data, lambda f: fx.primary_date(fx.field_text(f, F.col("date_pos"))).isNotNull())
    b = b.withColumn("uses_primary_dates", F.coalesce(uses_primary, F.lit(False)))
    lines = F.col("line_fields")
    if with_attempts:
        lines = F.when(F.size(lines) > 0, lines).otherwise(F.array(F.lit(None).cast("array<string>")))
    rows = b.select(
        *ATTEMPT,
        "landed_at",
        "header_line",
        "header_width",
        "date_pos",
        "series_pos",
        "value_pos",
        "resolved_by",
        "uses_primary_dates",
        F.posexplode(lines).alias("pos", "fields"),
    )
    is_data = (F.col("pos") + 1 > F.col("header_line")) & (F.size("fields") <= F.col("header_width"))
    if with_attempts:
        # A body's first line is never a data row, so it can stand for the attempt.
        is_data = F.coalesce(is_data, F.lit(False))
        rows = rows.where(is_data | (F.col("pos") == 0))
        rows = rows.withColumn("pos", F.when(is_data, F.col("pos"))).withColumn("fields", F.when(F.col("pos").isNotNull(), F.col("fields")))
    else:
        rows = rows.where(is_data)
    return rows.select(
        *ATTEMPT,
        "landed_at",
        (F.col("pos") + 1).cast("int").alias("line_no"),
        fx.pad_fields(F.col("fields"), F.col("header_width")).alias("fields"),
        "header_width",
        "date_pos",
        "series_pos",
        "value_pos",
        "resolved_by",
        "uses_primary_dates",
        fx.field_text(F.col("fields"), F.col("date_pos")).alias("date_text"),
    )


def observation_rows(profiles: DataFrame, with_attempts: bool = False) -> DataFrame:
    """Typed rows of every data row of resolved bodies: series_id, date_id, value, null release_date.

    Incomplete rows are kept; dropping them is a later step. Rows of landed copies repeat.
    ``with_attempts`` adds an empty row for each usable attempt, see ``data_row_fields``.
    """
    wanted = F.col("outcome") == fx.USABLE if with_attempts else F.col("resolved_by").isin("name", "position")
    rows = data_row_fields(profiles.where(wanted), with_attempts)
    typed = pinned_struct(
        rows,
        [*ATTEMPT, "line_no", "landed_at"],
        {
            "series_id": fx.feed_series(F.try_element_at("fields", F.col("series_pos"))),
            "date_id": fx.feed_date(F.col("date_text"), F.col("uses_primary_dates")),
            "value": fx.feed_value(fx.field_text(F.col("fields"), F.col("value_pos"))),
        },
    )
    return typed.withColumn("release_date", F.lit(None).cast("date"))


def attempt_outcomes(profiles: DataFrame) -> DataFrame:
    """One narrow row per attempt: request_id, attempt and outcome."""
    return profiles.select(*ATTEMPT, "outcome").dropDuplicates(ATTEMPT)


def first_good_payload(outcomes: DataFrame) -> DataFrame:
    """Per request: chosen attempt, outcome ok or failed, and the last attempt's error if failed."""
    usable = F.col("outcome") == fx.USABLE
    return outcomes.groupBy("request_id").agg(
        F.min(F.when(usable, F.col("attempt"))).cast("int").alias("chosen_attempt"),
        F.max(F.struct("attempt", "outcome")).getField("outcome").alias("_last"),
    ).select(
        "request_id",
        "chosen_attempt",
        F.when(F.col("chosen_attempt").isNotNull(), F.lit("ok")).otherwise(F.lit("failed")).alias("outcome"),
        F.when(F.col("chosen_attempt").isNull(), F.col("_last")).alias("last_error"),
    )


def chosen_rows(profiles: DataFrame) -> DataFrame:
    """The complete typed rows of each request's first usable attempt, and an empty row for that attempt.

    The attempt is chosen among the rows that its bodies were parsed into, so each body is read and
    parsed once. A request's rows meet in one task; they are those of a few responses. They are
    sorted once, by the order in which copies of a row meet, too.
    """
    rows = observation_rows(profiles, with_attempts=True)
    complete = F.col("series_id").isNotNull() & F.col("date_id").isNotNull() & F.col("value").isNotNull()
    first = F.min("attempt").over(Window.partitionBy("request_id").orderBy("attempt", "line_no"))
    rows = rows.where(F.col("line_no").isNull() | complete).withColumn("_first", first)
    return rows.where(F.col("attempt") == F.col("_first")).drop("_first").dropDuplicates(ROW)


def parsed_observations(profiles: DataFrame) -> DataFrame:
    """Complete typed rows of each request's chosen attempt, with landed_at of that attempt."""
    return chosen_rows(profiles).where(F.col("line_no").isNotNull())


def staged_profiles(profiles: DataFrame) -> DataFrame:
    """What later steps need of each attempt: the body if it's unusable, else its lines."""
    usable = F.col("outcome") == fx.USABLE
    return profiles.withColumn("body", F.when(~usable, F.col("body"))).withColumn("lines", F.when(usable, F.col("lines")))


def quarantine(profiles: DataFrame) -> DataFrame:
    """Unusable attempts with reason (html or shape), landing time, preview and body."""
    return profiles.where(F.col("outcome") != fx.USABLE).select(
        *ATTEMPT,
        "landed_at",
        F.col("outcome").alias("reason"),
        fx.preview(F.col("body")).alias("preview"),
        "body",
    ).dropDuplicates(ATTEMPT)


def payload_profile(profiles: DataFrame) -> DataFrame:
    """Per attempt: HTML flag, clean line count, header position, resolution and data rows."""
    after_header = F.slice("lines", F.col("header_line") + 1, F.greatest(F.size("lines"), F.lit(1)))
    data_rows = F.size(F.filter(after_header, lambda line: F.size(fx.csv_fields(line)) <= F.col("header_width")))
    return profiles.select(
        *ATTEMPT,
        "is_html",
        F.coalesce(F.size("lines"), F.lit(0)).cast("int").alias("clean_lines"),
        "header_line",
        "resolved_by",
        F.when(F.col("header_line").isNotNull(), data_rows).cast("int").alias("data_rows"),
    ).dropDuplicates(ATTEMPT)


def run_summary(requests: DataFrame, profiles: DataFrame) -> DataFrame:
    """Per refresh run: requests ok, failed or unanswered, and attempts by failure reason."""
    per_request = attempt_outcomes(profiles).groupBy("request_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("outcome") == fx.HTML).alias("html_attempts"),
        F.count_if(F.col("outcome") == fx.SHAPE).alias("shape_attempts"),
        F.bool_or(F.col("outcome") == fx.USABLE).alias("ok"),
    )
    joined = requests.select("request_id", "run_id").join(per_request, "request_id", "left")
    answered = F.col("attempts").isNotNull()
    return joined.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(answered & F.col("ok")).alias("ok_requests"),
        F.count_if(answered & ~F.col("ok")).alias("failed_requests"),
        F.count_if(~answered).alias("unanswered_requests"),
        F.coalesce(F.sum("attempts"), F.lit(0)).cast("bigint").alias("attempts"),
        F.coalesce(F.sum("html_attempts"), F.lit(0)).cast("bigint").alias("html_attempts"),
        F.coalesce(F.sum("shape_attempts"), F.lit(0)).cast("bigint").alias("shape_attempts"),
    )


def request_coverage(requests: DataFrame, profiles: DataFrame) -> DataFrame:
    """Per successful request: asked codes the response lacked, and returned codes not asked for."""
    returned = chosen_rows(profiles).groupBy("request_id").agg(F.array_sort(F.collect_set("series_id")).alias("returned_codes"))
    asked = requests.select("request_id", F.array_sort(F.array_distinct(F.filter("series_codes", lambda c: c.isNotNull()))).alias("asked_codes"))
    joined = returned.join(asked, "request_id", "inner")
    got = F.col("returned_codes")
    return joined.select(
        "request_id",
        F.size("asked_codes").cast("int").alias("asked"),
        F.size(got).cast("int").alias("returned"),
        F.array_sort(F.array_except("asked_codes", got)).alias("missing_codes"),
        F.array_sort(F.array_except(got, "asked_codes")).alias("unasked_codes"),
    )


def requested_ranges(requests: DataFrame) -> DataFrame:
    """Per request and distinct asked code: the requested date range.

    Dates are dd/Mon/yyyy texts; ``now`` means the UTC date of the request.
    """
    date_to = F.when(F.lower(F.trim("date_to")) == "now", utc_date(F.col("requested_at"))).otherwise(
        F.try_to_date(F.col("date_to"), "d/MMM/yyyy")
    )
    return requests.select(
        "request_id",
        F.explode(F.array_distinct("series_codes")).alias("series_id"),
        F.try_to_date(F.col("date_from"), "d/MMM/yyyy").alias("date_from"),
        date_to.alias("date_to"),
    ).where(F.col("series_id").isNotNull())


def series_extract(requests: DataFrame, facts: DataFrame) -> DataFrame:
    """Stored observations of each request's codes within its date range.

    A range join done as an equi-join on (series, year): each request range is expanded to the
    calendar years it covers (a few dozen at most) and each repaired fact carries its year, so a
    fact meets only the requests whose range touches its year, never every request for its
    series. The exact range is checked after the join. The expanded ranges grow with the requests,
    far beyond the size of their table, so they are merged and not sent whole to every task.
    """
    ranges = requested_ranges(requests).withColumn(
        "year", F.explode(F.sequence(F.year("date_from"), F.year("date_to")))
    )
    wanted = ranges.select("series_id").distinct()
    stored = repair_fact_keys(facts.join(wanted, "series_id", "left_semi")).withColumn("year", F.year("date_id"))
    joined = stored.join(ranges.hint("merge"), ["series_id", "year"], "inner")
    return joined.where(F.col("date_id").between(F.col("date_from"), F.col("date_to"))).select(
        "request_id", "series_id", "date_id", "value"
    )
