"""Format conversations of typed content parts as training text, and read them back.

A turn is written as ``<|im_start|>role``, a line break, its content and ``<|im_end|>`` with a line
break. Content parts are flattened in order: texts stay, and each image, audio or document part
becomes a placeholder such as ``<|image|>`` whose reference and token count are recorded. Control
strings inside texts are escaped, so that no text can end a turn or begin one; reading back undoes
it. Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PARTS = "array<struct<type: string, text: string, uri: string, units: double>>"
#: Tokens that a unit of an attachment takes: an image tile, a second of audio, a document page.
TOKENS_PER_UNIT = {"image": 256, "audio": 25, "document": 600}


def text_part(text: Column) -> Column:
    """Content that consists of one text; a null text is an empty one."""
    nothing = F.lit(None)
    part = F.struct(F.lit("text").alias("type"), text.alias("text"), nothing.alias("uri"), nothing.alias("units"))
    return F.array(part).cast(PARTS)


def _escaped(text: Column) -> Column:
    """``<|`` gets a backslash inside, and one more where it has some already."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<(\\*)\|", r"<\\$1|")


def _unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def _is_attachment(part: Column) -> Column:
    return F.coalesce(part["type"].isin(*TOKENS_PER_UNIT), F.lit(False))


def format_chats(turns: DataFrame) -> DataFrame:
    """One training text per conversation.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``parts`` (of type ``PARTS``); other columns
    are ignored. Turns are ordered by ``turn``, nulls first, ties by role and content; repeated
    rows stay. Parts of an unknown type count as text. Two texts in a row are put on two lines.

    Returns ``conv_id``, ``formatted``; ``attachments`` (``kind``, ``uri``, ``tokens``), the n-th for
    the n-th placeholder; ``attached_tokens``, their sum; and ``loss_spans`` (``start``, ``length`` in
    characters), the contents of the assistant's turns. An empty table gives an empty result.
    """
    parts = F.coalesce(F.col("parts"), F.array().cast(PARTS))
    before = lambda i: F.get(parts, i - 1)
    follows_text = lambda i: (i > 0) & ~F.coalesce(_is_attachment(before(i)), F.lit(False))
    visit = lambda part, i: F.when(_is_attachment(part), F.concat(F.lit("<|"), part["type"], F.lit("|>"))).otherwise(
        F.concat(F.when(follows_text(i), "\n").otherwise(""), _escaped(part["text"]))
    )
    tokens = lambda part: F.create_map(*(F.lit(x) for pair in TOKENS_PER_UNIT.items() for x in pair))[part["type"]]
    attachment = lambda part: F.struct(
        part["type"].alias("kind"), part["uri"].alias("uri"), F.ceil(F.coalesce(part["units"], F.lit(1.0)) * tokens(part)).alias("tokens")
    )
    role = F.regexp_replace(_escaped(F.col("role")), "\n", "<|n|>")
    written = turns.select(
        "conv_id", "turn", "role",
        F.concat(F.lit("<|im_start|>"), role, F.lit("\n")).alias("head"),
        F.array_join(F.transform(parts, visit), "").alias("content"),
        F.transform(F.filter(parts, _is_attachment), attachment).alias("attachments"),
    ).withColumn("whole", F.concat("head", "content", F.lit("<|im_end|>\n")))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "content")
    placed = written.select(
        "conv_id", "whole", "attachments",
        F.row_number().over(order).alias("place"),
        F.when(
            F.col("role") == "assistant",
            F.struct(
                (F.sum(F.char_length("whole")).over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.char_length("whole") + F.char_length("head")).alias("start"),
                F.char_length("content").cast("long").alias("length"),
            ),
        ).alias("loss"),
    )
    sorted_turns = F.array_sort(F.collect_list(F.struct("place", "whole", "attachments", "loss")))
    return placed.groupBy("conv_id").agg(sorted_turns.alias("turns")).select(
        "conv_id",
        F.array_join("turns.whole", "").alias("formatted"),
        F.flatten("turns.attachments").alias("attachments"),
        F.aggregate(F.flatten("turns.attachments"), F.lit(0).cast("long"), lambda total, a: total + a["tokens"]).alias("attached_tokens"),
        F.filter("turns.loss", lambda span: span.isNotNull()).alias("loss_spans"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of ``role`` and ``text`` without escapes."""
    found = F.regexp_extract_all(formatted, F.lit(r"(?s)<\|im_start\|>(.*?)<\|im_end\|>\n"), F.lit(1))
    role = lambda turn: F.substring_index(turn, "\n", 1)
    return F.transform(
        found,
        lambda turn: F.struct(
            _unescaped(F.replace(role(turn), F.lit("<|n|>"), F.lit("\n"))).alias("role"),
            _unescaped(turn.substr(F.char_length(role(turn)) + 2, F.char_length(turn))).alias("text"),
        ),
    )


def masked_text(formatted: Column, spans: Column) -> Column:
    """The text inside ``spans`` (``start``, ``length``) of a formatted conversation, without escapes and with nothing between."""
    cut = lambda span: F.substring(formatted, span["start"].cast("int") + 1, span["length"].cast("int"))
    return F.array_join(F.transform(spans, lambda span: _unescaped(cut(span))), "")


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format text conversations and describe what is read back from each formatted text.

    ``conversations`` has one row per turn: ``conv_id``, ``turn``, ``role`` and ``text``. Digests are
    of all turns, and of the text under the loss mask, cut out of the formatted text.
    """
    turns = conversations.select("conv_id", "turn", "role", text_part(F.col("text")).alias("parts"))
    chats = format_chats(turns).withColumn("turns", read_turns(F.col("formatted")))
    said = chats.withColumn("said", masked_text(F.col("formatted"), F.col("loss_spans")))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return said.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.char_length("said").cast("long").alias("loss_chars"),
        F.sha2("said", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
