"""Find documents that contain benchmark items, also with other numbers, names or units.

Texts are made into templates: each number, each capitalised word and each unit behind a number
becomes a placeholder of its type. Equal runs of template words are found by a hash join of all
runs; runs of placeholders alone, and items shorter than a run, are looked up with their own
values. Each letter of a script without blanks counts as a word. A match is then
compared word by word at its place, and the values that fill the placeholders must change
consistently: equal values stay equal and different ones different. Only DataFrame functions are
used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesbay.session import work_dir
from seriesbay.sources.tables import table_path, write_and_reload

#: Words in a joined run.
RUN = 5
#: Share of an item's template words that a document must hold at their places.
SHARE = 0.5
#: Share of an item's words that must be the same words, as tables of numbers or names fill any placeholders.
EQUAL = 0.25
#: Units that are replaced when they follow a number.
UNITS = (
    "mm cm m km inch inches ft feet yards mile miles mg g kg grams kilograms pounds ounces ml l litres liters "
    "seconds minutes hours days weeks months years percent dollars euros pounds cents degrees kmh mph watts volts"
).split()


#: Blanks other than the usual one, and the letters of scripts that put none between words (Thai, Lao, Burmese,
#: Khmer, Japanese and Chinese), as ranges, since looking up each character's script takes far longer.
BLANKS = r"\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
UNSPACED = r"\x{E00}-\x{EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3040}-\x{30FF}\x{3400}-\x{9FFF}\x{F900}-\x{FAFF}\x{20000}-\x{3FFFF}"


def _plain(text: Column) -> Column:
    """The text without punctuation, with blanks between words."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    spaced = F.regexp_replace(F.regexp_replace(text, f"[{BLANKS}]", " "), rf"([{UNSPACED}]\p{{M}}*)", " $1 ")
    # Most texts hold none of these, which their size or a test of three ranges tells sooner than all ranges do.
    some = (F.octet_length(text) > F.char_length(text)) & text.rlike(r"[\x{85}\x{A0}\x{E00}-\x{10FFFF}]")
    text = F.when(some & text.rlike(f"[{BLANKS}{UNSPACED}]"), spaced).otherwise(text)
    return F.trim(F.regexp_replace(text, r"[^\p{L}\p{M}\p{N}\s]+", ""))


def _words(plain: Column) -> Column:
    return F.split(plain, r"\s+")


def _template(plain: Column) -> Column:
    """The words with placeholders: ``#`` for numbers, ``%`` for units and ``@`` for names."""
    numbers = F.regexp_replace(plain, r"(?<!\S)[^\s\p{N}]*\p{N}\S*", "#")
    units = F.regexp_replace(numbers, rf"(?<=#\s)(?:{'|'.join(UNITS)})(?!\S)", "%")
    slots = F.when(plain.rlike(r"\p{N}"), units).otherwise(plain)
    return _words(F.lower(F.regexp_replace(slots, r"(?<!\S)\p{Lu}\S*", "@")))


def _runs(words: Column, size: int, hashed=None) -> Column:
    """Place and hash of every run of ``size`` words; ``hashed`` gives the words to hash for the run at a place."""
    places = F.when(F.size(words) >= size, F.sequence(F.lit(0), F.size(words) - size)).otherwise(F.array().cast("array<int>"))
    hashed = hashed or (lambda i: F.slice(words, i + 1, size))
    return F.transform(places, lambda i: F.struct(i.alias("place"), F.xxhash64(hashed(i)).alias("run")))


def _is_slot(word: Column) -> Column:
    return word.isin("#", "%", "@")


def _template_runs(template: Column, words: Column) -> Column:
    """Runs of template words. Any values would fit a run of placeholders alone, so it stands for its own words."""
    run = lambda i: F.slice(template, i + 1, RUN)
    own = lambda i: F.when(F.forall(run(i), _is_slot), F.transform(F.slice(words, i + 1, RUN), F.lower)).otherwise(run(i))
    some = F.array_join(template, " ").rlike(rf"(?:[#%@] ){{{RUN - 1}}}[#%@]")
    return F.when(some, _runs(template, RUN, own)).otherwise(_runs(template, RUN))


def find_leaks(docs: DataFrame, benchmark: DataFrame, share: float = SHARE) -> DataFrame:
    """Documents that hold a benchmark item, with how much of it and whether its values were changed.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and ``text``; other columns
    are ignored. Returns one row per document and item: ``doc_id``, ``item_id``, ``held``, the
    share of the item's words found at their places, and ``changed``, true if numbers, names or
    units differ. Items of fewer than five words are only found unchanged. Rows with a null id or
    text, and items without a word, match nothing. Repeated rows count once. Empty tables give an
    empty result.
    """
    spark = docs.sparkSession
    docs = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    docs = docs.withColumn("doc_text", F.xxhash64("text"))
    items = (
        benchmark.where("item_id is not null and text is not null")
        .select("item_id", _plain(F.col("text")).alias("plain")).where("plain <> ''").distinct()
        .select("item_id", F.xxhash64("plain").alias("item_text"), _words(F.col("plain")).alias("item"), _template(F.col("plain")).alias("item_template"))
        .withColumn("length", F.size("item"))
    )
    # At most one size for each number below a run's.
    short = sorted(row["length"] for row in items.where(F.col("length") < RUN).select("length").distinct().collect())
    its_runs = F.when(F.col("length") < RUN, F.array(F.struct(F.lit(0).alias("place"), F.xxhash64("item").alias("run")))).otherwise(_template_runs(F.col("item_template"), F.col("item")))
    every = items.select("item_id", "item_text", "length", F.inline(its_runs).alias("item_place", "run"))
    plain = docs.select("doc_id", "doc_text", _plain(F.col("text")).alias("plain"))
    parts = plain.select("doc_id", "doc_text", _template(F.col("plain")).alias("template"), _words(F.col("plain")).alias("words"))
    runs = parts.select("doc_id", "doc_text", F.inline(F.concat(_template_runs(F.col("template"), F.col("words")), *(_runs(F.col("words"), size) for size in short))))
    hit = F.struct("item_id", "item_text", "length", (F.col("place") - F.col("item_place")).alias("shift"))
    met = runs.join(every, "run").groupBy("doc_id", "doc_text").agg(F.collect_set(hit).alias("hits"))
    # Written first, so that the join back to the texts is planned by its true size.
    met = write_and_reload(spark, met, work_dir(spark, "leaks"), "candidates")

    texts = (
        docs.join(met, ["doc_id", "doc_text"]).select("doc_id", "doc_text", "hits", _plain(F.col("text")).alias("plain"))
        .select("doc_id", "doc_text", "hits", _words(F.col("plain")).alias("words"), _template(F.col("plain")).alias("template"))
    )

    def placed(hit: Column) -> Column:
        """What the document holds where the item would lie."""
        start = F.greatest(hit["shift"], F.lit(0))
        size = F.least(F.size("words"), hit["shift"] + hit["length"]) - start
        own = lambda words: F.slice(words, start + 1, size)
        return F.struct(
            *(hit[name].alias(name) for name in ("item_id", "item_text", "shift")),
            (start - hit["shift"]).alias("first"), size.alias("size"), own("words").alias("new"), own("template").alias("new_slot"),
        )

    its = lambda words: F.slice(words, F.col("first") + 1, F.col("size"))
    both = F.arrays_zip(
        F.sequence("first", F.col("first") + F.col("size") - 1).alias("place"),
        its("item").alias("old"), F.col("new"), its("item_template").alias("old_slot"), F.col("new_slot"),
    )
    key = ["doc_id", "doc_text", "item_id", "item_text", "length"]
    same = (
        texts.select("doc_id", "doc_text", F.inline(F.transform("hits", placed))).join(items, ["item_id", "item_text"])
        .select(*key, "shift", F.filter(both, lambda w: w["old_slot"] == w["new_slot"]).alias("same"))
    )
    is_slot = lambda w: _is_slot(w["old_slot"])
    slots = same.withColumn("slots", F.array_distinct(F.transform(F.filter("same", is_slot), lambda w: F.struct(w["old"].alias("old"), w["new"].alias("new")))))
    distinct = lambda name: F.size(F.array_distinct(F.col("slots")[name]))
    consistent = slots.where((distinct("old") == F.size("slots")) & (distinct("new") == F.size("slots")))
    # Parts of one copy lie within an item's length of each other, so whole in one of the stretches
    # of twice that length that start at every multiple of it. There each item word counts once.
    stretch = F.floor(F.col("shift") / F.col("length"))
    places = lambda name: F.size(F.array_distinct(F.flatten(F.collect_set(name)))) / F.col("length")
    copies = (
        consistent.select(
            *key, F.explode(F.array(stretch - 1, stretch)).alias("stretch"), F.col("same")["place"].alias("found"),
            F.filter("same", lambda w: ~is_slot(w) | (w["old"] == w["new"]))["place"].alias("equal"),
        )
        .groupBy(*key, "stretch").agg(places("found").alias("held"), places("equal").alias("equal"))
        .where((F.col("held") >= share) & (F.col("equal") >= EQUAL))
    )
    best = F.max(F.struct("held", (F.col("equal") < F.col("held")).alias("changed")))
    return copies.groupBy("doc_id", "item_id").agg(best.alias("best")).select("doc_id", "item_id", "best.held", "best.changed")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents of the ``documents`` table that hold an item of the ``benchmark`` table."""
    return find_leaks(*(spark.read.parquet(table_path(tables_dir, name)) for name in ("documents", "benchmark")))
