"""Benchmark questions in documents, also with other numbers, names or units.

Texts are turned into templates: numbers, units and names become typed slots, all
other words are kept in lower case without punctuation. Five-word windows of the
templates are joined by their hash. For what they match, the slots are held
against each other: a question that was only given new parameters replaces each
of its values by one other value throughout. A document may hold a question several
times with different values, so each occurrence counts on its own.

Questions that are short or mostly made of slots have no telling template. These are
looked for word by word, with their own values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.operators.joins import join_small

WINDOW_WORDS = 5
#: Share of a question's windows that a document must hold.
SIMILARITY = 0.8
#: Share of a question's slot values that must have a single counterpart.
LEAST_CONSISTENT = 0.5
#: Words in a window that aren't slots, at least.
LEAST_LITERAL = 3

NUMBER, UNIT, NAME = "‹number›", "‹unit›", "‹name›"
NUMBERS = r"[0-9]+(?:[.,:/][0-9]+)*+"
UNITS = (
    NUMBER + r"(\s?+)(?:mm|cm|km|m|in|ft|miles?|mg|kg|g|lbs?|oz|ml|l|litres?|liters?|seconds?|s|minutes?|min|hours?|h"
    r"|days?|weeks?|months?|years?|percent|dollars?|euros?|[%$€£°])(?![\p{L}\p{N}])"
)
#: Any capitalised word: at the start of a sentence a name can't be told from other words, and
#: a word that stayed the same is a slot with one counterpart.
NAMES = r"(?<![\p{L}\p{N}])\p{Lu}\p{Ll}++"
#: Marks around a word that don't belong to it.
AROUND_WORDS = r"""(?<!\S)["'(\[{]++|[.,;:!?"')\]}]++(?!\S)"""
PUNCTUATION = ".,;:!?*%$#&|\"'()[]{}<>=_~`/\\+-"


def _typed(text: Column, names: bool = True) -> Column:
    """The text with typed slots in place of its values; names may stay as they are."""
    numbered = F.regexp_replace(F.regexp_replace(text, NUMBERS, NUMBER), UNITS, NUMBER + "$1" + UNIT)
    numbered = F.when(text.rlike("[0-9]"), numbered).otherwise(text)
    return F.regexp_replace(numbered, NAMES, NAME) if names else numbered


def template(text: Column, names: bool = True) -> Column:
    """The text with typed slots, in lower case without punctuation."""
    return F.lower(F.translate(_typed(text, names), PUNCTUATION, ""))


def _words(text: Column) -> Column:
    return F.split(F.trim(F.regexp_replace(text, r"\s++", " ")), " ")


def _template_words(text: Column) -> Column:
    """The words of the template, each with the one it stands for: an array of word and raw."""
    pairs = F.arrays_zip(_words(_typed(text)).alias("typed"), _words(text).alias("raw"))
    cleaned = F.transform(
        pairs, lambda p: F.struct(F.lower(F.translate(p["typed"], PUNCTUATION, "")).alias("word"), p["raw"].alias("raw"))
    )
    return F.filter(cleaned, lambda p: p["word"] != "")


def _windows(words: str, size: int = WINDOW_WORDS) -> Column:
    """The hash of every window; none for texts shorter than one."""
    last = F.size(words) - size
    hashed = F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*(F.col(words)[i + k] for k in range(size))))
    return F.when(last >= 0, hashed)


def _benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """item_id, names, window, at (its place) and windows (how many different ones the item has).

    Each item has two templates: one with typed names finds other names, one with the names
    themselves finds copies in lower case.
    """
    texts = benchmark.where("text IS NOT NULL").select("item_id", "text", F.explode(F.array(F.lit(True), F.lit(False))).alias("names"))
    of_item = F.when(F.col("names"), template(F.col("text"))).otherwise(template(F.col("text"), False))
    words = texts.select("item_id", "names", _words(of_item).alias("words"))
    placed = words.select("item_id", "names", "words", F.posexplode(_windows("words")).alias("at", "window"))
    literal = F.filter(F.slice("words", F.col("at") + 1, WINDOW_WORDS), lambda w: ~w.contains("›"))
    telling = placed.where(F.size(literal) >= LEAST_LITERAL).select("item_id", "names", "window", "at")
    sizes = telling.groupBy("item_id", "names").agg(F.count_distinct("window").alias("windows"))
    return telling.join(sizes, ["item_id", "names"]).checkpoint()


def _slots(matched: DataFrame, docs: DataFrame, benchmark: DataFrame, windows: DataFrame) -> DataFrame:
    """Per match, how many slot values the question has and how many of them have one counterpart.

    That is counted for the windows at one distance from the question's, for those at similar
    distances (a copy with some words more or less) and for the whole document; the most counts.
    """

    def placed(frame: DataFrame, key: str) -> DataFrame:
        words = frame.select(key, _template_words(F.col("text")).alias("pairs"))
        words = words.select(key, F.col("pairs.raw").alias("raw"), F.col("pairs.word").alias("words"))
        return words.select(key, "raw", "words", F.posexplode(_windows("words")).alias("at", "window"))

    values = F.slice("raw", F.col("at") + 1, WINDOW_WORDS)
    of_docs = placed(join_small(docs, matched.select("doc_id").distinct(), "doc_id"), "doc_id")
    of_items = placed(benchmark, "item_id").join(windows.select("item_id", "at").distinct(), ["item_id", "at"])
    slots = F.slice("words", F.col("at") + 1, WINDOW_WORDS)
    of_items = of_items.select(
        "item_id", "window", values.alias("asked"), slots.alias("slots"), F.col("at").alias("item_at"), F.size("words").alias("length")
    )
    of_items = of_items.where(F.exists("slots", lambda w: w.contains("›")))
    found = (
        of_docs.select("doc_id", "window", values.alias("given"), "at")
        .join(of_items, "window")
        .join(matched, ["doc_id", "item_id"], "left_semi")
        .withColumn("distance", F.col("at") - F.col("item_at"))
    )
    in_order = Window.partitionBy("doc_id", "item_id").orderBy("distance")
    apart = F.col("distance") - F.lag("distance").over(in_order) > F.col("length") / 2
    found = found.withColumn("apart", F.coalesce(apart, F.lit(False)).cast("int"))
    found = found.withColumn("copy", F.sum("apart").over(in_order))
    places = F.array(
        F.struct(F.lit("distance").alias("by"), F.col("distance").cast("long").alias("of")),
        F.struct(F.lit("copy").alias("by"), F.col("copy").alias("of")),
        F.struct(F.lit("document").alias("by"), F.lit(0).cast("long").alias("of")),
    )
    pairs = (
        found.select("doc_id", "item_id", places.alias("places"), F.explode(F.arrays_zip("slots", "asked", "given")).alias("slot"))
        .where(F.col("slot.slots").contains("›"))
        .select("doc_id", "item_id", F.explode("places").alias("place"), "slot.asked", "slot.given")
    )
    counterparts = pairs.groupBy("doc_id", "item_id", "place", "asked").agg(F.count_distinct("given").alias("given"))
    of_places = counterparts.groupBy("doc_id", "item_id", "place").agg(
        F.count("*").alias("slots"), F.count_if(F.col("given") == 1).alias("consistent")
    )
    return of_places.groupBy("doc_id", "item_id").agg(F.max("slots").alias("slots"), F.max("consistent").alias("consistent"))


def _word_by_word(docs: DataFrame, items: DataFrame, similarity: float) -> DataFrame:
    """Documents that hold the items' own words: doc_id, item_id and share.

    An item shorter than a window is looked for as a whole; one of a single word is only
    found in a document that has no other.
    """

    def own_words(frame: DataFrame, key: str) -> DataFrame:
        words = _words(F.lower(F.regexp_replace("text", AROUND_WORDS, "")))
        return frame.where("text IS NOT NULL").select(key, F.filter(words, lambda w: w != "").alias("words"))

    asked = own_words(items, "item_id").where(F.size("words") > 0).withColumn("size", F.least(F.size("words"), F.lit(WINDOW_WORDS)))
    asked = asked.checkpoint()
    sizes = sorted(row["size"] for row in asked.select("size").distinct().collect())
    if not sizes:
        item_id = F.lit(None).cast(items.schema["item_id"].dataType).alias("item_id")
        return docs.select("doc_id", item_id, F.lit(0.0).alias("share")).limit(0)

    def windows(size: int) -> Column:
        hashed = F.coalesce(_windows("words", size), F.array().cast("array<bigint>"))
        return hashed if size > 1 else F.when(F.size("words") == 1, hashed).otherwise(F.array().cast("array<bigint>"))

    of_size = F.coalesce(*(F.when(F.col("size") == size, windows(size)) for size in sizes))
    of_items = asked.select("item_id", F.array_distinct(of_size).alias("of"))
    of_items = of_items.select("item_id", F.size("of").alias("windows"), F.explode("of").alias("window"))
    of_docs = own_words(docs, "doc_id").select("doc_id", F.explode(F.concat(*map(windows, sizes))).alias("window"))
    return (
        join_small(of_docs, of_items, "window")
        .groupBy("doc_id", "item_id", "windows")
        .agg((F.count_distinct("window") / F.col("windows")).alias("share"))
        .where(F.col("share") >= similarity)
        .select("doc_id", "item_id", "share")
    )


def contaminated(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The pairs of a document and a benchmark item that it holds.

    Returns doc_id, item_id, share (of the windows of one of the item's templates), slots
    (different slot values of the item) and consistent (those with one counterpart where the
    document holds it). Items without a telling template are found by their own words and
    values; slots and consistent are 0 there. Null and empty texts match nothing. Rows that
    repeat an id count as one document.
    """
    docs, benchmark = docs.select("doc_id", "text"), benchmark.select("item_id", "text")
    windows = _benchmark_windows(benchmark)
    words = docs.where("text IS NOT NULL").select(
        "doc_id", _words(template(F.col("text"))).alias("typed"), _words(template(F.col("text"), False)).alias("literal")
    )
    both = F.array(
        F.struct(F.lit(True).alias("names"), _windows("typed").alias("windows")),
        F.struct(F.lit(False).alias("names"), _windows("literal").alias("windows")),
    )
    of_docs = words.select("doc_id", F.explode(both).alias("of")).select("doc_id", "of.names", F.explode("of.windows").alias("window"))
    matched = (
        join_small(of_docs, windows.drop("at").distinct(), ["window", "names"])
        .groupBy("doc_id", "item_id", "names", "windows")
        .agg((F.count_distinct("window") / F.col("windows")).alias("share"))
        .groupBy("doc_id", "item_id")
        .agg(F.max("share").alias("share"))
        .where(F.col("share") >= similarity)
        .checkpoint()
    )
    slots = _slots(matched, docs, benchmark, windows)
    found = (
        matched.join(slots, ["doc_id", "item_id"], "left")
        .fillna(0, ["slots", "consistent"])
        .where(F.col("consistent") >= LEAST_CONSISTENT * F.col("slots"))
    )
    others = benchmark.where("trim(text) <> ''").join(windows.select("item_id").distinct(), "item_id", "left_anti").checkpoint()
    if others.isEmpty():
        return found
    no_slots = F.lit(0).cast("long")
    return found.unionByName(_word_by_word(docs, others, similarity).withColumns({"slots": no_slots, "consistent": no_slots}))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns.

    Null and empty texts are kept. Rows that repeat an id count as one document and go or
    stay together; rows without an id are told apart by their text.
    """
    key = F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("doc_id"))
    keyed = docs.select(F.struct("*").alias("row"), key.alias("doc_id"))
    found = contaminated(keyed.select("doc_id", "row.text"), benchmark).select("doc_id").distinct().checkpoint()
    return join_small(keyed, found, "doc_id", "left_anti").select("row.*")


def contaminated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item."""
    docs, benchmark = (spark.read.parquet(f"{source_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return contaminated(docs, benchmark)
