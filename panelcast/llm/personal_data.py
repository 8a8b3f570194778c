"""Personal data in documents, and the words that give it away.

E-mail and IP addresses, card and phone numbers are found by their form. They are
the protected entities, as are groups of related values: an e-mail domain, an IP
network, a phone exchange. Co-occurrence over the whole corpus estimates how far a
word reveals an entity: P(entity | word) against P(entity), in bits. Words beyond the
thresholds are generalised wherever they occur, and removed where they all but name
the entity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators.joins import join_small

#: Kinds in the order in which spans with the same start are listed. The possessive
#: quantifiers and look-behinds change no match; they keep long texts from being read twice.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: What a text must hold for a kind to be looked for.
SIGNS = {"email": r"@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9][\x20-]?[0-9]", "phone": r"\+[0-9]"}
TERM = "term"

WORD = r"\p{L}{3,}+"
#: Characters before and after a text's first value that tell its copies from other texts.
CONTEXT = 40
#: Different contexts in which a word and an entity must occur together; copies of a text count once.
LEAST_CONTEXTS = 3
#: Bits by which a word must raise an entity's probability, and that probability.
LEAST_BITS = 4.0
GENERALISE_FROM = 0.5
REMOVE_FROM = 0.9


def located(text: Column, pattern: str | Column) -> Column:
    """All matches with their places: an array of start, end (from 0, exclusive) and value."""
    pattern = F.lit(pattern)
    gaps, values = F.split(text, pattern, -1), F.regexp_extract_all(text, pattern, F.lit(0))
    none = F.expr("CAST(array() AS array<struct<start: int, end: int, value: string>>)")

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(pair["value"])
        found = F.struct(start.alias("start"), end.alias("end"), pair["value"].alias("value"))
        return F.struct(end.alias("at"), F.array_append(state["found"], found).alias("found"))

    pairs = F.filter(F.arrays_zip(gaps.alias("gap"), values.alias("value")), lambda pair: pair["value"].isNotNull())
    return F.aggregate(pairs, F.struct(F.lit(0).alias("at"), none.alias("found")), add, lambda state: state["found"])


def _holds(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        part = r"0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9]|(?<=0))"
        return value.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        return F.length(digits).between(12, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def personal_spans(text: Column) -> Column:
    """An array of start, rank (of the kind), end, kind and value, in order; empty for null texts."""
    none = F.expr("CAST(array() AS array<struct<start: int, rank: int, end: int, kind: string, value: string>>)")

    def of(rank: int, kind: str) -> Column:
        valid = F.filter(located(text, PATTERNS[kind]), lambda span: _holds(kind, span["value"]))
        named = F.transform(
            valid,
            lambda span: F.struct(
                span["start"].alias("start"), F.lit(rank).alias("rank"), span["end"].alias("end"),
                F.lit(kind).alias("kind"), span["value"].alias("value"),
            ),
        )
        return F.when(text.rlike(SIGNS[kind]), named).otherwise(none)

    return F.when(text.rlike("[@0-9]"), F.array_sort(F.concat(*(of(*x) for x in enumerate(PATTERNS))))).otherwise(none)


def _words(text: Column) -> Column:
    """The distinct words of a text that aren't part of an e-mail address."""
    bare = F.when(text.contains("@"), F.regexp_replace(text, PATTERNS["email"], " ")).otherwise(text)
    return F.array_distinct(F.regexp_extract_all(bare, F.lit(WORD), F.lit(0)))


def _terms(text: Column) -> Column:
    return F.array_distinct(F.transform(_words(text), F.lower))


def _entities(spans: Column) -> Column:
    """The distinct values of a text and the groups that they belong to."""

    def of(span: Column) -> Column:
        kind, value = span["kind"], F.lower(span["value"])
        digits = F.regexp_replace(value, "[^0-9]", "")
        own = F.when(kind.isin("card", "phone"), digits).otherwise(value)
        group = (
            F.when(kind == "email", F.substring_index(value, "@", -1))
            .when(kind == "ip", F.substring_index(value, ".", 3))
            .when(kind == "phone", F.regexp_replace(digits, "[0-9]{4}$", "-"))
        )
        return F.array(F.concat(kind, F.lit(" "), own), F.concat(kind, F.lit(" "), group))

    return F.array_distinct(F.array_compact(F.flatten(F.transform(spans, of))))


def revealing_terms(found: DataFrame) -> DataFrame:
    """Words that reveal a protected entity: term (in lower case) and posterior, the entity's probability.

    `found` has text and spans (see `personal_spans`). A word's probability is taken over all
    texts that hold it, with one more text that lacks the entity, so that rare words need more
    evidence. Words are counted before they are joined: only those that have personal data in
    enough of their texts are held against single entities.
    """
    first = F.col("spans")[0]
    before = F.greatest(first["start"] - CONTEXT, F.lit(0))
    context = F.xxhash64(
        F.substring(F.col("text"), before + 1, first["start"] - before),
        F.substring(F.col("text"), first["end"] + 1, F.lit(CONTEXT)),
    )
    holders = (
        found.where(F.size("spans") > 0)
        .select(context.alias("context"), _entities(F.col("spans")).alias("entities"), _terms(F.col("text")).alias("terms"))
        .checkpoint()
    )
    contexts = F.count_distinct("context")
    entities = (
        holders.select("context", F.explode("entities").alias("entity"))
        .groupBy("entity")
        .agg(F.count("*").alias("entity_texts"), contexts.alias("contexts"))
        .where(F.col("contexts") >= LEAST_CONTEXTS)
        .drop("contexts")
        .checkpoint()
    )
    if entities.isEmpty():
        return found.sparkSession.createDataFrame([], "term string, posterior double")
    held = holders.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("held"))
    texts = found.select(F.explode(_terms(F.col("text"))).alias("term")).groupBy("term").agg(F.count("*").alias("texts"))
    suspects = (
        held.where(F.col("held") >= LEAST_CONTEXTS)
        .join(texts, "term")
        .where(F.col("held") >= GENERALISE_FROM * (F.col("texts") + 1))
        .select("term", "texts")
        .checkpoint()
    )
    words = holders.select("context", "entities", F.explode("terms").alias("term"))
    together = join_small(words, suspects, "term").select("term", "texts", "context", F.explode("entities").alias("entity"))
    posterior = F.col("both") / (F.col("texts") + 1)
    return (
        join_small(together, entities, "entity")
        .groupBy("term", "texts", "entity", "entity_texts")
        .agg(F.count("*").alias("both"), contexts.alias("contexts"))
        .where(F.col("contexts") >= LEAST_CONTEXTS)
        .withColumn("posterior", posterior)
        .where(F.col("posterior") >= GENERALISE_FROM)
        .where(F.log2(F.col("posterior") * F.lit(found.count()) / F.col("entity_texts")) >= LEAST_BITS)
        .groupBy("term")
        .agg(F.max("posterior").alias("posterior"))
    )


def _searched(docs: DataFrame) -> DataFrame:
    """row (all columns of `docs`), text, spans and terms; the caller's names can't clash with these."""
    found = docs.select(F.struct("*").alias("row")).select("row", F.col("row.text").alias("text"))
    found = found.withColumn("spans", personal_spans(F.col("text")))
    none = F.expr("CAST(array() AS array<struct<start: int, end: int, posterior: double>>)")
    terms = revealing_terms(found.select("text", "spans")).checkpoint()
    if terms.isEmpty():
        return found.withColumn("terms", none)
    text_hash = F.xxhash64("text").alias("text_hash")
    words = found.select(text_hash, F.explode(_words(F.col("text"))).alias("word")).withColumn("term", F.lower("word"))
    telling = (
        join_small(words, terms, "term")
        .groupBy("text_hash")
        .agg(F.collect_set(F.struct("word", "posterior")).alias("telling"))
        .checkpoint()
    )
    found = join_small(found.select("*", text_hash), telling, "text_hash", "left")
    any_word = F.array_join(F.transform("telling", lambda t: t["word"]), "|")
    pattern = F.concat(F.lit(PATTERNS["email"] + r"|(?<!\p{L})(?:"), any_word, F.lit(r")(?!\p{L})"))
    posteriors = F.map_from_entries("telling")
    places = F.transform(
        F.filter(located(F.col("text"), pattern), lambda place: ~place["value"].contains("@")),
        lambda place: F.struct(
            place["start"].alias("start"), place["end"].alias("end"), posteriors[place["value"]].alias("posterior")
        ),
    )
    return found.withColumn("terms", F.when(F.col("telling").isNotNull(), places).otherwise(none))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """All columns of `docs`, with spans (see `personal_spans`) and terms (start, end, posterior).

    Terms are all places of words that reveal an entity, in whichever document they stand.
    Null and empty texts have neither. Repeated rows are returned each. Columns of `docs`
    named spans or terms give way to these.
    """
    return _searched(docs.drop("spans", "terms")).select("row.*", "spans", "terms")


def sanitised(docs: DataFrame) -> DataFrame:
    """`docs` with personal data replaced by its kind and revealing words generalised or removed.

    Only the column text changes; all others pass as they are, whatever their names. Null
    and empty texts stay so, repeated rows are returned each, and an empty table gives an
    empty one.
    """
    marked = F.transform("spans", lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), F.concat(F.lit("<"), s["kind"], F.lit(">")).alias("label")))
    words = F.transform("terms", lambda t: F.struct(
        t["start"].alias("start"), t["end"].alias("end"),
        F.when(t["posterior"] < REMOVE_FROM, "<term>").otherwise("").alias("label")))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def replace(state: Column, cut: Column) -> Column:
        kept = F.substring(F.col("text"), state["at"] + 1, F.greatest(cut["start"] - state["at"], F.lit(0)))
        label = F.when(cut["start"] >= state["at"], cut["label"]).otherwise("")
        return F.struct(
            F.greatest(state["at"], cut["end"]).alias("at"), F.concat(state["text"], kept, label).alias("text")
        )

    def finish(state: Column) -> Column:
        return F.concat(state["text"], F.substring(F.col("text"), state["at"] + 1, F.length("text")))

    cuts = F.array_sort(F.concat(marked, words))
    text = F.when(F.size(cuts) > 0, F.aggregate(cuts, start, replace, finish)).otherwise(F.col("text"))
    return _searched(docs).select(F.col("row").withField("text", text).alias("row")).select("row.*")


def personal_data_in_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    found = find_personal_data(spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text"))

    def joined(spans: Column) -> Column:
        return F.array_join(
            F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
        )

    terms = F.transform("terms", lambda t: F.struct(
        t["start"].alias("start"), F.lit(len(PATTERNS)).alias("rank"), t["end"].alias("end"),
        F.lit(TERM).alias("kind"), F.lit("").alias("value")))
    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(count, PATTERNS), F.sha2(joined(F.col("spans")), 256).alias("base_sha256"),
        joined(F.array_sort(F.concat("spans", terms))).alias("spans"), F.size("terms").alias("n_terms"),
    )
