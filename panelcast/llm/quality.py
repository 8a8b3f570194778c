"""Quality rules whose thresholds follow each language and source.

Every document is measured; quantile sketches of the measures and of the texts' lengths
are built per language and source and merged into one per language. Both have a say in a
source's thresholds: its own the more, the more documents it has. A document fails where
it lies far outside the usual range of its group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators.joins import join_small

WHITE_SPACE = "\t\n\x0b\x0c\r "
SYMBOLS = "#*$%&|<>"
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50

#: Measures: what each is a share of, and how many of these any text may have. What share that
#: is depends on how long a group's short texts are.
MEASURES = {"symbol_share": ("word_chars", 10), "shout_share": ("word_chars", 10), "repeat_share": ("n_words", 15)}
#: How many ranges (between the quartiles) above the upper quartile a document may lie.
RANGES = 3.0
#: The part of a group's texts that counts as short.
SHORT = 0.1
#: A source with this many documents has as much say in its thresholds as its language.
EVEN_DOCUMENTS = 100


def _without(text: Column, characters: str) -> Column:
    return F.length(F.translate(text, characters, ""))


def measured(docs: DataFrame) -> DataFrame:
    """`docs` with n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and n_shouts (exclamation marks)."""
    text = F.coalesce(docs["text"], F.lit(""))
    words = F.array_remove(F.split(text, "[\\x09-\\x0D\\x20]++"), "")
    lines = F.filter(F.split(text, "\n"), lambda line: _without(line, WHITE_SPACE) > 0)
    docs = docs.withColumns({"_words": words, "_lines": lines}).withColumns(
        {
            "n_words": F.size("_words").cast("long"),
            "word_chars": _without(text, WHITE_SPACE).cast("long"),
            "n_symbols": (F.length(text) - _without(text, SYMBOLS)).cast("long"),
            "n_shouts": (F.length(text) - _without(text, "!")).cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "_windows": F.when(
                F.size("_words") >= 3,
                F.transform(
                    F.sequence(F.lit(0), F.size("_words") - 3),
                    lambda i: F.xxhash64(*(F.col("_words")[i + k] for k in range(3))),
                ),
            ),
        }
    )
    # Equal windows are neighbours once sorted; those with such a neighbour cover their words.
    placed = F.sort_array(F.transform("_windows", lambda window, i: F.struct(window.alias("window"), i.alias("at"))))
    docs = docs.withColumn("_placed", F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), placed))

    def same(item: Column, k: Column) -> Column:
        return F.coalesce(F.get("_placed", k)["window"] == item["window"], F.lit(False))

    twice = F.filter("_placed", lambda item, k: same(item, k - 1) | same(item, k + 1))
    docs = docs.withColumn("_at", F.sort_array(F.transform(twice, lambda item: item["at"])))
    new = F.transform("_at", lambda at, k: F.least(F.lit(3), at - F.coalesce(F.get("_at", k - 1), F.lit(-3))))
    covered = F.aggregate(new, F.lit(0), lambda total, words: total + words)
    return docs.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop(
        "_words", "_lines", "_windows", "_placed", "_at"
    )


def thresholds(docs: DataFrame) -> DataFrame:
    """The highest usual value of every measure, per lang and source.

    Lengths only count of texts with enough words to pass; a group without such texts has no say."""
    long_enough = F.col("n_words") >= LEAST_WORDS
    sketched = {name: F.kll_sketch_agg_double(name) for name in MEASURES}
    for name in {of for of, _ in MEASURES.values()}:
        sketched[name] = F.kll_sketch_agg_double(F.when(long_enough, F.col(name)).cast("double"))
    sketches = docs.groupBy("lang", "source").agg(
        F.count_if(long_enough).alias("documents"), *(sketch.alias(name) for name, sketch in sketched.items())
    )
    sketches = sketches.checkpoint()
    merged = sketches.groupBy("lang").agg(
        F.sum("documents").alias("documents_of_lang"), *(F.kll_merge_agg_double(m).alias(f"{m}_of_lang") for m in sketched)
    )

    def highest(measure: str, group: str = "") -> Column:
        of, any_text = MEASURES[measure]
        low, high = (F.kll_sketch_get_quantile_double(f"{measure}{group}", F.lit(q)) for q in (0.25, 0.75))
        short = F.kll_sketch_get_quantile_double(f"{of}{group}", F.lit(SHORT))
        usual = high + F.greatest(RANGES * (high - low), F.lit(any_text) / short)
        return F.when(F.col(f"documents{group}") > 0, usual).otherwise(0.0)

    own = F.col("documents") / (F.col("documents") + EVEN_DOCUMENTS)
    return sketches.join(merged, "lang").select(
        "lang", "source", *((own * highest(m) + (1 - own) * highest(m, "_of_lang")).alias(f"most_{m}") for m in MEASURES)
    )


def apply_quality_rules(docs: DataFrame) -> DataFrame:
    """doc_id, the measures, base_failed and kept of every row of `docs` (doc_id, text, lang, source).

    base_failed: fewer than 50 words, or over half of them in repeated windows. Null texts
    have no words. Missing languages and sources form groups of their own. Further columns
    are ignored.
    """
    missing = {name: F.coalesce(F.col(name), F.lit("")) for name in ("lang", "source")}
    docs = measured(docs.select("doc_id", "text", *(value.alias(name) for name, value in missing.items()))).drop("text")
    characters, words = (F.greatest(F.col(name), F.lit(1)) for name in ("word_chars", "n_words"))
    docs = docs.withColumns(
        {
            "symbol_share": F.col("n_symbols") / characters,
            "shout_share": F.col("n_shouts") / characters,
            "repeat_share": F.col("n_repeat_words") / words,
        }
    ).checkpoint()
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    usual = F.lit(True)
    for measure in MEASURES:
        usual &= F.col(measure) <= F.col(f"most_{measure}")
    return join_small(docs, thresholds(docs).checkpoint(), ["lang", "source"]).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & usual).alias("kept"),
    )


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """The quality verdict on every document."""
    return apply_quality_rules(spark.read.parquet(f"{source_dir}/documents.parquet"))
