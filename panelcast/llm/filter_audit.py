"""Audit how quality filters interact: what each removes, alone and in every order.

Filters that overlap get credit by where they stand in the order, so one order says little.
What an order does follows from how many documents each *set* of filters removes. A single pass
notes which filters every document fails; these counts give all sets' removals. The step counts
of all orders are differences of two sets. The fair share of a filter, its Shapley value, solves
a small least-squares problem: fit the removals of all sets by a sum of one number per filter,
weighted by set size, where the numbers must add up to what all filters remove together. It is
solved in fractions, so the shares are exact.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import permutations
from math import comb, factorial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: The filters, in the order of the bits that note a failure.
FILTERS = "ABCDE"
LEAST_WORDS = 100
LEAST_DISTINCT_PERCENT = 80
MOST_CAPITALS_PERCENT = 10
SYMBOLS = "[#$%&*|]"
WHITE_SPACE = r"[\x20\x09-\x0D]+"
COUNTS = ("documents", "good", "toxic")


def _failed_alone(text: Column) -> Column:
    """Bits of the filters that judge a text by itself: A few words, B few distinct words,
    C many capitals, D symbols."""
    words = F.array_remove(F.split(text, WHITE_SPACE), "")
    n_words = F.size(words)
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    rules = (
        n_words < LEAST_WORDS,
        F.size(F.array_distinct(words)) * 100 < n_words * LEAST_DISTINCT_PERCENT,
        capitals.cast("long") * 100 > F.length(text).cast("long") * MOST_CAPITALS_PERCENT,
        text.rlike(SYMBOLS),
    )
    return sum((F.when(rule, 1 << bit).otherwise(0) for bit, rule in enumerate(rules)), F.lit(0))


def failed_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """How many documents of each part (language) fail which filters: part, failed (bits in the
    order of FILTERS), documents, good, toxic.

    Filter E fails a text that a smaller doc_id has too, whichever part that is in. Rows that
    repeat a doc_id are documents of their own, and neither is the smaller one. A document without
    an id never fails E and has no labels. A null text is empty and a null language is part ''. A
    document with several labels is good, or toxic, if any of them says so.

    Copies are counted per text before they meet, so a text that many documents share costs a
    few rows.
    """
    text = F.coalesce("text", F.lit(""))
    narrow = docs.select(
        "doc_id",
        F.coalesce("lang", F.lit("")).alias("part"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
        _failed_alone(text).alias("failed"),
    )
    marks = labels.groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    kind = ["digest", "part", "failed", "good", "toxic"]
    rows = narrow.join(marks, "doc_id", "left").fillna(0, ["good", "toxic"])
    repeats = rows.groupBy("doc_id", *kind).agg(F.count("*").alias("n"))
    holder = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "n"))
    without_id = F.sum(F.when(F.col("doc_id").isNull(), F.col("n")).otherwise(0))
    texts = repeats.groupBy(*kind).agg(
        F.sum("n").alias("n"), F.min(holder).alias("first"), without_id.alias("without_id")
    )
    least = F.min("first.doc_id").over(Window.partitionBy("digest"))
    original = F.col("without_id") + F.when(F.col("first.doc_id") == least, F.col("first.n")).otherwise(0)
    split = texts.withColumn("original", original).select(
        *kind,
        F.explode(
            F.array(
                F.struct(F.col("original").alias("documents"), F.lit(0).alias("copy")),
                F.struct((F.col("n") - F.col("original")).alias("documents"), F.lit(1 << 4).alias("copy")),
            )
        ).alias("s"),
    )
    counted = split.where("s.documents > 0").withColumn("failed", F.col("failed").bitwiseOR(F.col("s.copy")))
    of = {"documents": F.col("s.documents")} | {c: F.col(c) * F.col("s.documents") for c in COUNTS[1:]}
    return counted.groupBy("part", "failed").agg(*[F.sum(value).alias(name) for name, value in of.items()])


def shapley_weights(filters: int) -> list[list[int]]:
    """What a removal by each set of filters (by its bits) adds to each filter's Shapley value,
    times the number of orders.

    The normal equations of the weighted fit, bordered by the condition that the values add up to
    the removal by all filters, are solved by elimination for every set's removal at once.
    """
    sets = range(1 << filters)
    weight = {}
    for members in sets:
        size = members.bit_count()
        if 0 < size < filters:
            weight[members] = Fraction(filters - 1, comb(filters, size) * size * (filters - size))
    bits = range(filters)
    rows = []
    for i in bits:
        left = [sum(w for s, w in weight.items() if s >> i & 1 and s >> j & 1) for j in bits]
        rows.append([*left, Fraction(1), *(weight.get(s, 0) * (s >> i & 1) for s in sets)])
    rows.append([*(Fraction(1) for _ in bits), Fraction(0), *(Fraction(s == sets[-1]) for s in sets)])
    for k in range(filters + 1):
        pivot = next(i for i in range(k, filters + 1) if rows[i][k])
        rows[k], rows[pivot] = rows[pivot], rows[k]
        rows[k] = [value / rows[k][k] for value in rows[k]]
        for i in range(filters + 1):
            if i != k:
                rows[i] = [a - rows[i][k] * b for a, b in zip(rows[i], rows[k], strict=True)]
    return [[int(value * factorial(filters)) for value in row[filters + 1 :]] for row in rows[:filters]]


def audit_filters(failures: DataFrame, filters: str = FILTERS) -> DataFrame:
    """Every step of every order of the filters, per part: part, filter_order, step, and the
    documents kept after the step, removed in it, redundant (they fail the filter but were gone),
    unique_fails (they fail this filter only), good_lost and toxic_lost (of those removed), and
    the filter's Shapley value times the number of orders.

    `failures` is as from `failed_filters`, with one letter per filter. Parts without documents
    don't occur; an empty table gives no rows.
    """
    every = (1 << len(filters)) - 1
    hit = [F.col("failed").bitwiseAND(members) != 0 for members in range(every + 1)]
    tables = failures.groupBy("part").agg(
        F.sum("documents").alias("total"),
        *[F.array(*[F.sum(F.when(h, F.col(c)).otherwise(0)) for h in hit]).alias(c) for c in COUNTS],
    )

    def removal(members: Column, count: str = "documents") -> Column:
        return F.get(count, members)

    shares = [
        sum((removal(F.lit(s)) * w for s, w in enumerate(weights) if w), F.lit(0)) for weights in shapley_weights(len(filters))
    ]
    orders = F.lit(["".join(order) for order in permutations(filters)])
    steps = (
        tables.withColumn("shares", F.array(*shares))
        .withColumn("filter_order", F.explode(orders))
        .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(filters)))))
    )

    def bits(letters: Column) -> Column:
        return sum((F.when(F.contains(letters, F.lit(f)), 1 << bit).otherwise(0) for bit, f in enumerate(filters)), F.lit(0))

    letter = F.substring("filter_order", F.col("step"), F.lit(1))
    before = bits(F.substring("filter_order", F.lit(1), F.col("step") - 1))
    steps = steps.withColumn("before", before).withColumn("own", bits(letter))
    after = F.col("before").bitwiseOR(F.col("own"))
    removed = {count: removal(after, count) - removal(F.col("before"), count) for count in COUNTS}
    return steps.select(
        "part",
        "filter_order",
        "step",
        (F.col("total") - removal(after)).alias("kept"),
        removed["documents"].alias("removed"),
        (removal(F.col("own")) - removed["documents"]).alias("redundant"),
        (removal(F.lit(every)) - removal(every - F.col("own"))).alias("unique_fails"),
        removed["good"].alias("good_lost"),
        removed["toxic"].alias("toxic_lost"),
        F.get("shares", F.position(letter, F.lit(filters)) - 1).alias("shapley"),
    )


def document_filter_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """The audit of the five filters over all documents, per language."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return audit_filters(failed_filters(docs, spark.read.parquet(f"{source_dir}/labels.parquet")))
