"""Groups of near-duplicate documents: weighted signatures, bands and a comparison of whole texts.

A document is a set of five-word shingles, and a shingle weighs more the longer its words are.
Each shingle is a stream of random arrivals at a rate of its weight; every register of the
signature keeps the first shingle to arrive there, so two signatures agree in a register with the
probability Jaccard similarity of the two weighted sets (ProbMinHash). Shingles stop arriving once
no register can change. As weights differ by half at most, texts of the wanted plain similarity
agree in most registers too, and so share a band. Exact copies are one text from the start.

The texts of a band are first compared with the one that shares most bands with others, on their
whole shingle sets. That joins most texts of large groups at a low cost. All texts that share a
band and are still apart then have their signatures compared, and where these agree, their sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.batches import mix, slices
from panelcast.operators.joins import join_small

SHINGLE_WORDS = 5
SIMILARITY = 0.8
REGISTERS = 64
BAND_REGISTERS = 3
#: Candidates whose signatures agree in fewer registers than this aren't compared: texts with a
#: similarity of 0.8 agree in 46 of 64 at least on average, and this is five standard deviations less.
LEAST_AGREEING = 28
#: Texts on either side of a block of compared signatures, and of compared sets.
BLOCK_SIGNATURES = 2_000
BLOCK_SETS = 500
#: Shingles that are counted at once.
BLOCK_SHINGLES = 4_096
#: Compared pairs that one task takes, and texts, of signatures and of sets.
TASK_SIGNATURES = 10_000_000, 50_000
TASK_SETS = 250_000, 2_000
#: Rows of a narrow table that are sent to every task at most.
BROADCAST_ROWS = 100_000
#: Rows of buckets, pairs or links that one task takes.
TASK_ROWS = 100_000
#: Texts whose shingle sets one task writes.
TASK_TEXTS = 1_000
#: Text bytes shingled at once; that takes about 40 times their memory.
SHINGLED_BYTES = 3_000_000

_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingles(texts: pa.Array, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of every text, sorted: row and 48-bit hash, whose last four bits tell
    how long the words are.

    Words are lower-case and parted by white space. A shorter text is one shingle; an
    empty one has none.
    """
    lists = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(pc.utf8_lower(pc.fill_null(texts, ""))))
    coded = lists.flatten().dictionary_encode()
    names = coded.dictionary.to_numpy(zero_copy_only=False)
    hashed = pd.util.hash_array(names, categorize=False) if len(names) else np.empty(0, np.uint64)
    words = np.diff(lists.offsets.to_numpy())
    padded = np.maximum(words, size)  # a shorter text is filled up with zeros
    begins = np.cumsum(padded) - padded
    flat = np.zeros(padded.sum(), np.uint64)
    within = np.arange(words.sum()) - np.repeat(np.cumsum(words) - words, words)
    flat[np.repeat(begins, words) + within] = hashed[coded.indices.to_numpy()]
    letters = np.zeros(len(flat), np.int64)
    lengths = pc.utf8_length(coded.dictionary).to_numpy(zero_copy_only=False).astype(np.int64)
    letters[np.repeat(begins, words) + within] = lengths[coded.indices.to_numpy()]
    joined = np.zeros(max(len(flat) - size + 1, 0), np.uint64)
    long = np.zeros(len(joined), np.int64)
    for k in range(size):
        joined = joined * _STEP + flat[k : k + len(joined)]
        long += letters[k : k + len(joined)]
    row = np.repeat(np.arange(len(words), dtype=np.uint64), padded)[: len(joined)]
    begins_here = np.arange(len(joined)) <= np.repeat(begins + padded - size, padded)[: len(joined)]
    empty = pc.equal(pc.utf8_trim_whitespace(pc.fill_null(texts, "")), "").to_numpy(zero_copy_only=False)
    keep = begins_here & ~empty[row.astype(np.int64)]
    lasts = np.minimum(long[keep] // (size // 2), 15).astype(np.uint64)
    key = np.sort(row[keep] << np.uint64(48) | mix(joined[keep]) >> np.uint64(20) << np.uint64(4) | lasts)
    key = key[np.r_[True, key[1:] != key[:-1]]] if len(key) else key
    return (key >> np.uint64(48)).astype(np.int64), key & np.uint64((1 << 48) - 1)


def signatures(row: np.ndarray, shingle: np.ndarray, rows: int) -> np.ndarray:
    """ProbMinHash: per row and register, the shingle that arrives there first."""
    arrived = np.full(rows * REGISTERS, np.inf)
    winner = np.zeros(rows * REGISTERS, np.uint64)
    stream, time = mix(shingle + _STEP), np.zeros(len(shingle))
    weight = 1 + (shingle & np.uint64(15)).astype(float) / 30
    while len(row):
        stream = stream + _STEP
        drawn = mix(stream)
        time = time - np.log(((drawn >> np.uint64(11)).astype(float) + 0.5) * 2.0**-53) / weight
        register = row * REGISTERS + (drawn & np.uint64(REGISTERS - 1)).astype(np.int64)
        early = np.flatnonzero(time < arrived[register])
        np.minimum.at(arrived, register[early], time[early])
        won = early[time[early] == arrived[register[early]]]
        winner[register[won]] = shingle[won]
        latest = arrived.reshape(rows, REGISTERS).max(axis=1)
        on = time < latest[row]
        row, shingle, stream, time, weight = row[on], shingle[on], stream[on], time[on], weight[on]
    return winner.reshape(rows, REGISTERS)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, most=SHINGLED_BYTES):
        texts = batch.column(1)
        row, shingle = shingles(texts)
        signature = signatures(row, shingle, len(texts))
        filled = np.bincount(row, minlength=len(texts)) > 0
        n = REGISTERS // BAND_REGISTERS
        bands = np.zeros((len(texts), n), np.uint64)
        for k in range(BAND_REGISTERS):
            bands = mix(bands * _STEP + signature[:, k * n : (k + 1) * n])
        bands = mix(bands + np.arange(n, dtype=np.uint64)).view(np.int64)
        marks = (signature >> np.uint64(4) & np.uint64(0x7FFF)).astype(np.int16)
        key = [hashlib.md5((text or "").encode()).digest() for text in texts.to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0),
                pa.array(key, pa.binary()),
                pa.array([list(b) if f else [] for b, f in zip(bands, filled, strict=True)], pa.list_(pa.int64())),
                pa.array(list(marks), pa.list_(pa.int16())),
            ],
            ["doc_id", "text_key", "bands", "marks"],
        )


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, most=SHINGLED_BYTES):
        row, shingle = shingles(batch.column(1))
        offsets = np.searchsorted(row, np.arange(batch.num_rows + 1)).astype(np.int32)
        sets = pa.ListArray.from_arrays(pa.array(offsets), pa.array(shingle.astype(np.int64)))
        yield pa.RecordBatch.from_arrays([batch.column(2), sets], ["node", "shingles"])


def _tasks(rows: int) -> int:
    """Tasks for a narrow table; without this, a few rows would be spread over as many files as a large table."""
    return 1 + rows // TASK_ROWS


def _shared_buckets(texts: DataFrame) -> DataFrame:
    """The bands that several texts share: bucket, node and texts."""
    buckets = texts.select("node", F.explode("bands").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.count("*").alias("texts")).where("texts > 1")
    return buckets.join(shared, "bucket").select("bucket", "node", "texts").checkpoint()


def _first_candidates(buckets: DataFrame) -> DataFrame:
    """Pairs (a, b): the text of each bucket that shares most with others meets the rest.

    Edited copies resemble their original more than each other, and so share more with it.
    """
    shared = buckets.groupBy("node").agg(F.sum("texts").alias("shared"))
    first = buckets.join(shared, "node").groupBy("bucket").agg(F.max_by("node", F.struct("shared", "node")).alias("b"))
    met = buckets.join(first, "bucket").where("node <> b")
    return met.select(F.greatest("node", "b").alias("a"), F.least("node", "b").alias("b")).distinct()


def _apart(buckets: DataFrame, roots: DataFrame) -> DataFrame:
    """The texts of each bucket that holds several roots: unit, node, root. Of two texts, one has met the other."""
    rooted = buckets.where("texts > 2").select(F.col("bucket").alias("unit"), "node").join(roots, "node", "left")
    rooted = rooted.withColumn("root", F.coalesce("root", "node")).checkpoint()
    several = rooted.groupBy("unit").agg(F.min("root").alias("a"), F.max("root").alias("b")).where("a < b")
    return rooted.join(several.select("unit"), "unit").select("unit", "node", "root").checkpoint()


def _blocks(apart: DataFrame, size: int) -> DataFrame:
    """Deals the comparisons of each unit out: unit, one, other (the block), node, root and outside.

    Texts of a unit's largest root are compared only with those outside it. A block has about `size`
    texts on either side.
    """
    of_root = apart.groupBy("unit", "root").agg(F.count("*").alias("texts"))
    units = of_root.groupBy("unit").agg(
        F.max_by("root", F.struct("texts", "root")).alias("largest"), F.sum("texts").alias("all"), F.max("texts").alias("inside")
    )

    def parts(texts: F.Column) -> F.Column:
        return F.ceil(texts / size)

    dealt = apart.join(units, "unit").withColumns(
        {"ones": parts(F.col("all") - F.col("inside")), "others": parts(F.col("all")), "hash": F.xxhash64("node")}
    )
    each = dealt.withColumn("other", F.pmod("hash", "others")).withColumn("one", F.explode(F.sequence(F.lit(0), F.col("ones") - 1)))
    outside = dealt.where("root <> largest").withColumn("one", F.pmod("hash", "ones"))
    outside = outside.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("others") - 1)))
    columns = [F.col(name).cast("long") for name in ("one", "other", "node", "root")]
    return each.select("unit", *columns, F.lit(False).alias("outside")).union(outside.select("unit", *columns, F.lit(True)))


def _by_block(rows: pa.Table, compare: Callable[[pa.Table], pa.Table]) -> pa.Table:
    """Applies `compare` to each block of `rows`."""
    keys = np.stack([rows[name].to_numpy() for name in ("unit", "one", "other")])
    order = np.lexsort(keys)
    begins = np.flatnonzero(np.r_[True, (np.diff(keys[:, order]) != 0).any(0)])
    rows = rows.take(order)
    return pa.concat_tables([compare(rows.slice(a, b - a)) for a, b in zip(begins, np.r_[begins[1:], len(rows)], strict=True)])


def _links_in(blocks: DataFrame, compare: Callable[[pa.Table], pa.Table], tasks: int) -> DataFrame:
    """The links (a, b) that `compare` finds in the blocks. A task takes several, as most are small."""
    dealt = blocks.withColumn("task", F.pmod(F.xxhash64("unit", "one", "other"), F.lit(tasks))).repartition(tasks, "task")
    return dealt.groupBy("task").applyInArrow(lambda rows: _by_block(rows, compare), "a long, b long")


def _tasks_for(apart: DataFrame, pairs: int, texts: int) -> int:
    """How many tasks it takes to compare the units, with so many pairs and texts in each."""
    of_root = apart.groupBy("unit", "root").agg(F.count("*").cast("double").alias("texts"))
    units = of_root.groupBy("unit").agg(F.sum("texts").alias("all"), F.max("texts").alias("inside"))
    compared = F.sum(F.col("all") * (F.col("all") - F.col("inside")))
    most = units.agg(F.greatest(compared / pairs, F.sum("all") * 2 / texts)).first()[0]
    return 1 + int(most or 0)


def _resembling(block: pa.Table) -> pa.Table:
    """Links (a, b) that connect the texts of a block as far as their signatures agree enough across roots."""
    marks = block["marks"].combine_chunks().flatten().to_numpy().reshape(-1, REGISTERS)
    node, root, outside = (block[name].to_numpy() for name in ("node", "root", "outside"))
    ones, others = np.flatnonzero(outside), np.flatnonzero(~outside)
    agreeing = np.zeros((len(ones), len(others)), np.int8)
    for k in range(REGISTERS):
        agreeing += marks[ones, k][:, None] == marks[others, k]
    one, other = np.nonzero((agreeing >= LEAST_AGREEING) & (root[ones][:, None] != root[others]))
    one, other = ones[one], others[other]
    label = np.arange(len(node))
    while True:  # every text takes the least label around it
        least = np.minimum(label[one], label[other])
        before = label.copy()
        np.minimum.at(label, one, least)
        np.minimum.at(label, other, least)
        if (label == before).all():
            break
    linked = np.flatnonzero(label != np.arange(len(node)))
    return pa.table({"a": node[linked], "b": node[label[linked]]})


def _compare(block: pa.Table, similarity: float) -> pa.Table:
    """Links (a, b) between the outside texts of a block and the others: one for each text and other root."""
    sets = block["shingles"].combine_chunks()
    sizes = pc.list_value_length(sets).to_numpy(zero_copy_only=False)
    node, root, outside = (block[name].to_numpy() for name in ("node", "root", "outside"))
    _, shingle, texts = np.unique(sets.flatten().to_numpy(), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sizes)), sizes)
    several = texts > 1
    row, shingle = row[several[shingle]], (np.cumsum(several) - 1)[shingle[several[shingle]]]
    order = np.argsort(shingle, kind="stable")
    row, shingle = row[order], shingle[order]
    ones, others = np.flatnonzero(outside), np.flatnonzero(~outside)
    common = np.zeros((len(ones), len(others)), np.float32)
    for begin in range(0, int(several.sum()), BLOCK_SHINGLES):
        here = slice(*np.searchsorted(shingle, [begin, begin + BLOCK_SHINGLES]))
        held = np.zeros((len(sizes), BLOCK_SHINGLES), np.float32)
        held[row[here], shingle[here] - begin] = 1
        common += held[ones] @ held[others].T
    common = common.astype(np.float64)
    alike = common >= similarity * (sizes[ones][:, None] + sizes[others] - common)
    one, other = np.nonzero(alike & (root[ones][:, None] != root[others]))
    _, first = np.unique(np.stack([ones[one], root[others[other]]]), axis=1, return_index=True)
    return pa.table({"a": node[ones[one[first]]], "b": node[others[other[first]]]})


class _Verifier:
    """Finds the pairs that have the wanted Jaccard similarity. Keeps the shingle sets it has made."""

    def __init__(self, docs: DataFrame, texts: DataFrame, similarity: float, tasks: int) -> None:
        self.docs, self.texts, self.similarity, self.tasks = docs, texts, similarity, tasks
        self.sets = docs.sparkSession.createDataFrame([], "node long, shingles array<long>")

    def links(self, candidates: DataFrame) -> DataFrame:
        candidates = candidates.coalesce(self.tasks).checkpoint()
        agreeing = F.filter(F.arrays_zip("one", "other"), lambda pair: pair["one"] == pair["other"])
        pairs = self._of_both(candidates, self.texts, "marks").where(F.size(agreeing) >= LEAST_AGREEING)
        pairs = pairs.select("a", "b").coalesce(self.tasks).checkpoint()
        self._make_sets(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct())
        common = F.size(F.array_intersect("one", "other"))
        alike = common >= self.similarity * (F.size("one") + F.size("other") - common)
        found = self._of_both(pairs, self.sets, "shingles").where(alike)
        return found.select("a", "b").coalesce(self.tasks).checkpoint()

    def links_between(self, apart: DataFrame) -> DataFrame:
        """Links between the texts of a unit that have different roots.

        Texts with agreeing signatures form groups, whatever the units are; each group's sets are
        compared once.
        """
        marks = self.texts.select("node", "marks")
        blocks = join_small(_blocks(apart, BLOCK_SIGNATURES), marks, "node", max_rows=BROADCAST_ROWS)
        groups = connected(_links_in(blocks, _resembling, _tasks_for(apart, *TASK_SIGNATURES)))
        groups = groups.select("node", F.col("root").alias("unit"))
        apart = apart.select("node", "root").distinct().join(groups, "node").select("unit", "node", "root").checkpoint()
        self._make_sets(apart.select("node"))
        blocks = _blocks(apart, BLOCK_SETS).join(self.sets, "node")
        compare = partial(_compare, similarity=self.similarity)
        return _links_in(blocks, compare, _tasks_for(apart, *TASK_SETS)).checkpoint()

    @staticmethod
    def _of_both(pairs: DataFrame, nodes: DataFrame, column: str) -> DataFrame:
        """The pairs with a column of both their texts, as `one` and `other`."""
        sides = pairs.select(F.explode(F.array("a", "b")).alias("node"), "a", "b")
        both = join_small(nodes.select("node", column), sides, "node", max_rows=BROADCAST_ROWS)
        both = both.groupBy("a", "b").agg(F.collect_list(column).alias("of"))
        return both.select("a", "b", F.col("of")[0].alias("one"), F.col("of")[1].alias("other"))

    def _make_sets(self, nodes: DataFrame) -> None:
        missing = nodes.join(self.sets.select("node"), "node", "left_anti")
        where = self.texts.join(missing, "node").select("doc_id", "node", "text_key").coalesce(self.tasks).checkpoint()
        if where.isEmpty():
            return
        made = (
            join_small(self.docs.select("doc_id", "text"), where, "doc_id")
            .where(F.unhex(F.md5("text")) == F.col("text_key"))
            .select("doc_id", "text", "node")
            .mapInArrow(_shingle_sets, "node long, shingles array<long>")
            .dropDuplicates(["node"])
            .coalesce(1 + where.count() // TASK_TEXTS)
            .checkpoint()
        )
        self.sets = self.sets.union(made)


def _roots(docs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The root of every text that resembles another."""
    buckets = _shared_buckets(texts)
    tasks = _tasks(buckets.count())
    verifier = _Verifier(docs, texts, similarity, tasks)
    links = verifier.links(_first_candidates(buckets.coalesce(tasks)))
    roots = connected(links)
    missed = verifier.links_between(_apart(buckets, roots))
    return roots if missed.isEmpty() else connected(missed.union(roots.toDF("a", "b")))


def connected(links: DataFrame) -> DataFrame:
    """The smallest member (root) of the component of every node that `links` (a, b) has.

    Alternates two steps until nothing changes: each node's larger neighbours, then its
    smaller ones, are linked to the smallest node around it. Every pass writes its links
    to the checkpoint folder.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = links.distinct().checkpoint()
    tasks = _tasks(links.count())
    links, before = links.coalesce(tasks), None
    while True:
        both = links.union(links.select("b", "a")).toDF("a", "b")
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.coalesce(tasks).distinct().coalesce(tasks)
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        links = small.where("a <> b").coalesce(tasks).distinct().coalesce(tasks).checkpoint()
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now


def near_duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The class of every row of `docs`: doc_id, class_id (its smallest doc_id) and text_key.

    Two texts whose five-word shingle sets have this Jaccard similarity are in one class,
    and so are those that a chain of such pairs connects. Null, empty and blank texts are
    near-duplicates of nothing but their exact copies (null counts as empty). Rows without
    an id can only be copies. Repeated rows are returned each.
    """
    signed = docs.select("doc_id", "text").mapInArrow(
        _sign,
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text_key binary, bands array<long>, marks array<short>",
    )
    signed = signed.checkpoint()
    texts = (
        signed.groupBy("text_key")
        .agg(F.min("doc_id").alias("doc_id"), *(F.first(name).alias(name) for name in ("bands", "marks")))
        .withColumn("node", F.monotonically_increasing_id())
        .checkpoint()
    )
    rooted = texts.join(_roots(docs, texts, similarity), "node", "left").select(
        "text_key", "doc_id", F.coalesce("root", "node").alias("root")
    )
    classes = rooted.groupBy("root").agg(F.min("doc_id").alias("class_id"))
    named = rooted.join(classes, "root").select("text_key", "class_id").checkpoint()
    return signed.select("doc_id", "text_key").join(named, "text_key").select("doc_id", "class_id", "text_key")


def keep_one_of_each(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The documents without their near-duplicates: the one with the smallest id stays, with all columns.

    Of rows that repeat an id, one stays. Rows without an id stay.
    """
    classes = near_duplicate_classes(docs, similarity).where("doc_id IS NOT NULL")
    ids = classes.groupBy("doc_id").agg(F.min("class_id").alias("class_id"), F.count("*").alias("rows")).checkpoint()
    kept = join_small(docs, ids.where("doc_id <> class_id").select("doc_id"), "doc_id", "left_anti")
    repeated = ids.where("rows > 1").select("doc_id").checkpoint()
    if repeated.isEmpty():
        return kept
    once = join_small(kept, repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return join_small(kept, repeated, "doc_id", "left_anti").union(once)


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The near-duplicate class of every document, with the number of documents in it."""
    classes = near_duplicate_classes(spark.read.parquet(f"{source_dir}/documents.parquet")).checkpoint()
    sizes = classes.groupBy("class_id").agg(F.count("*").alias("class_size"))
    return classes.join(sizes, "class_id").select("doc_id", "class_id", "class_size")
