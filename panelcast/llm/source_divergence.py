"""Audit how much the sources of a language differ in the terms they use.

Terms are counted inside Arrow batches without making a Python string of any occurrence. A short
term fits into one or two 64-bit words, so numpy sorts those by 16-bit digits and counts equal
neighbours; longer terms are sorted as bytes, one bucket for each length. Only distinct terms leave
a batch. Spark adds the counts up, keeps the terms that enough documents of a language hold, and
compares the sources by smoothed shares in whole billionths, so the result doesn't depend on how
the rows are spread.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.llm.batches import slices
from panelcast.operators.materialize import materialize

#: A term is kept if so many documents of its language hold it.
LEAST_DOCUMENTS = 30
#: Added to every count before shares are taken.
SMOOTHING = 5
#: Shares are counted in parts of this number.
SCALE = 1_000_000_000
#: Telling terms reported for each source.
TOP_TERMS = 50
#: Text bytes counted at once.
COUNTED_BYTES = 16_000_000
#: Counts of kept terms that one task compares, and cells of its table of shares.
ENTRIES_PER_TASK = 500_000
CELLS = 4_000_000
COUNT_SCHEMA = "lang string, source string, term string, n long, docs long"
PAIR_SCHEMA = "lang string, source string, item string, value long"


def radix_order(words: list[np.ndarray]) -> np.ndarray:
    """The stable order of rows by several uint64 keys, the least important one first."""
    order = np.arange(len(words[0]))
    for word in words:
        for shift in range(0, 64, 16):
            digit = (word >> np.uint64(shift)).astype(np.uint16)
            if len(digit) and digit.min() != digit.max():
                order = order[np.argsort(digit[order], kind="stable")]
    return order


def term_spans(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lower-case bytes of the texts, and every term's begin, length and row. A term is a longest
    run of ASCII letters and characters beyond ASCII."""
    bounds = np.frombuffer(column.buffers()[1], np.int32, len(column) + 1, column.offset * 4).astype(np.int64)
    data = np.zeros(bounds[-1] - bounds[0] + 8, np.uint8)
    if bounds[-1] > bounds[0]:
        data[:-8] = np.frombuffer(column.buffers()[2], np.uint8, bounds[-1] - bounds[0], bounds[0])
    bounds -= bounds[0]
    data[(data >= 65) & (data <= 90)] += 32
    inside = (data >= 128) | ((data >= 97) & (data <= 122))
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[bounds[:-1]] = inside[bounds[:-1]]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | begins[1:]
    begin = np.flatnonzero(begins)
    length = np.flatnonzero(ends) + 1 - begin
    return data, begin, length, np.searchsorted(bounds, begin, "right") - 1


def _runs(changes: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where runs of equal keys begin, their lengths and the different rows in each."""
    changes[:1] = True
    first = np.flatnonzero(changes)
    new_row = changes.copy()
    new_row[1:] |= row[1:] != row[:-1]
    return first, np.diff(first, append=len(row)), np.add.reduceat(new_row.astype(np.int64), first)


def _strings(cells: np.ndarray) -> pa.Array:
    """Rows of bytes, padded with zeros, as strings."""
    used = cells != 0
    ends = np.concatenate([[0], np.cumsum(used.sum(1))]).astype(np.int32)
    return pa.Array.from_buffers(pa.string(), len(cells), [None, pa.py_buffer(ends), pa.py_buffer(cells[used])])


def count_terms(column: pa.Array, group: np.ndarray) -> Iterator[tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]]:
    """For each length bucket the groups, terms, occurrences and numbers of rows."""
    data, begin, length, row = term_spans(column)
    group = group.astype(np.uint64)
    at = np.ndarray((len(data) - 7,), ">u8", data, 0, (1,))
    for n_words, picked in ((1, length <= 8), (2, (length > 8) & (length <= 16))):
        if not picked.any():
            continue
        start, size, of = begin[picked], length[picked], row[picked]
        # Bytes beyond the term are cut off the last word; the first one of two is always full.
        last = at[start + 8 * (n_words - 1)].astype(np.uint64)
        unused = (8 * n_words - size).astype(np.uint64) * np.uint64(8)
        words = [last >> unused << unused]
        if n_words == 2:
            words.append(at[start].astype(np.uint64))
        order = radix_order([*words, group[of]])
        keys, of = np.stack([*words[::-1], group[of]], 1)[order], of[order]
        changes = np.ones(len(of), bool)
        changes[1:] = (keys[1:] != keys[:-1]).any(1)
        first, n, docs = _runs(changes, of)
        cells = np.ascontiguousarray(keys[first, :-1]).astype(">u8").view(np.uint8)
        yield keys[first, -1].astype(np.int64), _strings(cells), n, docs
    for size in np.unique(length[length > 16]):
        picked = length == size
        start, of = begin[picked], row[picked]
        cells = data[start[:, None] + np.arange(size)]
        order = np.argsort(cells.view(f"S{size}")[:, 0], kind="stable")
        order = order[radix_order([group[of[order]]])]
        cells, of = cells[order], of[order]
        changes = np.ones(len(of), bool)
        changes[1:] = (cells[1:] != cells[:-1]).any(1) | (group[of[1:]] != group[of[:-1]])
        first, n, docs = _runs(changes, of)
        yield group[of[first]].astype(np.int64), _strings(cells[first]), n, docs


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, text=2, most=COUNTED_BYTES):
        # A source's name is told from its language's by the codes, not by a separator.
        lang, source = (batch.column(i).dictionary_encode() for i in (0, 1))
        code = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()
        for group, terms, n, docs in count_terms(batch.column(2), code):
            names = [d.dictionary.take(pa.array(i)) for d, i in
                     zip((lang, source), np.divmod(group, len(source.dictionary)), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [*names, terms, pa.array(n, pa.int64()), pa.array(docs, pa.int64())],
                ["lang", "source", "term", "n", "docs"],
            )


def _share(n: Column, total: Column, terms: Column) -> Column:
    """The smoothed share of a count, exact for every size of the counts."""
    wide = [value.cast("decimal(20,0)") for value in (n + SMOOTHING, total + SMOOTHING * terms)]
    return 1 + F.call_function("div", F.lit(SCALE).cast("decimal(10,0)") * wide[0], wide[1])


def _differences(terms: pa.Table, groups: pa.Table) -> pa.Table:
    """Summed differences between the shares of every two sources, over the terms of one task."""
    sources, absent = groups["source"].combine_chunks(), groups["absent"].to_numpy()
    sums = np.zeros((len(sources), len(sources)), np.int64)
    if len(terms):
        term = terms["term"].combine_chunks().dictionary_encode().indices.to_numpy()
        source = pc.index_in(terms["source"].combine_chunks(), sources).to_numpy()
        order = np.argsort(term, kind="stable")
        term, source, share = term[order], source[order], terms["share"].to_numpy()[order]
        at_once = max(1, CELLS // len(sources))
        for begin in range(0, term[-1] + 1, at_once):
            low, high = np.searchsorted(term, [begin, begin + at_once])
            table = np.tile(absent, (min(at_once, term[-1] + 1 - begin), 1))
            table[term[low:high] - begin, source[low:high]] = share[low:high]
            for i in range(len(sources)):
                sums[i] += np.abs(table - table[:, i : i + 1]).sum(0)
    one, other = np.nonzero(~np.eye(len(sources), dtype=bool))
    lang = pa.array([groups["lang"][0].as_py()] * len(one), pa.string())
    return pa.table(
        {"lang": lang, "source": sources.take(one), "item": sources.take(other), "value": sums[one, other]}
    )


def _ranked(rows: DataFrame, part: str) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")
    return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))


def source_divergence(docs: DataFrame) -> DataFrame:
    """How far the sources of each language are apart (part `pair`, item: the other source) and
    which terms tell a source from its language (part `term`), ranked for each source: lang,
    source, part, item, value (billionths), rank.

    Null texts, languages and sources count as ''. Rows that repeat an id count as documents of
    their own. A source without kept terms is compared like any other; a language's only source
    has no pairs. An empty table gives no rows.
    """
    named = [F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")]
    counts = docs.select(*named).mapInArrow(_counted, COUNT_SCHEMA).groupBy("lang", "source", "term")
    counts = counts.agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    in_language = Window.partitionBy("lang", "term")
    first = F.row_number().over(in_language.orderBy("source")) == 1
    counts = counts.select(
        "lang", "source", "term", "n", F.sum("n").over(in_language).alias("lang_n"),
        F.sum("docs").over(in_language).alias("docs"), first.cast("long").alias("first"),
    )
    kept = materialize(counts.where(F.col("docs") >= LEAST_DOCUMENTS).drop("docs"))
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.sum("first").alias("terms"), F.count("*").alias("entries"))
    groups = docs.select(*named[:2]).distinct().join(totals, ["lang", "source"], "left").fillna(0)
    of_language = Window.partitionBy("lang")
    groups = groups.select(
        "lang", "source", "total",
        F.sum("total").over(of_language).alias("lang_total"),
        F.sum("terms").over(of_language).alias("terms"),
        F.floor(F.sum("entries").over(of_language) / ENTRIES_PER_TASK).alias("last_task"),
    )
    groups = materialize(groups)
    shares = kept.join(groups, ["lang", "source"]).select(
        "lang", "source", "term",
        F.pmod(F.xxhash64("term"), F.col("last_task") + 1).alias("task"),
        _share(F.col("n"), F.col("total"), F.col("terms")).alias("share"),
        _share(F.col("lang_n"), F.col("lang_total"), F.col("terms")).alias("lang_share"),
    )
    telling = shares.where("share > lang_share").select(
        "lang", "source", F.col("term").alias("item"), (F.col("share") - F.col("lang_share")).alias("value")
    )
    absent = F.when(F.col("terms") > 0, _share(F.lit(0), F.col("total"), F.greatest("terms", F.lit(1)))).otherwise(0)
    compared = groups.select("lang", "source", absent.alias("absent"), F.explode(F.sequence(F.lit(0).cast("long"), "last_task")).alias("task"))
    apart = (
        shares.select("lang", "task", "source", "term", "share").groupBy("lang", "task")
        .cogroup(compared.groupBy("lang", "task"))
        .applyInArrow(_differences, PAIR_SCHEMA)
        .groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    )
    return _ranked(apart, "pair").union(_ranked(telling, "term").where(F.col("rank") <= TOP_TERMS))


def document_source_divergence(spark: SparkSession, source_dir: str) -> DataFrame:
    """The audit over all documents."""
    return source_divergence(spark.read.parquet(f"{source_dir}/documents.parquet"))
