"""Toxic passages by maximum-scoring segment search over word log-odds.

Labelled documents give each word its log-odds of standing in a toxic document,
with a Dirichlet prior that follows the word's frequency. A linear scan finds
every passage whose words add up to the highest score; how high the best passage
of a clean text of that length gets by chance (an extreme-value law) turns the
score into evidence, and the evidence into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.batches import slices
from panelcast.operators.joins import join_small

#: Prior counts, as a share of the labelled documents, spread over the words by their frequency.
PRIOR_SHARE = 0.05
#: A toxic word's log-odds, at least, and the standard deviations by which they must exceed zero.
LEAST_LOG_ODDS = 3.0
LEAST_Z = 3.0
#: The classifier holds the words with the clearest log-odds, up to this many.
LEXICON_WORDS = 20_000
#: Labelled documents, at most, to which the probability is fitted.
CALIBRATION_DOCS = 20_000
#: A passage is reported if a clean text as long has one as high with at most this chance.
SIGNIFICANT = 0.01

WORD_GAPS = r"[^\p{L}\p{M}\p{N}]+"


@dataclass
class ToxicityModel:
    words: list[str] = field(default_factory=list)
    scores: list[float] = field(default_factory=list)
    gap: float = 0.05  # what each other word takes off a passage's score
    rate: float = 1.0  # of the extreme-value law: passages of score 0 or more per word
    intercept: float = -4.0
    slope: float = 1.0


def _words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """The lower-case words of all texts, and where each text's words begin."""
    lists = pc.split_pattern_regex(pc.utf8_lower(pc.fill_null(texts, "")), pattern=WORD_GAPS)
    return lists.offsets.to_numpy() - lists.offsets[0].as_py(), lists.flatten()


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per slice and word, the toxic and the clean documents with it; ' ' counts the documents, '' their words."""
    for batch in slices(batches):
        toxic = batch.column(2).to_numpy(zero_copy_only=False) == 1
        starts, words = _words(batch.column(1))
        coded = words.dictionary_encode()
        size = len(coded.dictionary)
        row = np.repeat(np.arange(len(toxic)), np.diff(starts))
        seen = np.unique(row * size + coded.indices.to_numpy())
        of_toxic = toxic[seen // size]
        counts = [np.bincount(seen[of_toxic == kind] % size, minlength=size) for kind in (True, False)]
        lengths = np.diff(starts)
        known = pc.not_equal(coded.dictionary, "").to_numpy(zero_copy_only=False)
        extra = [[toxic.sum(), lengths[toxic].sum()], [(~toxic).sum(), lengths[~toxic].sum()]]
        yield pa.RecordBatch.from_arrays(
            [
                pa.concat_arrays([coded.dictionary.filter(pa.array(known)), pa.array([" ", ""])]),
                *(pa.array(np.r_[c[known], e].astype(np.int64)) for c, e in zip(counts, extra, strict=True)),
            ],
            ["word", "toxic_docs", "clean_docs"],
        )


def _lexicon(counts: DataFrame, toxic: int, clean: int) -> DataFrame:
    """Words whose presence speaks for a toxic document, with their log-odds."""
    prior_docs = PRIOR_SHARE * (toxic + clean)
    prior = F.lit(PRIOR_SHARE) * (F.col("toxic_docs") + F.col("clean_docs"))

    def log_odds(docs: str, total: int) -> Column:
        with_word = F.col(docs) + prior
        return F.log(with_word / (F.lit(total + prior_docs + 1) - with_word))

    spread = F.sqrt(1 / (F.col("toxic_docs") + prior) + 1 / (F.col("clean_docs") + prior))
    return (
        counts.where(~F.col("word").isin(" ", ""))
        .withColumn("log_odds", log_odds("toxic_docs", toxic) - log_odds("clean_docs", clean))
        .withColumn("z", F.col("log_odds") / spread)
        .where((F.col("z") >= LEAST_Z) & (F.col("log_odds") >= LEAST_LOG_ODDS))
    )


def passages(places: list[int], scores: list[float], gap: float) -> list[tuple[int, int, float]]:
    """All maximal-scoring runs of words: first and last word, and the score.

    `places` has the scored words in order; every word between them costs `gap`.
    Each run on the stack remembers the nearest one before it that starts lower, so
    the scan takes time in proportion to the scored words.
    """
    stack: list[tuple[float, float, int, int, int]] = []  # sum before, sum after, first, last, lower one below
    total, behind = 0.0, -1
    for place, score in zip(places, scores, strict=True):
        total -= gap * (place - behind - 1)
        before, total, behind, first = total, total + score, place, place
        below = len(stack) - 1
        while True:
            while below >= 0 and stack[below][0] >= before:
                below = stack[below][4]
            if below < 0 or stack[below][1] >= total:
                break
            before, _, first, _, lower = stack[below]
            del stack[below:]
            below = lower
        stack.append((before, total, first, place, below))
    return [(first, last, after - before) for before, after, first, last, _ in stack]


def find_passages(texts: pa.Array, model: ToxicityModel) -> tuple[np.ndarray, list[list[tuple[int, int, float]]]]:
    """The number of words of every text, and its maximal passages."""
    starts, words = _words(texts)
    found: list[list[tuple[int, int, float]]] = [[] for _ in range(len(texts))]
    if model.words:
        code = pc.fill_null(pc.index_in(words, value_set=pa.array(model.words)), -1).to_numpy()
        hits = np.flatnonzero(code >= 0)
        score = np.asarray(model.scores)[code[hits]]
        row = np.searchsorted(starts, hits, "right") - 1
        cuts = np.flatnonzero(np.diff(row)) + 1
        for of in np.split(np.arange(len(hits)), cuts) if len(hits) else ():
            k = row[of[0]]
            found[k] = passages((hits[of] - starts[k]).tolist(), score[of].tolist(), model.gap)
    return np.diff(starts), found


def evidence(best: np.ndarray, n_words: np.ndarray, rate: float) -> np.ndarray:
    """How unlikely it is that a clean text of this length has a passage as good.

    Minus the log of that chance, on a logarithmic scale: once it is small, it hardly matters how small.
    A text without a toxic word has no evidence against it, however short it is.
    """
    expected = rate * np.maximum(n_words, 1) * np.exp(-best)
    chance = np.where(best > 0, -np.expm1(-expected), 1.0)
    return np.log1p(-np.log(np.maximum(chance, 1e-300)))


def score_texts(texts: pa.Array, model: ToxicityModel) -> tuple[np.ndarray, list[list[tuple[int, int, float]]]]:
    """The probability that each text is toxic, and its significant passages."""
    n_words, found = find_passages(texts, model)
    best = np.array([max((s for _, _, s in runs), default=0.0) for runs in found])
    odds = model.intercept + model.slope * evidence(best, n_words, model.rate)
    least = [np.log(model.rate * max(n, 1) / SIGNIFICANT) for n in n_words]
    return 0.5 * (1 + np.tanh(0.5 * odds)), [[r for r in runs if r[2] >= s] for runs, s in zip(found, least, strict=True)]


def _calibrate(model: ToxicityModel, rows: list) -> None:
    """Fit the extreme-value law to the clean documents, then a logistic curve to all."""
    best = np.array([row.best for row in rows], float)
    n_words = np.array([row.n_words for row in rows], float)
    toxic = np.array([row.toxic for row in rows], float)
    if not 0 < toxic.sum() < len(toxic):
        return
    clean = toxic == 0
    model.rate = float(clean.sum() / (np.maximum(n_words[clean], 1) * np.exp(-best[clean])).sum())
    model.intercept, model.slope = logistic(evidence(best, n_words, model.rate), toxic)


def logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Intercept and slope of a logistic curve, with a small penalty so that separable data have one too.

    Newton's steps are halved until they improve the fit; the scale of `x` doesn't matter.
    """
    scale = max(float(x.std()), 1e-9)
    x = np.c_[np.ones(len(x)), x / scale]

    def loss(weights: np.ndarray) -> float:
        odds = x @ weights
        return float(np.logaddexp(0, odds).sum() - y @ odds + 0.5 * weights @ weights)

    weights = np.zeros(2)
    for _ in range(50):
        p = 0.5 * (1 + np.tanh(0.5 * (x @ weights)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.eye(2), x.T @ (p - y) + weights)
        while loss(weights - step) > loss(weights) and np.abs(step).max() > 1e-9:
            step = step / 2
        weights = weights - step
        if np.abs(step).max() < 1e-9:
            break
    return float(weights[0]), float(weights[1] / scale)


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from the documents that `labels` (doc_id, toxic) marks 1 or 0.

    Unlabelled rows and null marks are left out; copies of a text count once, and as toxic
    if any of them is marked so. Without labels of both kinds, the model finds nothing toxic.
    """
    marks = labels.where("toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    hashed = join_small(docs.select("doc_id", F.xxhash64("text").alias("text_hash")), marks, "doc_id")
    once = hashed.groupBy("text_hash").agg(F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic"))
    marks = once.select("doc_id", "toxic").dropDuplicates(["doc_id"]).checkpoint()
    train = join_small(docs.select("doc_id", "text"), marks, "doc_id")
    counts = (
        train.select("doc_id", "text", "toxic")
        .mapInArrow(_count_words, "word string, toxic_docs long, clean_docs long")
        .groupBy("word")
        .agg(F.sum("toxic_docs").alias("toxic_docs"), F.sum("clean_docs").alias("clean_docs"))
        .checkpoint()
    )
    totals = {row.word: (row.toxic_docs, row.clean_docs) for row in counts.where(F.col("word").isin(" ", "")).collect()}
    toxic, clean = totals.get(" ", (0, 0))
    model = ToxicityModel()
    if not toxic or not clean:
        return model
    lexicon = _lexicon(counts, toxic, clean).orderBy(F.desc("z"), "word").limit(LEXICON_WORDS).collect()
    model.words = [row.word for row in lexicon]
    model.scores = [row.log_odds for row in lexicon]
    in_toxic = sum(row.toxic_docs for row in lexicon) / max(totals[""][0], 1)
    in_clean = sum(row.clean_docs for row in lexicon) / max(totals[""][1], 1)
    model.gap = float(max(np.log1p(-min(in_clean, 0.5)) - np.log1p(-min(in_toxic, 0.5)), 0.005))

    def best_passage(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            n_words, found = find_passages(batch.column(1), model)
            best = [max((s for _, _, s in runs), default=0.0) for runs in found]
            columns = [batch.column(2).cast(pa.int32()), pa.array(n_words, pa.int64()), pa.array(best, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, ["toxic", "n_words", "best"])

    share = min(1.0, CALIBRATION_DOCS / (toxic + clean))
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < F.lit(int(share * 1_000_000))
    sample = join_small(docs.select("doc_id", "text"), marks.where(chosen), "doc_id").select("doc_id", "text", "toxic")
    _calibrate(model, sample.mapInArrow(best_passage, "toxic int, n_words long, best double").collect())
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id, score (the probability of being toxic) and the significant passages of every document.

    Passages are first and last word (from 0; words are runs of letters and digits) and
    score. Null and empty texts get the score of a text without toxic words. Repeated rows
    are scored each; further columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64()), ("score", pa.float64())]))
        for batch in slices(batches):
            score, found = score_texts(batch.column(1), model)
            named = [[dict(zip(("first", "last", "score"), run, strict=True)) for run in runs] for runs in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(score), pa.array(named, kind)], ["doc_id", "score", "passages"]
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    passage = "array<struct<first: long, last: long, score: double>>"
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double, passages {passage}")


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """The documents that score under the threshold, with all their columns."""
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, at):
            yield batch.filter(pa.array(score_texts(batch.column(at), model)[0] < threshold))

    return docs.mapInArrow(run, docs.schema)


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of all documents, learnt from the labels outside the held-out fifth."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scored = score_toxicity(docs, fit_toxicity(docs, labels.where(~held_out)))
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted, "passages")
