"""Language identification with string kernels.

Two texts are alike if they share many different n-grams of one to three bytes,
whatever their lengths (a blended-spectrum presence kernel). A few labelled texts
serve as landmarks (Nyström), and kernel ridge regression learns one language
against the rest for each. Its weights fold into the landmarks' n-grams, so that
whole batches of texts are scored by one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.llm.batches import slices
from panelcast.operators.joins import join_small

#: N-grams are told apart by a hash of this many values.
GRAMS = 1 << 14
#: Labelled texts per language, at most, that the classifier is fitted to; so many in all are landmarks.
TEXTS_PER_LANGUAGE = 400
LANDMARKS = 240
RIDGE = 1e-2
ROWS = 512
UNKNOWN = "und"


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # per n-gram and language


def presence(texts: pa.Array) -> np.ndarray:
    """Which n-grams every text has, in lower case: a row of zeros and ones each."""
    lower = pc.utf8_lower(pc.fill_null(texts, ""))
    size = pc.binary_length(lower).to_numpy()
    data = np.frombuffer("".join(lower.to_pylist()).encode(), np.uint8).astype(np.uint32)
    row = np.repeat(np.arange(len(size)) * GRAMS, size)
    left = np.repeat(np.cumsum(size), size) - np.arange(len(data))  # bytes up to the text's end
    found = np.zeros(len(size) * GRAMS, np.float32)
    code = np.zeros(len(data), np.uint32)
    for n in range(3):
        code = code[: len(data) - n] * np.uint32(257) + data[n:] + np.uint32(1)
        gram = (code * np.uint32(2654435761)) >> np.uint32(18)
        inside = left[: len(code)] > n
        found[(row[: len(code)] + gram)[inside]] = 1
    return found.reshape(len(size), GRAMS)


def kernel(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Shared n-grams, over the geometric mean of how many each text has."""
    size = np.sqrt(np.maximum(a.sum(axis=1), 1))[:, None] * np.sqrt(np.maximum(b.sum(axis=1), 1))
    return a @ b.T / size


def fit(languages: list[str], texts: np.ndarray) -> LanguageModel:
    """Kernel ridge regression of each language against the rest, on landmarks spread over `texts`."""
    names = sorted(set(languages))
    if not names:
        return LanguageModel([], np.zeros((GRAMS, 0), np.float32))
    chosen = np.unique(np.linspace(0, len(texts) - 1, LANDMARKS).astype(int))
    marks = texts[chosen]
    target = np.array([[1.0 if name == own else -1.0 for name in names] for own in languages])
    near, among = kernel(texts, marks).astype(float), kernel(marks, marks).astype(float)
    matrix = near.T @ near + RIDGE * len(texts) / len(marks) * among + 1e-6 * np.eye(len(marks))
    alpha = np.linalg.solve(matrix, near.T @ target)
    folded = (marks / np.sqrt(np.maximum(marks.sum(axis=1), 1))[:, None]).T @ alpha
    return LanguageModel(names, folded.astype(np.float32))


def fit_languages(labelled: DataFrame) -> LanguageModel:
    """Learn from `labelled` (doc_id, text, lang); rows without a text or language are left out."""
    known = labelled.where("text IS NOT NULL AND lang IS NOT NULL")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = known.select("doc_id", "lang").withColumn("place", F.row_number().over(order))
    chosen = chosen.where(F.col("place") <= TEXTS_PER_LANGUAGE).select("doc_id", "place").dropDuplicates(["doc_id"])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            for begin in range(0, batch.num_rows, ROWS):
                part = batch.slice(begin, ROWS)
                bits = [np.packbits(row.astype(bool)).tobytes() for row in presence(part.column(1))]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(bits), part.column(2)], ["lang", "bits", "place"])

    rows = join_small(known.select("doc_id", "lang", "text"), chosen.checkpoint(), "doc_id")
    rows = rows.select("lang", "text", "place").mapInArrow(encode, "lang string, bits binary, place int").collect()
    rows.sort(key=lambda row: (row.place, row.lang, row.bits))  # landmarks come from every language alike
    texts = [np.unpackbits(np.frombuffer(row.bits, np.uint8)) for row in rows]
    return fit([row.lang for row in rows], np.array(texts, np.float32).reshape(-1, GRAMS))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred and score (0 to 1) of every row; `und` and 0 for texts without a letter."""

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            for begin in range(0, batch.num_rows, ROWS):
                part = batch.slice(begin, ROWS)
                letters = pc.fill_null(pc.match_substring_regex(part.column(1), pattern=r"\p{L}"), False)
                lettered = letters.to_numpy(zero_copy_only=False) & bool(model.languages)
                found = presence(part.column(1))
                margin = found @ model.weights / np.sqrt(np.maximum(found.sum(axis=1), 1))[:, None]
                best = margin.argmax(axis=1) if model.languages else np.zeros(len(margin), int)
                names = [model.languages[k] if known else UNKNOWN for k, known in zip(best, lettered, strict=True)]
                highest = margin.max(axis=1) if model.languages else np.zeros(len(margin))
                score = np.where(lettered, np.clip((1 + highest) / 2, 0, 1), 0).astype(float)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(names), pa.array(score)], ["doc_id", "lang_pred", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(predict, f"doc_id {kind}, lang_pred string, score double")


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of all documents, learnt from those outside the held-out quarter."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = identify_languages(docs, fit_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
