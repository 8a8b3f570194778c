"""Secrets in documents, judged by who else has them.

Candidates are strings that look like credentials. How many repositories and owners
have the same string, over the whole corpus, parts examples that everyone copies
from credentials that only their owner has, which are likely live.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.batches import slices

KEYWORDS = r"(password|passwd|secret|token|api_?key)"
ASSIGN = re.compile(KEYWORDS + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
#: Any long string of letters and digits; only reported if a single owner has it.
OPAQUE = re.compile(r"[A-Za-z0-9+/_-]{20,}={0,2}")
#: Kinds in the order in which spans with the same start are listed.
KINDS = ["assign", "access", "hex", "opaque"]
#: Bits per character from which a string counts as random.
LEAST_ENTROPY = 3.5
#: A string of more owners than this is a copied example; one owner may use it in any number of repositories.
MOST_OWNERS = 1


def _entropy(value: str) -> float:
    return -sum(n / len(value) * math.log2(n / len(value)) for n in Counter(value).values())


def _find(text: str) -> list[tuple[int, int, int, str]]:
    """start, rank of the kind, end and the secret itself, in order."""
    found = [(m.start(), 0, m.end(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end(), m[0]) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end(), m[0]) for m in HEX.finditer(text)]
    taken = sorted((start, end) for start, _, end, _ in found)
    # How far the spans up to each one reach, as spans of different kinds may overlap.
    reach = list(accumulate((end for _, end in taken), max))
    for match in OPAQUE.finditer(text):
        value = match[0]
        mixed = any(c.isdigit() for c in value) and any(c.isalpha() for c in value)
        if mixed and _entropy(value) >= LEAST_ENTROPY:
            before = bisect_left(taken, (match.end(),))
            if not before or reach[before - 1] <= match.start():
                found.append((match.start(), 3, match.end(), value))
    return sorted(found)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("start", pa.int64()), ("rank", pa.int64()), ("end", pa.int64()), ("value", pa.int64())]))
    for batch in slices(batches):
        texts = pc.fill_null(batch.column(1), "")
        worth = pc.match_substring_regex(texts, pattern=rf"(?i){KEYWORDS}|[0-9]|[a-f]{{24}}|akia")
        spans = [
            [
                {"start": s, "rank": k, "end": e, "value": xxhash.xxh3_64_intdigest(v) - (1 << 63)}
                for s, k, e, v in _find(text)
            ]
            if look
            else []
            for text, look in zip(texts.to_pylist(), worth.to_pylist(), strict=True)
        ]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(2), batch.column(3), pa.array(spans, kind)],
            ["doc_id", "repository", "owner", "spans"],
        )


def find_secrets(docs: DataFrame) -> DataFrame:
    """doc_id and secrets of every row of `docs` (doc_id, text, repository, owner).

    Secrets are in order: start, rank (of the kind in KINDS), end, owners, repositories and
    live (the string belongs to one owner). Strings of the opaque kind are left out unless
    live. A missing owner or repository counts as one of its own; null texts have no secrets.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    scanned = docs.select(
        "doc_id", "text", *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("repository", "owner"))
    ).mapInArrow(
        _scan,
        f"doc_id {kind}, repository string, owner string,"
        " spans array<struct<start: long, rank: long, end: long, value: long>>",
    )
    scanned = scanned.withColumn("row", F.monotonically_increasing_id()).checkpoint()
    candidates = scanned.select("row", "repository", "owner", F.explode("spans").alias("span"))
    candidates = candidates.select("row", "repository", "owner", "span.*")
    spread = (
        candidates.groupBy("value", "owner", "repository")
        .agg(F.count("*").alias("times"))
        .groupBy("value")
        .agg(F.count_distinct("owner").alias("owners"), F.count_distinct("owner", "repository").alias("repositories"))
        .checkpoint()
    )
    live = F.col("owners") <= MOST_OWNERS
    judged = (
        candidates.join(spread, "value")
        .withColumn("live", live)
        .where(F.col("live") | (F.col("rank") < KINDS.index("opaque")))
        .groupBy("row")
        .agg(F.array_sort(F.collect_list(F.struct("start", "rank", "end", "owners", "repositories", "live"))).alias("secrets"))
    )
    none = "array<struct<start: long, rank: long, end: long, owners: long, repositories: long, live: boolean>>"
    return scanned.join(judged, "row", "left").select(
        "doc_id", F.coalesce("secrets", F.array().cast(none)).alias("secrets")
    )


def secrets_in_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and places of the secrets in every document; a source owns one repository per language."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    found = find_secrets(docs.select("doc_id", "text", F.col("lang").alias("repository"), F.col("source").alias("owner")))
    names = F.array(*map(F.lit, KINDS))
    base = F.filter("secrets", lambda s: s["rank"] < KINDS.index("opaque"))

    def joined(spans: Column) -> Column:
        one = F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["rank"].cast("int")), s["start"].cast("string"), s["end"].cast("string")))
        return F.array_join(one, ",")

    def count(rank: int) -> Column:
        return F.size(F.filter("secrets", lambda s: s["rank"] == rank)).cast("long").alias(f"n_{KINDS[rank]}")

    return found.select(
        "doc_id",
        *map(count, range(3)),
        F.sha2(joined(base), 256).alias("base_sha256"),
        joined(F.col("secrets")).alias("spans"),
        F.size(F.filter("secrets", lambda s: s["live"])).alias("n_live"),
    )
