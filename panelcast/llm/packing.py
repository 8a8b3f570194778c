"""Best-fit packing of tokenised documents into fixed-length training sequences.

A grouping genetic algorithm looks for the fewest sequences: its genes are whole
sequences, not single documents. The pieces are dealt at random into shards of
bounded size, each shard is evolved on several islands, and the islands of a
shard pass their best packing on to their neighbour between the epochs.
"""

from __future__ import annotations

import random
import zlib
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.llm.batches import slices
from panelcast.llm.tokens import read_vocabulary, text_encoder

CAPACITY = 2048
#: Pieces evolved together; a shard is one task's work, whatever the corpus's size.
SHARD_PIECES = 4000
ISLANDS = 2
EPOCHS = 2
POPULATION = 4
GENERATIONS = 20

PIECE_FIELDS = [
    T.StructField("piece", T.IntegerType()),
    T.StructField("start", T.LongType()),
    T.StructField("length", T.LongType()),
    T.StructField("ids_crc32", T.LongType()),
]


def token_pieces(docs: DataFrame, vocabulary: bytes, capacity: int = CAPACITY) -> DataFrame:
    """Each document's ids and a closing id 0, cut into pieces of `capacity` if longer.

    `docs` has the columns doc_id and text. The first piece takes the remainder, so
    that all others fill a sequence each. A null text counts as empty.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(vocabulary)
        for batch in slices(batches):
            rows, piece, start, length, crc = [], [], [], [], []
            for row, text in enumerate(batch.column(1).to_pylist()):
                ids = np.frombuffer(encoder.ids(text or "") + b"\0\0", "<u2").astype("<u4")
                begin, end, number = 0, len(ids) % capacity or capacity, 0
                while begin < len(ids):
                    end = min(end, len(ids))
                    rows.append(row)
                    piece.append(number)
                    start.append(begin)
                    length.append(end - begin)
                    crc.append(zlib.crc32(ids[begin:end]))
                    begin, end, number = end, end + capacity, number + 1
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(rows, pa.int64())),
                    pa.array(piece, pa.int32()),
                    *(pa.array(values, pa.int64()) for values in (start, length, crc)),
                ],
                ["doc_id", *(field.name for field in PIECE_FIELDS)],
            )

    return docs.select("doc_id", "text").mapInArrow(cut, T.StructType([docs.schema["doc_id"], *PIECE_FIELDS]))


def fewest_sequences(lengths: np.ndarray, capacity: int) -> int:
    """A lower bound: pieces over half the capacity never share, the small ones fill what these leave."""
    count = np.bincount(lengths, minlength=capacity + 1)
    total = count * np.arange(capacity + 1)
    upto, tokens = np.cumsum(count), np.cumsum(total)
    half = capacity // 2
    small = np.arange(half + 1)  # pieces shorter than this are left out
    alone = upto[capacity] - upto[half]
    free = (upto[capacity - small] - upto[half]) * capacity - (tokens[capacity - small] - tokens[half])
    below = tokens[half] - np.where(small > 0, tokens[small - 1], 0)
    return int(alone + max(0, np.ceil((below - free) / capacity).max()))


class Packing:
    """Sequences as lists of piece numbers, with the tokens that each holds."""

    def __init__(self, bins: list[list[int]], fill: list[int]) -> None:
        self.bins, self.fill = bins, fill

    def cost(self) -> tuple[int, int]:
        """Fewer sequences are better, then unevenly filled ones, whose gaps can still take a piece."""
        return len(self.bins), -sum(f * f for f in self.fill)


def best_fit(packing: Packing, pieces: list[int], lengths: list[int], capacity: int) -> Packing:
    """Put every piece, in this order, where it leaves the least room."""
    bins, fill = packing.bins, packing.fill
    room = sorted(((capacity - f) << 32) | k for k, f in enumerate(fill) if f < capacity)
    for piece in pieces:
        at = bisect_left(room, lengths[piece] << 32)
        if at < len(room):
            k = room.pop(at) & 0xFFFFFFFF
            bins[k] = [*bins[k], piece]
            fill[k] += lengths[piece]
        else:
            k = len(bins)
            bins.append([piece])
            fill.append(lengths[piece])
        if fill[k] < capacity:
            insort(room, ((capacity - fill[k]) << 32) | k)
    return packing


def refill(packing: Packing, loose: list[int], lengths: list[int], capacity: int) -> None:
    """Swap single pieces for longer loose ones where these fit, so that only shorter pieces are left over.

    `loose` is sorted by length and stays so."""
    sizes = [lengths[piece] for piece in loose]
    for k, members in enumerate(packing.bins):
        gap = capacity - packing.fill[k]
        if not gap or not loose:
            continue
        gain, at, out = 0, 0, 0
        for place, piece in enumerate(members):
            longest = bisect_right(sizes, lengths[piece] + gap) - 1
            if longest >= 0 and sizes[longest] - lengths[piece] > gain:
                gain, at, out = sizes[longest] - lengths[piece], longest, place
        if gain:
            piece = members[out]
            packing.bins[k] = [*members[:out], loose.pop(at), *members[out + 1 :]]
            packing.fill[k] += gain
            del sizes[at]
            at = bisect_left(sizes, lengths[piece])
            sizes.insert(at, lengths[piece])
            loose.insert(at, piece)


def crossover(into: Packing, giver: Packing, lengths: list[int], capacity: int, rng: random.Random) -> Packing:
    """Inject well-filled sequences of one packing into another and repack what they displace."""
    ranked = sorted(range(len(giver.bins)), key=giver.fill.__getitem__, reverse=True)
    given = rng.sample(ranked[: len(ranked) // 2 + 1], max(1, len(ranked) // 8))
    bins, fill = [giver.bins[k] for k in given], [giver.fill[k] for k in given]
    injected = {piece for k in given for piece in giver.bins[k]}
    weakest = set(rng.sample(range(len(into.bins)), 1 + len(into.bins) // 50))
    displaced = []
    for k, members in enumerate(into.bins):
        if k in weakest or not injected.isdisjoint(members):
            displaced += [piece for piece in members if piece not in injected]
        else:
            bins.append(members)
            fill.append(into.fill[k])
    displaced.sort(key=lengths.__getitem__)
    child = Packing(bins, fill)
    refill(child, displaced, lengths, capacity)
    return best_fit(child, displaced[::-1], lengths, capacity)


def evolve(lengths: list[int], elites: list[Packing], capacity: int, seed: int) -> Packing:
    """The best packing after some generations, from the elites given or from best-fit ones."""
    rng = random.Random(seed)
    bound = fewest_sequences(np.asarray(lengths), capacity)
    population = list(elites)
    best = min(population, key=Packing.cost, default=None)
    while len(population) < POPULATION and (best is None or len(best.bins) > bound):
        noise = 0.02 * len(population)
        order = sorted(range(len(lengths)), key=lambda i: lengths[i] * (1 - noise * rng.random()), reverse=True)
        population.append(best_fit(Packing([], []), order, lengths, capacity))
        best = min(population, key=Packing.cost)
    for _ in range(GENERATIONS):
        if len(best.bins) <= bound:
            break
        population.sort(key=Packing.cost)
        for k in range(1, len(population)):
            child = crossover(population[k - 1], population[k], lengths, capacity, rng)
            if child.cost() < population[k].cost():
                population[k] = child
        best = min(population, key=Packing.cost)
    return best


def _grouped(table: pa.Table) -> list[Packing]:
    """The packings in the rows of a shard, which are sorted alike for each island they came from."""
    lengths = table["length"].to_numpy()
    packings = []
    for of in np.split(np.arange(len(table)), np.flatnonzero(np.diff(table["origin"].to_numpy())) + 1):
        placed = table["sequence"].to_numpy()[of]
        if placed[0] < 0:
            continue
        order = np.argsort(placed, kind="stable")
        cuts = np.flatnonzero(np.diff(placed[order])) + 1
        members = np.split(order, cuts)
        packings.append(Packing([m.tolist() for m in members], [int(lengths[of][m].sum()) for m in members]))
    return packings


def _sorted(table: pa.Table) -> pa.Table:
    return table.sort_by([(name, "ascending") for name in ("origin", "length", "ids_crc32", "piece", "start", "doc_id")])


def _best_on_island(capacity: int):
    def run(table: pa.Table) -> pa.Table:
        table = _sorted(table)
        own = table.slice(0, int(np.searchsorted(table["origin"].to_numpy(), table["origin"][0].as_py(), "right")))
        island = own["island"][0].as_py()
        lengths = own["length"].to_pylist()
        best = evolve(lengths, _grouped(table), capacity, seed=island)
        placed = np.empty(len(own), np.int64)
        for k, members in enumerate(best.bins):
            placed[members] = k
        columns = {name: own[name] for name in own.column_names}
        columns |= {"sequence": pa.array(placed), "origin": own["island"]}
        return pa.table(columns)

    return run


def _best_of_shard(table: pa.Table) -> pa.Table:
    """Keep the island with the fewest sequences and give every piece its place."""
    table = _sorted(table)
    origin, placed = table["origin"].to_numpy(), table["sequence"].to_numpy()
    best = min(np.unique(origin), key=lambda island: placed[origin == island].max())
    table = table.filter(pa.array(origin == best))
    placed, lengths = table["sequence"].to_numpy(), table["length"].to_numpy()
    order = np.argsort(placed, kind="stable")
    before = np.cumsum(lengths[order]) - lengths[order]
    first = np.r_[True, np.diff(placed[order]) != 0]
    offset = np.empty(len(order), np.int64)
    offset[order] = before - np.maximum.accumulate(np.where(first, before, 0))
    shard = table["shard"].to_numpy()
    kept = [table[name] for name in ("doc_id", "piece", "start", "length", "ids_crc32")]
    return pa.table(
        [*kept, pa.array((shard << 32) | placed), pa.array(offset)],
        names=["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"],
    )


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY, shard_pieces: int = SHARD_PIECES) -> DataFrame:
    """Give every piece (doc_id, piece, start, length, ids_crc32) a sequence_id and its offset there."""
    shards = -(-pieces.count() // shard_pieces) or 1
    key: Column = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(shards))
    state = pieces.withColumns(
        {
            "shard": key,
            "island": F.explode(F.sequence(F.lit(0).cast("long"), F.lit(ISLANDS - 1).cast("long"))),
            "origin": F.lit(0).cast("long"),
            "sequence": F.lit(-1).cast("long"),
        }
    )
    for epoch in range(EPOCHS):
        if epoch:  # the best packing stays and also goes to the next island
            visits = F.array("origin", F.pmod(F.col("origin") + 1, F.lit(ISLANDS)))
            state = state.withColumn("island", F.explode(visits))
        state = state.groupBy("shard", "island").applyInArrow(_best_on_island(capacity), state.schema)
    placed = T.StructType(
        [*pieces.schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())]
    )
    return state.groupBy("shard").applyInArrow(_best_of_shard, placed)


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Pack all documents into as few sequences of at most `capacity` tokens as can be found.

    Returns a row per piece: doc_id, piece, start, length, ids_crc32, sequence_id and
    offset. Null and empty texts hold only the closing id. Repeated rows and rows
    without an id are packed like any other; further columns are ignored. An empty
    table gives an empty result.
    """
    pieces = token_pieces(docs.select("doc_id", "text"), read_vocabulary(tokenizer_dir), capacity)
    return pack_pieces(pieces.checkpoint(), capacity)


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(spark.read.parquet(f"{source_dir}/documents.parquet"))
