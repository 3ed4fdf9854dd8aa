"""Pack documents into training sequences with a grouping genetic algorithm.

Documents longer than a sequence are cut; every piece then needs a place in as
few sequences as possible. The pieces fall at random into blocks of a few
thousand, each a packing problem of its own, and several islands evolve
packings of every block. A packing's genes are whole sequences: crossover
injects the fullest sequences of one parent into the other, removes what then
stands twice by dissolving the sequences concerned, and puts the displaced
pieces back by best fit. Between epochs each island's best packing migrates to
the next island of its block.

A block is one row of arrays, so an island is one task's small, bounded work,
and only piece numbers travel, never texts or ids.
"""

from __future__ import annotations

import random
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.storage import stored
from marketlake.llm.tokens import word_tokens

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def cut_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """Pieces of each document's ids, its end id included: at most ``capacity`` each.

    Only longer documents are cut. All pieces are full but the first, which
    takes what is left over. A null text is an empty one.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = word_tokens(tokenizer), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows = []
            for key, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = memoryview(encoder.text_ids(text.as_py() or "") + end)
                total, start = len(ids) // 4, 0
                for piece in range(-(-total // capacity)):
                    stop = start + capacity if piece or total % capacity == 0 else total % capacity
                    rows.append((key, piece, start, stop - start, zlib.crc32(ids[4 * start:4 * stop])))
                    start = stop
            columns = list(zip(*rows)) or [()] * 5
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)],
                names=["doc_id", "piece", "start", "length", "ids_crc32"])
    return docs.select("doc_id", "text").mapInArrow(run, PIECES)


class Packing:
    """Sequences as lists of piece numbers, with the room left in each."""

    def __init__(self, lengths: list[int], capacity: int):
        self.lengths, self.capacity = lengths, capacity
        self.bins: list[list[int]] = []
        self.room: list[int] = []

    def add(self, items: list[int], room: int) -> None:
        self.bins.append(items)
        self.room.append(room)

    def best_fit(self, items: list[int]) -> None:
        """Place items, longest first, where the least room stays."""
        by_room: dict[int, list[int]] = {}
        open_rooms = 0  # bit r is set while a sequence has exactly r left
        for i, r in enumerate(self.room):
            if r:
                by_room.setdefault(r, []).append(i)
                open_rooms |= 1 << r
        for item in sorted(items, key=self.lengths.__getitem__, reverse=True):
            length = self.lengths[item]
            fitting = open_rooms >> length
            if fitting:
                room = length + (fitting & -fitting).bit_length() - 1
                at = by_room[room].pop()
                if not by_room[room]:
                    open_rooms ^= 1 << room
                self.bins[at].append(item)
            else:
                at, room = len(self.bins), self.capacity
                self.add([item], room)
            self.room[at] = room = room - length
            if room:
                by_room.setdefault(room, []).append(at)
                open_rooms |= 1 << room

    def fitness(self) -> tuple[int, int]:
        """Fewer sequences first, then room gathered in few of them."""
        return len(self.bins), -sum(r * r for r in self.room)

    def assignment(self) -> list[int]:
        out = [0] * len(self.lengths)
        for number, items in enumerate(self.bins):
            for item in items:
                out[item] = number
        return out

    @classmethod
    def of(cls, lengths: list[int], capacity: int, assignment: list[int]) -> Packing:
        made = cls(lengths, capacity)
        made.bins = [[] for _ in range(max(assignment, default=-1) + 1)]
        for item, number in enumerate(assignment):
            made.bins[number].append(item)
        made.room = [capacity - sum(map(lengths.__getitem__, b)) for b in made.bins]
        return made


def crossover(a: Packing, b: Packing, share: float, rng: random.Random) -> Packing:
    """Child of ``a`` with some of the fullest sequences of ``b`` injected whole."""
    fullest = sorted(range(len(b.bins)), key=lambda i: (b.room[i], rng.random()))
    injected = fullest[:max(1, int(share * len(fullest)))]
    placed = {item for i in injected for item in b.bins[i]}
    child, displaced = Packing(a.lengths, a.capacity), []
    for i in injected:
        child.add(list(b.bins[i]), b.room[i])
    for items, room in zip(a.bins, a.room):
        if placed.isdisjoint(items):
            child.add(list(items), room)
        else:
            displaced.extend(x for x in items if x not in placed)
    child.best_fit(displaced)
    return child


def evolve(lengths: list[int], capacity: int, parents: list[list[int]], generations: int, seed: int) -> list[int]:
    """One island's epoch: the best packing found from ``parents`` or from scratch.

    Stops early once the packing has as few sequences as the total length allows.
    """
    rng = random.Random(seed)
    least = -(-sum(lengths) // capacity)
    for p in parents:
        if max(p, default=-1) < least:
            return p
    population = [Packing.of(lengths, capacity, p) for p in parents]
    while len(population) < 3:
        made, items = Packing(lengths, capacity), list(range(len(lengths)))
        if population:  # beside plain best fit, start from a random part of the pieces
            rng.shuffle(items)
            head = items[:len(items) // 4]
            made.best_fit(head)
            items = items[len(head):]
        made.best_fit(items)
        population.append(made)
        if len(made.bins) <= least:
            return made.assignment()
    for _ in range(generations):
        population.sort(key=Packing.fitness)
        if len(population[0].bins) <= least:
            break
        a, b = rng.sample(population, 2)
        population[-1] = min(population[-1], crossover(a, b, rng.uniform(0.2, 0.6), rng), key=Packing.fitness)
    return min(population, key=Packing.fitness).assignment()


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 2, capacity: int = 1024,
                   block_pieces: int = 8192, islands: int = 2, epochs: int = 2,
                   generations: int = 6, seed: int = 5) -> DataFrame:
    """Where each piece of each document goes: the piece, ``sequence_id`` and ``offset``.

    Offsets in a sequence follow each other without gaps. Repeated rows are
    packed as often as they occur, rows without an id like any other.
    """
    pieces = stored(cut_documents(docs, tokenizer, end_id, capacity), "pieces")
    blocks = max(1, -(-pieces.count() // block_pieces))
    item = F.struct("doc_id", "piece", "start", "length", "ids_crc32")
    # The row's place in its file parts equal pieces, however many there are.
    spread = F.xxhash64("doc_id", "piece", "ids_crc32", F.col("_metadata.row_index"))
    problems = (pieces.select(item.alias("item"), F.pmod(spread, F.lit(blocks)).alias("block")).groupBy("block")
                .agg(F.sort_array(F.collect_list("item")).alias("items")))
    problems = stored(problems, "packing-blocks")

    def run(epoch: int):
        def islands_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_pylist():
                    own = evolve(row["lengths"], capacity, row["parents"], generations,
                                 seed + 1000 * epoch + row["island"] + row["block"] * 7919)
                    yield pa.RecordBatch.from_pylist(
                        [{"block": row["block"], "island": row["island"], "elite": own}],
                        pa.schema([("block", pa.int64()), ("island", pa.int32()), ("elite", pa.list_(pa.int32()))]))
        return islands_of

    lengths = F.transform("items", lambda x: x["length"].cast("int")).alias("lengths")
    crew = problems.select("block", lengths, F.explode(F.lit(list(range(islands)))).alias("island"))
    none = F.array().cast("array<array<int>>")
    elites = None
    for epoch in range(epochs):
        if elites is None:
            start = crew.withColumn("parents", none)
        else:  # an island goes on from its own best packing and its neighbour's
            arrived = elites.select("block", ((F.col("island") + 1) % islands).alias("island"), "elite")
            start = crew.join(elites.union(arrived).groupBy("block", "island").agg(
                F.collect_list("elite").alias("parents")), ["block", "island"])
        elites = stored(start.repartition("block", "island").mapInArrow(
            run(epoch), "block long, island int, elite array<int>"), "elites")
    best = elites.groupBy("block").agg(F.min_by("elite", F.struct(F.array_max("elite"), "island")).alias("elite"))

    placed = problems.join(best, "block").select("block", F.inline(F.arrays_zip("items", "elite"))).select(
        "items.*", (F.col("block") * (1 << 24) + F.col("elite")).alias("sequence_id"))
    before = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "doc_id", "piece").rowsBetween(
        Window.unboundedPreceding, -1)
    return placed.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)))
