"""Token ids on disk with constant-time access by document key.

A written corpus is a Parquet table of shards in ascending key order. A shard
holds the raw ids of some consecutive documents, one after another, and an
index over their keys: a minimal perfect hash gives every key its own slot,
and the slot holds the key's fingerprint, the key and its documents. A key that
is not in the shard finds another key's fingerprint and is refused; the few
that share a fingerprint are refused by the key itself.

The hash is built in levels. Each level has a bit array; keys that land alone
on a bit are placed there, the others go on to the next level. A key's slot is
the number of set bits before its own. That costs about three bits a key and a
constant number of steps per look-up.

Documents without a key come last, in shards without an index.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.tokens import word_tokens

SHARDS = ("part int, first_key long, last_key long, first_id long, n_ids long, id_bytes int, ids binary, "
          "levels array<int>, bits binary, prints binary, ends binary, places binary, keys binary")
# Key ranges that a look-up names to the file reader; more wanted keys share ranges.
MAX_RANGES = 64


def _mixed(keys: np.ndarray, level: int) -> np.ndarray:
    """A well-mixed 64-bit hash of each key, another one for each level."""
    with np.errstate(over="ignore"):
        x = keys.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15) * np.uint64(level + 1)
        x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


class KeyIndex:
    """Minimal perfect hash over distinct 64-bit keys, with a 32-bit fingerprint per slot."""

    def __init__(self, levels: list[int], bits: np.ndarray, prints: np.ndarray):
        self.levels, self.bits, self.prints = levels, bits, prints
        self.before = np.concatenate([[0], np.cumsum(bits)])

    @classmethod
    def build(cls, keys: np.ndarray) -> KeyIndex:
        levels, parts, left = [], [], keys
        while len(left):
            size = max(8, 2 * len(left))
            at = (_mixed(left, len(levels)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(at, minlength=size) == 1
            parts.append(alone)
            levels.append(size)
            left = left[~alone[at]]
        index = cls(levels, np.concatenate([*parts, np.zeros(0, bool)]), np.zeros(len(keys), np.uint32))
        index.prints[index._slots(keys)] = cls.print_of(keys)
        return index

    @staticmethod
    def print_of(keys: np.ndarray) -> np.ndarray:
        return (_mixed(keys, 1 << 20) >> np.uint64(32)).astype(np.uint32)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        slots, start = np.full(len(keys), -1), 0
        for level, size in enumerate(self.levels):
            open_ = np.flatnonzero(slots < 0)
            at = (_mixed(keys[open_], level) % np.uint64(size)).astype(np.int64) + start
            hit = self.bits[at]
            slots[open_[hit]] = self.before[at[hit]]
            start += size
        return slots

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Slot of each key, -1 for keys that are not in the index."""
        slots = self._slots(keys)
        known = slots >= 0
        known[known] = self.prints[slots[known]] == self.print_of(keys[known])
        return np.where(known, slots, -1)


def _shard(part: int, start: int, keys: list[int | None], ids: list[bytes], id_bytes: int) -> dict:
    """One shard of documents that all have a key or all have none."""
    raw = np.frombuffer(b"".join(ids), "<u4")
    every = np.array([k for k in keys if k is not None], np.int64)
    distinct, first, counts = np.unique(every, return_index=True, return_counts=True)
    index = KeyIndex.build(distinct)
    slots = index._slots(distinct)
    by_slot, places = np.zeros(len(distinct), np.int64), np.zeros((len(distinct), 2), np.int64)
    by_slot[slots], places[slots] = distinct, np.column_stack([first, first + counts])
    return {"part": part, "first_key": keys[0], "last_key": keys[-1], "first_id": start, "n_ids": len(raw),
            "id_bytes": id_bytes, "ids": raw.astype(f"<u{id_bytes}").tobytes(), "levels": index.levels,
            "bits": np.packbits(index.bits).tobytes(), "prints": index.prints.tobytes(),
            "ends": np.cumsum([0, *[len(x) // 4 for x in ids]], dtype=np.int64).tobytes(),
            "places": places.tobytes(), "keys": by_slot.tobytes()}


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, shard_ids: int = 1 << 20) -> None:
    """Encode every text, append ``end_id`` and write shards in ascending ``doc_id`` order.

    A null or empty text is its end id alone. Rows with the same id are documents
    of their own under one key, side by side in an order that their texts fix.
    Rows without an id follow after all others. Ids take two bytes where the
    vocabulary allows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_tokens(tokenizer)
        id_bytes = 2 if max(encoder.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else 4
        end = np.array([end_id], "<u4").tobytes()
        schema = pa.schema([
            ("part", pa.int32()), ("first_key", pa.int64()), ("last_key", pa.int64()), ("first_id", pa.int64()),
            ("n_ids", pa.int64()), ("id_bytes", pa.int32()), ("ids", pa.binary()), ("levels", pa.list_(pa.int32())),
            ("bits", pa.binary()), ("prints", pa.binary()), ("ends", pa.binary()), ("places", pa.binary()), ("keys", pa.binary())])
        part, start, held, keys, ids = None, 0, 0, [], []
        for batch in batches:
            part = batch.column("part")[0].as_py() if len(batch) else part
            for key, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                if keys and (held >= shard_ids or (key is None) != (keys[-1] is None)):
                    yield pa.RecordBatch.from_pylist([_shard(part, start, keys, ids, id_bytes)], schema)
                    start, held, keys, ids = start + held, 0, [], []
                keys.append(key)
                ids.append(encoder.text_ids(text.as_py() or "") + end)
                held += len(ids[-1]) // 4
        if keys:
            yield pa.RecordBatch.from_pylist([_shard(part, start, keys, ids, id_bytes)], schema)

    # Rows of one id, or without any, spread over tasks by their text.
    order = [F.asc_nulls_last("doc_id"), F.xxhash64("text")]
    (docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
     .select(F.spark_partition_id().alias("part"), "doc_id", "text")
     .mapInArrow(run, SHARDS).write.option("parquet.block.row.count.limit", 1)  # so that readers can skip a shard
     .parquet(path))


def key_ranges(keys: np.ndarray, most: int = MAX_RANGES) -> list[tuple[int, int]]:
    """At most ``most`` ranges that hold all sorted ``keys``, parted at the widest gaps."""
    gaps = np.diff(keys.astype(np.float64))
    cuts = np.sort(np.argsort(-gaps, kind="stable")[:most - 1]) + 1
    return [(int(x[0]), int(x[-1])) for x in np.split(keys, cuts) if len(x)]


def read_token_files(spark: SparkSession, path: str, keys: list[int] | None = None, ids: bool = True) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` and, if asked, ``ids`` of the documents with ``keys``, or of all.

    Only reading all returns documents without an id, under a null ``doc_id``.
    Each key is looked up in the shards whose key range holds it; the file
    reader skips the others by their statistics. ``start`` counts the ids of all
    documents before. ``ids_crc32`` is taken over the ids as little-endian
    unsigned 32-bit integers.
    """
    shards = spark.read.parquet(path)
    # One row per written part: their number follows the cluster's tasks, not the documents.
    totals = sorted(shards.groupBy("part").agg(F.sum("n_ids")).collect())
    starts = dict(zip([p for p, _ in totals], np.cumsum([0, *[n for _, n in totals]]).tolist()))
    wanted = None if keys is None else np.unique(np.array(keys, np.int64))
    if wanted is not None:
        shards = shards.where(reduce(or_, ((F.col("first_key") <= high) & (F.col("last_key") >= low)
                                           for low, high in key_ranges(wanted)), F.lit(False)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                raw, ends = np.frombuffer(row["ids"], f"<u{row['id_bytes']}"), np.frombuffer(row["ends"], np.int64)
                if row["first_key"] is None:
                    at, found = np.arange(len(ends) - 1), pa.nulls(len(ends) - 1, pa.int64())
                else:
                    stored, places = np.frombuffer(row["keys"], np.int64), np.frombuffer(row["places"], np.int64).reshape(-1, 2)
                    slots = np.arange(len(stored))
                    if wanted is not None:
                        asked = wanted[(wanted >= row["first_key"]) & (wanted <= row["last_key"])]
                        bits = np.unpackbits(np.frombuffer(row["bits"], np.uint8), count=sum(row["levels"])).astype(bool)
                        slots = KeyIndex(row["levels"], bits, np.frombuffer(row["prints"], np.uint32)).find(asked)
                        slots = slots[(slots >= 0) & (stored[slots] == asked)]
                    at = np.concatenate([np.arange(0), *[np.arange(a, b) for a, b in places[slots]]])
                    found = np.repeat(stored[slots], np.diff(places[slots]).ravel())
                data = [raw[a:b].astype("<u4") for a, b in zip(ends[at], ends[at + 1])]
                columns = {"doc_id": found, "start": starts[row["part"]] + row["first_id"] + ends[at],
                           "n_tokens": ends[at + 1] - ends[at],
                           "ids_crc32": np.array([zlib.crc32(x) for x in data], np.int64)}
                if ids:
                    columns["ids"] = pa.array([x.astype(np.int32) for x in data], pa.list_(pa.int32()))
                yield pa.RecordBatch.from_pydict(columns)

    return shards.mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<int>" * ids)
