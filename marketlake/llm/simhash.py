"""Near-duplicate documents by SimHash.

Fingerprints of 64 bits that differ in at most three bits share at least five
of their eight bytes. An inverted index posts every distinct fingerprint under
its bytes by position. Single bytes would give posting lists of a 256th of all
fingerprints, so postings are intersected before they are read: fourteen sets
of four byte positions are enough for any five shared positions to contain one
of the sets. Pairs that meet in a list are tallied by shared positional bytes;
those with five or more are verified by their bit distance.

A list that grows hot, as around a much-copied page, is posted again under
half-bytes of its four other positions, by the same fourteen sets. Then 48 bits
are equal, so at most 65,536 distinct fingerprints can meet whatever the input.
A list reports links that connect what is near, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.components import connected_components
from marketlake.llm.storage import stored

PARTS = 8


def covering_sets() -> list[tuple[int, ...]]:
    """Fourteen sets of four positions out of eight; any five positions contain one.

    Positions are the 3-bit numbers 0 to 7. Four of them whose numbers cancel
    out bit by bit form a set; any three positions lie in exactly one such set,
    so the complement of any three, five positions, contains the complement of
    that set, which is again a set of the same kind.
    """
    return [s for s in combinations(range(PARTS), 4) if s[0] ^ s[1] ^ s[2] ^ s[3] == 0]


def fingerprint(text: bytes, shingle_words: int = 3, seed: int = 42) -> int:
    """SimHash of a text: bit i is set where over half of its shingle hashes have it.

    A-Z count as lower case. A text shorter than a shingle is one shingle; a
    text without words has fingerprint zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(seed)), "<u8")
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 15):
        block = hashes[at:at + (1 << 15)].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (64 bits as a signed long) of every row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter(
                (fingerprint(t.as_buffer().to_pybytes() if t.is_valid else b"", shingle_words)
                 for t in batch.column("text")), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(found.view(np.int64))], names=["doc_id", "fingerprint"])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, fingerprint long")


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def byte_masks() -> list[int]:
    """The bits of each set of four byte positions."""
    return [_signed(sum(0xFF << 8 * p for p in s)) for s in covering_sets()]


def half_byte_masks() -> list[list[int]]:
    """For each byte mask, itself with every set of four of the eight half-bytes left."""
    out = []
    for chosen, mask in zip(covering_sets(), byte_masks()):
        free = [0xF << 8 * p + half for p in range(PARTS) if p not in chosen for half in (0, 4)]
        out.append([_signed((mask | sum(free[h] for h in s)) & (1 << 64) - 1) for s in covering_sets()])
    return out


def post(prints: DataFrame, masks: Column, first_list: Column) -> DataFrame:
    """Post each fingerprint under its bits in every mask: ``list_id, bits, doc_id, fingerprint``."""
    return prints.select("doc_id", "fingerprint", first_list.alias("first"), F.posexplode(masks).alias("i", "mask")).select(
        (F.col("first") + F.col("i")).cast("int").alias("list_id"),
        F.col("fingerprint").bitwiseAND(F.col("mask")).alias("bits"), "doc_id", "fingerprint")


def near_links(ids: np.ndarray, prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect whatever is near within one posting list."""
    n = len(ids)
    parent = np.arange(n)

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    links = []
    for step in range(1, n):
        apart = prints[step:] ^ prints[:-step]
        shared = (apart.view(np.uint8).reshape(-1, PARTS) == 0).sum(axis=1)
        near = np.flatnonzero((shared >= PARTS - max_bits) & (np.bitwise_count(apart) <= max_bits))
        for i in near[parent[near] != parent[near + step]]:
            a, b = root(i), root(i + step)
            if a != b:
                parent[max(a, b)] = min(a, b)
                links.append((int(ids[i]), int(ids[i + step])))
        if len(links) == n - 1:
            break
    return links


def read_lists(max_bits: int, most: int | None):
    """Stream posting lists in order; link what is near, pass on lists longer than ``most``.

    Rows of ``other`` null belong to such a long list and need posting again.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [("list_id", pa.int32()), ("bits", pa.int64()), ("doc_id", pa.int64()),
                 ("fingerprint", pa.int64()), ("other", pa.int64())]
        key, ids, prints, long_list = None, [], [], False

        def rows(at, i, p, other) -> pa.RecordBatch:
            n = len(i)
            return pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, (_, k) in zip(([at[0]] * n, [at[1]] * n, i, p, other), kinds)],
                names=[name for name, _ in kinds])

        def finish() -> Iterator[pa.RecordBatch]:
            if key is None or not ids:
                return
            i, p = np.concatenate(ids), np.concatenate(prints)
            if long_list or most is not None and len(i) > most:
                yield rows(key, i, p, [None] * len(i))
            elif len(i) > 1 and (links := near_links(i, p.view(np.uint64), max_bits)):
                a, b = zip(*links)
                yield rows(key, a, [None] * len(a), b)

        for batch in batches:
            lists, bits, i, p = (batch.column(c).to_numpy() for c in ("list_id", "bits", "doc_id", "fingerprint"))
            cuts = np.flatnonzero((lists[1:] != lists[:-1]) | (bits[1:] != bits[:-1])) + 1
            for a, b in zip([0, *cuts], [*cuts, len(batch)]):
                if a == b:
                    continue
                if (lists[a], bits[a]) != key:
                    yield from finish()
                    key, ids, prints, long_list = (lists[a], bits[a]), [], [], False
                ids.append(i[a:b])
                prints.append(p[a:b])
                if most is not None and sum(map(len, ids)) > most:
                    yield rows(key, np.concatenate(ids), np.concatenate(prints), [None] * sum(map(len, ids)))
                    ids, prints, long_list = [], [], True
        yield from finish()
    return run


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3,
                          long_list: int = 2048) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every row of ``docs``.

    Documents link where their fingerprints differ in at most ``max_bits`` bits
    (three at most); ``component_id`` is the smallest id reachable over links.
    Null, empty and blank texts have fingerprint zero and link like any other.
    Equal fingerprints are one entry of the index. Rows without an id keep
    their fingerprint and take the group of documents with the same one.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("the index finds fingerprints that differ in up to 3 bits")
    printed = stored(fingerprints(docs, shingle_words), "fingerprints")
    distinct = printed.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    schema = "list_id int, bits long, doc_id long, fingerprint long, other long"
    order = ["list_id", "bits"]
    first = stored(post(distinct.where("doc_id is not null"), F.array(*map(F.lit, byte_masks())), F.lit(0))
                   .repartition(*order).sortWithinPartitions(*order, "fingerprint")
                   .mapInArrow(read_lists(max_bits, long_list), schema), "near-links")
    finer_masks = F.array(*[F.array(*map(F.lit, masks)) for masks in half_byte_masks()])
    finer = post(first.where("other is null"), F.get(finer_masks, F.col("list_id")), 14 * (F.col("list_id") + 1))
    second = (finer.repartition(*order).sortWithinPartitions(*order, "fingerprint")
              .mapInArrow(read_lists(max_bits, None), schema))
    links = first.where("other is not null").union(second).select(
        F.col("doc_id").alias("a"), F.col("other").alias("b"))
    groups = connected_components(links)
    members = (distinct.join(groups, distinct["doc_id"] == groups["node"], "left")
               .select(F.col("fingerprint").alias("same"), F.coalesce("component", "doc_id").alias("component_id")))
    return (printed.join(members, printed["fingerprint"] == members["same"])
            .select("doc_id", "fingerprint", "component_id"))


def keep_one_of_each(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``docs`` with exactly one row of every near-duplicate group left, one of its smallest id.

    Rows are grouped under numbers of their own, since ids may repeat or be
    null. A row without an id stays only where its whole group has none.
    """
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("document")),
                  "numbered-documents")
    groups = near_duplicate_groups(rows.select(F.col("row").alias("doc_id"), "document.text"), shingle_words, max_bits)
    ids = rows.select("row", F.col("document.doc_id").alias("id"))
    first = F.min(F.struct(F.col("id").isNull(), "id", "fingerprint", "row"))
    kept = (groups.join(ids, groups["doc_id"] == ids["row"]).groupBy("component_id").agg(first.alias("first"))
            .select("first.row"))
    return rows.join(kept, "row", "left_semi").select("document.*")
