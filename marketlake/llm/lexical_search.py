"""Ranked search by shared terms, one term at a time with a limited set of accumulators.

Documents become index blocks that hold the postings of the searched terms. In
each block a query's terms are taken from the rarest to the most common. A
document gets an accumulator when one of its terms comes up. Once all terms
left together cannot lift a new document to the k-th best partial score, no
more accumulators are made, and those that exist are brought to their exact
scores. Common words, which fill most postings, then touch few documents.

Scores are whole numbers, so every run and every split of the documents ranks
alike.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from marketlake.llm.storage import stored

#: Maps ASCII letters to lower case and all other ASCII but digits to blanks.
#: Bytes of longer characters stay, so a term is a run of digits, letters and
#: anything beyond ASCII.
TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()

BLOCK = pa.schema({"doc_ids": pa.list_(pa.int64()), "lengths": pa.binary(), "terms": pa.list_(pa.int32()),
                   "n_docs": pa.list_(pa.int32()), "places": pa.binary(), "counts": pa.binary()})


def terms_of(text: bytes) -> list[bytes]:
    """All terms of a UTF-8 text in order."""
    return text.translate(TERM_BYTES).split()


def index_blocks(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Postings of the vocabulary's terms, one row per block of documents.

    ``terms`` lists a block's terms and ``n_docs`` how many postings each has.
    ``places`` (position in the block) and ``counts`` hold the postings in that
    order, as 32-bit integers; ``lengths`` all terms of each document.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.zeros(len(batch), np.int64)
            found = []
            for i, text in enumerate(batch.column("text")):
                words = terms_of(text.as_buffer().to_pybytes()) if text.is_valid else ()
                lengths[i] = len(words)
                ids = np.fromiter(map(vocabulary.get, words, repeat(-1)), np.int64, len(words))
                found.append(ids[ids >= 0] * len(batch) + i)
            postings, counts = np.unique(np.concatenate([np.zeros(0, np.int64), *found]), return_counts=True)
            terms, n_docs = np.unique(postings // max(len(batch), 1), return_counts=True)
            yield pa.RecordBatch.from_pydict({
                "doc_ids": [batch.column("doc_id").to_pylist()], "lengths": [lengths.tobytes()],
                "terms": [terms], "n_docs": [n_docs], "places": [(postings % max(len(batch), 1)).astype("<i4").tobytes()],
                "counts": [counts.astype("<i4").tobytes()]}, schema=BLOCK)

    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(run, from_arrow_schema(BLOCK))


class Ranking:
    """The best ``k`` documents of one query so far: scores, ids and whether a document has an id."""

    def __init__(self, k: int):
        self.k = k
        self.rows = np.zeros((3, 0), np.int64)

    @property
    def least(self) -> int:
        """Score that a further document must reach to enter."""
        return int(self.rows[0, -1]) if self.rows.shape[1] == self.k else 1

    def add(self, scores: np.ndarray, ids: np.ndarray, named: np.ndarray) -> None:
        rows = np.hstack([self.rows, np.stack([scores, ids, named])])
        self.rows = rows[:, np.lexsort((rows[1], 1 - rows[2], -rows[0]))[:self.k]]


def accumulate(terms: list[tuple[np.ndarray, np.ndarray, int]], n_docs: int, k: int, least: int = 1) -> np.ndarray:
    """Scores of a block's documents for one query, exact for all that can enter its best ``k``.

    ``terms`` holds each term's places, gains and greatest gain, rarest term
    first. Documents that never get an accumulator stay at zero: they cannot
    reach ``least`` or the k-th best score.
    """
    scores = np.zeros(n_docs, np.int64)
    rest = sum(most for _, _, most in terms)
    for places, gains, most in terms:
        if rest < least:
            made = scores[places] > 0
            places, gains = places[made], gains[made]
        scores[places] += gains
        rest -= most
        if least <= rest < scores.max() and n_docs >= k:
            least = max(least, int(np.partition(scores, n_docs - k)[n_docs - k]))
    return scores


def _rank_blocks(blocks: Iterator[dict], queries: list[list[int]], weights: np.ndarray, n_all: int, n_terms: int,
                 k: int) -> list[Ranking]:
    """Each query's best documents over all index blocks of a task."""
    best = [Ranking(k) for _ in queries]
    for block in blocks:
        lengths = np.frombuffer(block["lengths"], np.int64)
        places, counts = (np.frombuffer(block[c], "<i4").astype(np.int64) for c in ("places", "counts"))
        n_docs = np.array(block["n_docs"], np.int64)
        damping = 50 + 50 * lengths * n_all // max(n_terms, 1)
        gains = np.repeat(weights[block["terms"]], n_docs) * (
            1_000_000_000 * counts // (1000 * counts + 20 * damping[places]))
        ends = np.cumsum(n_docs)
        lists = {t: (places[end - n:end], gains[end - n:end], int(gains[end - n:end].max()))
                 for t, n, end in zip(block["terms"], n_docs, ends)}
        ids = np.array([i or 0 for i in block["doc_ids"]], np.int64)
        named = np.array([i is not None for i in block["doc_ids"]], np.int64)
        for query, ranking in zip(queries, best):
            found = [lists[t] for t in query if t in lists]
            if found:
                scores = accumulate(found, len(lengths), k, ranking.least)
                good = np.flatnonzero(scores >= ranking.least)
                if len(good) > k:
                    good = good[scores[good] >= np.partition(scores[good], len(good) - k)[len(good) - k]]
                ranking.add(scores[good], ids[good], named[good])
    return best


def _search_at_once(docs: DataFrame, queries: list[tuple[int | None, set[bytes]]], k: int) -> DataFrame:
    vocabulary = {term: i for i, term in enumerate(sorted(set().union(*(terms for _, terms in queries))))}
    index = stored(index_blocks(docs, vocabulary), "search-index")

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = [np.frombuffer(n.as_py(), np.int64) for n in batch.column("lengths")]
            yield pa.RecordBatch.from_pydict({"n_docs": [sum(int((n > 0).sum()) for n in lengths)],
                                              "n_terms": [sum(int(n.sum()) for n in lengths)]})

    n_all, n_terms = index.select("lengths").mapInArrow(sizes, "n_docs bigint, n_terms bigint").agg(
        F.coalesce(F.sum("n_docs"), F.lit(0)), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    n_docs = np.zeros(len(vocabulary), np.int64)
    for term, n in (index.select(F.explode(F.arrays_zip("terms", "n_docs")).alias("t"))
                    .groupBy("t.terms").agg(F.sum("t.n_docs")).collect()):
        n_docs[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * n_all + 2) / (2 * int(n) + 1))) for n in n_docs], np.int64)
    by_rarity = [sorted((vocabulary[t] for t in terms), key=lambda t: (n_docs[t], t)) for _, terms in queries]
    names = [name for name, _ in queries]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (row for batch in batches for i in range(len(batch)) for row in batch.slice(i, 1).to_pylist())
        for name, ranking in zip(names, _rank_blocks(blocks, by_rarity, weights, n_all, n_terms, k)):
            scores, ids, named = ranking.rows
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(ids), pa.int64()), pa.array(ids, pa.int64(), mask=named == 0), pa.array(scores)],
                names=["item_id", "doc_id", "score"])

    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return (index.mapInArrow(run, "item_id bigint, doc_id bigint, score bigint")
            .select("item_id", F.row_number().over(order).alias("rank"), "doc_id", "score").where(F.col("rank") <= k))


def search(docs: DataFrame, queries: DataFrame, k: int = 50, most_chars: int = 4_000_000) -> DataFrame:
    """The ``k`` best documents for each query: ``item_id, rank, doc_id, score``.

    ``queries`` has ``item_id`` and ``text``; rows that share an id, or have
    none, are one query. They are answered in blocks of about ``most_chars``
    characters, which bounds the terms sent to the tasks; each block reads the
    documents once. Documents that share no weighty term with a query are not
    listed. A null text has no terms, repeated ``doc_id`` are ranked row by
    row, and among equal scores the smaller id comes first, rows without one
    last. Other columns are ignored.
    """
    ranked = docs.sparkSession.createDataFrame([], "item_id bigint, rank int, doc_id bigint, score bigint")
    block, chars = [], 0
    for name, texts in queries.groupBy("item_id").agg(F.collect_set("text")).toLocalIterator():
        block.append((name, set().union(*(terms_of(t.encode()) for t in texts))))
        chars += sum(map(len, texts))
        if chars >= most_chars:
            ranked = ranked.union(_search_at_once(docs, block, k))
            block, chars = [], 0
    return ranked.union(_search_at_once(docs, block, k)) if block else ranked
