"""Drop lines that many documents share, keeping each in one document.

Long line keys are hashed to 128 bits and range-partitioned by hash and
document, so that even a line on a third of all pages spreads over tasks. Each
task streams its rows in order of hash, document (largest first) and position:
the first document of a hash keeps its lines, later ones lose theirs once
enough documents are seen. Only the hashes at a task's two edges can go on in
the neighbouring tasks; those are settled from one count per edge.

The decision travels as a compressed bitmap of kept lines per document, never
as text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.storage import stored

BLANKS = b" \t\n\x0b\x0c\r"
_LINES = "doc_id long, text_key long, n_lines int, h1 long, h2 long, pos int"
_DECIDED = "state string, doc_id long, text_key long, n_lines int, h1 long, h2 long, pos int, n_docs long"
_BITMAPS = "doc_id long, text_key long, n_lines long, n_dropped long, keep binary"


def line_keys(min_chars: int):
    """Per Arrow batch of documents: hash and position of each line with a long key."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("doc_id", pa.int64()), ("text_key", pa.int64()), ("n_lines", pa.int32()),
                            ("h1", pa.int64()), ("h2", pa.int64()), ("pos", pa.int32())])
        for batch in batches:
            ids, keys, counts, digests, places = [], [], [], [], []
            for doc, text_key, text in zip(*(c.to_pylist() for c in batch.select(["doc_id", "text_key"])),
                                           batch.column("text")):
                data = text.as_buffer().to_pybytes() if text.is_valid else b""
                lines = data.split(b"\n")
                for pos, line in enumerate(lines):
                    if len(line) < min_chars:
                        continue
                    key = line.strip(BLANKS)
                    if len(key) < min_chars or len(key.decode("utf-8", "replace")) < min_chars:
                        continue
                    ids.append(doc)
                    keys.append(text_key)
                    counts.append(len(lines))
                    digests.append(xxhash.xxh3_128_digest(key.lower()))
                    places.append(pos)
            halves = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(keys, pa.int64()), pa.array(counts, pa.int32()),
                 pa.array(halves[:, 0]), pa.array(halves[:, 1]), pa.array(places, pa.int32())], schema=schema)
    return run


def stream_repeats(min_docs: int):
    """Decide over rows sorted by hash, document (largest first) and position.

    Emits a ``drop`` row for each line known to go. Where a hash may have
    larger documents before this task's rows, or more documents after them,
    undecided lines come out as ``open`` and one ``edge`` row tells the hash's
    documents and largest document here. Only lines of the first ``min_docs``
    documents of a hash ever wait in memory.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "text_key", "n_lines", "h1", "h2", "pos"]
        kinds = [pa.string(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
        out: list[tuple] = []
        waiting: list[tuple] = []
        current = top = doc = None
        docs, first_hash = 0, True

        def close() -> None:
            out.extend(("open", *row, None) for row in waiting)
            out.append(("edge", *top, None, *current, None, docs))

        def flush() -> pa.RecordBatch:
            columns = list(zip(*out)) or [()] * len(kinds)
            out.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)], names=["state", *names, "n_docs"])

        for batch in batches:
            for row in zip(*(batch.column(n).to_pylist() for n in names)):
                if row[3:5] != current:
                    if current is not None:
                        if first_hash:
                            close()
                        first_hash = top is None
                    current, top, doc, docs = row[3:5], row[:2], row[:2], 1
                    waiting.clear()
                elif row[:2] != doc:
                    doc, docs = row[:2], docs + 1
                    if docs == min_docs:
                        out.extend(("drop", *w, None) for w in waiting)
                        waiting.clear()
                if doc == top:
                    if first_hash:
                        out.append(("open", *row, None))
                elif docs >= min_docs:
                    out.append(("drop", *row, None))
                else:
                    waiting.append(row)
            if len(out) >= 10_000:
                yield flush()
        if current is not None:
            close()
        yield flush()
    return run


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turn each document's dropped positions into a compressed bitmap of kept lines."""
    for batch in batches:
        rows = batch.to_pydict()
        keep, dropped = [], []
        for n, positions in zip(rows["n_lines"], rows["positions"]):
            bits = np.ones(n, bool)
            bits[positions] = False
            keep.append(zlib.compress(np.packbits(bits).tobytes()))
            dropped.append(int(n - bits.sum()))
        yield pa.RecordBatch.from_arrays(
            [pa.array(rows["doc_id"], pa.int64()), pa.array(rows["text_key"], pa.int64()),
             pa.array(rows["n_lines"], pa.int64()), pa.array(dropped, pa.int64()), pa.array(keep, pa.binary())],
            names=["doc_id", "text_key", "n_lines", "n_dropped", "keep"])


def keep_bitmaps(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """Bitmap of kept lines for every document that loses some.

    A key is a line without ASCII blanks at its ends and with A-Z lower-cased.
    Keys of at least ``min_chars`` code points found in ``min_docs`` documents
    stay only in the largest document. ``keep`` holds one bit per line, zlib
    compressed. A document is its ``doc_id`` together with a hash of its text,
    so repeated ids with different texts are told apart, and exact repeats of a
    row count once.
    """
    source = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    order = ["h1", "h2", F.desc_nulls_last("doc_id"), F.desc("text_key")]
    decided = stored(source.mapInArrow(line_keys(min_chars), _LINES)
                     .repartitionByRange(*order).sortWithinPartitions(*order, "pos")
                     .mapInArrow(stream_repeats(min_docs), _DECIDED), "line-decisions")
    # Two edges per task at most, so this side is small whatever the input.
    edges = (decided.where("state = 'edge'").groupBy("h1", "h2")
             .agg(F.sum("n_docs").alias("found"), F.max(F.struct("doc_id", "text_key")).alias("top"))
             .where(F.col("found") >= min_docs))
    settled = (decided.where("state = 'open'").join(F.broadcast(edges), ["h1", "h2"])
               .where(~F.struct("doc_id", "text_key").eqNullSafe(F.col("top"))))
    columns = ["doc_id", "text_key", "n_lines", "pos"]
    return (decided.where("state = 'drop'").select(*columns).union(settled.select(*columns))
            .groupBy("doc_id", "text_key")
            .agg(F.first("n_lines").alias("n_lines"), F.collect_set("pos").alias("positions"))
            .mapInArrow(_pack, _BITMAPS))


def _kept_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for text, keep in zip(batch.column("text"), batch.column("_keep")):
            if not keep.is_valid:
                texts.append(text.as_py())
                continue
            lines = text.as_py().split("\n")
            bits = np.unpackbits(np.frombuffer(zlib.decompress(keep.as_py()), np.uint8), count=len(lines))
            texts.append("\n".join(lines[i] for i in np.flatnonzero(bits)))
        at = batch.schema.get_field_index("text")
        yield batch.set_column(at, "text", pa.array(texts, pa.string())).drop_columns(["_keep"])


def drop_repeated_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """``docs`` with shared lines removed from ``text``, plus ``n_lines`` and ``n_dropped``.

    Every row of the input comes back, also with a null id or text; a null or
    empty text counts as one empty line. Other columns are untouched.
    """
    others = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    bitmaps = keep_bitmaps(docs, min_chars, min_docs).select(
        F.col("doc_id").alias("_kept_id"), F.col("text_key").alias("_kept_key"),
        F.col("n_dropped").alias("_n_dropped"), F.col("keep").alias("_keep"))
    joined = docs.select(*others).join(
        bitmaps, docs["doc_id"].eqNullSafe(F.col("_kept_id"))
        & (F.xxhash64(docs["text"]) == F.col("_kept_key")), "left")
    lines = F.length("text") - F.length(F.translate("text", "\n", "")) + 1
    full = joined.select(*others, F.coalesce(lines, F.lit(1)).cast("long").alias("n_lines"),
                         F.coalesce("_n_dropped", F.lit(0)).cast("long").alias("n_dropped"), "_keep")
    return full.mapInArrow(_kept_text, full.drop("_keep").schema)
