"""Document quality from good and bad lines, by a linear-chain conditional random field.

Junk comes in runs: menus, symbol noise and shouting fill neighbouring lines.
The model labels every line good or bad from its own form, the form of its
neighbours and the labels beside it. A document's score is the mean probability
of its lines being good, as the forward-backward algorithm gives it, weighted
by their length.

Training uses a bounded sample of labelled documents, in runs of neighbouring
lines, and takes a document's label for all its lines. Features are shares and lengths, so a line's language
plays a small part and no word list is needed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Byte classes counted per line: upper case, lower case and other letters,
#: digits, blanks, ordinary punctuation, exclamation marks, other symbols.
CLASSES = 7


def _byte_classes() -> np.ndarray:
    table = np.full(256, 6, np.uint8)
    for i, members in enumerate((b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", bytes([*range(97, 123), *range(128, 256)]),
                                 b"0123456789", b" \t\n\r\x0b\x0c", b".,;:?'\"()-", b"!")):
        table[list(members)] = i
    return table


BYTE_CLASS = _byte_classes()
OWN = CLASSES + 5
FEATURES = 1 + 3 * OWN


def line_features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Feature rows of a text's lines and the lines' lengths in bytes.

    A row holds a constant, the line's own features and those of the lines
    before and after it (zeros at the ends). An empty text is one empty line.
    """
    lines = text.split(b"\n")
    lengths = np.fromiter(map(len, lines), np.int64, len(lines))
    line_of = np.repeat(np.arange(len(lines)) * CLASSES, lengths + 1)[:len(text)]
    counts = np.bincount(BYTE_CLASS[np.frombuffer(text, np.uint8)] + line_of, minlength=CLASSES * len(lines))
    words = [line.split() for line in lines]
    n_words = np.fromiter(map(len, words), np.int64, len(lines))
    per_word = np.maximum(n_words, 1)
    distinct = np.fromiter((len(set(w)) for w in words), np.int64, len(lines))
    echoes = np.fromiter((sum(map(eq, w, w[1:])) for w in words), np.int64, len(lines))
    own = np.column_stack([
        counts.reshape(-1, CLASSES) / np.maximum(lengths, 1)[:, None], np.log1p(lengths) / 8, lengths / per_word / 16,
        distinct / per_word, echoes / per_word, n_words < 3]) * (lengths > 0)[:, None]
    rows = np.zeros((len(lines), FEATURES))
    rows[:, 0] = 1
    rows[:, 1:1 + OWN] = own
    rows[1:, 1 + OWN:1 + 2 * OWN] = own[:-1]
    rows[:-1, 1 + 2 * OWN:] = own[1:]
    return rows, lengths


def line_evidence(text: bytes, weights: np.ndarray, at_once: int = 1 << 15) -> tuple[np.ndarray, np.ndarray]:
    """Each line's own score for *good*, and the lines' lengths.

    Features are made for ``at_once`` lines at a time, so that a text with very
    many lines needs little more memory than its own size.
    """
    lines = text.split(b"\n")
    if len(lines) <= at_once:
        rows, lengths = line_features(text)
        return rows @ weights, lengths
    scores = []
    for at in range(0, len(lines), at_once):
        before = min(at, 1)
        rows, _ = line_features(b"\n".join(lines[at - before:at + at_once + 2]))
        scores.append((rows @ weights)[before:before + at_once])
    return np.concatenate(scores), np.fromiter(map(len, lines), np.int64, len(lines))


@dataclass
class LineModel:
    """Weights of the label *good* against *bad*, and the score of each label pair in sequence."""

    weights: np.ndarray
    steps: np.ndarray

    def score(self, texts: list[bytes], cells: int = 1 << 18) -> np.ndarray:
        """Length-weighted mean probability of good lines for each text.

        Texts with similar numbers of lines run through the chain together, as
        many as fit into ``cells`` lines once all are padded to the longest.
        """
        scores = np.empty(len(texts))
        n_lines = np.array([text.count(b"\n") + 1 for text in texts], np.int64)
        order = np.argsort(-n_lines, kind="stable")
        while len(order):
            chosen, order = np.split(order, [max(1, cells // int(n_lines[order[0]]))])
            padded, weights = (np.zeros((len(chosen), int(n_lines[chosen[0]]))) for _ in range(2))
            for i, text in enumerate(chosen):
                evidence, lengths = line_evidence(texts[text], self.weights)
                padded[i, :len(evidence)], weights[i, :len(lengths)] = evidence, lengths + 1
            good, _ = _marginals(padded, self.steps, weights > 0)
            scores[chosen] = (good * weights).sum(axis=1) / weights.sum(axis=1)
        return scores


def _marginals(scores: np.ndarray, steps: np.ndarray, there: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over many documents at once, each a row padded to one length.

    Returns the probability of *good* per line and, summed over all steps, of
    each pair of neighbouring labels. Messages are normalised at every line.
    """
    (bad_bad, bad_good), (good_bad, good_good) = np.exp(steps)
    there = np.ascontiguousarray(there.T)
    good = 1 / (1 + np.exp(-np.clip(scores.T, -30, 30)))
    bad = 1 - good
    forward, backward = np.empty_like(good), np.full_like(good, 0.5)  # the share of label "good" in each message
    forward[0] = good[0]
    for t in range(1, len(good)):
        before = forward[t - 1]
        to_good = (bad_good + (good_good - bad_good) * before) * good[t]
        to_bad = (bad_bad + (good_bad - bad_bad) * before) * bad[t]
        forward[t] = np.where(there[t], to_good / (to_good + to_bad), before)
    after_good, after_bad = good * backward, bad * (1 - backward)
    for t in range(len(good) - 2, -1, -1):
        from_good = good_bad * after_bad[t + 1] + good_good * after_good[t + 1]
        from_bad = bad_bad * after_bad[t + 1] + bad_good * after_good[t + 1]
        backward[t] = np.where(there[t + 1], from_good / (from_good + from_bad), 0.5)
        after_good[t], after_bad[t] = good[t] * backward[t], bad[t] * (1 - backward[t])
    both = forward * backward
    first = forward[:-1]
    pairs = np.stack([(1 - first) * bad_bad * after_bad[1:], (1 - first) * bad_good * after_good[1:],
                      first * good_bad * after_bad[1:], first * good_good * after_good[1:]])
    counts = (pairs / pairs.sum(axis=0) * there[1:]).sum(axis=(1, 2)).reshape(2, 2)
    return (both / (both + (1 - forward) * (1 - backward))).T, counts


def fit(documents: list[np.ndarray], labels: np.ndarray, rounds: int = 250, rate: float = 0.1,
        penalty: float = 1e-3) -> LineModel:
    """Maximum-likelihood weights for documents given as feature rows, by gradient ascent with Adam.

    Every document counts the same, whatever its number of lines, and both
    labels weigh the same in total.
    """
    sizes = np.array([len(rows) for rows in documents])
    there = np.arange(sizes.max())[None] < sizes[:, None]
    x = np.concatenate(documents)
    scores = np.zeros(there.shape)
    y = labels.astype(float)
    share = np.where(y == 1, 0.5 / max(y.sum(), 1), 0.5 / max((1 - y).sum(), 1)) / there.sum(axis=1)
    theta = np.zeros(FEATURES + 4)
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    runs = (there.sum(axis=1) - 1) / there.sum()
    seen = np.array([[(runs * (1 - y)).sum(), 0], [0, (runs * y).sum()]])
    for step in range(1, rounds + 1):
        scores[there] = x @ theta[:FEATURES]
        good, pairs = _marginals(scores, theta[FEATURES:].reshape(2, 2), there)
        wrong = (y[:, None] - good) * share[:, None]
        gradient = np.concatenate([wrong[there] @ x, (seen - pairs / there.sum()).ravel()])
        gradient -= penalty * np.concatenate([theta[:FEATURES], 10 * theta[FEATURES:]])
        mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient ** 2
        theta += rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return LineModel(theta[:FEATURES], theta[FEATURES:].reshape(2, 2))


def train(docs: DataFrame, labels: DataFrame, most_docs: int = 2000, most_runs: int = 3000, run_lines: int = 64) -> LineModel:
    """Fit on at most ``most_docs`` labelled documents and ``most_runs`` runs of their lines.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad; null rows are
    ignored). A run is up to ``run_lines`` neighbouring lines; runs come from
    anywhere in a text. Documents and runs are drawn by hashes, as many of
    either label, so that a training repeats. Only feature rows reach the driver.
    """

    def drawn(rows: DataFrame, by: Column, most: int) -> DataFrame:
        place = F.row_number().over(Window.partitionBy("quality").orderBy(by))
        return rows.withColumn("_place", place).where(F.col("_place") <= most // 2).drop("_place")

    known = labels.where("doc_id is not null and quality in (0, 1)").select("doc_id", "quality")
    sample = drawn(known, F.xxhash64("doc_id"), most_docs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for quality, text in zip(batch.column("quality"), batch.column("text")):
                lines = (text.as_buffer().to_pybytes() if text.is_valid else b"").split(b"\n")
                for at in range(0, len(lines), run_lines):
                    before = min(at, 1)  # the lines around a run belong to the features of its ends
                    rows, _ = line_features(b"\n".join(lines[at - before:at + run_lines + 2]))
                    yield pa.RecordBatch.from_pydict({
                        "quality": pa.array([quality.as_py()], pa.int32()),
                        "rows": [rows[before:before + run_lines].astype("<f4").tobytes()]})

    runs = (docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
            .select(F.col("quality").cast("int"), "text").mapInArrow(run, "quality int, rows binary"))
    taken = drawn(runs, F.xxhash64("rows"), most_runs).collect()
    if not taken:
        return LineModel(np.zeros(FEATURES), np.zeros((2, 2)))
    taken.sort(key=lambda r: (r["quality"], bytes(r["rows"])))
    return fit([np.frombuffer(r["rows"], "<f4").reshape(-1, FEATURES) for r in taken],
               np.array([r["quality"] for r in taken]))


def score_documents(docs: DataFrame, model: LineModel) -> DataFrame:
    """``docs`` with ``score``, the share of the text that is good, from 0 to 1.

    Every row gets one; a null text counts as empty.
    """
    kept = [c for c in docs.columns if c != "score"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.as_buffer().to_pybytes() if t.is_valid else b"" for t in batch.column("text")]
            yield batch.append_column("score", pa.array(model.score(texts)))

    selected = docs.select(*kept)
    return selected.mapInArrow(run, selected.withColumn("score", F.lit(0.0)).schema)


def training_fold(doc_id: Column) -> Column:
    """True for the two thirds of all ids whose labels may be learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 != 1
