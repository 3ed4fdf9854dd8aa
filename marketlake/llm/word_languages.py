"""The language of every word in texts that may switch languages, and of whole documents.

A linear-chain conditional random field labels words. A word speaks for itself
through its spelling (beginnings, endings, letter triples) and through a
lexicon of words met in training; learned transitions let its neighbours
settle what its spelling leaves open. The forward-backward algorithm gives each
word's probability for every language. Summed over a document and weighted by
letters, they tell which language the document is in and what share others have.

A chain is a stretch of at most ``STRETCH`` words, so time and memory per word
are the same in short and very long texts. Every word of every text is labelled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

STRETCH = 128
#: Spelling features are hashed into this many weights per language.
BUCKETS = 1 << 17
#: Texts are labelled together up to about this many words.
AT_ONCE = 1 << 18
MARKS = "\"'.,;:!?()[]{}|*#-"


@dataclass
class Features:
    """Features of many words: letter triples one after another, from ``starts`` on, and three more per word."""

    triples: np.ndarray
    starts: np.ndarray
    others: np.ndarray

    def scores(self, weights: np.ndarray) -> np.ndarray:
        return np.add.reduceat(weights[self.triples], self.starts) + weights[self.others].sum(axis=1)

    def totals(self, per_word: np.ndarray, size: int) -> np.ndarray:
        """Sum of a value per word over the words that have each feature."""
        lengths = np.diff(self.starts, append=len(self.triples))
        return (np.bincount(self.triples, np.repeat(per_word, lengths), size)
                + np.bincount(self.others.ravel(), np.repeat(per_word, 3), size))


def _hashed(codes: np.ndarray) -> np.ndarray:
    return (codes * 0x9E3779B1 >> 15) % BUCKETS


def word_features(words: list[str], lexicon: dict[str, int]) -> Features:
    """Triples of each word's lower-case bytes, its beginning, its ending and its number in the lexicon.

    Marks around a word are ignored. Words outside the lexicon share number 0.
    """
    plain = [w.strip(MARKS).lower() for w in words]
    coded = [f"^{w}$\0\0".encode() for w in plain]
    ends = np.cumsum(np.fromiter(map(len, coded), np.int64, len(coded)))
    codes = np.frombuffer(b"".join(coded) + b"\0\0", np.uint8).astype(np.int64)
    triples = (codes[:-2] << 16) + (codes[1:-1] << 8) + codes[2:]
    starts = np.concatenate([[0], ends[:-1]])
    known = np.fromiter((lexicon.get(w, 0) for w in plain), np.int64, len(plain))
    edges = [triples[at] * 263 + triples[at + 2] + mark for at, mark in ((starts, 1 << 40), (np.maximum(ends - 7, starts), 1 << 41))]
    return Features(np.where(codes[:-2] > 0, _hashed(triples), 0), starts,
                    np.column_stack([*map(_hashed, edges), BUCKETS + known]))


def marginals(evidence: np.ndarray, steps: np.ndarray, there: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over chains padded to one length.

    ``evidence`` (place, chain, label) and ``steps`` (label, next label) are
    positive factors; ``there`` marks real places. Returns each label's
    probability per place, and the expected number of each step over all chains.
    """
    ones = np.ones_like(steps)  # a product with it puts a row's sum into each of its cells
    real = there[..., None].astype(evidence.dtype)
    forward, backward, ahead = evidence / (evidence @ ones), np.ones_like(evidence), evidence * real
    for t in range(1, len(evidence)):
        reached = forward[t - 1] @ steps * evidence[t]
        forward[t] = reached / (reached @ ones)
    for t in range(len(evidence) - 1, 0, -1):
        ahead[t] *= backward[t]
        back = ahead[t] @ steps.T + (1 - real[t])
        backward[t - 1] = back / (back @ ones)
    reach = ahead[1:] @ steps.T
    size = len(steps)
    share = forward[:-1] / ((forward[:-1] * reach) @ ones + 1e-30)
    taken = steps * (share.reshape(-1, size).T @ ahead[1:].reshape(-1, size))
    both = forward * backward
    return both / (both @ ones), taken


class _WordNumbers(dict):
    """Numbers words in the order in which they come up."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


@dataclass
class WordModel:
    """Weights of every feature and of every step between words, for each language."""

    languages: list[str]
    lexicon: dict[str, int]
    weights: np.ndarray
    steps: np.ndarray

    def __post_init__(self):
        self._forget()

    def __getstate__(self) -> dict:
        return {k: getattr(self, k) for k in ("languages", "lexicon", "weights", "steps")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._forget()

    def _forget(self) -> None:
        self.numbers = _WordNumbers()
        self.evidence = np.zeros((0, len(self.languages)), np.float32)
        self.letters = np.zeros(0, np.int64)

    def _learn_new_words(self) -> None:
        """Weigh the words numbered since the last call; repeated words are weighed once."""
        new = list(self.numbers)[len(self.letters):]
        if new:
            scores = word_features(new, self.lexicon).scores(self.weights)
            letters = np.array([sum(map(str.isalpha, w)) for w in new])
            scores = np.where(letters[:, None] > 0, np.exp(scores - scores.max(axis=1, keepdims=True)), 1)
            self.evidence = np.vstack([self.evidence, np.maximum(scores, 1e-12).astype(np.float32)])
            self.letters = np.concatenate([self.letters, letters])

    def label(self, texts: list[list[str]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each text given as words: every word's language probabilities and its letters."""
        if len(self.numbers) > 500_000:
            self._forget()
        words = [np.fromiter(map(self.numbers.__getitem__, text), np.int64, len(text)) for text in texts]
        self._learn_new_words()
        sizes = np.array([-(-len(w) // STRETCH) for w in words], np.int64)
        padded = np.full(int(sizes.sum()) * STRETCH, -1)
        starts = (np.cumsum(sizes) - sizes) * STRETCH
        for at, w in zip(starts, words):
            padded[at:at + len(w)] = w
        chains = padded.reshape(-1, STRETCH).T
        probabilities = np.empty((*chains.shape[::-1], len(self.languages)), np.float32)
        by_length = np.argsort((chains >= 0).sum(axis=0), kind="stable")
        for chosen in np.array_split(by_length, max(1, -(-len(by_length) // 1024))):
            some = chains[:, chosen]
            some = some[:max(1, int((some >= 0).sum(axis=0).max(initial=0)))]
            result, _ = marginals(self.evidence[some] if len(self.evidence) else np.ones((*some.shape, len(self.languages))),
                                  np.exp(self.steps).astype(np.float32), some >= 0)
            probabilities[chosen, :len(some)] = result.transpose(1, 0, 2)
        flat = probabilities.reshape(-1, len(self.languages))
        for at, w in zip(starts, words):
            yield flat[at:at + len(w)], self.letters[w]


def fit(stretches: list[tuple[str, list[str]]], rounds: int = 40, rate: float = 0.1, penalty: float = 1e-6) -> WordModel:
    """Fit on stretches of words in one language each, by gradient ascent with Adam.

    Every second stretch is continued in the middle by another one, so that the
    model sees languages change and learns how seldom they do.
    """
    languages = sorted({language for language, _ in stretches})
    draw = np.random.default_rng(1)
    partners = draw.permutation(len(stretches))
    numbers = _WordNumbers()
    words = np.full((STRETCH, len(stretches)), -1)
    labels = np.zeros((STRETCH, len(stretches)), np.int64)
    for i, (language, text) in enumerate(stretches):
        other, rest = stretches[partners[i]]
        cut = int(draw.integers(1, len(text) + 1)) if i % 2 else len(text)
        joined = [(w, language) for w in text[:cut]] + ([(w, other) for w in rest] if i % 2 else [])
        for t, (word, label) in enumerate(joined[:STRETCH]):
            words[t, i], labels[t, i] = numbers[word], languages.index(label)
    there = words >= 0
    in_use = words[there]
    plain = sorted({w.strip(MARKS).lower() for w, n in zip(numbers, np.bincount(in_use)) if n > 1})
    lexicon = {w: i for i, w in enumerate(plain, 1)}
    features = word_features(list(numbers), lexicon)
    size, n_weights = len(languages), BUCKETS + len(lexicon) + 1
    truth = np.eye(size)[labels[there]]
    real_steps = np.zeros((size, size))
    np.add.at(real_steps, (labels[:-1][there[1:]], labels[1:][there[1:]]), 1)
    theta = np.zeros((n_weights + size, size))
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, rounds + 1):
        scores = features.scores(theta)
        evidence = np.exp(scores - scores.max(axis=1, keepdims=True)) + 1e-12
        found, taken = marginals(evidence[words], np.exp(theta[n_weights:]), there)
        wrong = truth - found[there]
        gradient = np.vstack([np.column_stack([
            features.totals(np.bincount(in_use, wrong[:, k], len(numbers)), n_weights) for k in range(size)]),
            real_steps - taken]) / len(in_use) - penalty * theta
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient ** 2
        theta += rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return WordModel(languages, lexicon, theta[:n_weights].astype(np.float32), theta[n_weights:])


def _words(text: pa.Scalar) -> list[str]:
    return text.as_py().split() if text.is_valid else []


def train(docs: DataFrame, most_docs: int = 300, most_stretches: int = 300) -> WordModel | None:
    """A model of the languages in ``docs`` (``doc_id, text, lang``); None if no text has one.

    Of each language, ``most_docs`` documents are drawn by a hash of their id,
    and of these ``most_stretches`` stretches of words, from anywhere in the
    text. Rows without text or ``lang`` teach nothing.
    """

    def ranked(rows: DataFrame, by: Column, most: int) -> DataFrame:
        place = F.row_number().over(Window.partitionBy("lang").orderBy(by))
        return rows.withColumn("_place", place).where(F.col("_place") <= most).drop("_place")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, text in zip(batch.column("lang"), batch.column("text")):
                words = _words(text)
                cuts = [" ".join(words[i:i + STRETCH]) for i in range(0, len(words), STRETCH)]
                yield pa.RecordBatch.from_arrays([pa.array([lang.as_py()] * len(cuts), pa.string()),
                                                  pa.array(cuts, pa.string())], names=["lang", "words"])

    known = docs.where("lang is not null and text is not null")
    drawn = ranked(known.select("doc_id", "lang"), F.xxhash64("doc_id"), most_docs).select("doc_id").distinct()
    texts = known.select("doc_id", "lang", "text").join(F.broadcast(drawn), "doc_id").select("lang", "text")
    stretches = ranked(texts.mapInArrow(run, "lang string, words string"), F.xxhash64("words"), most_stretches).collect()
    taught = sorted((r["lang"], r["words"]) for r in stretches)
    return fit([(lang, words.split()) for lang, words in taught]) if taught else None


def _in_groups(batch: pa.RecordBatch) -> Iterator[list[list[str]]]:
    """The batch's texts as words, as many together as the word limit allows."""
    group, size = [], 0
    for text in batch.column("text"):
        group.append(_words(text))
        size += len(group[-1])
        if size >= AT_ONCE:
            yield group
            group, size = [], 0
    yield group


def label_documents(docs: DataFrame, model: WordModel | None) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``languages``.

    ``languages`` maps each language to its share of the text's letters,
    ``lang_pred`` is the one with most and ``score`` its share. A text that is
    null or has no letter is ``und`` with score 0, as all are without a model.
    Columns of these names are replaced.
    """
    added = ("lang_pred", "score", "languages")
    kept = docs.select(*[c for c in docs.columns if c not in added])
    schema = kept.select("*", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score"),
                         F.lit(None).cast("map<string,double>").alias("languages")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores, shares = [], [], []
            for group in _in_groups(batch):
                for found, letters in model.label(group) if model else (((), np.zeros(1)) for _ in group):
                    total = letters.sum()
                    share = (letters @ found / total).astype(float) if total else np.zeros(1)
                    names.append(model.languages[int(share.argmax())] if total else "und")
                    scores.append(min(float(share.max()), 1.0))
                    shares.append(list(zip(model.languages, share.tolist())) if total else [])
            yield (batch.append_column("lang_pred", pa.array(names, pa.string()))
                   .append_column("score", pa.array(scores, pa.float64()))
                   .append_column("languages", pa.array(shares, pa.map_(pa.string(), pa.float64()))))

    return kept.mapInArrow(run, schema)


def language_runs(docs: DataFrame, model: WordModel) -> DataFrame:
    """Where texts switch languages: ``doc_id, first_word, n_words, lang``, one row per run of words in one language.

    Words are separated by white space and counted from 0. Texts without words have no row.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = iter(batch.column("doc_id").to_pylist())
            for group in _in_groups(batch):
                for found, _ in model.label(group):
                    best = found.argmax(axis=1)
                    starts = np.flatnonzero(np.diff(best, prepend=-1))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([next(ids)] * len(starts), pa.int64()), pa.array(starts, pa.int64()),
                         pa.array(np.diff([*starts, len(best)]), pa.int64()),
                         pa.array([model.languages[i] for i in best[starts]], pa.string())],
                        names=["doc_id", "first_word", "n_words", "lang"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id bigint, first_word bigint, n_words bigint, lang string")
