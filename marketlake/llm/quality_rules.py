"""Rule-based quality filter whose thresholds follow the corpus.

Fixed cut-offs that suit one language or source reject good text of another.
Here each text metric is summarised per language and source in a KLL quantile
sketch, and a document fails where it lies far above the upper quartile of its
own group. Sketches merge, so a group with few documents borrows the sketch of
its language, and a rare language that of the whole corpus.

Everything runs in Spark's own expressions: one pass over the texts writes a
narrow metrics table, the sketches aggregate it map-side, and the few
thresholds are joined back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.storage import stored
from marketlake.llm.words import BLANKS, word_array

SYMBOLS = "#*$%&|<>"
WINDOW = 5

#: Metrics judged against their group, and the least distance above the upper
#: quartile, in the metric's own unit, at which a document counts as unusual.
METRICS = {
    "symbol_share": 0.02,
    "capital_share": 0.10,
    "dup_line_share": 0.5,
    "mean_word": 3.0,
}


def repeated_words(words: Column) -> Column:
    """Number of words inside five-word windows found twice or more in the text.

    Windows are compared by 64-bit hash. Only texts with a repeated window pay
    for the sort that finds which positions repeat; the positions of repeated
    windows then cover ``min(5, distance to the next one)`` words each.
    """
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return F.element_at(F.transform(F.array(hashes), lambda h: _covered(_windows(h))), 1)


def _windows(h: Column) -> Column:
    starts = F.slice(h, F.lit(1), F.greatest(F.size(h) - (WINDOW - 1), F.lit(0)))
    return F.transform(starts, lambda x, i: F.xxhash64(x, *[F.get(h, i + k) for k in range(1, WINDOW)]))


def _covered(windows: Column) -> Column:
    def positions(ordered: Column) -> Column:
        twice = F.filter(ordered, lambda s, i: F.coalesce(
            (s["h"] == F.get(ordered, i - 1)["h"]) | (s["h"] == F.get(ordered, i + 1)["h"]),
            s["h"] == F.get(ordered, i - 1)["h"], s["h"] == F.get(ordered, i + 1)["h"], F.lit(False)))
        return F.sort_array(F.transform(twice, lambda s: s["i"]))

    def length(places: Column) -> Column:
        return F.aggregate(
            F.transform(places, lambda p, i: F.least(
                F.lit(WINDOW), F.coalesce(F.get(places, i + 1) - p, F.lit(WINDOW)))),
            F.lit(0), lambda a, x: a + x)

    def count(w: Column) -> Column:
        ordered = F.sort_array(F.transform(w, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        marks = F.element_at(F.transform(F.array(ordered), positions), 1)
        return F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0)).otherwise(
            F.element_at(F.transform(F.array(marks), length), 1))

    return F.element_at(F.transform(F.array(windows), count), 1)


def _count_of(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def text_metrics(docs: DataFrame) -> DataFrame:
    """One row per document: counts over its whole text and the judged shares.

    A null or blank text has no words and zero in every metric.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(BLANKS)) != "")
    counted = (
        docs.select("doc_id", "lang", "source", text.alias("text"), word_array(text).alias("words"),
                    lines.alias("lines"))
        .select(
            "doc_id", "lang", "source",
            F.size("words").cast("long").alias("n_words"),
            F.length(F.translate("text", BLANKS, "")).cast("long").alias("word_chars"),
            _count_of(F.col("text"), SYMBOLS).cast("long").alias("n_symbols"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
            F.size("lines").alias("n_lines"),
            _count_of(F.col("text"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ").alias("capitals")))
    share = lambda part, whole: F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))
    return counted.select(
        "doc_id", "lang", "source", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        share("n_symbols", "word_chars").alias("symbol_share"),
        share("capitals", "word_chars").alias("capital_share"),
        share("n_dup_lines", "n_lines").alias("dup_line_share"),
        share("word_chars", "n_words").alias("mean_word"))


def group_thresholds(metrics: DataFrame, min_docs: int = 200, spread: float = 3.0) -> DataFrame:
    """Upper limit of each metric per language and source.

    The limit is the upper quartile plus ``spread`` times the distance between
    the quartiles, and at least the metric's own least distance. A group of
    fewer than ``min_docs`` documents takes the merged sketch of its language;
    a language below that takes the merged sketch of all documents.
    """
    groups = metrics.groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("n"), *[F.kll_sketch_agg_double(m).alias(m) for m in METRICS])
    language, corpus = Window.partitionBy("lang"), Window.partitionBy()
    chosen = groups.select(
        "lang", "source", "n", F.sum("n").over(language).alias("n_lang"),
        *[F.struct(F.col(m).alias("own"),
                   F.kll_merge_agg_double(m).over(language).alias("lang"),
                   F.kll_merge_agg_double(m).over(corpus).alias("all")).alias(m) for m in METRICS])

    def limit(metric: str, least: float) -> Column:
        sketch = (F.when(F.col("n") >= min_docs, F.col(metric)["own"])
                  .when(F.col("n_lang") >= min_docs, F.col(metric)["lang"])
                  .otherwise(F.col(metric)["all"]))
        low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
        return (high + F.greatest(spread * (high - low), F.lit(least))).alias(f"max_{metric}")

    return chosen.select("lang", "source", *[limit(m, least) for m, least in METRICS.items()])


def judge(docs: DataFrame, min_words: int = 10, max_repeat_percent: int = 20,
          min_docs: int = 200, spread: float = 3.0) -> DataFrame:
    """Metrics and verdict for every document; repeated rows each get their row.

    ``base_failed`` marks texts that are too short or repeat themselves;
    ``kept`` is false for those and for texts above any limit of their group.
    Null languages and sources form groups of their own.
    """
    metrics = stored(text_metrics(docs), "text-metrics")
    limits = group_thresholds(metrics, min_docs, spread).withColumnsRenamed(
        {"lang": "group_lang", "source": "group_source"})
    base_failed = ((F.col("n_words") < min_words)
                   | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")))
    usual = F.lit(True)
    for m in METRICS:
        usual = usual & (F.col(m) <= F.col(f"max_{m}"))
    return (metrics.join(limits, F.col("lang").eqNullSafe(F.col("group_lang"))
                         & F.col("source").eqNullSafe(F.col("group_source")))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    base_failed.alias("base_failed"), (~base_failed & usual).alias("kept")))
