"""Mix sources to target weights by drawing blocks of documents.

The documents of a source fall into blocks by a hash of their id, so that each
block is a random sample and their numbering a random order. A source's target
in words becomes an exact quota of blocks: each full pass takes every block,
the rest takes the first blocks and a part of the next. A splitting tree deals
the quotas among output shards: a node holds one block count per source and
hands its left child a random draw without replacement, which is a
multivariate hypergeometric variate, and the rest to the right child. Every
shard so gets its own disjoint blocks in nearly the mix's proportions, and no
task ever sees more than counts. Inside a shard the documents are shuffled.

All steps are DataFrame expressions; reruns with the same seed agree.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.storage import stored
from marketlake.llm.words import word_count


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, max_repeat: int) -> DataFrame:
    """Words to take from each source (columns ``source``, ``source_size``, ``n_docs``, ``target``).

    Sources in code point order, null last, get the ``weights`` in turn. They
    divide ``share`` times all words by weight, but none exceeds
    ``max_repeat`` times its own size; the excess goes to the others by weight.
    Taken in order of the level at which they fill up, the filled sources are
    a prefix, and one running sum finds the level of the rest.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_docs"))
    ranked = totals.withColumn("place", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))))
    turn = F.element_at(F.array(*map(F.lit, weights)), ((F.col("place") - 1) % len(weights) + 1).cast("int"))
    everything = Window.partitionBy()
    filled = ranked.select(
        "source", "source_size", "n_docs", turn.cast("double").alias("weight"), "place",
        (max_repeat * F.col("source_size")).cast("double").alias("most"),
        (share * F.sum("source_size").over(everything)).alias("budget"))
    before = Window.orderBy(F.col("most") / F.col("weight"), "place").rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    level = (F.col("budget") - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / left
    levelled = filled.withColumn("level", level).withColumn(
        "full", F.col("most") <= F.col("level") * F.col("weight"))
    common = F.max(F.when(~F.col("full"), F.col("level"))).over(everything)
    target = F.when(F.col("full"), F.col("most")).otherwise(F.col("weight") * common)
    return levelled.select("source", "source_size", "n_docs", target.alias("target"), "place")


def _uniform(*seed: Column) -> Column:
    return F.pmod(F.xxhash64(*seed), F.lit(1 << 52)) / float(1 << 52)


def _let(value: Column, body) -> Column:
    return F.element_at(F.transform(F.array(value), body), 1)


def hypergeometric(total: Column, marked: Column, draws: Column, u: Column) -> Column:
    """How many of ``draws`` from ``total`` blocks are among the ``marked`` ones.

    Inverts the distribution at ``u``. Probabilities follow from their
    neighbour's by a ratio; the walk covers ten standard deviations around the
    mean, beyond which less than double precision remains.
    """
    n, k, d = (x.cast("double") for x in (total, marked, draws))
    mean = F.when(n > 0, d * k / F.greatest(n, F.lit(1.0))).otherwise(0.0)
    deviation = F.sqrt(mean * (1 - k / F.greatest(n, F.lit(1.0))) * (n - d) / F.greatest(n - 1, F.lit(1.0)))
    low = F.greatest(F.lit(0.0), d + k - n, F.floor(mean - 10 * deviation) - 2).cast("long")
    high = F.least(k, d, F.ceil(mean + 10 * deviation) + 2).cast("long")

    def draw(b: Column) -> Column:
        def step(x: Column) -> Column:
            return ((b["k"] - x) * (b["d"] - x)) / ((x + 1) * (b["n"] - b["k"] - b["d"] + x + 1))

        steps = F.when(b["high"] > b["low"], F.sequence(b["low"], b["high"] - 1)).otherwise(
            F.array().cast("array<bigint>"))
        start = F.struct(F.lit(1.0).alias("p"), F.lit(1.0).alias("sum"))
        mass = F.aggregate(steps, start, lambda a, x: F.struct(
            (a["p"] * step(x)).alias("p"), (a["sum"] + a["p"] * step(x)).alias("sum")))["sum"]
        return _let(mass, lambda m: F.aggregate(
            steps, F.struct(F.lit(1.0).alias("p"), F.lit(1.0).alias("sum"), b["low"].alias("at")),
            lambda a, x: F.struct(
                (a["p"] * step(x)).alias("p"), (a["sum"] + a["p"] * step(x)).alias("sum"),
                F.when(a["sum"] < b["u"] * m, x + 1).otherwise(a["at"]).alias("at")))["at"])

    return _let(F.struct(n.alias("n"), k.alias("k"), d.alias("d"), u.alias("u"),
                         low.alias("low"), high.alias("high")), draw)


def split_quotas(quotas: DataFrame, shards: int, seed: int) -> DataFrame:
    """Deal block quotas (``place``, ``blocks``) among shards: ``place, shard, blocks``.

    Each level of the tree halves the shards of every node. The left half's
    composition is drawn source by source from what remains of the node.
    """
    node = quotas.agg(F.sort_array(F.collect_list(F.struct("place", "blocks"))).alias("q")).select(
        F.lit(0).alias("first"), F.lit(shards).alias("n"), F.col("q.place").alias("places"),
        F.col("q.blocks").alias("blocks"))

    def sums(a: Column) -> Column:
        return F.aggregate(a, F.lit(0).cast("bigint"), lambda t, x: t + x)

    for depth in range(math.ceil(math.log2(shards)) if shards > 1 else 0):
        half = F.ceil(F.col("n") / 2).cast("int")
        size = sums(F.col("blocks"))
        start = F.struct(size.alias("total"), F.round(size * half / F.col("n")).cast("bigint").alias("draws"),
                         F.array().cast("array<bigint>").alias("taken"))

        def deal(state: Column, marked: Column) -> Column:
            u = _uniform(F.lit(seed), F.lit(depth), F.col("first"), F.size(state["taken"]))
            return _let(hypergeometric(state["total"], marked, state["draws"], u), lambda got: F.struct(
                (state["total"] - marked).alias("total"), (state["draws"] - got).alias("draws"),
                F.concat(state["taken"], F.array(got)).alias("taken")))

        drawn = node.withColumn("left", F.aggregate("blocks", start, deal)["taken"])
        rest = F.zip_with("blocks", "left", lambda b, x: b - x)
        children = F.when(F.col("n") > 1, F.array(
            F.struct(F.col("first"), half.alias("n"), F.col("left").alias("blocks")),
            F.struct((F.col("first") + half).alias("first"), (F.col("n") - half).alias("n"), rest.alias("blocks")),
        )).otherwise(F.array(F.struct("first", "n", "blocks")))
        node = drawn.select("places", F.explode(children).alias("c")).select("c.first", "c.n", "places", "c.blocks")
    return node.select(F.col("first").alias("shard"), F.explode(F.arrays_zip("places", "blocks")).alias("q")).select(
        F.col("q.places").alias("place"), "shard", F.col("q.blocks").alias("blocks"))


def plan_mix(docs: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, max_repeat: int = 2,
             block_docs: int = 64, max_blocks: int = 65536, shard_words: int = 2_000_000,
             seed: int = 17) -> DataFrame:
    """Which shards take each document: ``doc_id, size, source_size, target, shards``.

    ``docs`` has ``doc_id``, ``source`` and ``size`` in words. ``shards`` has
    one entry per copy taken and is empty for documents left out. Documents
    with equal ids share their fate, and so do rows without an id that are equal
    in all columns of ``docs``; the others spread over the blocks. A source
    misses its target by less than the smallest document that it leaves out of
    its last block. A shard is later one task's work, so ``shard_words`` sets
    how far the steps after the mix spread.
    """
    targets = stored(source_targets(docs, weights, share, max_repeat), "mix-targets")
    budget = F.round("target").cast("bigint")
    passes = F.when(F.col("source_size") > 0, F.expr("cast(round(target) as bigint) div source_size")).otherwise(0)
    targets = targets.select(
        F.col("source").alias("group"), "place", "source_size", "target", passes.alias("passes"),
        (budget - passes * F.col("source_size")).alias("rest"),
        F.least(F.ceil(F.col("n_docs") / block_docs), F.lit(max_blocks)).cast("bigint").alias("n_blocks"))
    key = F.when(F.col("doc_id").isNotNull(), F.xxhash64(F.lit(seed), "doc_id")).otherwise(
        F.xxhash64(F.lit(seed), *[docs[c] for c in docs.columns]))
    placed = docs.withColumn("key", key).join(targets, docs["source"].eqNullSafe(targets["group"])).withColumn(
        "block", F.pmod("key", F.col("n_blocks")))

    filled = placed.groupBy("place", "block").agg(
        F.sum("size").alias("words"), *[F.first(c).alias(c) for c in ("passes", "rest", "n_blocks")])
    so_far = Window.partitionBy("place").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    room = F.greatest(F.col("rest") - F.coalesce(F.sum("words").over(so_far), F.lit(0)), F.lit(0))
    blocks = stored(filled.withColumn("room", room), "mix-blocks")

    cut = blocks.where("room > 0 and room < words").select("place", "block", "room")
    chosen = (placed.join(cut, ["place", "block"]).groupBy("place", "block", "room", "key").agg(F.sum("size").alias("size"))
              .groupBy("place", "block", "room")
              .agg(F.sort_array(F.collect_list(F.struct("size", "key")), asc=False).alias("largest_first"))
              .select("place", "block", F.aggregate(
                  "largest_first", F.struct(F.col("room").alias("room"), F.array().cast("array<bigint>").alias("keys")),
                  lambda a, x: F.when((x["size"] > 0) & (x["size"] <= a["room"]), F.struct(
                      (a["room"] - x["size"]).alias("room"), F.concat(a["keys"], F.array(x["key"])).alias("keys"))
                  ).otherwise(a))["keys"].alias("chosen")))

    # Draw number c * n_blocks + block is copy c of a block; the last pass ends at its first unfilled block.
    draws = blocks.withColumn("copies", F.col("passes") + (F.col("room") > 0).cast("int"))
    quotas = draws.groupBy("place").agg(F.sum("copies").alias("blocks"))
    words = targets.agg(F.sum("target")).first()[0] or 0
    shards = split_quotas(quotas, max(1, math.ceil(words / shard_words)), seed)
    before = Window.partitionBy("place").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    dealt = (shards.withColumn("from", F.coalesce(F.sum("blocks").over(before), F.lit(0)))
             .where("blocks > 0")
             .select("place", "shard", F.explode(F.expr("sequence(from, from + blocks - 1)")).alias("draw")))
    numbered = Window.partitionBy("place").orderBy("copy", "block")
    copies = (draws.where("copies > 0").select("place", "block", F.explode(
        F.expr("sequence(1, cast(copies as int))")).alias("copy"))
        .withColumn("draw", F.row_number().over(numbered).cast("bigint") - 1))
    homes = (copies.join(dealt, ["place", "draw"]).groupBy("place", "block")
             .agg(F.sort_array(F.collect_list(F.struct("copy", "shard")))["shard"].alias("shards")))
    fate = stored(draws.select("place", "block", "passes", "room", "words")
                  .join(homes, ["place", "block"], "left").join(chosen, ["place", "block"], "left"), "mix-plan")

    left_out = ((F.col("room") > 0) & (F.col("room") < F.col("words"))
                & ~F.coalesce(F.array_contains("chosen", F.col("key")), F.lit(False)))
    taken = F.coalesce("shards", F.array().cast("array<int>"))
    return (placed.drop("passes", "rest").join(fate, ["place", "block"])
            .withColumn("shards", F.when(left_out, F.slice(taken, F.lit(1), F.col("passes").cast("int"))).otherwise(taken))
            .select(*docs.columns, "source_size", "target", "shards"))


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: every copy taken, in the columns of ``docs``.

    Rows are grouped by output shard and shuffled inside it.
    """
    seed = options.get("seed", 17)
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.struct("*").alias("document"))
    copies = plan_mix(sized, **options).select("doc_id", "document", F.posexplode("shards").alias("copy", "shard"))
    return (copies.repartition("shard").sortWithinPartitions("shard", F.xxhash64(F.lit(seed), "doc_id", "copy"))
            .select("document.*"))
