"""Text operators against plain versions of the same rules, on small made-up documents."""

import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketlake.llm import (components, line_dedup, line_quality, mixing, packing, quality_rules, simhash,
                            token_files, tokens)
from marketlake.llm.words import word_count

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BLANKS = " \t\n\x0b\x0c\r"
SHARED = "This line stands at the foot of every single page."
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def made_documents() -> list[tuple]:
    """Made-up texts: random words, near and exact copies, shared lines, junk and odd values."""
    rng = random.Random(7)
    vocabulary = ["".join(rng.choices("abcdeéßo", k=rng.randint(1, 8))) for _ in range(300)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(12, 120))) for _ in range(60)]
    texts += [t + " end" for t in texts[:10]] + texts[:5]
    texts += [f"{t}\n {SHARED.upper()}\t\n{t[:50]}" for t in texts[10:18]]
    texts += [None, "", "", "   \n ", "one", "two words", "a b c d e " * 400, "\x1c  x\n\n y", "#$% | & *** !! " * 9,
              "日本語 のテキスト 'tis <|endoftext|>", "x" * 30_000]
    return [(i, t, None if i % 11 == 0 else "en", [None, "b", "a", "B"][i % 4], None) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return made_documents()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture()
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_quality_metrics_and_verdict(docs, rows, none):
    got = {r.doc_id: r for r in quality_rules.judge(docs.withColumn("n_words", F.lit("clash"))).collect()}
    assert len(got) == len(rows) and quality_rules.judge(none).count() == 0
    for i, text, *_ in rows:
        w, covered = words(text), set()
        windows = Counter(tuple(w[k:k + 5]) for k in range(len(w) - 4))
        for k in range(len(w) - 4):
            if windows[tuple(w[k:k + 5])] > 1:
                covered.update(range(k, k + 5))
        lines = [x for x in (text or "").split("\n") if words(x)]
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))
        assert r.base_failed == (len(w) < 10 or 100 * len(covered) > 20 * len(w))
        assert not (r.base_failed and r.kept)
    assert not next(got[i].kept for i, t, *_ in rows if t and t.startswith("#$%"))


def low(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def test_shared_lines_stay_in_the_largest_document(docs, rows, none):
    key = lambda line: low(line.strip(BLANKS))
    held = defaultdict(set)
    for i, text, *_ in rows:
        for line in (text or "").split("\n"):
            held[key(line)].add(i)
    shared = {k: max(v) for k, v in held.items() if len(k) >= 40 and len(v) >= 5}
    assert len(shared) == 1
    out = line_dedup.drop_repeated_lines(docs.withColumn("keep", F.lit(1)).withColumn("pos", F.lit(2)))
    got = {r.doc_id: r for r in out.collect()}
    for i, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if shared.get(key(x), i) == i]
        assert (got[i].n_lines, got[i].n_dropped, got[i].text or "") == (len(lines), len(lines) - len(kept), "\n".join(kept))
    assert got[0].keep == 1 and line_dedup.drop_repeated_lines(none).count() == 0


def test_one_line_over_many_tasks(spark):
    docs = spark.createDataFrame([(i, f"{SHARED}\n{i}\n{SHARED}") for i in range(3000)] + [(None, SHARED)], "doc_id long, text string")
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = {r.doc_id: r.n_dropped for r in line_dedup.drop_repeated_lines(docs).collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert int(partitions) > 1 and got == {None: 1, **{i: 2 for i in range(2999)}, 2999: 0}


def plain_fingerprint(text):
    w = low(text or "").encode().split()
    shingles = [b" ".join(w[i:i + 3]) for i in range(max(1, len(w) - 2))] if w else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components_of(ids, linked):
    top = {i: i for i in ids}

    def root(i):
        while top[i] != i:
            i = top[i]
        return i
    for a in ids:
        for b in ids:
            if a < b and linked(a, b) and root(a) != root(b):
                top[max(root(a), root(b))] = min(root(a), root(b))
    return {i: root(i) for i in ids}


def test_near_duplicate_groups(docs, rows, none):
    prints = {i: plain_fingerprint(t) for i, t, *_ in rows}
    want = components_of(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    got = {r.doc_id: r for r in simhash.near_duplicate_groups(docs).collect()}
    assert {i: r.fingerprint % (1 << 64) for i, r in got.items()} == prints
    assert {i: r.component_id for i, r in got.items()} == want
    assert {r.doc_id for r in simhash.keep_one_of_each(docs).collect()} == set(want.values())
    assert simhash.near_duplicate_groups(none).count() == 0


def test_one_row_stays_of_each_group_whatever_its_ids(spark):
    a, b, c, d = ("".join(random.Random(n).choices("abcdefgh ", k=400)) for n in range(4))
    table = [(1, a), (5, a), (5, b), (7, c), (7, c), (None, c), (None, d), (None, d), (None, a)]
    got = simhash.keep_one_of_each(spark.createDataFrame(table, "doc_id long, text string").repartition(3))
    assert Counter(map(tuple, got.collect())) == Counter([(1, a), (5, b), (7, c), (None, d)])


def test_any_five_positions_hold_a_posted_set():
    sets = [set(s) for s in simhash.covering_sets()]
    assert len(sets) == 14
    assert all(any(s <= set(range(8)) - {a, b, c} for s in sets) for a in range(8) for b in range(8) for c in range(8))


def test_long_posting_lists_lose_no_link(spark, monkeypatch):
    rng = random.Random(2)
    center = rng.getrandbits(64)
    prints = list({center ^ sum({1 << rng.randrange(64) for _ in range(rng.randint(0, 5))}) for _ in range(250)})
    table = spark.createDataFrame([(i, p - (1 << 64) if p >> 63 else p) for i, p in enumerate(prints)],
                                  "doc_id long, fingerprint long")
    monkeypatch.setattr(simhash, "fingerprints", lambda docs, shingle_words: docs)
    want = components_of(range(len(prints)), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    got = {r.doc_id: r.component_id for r in simhash.near_duplicate_groups(table, long_list=20).collect()}
    assert got == want


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 99), (99, 99), (5, 4)], "a long, b long")
    got = {r.node: r.component for r in components.connected_components(links).collect()}
    assert got == {**{i: 0 for i in range(1, 61)}, 100: 99}


def whole_encoding():
    """The tokenizer file's own encoding of a text, as little-endian unsigned 32-bit bytes."""
    tokenizer = Tokenizer.from_file(TOKENIZER)
    return lambda text: np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def test_word_tokens_equal_whole_encoding():
    encoder, whole = tokens.word_tokens(TOKENIZER), whole_encoding()
    rng = random.Random(3)
    parts = [" ", "  ", "\n", "\t", "'s", "'", "é", "ß", "×", "a", "Bc", "1", "²", ".", "_", "!!", "\x1c", "日本", "ª", "|", "\r\n", "<|endoftext|>"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 14))) for _ in range(5000)]
    assert all(encoder.text_ids(t) == whole(t) for t in texts)
    assert encoder.text_ids("a<|endoftext|>") == whole("a") + np.array([50256], "<u4").tobytes()


def all_ids(rows):
    whole = whole_encoding()
    return {i: whole(t or "") + b"\2\0\0\0" for i, t, *_ in rows}


def test_token_files_round_trip(spark, docs, rows, none, scratch):
    token_files.write_token_files(docs, f"{scratch}/ids", TOKENIZER, 2, shard_ids=500)
    start, want = 0, {}
    for i, ids in sorted(all_ids(rows).items()):
        want[i] = (start, len(ids) // 4, zlib.crc32(ids))
        start += len(ids) // 4
    got = {r.doc_id: r for r in token_files.read_token_files(spark, f"{scratch}/ids").collect()}
    assert {i: (r.start, r.n_tokens, r.ids_crc32) for i, r in got.items()} == want
    some = token_files.read_token_files(spark, f"{scratch}/ids", keys=[3, 40, 10 ** 12, -5], ids=False).collect()
    assert {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in some} == {i: want[i] for i in (3, 40)}
    token_files.write_token_files(none, f"{scratch}/none", TOKENIZER, 2)
    assert token_files.read_token_files(spark, f"{scratch}/none").count() == 0


def test_token_files_keep_documents_without_an_id(spark, scratch):
    table = [(None, f"no id {i}") for i in range(300)] + [(None, None), (2, "two"), (-1, "minus one"), (9, "nine")]
    docs = spark.createDataFrame(table, "doc_id long, text string").repartition(4)
    token_files.write_token_files(docs, f"{scratch}/ids", TOKENIZER, 2, shard_ids=100)
    whole = whole_encoding()
    got = sorted(token_files.read_token_files(spark, f"{scratch}/ids").collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == [-1, 2, 9] + [None] * 301
    assert Counter((r.doc_id, r.ids_crc32) for r in got) == Counter(
        (i, zlib.crc32(whole(t or "") + b"\2\0\0\0")) for i, t in table)
    assert [r.start for r in got] == np.cumsum([0, *[r.n_tokens for r in got]])[:-1].tolist()
    some = token_files.read_token_files(spark, f"{scratch}/ids", keys=[0, 2]).collect()
    assert [r.doc_id for r in some] == [2]


def test_one_key_reads_one_shard(spark, scratch):
    docs = spark.range(0, 4000, 2).select(F.col("id").alias("doc_id"), F.repeat(F.lit("some words "), 20).alias("text"))
    docs = docs.union(docs.where("doc_id = 100").select("doc_id", F.lit("again")))
    token_files.write_token_files(docs.coalesce(1), f"{scratch}/ids", TOKENIZER, 2, shard_ids=1000)
    read = token_files.read_token_files(spark, f"{scratch}/ids", keys=[1000])
    assert [r.doc_id for r in read.collect()] == [1000]
    plan = read._jdf.queryExecution().executedPlan()
    assert "LessThanOrEqual(first_key,1000)" in plan.toString()
    assert plan.collectLeaves().head().metrics().apply("numOutputRows").value() <= 2
    assert spark.read.parquet(f"{scratch}/ids").count() > 50
    assert len({r.ids_crc32 for r in token_files.read_token_files(spark, f"{scratch}/ids", keys=[100, 101]).collect()}) == 2
    assert token_files.read_token_files(spark, f"{scratch}/ids", keys=list(range(4000))).count() == 2001
    assert token_files.read_token_files(spark, f"{scratch}/ids", keys=[]).count() == 0


def test_key_index_refuses_other_keys():
    keys = np.random.default_rng(1).integers(-2 ** 63, 2 ** 63 - 1, 20_000)
    index = token_files.KeyIndex.build(np.unique(keys))
    assert sorted(index.find(np.unique(keys))) == list(range(len(np.unique(keys))))
    assert (index.find(keys[:1000] + 1) >= 0).sum() == 0


def test_packing_is_whole_and_tight(docs, rows, none):
    got = packing.pack_documents(docs.union(docs.limit(3)), TOKENIZER, capacity=128, block_pieces=200).toPandas()
    ids = all_ids(rows)
    for r in got.itertuples():
        assert zlib.crc32(ids[r.doc_id][4 * r.start:4 * (r.start + r.length)]) == r.ids_crc32
        assert r.length == 128 or r.piece == 0
    placed = got.sort_values(["sequence_id", "offset"])
    assert (placed.groupby("sequence_id").length.cumsum() - placed.length == placed.offset).all()
    assert placed.groupby("sequence_id").length.sum().max() <= 128
    assert got.drop_duplicates(["doc_id", "piece"]).length.sum() == sum(map(len, ids.values())) // 4
    assert got.sequence_id.nunique() <= 1.02 * got.length.sum() / 128 + 2
    assert packing.pack_documents(none, TOKENIZER).count() == 0


def test_crossover_keeps_every_piece_once():
    rng = random.Random(4)
    lengths = [rng.randint(1, 100) for _ in range(300)]
    parents = []
    for _ in range(2):
        made, items = packing.Packing(lengths, 100), list(range(300))
        rng.shuffle(items)
        for part in range(0, 300, 30):
            made.best_fit(items[part:part + 30])
        parents.append(made)
    child = packing.crossover(*parents, 0.4, rng)
    assert sorted(x for b in child.bins for x in b) == list(range(300))
    assert all(sum(lengths[x] for x in b) + room == 100 and room >= 0 for b, room in zip(child.bins, child.room))


def test_mix_of_rows_without_an_id(spark):
    """They fill their source's target like others, and repeated ids count with all their rows."""
    rows = [(None, "a", " ".join(["w"] * (i % 7 + 1)) + f" {i}") for i in range(400)] + [(5, "b", f"one two {i}") for i in range(40)] + [
        (i, "b", "three words here") for i in range(100, 300)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    mixed = mixing.mix_documents(docs, weights=(1, 1), share=0.5, max_repeat=1, block_docs=32).toPandas()
    total = sum(len(t.split()) for _, _, t in rows)
    for source in "ab":
        taken = sum(len(t.split()) for t in mixed[mixed.source == source].text)
        assert total / 4 - 130 <= taken <= total / 4, source
    assert mixed.text[mixed.doc_id.isna()].is_unique and (mixed.doc_id == 5).sum() in (0, 40)


def test_equal_pieces_spread_over_blocks(spark):
    docs = spark.range(3000).select(F.lit(None).cast("long").alias("doc_id"), F.lit("the same few words").alias("text"))
    got = packing.pack_documents(docs, TOKENIZER, capacity=64, block_pieces=500).toPandas()
    blocks = (got.sequence_id // (1 << 24)).value_counts()
    assert len(got) == 3000 and len(blocks) >= 4 and blocks.max() < 1000
    assert got.groupby("sequence_id").length.sum().max() <= 64


def test_mix_meets_its_targets(spark, docs, rows, none):
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    plan = {r.doc_id: r for r in mixing.plan_mix(sized, block_docs=8, shard_words=500).collect()}
    assert plan == {r.doc_id: r for r in mixing.plan_mix(sized, block_docs=8, shard_words=500).collect()}
    sizes = {i: len(words(t)) for i, t, *_ in rows}
    assert {i: r.size for i, r in plan.items()} == sizes
    of = {s: [i for i, _, _, source, _ in rows if source == s] for s in ("B", "a", "b", None)}
    total = {s: sum(sizes[i] for i in ids) for s, ids in of.items()}
    weights, budget, target = dict(zip(of, (3, 1, 2, 3))), 1.5 * sum(total.values()), {}
    while True:
        free = {s: w for s, w in weights.items() if s not in target}
        left = budget - sum(target.values())
        full = {s: 2.0 * total[s] for s, w in free.items() if left * w / sum(free.values()) >= 2 * total[s]}
        if not full:
            target |= {s: left * w / sum(free.values()) for s, w in free.items()}
            break
        target |= full
    for s, ids in of.items():
        assert all(plan[i].target == pytest.approx(target[s]) and plan[i].source_size == total[s] for i in ids)
        assert abs(sum(plan[i].size * len(plan[i].shards) for i in ids) - target[s]) <= 60
        assert max(len(plan[i].shards) for i in ids) <= 2
    mixed = Counter(r.doc_id for r in mixing.mix_documents(docs.withColumn("size", F.lit("kept")), block_docs=8, shard_words=500).collect())
    assert mixed == Counter({i: len(r.shards) for i, r in plan.items() if r.shards})
    assert mixing.mix_documents(none).count() == 0


def test_hypergeometric_draws(spark):
    draws = spark.range(4000).select(mixing.hypergeometric(
        F.lit(50), F.lit(20), F.lit(10), (F.col("id") + 0.5) / 4000).alias("x")).toPandas().x
    assert draws.between(0, 10).all() and abs(draws.mean() - 4) < 0.01 and abs(draws.var() - 10 * .4 * .6 * 40 / 49) < 0.02


def test_line_messages_equal_enumeration():
    from itertools import product
    rng = np.random.default_rng(1)
    for n in (1, 2, 5):
        scores, steps = rng.normal(size=n), rng.normal(size=(2, 2))
        good, pairs = line_quality._marginals(np.pad(scores, (0, 3))[None], steps, np.arange(n + 3)[None] < n)
        weight = {y: np.exp(scores @ np.array(y) + sum(steps[a, b] for a, b in zip(y, y[1:]))) for y in product((0, 1), repeat=n)}
        whole = sum(weight.values())
        assert np.allclose(good[0, :n], sum(w * np.array(y) for y, w in weight.items()) / whole)
        assert np.isclose(pairs[1, 0], sum(w * sum(p == (1, 0) for p in zip(y, y[1:])) for y, w in weight.items()) / whole)


def test_held_out_accuracy(spark, medium, none):
    docs, labels = (spark.read.parquet(f"{medium}/{t}.parquet") for t in ("documents", "labels"))
    fold = line_quality.training_fold(F.col("doc_id"))
    model = line_quality.train(docs, labels.where(fold))
    scored = line_quality.score_documents(docs, model)
    held = scored.where(~fold).join(labels, "doc_id").toPandas()
    assert ((held.score >= 0.5) == (held.quality == 1)).mean() > 0.95
    odd = spark.createDataFrame([(1, None), (1, ""), (None, "x" * 10 ** 6)], "doc_id long, text string")
    assert all(0 <= r.score <= 1 for r in line_quality.score_documents(odd, model).collect())
    assert line_quality.score_documents(none, line_quality.train(none, labels)).count() == 0


