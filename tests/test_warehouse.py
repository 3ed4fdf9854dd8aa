"""Conforming, the catalog and the link check."""

from collections import Counter
from datetime import date
from decimal import Decimal
from glob import glob

import pandas as pd
from pyspark.sql import functions as F

from marketlake.operators.conform import ColumnSpec as C
from marketlake.operators.conform import TableSpec, conform
from marketlake.plans import warehouse
from marketlake.session import read_table
from marketlake.sinks import versions
from marketlake.sinks.files import staged


def test_conform_ranges_and_nulls(spark):
    spec = TableSpec("t", (C("id", "UInt64"), C("small", "UInt8"), C("mid", "UInt32"),
                           C("note", "String", True)), ("id",))
    rows = [(Decimal(1), 0, 0, None),                                  # accepted, null allowed
            (Decimal(18446744073709551615), 255, 4294967295, "max"),    # accepted, maxima
            (Decimal(1), 1, 1, "repeat"),                               # repeated key accepted
            (Decimal(-1), 1, 1, "x"),                                   # negative id
            (Decimal(18446744073709551616), 1, 1, "x"),                 # 2^64
            (Decimal("7.5"), 256, 4294967296, "x"),                     # fraction, 256, 2^32
            (None, None, 1, "x")]                                       # nulls where not allowed
    df = spark.createDataFrame(rows, "id decimal(21,1), small int, mid bigint, note string")
    ok, bad = conform(df, spec)
    assert ok.dtypes == [("id", "decimal(20,0)"), ("small", "smallint"), ("mid", "bigint"), ("note", "string")]
    assert sorted(r.note or "" for r in ok.collect()) == ["", "max", "repeat"]
    got = Counter((r.row_key, tuple(r.failed_columns)) for r in bad.collect())
    assert got == Counter({("-1", ("id",)): 1, ("18446744073709551616", ("id",)): 1,
                           ("8", ("id", "mid", "small")): 1, (None, ("id", "small")): 1})


def test_build_dim_date(spark):
    df = warehouse.build_dim_date(spark, date(2024, 2, 26), date(2024, 3, 4)).collect()
    assert len(df) == 8
    mon = next(r for r in df if r.full_date == date(2024, 2, 26))
    assert (mon.date_id, mon.day_of_week, mon.is_weekend, mon.quarter) == (20240226, 1, 0, 1)
    sun = next(r for r in df if r.full_date == date(2024, 3, 3))
    assert (sun.day_of_week, sun.is_weekend) == (7, 1)


def test_catalog_registers_all_tables(spark, small, scratch):
    summary = warehouse.create_warehouse_catalog(spark, small, "wh_test", scratch).collect()
    assert len(summary) == 15
    for r in summary:
        n = spark.sql(f"SELECT count(*) FROM wh_test.{r.table_name}").first()[0]
        assert n == r.n_rows
        assert spark.table(f"wh_test.{r.table_name}").dtypes == \
            warehouse.load_table(spark, small, r.table_name).dtypes if r.table_name != "dim_date" else True
    assert next(r for r in summary if r.table_name == "fact_balances").sort_key == "account_id,date_id"
    assert spark.table("wh_test.fact_transactions").count() == warehouse.load_fact_transactions(spark, small).count()
    rejects = spark.read.parquet(*glob(f"{scratch}/marketlake/wh_test/all/slot-*/_rejects"))
    assert (Counter((r.table_name, r.row_key) for r in rejects.collect())
            == Counter((r.table_name, r.row_key) for r in warehouse.warehouse_rejects(spark, small).collect()))
    # a rerun replaces, never appends
    again = warehouse.create_warehouse_catalog(spark, small, "wh_test", scratch).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, summary))
    assert spark.table("wh_test.fact_transactions").count() == warehouse.load_fact_transactions(spark, small).count()
    # clustered copies join on the transaction without moving rows
    warehouse.cluster_facts(spark, "wh_test", buckets=4)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        joined = spark.table("wh_test.fees_clustered").join(spark.table("wh_test.transactions_clustered"), "transaction_id")
        assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()
        assert joined.count() == spark.table("wh_test.fact_fees").join(
            spark.table("wh_test.fact_transactions"), "transaction_id").count() > 0
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_look_ups_skip_row_groups(spark, scratch):
    """With a Bloom filter, a search beside the sort key reads the groups that hold the value."""
    facts = spark.range(200_000).select("id", (F.xxhash64("id") % 1_000_000).alias("account_id"))
    wanted = facts.where("id = 777").first().account_id
    read = {}
    for name, look_ups in (("plain", ()), ("filtered", ("account_id",))):
        versions.write_sorted(facts, ("id",), f"{scratch}/{name}", partitions=10, look_ups=look_ups)
        found = spark.read.parquet(f"{scratch}/{name}").where(F.col("account_id") == wanted)
        assert 777 in {r.id for r in found.collect()}
        plan = found._jdf.queryExecution().executedPlan()
        read[name] = plan.collectLeaves().head().metrics().apply("numOutputRows").value()
    assert read["plain"] == 200_000 and read["filtered"] <= 60_000


def test_sorted_storage(spark, small, scratch):
    df = warehouse.load_fact_balances(spark, small)
    versions.write_sorted(df, ("account_id", "date_id"), scratch, partitions=4)
    back = spark.read.parquet(scratch).withColumn("f", F.input_file_name())
    ranges = back.groupBy("f").agg(F.min("account_id").alias("lo"), F.max("account_id").alias("hi")).collect()
    ranges.sort(key=lambda r: r.lo)
    assert all(a.hi <= b.lo for a, b in zip(ranges, ranges[1:]))


def test_orphan_links_match_direct_counts(spark, odd):
    got = {(r.from_table, r.from_column): (r.n_refs, r.n_orphans)
           for r in warehouse.warehouse_orphan_links(spark, odd).collect()}
    assert len(got) == 23
    tables = {t: warehouse.load_table(spark, odd, t) for t in warehouse.LOADED_TABLES}
    tables["dim_date"] = warehouse.build_dim_date(spark)
    for f, c, t, k in warehouse.LINKS:
        keys = {r[0] for r in tables[t].select(F.col(k).cast("decimal(20,0)")).distinct().collect()}
        vals = [r[0] for r in tables[f].select(F.col(c).cast("decimal(20,0)")).collect() if r[0] is not None]
        assert got[(f, c)] == (len(vals), sum(v not in keys for v in vals)), (f, c)


def test_missing_keys_are_counted_without_moving_rows(spark, scratch):
    from marketlake.operators.key_sets import count_missing, key_bits, key_sets
    ids = [Decimal(i) for i in (0, 1, 63, 64, 2**32, 2**63 - 1, 2**63, 2**64 - 1)]
    wide = spark.createDataFrame([(i,) for i in [*ids, ids[3], None]], "id decimal(20,0)")
    sets = staged(key_sets([(wide, "id"), (spark.range(100, 300), "id"), (spark.range(0), "id")]), f"{scratch}/sets")
    asked_wide = spark.createDataFrame([(i,) for i in [*ids, Decimal(2), Decimal(2**64 - 2), Decimal(2**63 + 1), None]], "id decimal(20,0)")
    part = lambda df, name, n: df.select(F.lit(name).alias("name"), F.lit(n).alias("key_set"), key_bits(df, "id").alias("key"))
    asked = (part(asked_wide, "wide", 0).union(part(spark.range(0, 400), "dense", 1)).union(part(spark.range(5), "none", 2))
             .union(part(spark.range(0, 1), "hot", 1).crossJoin(spark.range(1000)).drop("id")))
    want = {"wide": (11, 3), "dense": (400, 200), "none": (5, 5), "hot": (1000, 1000)}
    for most_words in (1000, 0):
        got = count_missing(asked, sets, "name", most_words)
        assert {r.name: (r.n_values, r.n_missing) for r in got.collect()} == want
    plan = count_missing(asked, sets, "name")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1  # the totals


def test_salted_join_equals_plain_join(spark):
    from marketlake.operators.joins import hot_keys, salted_join
    fact = spark.range(0, 20000).selectExpr("id AS row_id", "CASE WHEN id % 3 = 0 THEN 7 ELSE id % 50 END AS k")
    dim = spark.range(0, 40).selectExpr("id AS k", "concat('d', id) AS name")
    assert hot_keys(fact, "k", share=0.1, min_rows=10) == [7]
    for how in ("inner", "left"):
        plain = fact.join(dim, "k", how)
        salted = salted_join(fact, dim, "k", how, buckets=8, hot=[7], salt_by="row_id")
        assert Counter(map(tuple, salted.select(*plain.columns).collect())) == \
            Counter(map(tuple, plain.collect()))


def test_published_versions(spark, scratch):
    """The newest version is current, the last ones stay readable, and storage stops growing."""
    root, name = f"{scratch}/t", "versions_test.numbers"
    for n in range(1, 6):
        if n > 1:
            before = spark.table(name)  # planned before the switch, read after it
        versions.publish(spark, {"numbers": (spark.range(n), ("id",))}, "versions_test", root, version=str(n))
        assert spark.table(name).count() == n
        if n > 1:
            assert before.count() == n - 1
        assert len(glob(f"{root}/slot-*")) == min(n, 3)
    kept = {r.version: r.slot for r in versions.kept_versions(spark, root).collect()}
    assert {v: spark.read.parquet(f"{root}/slot-{s}/numbers").count() for v, s in kept.items()} == {"3": 3, "4": 4, "5": 5}
    # other columns make it a new table
    versions.publish(spark, {"numbers": (spark.range(2).selectExpr("id", "'x' AS name"), ("id",))}, "versions_test", root)
    assert spark.table(name).columns == ["id", "name"]


def test_warehouse_as_known_on_a_day(spark, small, scratch):
    days = (date(2024, 3, 1), date(2024, 6, 1), date(2025, 1, 1))
    rows = warehouse.publish_warehouse_versions(spark, small, keep=2, days=days, root=scratch).collect()
    assert len(rows) == 45 and {r.version for r in rows if r.is_kept} == set(days[1:])
    assert {r.version for r in rows if r.is_current} == {days[2]}
    got = {(r.version, r.table_name): r.n_rows for r in rows}
    payments = read_table(spark, small, "bank_payments").dropDuplicates().where("merchant_id is not null").toPandas()
    for day in days:
        known = payments[payments.paid_at < pd.Timestamp(day)]
        known = known[known.payment_id.ge(0) & known.account_id.between(0, 2**32 - 1) & known.amount.notna()]
        assert got[day, "fact_payments"] == len(known), day
    assert spark.table("bank_versions.fact_payments").count() == got[days[2], "fact_payments"]


def test_versions_read_each_growing_source_once(spark, small, scratch, monkeypatch):
    """However many versions are published, the growing extracts are read and merged once."""
    reads, read = [], warehouse.read_table
    monkeypatch.setattr(warehouse, "read_table", lambda s, folder, name: (reads.append(name), read(s, folder, name))[1])
    days = (date(2024, 3, 1), date(2024, 6, 1))
    warehouse.publish_warehouse_versions(spark, small, days=days, root=scratch)
    assert {n: reads.count(n) for n in warehouse.KNOWN_AT} == dict.fromkeys(warehouse.KNOWN_AT, 1)
