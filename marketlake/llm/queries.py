"""The corpus operators applied to the stored tables.

Each function takes the session and the folder of tables and returns its
operator's full result over one whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm import (lexical_search, line_dedup, line_quality, mixing, packing, quality_rules, simhash,
                            token_files, url_rules, vector_search, warc, word_languages)
from marketlake.llm.storage import stored
from marketlake.llm.words import word_count
from marketlake.session import read_table, run_folder

END_ID = 2

#: Sites whose pages are taken or refused whatever their address looks like.
SITE_RULES = [
    url_rules.site_rule("allow", "org", "/"),
    url_rules.site_rule("block", "example.org", "/es/"),
    url_rules.site_rule("block", "example.org", "/en/1"),
    url_rules.site_rule("allow", "com", "/fr/"),
    url_rules.site_rule("block", "com", "/de/"),
]


def tokenizer_file() -> str:
    """The byte-level BPE vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def rule_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Text metrics and the verdict of the adaptive quality rules for every document."""
    return quality_rules.judge(read_table(spark, tables, "documents"))


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's pieces with their places in sequences of 1024 tokens."""
    return packing.pack_documents(read_table(spark, tables, "documents"), tokenizer_file(), END_ID, 1024)


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's SimHash fingerprint, in hexadecimal, and near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_table(spark, tables, "documents"), shingle_words=3, max_bits=3)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def token_positions(spark: SparkSession, tables: str) -> DataFrame:
    """Write all documents as token files; then each document's place and checksum as read back."""
    path = run_folder(spark, "token-files")
    token_files.write_token_files(read_table(spark, tables, "documents"), path, tokenizer_file(), END_ID)
    return token_files.read_token_files(spark, path, ids=False)


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's quality score; a third of the labels is held out from training."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    fold = line_quality.training_fold(F.col("doc_id"))
    model = line_quality.train(docs, read_table(spark, tables, "labels").where(fold))
    return line_quality.score_documents(docs, model).select(
        "doc_id", F.coalesce(~fold, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Host, path, winning site rule and verdict for every page's address."""
    rules = SITE_RULES + [url_rules.word_rule(w) for w in url_rules.SPAM_WORDS]
    return url_rules.judge_urls(read_table(spark, tables, "pages").select("page_id", "url"), rules).select(
        "page_id", "host", "path", "rule", "verdict")


def kept_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Lines dropped from every document as shared, and a checksum of what stays."""
    docs = line_dedup.drop_repeated_lines(
        read_table(spark, tables, "documents").select("doc_id", "text"), min_chars=40, min_docs=5)
    return docs.select("doc_id", "n_lines", "n_dropped",
                       F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest embeddings found for every twentieth one."""
    return vector_search.nearest(read_table(spark, tables, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Write all pages as web archives; then each page's record as read back."""
    path = run_folder(spark, "warc")
    warc.write_warc(read_table(spark, tables, "pages"), path)
    return warc.read_warc(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Words that a mix of 3 : 1 : 2 over the sources takes from every document."""
    sizes = stored(read_table(spark, tables, "documents").select(
        "doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    return mixing.plan_mix(sizes, weights=(3, 1, 2), share=1.5, max_repeat=2).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.size("shards")).alias("taken"))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's language by its words; a quarter of the documents is held out from training."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = word_languages.train(docs.where(~held_out))
    return word_languages.label_documents(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def ranked_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return lexical_search.search(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"), k=50)
