"""Corpus preparation from raw documents to training sequences.

Stages run in order over all that the stage before kept: drop low-quality
documents, drop lines that many documents share, keep one of each group of near
duplicates, mix the sources to their target weights, and pack the mix into
sequences. Every stage's result is stored in the shared folder, so a lost
executor costs one task and not the stages before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.llm import line_dedup, line_quality, mixing, packing, simhash
from marketlake.llm.queries import END_ID, tokenizer_file
from marketlake.llm.storage import stored
from marketlake.session import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the line classifier scores 0.5 or more, trained on all labels."""
    model = line_quality.train(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
    return line_quality.score_documents(docs, model).where("score >= 0.5").select(*docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the long lines that at least five of them share."""
    return line_dedup.drop_repeated_lines(docs, min_chars=40, min_docs=5).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The smallest id of every near-duplicate group."""
    return simhash.keep_one_of_each(docs, shingle_words=3, max_bits=3)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them, 3 : 1 : 2 over the sources in turn."""
    return mixing.mix_documents(docs, weights=(3, 1, 2), share=1.5, max_repeat=2)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places of all pieces in sequences of 1024 tokens."""
    return packing.pack_documents(docs, tokenizer_file(), END_ID, 1024)


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_shared_lines),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("source mixing", mix_sources),
    ("sequence packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
