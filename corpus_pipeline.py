"""Turn the documents of a corpus into balanced shards of training data.

The stages run in order. Each works on all documents that the one before kept,
and its result is written before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castdesk.llm import decontamination, mixing, near_duplicates, sharding, toxicity
from castdesk.llm.staging import stage

#: A document at least this likely to be toxic is dropped.
TOXIC = 0.5
SHARDS = 16


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the clause grammar, learnt from ``labels``, does not call toxic."""
    grammar = toxicity.learn_grammar(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    # the score would replace a column of its name
    named = docs.withColumnRenamed("toxicity", "_own_toxicity")
    kept = toxicity.score_toxicity(named, grammar).filter(F.col("toxicity") < TOXIC)
    return kept.select(*named.columns).toDF(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    return near_duplicates.drop_near_duplicates(docs, words=5, percent=80)


def remove_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without ``benchmark`` passages; mostly copied documents are dropped."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return decontamination.remove_contamination(docs, benchmark).withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources by weight takes them."""
    return mixing.mix_documents(docs, weights=(5, 2, 1), total_share=1.5, most_copies=2.0)


def deal_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their ``shard``, one of 16 with nearly equal bytes."""
    return sharding.shard_documents(docs, SHARDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", remove_benchmarks),
    ("source mix", mix_sources),
    ("shards", deal_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
