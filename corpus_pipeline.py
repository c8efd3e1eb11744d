"""From raw documents to training shards.

Each stage works on all that the one before it kept, and its result is written as a
table before the next one reads it, so a lost executor costs no finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.decontamination import benchmark_matches
from ledgerline.llm.labelled import labelled_sample
from ledgerline.llm.mixing import mix_sources
from ledgerline.llm.sharding import shard_documents
from ledgerline.llm.simhash import drop_near_duplicates
from ledgerline.llm.texts import staged, word_count
from ledgerline.llm.toxicity import toxicity, train_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with a toxicity score under 0.7; trained on the labels of the folder."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    model = train_toxicity(*labelled_sample(docs, labels, F.col("toxic"), 1500))
    return docs.where(toxicity(F.col("text"), model) < 0.7)


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs, shingle=4, max_bits=4)


def drop_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    matches = benchmark_matches(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return matches.where(F.size("matches") == 0).drop("matches")


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """A mix of all sources, weighted 1, 2, 3 in turn, in which a document comes up to three times."""
    mixed, _ = mix_sources(docs, word_count(F.col("text")))
    return mixed.select("row.*")


def shard(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents with their shard, one of 40, and their slot in it."""
    return shard_documents(docs, 40)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_copies),
    ("benchmark decontamination", drop_leaks),
    ("source mix", mix),
    ("shards", shard),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages applied to the documents of a folder; each result is written and read again."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
