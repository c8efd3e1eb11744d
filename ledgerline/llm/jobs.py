"""The training-data operators applied to the tables of a folder.

Each job takes a session and the folder that holds ``<table>.parquet`` and returns
one row per document with digests of what its operator decided.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.decontamination import benchmark_matches
from ledgerline.llm.filter_audit import audit_filters
from ledgerline.llm.hard_negatives import hard_negatives
from ledgerline.llm.labelled import labelled_sample
from ledgerline.llm.lines import drop_frequent_lines
from ledgerline.llm.minhash import similar_groups
from ledgerline.llm.mixing import mix_sources
from ledgerline.llm.passage_dedup import remove_repeats
from ledgerline.llm.quality_neighbours import quality, train_quality
from ledgerline.llm.quality_rules import judge_quality
from ledgerline.llm.sharding import shard_documents
from ledgerline.llm.simhash import fingerprint_hex, near_duplicates
from ledgerline.llm.texts import word_count
from ledgerline.llm.token_counts import load_pieces, token_count
from ledgerline.llm.toxicity import toxicity, train_toxicity


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicates(_table(spark, tables_dir, "documents"), shingle=4, max_bits=4)
    return groups.select("doc_id", fingerprint_hex(F.col("fingerprint")).alias("fingerprint"), "component_id")


def shuffled_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document in a reproducible shuffle over 40 shards."""
    docs = _table(spark, tables_dir, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
    )
    return shard_documents(docs, 40).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all sources, weighted 1, 2, 3 in turn, takes of every document."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    # Ids may be NULL or repeated, so each row has a key. It is in a map, which the mix's shuffle leaves out.
    docs = docs.withColumn("key", F.create_map(F.lit("row"), F.monotonically_increasing_id())).checkpoint()
    mix, sources = mix_sources(docs, F.col("size"))
    taken = mix.groupBy(F.col("row.key")["row"].alias("row")).agg(F.sum("size").alias("taken"))
    sources = sources.withColumnRenamed("source", "name")
    return (
        docs.withColumn("row", F.col("key")["row"])
        .join(sources, docs.source.eqNullSafe(sources.name))
        .join(taken, "row", "left")
        .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))
    )


def frequent_line_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line counts of every document and the digest of what stays without shared lines."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return drop_frequent_lines(docs, min_docs=10, min_chars=1).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text counts and the verdict of the quality rules for every document."""
    return judge_quality(_table(spark, tables_dir, "documents"))


def _labelled(spark: SparkSession, tables_dir: str, parts: int, held_out: int):
    """Whether a document is held out, and the labels of those that are not."""
    held = F.crc32(F.col("doc_id").cast("string")) % parts == held_out
    return held, _table(spark, tables_dir, "labels").where(~held)


def neighbour_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, with a fifth of the documents held out of training."""
    docs = _table(spark, tables_dir, "documents")
    held, labels = _labelled(spark, tables_dir, 5, 0)
    model = train_quality(*labelled_sample(docs, labels, F.col("quality"), 1500))
    scored = docs.select("doc_id", held.alias("held_out"), quality(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, with a third of the documents held out of training."""
    docs = _table(spark, tables_dir, "documents")
    held, labels = _labelled(spark, tables_dir, 3, 1)
    model = train_toxicity(*labelled_sample(docs, labels, F.col("toxic"), 1500))
    scored = docs.select("doc_id", held.alias("held_out"), toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def token_counts(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Number of tokens of every document.

    ``vocabulary`` is a SentencePiece model file, by default ``piece_bpe_32k.model``
    in the folder that the environment variable TOKENIZER_DIR names. Its pieces are weighed
    by their use in all documents.
    """
    docs = _table(spark, tables_dir, "documents")
    model = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    pieces = load_pieces(model, docs.select("text"))
    return docs.select("doc_id", token_count(F.col("text"), pieces).alias("n_tokens"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The benchmark items that documents hold: one row per document and item found in it."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    matches = benchmark_matches(docs, _table(spark, tables_dir, "benchmark"))
    return matches.select("doc_id", F.explode("matches").alias("m")).select("doc_id", "m.*")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What removing passages of 100 bytes that occur earlier leaves of every document."""
    left = remove_repeats(_table(spark, tables_dir, "documents"), length=100)
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five text filters remove in every order, for each language."""
    return audit_filters(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85% of their three-word shingles."""
    return similar_groups(_table(spark, tables_dir, "documents"), shingle=3, min_percent=85)


def mined_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives for every hundredth vector.

    The label of every seventh vector is moved on by one first, so that some near
    neighbours have another label than their anchor.
    """
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(_table(spark, tables_dir, "embeddings").withColumn("label", moved), F.col("vec_id") % 100 == 0)
