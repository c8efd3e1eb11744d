"""Feed records stored as VARIANT: every key and type kept, without columns to agree on first.

A feed that gains fields needs no search for keys before landing and no change to the
table after it. Readers name the keys and types they want.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.plans.workspace import written
from ledgerline.sources.feed import judged_pages, replaced_page_ids, successful_pages


def land_variant_records(pages: DataFrame, path: str) -> None:
    """Write the records of each URL's latest sound fetch to the Parquet folder ``path``.

    Columns: ``page_id``, ``record_index`` (from 0) and ``record``, a VARIANT object. Texts,
    numbers, booleans, nulls and nested values keep their type; of a repeated key the last
    value holds. Pages with a broken body are left out and never replace a sound one. The
    folder must not exist. Each sound body is parsed once.
    """
    judged = judged_pages(successful_pages(pages), "page_id", "feed_url", "fetched_at", value="variant")
    sound = written(judged.where("fault is null").drop("fault"), "variant-pages")
    latest = sound.join(replaced_page_ids(sound.drop("records")), "page_id", "left_anti")
    records = latest.select("page_id", F.posexplode("records").alias("record_index", "record"))
    records.withColumn("record", F.to_variant_object("record")).write.parquet(path)


def value_of(record: Column, key: str, kind: str = "string") -> Column:
    """The value of ``key`` as ``kind``; NULL when it is missing, null or of no such type.

    The key may hold any characters and is compared exactly.
    """
    return F.try_variant_get(record.cast("map<string,variant>")[key], "$", kind)


def read_variant_records(spark: SparkSession, path: str, fields: dict[str, str] | None = None) -> DataFrame:
    """Landed records with a column for each key of ``fields``, which maps keys to types.

    Without ``fields`` the whole ``record`` is returned as JSON text, keys in order.
    """
    table = spark.read.parquet(path)
    if fields is None:
        return table.select("page_id", "record_index", F.to_json("record").alias("record"))
    return table.select("page_id", "record_index", *[value_of(F.col("record"), k, t).alias(k) for k, t in fields.items()])
