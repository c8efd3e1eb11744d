"""Where jobs put the folders and tables they write.

Layers, stream checkpoints and staging data go under the shared folder the
cluster names in ``spark.checkpoint.dir``, so every executor can reach them
and a lost executor never takes written data with it. Each run takes a fresh
sub-folder, so reruns and concurrent runs never collide.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    A session on a cluster must name it; without one the job stops with an
    error, as a folder on one machine would not be reachable by the others.
    A local session (one machine, ``local[...]`` master) that names none gets
    a private folder, set as its checkpoint folder so later jobs reuse it.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not path and spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerline-work-"))
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set: point it at a folder every executor can reach"
        )
    return path.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared folder, named after ``name``."""
    return f"{shared_dir(spark)}/ledgerline/{name}-{uuid.uuid4().hex[:12]}"


def fresh_table_name(name: str) -> str:
    """A catalog table name no earlier run has used."""
    return f"{name}_{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a table in a fresh folder and read back, so nothing behind it runs twice."""
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
