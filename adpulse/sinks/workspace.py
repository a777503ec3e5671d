"""Where jobs keep their outputs and stream checkpoints.

Jobs write under the folder the session names in `spark.checkpoint.dir`,
which on a cluster is shared storage every executor and the driver can reach.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the driver and executors")
    return d.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of `job`, under the shared folder."""
    return f"{shared_dir(spark)}/adpulse/{job}/{uuid.uuid4().hex}"


def materialized(df: DataFrame, path: str) -> DataFrame:
    """Compute `df` once into Parquet at `path` and read it back.

    Later writes and the caller then scan the stored table instead of running
    the plan again, and the stored table cuts the lineage.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def stored_so_far(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """What earlier runs stored at `path`; no rows before the first run."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
