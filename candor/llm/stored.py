"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from candor.session import checkpoint_root


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once below the folder that ``spark.checkpoint.dir`` names, and read it from there.

    Later steps then start from files that survive lost executors, instead of computing ``df`` again.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/intermediate/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
