"""Helpers shared by the corpus operators."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from mixlens.sources.store import checkpoint_root


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new folder name for intermediate files that the driver and all executors can reach.

    It lies under ``spark.checkpoint.dir``.  Only a local session may lack that setting; it then
    gets a temporary folder of its own.
    """
    root = checkpoint_root(spark)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="mixlens-")
        spark.sparkContext.setCheckpointDir(root)
    return f"{root.rstrip('/')}/llm/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back.

    This cuts the lineage, so a lost executor costs no recomputation, and results that several
    later steps read are computed once.
    """
    path = shared_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
