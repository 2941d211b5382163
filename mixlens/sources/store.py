"""Stores and sinks: curated tables, cached builds, study results, exports.

Everything is written through Spark's file committers, so a stopped job
leaves no ``_SUCCESS`` marker and a rerun overwrites what it left behind.
The store root is a shared folder: the ``mixlens.store.dir`` setting when
given, else a folder under the session's ``spark.checkpoint.dir``, else under
the SQL warehouse folder.  Nothing here ever deletes a path.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    value = spark.sparkContext.getConf().get(key, None)
    return value or None


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any."""
    return _conf(spark, "spark.checkpoint.dir") or spark.sparkContext.getCheckpointDir()


def store_root(spark: SparkSession) -> str:
    """Root folder for the tables the jobs write."""
    explicit = _conf(spark, "mixlens.store.dir")
    if explicit:
        return explicit.rstrip("/")
    ckpt = _conf(spark, "spark.checkpoint.dir")
    if ckpt:
        return ckpt.rstrip("/") + "/mixlens-store"
    warehouse = _conf(spark, "spark.sql.warehouse.dir")
    if not warehouse:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set mixlens.store.dir or spark.checkpoint.dir to a folder that all executors share")
        warehouse = "spark-warehouse"
    return warehouse.rstrip("/") + "/mixlens-store"


def dataset_store(spark: SparkSession, root: str) -> str:
    """Store folder for tables derived from the feeds under ``root``.

    Each source folder gets its own subfolder (named by a hash of its path),
    so tables built from different sources never mix and a stored copy is
    only reused for the source it was built from.
    """
    import hashlib

    tag = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]
    return f"{store_root(spark)}/{tag}"


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a table whose write job committed (``_SUCCESS``)."""
    fs, hpath = _fs_and_path(spark, path.rstrip("/") + "/_SUCCESS")
    return bool(fs.exists(hpath))


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = (), fmt: str = "parquet") -> None:
    """Write ``df`` to ``path``; with ``partition_by`` only the partitions it holds are replaced."""
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by).option("partitionOverwriteMode", "dynamic")
    writer.save(path)


def write_and_reload(
    spark: SparkSession, df: DataFrame, path: str, partition_by: tuple[str, ...] = ()
) -> DataFrame:
    """Replace the whole table at ``path`` by ``df`` and return it as stored.

    Partitions that ``df`` no longer holds go as well.  Rows are brought together by partition before
    the write, in files of about the size that adaptive execution aims at.
    """
    if partition_by:
        df.hint("rebalance", *partition_by).write.mode("overwrite").option(
            "partitionOverwriteMode", "static").partitionBy(*partition_by).parquet(path)
    else:
        write_table(df, path)
    stored = spark.read.parquet(path)
    return stored.select(*df.columns)


def materialized(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder of the store and read back: later steps read it instead of computing it again."""
    spark = df.sparkSession
    path = f"{store_root(spark)}/steps/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def load_or_create(spark: SparkSession, path: str, build: Callable[[], DataFrame]) -> DataFrame:
    """The stored table at ``path`` if a complete copy exists; else build, store and return it.

    A stored copy is never invalidated: a rerun returns it as stored, with no
    check for newer input.  A half-written copy (no ``_SUCCESS``) is rebuilt.
    """
    if not is_complete(spark, path):
        write_table(build(), path)
    return spark.read.parquet(path)


def result_sink(
    spark: SparkSession, sections: Mapping[str, DataFrame], root: str, run: str
) -> DataFrame:
    """Store each section under ``<root>/<section>`` partitioned by ``run``.

    Rewriting a run replaces only that run's partition of each section; other
    runs stay untouched.  Returns one row per section with the rows written.
    """
    def store(item: tuple[str, DataFrame]) -> DataFrame:
        section, df = item
        path = f"{root.rstrip('/')}/{section}"
        write_table(df.withColumn("run", F.lit(run)), path, partition_by=("run",))
        stored = spark.read.parquet(path).where(F.col("run") == F.lit(run))
        return stored.select(F.lit(run).alias("run"), F.lit(section).alias("section"),
                             F.count(F.lit(1)).alias("rows"))

    # Sections are independent tables: their writes are submitted together.
    with ThreadPoolExecutor(max_workers=max(1, len(sections))) as pool:
        report = list(pool.map(store, sections.items()))
    out = report[0]
    for part in report[1:]:
        out = out.unionByName(part)
    return out


def csv_sink(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Headed delimited text export, one folder of part files per partition value."""
    writer = df.write.mode("overwrite").option("header", True).option("escape", '"').options(
        ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    if partition_by:
        writer = writer.partitionBy(*partition_by).option("partitionOverwriteMode", "dynamic")
    writer.csv(path)
