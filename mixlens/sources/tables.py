"""Readers of landed feed extracts.

Every feed is one Parquet table per name under a root folder
(``<root>/<name>.parquet``).  Selectors become ``where`` clauses on the scan,
so Catalyst pushes them into the Parquet reader (row-group skipping) and
prunes the columns the plan does not use.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


def hadoop_path(spark: SparkSession, path: str):
    """The file system of ``path``, and ``path`` as that system's own object."""
    own = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return own.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), own


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The whole landed table ``name`` under ``root``."""
    return spark.read.parquet(table_path(root, name))


def read_slice(spark: SparkSession, root: str, name: str, **selectors) -> DataFrame:
    """A landed table restricted by column selectors.

    ``read_slice(spark, root, "player_usage", season="2024-25",
    season_type="Regular Season")`` keeps the rows of one season and type.  A
    selector value may be a scalar or an iterable of accepted values; ``None``
    leaves the column unrestricted.  An empty slice is simply an empty frame.
    """
    df = read_table(spark, root, name)
    for column, value in selectors.items():
        if value is None:
            continue
        if isinstance(value, (list, tuple, set, frozenset)):
            df = df.where(F.col(column).isin(list(value)))
        else:
            df = df.where(F.col(column) == F.lit(value))
    return df


def csv_scan(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """A headed delimited text table; types come from ``schema`` or are inferred."""
    reader = spark.read.option("header", True).option("escape", '"')
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)


#: What the text reader gives for an empty text in quotes, to tell it from an empty field.
EMPTY = "\0empty"


def partition_folders(spark: SparkSession, folder: str, keys: Sequence[str]) -> list[str]:
    """The folders ``<folder>/<key>=<value>/...`` for the given partition keys, in order of their path."""
    fs, root = hadoop_path(spark, folder)
    found = fs.globStatus(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root, "/".join(f"{key}=*" for key in keys)))
    return sorted(status.getPath().toString() for status in found or [])


def load_extracts(spark: SparkSession, folder: str, types: Mapping[str, str], keys: Sequence[str]) -> DataFrame:
    """All headed text extracts under ``folder`` as one typed table.

    ``types`` names the columns wanted.  The extracts lie in one folder for each combination of ``keys``, whose values (text) stand only in the path.
    Columns are found by name, whatever their order; others, such as an unnamed row number, are left out.
    Quoted texts are kept as they are, line breaks included; an empty field without quotes is null.  Raises
    ``ValueError`` if an extract lacks a column, naming every absent one of every extract.
    """
    reader = {"header": True, "multiLine": True, "escape": '"', "emptyValue": EMPTY}
    folders = partition_folders(spark, folder, keys)
    with ThreadPoolExecutor(max_workers=8) as pool:
        headers = list(pool.map(lambda path: tuple(spark.read.options(**reader).csv(path).columns), folders))
    lacking = {path: [name for name in types if name not in header] for path, header in zip(folders, headers)}
    if any(lacking.values()):
        raise ValueError("extracts lack required columns: " + "; ".join(
            f"{path}: {', '.join(names)}" for path, names in lacking.items() if names))

    # Text is matched to a header by position, so extracts with the same header are read together.
    typed = {**{key: "string" for key in keys}, **types}
    table = spark.createDataFrame([], ", ".join(f"`{name}` {kind}" for name, kind in typed.items()))
    for header in dict.fromkeys(headers):
        texts = StructType([StructField(name, StringType()) for name in (*header, *keys)])
        same = [path for path, other in zip(folders, headers) if other == header]
        rows = spark.read.options(basePath=folder, **reader).schema(texts).csv(same)
        table = table.unionByName(rows.select(*[
            F.when(F.col(f"`{name}`") != EMPTY, F.col(f"`{name}`"))
            .when(F.col(f"`{name}`").isNotNull() & F.lit(kind == "string"), "").cast(kind).alias(name)
            for name, kind in typed.items()]))
    return table


def require_columns(df: DataFrame, columns: Iterable[str], what: str = "input") -> None:
    """Raise naming every column of ``columns`` that ``df`` lacks."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks required columns: {', '.join(missing)}")
