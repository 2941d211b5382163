"""Curation of the raw feeds: current rows, delivery reports, validation, coverage.

The curated tables are written partitioned by season (and season type), with
dynamic partition overwrite, so a rerun after a stop replaces exactly the
partitions it holds and gives the same table.  Each query returns the stored
table read back, which also cuts the lineage for what follows.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from mixlens.operators.dedup import delivery_report, latest_rows
from mixlens.operators.relational import union_slices
from mixlens.presets import BASE, FAMILIES, GROUP, MIXED_ADVANCED, MIXED_OPPONENT, MIXED_SCORING, PLAYER_KEY
from mixlens.presets import PLAY_TYPES, SEASON_TYPES, TEAM_KEY
from mixlens.sources.store import dataset_store, is_folder, write_and_reload, write_table
from mixlens.sources.tables import load_extracts, read_table, table_path

PLAYER_FEEDS = (BASE, *FAMILIES)
#: Columns of a season's text extract of the Base player feed, and their types.
PLAYER_EXTRACT = {
    "player_id": "bigint", "player_name": "string", "team_id": "bigint", "team_abbreviation": "string", "age": "double",
    "gp": "bigint", "min": "double", "pts": "double", "fg_pct": "double", "plus_minus": "double"}


def season_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """The text extracts of all seasons and types under ``folder`` as one typed player table."""
    return load_extracts(spark, folder, PLAYER_EXTRACT, GROUP)


def player_rows_latest(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The Base player feed resolved to one current row per natural key, stored by season and type."""
    current = latest_rows(read_table(spark, root, BASE), PLAYER_KEY)
    path = f"{store or dataset_store(spark, root)}/curated/{BASE}"
    return write_and_reload(spark, current, path, partition_by=GROUP)


def team_rows_latest(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The team totals feed resolved to one current row per team, season and type, stored by season."""
    current = latest_rows(read_table(spark, root, "team_seasons"), TEAM_KEY)
    path = f"{store or dataset_store(spark, root)}/curated/team_seasons"
    stored = write_and_reload(spark, current, path, partition_by=("season",))
    return stored.select("season", "season_type", "team_id", "team_name", "gp", "w", "l",
                         "off_rating", "def_rating", "net_rating", "loaded_at")


def family_rows_latest(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Per player feed: rows in, keys, exact re-deliveries, superseded revisions and late rows.

    Each feed's current rows are written as their own curated table.
    """
    base = store or dataset_store(spark, root)

    def curate(table: str) -> DataFrame:
        df = read_table(spark, root, table)
        path = f"{base}/curated/{table}"
        stored = write_and_reload(spark, latest_rows(df, PLAYER_KEY), path, partition_by=GROUP)
        return delivery_report(df, PLAYER_KEY, current=stored).select(F.lit(table).alias("family"), "*")

    # The feeds are independent: their write jobs are submitted together, so the
    # scheduler fills idle task slots of one feed's stages with another feed's tasks.
    with ThreadPoolExecutor(max_workers=len(PLAYER_FEEDS)) as pool:
        reports = list(pool.map(curate, PLAYER_FEEDS))
    report = union_slices(reports)
    return write_and_reload(spark, report, f"{base}/reports/family_rows_latest")


# Validation -----------------------------------------------------------------

def _share_columns(df: DataFrame, table: str) -> list[str]:
    if table == "player_usage":
        return [c for c in df.columns if c.startswith("pct_") or c == "usg_pct"]
    if table == "team_playtypes":
        return ["poss_pct"]
    return []


def breach_flags(df: DataFrame, table: str) -> dict[str, F.Column]:
    """Rule name -> condition that a row breaks it, for the rules that apply to ``table``."""
    rules: dict[str, F.Column] = {}
    if "gp" in df.columns:
        rules["gp_negative"] = F.coalesce(F.col("gp") < 0, F.lit(False))
    if table in ("player_seasons", "team_seasons"):
        rules["wl_sum"] = F.coalesce(
            F.col("w").isNotNull() & F.col("l").isNotNull() & (F.col("w") + F.col("l") != F.col("gp")),
            F.lit(False))
    shares = _share_columns(df, table)
    if shares:
        out_of_range = F.lit(False)
        nan = F.lit(False)
        for c in shares:
            v = F.col(c)
            out_of_range = out_of_range | F.coalesce(~F.isnan(v) & ((v < 0) | (v > 1)), F.lit(False))
            nan = nan | F.coalesce(F.isnan(v), F.lit(False))
        rules["share_range"] = out_of_range
        rules["share_nan"] = nan
    if "season_type" in df.columns:
        rules["unknown_season_type"] = ~F.coalesce(F.col("season_type").isin(list(SEASON_TYPES)), F.lit(False))
    if table == "team_playtypes":
        rules["bad_play_type"] = ~F.coalesce(F.col("play_type").isin(list(PLAY_TYPES)), F.lit(False))
    return rules


VALIDATED = ("player_seasons", "player_usage", "team_seasons", "team_playtypes")


def feed_validation(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Breaches per table and rule; breaching rows go to a quarantine table, the rest pass on.

    A row breaking several rules appears once per rule in the quarantine.
    The rule flags are one projection over the feed; the quarantined and the
    passed rows are two writes of it (the passed rows unchanged), and the
    counts are read from the stored quarantine.  The feeds are validated
    concurrently.
    """
    base = store or dataset_store(spark, root)

    def validate(table: str) -> DataFrame:
        df = read_table(spark, root, table)
        rules = breach_flags(df, table)
        flagged = df.withColumn("_broken", F.array_compact(F.array(*[
            F.when(cond, F.lit(name)) for name, cond in rules.items()])))
        quarantine = (flagged.where(F.size("_broken") > 0)
                      .select(F.lit(table).alias("table_name"), F.explode("_broken").alias("rule"),
                              F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("row")))
        write_table(quarantine, f"{base}/quarantine/{table}")
        write_table(flagged.where(F.size("_broken") == 0).drop("_broken"), f"{base}/validated/{table}")
        stored = spark.read.parquet(f"{base}/quarantine/{table}")
        return stored.groupBy("table_name", "rule").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))

    with ThreadPoolExecutor(max_workers=len(VALIDATED)) as pool:
        counts = list(pool.map(validate, VALIDATED))
    return union_slices(counts)


# Coverage --------------------------------------------------------------------


def family_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per family and season/type: Base keys the family lacks (missing) and family keys Base lacks (extra).

    One full outer join of distinct keys per family; both sides are
    pre-aggregated to distinct keys before the shuffle.
    """
    base_keys = read_table(spark, root, BASE).select(*PLAYER_KEY).distinct().withColumn("_b", F.lit(True))
    parts = []
    for table in FAMILIES:
        fam = read_table(spark, root, table).select(*PLAYER_KEY).distinct().withColumn("_f", F.lit(True))
        joined = base_keys.join(fam, list(PLAYER_KEY), "full_outer")
        parts.append(joined.groupBy(*GROUP).agg(
            F.count_if(F.col("_f").isNull()).cast("bigint").alias("missing"),
            F.count_if(F.col("_b").isNull()).cast("bigint").alias("extra"),
        ).select(F.lit(table).alias("family"), *GROUP, "missing", "extra"))
    return union_slices(parts)


# Schema checks ---------------------------------------------------------------

REQUIRED_COLUMNS = {
    "player_usage": ("pct_fgm", "pct_fg3m", "pct_ftm", "pct_oreb", "pct_dreb", "pct_ast", "pct_tov",
                     "pct_stl", "pct_blk", "pct_pf", "pct_pfd", "usg_pct"),
    "player_scoring": MIXED_SCORING,
    "player_advanced": MIXED_ADVANCED,
    "player_misc": MIXED_OPPONENT,
}


def column_presence(spark: SparkSession, root: str, required: dict[str, tuple[str, ...]],
                    strict: bool = False) -> DataFrame:
    """One row per required (table, column): whether it exists (exact name) and is numeric.

    In strict mode a missing column fails the job, naming every absent one.
    """
    rows, absent = [], []
    for table, cols in required.items():
        fields = {f.name: f.dataType for f in read_table(spark, root, table).schema.fields}
        for c in cols:
            present = c in fields
            rows.append((table, c, present, present and isinstance(fields[c], NumericType)))
            if not present:
                absent.append(f"{table}.{c}")
    if strict and absent:
        raise ValueError(f"required columns are absent: {', '.join(absent)}")
    return spark.createDataFrame(rows, "table_name string, column_name string, present boolean, numeric boolean")


def required_columns_check(spark: SparkSession, root: str) -> DataFrame:
    """Whether each feature column the segment studies need exists in its feed (lenient mode)."""
    return column_presence(spark, root, REQUIRED_COLUMNS, strict=False)


__all__ = [
    "player_rows_latest", "team_rows_latest", "family_rows_latest", "feed_validation",
    "family_coverage", "required_columns_check", "column_presence", "feed_upsert_latest",
]


def feed_upsert_latest(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The Base feed merged delivery by delivery into a curated table by natural key.

    Delivery files of the Base feed under ``root`` are consumed as a stream;
    a rerun with the same store consumes only files it has not seen.
    """
    from mixlens.streaming.upsert import upsert_stream

    base = f"{store or dataset_store(spark, root)}/streams/{BASE}"
    schema = read_table(spark, root, BASE).schema
    feed = table_path(root, BASE)
    # A feed is a single file beside the others, or a folder of part files.
    source, glob = (feed, None) if is_folder(spark, feed) else (root, f"{BASE}*.parquet")
    table = upsert_stream(spark, source, schema, f"{base}/table", f"{base}/_checkpoint", PLAYER_KEY, glob=glob)
    return table.select("season", "season_type", "player_id", "team_id", "player_name", "gp", "min", "pts",
                        "loaded_at")
