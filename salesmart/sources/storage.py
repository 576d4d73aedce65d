"""Warehouse storage: layer namespaces, staged full-refresh writes and
publishing by name.

A refresh never overwrites a published table in place.  Each run writes to a
new folder ``<root>/<layer>/<table>/run=<id>``; only when every table of the
step has been written are the catalog tables pointed at the new folders.  A
failed or stopped run therefore leaves the published tables as they were, and
a rerun simply writes another run folder.

The catalog is switched table by table. What counts is the release record that
is written after the last switch, in one piece: if a process ends between two
switches, the next load first points all names back to the last full release.

A table may also grow: its release then lists several folders, and its name
becomes a view of them. One record can add rows to one table, replace another
and note in a third what was loaded, all or nothing.
"""

from __future__ import annotations

import re
import time
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from salesmart.schemas import LOAD_SUMMARY

LAYERS = ("bronze", "silver", "gold")
RELEASE = "run string, name string, paths array<string>"
#: Every load writes each table anew; this codec makes them about a quarter smaller than Spark's default one.
COMPRESSION = "zstd"


@dataclass
class StagedTable:
    layer: str
    table: str
    path: str
    rows: int
    seconds: float


def new_run_id() -> str:
    """Identifier of one load run, unique and sortable by time."""
    now = time.time_ns()
    return f"{time.strftime('%Y%m%dT%H%M%S', time.gmtime(now // 10**9))}{now % 10**9:09d}-{uuid.uuid4().hex[:8]}"


def create_layers(spark: SparkSession, root: str, layers=LAYERS) -> None:
    """Create the layer namespaces if missing, stored under ``root``, and point
    their tables to the last full release of this root."""
    for layer in layers:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer} LOCATION '{root.rstrip('/')}/{layer}'")
    for name, paths in released(spark, root).items():
        if name.split(".")[0] in layers and _folders(spark, name) != paths:
            _name_folders(spark, name, paths)


def released(spark: SparkSession, root: str) -> dict[str, list[str]]:
    """Folders of every released table of ``root``, by ``layer.table``."""
    try:
        records = spark.read.schema(RELEASE).option("recursiveFileLookup", True).parquet(f"{root.rstrip('/')}/releases")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}
    latest = records.groupBy("name").agg(F.max_by("paths", "run").alias("paths"))
    return {row.name: row.paths for row in latest.collect() if row.paths}


def read_folders(spark: SparkSession, paths: list[str]) -> DataFrame:
    """A stored table from its run folders."""
    return spark.read.option("basePath", paths[0].rsplit("/run=", 1)[0]).parquet(*paths).drop("run")


def stage(df: DataFrame, root: str, layer: str, table: str, run_id: str, *partition_by: str) -> StagedTable:
    """Write ``df`` as Parquet into this run's folder for ``layer.table``.

    The row count is observed during the write itself, so the data is not read
    twice.  Errors are re-raised naming the table.
    """
    path = f"{root.rstrip('/')}/{layer}/{table}/run={run_id}"
    obs = Observation(f"{layer}.{table}.{run_id}")
    start = time.perf_counter()
    try:
        df.observe(obs, F.count(F.lit(1)).alias("rows")).write.parquet(
            path, partitionBy=list(partition_by) or None, compression=COMPRESSION)
    except Exception as exc:
        raise RuntimeError(f"load of {layer}.{table} failed: {exc}") from exc
    return StagedTable(layer, table, path, int(obs.get["rows"]), time.perf_counter() - start)


def _folders(spark: SparkSession, name: str) -> list[str]:
    """The folders that the catalog has for a table, none if it doesn't exist."""
    if not spark.catalog.tableExists(name):
        return []
    described = {row.col_name: row.data_type for row in spark.sql(f"DESCRIBE FORMATTED {name}").collect()}
    if "View Text" in described:
        folder, runs = re.search(r"parquet.`([^`]+)/\{([^`]+)\}`", described["View Text"]).groups()
        found = [f"{folder}/{run}" for run in runs.split(",")]
    else:
        found = [described["Location"]]
    return [re.sub("^file:/+", "/", path) for path in found]


def _name_folders(spark: SparkSession, name: str, paths: list[str]) -> None:
    """Let ``name`` mean the rows of these folders: a table of one, a view of several."""
    if not paths:
        _drop_name(spark, name)
        return
    is_view = spark.catalog.tableExists(name) and spark.catalog.getTable(name).tableType == "VIEW"
    if len(paths) > 1:
        if not is_view:
            _drop_name(spark, name)
        # One scan with one pattern for all folders, so a long history makes no longer plan.
        folder = paths[0].rsplit("/", 1)[0]
        runs = ",".join(path.rsplit("/", 1)[1] for path in paths)
        columns = ", ".join(f"`{c}`" for c in read_folders(spark, paths[-1:]).columns)
        spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT {columns} FROM parquet.`{folder}/{{{runs}}}` WITH (basePath = '{folder}')")
        return
    if is_view:
        _drop_name(spark, name)
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{paths[0]}'")
        spark.sql(f"REFRESH TABLE {name}")
    else:
        spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{paths[0]}'")


def _drop_name(spark: SparkSession, name: str) -> None:
    """Take a name out of the catalog; the files stay."""
    if spark.catalog.tableExists(name):
        spark.sql(f"DROP {'VIEW' if spark.catalog.getTable(name).tableType == 'VIEW' else 'TABLE'} {name}")


def publish(spark: SparkSession, staged: list[StagedTable], added: list[StagedTable] = (),
            cleared: tuple[str, ...] = ()) -> None:
    """Replace the rows of the ``staged`` tables by the newly written ones, add
    those of ``added`` tables to what is released, and take back ``cleared``
    tables (``layer.table``).

    If a switch fails, the tables switched before it go back to their old
    folders and new names are dropped, then the error is raised.
    """
    root = (staged or added)[0].path.rsplit("/", 3)[0]
    before = released(spark, root) if added or cleared else {}
    new = {f"{t.layer}.{t.table}": [t.path] for t in staged}
    for t in added:
        name = f"{t.layer}.{t.table}"
        new[name] = new.get(name, before.get(name, [])) + [t.path]
    new |= {name: [] for name in cleared if name in before}
    undo: list[tuple[str, list[str]]] = []
    try:
        for name, paths in new.items():
            undo.append((name, _folders(spark, name)))
            _name_folders(spark, name, paths)
    except Exception:
        for name, old in reversed(undo):
            _name_folders(spark, name, old)
        raise
    run = new_run_id()
    record = spark.createDataFrame([(run, name, paths) for name, paths in new.items()], RELEASE)
    record.coalesce(1).write.parquet(f"{root}/releases/{run}")


def summary(spark: SparkSession, staged: list[StagedTable]) -> DataFrame:
    """Load summary rows ``(layer, table_name, row_count, seconds)``."""
    rows = [(t.layer, t.table, t.rows, float(t.seconds)) for t in staged]
    return spark.createDataFrame(rows, LOAD_SUMMARY)


def materialize(df: DataFrame, name: str, *partition_by: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared checkpoint folder and
    return a scan of it.  With ``partition_by``, filters on those columns read
    only the folders of their values.

    Used for dimensions that several parts of one job read: their surrogate
    keys are computed once, the lineage is cut (a lost executor re-reads the
    files instead of recomputing joins), and the planner sees the real size
    of the written files.
    """
    from salesmart.session import checkpoint_root
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/materialized/{new_run_id()}-{name}"
    df.write.parquet(path, partitionBy=list(partition_by) or None, compression=COMPRESSION)
    return spark.read.schema(df.schema).parquet(path)


def full_refresh(df: DataFrame, root: str, layer: str, table: str) -> StagedTable:
    """Replace the rows of ``layer.table`` with ``df``: written to a new run
    folder, then published.  A failed write leaves the old rows published."""
    spark = df.sparkSession
    create_layers(spark, root, (layer,))
    staged = stage(df, root, layer, table, new_run_id())
    publish(spark, [staged])
    return staged


def publish_views(frames: dict[str, DataFrame]) -> None:
    """Expose DataFrames by name for ad hoc SQL in the session."""
    for name, df in frames.items():
        df.createOrReplaceTempView(name)
