"""Catalog tables of the medallion layers: namespaces, writes and reads."""

from __future__ import annotations

import hashlib
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from noctua.config import DEFAULT, NocConfig

_LAYER_COMMENTS = {
    "bronze": "Raw NOC tickets, typed but not filtered",
    "silver": "Cleaned NOC tickets with derived features",
    "gold": "Per-ticket decisions, KPIs and notifications",
}


def warehouse_dir(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def storage_root(spark: SparkSession, cfg: NocConfig = DEFAULT) -> str:
    """Shared folder for non-table artifacts such as model versions."""
    return cfg.model_root or f"{warehouse_dir(spark)}/noctua_artifacts"


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    In local mode a folder under the warehouse serves when the session names
    none. A cluster must name one, as each machine would write to its own disk.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = f"{warehouse_dir(spark)}/_checkpoints"
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(configured)
    return configured.rstrip("/")


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a folder on the cluster file system, idempotently."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(hpath)


def ensure_layers(spark: SparkSession, cfg: NocConfig = DEFAULT) -> str:
    """Create the three layer namespaces and the landing area if missing.

    Returns the landing folder.
    """
    for layer, db in (("bronze", cfg.bronze_db), ("silver", cfg.silver_db),
                      ("gold", cfg.gold_db)):
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {cfg.namespace(db)} "
                  f"COMMENT '{_LAYER_COMMENTS[layer]}'")
    landing = cfg.landing_dir or f"{warehouse_dir(spark)}/landing"
    make_dirs(spark, landing)
    return landing


def table_folder(spark: SparkSession, name: str) -> str:
    """Folder that holds all stored copies of a table."""
    return f"{warehouse_dir(spark)}/noctua_tables/{name}"


#: Folders that this process has made, oldest first. Only these are ever removed.
_made: list[str] = []


def new_folder(parent: str) -> str:
    """A new folder name under ``parent``; later ones sort after earlier ones."""
    folder = f"{parent}/{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:12]}"
    _made.append(folder)
    return folder


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Remove a folder named by ``new_folder`` in this process."""
    _made.remove(folder)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def _copies(spark: SparkSession, name: str, source: str | None) -> str:
    origin = hashlib.sha1((source or "").rstrip("/").encode()).hexdigest()[:12]
    return f"{table_folder(spark, name)}/{origin}"


def write_layer(df: DataFrame, name: str, comment: str | None = None,
                cfg: NocConfig = DEFAULT, partition_by: list[str] | None = None,
                source: str | None = None) -> None:
    """Replace a table's data and schema, then record its lineage comment.

    Every write goes to a new folder, and the catalog is pointed at it once it is
    complete. So sessions with catalogs of their own can share a warehouse, and
    jobs that still read the earlier data are not disturbed. ``source`` names the data
    folder that the rows come from, by which :func:`latest_copy` finds them again.
    """
    spark = df.sparkSession
    writer = (df.write.format(cfg.table_format).mode("overwrite")
              .option("overwriteSchema", "true")
              .option("path", new_folder(_copies(spark, name, source))))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)
    if comment:
        escaped = comment.replace("'", "\\'")
        spark.sql(f"COMMENT ON TABLE {name} IS '{escaped}'")


def drop_old_copies(spark: SparkSession, name: str, keep: int = 2) -> int:
    """Remove all but the last ``keep`` copies of a table; returns how many went.

    Only copies that this process has written are removed. Those of earlier
    processes may still be read by others; removing them is up to the site.
    """
    own = [folder for folder in _made if folder.startswith(f"{table_folder(spark, name)}/")]
    old = own[:len(own) - max(keep, 1)]
    for folder in old:
        remove_folder(spark, folder)
    return len(old)


def latest_copy(spark: SparkSession, name: str, source: str,
                cfg: NocConfig = DEFAULT) -> DataFrame | None:
    """The last complete copy of a table written from ``source``, by any session."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{_copies(spark, name, source)}/*/_SUCCESS")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path) or []
    folders = [status.getPath().getParent().toString() for status in found]
    return spark.read.format(cfg.table_format).load(max(folders)) if folders else None


def known_table(spark: SparkSession, name: str, cfg: NocConfig = DEFAULT) -> bool:
    """Whether an append-only table exists.

    A table that another session has written is entered in this session's catalog.
    """
    folder = f"{table_folder(spark, name)}/appended"
    if not spark.catalog.tableExists(name) and path_exists(spark, f"{folder}/_SUCCESS"):
        spark.catalog.createTable(name, path=folder, source=cfg.table_format)
    return spark.catalog.tableExists(name)


def append_table(df: DataFrame, name: str, cfg: NocConfig = DEFAULT) -> None:
    """Append rows to a table, creating it on first use."""
    spark = df.sparkSession
    writer = df.write.format(cfg.table_format).mode("append")
    if not known_table(spark, name, cfg):
        writer = writer.option("path", f"{table_folder(spark, name)}/appended")
    writer.saveAsTable(name)
    spark.catalog.refreshTable(name)


def read_layer(spark: SparkSession, layer: str, cfg: NocConfig = DEFAULT) -> DataFrame:
    """Scan a stored layer table (bronze, silver, gold, queue, ...)."""
    return spark.table(cfg.qualified(layer))


def table_comment(spark: SparkSession, name: str) -> str | None:
    return spark.catalog.getTable(name).description


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists on the cluster file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def materialize(df: DataFrame) -> DataFrame:
    """Write a (narrow) intermediate result once to the shared checkpoint
    folder and continue from the written copy.

    Used where an operator reads the same derived rows more than once, so the
    upstream plan (parsing, cleaning, joins) runs once, and a lost executor
    re-reads the written copy instead of recomputing the lineage.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
