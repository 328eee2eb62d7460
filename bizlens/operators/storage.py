"""Materialising results as stored tables.

Jobs that publish a table (a cleaned item table, a payments table, a quarantine) write Parquet
and hand back a DataFrame read from what was written. Reading the written files cuts the lineage,
so later jobs do not recompute the inputs and a lost executor only costs re-reading files.

Tables are append-only. Each run adds a new snapshot, a ``snapshot=<time>-<id>`` partition of
the table's folder, and the table's current content is its latest snapshot (see
:func:`read_current`). A new run therefore replaces the published table without deleting
anything; earlier snapshots stay until the owner of the storage expires them.

Tables go under an explicit output directory when one is given. Otherwise they go under the
shared folder the cluster names in ``spark.checkpoint.dir`` (or, without one, the warehouse
folder), which every executor can reach.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

TABLES_SUBDIR = "bizlens-tables"
SNAPSHOT = "snapshot"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for published tables and stream checkpoints.

    This is ``spark.checkpoint.dir`` when the session names one, and otherwise the session's
    warehouse folder (``spark.sql.warehouse.dir``), which a cluster keeps on shared storage.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        # SparkContext.setCheckpointDir adds a per-application folder; keep the shared parent.
        return current.rstrip("/").rsplit("/", 1)[0]
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def output_root(spark: SparkSession, out_dir: str | None) -> str:
    """Folder that receives published tables."""
    if out_dir:
        return out_dir.rstrip("/")
    return f"{shared_dir(spark)}/{TABLES_SUBDIR}"


def new_snapshot_id() -> str:
    """A snapshot name that sorts by creation time and is unique across concurrent runs."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def _read_snapshot(spark: SparkSession, path: str, snapshot: str, schema: StructType) -> DataFrame:
    """The rows of one snapshot of ``path``, which may be none."""
    return spark.read.schema(schema).parquet(f"{path}/{SNAPSHOT}={snapshot}")


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new snapshot of the table at ``path`` and return the stored rows.

    Each snapshot has a folder of its own, also an empty one, and counts once its write is done.
    """
    snapshot = new_snapshot_id()
    df.write.parquet(f"{path}/{SNAPSHOT}={snapshot}")
    return _read_snapshot(df.sparkSession, path, snapshot, df.schema)


def complete_folders(spark: SparkSession, path: str, pattern: str) -> list[str]:
    """The folders under ``path`` that match ``pattern`` and whose write was completed."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    system = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    done = system.globStatus(folder.suffix(f"/{pattern}/_SUCCESS")) or []
    return [str(mark.getPath().getParent().toString()) for mark in done]


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """The latest snapshot of a published table whose write was completed."""
    names = complete_folders(spark, path, f"{SNAPSHOT}=*")
    if not names:
        raise FileNotFoundError(f"no complete snapshot under {path}")
    return spark.read.parquet(max(names))


def write_split(
    df: DataFrame,
    path: str,
    keep: Column,
    kept_name: str,
    set_aside_name: str,
    kept_columns: list[Column] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Write the rows where ``keep`` is true and the others as two tables, in one pass.

    The rows are tagged once and appended as two partitions of a new snapshot of ``path``
    (``status=<kept_name>`` and ``status=<set_aside_name>``), so the input is scanned a single
    time however large it is. ``kept_columns`` may rewrite the kept rows (for example to
    normalise a column); rows set aside are written exactly as they came. Returns the two stored
    tables.
    """
    cols = df.columns
    kept_exprs = kept_columns or [F.col(c) for c in cols]
    ok = F.coalesce(keep, F.lit(False))
    snapshot = new_snapshot_id()
    tagged = df.select(
        *[
            F.when(ok, k).otherwise(F.col(c)).alias(c)
            for c, k in zip(cols, kept_exprs)
        ],
        F.when(ok, F.lit(kept_name)).otherwise(F.lit(set_aside_name)).alias("status"),
    )
    tagged.write.partitionBy("status").parquet(f"{path}/{SNAPSHOT}={snapshot}")
    stored = _read_snapshot(df.sparkSession, path, snapshot, tagged.schema)
    return (
        stored.filter(F.col("status") == kept_name).select(*cols),
        stored.filter(F.col("status") == set_aside_name).select(*cols),
    )
