"""Session helpers: building a session and locating the shared work folder."""

from __future__ import annotations

import hashlib
import os
import uuid
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

#: Settings every job relies on. AQE re-plans joins and coalesces small
#: shuffle partitions at run time; skew-join splitting is a second line of
#: defence behind the explicit hot-key salting in ``operators.skew``.
#: Streaming state lives in RocksDB on executor disk (checkpointed to the
#: query's checkpoint folder), since deduplicating deliveries however late
#: keeps every screening id and would not fit in executor memory at scale.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "launchbay",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Intermediate tables and reliable checkpoints go here, never to a
    machine-local temporary folder, so that they survive executor loss.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every "
            "executor can reach (for example an HDFS or object-store path)")
    return configured.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` use the configured shared folder."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir(spark) + "/rdd")


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A path below the shared folder for this library's own tables."""
    return "/".join([shared_dir(spark), "launchbay", *parts])


def tables_key(tables_dir: str) -> str:
    """A short, stable folder name for a set of input tables."""
    base = os.path.basename(os.path.normpath(tables_dir)) or "tables"
    digest = hashlib.sha1(os.path.abspath(tables_dir).encode()).hexdigest()[:10]
    return f"{base}-{digest}"


def run_id() -> str:
    """A fresh identifier for folders a single run creates."""
    return uuid.uuid4().hex[:12]


#: Folders that ``materialize`` has written in the innermost ``temporary_tables``.
_made: ContextVar[list[str] | None] = ContextVar("_made", default=None)


@contextmanager
def temporary_tables(spark: SparkSession):
    """Delete the tables that ``materialize`` writes within the block at its
    end, but for lasting ones. Nothing read later may depend on them."""
    made: list[str] = []
    token = _made.set(made)
    try:
        yield
    finally:
        _made.reset(token)
        for path in made:
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def materialize(df, label: str, partition_by: list[str] | None = None, lasting: bool = False):
    """Write ``df`` as a parquet table in the shared work folder and return
    it read back.

    This cuts the lineage where a result is read several times: later jobs
    scan compact, column-pruned parquet instead of recomputing joins, and
    a lost executor costs a re-read, not a recomputation. Tables live under
    ``<shared>/launchbay/stage/<run>/<label>``; the shared folder's retention
    policy expires them, like checkpoint files; ``temporary_tables`` deletes
    those not ``lasting`` sooner.
    """
    spark = df.sparkSession
    path = work_dir(spark, "stage", run_id(), label)
    if _made.get() is not None and not lasting:
        _made.get().append(path)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def broadcast_below(df, max_rows: int = 2_000_000):
    """Hint a broadcast of ``df`` only if it has at most ``max_rows`` rows.

    Meant for narrow tables just written by ``materialize``, whose rows
    parquet's footers count. Larger ones keep the shuffle join.
    """
    return F.broadcast(df) if df.count() <= max_rows else df
