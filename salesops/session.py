"""Spark session helpers: building a session and finding the shared work folder."""

from __future__ import annotations

import logging
import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

# Settings every salesops job relies on: adaptive execution re-plans joins from
# real sizes (size-checked broadcast) and splits skewed join partitions.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Streams remember every request id: on the executors' disks, with only the changes saved after each batch.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

OUTPUT_DIR_KEY = "spark.salesops.output.dir"


def build_session(master: str | None = None, app_name: str = "salesops",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder used to cut lineage and to hold job outputs.

    Taken from the session (``spark.checkpoint.dir`` or a directory already set on
    the context). When neither is set, a local session gets a private folder;
    any other master fails, since a machine-local folder is not visible to the
    executors of a cluster.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is unset: set it to a folder on shared storage that every "
                               "executor can reach")
        configured = tempfile.mkdtemp(prefix="salesops-checkpoint-")
        log.warning("spark.checkpoint.dir is unset; using the local folder %s for this local session", configured)
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write their tables: ``spark.salesops.output.dir`` or a sub-folder of the checkpoint dir."""
    configured = spark.conf.get(OUTPUT_DIR_KEY, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark) + "/salesops-output"


def new_run_id() -> str:
    """Sortable, unique id for one job run (UTC time, then a random suffix)."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"
