"""Session construction and the shared working folder.

Jobs that must write (stream checkpoints, keyed tables, exports, quarantined lines) write under the
folder the cluster names in ``spark.checkpoint.dir``; on a cluster that is shared storage
(HDFS, S3, ...). It is read from the session. Without that setting they write to the warehouse folder.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

# Settings every job in this library is designed around: UTC event times, adaptive execution
# (coalescing, skew-join splitting, runtime broadcast decisions) and the RocksDB state store,
# which keeps streaming state off the JVM heap so it can grow with the data.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Shuffle output, persisted results included, is coalesced to the advisory partition size
    # rather than kept at the default parallelism. A small result (a model's cached training
    # rows) becomes one or a few partitions, so iterative fits do not pay per-task overhead on
    # every pass, while a large one still splits into many.
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Session windows are merged within each input partition before the shuffle by user, so
    # a user with a large share of all events ships one row per local session, not per event.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "quarry",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the library's defaults, overridden by ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def partitions_for(shuffle_bytes: int, partition_bytes: int = 128 << 20) -> int:
    """Shuffle partitions to start from for shuffles of up to about ``shuffle_bytes``.

    Adaptive execution merges small shuffle partitions up to the advisory size but cannot split
    large ones (skewed join sides aside), so ``spark.sql.shuffle.partitions`` must be sized for
    the largest shuffle a job runs: about 800,000 for 100 TiB at 128 MiB each.
    """
    return max(1, -(-shuffle_bytes // partition_bytes))


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set with ``setCheckpointDir``).

    Without one, a folder of this application in the warehouse, which is shared as well.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        path = f"{spark.conf.get('spark.sql.warehouse.dir')}/{spark.sparkContext.applicationId}"
    return path.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder."""
    return "/".join([shared_dir(spark), "quarry", *parts])


def stable_tag(*parts: str) -> str:
    """A short tag derived from the given text, so reruns over the same input reuse a folder."""
    return hashlib.md5("\x00".join(parts).encode()).hexdigest()[:12]


def fresh_tag() -> str:
    """A tag unique to this call."""
    return uuid.uuid4().hex[:12]
