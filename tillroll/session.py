"""Session settings and the shared work folder.

Jobs that write tables (loads, sinks, streams) write under the shared folder
the cluster names in ``spark.checkpoint.dir``. The setting is read from the
running session; ``ensure_checkpoint_dir`` sets one only where it is unset,
which is what tests and local runs do.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC rendering of instants, adaptive execution
# (coalescing small shuffles and splitting skewed join partitions at run time),
# removal of checkpoint files once nothing refers to them, and JSON records that
# repeat a key (the last value counts, else the whole file would be unreadable).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.ui.enabled": "false",
}

# Starting points for a large cluster, on top of RECOMMENDED_CONF: enough shuffle
# partitions for ~128 MB each at the largest stage (adaptive execution coalesces
# the small ones), 128 MB scan splits, skew splitting above 256 MB, and a RocksDB
# state store, since stream state (seen order ids, per-user totals) never
# expires and must not live on the JVM heap.
CLUSTER_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.shuffle.partitions": "20000",
    "spark.sql.files.maxPartitionBytes": "134217728",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "134217728",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "268435456",
}


def build_session(
    master: str = "local[*]",
    shuffle_partitions: int = 8,
    app_name: str = "tillroll",
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """A session for local runs and tests, with the recommended settings (and any ``extra_conf``)."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for k, v in {**RECOMMENDED_CONF, **(extra_conf or {})}.items():
        builder = builder.config(k, v)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; fails if the cluster names none."""
    conf = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    if not conf:
        try:
            conf = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            conf = None
    if not conf:
        conf = spark.sparkContext.getCheckpointDir()
    if not conf:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs that write tables need a shared folder")
    return conf.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder, or set ``fallback`` where none is set."""
    try:
        return checkpoint_dir(spark)
    except RuntimeError:
        spark.sparkContext.setCheckpointDir(fallback)
        return checkpoint_dir(spark)


def work_root(spark: SparkSession) -> str:
    """The shared folder for written tables: ``spark.checkpoint.dir``.

    Only a local session (``local[...]`` master) without one gets a fresh
    temporary folder, set as its checkpoint folder; a cluster must name a
    shared folder.
    """
    try:
        root = checkpoint_dir(spark)
    except RuntimeError:
        if not spark.sparkContext.master.startswith("local"):
            raise
        import tempfile

        return ensure_checkpoint_dir(spark, tempfile.mkdtemp(prefix="tillroll-"))
    if not spark.sparkContext.getCheckpointDir():
        # Named in the configuration but not applied to the context: apply it, so
        # DataFrame.checkpoint() writes to the same shared folder.
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a writing job, under the shared folder."""
    return f"{work_root(spark)}/tillroll/{job}/{uuid.uuid4().hex}"
