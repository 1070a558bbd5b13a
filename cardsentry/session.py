"""Session settings and the shared work folder.

Jobs that write intermediate tables, streaming checkpoints or sinks put them
under the cluster's shared checkpoint folder (``spark.checkpoint.dir``). A
fresh sub-folder is taken per run so that runs never clobber each other.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for: UTC session, adaptive execution with skew
# handling, and Arrow batches small enough to keep Python workers lean.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "10000",
    "spark.ui.enabled": "false",
    # Keeps the state of streams (every card, every seq of a replay) on disk, not in the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # A repeated key does not make a message unreadable; its last value counts.
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def build_session(master: str = "local[*]", app_name: str = "cardsentry",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    Read from ``spark.checkpoint.dir`` or the context's checkpoint folder. Only
    when neither is set (a local session, as in tests) is a private folder
    created and registered as the checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    local = tempfile.mkdtemp(prefix="cardsentry-checkpoints-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def fresh_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/cardsentry-{purpose}-{uuid.uuid4().hex}"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers when it is not installed there.

    Zips the package next to the driver and adds it with ``addPyFile``;
    Spark copies it to every executor. Installed deployments do not need it.
    """
    import pathlib
    import zipfile

    try:
        sc = spark.sparkContext
    except Exception:
        # Remote clients ship code with their own artifact API.
        return
    if getattr(sc, "_cardsentry_shipped", False):
        return
    package = pathlib.Path(__file__).resolve().parent
    target = pathlib.Path(tempfile.mkdtemp(prefix="cardsentry-pkg-")) / "cardsentry.zip"
    with zipfile.ZipFile(target, "w") as zf:
        for file in package.rglob("*.py"):
            zf.write(file, file.relative_to(package.parent).as_posix())
    sc.addPyFile(str(target))
    sc._cardsentry_shipped = True


def prepare_session(spark: SparkSession) -> None:
    """Make a session ready for the jobs: package on the workers, lenient repeated JSON keys."""
    ship_package(spark)
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a table read in fewer partitions than the cluster has cores.

    Decoding raw messages is CPU-heavy and runs where the rows are read; a
    small or single-row-group file would put it all on one core. Wide inputs
    (the normal case at scale) are left as they are, so this never adds a
    shuffle to a large job.
    """
    try:
        target = df.sparkSession.sparkContext.defaultParallelism
        partitions = df.rdd.getNumPartitions()
    except Exception:
        # Without a local SparkContext (a remote client) the layout is left to the server.
        return df
    return df.repartition(target) if partitions < target else df
