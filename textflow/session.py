"""Session settings and shared storage locations.

Jobs that need durable scratch space (streaming checkpoints, intermediate
tables that cut lineage) put it under the folder the cluster names in
``spark.checkpoint.dir``. Only when that setting is absent, as in local
tests, a fresh local folder is created and registered.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# A micro-batch commits what it changed in the state, not a whole copy of it, and
# rows are written without first looking up whether they count as new; progress
# reports then lack the state's total number of rows.
ROCKSDB_CONF = {
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Settings the jobs are designed for. AQE coalesces small shuffle partitions
# and splits skewed join partitions at run time; RocksDB keeps streaming state
# off the JVM heap, so state can grow with the vocabulary; checkpointed
# intermediate tables are removed once nothing refers to them.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass": ROCKSDB_PROVIDER,
    **ROCKSDB_CONF,
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def builder(master: str | None = None, app_name: str = "textflow", **conf: str):
    """A ``SparkSession.Builder`` with the recommended settings applied."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        b = b.config(k, v)
    return b


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir`` (or the folder already given to
    ``setCheckpointDir``). Only a local-mode session without either gets a new
    local folder, registered as its checkpoint folder; on a cluster the
    setting is required.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder every executor can reach "
                "(HDFS, object store); textflow keeps checkpoints and scratch tables there"
            )
        root = tempfile.mkdtemp(prefix="textflow-checkpoints-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df``, stored in the session's checkpoint folder.

    The shuffle files behind it are deleted at once. Spark itself keeps them until
    the driver next collects garbage, so that those of all steps of a job add up.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        # Spark reads the setting when a DataFrame is made.
        return df.select("*").checkpoint()
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)


def ship_package(spark: SparkSession) -> None:
    """Makes this package importable in Python workers (needed by the few
    operators that run pandas code inside tasks).

    Zips the package on the driver once per application and adds it with
    ``addPyFile``, which serves it to every executor. Only the driver reads
    the zip file itself.
    """
    sc = spark.sparkContext
    if getattr(sc, "_textflow_shipped", False):
        return
    import os
    import zipfile

    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="textflow-pyfiles-"), "textflow.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(target)
    sc._textflow_shipped = True


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
