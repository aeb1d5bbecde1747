"""Spark session defaults and the shared working folder.

Jobs that write intermediate tables or checkpoints put them under the folder
named by ``spark.checkpoint.dir``.  On a cluster that folder must be shared
storage that every executor can reach; the library never invents a local one
there.  Only in local mode, when the setting is absent, a fresh temporary
folder is created for the session.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def ship_with_tasks(module_name: str) -> None:
    """Send a module's functions to Python workers by value.

    Grouped-map and map-in-pandas steps run library functions on executors.
    Registering their module with PySpark's cloudpickle serializes those
    functions with the task, so executors need no separate install.
    """
    import sys
    from pyspark import cloudpickle
    module = sys.modules[module_name]
    if module_name not in cloudpickle.list_registry_pickle_by_value():
        cloudpickle.register_pickle_by_value(module)


def build_session(app: str = "seatrace", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings the jobs rely on (UTC, AQE)."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Reads ``spark.checkpoint.dir`` from the session.  When it is unset and the
    session runs in local mode, a new temporary folder is made and registered;
    on a cluster an unset value is an error.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage "
                "that all executors can reach")
        root = tempfile.mkdtemp(prefix="seatrace-ckpt-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir()


def stored(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep its rows in the shared checkpoint folder.

    Later uses read the stored rows, which survive lost executors.  Spark
    deletes them once nothing refers to them any more if
    ``spark.cleaner.referenceTracking.cleanCheckpoints`` is set.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A new, uniquely named path under the checkpoint root; writers create it."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
