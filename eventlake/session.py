"""Spark session settings and the lake layout (where jobs write their tables)."""

from __future__ import annotations

import hashlib
import os
import threading

from pyspark.sql import SparkSession

# Defaults for sessions built here: UTC display of timestamps, adaptive execution
# (coalesces small shuffles, splits skewed join partitions at run time) and
# Arrow for the few Python steps. Jobs do not depend on them: every result is
# the same in a session that lacks them.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming state is kept on disk: keys ever seen outgrow an executor's memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

LAKE_ROOT_CONF = "spark.eventlake.root"


def build_session(master: str | None = None, app_name: str = "eventlake",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    value = spark.sparkContext.getConf().get(key, None)
    return value or None


def lake_base(spark: SparkSession) -> str:
    """Root of all tables the jobs write.

    ``spark.eventlake.root`` when set; otherwise a folder inside the session's
    warehouse directory, which a cluster points at shared storage.
    """
    root = _conf(spark, LAKE_ROOT_CONF)
    if root:
        return root.rstrip("/")
    warehouse = _conf(spark, "spark.sql.warehouse.dir") or "spark-warehouse"
    return warehouse.rstrip("/") + "/eventlake"


def dataset_tag(source_dir: str) -> str:
    """A stable folder name for one source location, so that the tables and
    stream checkpoints built from different sources never mix."""
    norm = os.path.normpath(source_dir.rstrip("/"))
    leaf = os.path.basename(norm) or "root"
    digest = hashlib.sha1(norm.encode("utf-8")).hexdigest()[:10]
    return f"{leaf}-{digest}"


class Lake:
    """Paths of the bronze, silver, gold, landing, audit and checkpoint areas
    built from one source location."""

    def __init__(self, spark: SparkSession, source_dir: str, root: str | None = None):
        self.spark = spark
        self.source_dir = source_dir
        self.root = (root or lake_base(spark)).rstrip("/") + "/" + dataset_tag(source_dir)

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{name}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder used to cut long lineages.

    The cluster names a shared folder in ``spark.checkpoint.dir``; only when it
    is unset (as on a laptop or in tests) is a folder under the lake root used.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = _conf(spark, "spark.checkpoint.dir")
    target = configured or (lake_base(spark) + "/_spark_checkpoints")
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target


_SHIPPED: set[str] = set()
_SHIP_LOCK = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make ``eventlake`` importable by Python workers on every executor.

    Steps that run Python inside tasks (footer reads, archive decoding, the
    export download) import this package there. The package is zipped once per
    driver process and handed to ``SparkContext.addPyFile``, which distributes
    it with the job; a cluster that installs the package on its nodes loses
    nothing by this.
    """
    import tempfile
    import zipfile
    from pathlib import Path

    sc = spark.sparkContext
    with _SHIP_LOCK:
        if sc.applicationId in _SHIPPED:
            return
        package = Path(__file__).resolve().parent
        target = Path(tempfile.mkdtemp(prefix="eventlake-pyfiles-")) / "eventlake.zip"
        with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
            for path in sorted(package.rglob("*")):
                if path.is_file() and "__pycache__" not in path.parts:
                    zf.write(path, Path("eventlake") / path.relative_to(package))
        sc.addPyFile(str(target))
        _SHIPPED.add(sc.applicationId)


def checkpointed(df):
    """Materialize ``df`` in the checkpoint folder and cut its lineage.

    Used where a plan reads the same intermediate result several times (a
    window plus a summary joined back), so it is computed once, survives the
    loss of an executor, and is read back instead of recomputed.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
