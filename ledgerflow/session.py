"""Session settings and the shared working folder.

Jobs that write intermediate or final datasets put them under the folder the cluster names in
``spark.checkpoint.dir``. On a cluster the library never invents a machine-local folder: when the
setting is missing, callers must pass an explicit output path. Only a local-mode session falls
back to a temporary folder on this machine.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every ledgerflow job relies on. UTC keeps calendar days and windows independent of the
# machine; AQE re-plans shuffles at run time and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    # streaming state on local disk with checkpointed changelogs instead of executor memory
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # all stores of an executor share one cache, however many partitions the state has
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    # a commit stores what changed; otherwise it stores every file that the changes touched
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# For streams over large logs, whose state has an entry for each record: counting the entries would
# look each one up again before it is written. Their progress then reports no number of entries.
LARGE_STATE_CONF = {
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def build_session(master: str | None = None, app_name: str = "ledgerflow",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or fetch a session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


_LOCAL_ROOTS: dict[str, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (session conf or context).

    A session in local mode without the setting gets one fresh temporary folder per
    application, since everything then runs on this machine. A cluster session must name a
    shared folder; without it the jobs refuse to run rather than write to one node's disk.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        master = spark.conf.get("spark.master", "")
        if not master.startswith("local"):
            raise ValueError(
                "spark.checkpoint.dir is not set; set it to a shared folder or pass an output path")
        app = spark.conf.get("spark.app.id", "app")
        if app not in _LOCAL_ROOTS:
            _LOCAL_ROOTS[app] = tempfile.mkdtemp(prefix="ledgerflow-")
        root = _LOCAL_ROOTS[app]
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str, base: str | None = None) -> str:
    """A fresh folder for one run of ``job``: ``<base or checkpoint root>/ledgerflow/<job>-<id>``."""
    root = (base or checkpoint_root(spark)).rstrip("/")
    return f"{root}/ledgerflow/{job}-{uuid.uuid4().hex[:12]}"
