"""Session helpers: shared work folders and the settings jobs rely on."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import PySparkNotImplementedError
from pyspark.sql import SparkSession

#: Settings every job in this library is written for.  Callers that build their
#: own session should keep AQE on: skewed keys (one account sends about a tenth
#: of all messages) are split at run time by its skew-join handling.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def shared_root(spark: SparkSession) -> str:
    """Return the shared folder the cluster names for checkpoints.

    The folder comes from ``spark.checkpoint.dir`` (or an earlier
    ``setCheckpointDir``).  Only a local-mode session without one gets a fresh
    temporary folder; on a cluster a machine-local folder would be lost with
    its executor, so an unset setting is an error there.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    try:
        context = spark.sparkContext
    except PySparkNotImplementedError:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder") from None
    root = context.getCheckpointDir()
    if not root:
        master = context.master
        if master != "local" and not master.startswith("local["):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster"
            )
        root = tempfile.mkdtemp(prefix="nextaction-")
        context.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared root for one run of one job."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex}"


def folder_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a folder at ``path``, in whatever store it names."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder)


def numbered_folders(spark: SparkSession, path: str, prefix: str) -> dict[int, bool]:
    """The numbers of the folders ``<path>/<prefix><number>``, each with whether Spark finished writing it."""
    named = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    folder = named(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(folder):
        return {}
    numbers = [int(s.getPath().getName().removeprefix(prefix)) for s in files.listStatus(folder) if s.getPath().getName().startswith(prefix)]
    return {n: files.exists(named(f"{path}/{prefix}{n}/_SUCCESS")) for n in numbers}
