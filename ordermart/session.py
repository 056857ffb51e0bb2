"""Where jobs keep their working tables.

Jobs write intermediate and output tables below the shared folder the cluster
names in ``spark.checkpoint.dir``; every executor and the driver can reach it,
so a lost executor never loses a written table.  The setting is read from the
session.  Only a session that runs in one local process may do without it: its
catalog's warehouse folder is used then, and registered as the checkpoint
folder unless the caller has already set one.
"""

import uuid

from pyspark.sql import SparkSession

_FALLBACK = "ordermart_work"


def _runs_in_one_process(master: str) -> bool:
    return master == "local" or master.startswith("local[")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder for checkpoints and job tables.

    Raises ``RuntimeError`` on a cluster whose session does not name one.
    """
    context = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or context.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    if not _runs_in_one_process(context.master):
        raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    folder = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/{_FALLBACK}"
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return folder


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run of a job, unique across runs and sessions."""
    return f"{shared_dir(spark)}/ordermart/{label}-{uuid.uuid4().hex[:12]}"
