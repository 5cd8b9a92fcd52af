"""Where jobs keep their outputs, staging tables and progress.

Everything a job writes by default goes under the shared folder the cluster
names in ``spark.checkpoint.dir``, read from the running session.  On a
cluster nothing falls back to a machine-local folder: if the setting is
missing the job stops and asks for it.  Only a ``local`` master, where the
machine is the whole cluster, gets a fresh temporary folder, which is then
also set as the session's checkpoint folder.  Callers can always pass
explicit output paths.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

# Bumped when the layout of stored progress or state changes, so a new version
# never resumes from state written by an older one.
STATE_FORMAT = "v2"


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured for this session."""
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root and sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="airshed-"))
        root = sc.getCheckpointDir()
    if not root:
        raise ValueError(
            "spark.checkpoint.dir is not set; set it to a folder every executor can reach "
            "or pass explicit output paths"
        )
    return root.rstrip("/")


def input_tag(path: str) -> str:
    """A short stable tag of an input location, so state of different inputs never mixes."""
    return hashlib.sha256(path.encode("utf-8")).hexdigest()[:16]


def job_folder(spark: SparkSession, job: str, input_path: str) -> str:
    """A stable folder for a job over one input; reruns find their earlier progress here."""
    return f"{shared_root(spark)}/airshed/{STATE_FORMAT}/{job}/{input_tag(input_path)}"


def run_id() -> str:
    """A new, unique, time-ordered run name such as ``run-20240131T120000.123-1a2b3c4d``."""
    now = dt.datetime.now(dt.timezone.utc)
    return f"run-{now.strftime('%Y%m%dT%H%M%S')}.{now.microsecond // 1000:03d}-{uuid.uuid4().hex[:8]}"
