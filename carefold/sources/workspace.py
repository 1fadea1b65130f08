"""The shared folder that holds offsets, landed copies and document indexes.

Stateful jobs keep their state under the folder the cluster names in
``spark.checkpoint.dir`` (a shared file system such as HDFS or an object
store), so any executor and any later run can read it.  A local session
with no such setting gets a fresh temporary folder; a cluster session
without it is an error, since a machine-local folder would not survive
the loss of that machine.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def state_root(spark: SparkSession) -> str:
    """The shared state folder of this session."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: name a shared folder for offsets and landed data"
            )
        root = tempfile.mkdtemp(prefix="carefold-state-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, label: str) -> str:
    """A new, empty folder under the state root for one run of a job."""
    return f"{state_root(spark)}/carefold/{label}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, object store).

    Used before reading state that a first run has not written yet, so that
    a missing offset is an ordinary answer rather than a failed query.
    """
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create ``path`` if it is missing: a stream can only watch a folder that exists."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(hadoop_path)


def has_data(spark: SparkSession, path: str) -> bool:
    """Whether a dataset, or one of its batches, was written to the end at ``path``.

    A write that failed leaves its folder behind, but not the mark of success.
    """
    jvm = spark.sparkContext._jvm
    mark = jvm.org.apache.hadoop.fs.Path(f"{path}/{{_SUCCESS,batch_id=*/_SUCCESS}}")
    found = mark.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(mark)
    return found is not None and len(found) > 0
