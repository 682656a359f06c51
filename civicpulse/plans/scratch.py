"""Working folders for jobs that write output, under the cluster's checkpoint root.

The root is the session's ``spark.checkpoint.dir`` (or the SparkContext's
checkpoint directory): a shared folder every executor can reach. Only a session
on one machine that names none gets a temporary folder. Each call
returns a new, unique subfolder; nothing here deletes anything.
"""

import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and re.match(r"local(\[|$)", spark.sparkContext.master):
        root = tempfile.mkdtemp(prefix="civicpulse-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for job output")
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder path ``<root>/civicpulse/<name>-<uuid>`` (not created yet)."""
    return f"{checkpoint_root(spark)}/civicpulse/{name}-{uuid.uuid4().hex}"


def checkpointed(df, eager: bool = True):
    """``df.checkpoint()`` into the shared checkpoint folder.

    Cuts the lineage so later branches read the saved rows instead of
    recomputing them (and re-reading and re-parsing the input).
    """
    spark = df.sparkSession
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_root(spark))
    return df.checkpoint(eager=eager)
