"""Replay folders cut from the stored topic dump, to drive the streaming queries.

Spark range-partitions the dump by 30-second broker-time interval into
``files`` Parquet files, so no interval is split between two files and file
``i`` holds earlier intervals than file ``i+1``. The files are then renamed
into the replay folder with rising modification times (metadata operations
through the Hadoop file system), so a file source with ``maxFilesPerTrigger``
replays them in broker-time order. No record passes through the driver.
"""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from civicpulse.operators.replay import trigger_interval

BASE_MTIME_MS = 1_600_000_000_000


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm


def write_replay_folder(spark: SparkSession, tables_dir: str, dest: str, files: int = 28,
                        staging: str = None) -> list:
    """Writes the dump as ``files`` interval-ordered files under ``dest``.

    Returns the file paths in replay order.
    """
    staging = staging or dest.rstrip("/") + "-staging"
    records = spark.read.parquet(f"{tables_dir.rstrip('/')}/report_messages.parquet")
    (records.withColumn("_interval", trigger_interval(F.col("timestamp")))
     .repartitionByRange(files, "_interval")
     .sortWithinPartitions("_interval")
     .drop("_interval")
     .write.mode("overwrite").parquet(staging))
    fs, jvm = _fs(spark, staging)
    parts = sorted(str(s.getPath().getName()) for s in fs.listStatus(jvm.org.apache.hadoop.fs.Path(staging))
                   if str(s.getPath().getName()).startswith("part-"))
    fs.mkdirs(jvm.org.apache.hadoop.fs.Path(dest))
    ordered = []
    for i, name in enumerate(parts):
        src = jvm.org.apache.hadoop.fs.Path(f"{staging}/{name}")
        dst = jvm.org.apache.hadoop.fs.Path(f"{dest}/replay-{i:05d}.parquet")
        fs.rename(src, dst)
        fs.setTimes(dst, BASE_MTIME_MS + i * 1000, -1)
        ordered.append(f"{dest}/replay-{i:05d}.parquet")
    return ordered
