"""File operations missing from the PySpark API, for any Hadoop-compatible file system."""

import json
from threading import Lock
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

# Rename overwrites on some file systems, so check-then-rename must be atomic across threads.
_RENAME_LOCK = Lock()


def hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop FileSystem and Path for ``path``, using the session's credentials."""
    jpath = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = hadoop_path(spark, path)
    return fs.exists(jpath)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, jpath = hadoop_path(spark, path)
    return fs.getFileStatus(jpath).isDirectory()


def count_matches(spark: SparkSession, folder: str, pattern: str) -> int:
    """Count the entries in a folder whose names match a glob pattern."""
    fs, jpath = hadoop_path(spark, folder)
    glob_filter = getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")(pattern)
    return len(fs.listStatus(jpath, glob_filter))


def total_bytes(spark: SparkSession, folder: str) -> int:
    fs, jpath = hadoop_path(spark, folder)
    return fs.getContentSummary(jpath).getLength()


def child_names(spark: SparkSession, folder: str) -> list[str]:
    fs, jpath = hadoop_path(spark, folder)
    return [status.getPath().getName() for status in fs.listStatus(jpath)]


def child_folders(spark: SparkSession, folder: str) -> list[str]:
    """Return the subfolder names, or an empty list if ``folder`` does not exist."""
    fs, jpath = hadoop_path(spark, folder)
    statuses = fs.listStatus(jpath) if fs.exists(jpath) else ()
    return [status.getPath().getName() for status in statuses if status.isDirectory()]


def listed_paths(scan_df: DataFrame) -> DataFrame:
    """Return the ``path`` of each input file, parallelized in the JVM to avoid a Python copy."""
    spark = scan_df.sparkSession
    jvm = scan_df.sparkSession._jvm
    input_files = jvm.scala.Predef.genericWrapArray(scan_df._jdf.inputFiles())
    jrdd = spark._jsc.parallelize(
        jvm.scala.jdk.javaapi.CollectionConverters.asJava(input_files)
    )
    encoder = jvm.org.apache.spark.sql.Encoders.STRING()
    jdataset = spark._jsparkSession.createDataset(jrdd.rdd(), encoder)
    return DataFrame(jdataset.toDF(), spark).toDF("path")


def read_json(spark: SparkSession, path: str) -> Any:
    fs, jpath = hadoop_path(spark, path)
    stream = fs.open(jpath)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def create_json(spark: SparkSession, path: str, content: Any) -> None:
    """Atomically create a JSON file, or raise ``FileExistsError`` if it already exists."""
    folder, _, name = path.rpartition("/")
    fs, target_path = hadoop_path(spark, path)
    _, temp_path = hadoop_path(spark, f"{folder}/.{name}.{uuid4().hex}.partial")
    stream = fs.create(temp_path, False)
    try:
        stream.write(json.dumps(content).encode())
    finally:
        stream.close()
    with _RENAME_LOCK:
        created = not fs.exists(target_path) and fs.rename(temp_path, target_path)
    if not created:
        fs.delete(temp_path, False)
        raise FileExistsError(path)
