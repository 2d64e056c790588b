"""Small file-system helpers over Hadoop's FileSystem API, so paths work on any cluster store."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_path(spark, path)
    return bool(fs.exists(jpath))


def list_files(spark: SparkSession, folder: str, suffix: str = "") -> list[str]:
    """Names of the plain files directly inside ``folder`` that end with ``suffix``."""
    fs, jpath = _fs_path(spark, folder)
    if not fs.exists(jpath):
        return []
    names = [st.getPath().getName() for st in fs.listStatus(jpath) if st.isFile()]
    return sorted(n for n in names if n.endswith(suffix))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_path(spark, path)
    return bool(fs.exists(jpath)) and bool(fs.getFileStatus(jpath).isFile())


def read_text(spark: SparkSession, path: str) -> str:
    fs, jpath = _fs_path(spark, path)
    stream = fs.open(jpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file that appears whole or not at all; an existing one is an error."""
    fs, jpath = _fs_path(spark, path)
    _, draft = _fs_path(spark, f"{path}.{uuid.uuid4().hex}.draft")
    stream = fs.create(draft)
    stream.write(bytearray(text.encode()))
    stream.close()
    if fs.exists(jpath) or not fs.rename(draft, jpath):
        fs.delete(draft, False)
        raise FileExistsError(f"{path} was written by another run meanwhile")
