"""Stored tables with versions.

A table is a folder with data files and a list of versions. A version names the data
that belongs to it, so a table is replaced, extended or cleaned by writing new files and
then adding one small version file. Readers of an older version aren't disturbed, a job that
stops before that last step leaves the table as it was, and two jobs that replace the
same table at once don't touch each other's files. Jobs that extend a table expect to be
its only writer.

Old versions stay until they are removed from storage.
"""

from __future__ import annotations

import json
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

VERSIONS = "_versions"


def _folder(spark: SparkSession, path: str):
    """A folder and its file system, local or remote as Spark is configured."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()), folder


def versions(spark: SparkSession, path: str) -> list[str]:
    """The table's versions, the current one last."""
    files, folder = _folder(spark, f"{path}/{VERSIONS}")
    if not files.exists(folder):
        return []
    names = (status.getPath().getName() for status in files.listStatus(folder))
    return sorted(name for name in names if not name.startswith("."))


def _version(spark: SparkSession, path: str, version: str | None = None) -> dict | None:
    name = version or next(reversed(versions(spark, path)), None)
    if name is None:
        return None
    files, file = _folder(spark, f"{path}/{VERSIONS}/{name}")
    stream = files.open(file)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def publish_version(spark: SparkSession, path: str, data: list[str], note: dict | None = None) -> str:
    """Make ``data`` (files or folders, relative to the table) the table's current version.

    ``note`` is kept with the version, such as which input it reflects.
    """
    number = int(next(reversed(versions(spark, path)), "0").split("-")[0]) + 1
    name = f"{number:010d}-{uuid.uuid4().hex[:8]}"
    files, unfinished = _folder(spark, f"{path}/{VERSIONS}/.{name}")
    stream = files.create(unfinished, False)
    try:
        stream.write(bytearray(json.dumps({"data": data, "note": note or {}}).encode()))
    finally:
        stream.close()
    files.rename(unfinished, _folder(spark, f"{path}/{VERSIONS}/{name}")[1])
    return name


def write_data(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as new data of the table at ``path``, not yet part of any version."""
    name = f"data-{uuid.uuid4().hex}"
    df.write.partitionBy(*partition_by or []).parquet(f"{path}/{name}")
    return name


def version_data(spark: SparkSession, path: str, version: str | None = None) -> list[str]:
    """Files and folders of a version, relative to the table."""
    found = _version(spark, path, version)
    return found["data"] if found else []


def version_note(spark: SparkSession, path: str, version: str | None = None) -> dict:
    found = _version(spark, path, version)
    return found["note"] if found else {}


def read_stored(spark: SparkSession, path: str, version: str | None = None) -> DataFrame:
    """The table at ``path`` in its current or a given version; later versions don't change what was read."""
    return spark.read.parquet(*(f"{path}/{name}" for name in version_data(spark, path, version)))


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None, note: dict | None = None) -> DataFrame:
    """Store ``df`` as the table's new version and return the stored rows.

    Reading the stored copy back cuts the lineage, so callers and later jobs
    work from materialized rows rather than re-running the plan.
    """
    spark = df.sparkSession
    data = write_data(df, path, partition_by)
    publish_version(spark, path, [data], note)
    if partition_by:
        return spark.read.parquet(f"{path}/{data}")
    # The schema is known: skip inferring it from the files again.
    stored = T.StructType([T.StructField(f.name, f.dataType, True, f.metadata) for f in df.schema.fields])
    return spark.read.schema(stored).parquet(f"{path}/{data}")


def append_table(df: DataFrame, path: str, partition_by: list[str] | None = None, note: dict | None = None) -> None:
    """Add the rows of ``df`` to the table at ``path`` (created on first use)."""
    data = write_data(df, path, partition_by)
    publish_version(df.sparkSession, path, [*version_data(df.sparkSession, path), data], note)


def table_exists(spark: SparkSession, path: str) -> bool:
    return bool(versions(spark, path))


def remove_file(spark: SparkSession, path: str) -> None:
    """Delete one file that the calling job has written itself."""
    files, file = _folder(spark, path)
    files.delete(file, False)


def folder_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds plain Parquet files, as streams write them."""
    try:
        spark.read.parquet(path).schema
        return True
    except Exception as exc:
        if ("PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc)
                or "UNABLE_TO_INFER_SCHEMA" in str(exc)):
            return False
        raise


def replace_tables(outputs: dict[str, tuple[DataFrame, str]], max_parallel: int = 8) -> dict[str, DataFrame]:
    """Write several independent tables at once; returns the stored tables by name.

    Each write is its own Spark job; submitting them from a few threads lets
    the scheduler overlap their stages instead of running them one by one.
    """
    with ThreadPoolExecutor(max_workers=max_parallel) as pool:
        futures = {name: pool.submit(replace_table, df, path) for name, (df, path) in outputs.items()}
        return {name: f.result() for name, f in futures.items()}
