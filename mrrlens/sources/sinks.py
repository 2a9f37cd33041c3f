"""Publishing tables so that readers only ever see complete versions.

A published table is a folder ``<root>/<name>/`` holding one sub-folder per version
(``v0000000001`` and so on). A version becomes visible when Spark commits it, which
writes the ``_SUCCESS`` marker; readers take the newest committed version. A job
stopped mid-write leaves an uncommitted folder that no reader picks, so every table is
either fully old or fully new, never partial or doubled, on HDFS and object stores
alike. Old versions are kept for roll-back; pruning them is left to the data team's
retention policy.
"""

from __future__ import annotations

from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def committed_versions(spark: SparkSession, root: str, name: str) -> list[str]:
    """Committed version folders of a published table, oldest first."""
    fs, base = _fs_and_path(spark, f"{root.rstrip('/')}/{name}")
    if not fs.exists(base):
        return []
    out = []
    for status in fs.listStatus(base):
        child = status.getPath()
        if status.isDirectory() and child.getName().startswith("v") and \
                fs.exists(child.suffix("/_SUCCESS")):
            out.append(child.toString())
    return sorted(out)


def latest_version(spark: SparkSession, root: str, name: str) -> str | None:
    versions = committed_versions(spark, root, name)
    return versions[-1] if versions else None


def _claim_version(spark: SparkSession, table: str) -> str:
    """The next version number, claimed with a marker file that only one writer can create."""
    fs, base = _fs_and_path(spark, table)
    names = [s.getPath().getName() for s in fs.listStatus(base)] if fs.exists(base) else []
    number = max((int(n.strip("_v")) for n in names if n.strip("_v").isdigit()), default=0)
    while True:
        number += 1
        marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{table}/_v{number:010d}")
        try:
            fs.create(marker, False).close()
            return f"v{number:010d}"
        except Py4JJavaError:
            if not fs.exists(marker):
                raise


def publish_table(df: DataFrame, root: str, name: str, partition_by: Sequence[str] = (),
                  cluster_by: Sequence[str] = ()) -> str:
    """Write ``df`` as a new version of table ``name`` and return the version path.

    ``cluster_by`` range-partitions and sorts rows on those columns before writing, so
    each file covers a narrow slice of them and Parquet min/max statistics let
    filtered reads skip most files.
    """
    table = f"{root.rstrip('/')}/{name}"
    path = f"{table}/{_claim_version(df.sparkSession, table)}"
    out = df
    if cluster_by:
        out = out.repartitionByRange(*cluster_by).sortWithinPartitions(*cluster_by)
    writer = out.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the newest committed version of a published table."""
    path = latest_version(spark, root, name)
    if path is None:
        raise FileNotFoundError(f"no committed version of {name} under {root}")
    return spark.read.parquet(path)


def materialize(df: DataFrame, name: str, kind: str, root: str | None = None) -> DataFrame:
    """Publish a model as a temporary view or as a fully rebuilt table.

    Returns the DataFrame later models should read: the view itself, or the freshly
    written table (so downstream work starts from stored rows, not from lineage).
    """
    if kind == "view":
        df.createOrReplaceTempView(name)
        return df
    if kind == "table":
        if root is None:
            raise ValueError("a table needs a root folder")
        return df.sparkSession.read.parquet(publish_table(df, root, name))
    raise ValueError(f"unknown kind {kind!r}")
