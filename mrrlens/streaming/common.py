"""Shared pieces of the streaming jobs: sources, triggers and changelog tables."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import RECOMMENDED_CONF
from ..sources import RAW_SCHEMAS

#: A partition of the state is meant for about so many keys.
KEYS_PER_PARTITION = 500_000
_PARTITIONS, _STORE = "spark.sql.shuffle.partitions", "spark.sql.streaming.stateStore.providerClass"


@contextmanager
def state_for(spark: SparkSession, keys: int) -> Iterator[None]:
    """Start a query in this context to give it a state outside the heap, in partitions for ``keys`` keys.

    A query keeps the settings of its first start in its checkpoint, so the number of partitions
    can't grow later; it is never less than the session's.
    """
    before = {name: spark.conf.get(name) for name in (_PARTITIONS, _STORE)}
    spark.conf.set(_PARTITIONS, str(max(int(before[_PARTITIONS]), -(-keys // KEYS_PER_PARTITION))))
    spark.conf.set(_STORE, RECOMMENDED_CONF[_STORE])
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def read_raw_stream(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None,
                    ) -> DataFrame:
    """Stream the files of raw table ``name`` under ``data_dir`` with its declared schema.

    Both layouts are accepted: a folder ``<name>.parquet/`` of part files that keeps
    receiving files, or a single file ``<name>.parquet`` in ``data_dir``.
    """
    reader = spark.readStream.schema(RAW_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{data_dir.rstrip('/')}/{name}.parquet")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(path) and fs.getFileStatus(path).isDirectory():
        return reader.parquet(path.toString())
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


def write_batch_partition(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows as partition ``batch_id`` of a changelog table.

    Overwriting just that partition makes a replayed batch replace its own earlier
    attempt, so the changelog holds every batch exactly once.
    """
    (df.withColumn("batch_id", F.lit(batch_id).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(path))


def latest_per_key(changelog: DataFrame, keys: list[str]) -> DataFrame:
    """Newest changelog row per key (by batch), without the batch column."""
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return (changelog.withColumn("_rank", F.row_number().over(w))
            .where(F.col("_rank") == 1).drop("_rank", "batch_id"))
