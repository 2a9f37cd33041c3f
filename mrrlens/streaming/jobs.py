"""Streaming versions of usage staging, ticket rule topics and monthly support metrics.

Each ``run_*`` function starts (or resumes) a query on ``checkpoint`` and processes
everything available (``availableNow``); a long-running deployment passes another
trigger. Each ``stream_*`` function runs a fresh query over a data folder and returns
the published result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import staging, support, ticket_rules
from ..session import new_run_folder
from ..sources import RAW_SCHEMAS, latest_version, publish_table, read_raw, read_table
from .common import latest_per_key, read_raw_stream, state_for, write_batch_partition

_USAGE_VALUES = [c for c in staging.FEATURE_USAGE_COLUMNS if c != "usage_id"]


def usage_staging_query(raw_usage: DataFrame) -> DataFrame:
    """Per usage id: how many raw rows carry it so far, and its row (streaming aggregate).

    The state holds one entry per id; without a watermark no id ever expires, so a
    repeat arriving arbitrarily late still retracts the id.
    """
    return (raw_usage.where(F.col("usage_id").isNotNull())
            .groupBy("usage_id")
            .agg(F.count(F.lit(1)).alias("copies"), F.first(F.struct(*_USAGE_VALUES)).alias("row")))


def run_usage_staging(spark: SparkSession, data_dir: str, checkpoint: str, changelog: str,
                      trigger: dict | None = None, max_files_per_trigger: int | None = None):
    """Maintain the id-count state and append each batch's changed ids to a changelog."""
    raw = read_raw_stream(spark, data_dir, "crm_feature_usage", max_files_per_trigger)
    with state_for(spark, read_raw(spark, data_dir, "crm_feature_usage").count()):
        query = (usage_staging_query(raw).writeStream.outputMode("update")
                 .option("checkpointLocation", checkpoint)
                 .foreachBatch(lambda df, batch_id: write_batch_partition(df, changelog, batch_id))
                 .trigger(**(trigger or {"availableNow": True})).start())
    query.awaitTermination()
    return query


def staged_usage_from_changelog(spark: SparkSession, changelog: str) -> DataFrame:
    """Current staged usage: ids whose latest count is exactly one, with their row."""
    changes = usage_staging_query(spark.createDataFrame([], RAW_SCHEMAS["crm_feature_usage"])).schema
    latest = latest_per_key(spark.read.schema(changes.add("batch_id", "long")).parquet(changelog), ["usage_id"])
    return latest.where(F.col("copies") == 1).select("usage_id", *[F.col(f"row.{c}").alias(c)
                                                                   for c in _USAGE_VALUES])


def stream_usage_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage feature usage from a stream of raw rows; return the current staged table."""
    run = new_run_folder(spark, "stream_usage_staging")
    run_usage_staging(spark, data_dir, f"{run}/checkpoint", f"{run}/changelog")
    return staged_usage_from_changelog(spark, f"{run}/changelog")


RULE_TOPIC_COLUMNS = ["ticket_id", *ticket_rules.RULE_PROB_COLUMNS, "weak_label", "weak_confidence"]


def ticket_rule_topics_query(raw_tickets: DataFrame) -> DataFrame:
    """Stateless scoring of each arriving ticket with the keyword rules."""
    staged = staging.stage_support_tickets(raw_tickets).where(F.col("ticket_id").isNotNull())
    return ticket_rules.weak_labels(ticket_rules.rule_scores(staged)).select(*RULE_TOPIC_COLUMNS)


def run_ticket_rule_topics(spark: SparkSession, data_dir: str, checkpoint: str, output: str,
                           trigger: dict | None = None, max_files_per_trigger: int | None = None):
    """Append each scored ticket once to a Parquet table (exactly-once file sink)."""
    raw = read_raw_stream(spark, data_dir, "crm_support_tickets", max_files_per_trigger)
    query = (ticket_rule_topics_query(raw).writeStream.outputMode("append").format("parquet")
             .option("checkpointLocation", checkpoint).option("path", output)
             .trigger(**(trigger or {"availableNow": True})).start())
    query.awaitTermination()
    return query


def stream_ticket_rule_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score tickets with the rules as they arrive; return the output table."""
    run = new_run_folder(spark, "stream_ticket_rule_topics")
    run_ticket_rule_topics(spark, data_dir, f"{run}/checkpoint", f"{run}/output")
    return spark.read.parquet(f"{run}/output")


_ACCOUNT_MONTH_KEYS = ["ticket_month", "account_id"]


def run_monthly_support_metrics(spark: SparkSession, data_dir: str, checkpoint: str, changelog: str,
                                published: str, trigger: dict | None = None,
                                max_files_per_trigger: int | None = None):
    """Keep additive (month, account) measures as streaming state and republish months.

    Each batch emits the updated (month, account) rows, which are written to a
    changelog partitioned by month and batch. Only the months the batch touched are
    recomputed (their changelog partitions are pruned in, newest row per account); the
    other months are carried over from the previously published version, and the
    whole monthly table is published as a new committed version. No watermark: a late
    ticket updates its month whenever it arrives. A replayed batch rewrites its own
    partitions and republishes the same months, so replays are harmless.
    """
    raw = read_raw_stream(spark, data_dir, "crm_support_tickets", max_files_per_trigger)
    account_months = support.support_account_months(staging.stage_support_tickets(raw))

    def publish(df: DataFrame, batch_id: int) -> None:
        session = df.sparkSession
        df = df.persist()
        months = [r["ticket_month"] for r in df.select("ticket_month").distinct().collect()]
        if not months:
            df.unpersist()
            return
        (df.withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("ticket_month", "batch_id").parquet(changelog))
        df.unpersist()
        known = [m for m in months if m is not None]
        touched = F.col("ticket_month").isin(known) if known else F.lit(False)
        if None in months:
            touched = touched | F.col("ticket_month").isNull()
        touched = F.coalesce(touched, F.lit(False))
        history = session.read.parquet(changelog).where(touched)
        fresh = support.monthly_support_from_account_months(latest_per_key(history, _ACCOUNT_MONTH_KEYS))
        try:
            previous = read_table(session, published, "monthly_support_metrics").where(~touched)
            fresh = previous.unionByName(fresh)
        except FileNotFoundError:
            pass
        publish_table(fresh, published, "monthly_support_metrics")

    query = (account_months.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
             .foreachBatch(publish).trigger(**(trigger or {"availableNow": True})).start())
    query.awaitTermination()
    return query


def stream_monthly_support_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain monthly support measures from a ticket stream; return the current table.

    Without any ticket nothing is published, and the result is an empty table.
    """
    run = new_run_folder(spark, "stream_monthly_support_metrics")
    run_monthly_support_metrics(spark, data_dir, f"{run}/checkpoint", f"{run}/changelog", f"{run}/published")
    if latest_version(spark, f"{run}/published", "monthly_support_metrics") is None:
        return support.monthly_support_metrics(staging.stage_support_tickets(read_raw(spark, data_dir, "crm_support_tickets"))).limit(0)
    return read_table(spark, f"{run}/published", "monthly_support_metrics")
