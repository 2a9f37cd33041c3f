"""Publishing, builds and streaming jobs."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from mrrlens.plans import builds, catalog
from mrrlens.sources import RAW_SCHEMAS, committed_versions, publish_table, read_table
from mrrlens.streaming import common, jobs


def test_uncommitted_versions_are_ignored(spark, scratch_dir):
    df = spark.range(5)
    first = publish_table(df, scratch_dir, "t")
    # a stopped rewrite: a version folder without Spark's commit marker
    os.makedirs(f"{scratch_dir}/t/vz-unfinished")
    assert read_table(spark, scratch_dir, "t").count() == 5
    publish_table(spark.range(7), scratch_dir, "t")
    assert read_table(spark, scratch_dir, "t").count() == 7
    assert len(committed_versions(spark, scratch_dir, "t")) == 2 and first.endswith(
        committed_versions(spark, scratch_dir, "t")[0].rsplit("/", 1)[-1])


def test_model_build_counts_equal_queries(spark, small_dir, scratch_dir):
    rows = {r.model: (r.kind, r.row_count) for r in builds.crm_model_build(spark, small_dir, scratch_dir).collect()}
    assert len(rows) == 22
    for name in ("monthly_mrr", "mrr_by_segments", "conversion_metrics", "customer_churn_analysis",
                 "monthly_churn_metrics", "retention_metrics", "stg_feature_usage"):
        query = name.replace("stg_", "stage_")
        assert rows[name][1] == getattr(catalog, query)(spark, small_dir).count()
    assert rows["stg_accounts"][0] == "view" and rows["monthly_mrr"][0] == "table"


def test_ingest_reports_raw_and_staged_rows(spark, small_dir, scratch_dir):
    rows = {r.table_name: (r.raw_rows, r.staged_rows) for r in builds.crm_source_ingest(spark, small_dir, scratch_dir).collect()}
    assert rows["stg_feature_usage"][1] < rows["stg_feature_usage"][0]
    assert all(a == b for n, (a, b) in rows.items() if n != "stg_feature_usage")
    again = {r.table_name: r.staged_rows for r in builds.crm_source_ingest(spark, small_dir, scratch_dir).collect()}
    assert again == {n: b for n, (_, b) in rows.items()}


def test_churn_profile_is_written_clustered(spark, small_dir, scratch_dir):
    out = builds.churn_analysis_publish(spark, small_dir, scratch_dir)
    expected = catalog.customer_churn_analysis(spark, small_dir)
    assert out.exceptAll(expected).count() == 0 and expected.exceptAll(out).count() == 0
    path = committed_versions(spark, scratch_dir, "customer_churn_analysis")[-1].replace("file:", "")
    for f in (p for p in os.listdir(path) if p.endswith(".parquet")):
        flags = pq.read_table(os.path.join(path, f), columns=["customer_churn_flag", "plan_tier"]).to_pylist()
        keys = [(r["customer_churn_flag"] is not None, r["customer_churn_flag"], r["plan_tier"] or "") for r in flags]
        assert keys == sorted(keys)


def _split_copy(spark, src_dir, table, dst_dir, parts, order_col):
    # the same rows, spread over several files in a shuffled order, to stream one file per batch
    df = spark.read.parquet(f"{src_dir}/{table}.parquet").orderBy(F.xxhash64(order_col))
    df.repartition(parts).write.parquet(f"{dst_dir}/{table}.parquet")


def test_usage_staging_stream_retracts_late_repeats(spark, small_dir, scratch_dir):
    _split_copy(spark, small_dir, "crm_feature_usage", scratch_dir, 4, "usage_id")
    run = f"{scratch_dir}/run"
    jobs.run_usage_staging(spark, scratch_dir, f"{run}/cp", f"{run}/log", max_files_per_trigger=1)
    got = jobs.staged_usage_from_changelog(spark, f"{run}/log")
    want = catalog.stage_feature_usage(spark, small_dir)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert spark.read.parquet(f"{run}/log").select("batch_id").distinct().count() >= 2
    # a restart with nothing new changes nothing
    jobs.run_usage_staging(spark, scratch_dir, f"{run}/cp", f"{run}/log", max_files_per_trigger=1)
    assert jobs.staged_usage_from_changelog(spark, f"{run}/log").count() == want.count()


def test_rule_topic_stream_appends_each_ticket_once(spark, small_dir, scratch_dir):
    _split_copy(spark, small_dir, "crm_support_tickets", scratch_dir, 3, "ticket_id")
    run = f"{scratch_dir}/run"
    jobs.run_ticket_rule_topics(spark, scratch_dir, f"{run}/cp", f"{run}/out", max_files_per_trigger=1)
    jobs.run_ticket_rule_topics(spark, scratch_dir, f"{run}/cp", f"{run}/out", max_files_per_trigger=1)
    got = spark.read.parquet(f"{run}/out")
    want = catalog.rule_scores(spark, small_dir).join(catalog.weak_labels(spark, small_dir), "ticket_id") \
        .select(*jobs.RULE_TOPIC_COLUMNS)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0


def test_monthly_support_stream_equals_batch(spark, small_dir, scratch_dir):
    _split_copy(spark, small_dir, "crm_support_tickets", scratch_dir, 3, "ticket_id")
    run = f"{scratch_dir}/run"
    jobs.run_monthly_support_metrics(spark, scratch_dir, f"{run}/cp", f"{run}/log", f"{run}/pub",
                                     max_files_per_trigger=1)
    got = read_table(spark, f"{run}/pub", "monthly_support_metrics")
    want = catalog.monthly_support_metrics(spark, small_dir)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert len(committed_versions(spark, f"{run}/pub", "monthly_support_metrics")) >= 2


def test_the_newest_of_quick_rewrites_is_read(spark, scratch_dir):
    for i in range(12):
        publish_table(spark.range(i, i + 1), scratch_dir, "quick")
        assert read_table(spark, scratch_dir, "quick").first().id == i


def test_streams_of_empty_tables_give_empty_tables(spark, scratch_dir):
    for name in ("crm_feature_usage", "crm_support_tickets"):
        spark.createDataFrame([], RAW_SCHEMAS[name]).write.parquet(f"{scratch_dir}/{name}.parquet")
    usage, months = jobs.stream_usage_staging(spark, scratch_dir), jobs.stream_monthly_support_metrics(spark, scratch_dir)
    assert usage.count() == 0 and usage.columns == catalog.stage_feature_usage(spark, scratch_dir).columns
    assert months.count() == 0 and "ticket_month" in months.columns


def test_usage_stream_divides_its_state_by_the_rows(spark, small_dir, scratch_dir, monkeypatch):
    rows = catalog.stage_feature_usage(spark, small_dir).count()
    monkeypatch.setattr(common, "KEYS_PER_PARTITION", rows // 8)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    jobs.run_usage_staging(spark, small_dir, f"{scratch_dir}/cp", f"{scratch_dir}/log")
    assert len([f for f in os.listdir(f"{scratch_dir}/cp/state/0") if f.isdigit()]) >= 8
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
