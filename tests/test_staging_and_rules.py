"""Staging edge cases and the keyword rules on worked tickets."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from mrrlens.operators import staging
from mrrlens.plans import catalog
from mrrlens.sources.schemas import RAW_SCHEMAS

from .rows import tickets


def test_repeated_usage_ids_are_dropped_entirely(spark):
    rows = [("U1", "S1", None, "f", 1, 1, 0, False), ("U1", "S1", None, "f", 1, 1, 0, False),
            ("U2", "S1", None, "g", 1, 1, 0, False), (None, "S1", None, "h", 1, 1, 0, False),
            ("u2", "S2", None, "g", 2, 2, 0, True), ("U3", "S3", None, "k", 1, 5, 0, None),
            ("U3", "S4", None, "k", 9, 9, 1, None)]
    raw = spark.createDataFrame(rows, RAW_SCHEMAS["crm_feature_usage"])
    assert sorted(r.usage_id for r in staging.stage_feature_usage(raw).collect()) == ["U2", "u2"]


def test_ticket_times_parse_as_utc_and_bad_text_is_null(spark):
    # made-up time texts, including unreadable ones
    texts = ["2024-03-05 10:11:12", "2024-03-05T10:11:12Z", "", None, "2024-13-40 99:99:99",
             "yesterday", "2024-03-05T10:11:12+02:00", "2024-03-05T10:11:12", "2024-03-05 10:11:12Z", " 2024-03-05 10:11:12"]
    raw = tickets(spark, [(f"T{i}", "A", t, None, False, "low", "s", "b") for i, t in enumerate(texts)])
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = {r.ticket_id: r.submitted_at for r in staging.stage_support_tickets(raw)
               .select("ticket_id", F.date_format("submitted_at", "yyyy-MM-dd HH:mm:ss", ).alias("submitted_at"))
               .collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    utc = {r.ticket_id: r.s for r in staging.stage_support_tickets(raw)
           .select("ticket_id", F.col("submitted_at").cast("string").alias("s")).collect()}
    assert utc["T0"] == utc["T1"] == "2024-03-05 10:11:12"
    assert got["T0"] == "2024-03-05 05:11:12"
    assert all(utc[f"T{i}"] is None for i in range(2, len(texts)))


def test_unparsable_times_are_counted(spark):
    raw = tickets(spark, [("T1", "A", "bad", None, False, "low", "s", "b"),
                          ("T2", "A", "", None, False, "low", "s", "b")])
    r = staging.unparsable_ticket_times(raw).first()
    assert r.unparsable_submitted_at == 1 and r.unparsable_closed_at == 0


# made-up tickets for the test, each scoring one topic; the scores are worked out from the lexicon's weights
WORKED = [
    ("T1", "Refund for double charge", "The receipt lists the annual fee twice.",
     "Billing and Payment", 0.4 + 0.4 + 0.6 + 0.6),
    ("T2", "Webhook delivery", "Our integration stopped, the log shows a timeout.",
     "Technical Issue", 0.3 * 1.4 + 0.7 + 3 * 0.7),
    ("T3", "Tutorial wanted for workflow", "A short guide with an example would be enough.",
     "Product Usage", 0.4 + 0.4 + 0.6 + 0.6),
    ("T4", "Locked out", "The tenant has no seat left and my role changed.",  # "no" turns the seat
     "Account and Access", 0.3 + 0.7 - 0.35 + 0.7),
    ("T5", "A suggestion", "We hate the cluttered menu, please review it.", "General Feedback", 0.3 + 0.7 + 0.7),
    ("T6", "Tax and renewal question", "We cannot find the vat on any document.", "Billing and Payment", 0.4 + 0.4 - 0.3),
    ("T7", "Export stopped working", "I figured it out myself.", "Product Usage", 0.4 - 0.3),
    ("T8", "Page unresponsive", "It ends with exception 502.", "Technical Issue", 3 * 0.3 * 1.4 + 0.7 + 3 * 0.7 + 3 * 0.7),
]


def _ticket_frame(spark, rows):
    return spark.createDataFrame(rows, "ticket_id string, subject string, body string")


def test_staged_usage_keeps_its_partitions(spark, small_dir):
    staged = catalog.stage_feature_usage(spark, small_dir)
    assert staged.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
