"""Readers for the raw CRM tables.

Tables live as ``<data_dir>/<name>.parquet`` (a file or a folder of part files). Every
reader applies the declared schema so that Catalyst sees fixed types, prunes columns and
pushes filters into the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from .schemas import RAW_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(data_dir, name))


@dataclass(frozen=True)
class CrmSources:
    """The five raw CRM tables, read lazily with their declared schemas."""

    accounts: DataFrame
    subscriptions: DataFrame
    churn_events: DataFrame
    feature_usage: DataFrame
    support_tickets: DataFrame


def read_sources(spark: SparkSession, data_dir: str) -> CrmSources:
    """Bind the five raw CRM tables under ``data_dir``."""
    return CrmSources(
        accounts=read_raw(spark, data_dir, "crm_accounts"),
        subscriptions=read_raw(spark, data_dir, "crm_subscriptions"),
        churn_events=read_raw(spark, data_dir, "crm_churn_events"),
        feature_usage=read_raw(spark, data_dir, "crm_feature_usage"),
        support_tickets=read_raw(spark, data_dir, "crm_support_tickets"),
    )
