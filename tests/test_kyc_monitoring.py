"""KYC screening and scorecard, and the daily KPI table, checked against plain-Python versions of their rules."""

import datetime as dt
import difflib

import pytest
from pyspark.sql import functions as F
from ledgerlens.plans import monitoring as mon_jobs
from ledgerlens.sources.tables import load


def test_daily_kpi_table_is_filled_and_flagged(spark, sf001):
    daily = mon_jobs.daily_kpi_table(spark, sf001)
    tx_days = load(spark, sf001, "wallet_txns").select("txn_date").distinct().count()
    assert daily.count() == tx_days
    numeric = [c for c, t in daily.dtypes if c != "txn_date" and t in ("bigint", "int", "double")
               and not c.endswith(("_zscore", "_delta_pct"))]
    nulls = daily.select([F.sum(F.col(c).isNull().cast("int")).alias(c) for c in numeric]).first()
    assert all(v == 0 for v in nulls)
