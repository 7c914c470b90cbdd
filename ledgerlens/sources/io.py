"""Readers and writers for job inputs and outputs."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import require_columns
from ..session import fresh_path, table_path


#: Quotes inside a quoted value are doubled and white space counts, so no text needs another rule.
CSV = {"header": "true", "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_csv(df: DataFrame, path: str) -> str:
    """Write ``df`` as CSV files with a header line, replacing earlier ones; null is nothing between commas, empty text is ``""``."""
    df.write.mode("overwrite").options(**CSV, nullValue="", emptyValue='""').csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """(rows, rejects) of CSV files with a header line.

    A record with a value that doesn't fit its type, or with too few or too many
    fields, is one of the rejects: a column ``record`` with its text. The parsed
    files are stored once, and both tables read from there.
    """
    bad, empty = "_record", uuid.uuid4().hex  # what quoted nothing is read as, to tell it from a null
    read = spark.read.schema(T.StructType([*schema, T.StructField(bad, T.StringType())])).options(
        **CSV, multiLine="true", mode="PERMISSIVE", columnNameOfCorruptRecord=bad, nullValue="", emptyValue=empty)
    stage = fresh_path(spark, "csv")
    read.csv(path).write.parquet(stage)
    parsed = spark.read.parquet(stage)
    columns = [F.when(F.col(f.name) != empty, F.col(f.name)).when(F.col(f.name) == empty, "").alias(f.name)
               if isinstance(f.dataType, T.StringType) else F.col(f.name) for f in schema]
    return parsed.where(F.col(bad).isNull()).select(*columns), parsed.where(F.col(bad).isNotNull()).select(F.col(bad).alias("record"))


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite", partition_by=None) -> str:
    """Write a table, replacing an earlier output at the same path by default."""
    w = df.write.mode(mode).format(fmt)
    if fmt == "csv":
        w = w.option("header", "true")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)
    return path


def write_report(df: DataFrame, path: str) -> str:
    """Write a small report as one JSON file."""
    df.coalesce(1).write.mode("overwrite").json(path)
    return path


def save_and_reload(spark: SparkSession, df: DataFrame, *parts: str, fmt: str = "parquet") -> DataFrame:
    """Write ``df`` as a job table in a folder of its own below the job's location and return the table read back.

    Reading the written table back cuts the lineage, so later steps and
    retries after a lost executor start from stored data. Each run has its
    own folder, so a later run never changes what an earlier one returned.
    """
    path = table_path(spark, *parts, uuid.uuid4().hex)
    write_table(df, path, fmt=fmt)
    return spark.read.format(fmt).load(path)


def stored(df: DataFrame) -> DataFrame:
    """Per-key statistics written once and read back, to be joined to the rows they describe.

    Adaptive execution splits a busy key only if both sides of the join come
    straight from a shuffle; statistics that are still being aggregated do not.
    """
    path = fresh_path(df.sparkSession, "statistics")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


__all__ = ["read_csv", "write_csv", "require_columns", "write_table", "write_report", "save_and_reload", "stored"]


def _committed_versions(spark: SparkSession, table_dir: str) -> list[int]:
    """Version numbers below ``table_dir`` whose write completed (a ``_SUCCESS`` marker exists)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(table_dir)
    fs = root.getFileSystem(conf)
    if not fs.exists(root):
        return []
    out = []
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            out.append(int(name[2:]))
    return sorted(out)


def merge_by_key(spark: SparkSession, incoming: DataFrame, table_dir: str, keys: list[str]) -> DataFrame:
    """Upsert ``incoming`` into a versioned Parquet table keyed by ``keys`` and return the new version.

    Incoming rows replace stored rows with the same key and new keys are
    added; repeated incoming keys keep one row. Each merge writes a complete
    new version ``v=N`` next to the old ones and is committed by Spark's
    ``_SUCCESS`` marker, so readers never see a half-written table and a
    failed merge leaves the previous version current.
    """
    fresh = incoming.dropDuplicates(keys)
    versions = _committed_versions(spark, table_dir)
    if versions:
        current = spark.read.parquet(f"{table_dir}/v={versions[-1]}")
        merged = current.join(fresh.select(*keys), keys, "left_anti").unionByName(fresh)
        nxt = versions[-1] + 1
    else:
        merged, nxt = fresh, 1
    path = f"{table_dir}/v={nxt}"
    write_table(merged.select(*incoming.columns), path)
    return spark.read.parquet(path)


TXN_FIELDS = ("transaction_id", "user_id", "timestamp", "amount", "payment_method", "is_fraud")


def parse_txn_lines(lines: DataFrame) -> DataFrame:
    """Typed transactions from raw CSV lines; ``line_id`` and ``line`` stay.

    Blank lines and header lines are skipped. Missing, empty and unreadable
    fields become null and fields after the sixth are ignored. Times without
    an offset are UTC; the session must be in UTC.
    """
    options = {"quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "true", "ignoreTrailingWhiteSpace": "true", "mode": "PERMISSIVE"}
    fields = F.from_csv("line", ", ".join(f"{c} string" for c in TXN_FIELDS), options)
    rows = lines.where(F.regexp_replace("line", r"\s", "") != "").select("line_id", "line", fields.alias("f"))

    def text(name: str) -> Column:
        value = F.regexp_replace(F.col(f"f.{name}"), r"^\s+|\s+$", "")
        return F.when(value != "", value)

    def read(name: str, pattern: str, kind: str) -> Column:
        return F.when(text(name).rlike(pattern), text(name).try_cast(kind))

    when = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:\d{2})?$"
    return rows.where(F.coalesce(text("transaction_id") != "transaction_id", F.lit(True))).select(
        "line_id", "line", read("transaction_id", r"^\d+$", "bigint").alias("transaction_id"), read("user_id", r"^\d+$", "bigint").alias("user_id"),
        read("timestamp", when, "timestamp").alias("txn_ts"), read("amount", r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$", "double").alias("amount"),
        text("payment_method").alias("payment_method"), F.coalesce((text("is_fraud") == "1").cast("int"), F.lit(0)).alias("is_fraud"))
