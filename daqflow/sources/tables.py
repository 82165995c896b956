"""Declared schemas of the landed tables, and readers that use them.

Reading with a declared schema (never inferred) keeps a landing folder that
gains new files readable by batch and streaming jobs alike, and lets the
Parquet scan prune columns and push filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PACKETS_SCHEMA = T.StructType(
    [
        T.StructField("recording_id", T.StringType()),
        T.StructField("packet_type", T.IntegerType()),
        T.StructField("payload_type", T.IntegerType()),
        T.StructField("system_id", T.IntegerType()),
        T.StructField("channel", T.IntegerType()),
        T.StructField("payload_size", T.LongType()),
        T.StructField("packet_id", T.LongType()),
        T.StructField("payload", T.BinaryType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

RECORDING_FILES_SCHEMA = T.StructType(
    [
        T.StructField("recording_id", T.StringType()),
        T.StructField("system_id", T.IntegerType()),
        T.StructField("file_path", T.StringType()),
        T.StructField("stream_byte", T.IntegerType()),
        T.StructField("file_bytes", T.LongType()),
        T.StructField("box_serial", T.StringType()),
        T.StructField("site", T.StringType()),
        T.StructField("opened_at", T.TimestampType()),
        T.StructField("closed_at", T.TimestampType()),
    ]
)

RAW_PACKET_SCHEMA = T.StructType(
    [T.StructField("recording_id", T.StringType()), T.StructField("raw", T.BinaryType())]
)

SAMPLE_OVERRIDES_SCHEMA = T.StructType(
    [
        T.StructField("override_id", T.LongType()),
        T.StructField("recording_id", T.StringType()),
        T.StructField("system_id", T.IntegerType()),
        T.StructField("channel", T.IntegerType()),
        T.StructField("packet_id", T.LongType()),
        T.StructField("samples", T.ArrayType(T.IntegerType())),
        T.StructField("reason", T.StringType()),
    ]
)

RAW_FILES_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("content", T.BinaryType()),
    ]
)

SCHEMAS = {
    "packets": PACKETS_SCHEMA,
    "recording_files": RECORDING_FILES_SCHEMA,
    "header_packets": RAW_PACKET_SCHEMA,
    "footer_packets": RAW_PACKET_SCHEMA,
    "sample_overrides": SAMPLE_OVERRIDES_SCHEMA,
    "raw_files": RAW_FILES_SCHEMA,
}


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one landed table (``name`` as in SCHEMAS) from a Parquet path."""
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def read_packets(spark: SparkSession, path: str) -> DataFrame:
    """Raw packet rows as they landed (framing errors and repeats included)."""
    return read_table(spark, path, "packets")


def table_path(base: str, name: str) -> str:
    """Path of table ``name`` inside a folder holding one ``<name>.parquet`` per table."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_from(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` from a folder of ``<name>.parquet`` tables."""
    return read_table(spark, table_path(base, name), name)
