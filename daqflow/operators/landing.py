"""Landing: framing check, repeat removal, the data/metadata split.

``valid_packets`` is the clean packet table every other job builds on: rows
whose start byte marks a packet, one row per packet key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.constants import BASE_PACKET_BYTES, CH_DATA, META_TYPES, PACKET_START, payload_label

PACKET_KEY = ["recording_id", "system_id", "channel", "payload_type", "packet_id"]
DATA_KEY = ["recording_id", "system_id", "channel", "packet_id"]
LANDED_COLUMNS = [
    "recording_id",
    "system_id",
    "channel",
    "payload_type",
    "packet_id",
    "payload_size",
    "payload",
    "landed_at",
]


def well_framed(raw: DataFrame) -> DataFrame:
    return raw.filter(F.col("packet_type") == PACKET_START)


def quarantine(raw: DataFrame) -> DataFrame:
    """Rows whose start byte does not mark a packet (null start bytes included)."""
    return raw.filter(~F.coalesce(F.col("packet_type") == PACKET_START, F.lit(False)))


def dedup_packets(framed: DataFrame) -> DataFrame:
    """One row per packet key: the copy that landed first, then the smallest payload.

    Payload rows are shuffled once, hash-partitioned on the packet key (it
    includes the packet counter, so it spreads evenly however large a recording
    is), and never sorted:

    * copies per packet key are counted with a hash aggregate over the narrow
      key columns only;
    * rows whose key occurs once (nearly all) pass through a shuffled hash join
      with those counts;
    * only the rows of repeated keys are reduced to their best copy by an
      aggregate.

    Both branches read the same payload shuffle (the exchange is reused), and
    each group is one packet key, so no group grows with a hot recording.
    """
    part = framed.repartition(*DATA_KEY)
    copies = part.groupBy(*PACKET_KEY).agg(F.count(F.lit(1)).alias("__copies"))
    tagged = part.join(copies.hint("shuffle_hash"), PACKET_KEY)
    single = tagged.filter(F.col("__copies") == 1).select(*PACKET_KEY, "payload_size", "payload", "landed_at")
    best = F.min(F.struct("landed_at", "payload", "payload_size")).alias("best")
    repeated = (
        tagged.filter(F.col("__copies") > 1)
        .groupBy(*PACKET_KEY)
        .agg(best)
        .select(
            *PACKET_KEY,
            F.col("best.payload_size").alias("payload_size"),
            F.col("best.payload").alias("payload"),
            F.col("best.landed_at").alias("landed_at"),
        )
    )
    return single.unionByName(repeated)


def with_landing_flags(df: DataFrame) -> DataFrame:
    return df.select(
        *LANDED_COLUMNS,
        (F.octet_length("payload") < F.col("payload_size")).alias("truncated"),
        payload_label(F.col("payload_type")).alias("payload_label"),
    )


def land_packets(raw: DataFrame) -> DataFrame:
    """Valid packets: well framed, repeats dropped, plus ``truncated`` and ``payload_label``."""
    return with_landing_flags(dedup_packets(well_framed(raw)))


def data_packets(valid: DataFrame) -> DataFrame:
    return valid.filter(F.col("payload_type") == CH_DATA)


def meta_packets(valid: DataFrame) -> DataFrame:
    return valid.filter(F.col("payload_type").isin(*META_TYPES))


def framing_errors(raw: DataFrame) -> DataFrame:
    """Per recording: count, payload bytes and first landing of badly framed rows."""
    return (
        quarantine(raw)
        .groupBy("recording_id")
        .agg(
            F.count(F.lit(1)).alias("bad_rows"),
            F.coalesce(F.sum(F.octet_length("payload")), F.lit(0)).cast("bigint").alias("bad_bytes"),
            F.min("landed_at").alias("first_landed_at"),
        )
    )


def duplicate_packets(raw: DataFrame) -> DataFrame:
    """Packet keys that landed more than once, with copy count and agreement."""
    agg = (
        well_framed(raw)
        .groupBy(*PACKET_KEY)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min(F.struct("payload", "payload_size")).alias("lo"),
            F.max(F.struct("payload", "payload_size")).alias("hi"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
        )
        .filter(F.col("copies") >= 2)
    )
    return agg.select(
        *PACKET_KEY, "copies", (F.col("lo") == F.col("hi")).alias("identical"), "first_landed_at", "last_landed_at"
    )


def packet_mix(valid: DataFrame) -> DataFrame:
    """Packets and bytes by payload type per recording."""
    return (
        valid.groupBy("recording_id", "payload_type")
        .agg(
            F.count(F.lit(1)).alias("packets"),
            F.sum(F.col("payload_size") + BASE_PACKET_BYTES).alias("bytes"),
        )
        .select(
            "recording_id",
            "payload_type",
            payload_label(F.col("payload_type")).alias("payload_label"),
            (F.col("payload_type") == CH_DATA).alias("is_data"),
            "packets",
            "bytes",
        )
    )
