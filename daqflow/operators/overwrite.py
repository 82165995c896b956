"""Sample overrides: write replacement samples into channel packets.

Overrides are reduced to one per packet (the largest override id) with an
aggregate, joined to the channel packets on the packet key, and re-encoded by
an Arrow UDF that keeps the 12-byte header and the packing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.bytes import trunc_div
from ..functions.codec import decode_samples, encode_samples
from ..functions.constants import CH_DATA, NO_ERROR
from .decode import decode, has_samples
from .landing import DATA_KEY, data_packets


def latest_overrides(overrides: DataFrame) -> DataFrame:
    """One override per packet key: the one with the largest override id."""
    g = overrides.groupBy(*DATA_KEY).agg(F.max_by(F.struct("override_id", "samples"), "override_id").alias("o"))
    return g.select(*DATA_KEY, F.col("o.override_id").alias("override_id"), F.col("o.samples").alias("samples"))


def overwrite_samples(valid: DataFrame, overrides: DataFrame) -> DataFrame:
    """Matched channel packets with their payload rewritten; ``replaced`` counts samples."""
    o = latest_overrides(overrides)
    j = data_packets(valid).select(*DATA_KEY, "payload").join(o, DATA_KEY)
    enc = encode_samples(F.col("payload"), F.col("samples"))
    return j.select(*DATA_KEY, "override_id", enc.alias("e")).select(
        *DATA_KEY, "override_id", F.col("e.payload").alias("payload"), F.col("e.replaced").alias("replaced")
    )


def unmatched_overrides(valid: DataFrame, overrides: DataFrame) -> DataFrame:
    """Overrides that name no existing channel packet."""
    return overrides.join(data_packets(valid).select(*DATA_KEY), DATA_KEY, "left_anti")


def apply_overrides(valid: DataFrame, overrides: DataFrame) -> DataFrame:
    """The valid packet table with rewritten payloads upserted by packet key."""
    new = overwrite_samples(valid, overrides).select(
        *DATA_KEY, F.lit(CH_DATA).alias("payload_type"), F.col("payload").alias("__new")
    )
    j = valid.join(new, [*DATA_KEY, "payload_type"], "left")
    cols = [F.coalesce(F.col("__new"), F.col("payload")).alias("payload") if c == "payload" else F.col(c) for c in valid.columns]
    return j.select(*cols)


def overwrite_roundtrip(valid: DataFrame) -> DataFrame:
    """Write inverted samples into every channel packet, decode them again and tell whether they survived (``ok``).

    16-bit packing keeps multiples of 256. Packets whose header reports an error must stay as they are.
    """
    before = decode(data_packets(valid))
    inverted = F.transform("samples", lambda s: -1 - s)
    written = before.withColumn("inverted", inverted).withColumn("new", encode_samples("payload", "inverted"))
    again = written.withColumn("again", F.when(has_samples(zero_filled=False), decode_samples("new.payload")))

    kept = F.when(F.col("pack") == 2, F.transform("inverted", lambda x: (trunc_div(x, 256) * 256).cast("int"))).otherwise(F.col("inverted"))
    expected = F.when(F.col("info_error") == NO_ERROR, kept).otherwise(F.col("samples"))
    width = F.when(F.col("pack") == 0, 4).when(F.col("pack") == 1, 3).otherwise(2)
    behind = F.lit(13) + F.coalesce(width * F.col("new.replaced"), F.lit(0))
    rest = lambda payload: F.struct(F.octet_length(payload), F.substring(payload, 1, 12), F.substring(payload, behind, F.octet_length(payload)))
    ok = F.col("again").eqNullSafe(expected) & (rest(F.col("payload")) == rest(F.col("new.payload")))
    return again.select(*DATA_KEY, "pack", F.col("new.replaced").alias("replaced"), F.col("again").alias("samples"), ok.alias("ok"))
