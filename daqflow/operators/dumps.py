"""Text dumps for inspection tools: long CSV of volts, and the wide capture layout."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.constants import COUNTS_PER_VOLT
from .decode import decoded_series, has_samples, unpack_samples
from .landing import DATA_KEY


def volts_rows(valid: DataFrame) -> DataFrame:
    """One row per decoded sample: packet key, position and double volts."""
    d = decoded_series(valid).filter(has_samples() & (F.col("n") > 0))
    # The outer form spares the check for empty arrays, which would decode every packet twice.
    e = d.select(*DATA_KEY, F.posexplode_outer("samples").alias("pos", "c"))
    return e.select(*DATA_KEY, F.col("pos").cast("int").alias("pos"), (F.col("c") / F.lit(COUNTS_PER_VOLT)).alias("volts"))


def wide_lines(valid: DataFrame) -> DataFrame:
    """Per channel packet: comma-joined counts, and a header of sample indices taken
    from channel 0's packet with the same id."""
    u = unpack_samples(valid).select("recording_id", "system_id", "channel", "packet_id", "samples")
    ch0 = u.filter(F.col("channel") == 0).select(
        "recording_id", "system_id", "packet_id", F.coalesce(F.size("samples"), F.lit(0)).alias("__n0")
    )
    j = u.join(ch0, ["recording_id", "system_id", "packet_id"], "left")
    n0 = F.coalesce(F.col("__n0"), F.lit(0))
    header = F.when(n0 > 0, F.array_join(F.sequence(F.lit(0), n0 - 1), ",")).otherwise(F.lit(""))
    line = F.coalesce(F.array_join(F.col("samples"), ","), F.lit(""))
    return j.select("recording_id", "system_id", "packet_id", "channel", header.alias("header"), line.alias("line"))
