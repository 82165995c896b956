"""Fill the places of lost packets, so that all channels of a box stay aligned in time.

All channels of a box share one packet counter. Which ids are missing, and how long their stand-ins are, is worked out from
packet keys and sample counts alone; sample arrays are shuffled once, into the final join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .landing import DATA_KEY
from .sequence import DEFAULT_BUCKET, asof_last, previous_values, running_sum
from .summary import CHANNEL_KEY, SYS_KEY


def _every_id(narrow: DataFrame) -> DataFrame:
    """Each id from a box's first to its last packet, with ``fill``, the length that a stand-in has there."""
    ids = narrow.groupBy(*SYS_KEY, "packet_id").agg(F.max("n").alias("n"))
    known = ids.filter("n is not null").select(*SYS_KEY, F.col("packet_id").alias("at"), F.lit(0).alias("tie"), F.col("n").alias("fill"))
    near = asof_last(ids.select(*SYS_KEY, "packet_id"), known, SYS_KEY, "packet_id", "at", "tie", ["fill"], width=DEFAULT_BUCKET)
    present = near.select(*SYS_KEY, "packet_id", F.coalesce("match.fill", F.lit(0)).alias("fill"))
    holes = previous_values(present, SYS_KEY, "packet_id", ["fill"]).filter(F.col("packet_id") - F.col("prev_packet_id") > 1)
    # Piece by piece: a counter that jumps far never makes one array of all ids between.
    first = F.explode(F.sequence(F.col("prev_packet_id") + 1, F.col("packet_id") - 1, F.lit(DEFAULT_BUCKET)))
    pieces = holes.select(*SYS_KEY, "packet_id", F.col("prev_fill").alias("fill"), first.alias("lo"))
    missing = F.explode(F.sequence(F.col("lo"), F.least(F.col("lo") + DEFAULT_BUCKET, F.col("packet_id")) - 1))
    return present.unionByName(pieces.select(*SYS_KEY, missing.alias("packet_id"), "fill"))


def fill_gaps(series: DataFrame) -> DataFrame:
    """One row for every packet id of a box and channel, with zeros where samples are missing.

    ``series`` holds one row per packet: its key and ``samples``, null where they could not be read. Ids run from the
    first to the last packet of the box, for each channel with any packet. ``state`` is ``data``, ``bad`` (unreadable) or
    ``lost``. Zeros are as many as the longest samples that another channel has at that id, or at the nearest smaller id
    with samples, or none. ``start_idx`` is the position of the first sample in the channel's filled series.
    """
    narrow = series.select(*DATA_KEY, F.when(F.col("samples").isNotNull(), F.size("samples")).alias("n"))
    channels = narrow.groupBy(*SYS_KEY).agg(F.collect_set("channel").alias("channels"))
    places = _every_id(narrow).join(channels, SYS_KEY).select(*SYS_KEY, F.explode("channels").alias("channel"), "packet_id", "fill")
    found = places.join(narrow.withColumn("here", F.lit(True)), DATA_KEY, "left")
    state = F.when(F.col("n").isNotNull(), "data").when(F.col("here"), "bad").otherwise("lost")
    found = found.select(*DATA_KEY, state.alias("state"), F.coalesce("n", "fill").alias("n"))
    placed = running_sum(found, CHANNEL_KEY, "packet_id", "n", "start_idx")
    whole = placed.join(series.select(*DATA_KEY, "samples").hint("merge"), DATA_KEY, "left")
    counts = F.coalesce("samples", F.array_repeat(F.lit(0), F.col("n").cast("int")))
    return whole.select(*DATA_KEY, "state", "start_idx", counts.alias("counts"))


def lost_ranges(series: DataFrame) -> DataFrame:
    """Runs of lost packet ids of each channel (``first_id`` to ``last_id``), within the range of its box."""
    extent = series.groupBy(*SYS_KEY).agg((F.min("packet_id") - 1).alias("lo"), (F.max("packet_id") + 1).alias("hi"))
    ends = series.select(*CHANNEL_KEY).distinct().join(extent, SYS_KEY)
    ends = ends.select(*CHANNEL_KEY, F.explode(F.array("lo", "hi")).alias("packet_id"))
    pairs = previous_values(series.select(*DATA_KEY).unionByName(ends), CHANNEL_KEY, "packet_id", [])
    gaps = pairs.filter(F.col("packet_id") - F.col("prev_packet_id") > 1)
    return gaps.select(*CHANNEL_KEY, (F.col("prev_packet_id") + 1).alias("first_id"), (F.col("packet_id") - 1).alias("last_id"))
