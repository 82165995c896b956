"""User events placed on the channel data: the packet recorded at each event, and the signal around it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.bytes import floor_div
from ..functions.codec import decode_samples
from .config import channel_config, sample_rate_config
from .decode import has_samples, zero_filled
from .landing import DATA_KEY, data_packets
from .meta import record_events
from .scale import eu_expr, with_channel_scale
from .sequence import asof_last
from .signal import sample_offset_ns
from .summary import packet_headers, series_index

PART = ["recording_id", "system_id", "channel"]
#: No packet announces more samples: 4093 words of two each.
MAX_SAMPLES = 8186


def events_to_packets(valid: DataFrame) -> DataFrame:
    """Each user event with the channel packet whose first sample is the latest at
    or before the event (as-of join on time; ties by the larger packet id)."""
    ev = record_events(valid).select(
        *PART,
        F.col("packet_id").alias("event_packet_id"),
        "event_id",
        "event",
        "t_ns",
    )
    pk = packet_headers(valid).filter(F.col("t0_ns").isNotNull()).select(*PART, "packet_id", "t0_ns")
    j = asof_last(ev, pk, PART, "t_ns", "t0_ns", "packet_id", [], out="m")
    return j.select(
        "recording_id",
        "system_id",
        "event_packet_id",
        "channel",
        "event_id",
        "event",
        F.col("m.packet_id").alias("packet_id"),
        (F.col("t_ns") - F.col("m.t0_ns")).alias("offset_ns"),
    )


def event_windows(valid: DataFrame, before_ns: int = 50_000_000, after_ns: int = 200_000_000) -> DataFrame:
    """The signal of all channels of a recording around each of its events, in engineering units.

    Packet headers meet events by slots of time as long as the longest packet or window, so each takes two slots at most.
    Only the packets found that way are decoded.
    """
    rates = sample_rate_config(valid).where("sample_rate > 0").select("recording_id", "sample_rate")
    longest = F.ceil(F.lit(MAX_SAMPLES * 1e9) / F.col("sample_rate"))
    rates = rates.withColumn("slot_ns", F.greatest(F.lit(before_ns + after_ns), longest))

    def in_slots(rows: DataFrame, first: str, last: str, name: str) -> DataFrame:
        slot = lambda t: floor_div(F.col(t), F.col("slot_ns")).cast("bigint")
        return rows.withColumn(name, slot(first)).withColumn("slot", F.explode(F.sequence(F.col(name), slot(last))))

    events = record_events(valid).where("t_ns IS NOT NULL").select(
        "recording_id",
        *[F.col(c).alias(f"event_{c}") for c in ("system_id", "channel", "packet_id")],
        "event",
        F.col("t_ns").alias("event_ns"),
        (F.col("t_ns") - before_ns).alias("from_ns"),
        (F.col("t_ns") + after_ns - 1).alias("to_ns"),
    )
    events = in_slots(events.join(rates.drop("sample_rate"), "recording_id"), "from_ns", "to_ns", "event_slot").drop("slot_ns")
    headers = series_index(packet_headers(valid)).where(has_samples() & (F.col("n") > 0) & F.col("t0_ns").isNotNull())
    headers = headers.select(*DATA_KEY, "t0_ns", "n", "n_samples", "decode_error", "start_idx").join(rates, "recording_id")
    headers = headers.withColumn("last_ns", F.col("t0_ns") + sample_offset_ns(F.col("n") - 1, F.col("sample_rate")))
    near = in_slots(headers, "t0_ns", "last_ns", "packet_slot").join(events, ["recording_id", "slot"])
    near = near.where("slot = greatest(event_slot, packet_slot) AND t0_ns <= to_ns AND last_ns >= from_ns")

    time = lambda i: F.col("t0_ns") + sample_offset_ns(i, F.col("sample_rate"))
    inside = F.filter(F.sequence(F.lit(0), F.col("n") - 1), lambda i: time(i).between(F.col("from_ns"), F.col("to_ns")))
    near = near.withColumn("inside", inside).where(F.size("inside") > 0)
    near = near.withColumns({"first": F.col("inside")[0], "count": F.size("inside")}).drop("inside")

    found = data_packets(valid).select(*DATA_KEY, "payload").join(near.hint("merge"), DATA_KEY)
    found = with_channel_scale(found, channel_config(valid))
    muted = F.col("decode_error").isin(-4)
    samples = zero_filled(F.when(~muted, decode_samples("payload")), F.col("decode_error"), F.col("n_samples"))
    piece = F.struct("start_idx", (time(F.col("first")) - F.col("event_ns")).alias("offset"), eu_expr(F.slice(samples, F.col("first") + 1, F.col("count")), F.col("mu_per_volt")).alias("eu"))
    key = ["recording_id", "event_system_id", "event_channel", "event_packet_id", "system_id", "channel"]
    joined = found.groupBy(*key).agg(F.first("event").alias("event"), F.array_sort(F.collect_list(piece)).alias("pieces"))
    return joined.select(*key, "event", F.col("pieces")[0]["offset"].alias("first_offset_ns"), F.flatten("pieces.eu").alias("eu"))
