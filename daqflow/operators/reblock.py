"""Reblock: cut each channel's continuous sample series into fixed-size blocks.

Plan, chosen so that payloads move once and decoded samples move once:

1. Narrow planning from packet headers only (native expressions): series
   length per packet, position of its first sample (two-level running sum),
   series totals per channel and, for aligned output, the number of blocks
   all 16 channels hold.  Packets whose samples fall past the last wanted
   block are dropped here, before anything is decoded.
2. The narrow per-packet plan is joined to the packets on the channel packet
   key (a sort-merge join: payloads are shuffled once, never broadcast).
3. Each packet is decoded, optionally scaled, and split at block edges into
   pieces on the map side.
4. Pieces are grouped by (recording, system, channel, block): each group holds
   one block of ``block_size`` samples, whatever the recording's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.bytes import floor_div
from ..functions.codec import decode_samples
from ..functions.constants import BLOCK_SIZE, ERR_SIZE_GT_SAMPLES, N_CHANNELS, NO_ERROR
from .decode import zero_filled
from .landing import DATA_KEY, data_packets
from .scale import eu_expr
from .sequence import running_sum
from .summary import CHANNEL_KEY, SYS_KEY, aligned_limits, channel_totals, packet_headers, series_index

BLOCK_KEY = ["recording_id", "system_id", "channel", "block_id"]


def packet_plan(valid: DataFrame) -> DataFrame:
    """Narrow per-packet plan: key, series length ``n`` and ``start_idx``."""
    return series_index(packet_headers(valid)).select(*DATA_KEY, "n", "start_idx", "n_samples", "decode_error")


def _limit_plan(plan: DataFrame, limits: DataFrame | None, block_size: int) -> DataFrame:
    """Keep packets with samples below the block limit (``limits``: SYS_KEY + ``max_blocks``)."""
    p = plan.filter(F.col("n") > 0)
    if limits is None:
        return p.withColumn("max_blocks", F.lit(None).cast("bigint"))
    p = p.join(limits.select(*SYS_KEY, "max_blocks"), SYS_KEY)
    return p.filter(F.col("start_idx") < F.col("max_blocks") * block_size)


def decoded_plan(valid: DataFrame, plan: DataFrame, scale: DataFrame | None = None) -> DataFrame:
    """Planned packets joined to their payloads and decoded: DATA_KEY, start_idx, n,
    max_blocks and ``samples`` (counts, or float32 engineering units with ``scale``)."""
    p = plan
    if scale is not None:
        c = scale.select("recording_id", "channel", "mu_per_volt")
        p = p.join(c, ["recording_id", "channel"], "left").withColumn(
            "mu_per_volt", F.coalesce(F.col("mu_per_volt"), F.lit(1.0))
        )
    # Sort-merge join: the payload side is never broadcast, and no payload is
    # held in a hash table.
    wide = data_packets(valid).select(*DATA_KEY, "payload").join(p.hint("merge"), DATA_KEY)
    decodable = F.col("decode_error").isin(NO_ERROR, ERR_SIZE_GT_SAMPLES)
    samples = zero_filled(F.when(decodable, decode_samples(F.col("payload"))), F.col("decode_error"), F.col("n_samples"))
    if scale is not None:
        samples = eu_expr(samples, F.col("mu_per_volt"))
    return wide.select(*DATA_KEY, "start_idx", "n", "max_blocks", samples.alias("samples"))


def series_pieces(d: DataFrame, block_size: int) -> DataFrame:
    """Cut packets (DATA_KEY, start_idx, n, max_blocks, samples) at block edges into
    pieces: BLOCK_KEY, ``off`` (position in the block) and ``piece``."""
    s, e = F.col("start_idx"), F.col("start_idx") + F.col("n")
    first = floor_div(s, block_size)
    last = floor_div(e - 1, block_size)
    last = F.when(F.col("max_blocks").isNotNull(), F.least(last, F.col("max_blocks") - 1)).otherwise(last)
    d = d.withColumn("block_id", F.explode(F.sequence(first.cast("bigint"), last.cast("bigint"))))
    lo = F.greatest(s, F.col("block_id") * block_size)
    hi = F.least(e, (F.col("block_id") + 1) * block_size)
    return d.select(
        *BLOCK_KEY,
        (lo - F.col("block_id") * block_size).cast("int").alias("off"),
        F.slice(F.col("samples"), (lo - s + 1).cast("int"), (hi - lo).cast("int")).alias("piece"),
    )


def block_pieces(
    valid: DataFrame,
    plan: DataFrame,
    block_size: int,
    scale: DataFrame | None = None,
) -> DataFrame:
    """Pieces of planned packets cut at block edges (see ``series_pieces``)."""
    return series_pieces(decoded_plan(valid, plan, scale), block_size)


def reblock_series(series: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Complete blocks from already decoded packets (DATA_KEY, ``samples``)."""
    s = series.withColumn("n", F.coalesce(F.size("samples"), F.lit(0)))
    idx = running_sum(s, CHANNEL_KEY, "packet_id", "n", "start_idx").filter(F.col("n") > 0)
    idx = idx.withColumn("max_blocks", F.lit(None).cast("bigint"))
    return assemble_blocks(series_pieces(idx, block_size), block_size, "counts").select(
        "recording_id", "system_id", "channel", "block_id", "counts"
    )


def assemble_blocks(pieces: DataFrame, block_size: int, out: str) -> DataFrame:
    """Concatenate the pieces of each block in order; keep complete blocks only."""
    g = pieces.groupBy(*BLOCK_KEY).agg(F.collect_list(F.struct("off", "piece")).alias("parts"))
    ordered = F.flatten(F.transform(F.array_sort(F.col("parts")), lambda x: x.getField("piece")))
    return g.select(*BLOCK_KEY, ordered.alias(out)).filter(F.size(out) == block_size)


def reblock(valid: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Complete blocks of counts of every channel, independently per channel."""
    plan = _limit_plan(packet_plan(valid), None, block_size)
    return assemble_blocks(block_pieces(valid, plan, block_size), block_size, "counts").select(
        "recording_id", "system_id", "channel", "block_id", "counts"
    )


def reblock_remainder(valid: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Samples left per channel after all complete blocks."""
    t = channel_totals(packet_plan(valid))
    blocks = floor_div(F.col("total"), block_size).cast("bigint")
    return t.select(
        *CHANNEL_KEY, "total", blocks.alias("blocks"), (F.col("total") - blocks * block_size).alias("remainder")
    )


def aligned_block_limits(valid: DataFrame, block_size: int, plan: DataFrame | None = None) -> DataFrame:
    """Per (recording, system): blocks held by all 16 channels, as ``max_blocks``."""
    plan = plan if plan is not None else packet_plan(valid)
    return aligned_limits(channel_totals(plan), block_size).select(
        *SYS_KEY, F.col("aligned_blocks").alias("max_blocks")
    ).filter(F.col("max_blocks") > 0)


def _aligned(valid: DataFrame, block_size: int, limits: DataFrame, plan: DataFrame, scale, out: str) -> DataFrame:
    planned = _limit_plan(plan, limits, block_size)
    blocks = assemble_blocks(block_pieces(valid, planned, block_size, scale), block_size, out)
    return blocks.filter(F.col("channel").between(0, N_CHANNELS - 1)).select(
        "recording_id", "system_id", "block_id", "channel", out
    )


def reblock_aligned(valid: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Blocks of counts kept only where all 16 channels of a recording and system have them."""
    plan = packet_plan(valid)
    return _aligned(valid, block_size, aligned_block_limits(valid, block_size, plan), plan, None, "counts")


def export_blocks(
    valid: DataFrame,
    config: DataFrame,
    block_size: int = BLOCK_SIZE,
    limits: DataFrame | None = None,
) -> DataFrame:
    """Aligned blocks of engineering units (``v``), the dataset's chunks.

    ``limits`` (SYS_KEY + ``max_blocks``) caps the blocks per recording and
    system further, e.g. to a dataset's usable length.
    """
    plan = packet_plan(valid)
    aligned = aligned_block_limits(valid, block_size, plan)
    if limits is not None:
        lim = limits.select(*SYS_KEY, F.col("max_blocks").alias("__cap"))
        aligned = aligned.join(lim, SYS_KEY).select(
            *SYS_KEY, F.least(F.col("max_blocks"), F.col("__cap")).alias("max_blocks")
        ).filter(F.col("max_blocks") > 0)
    return _aligned(valid, block_size, aligned, plan, config, "v")


def usable_blocks(lengths: DataFrame, block_size: int, compat: bool = False) -> DataFrame:
    """Block limit per (recording, system) from an export length.

    ``compat`` keeps one complete block fewer, the usable length of datasets
    sized that way.
    """
    blocks = floor_div(F.col("length"), block_size).cast("bigint")
    if compat:
        blocks = F.greatest(blocks - 1, F.lit(0))
    return lengths.select(*SYS_KEY, blocks.alias("max_blocks"))
