"""Configuration commands: parse the command text, fix the state at end-of-state.

A recording's configuration arrives as command packets (``command value
[channel]`` lines).  The state is fixed by the first packet whose text holds
``state eos``: the last value of every (command, channel) up to and including
that packet applies; later commands are read but not applied.

Assumed command grammar: tokens are runs of non-white-space; the first is the
command; with three tokens or more and an all-digit last token, that token is
the channel and the middle tokens are the value; otherwise everything after
the command is the value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.constants import CMD_CHANNEL_NAME, CMD_MU_NAME, CMD_MU_PER_VOLT, CMD_SAMPLE_RATE, EOS_TEXT, N_CHANNELS
from .meta import lcs_packets
from .sequence import previous_values

WS = "[ \\t\\n\\x0B\\f\\r]"
NUMBER = "^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"


def text_to_number(value) -> "F.Column":
    """Leading decimal number of a text as DOUBLE, 0 when there is none (C ``atof``)."""
    lead = F.regexp_extract(F.coalesce(value, F.lit("")), NUMBER, 0)
    return F.coalesce(lead.try_cast("double"), F.lit(0.0))


def parse_lines(lcs: DataFrame) -> DataFrame:
    """One row per non-blank line of each command packet, parsed."""
    lines = F.filter(
        F.transform(F.split(F.coalesce(F.col("text"), F.lit("")), "\n"), lambda x: F.regexp_replace(x, "\r$", "")),
        lambda x: x.rlike("[^ \\t\\n\\x0B\\f\\r]"),
    )
    exploded = lcs.select("recording_id", "system_id", "packet_id", "t_ns", F.posexplode(lines).alias("pos", "line"))
    tokens = F.split(F.regexp_replace(F.col("line"), f"^{WS}+|{WS}+$", ""), f"{WS}+")
    t = exploded.withColumn("tok", tokens).withColumn("nt", F.size("tok"))
    last = F.element_at(F.col("tok"), -1)
    has_channel = (F.col("nt") >= 3) & last.rlike("^[0-9]+$")
    middle = F.array_join(F.slice(F.col("tok"), 2, F.col("nt") - 2), " ")
    rest = F.when(F.col("nt") >= 2, F.array_join(F.slice(F.col("tok"), 2, F.col("nt") - 1), " "))
    value = F.when(has_channel, middle).otherwise(rest)
    return t.select(
        "recording_id",
        "system_id",
        "packet_id",
        F.col("pos").cast("int").alias("pos"),
        "t_ns",
        F.element_at(F.col("tok"), 1).alias("cmd"),
        value.alias("value"),
        F.when(has_channel, last.try_cast("int")).alias("channel"),
        text_to_number(value).alias("value_num"),
    )


def lcs_parse(valid: DataFrame) -> DataFrame:
    """Command packets split into lines, each parsed into command, value, channel."""
    return parse_lines(lcs_packets(valid))


def eos_packets(lcs: DataFrame) -> DataFrame:
    """Per recording with command packets: the first packet id holding ``state eos``."""
    is_eos = F.coalesce(F.instr(F.col("text"), EOS_TEXT) > 0, F.lit(False))
    return lcs.groupBy("recording_id").agg(F.min(F.when(is_eos, F.col("packet_id"))).alias("eos_packet_id"))


def counted_lines(lines: DataFrame, eos: DataFrame) -> DataFrame:
    """Lines that take part in the state: up to the eos packet, or all with no eos."""
    j = lines.join(eos, "recording_id", "left")
    return j.filter(F.col("eos_packet_id").isNull() | (F.col("packet_id") <= F.col("eos_packet_id")))


def _order():
    return F.struct(F.col("packet_id"), F.col("pos"), F.col("system_id"))


def config_state_of(lines: DataFrame, eos: DataFrame) -> DataFrame:
    """Last value of every (recording, cmd, channel) among counted lines, with the
    (packet_id, pos) of that line and the recording's eos packet id."""
    counted = counted_lines(lines, eos)
    state = counted.groupBy("recording_id", "cmd", "channel").agg(
        F.max_by(F.struct("value", "value_num", "packet_id", "pos"), _order()).alias("last"),
        F.first("eos_packet_id").alias("eos_packet_id"),
    )
    return state.select(
        "recording_id",
        "cmd",
        "channel",
        F.col("last.value").alias("value"),
        F.col("last.value_num").alias("value_num"),
        "eos_packet_id",
        F.col("last.packet_id").alias("last_packet_id"),
        F.col("last.pos").alias("last_pos"),
    )


def config_state(valid: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(lines, eos, state) of the valid packets' command packets."""
    lcs = lcs_packets(valid)
    lines = parse_lines(lcs)
    eos = eos_packets(lcs)
    return lines, eos, config_state_of(lines, eos)


def config_at_eos(valid: DataFrame) -> DataFrame:
    """Last value of every command and channel before ``state eos``, per recording."""
    _, _, state = config_state(valid)
    return state.select("recording_id", "cmd", "channel", "value", "value_num", "eos_packet_id")


def _last_where(cond, value):
    return F.max_by(value, F.when(cond, F.struct(F.col("last_packet_id"), F.col("last_pos"))))


def channel_config_of(eos: DataFrame, state: DataFrame) -> DataFrame:
    """Names, units and units-per-volt of channels 0-15 of every recording with commands."""
    per_channel = (
        state.filter(F.col("channel").between(0, N_CHANNELS - 1))
        .groupBy("recording_id", "channel")
        .agg(
            _last_where(F.instr("cmd", CMD_CHANNEL_NAME) > 0, F.col("value")).alias("name"),
            _last_where(F.instr("cmd", CMD_MU_NAME) > 0, F.col("value")).alias("mu_name"),
            _last_where(F.instr("cmd", CMD_MU_PER_VOLT) > 0, F.col("value_num")).alias("mu_per_volt"),
        )
    )
    skeleton = eos.select("recording_id", F.explode(F.sequence(F.lit(0), F.lit(N_CHANNELS - 1))).alias("channel"))
    return skeleton.join(per_channel, ["recording_id", "channel"], "left").select(
        "recording_id",
        "channel",
        "name",
        "mu_name",
        F.coalesce(F.col("mu_per_volt"), F.lit(1.0)).alias("mu_per_volt"),
    )


def channel_config(valid: DataFrame) -> DataFrame:
    """Channel names, unit names and units-per-volt as fixed at end-of-state."""
    _, eos, state = config_state(valid)
    return channel_config_of(eos, state)


def sample_rate_config_of(eos: DataFrame, state: DataFrame) -> DataFrame:
    rate = (
        state.filter(F.instr("cmd", CMD_SAMPLE_RATE) > 0)
        .groupBy("recording_id")
        .agg(F.max_by(F.col("value_num"), F.struct("last_packet_id", "last_pos")).alias("sample_rate"))
    )
    return eos.join(rate, "recording_id", "left").select(
        "recording_id", "sample_rate", F.col("eos_packet_id").isNotNull().alias("has_eos")
    )


def sample_rate_config(valid: DataFrame) -> DataFrame:
    """Configured sample rate of each recording with commands."""
    _, eos, state = config_state(valid)
    return sample_rate_config_of(eos, state)


def config_after_eos(valid: DataFrame) -> DataFrame:
    """Command lines that arrived after end-of-state, with the value that applied instead."""
    lines, eos, state = config_state(valid)
    late = lines.join(eos.filter(F.col("eos_packet_id").isNotNull()), "recording_id").filter(
        F.col("packet_id") > F.col("eos_packet_id")
    )
    applied = state.select(
        F.col("recording_id").alias("a_rec"),
        F.col("cmd").alias("a_cmd"),
        F.col("channel").alias("a_channel"),
        F.col("value").alias("applied_value"),
    )
    cond = (
        (late.recording_id == applied.a_rec)
        & (late.cmd == applied.a_cmd)
        & late.channel.eqNullSafe(applied.a_channel)
    )
    j = late.join(applied, cond, "left")
    return j.select(
        "recording_id",
        "packet_id",
        "pos",
        "cmd",
        "channel",
        "value",
        "applied_value",
        (~F.col("value").eqNullSafe(F.col("applied_value"))).alias("differs"),
    )


def box_config_history(valid: DataFrame, files: DataFrame) -> DataFrame:
    """Channel names per box across its recordings, flagging renamed channels.

    The previous recording of a (box, channel) comes from a two-level lag over
    opening times cut into weeks, so a box with a large share of all
    recordings is not ordered in one task.
    """
    cc = channel_config(valid)
    j = cc.join(files.select("recording_id", "system_id", "opened_at"), "recording_id").withColumn(
        "opened_us", F.unix_micros(F.col("opened_at"))
    )
    p = previous_values(
        j, ["system_id", "channel"], ["opened_us", "recording_id"], ["name"], bucket=7 * 86_400 * 1_000_000
    )
    has_prev = F.col("prev_recording_id").isNotNull()
    return p.select(
        "recording_id",
        "system_id",
        "channel",
        "opened_at",
        "name",
        "prev_name",
        (has_prev & ~F.col("name").eqNullSafe(F.col("prev_name"))).alias("renamed"),
    )
