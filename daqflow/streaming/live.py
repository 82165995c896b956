"""Live capture with Structured Streaming.

Packets land as Parquet files in a landing folder. ``start_landing`` turns them into tables: packets without repeats, typed
metadata, each recording's configuration, and decoded channel data. What lands later may change what came before: a better
copy of a packet, or a configuration packet that moves the end of configuration. Each micro-batch therefore passes on which
rows it adds, replaces and withdraws (see ``versions``), so that the tables always equal the batch jobs over all packets
landed so far.

``start_reblock`` (see ``blocks``) follows the changes of the decoded table and keeps its blocks current.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.constants import LCS_CMD
from ..operators import config as C
from ..operators import landing as L
from ..operators import meta as M
from ..operators.decode import decode
from ..operators.scale import eu_expr, with_channel_scale
from ..sources.tables import PACKETS_SCHEMA
from .versions import Versioned, make_folder, side_by_side

DATA_KEY = "recording_id string, system_id int, channel int, packet_id long"
META_KEY = "recording_id string, system_id int, payload_type int, packet_id long"
BLOCK_KEY = "recording_id string, system_id int, channel int, block_id long"

#: Columns of the live tables besides their key, and the key.
TABLES = {
    "packets": ("payload_size long, payload binary, landed_at timestamp, truncated boolean, payload_label string", f"{DATA_KEY}, payload_type int"),
    "metadata": ("payload_label string, t_ns long", META_KEY),
    "decoded": ("t0_ns long, decode_error int, muted boolean, samples array<int>, landed_at timestamp", DATA_KEY),
    "eos": ("eos_packet_id long, eos_landed_at timestamp", "recording_id string"),
    "channel_config": ("channel int, name string, mu_name string, mu_per_volt double", "recording_id string"),
    "blocks": ("counts array<int>, mark long", BLOCK_KEY),
    "cuts": ("first_id long, skip long, since long", BLOCK_KEY),
}
#: Typed tables, one for each kind of metadata packet.
TYPED = {
    "ptp4l": (M.ptp4l_stats, 3),
    "phc2sys": (M.phc2sys_stats, 4),
    "pps_sync": (M.pps_sync_stats, 5),
    "lcs": (M.lcs_packets, LCS_CMD),
    "time_stamps": (M.time_stamps, 11),
    "record_events": (M.record_events, 12),
}


@dataclass(frozen=True)
class LiveTables:
    """The live tables below one root folder.

    ``blocks_root``, when set, holds the block tables instead, so that blocks of several sizes or limits can follow one
    landing stream.
    """

    root: str
    blocks_root: str | None = None

    def path(self, name: str) -> str:
        root = self.blocks_root if self.blocks_root and name in ("blocks", "cuts") else self.root
        return f"{root}/{name}"

    def table(self, name: str) -> Versioned:
        values, key = TABLES[name]
        return Versioned(self.path(name), f"{key}, {values}", tuple(c.split()[0] for c in key.split(", ")), key)

    def create(self, spark: SparkSession) -> None:
        """Make the folders of all tables, so that they can be read, and followed, before anything has landed."""
        for name in TABLES:
            self.table(name).create(spark)
        for name in TYPED:
            make_folder(spark, self.path(name))

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        """A table as it is now."""
        return self.table(name).current(spark)


def read_landing(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landing folder as a stream of raw packet rows (declared schema)."""
    r = spark.readStream.schema(PACKETS_SCHEMA)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return r.parquet(landing_dir)


def _append_new(spark: SparkSession, rows: DataFrame, path: str, key: list[str]) -> None:
    """Append rows whose key is not yet in the table at ``path``, which may be missing or empty."""
    make_folder(spark, path)
    known = spark.read.schema(rows.schema).parquet(path).select(*key)
    rows.join(known, key, "left_anti").write.mode("append").parquet(path)


# ---------------------------------------------------------------- micro-batch steps


def land_batch(spark: SparkSession, raw: DataFrame, tables: LiveTables, batch: int) -> None:
    """Quarantine badly framed rows; land packets that are new, or better than the stored copy, which goes.

    Stored packets are compared by key and landing time. Only where both agree are stored payloads read.
    """
    bad = L.quarantine(raw).write.mode("overwrite")
    table, rows = tables.table("packets"), L.land_packets(raw)
    stored = table.current(spark, before=batch).join(raw.select("recording_id").distinct(), "recording_id", "left_semi")
    known = stored.select(*L.PACKET_KEY, F.col("landed_at").alias("__at"))
    met = rows.join(known, L.PACKET_KEY, "left").filter(F.col("__at").isNull() | (F.col("landed_at") <= F.col("__at"))).persist()
    ties, kept = F.col("landed_at") == F.col("__at"), met
    found = met.agg(F.max(ties).alias("ties"), F.max(F.col("__at").isNotNull()).alias("replaced")).first()
    if found.ties:
        worse = met.filter(ties).select(*L.PACKET_KEY, "payload").join(stored.select(*L.PACKET_KEY, F.col("payload").alias("__p")), L.PACKET_KEY)
        kept = met.join(worse.filter(F.col("payload") >= F.col("__p")).select(*L.PACKET_KEY), L.PACKET_KEY, "left_anti")
    replaced = kept.filter(F.col("__at").isNotNull())
    side_by_side(
        lambda: table.write(kept.drop("__at"), batch),
        lambda: table.withdraw(replaced, batch) if found.replaced else table.withdraw_none(spark, batch),
        lambda: bad.parquet(f"{tables.path('quarantine')}/batch={batch}"),
    )
    met.unpersist()


def of_batch(df: DataFrame, batch: int) -> DataFrame:
    return df.filter(F.col("batch") == batch).drop("batch")


def metadata_batch(spark: SparkSession, tables: LiveTables, batch: int) -> None:
    """Route the batch's metadata into the typed tables."""
    packets = tables.table("packets")
    new = L.meta_packets(packets.written(spark, batch)).persist()
    index = tables.table("metadata")
    writes = [lambda: index.write(M.metadata_index(new), batch)]
    if packets.withdrew(spark, batch):
        gone = packets.withdrawn(spark).filter(F.col("batch") == batch)
        writes.append(lambda: index.withdraw(gone, batch))
    else:
        index.withdraw_none(spark, batch)
    for name, (typed, _) in TYPED.items():
        folder = f"{tables.path(name)}/batch={batch}"
        writes.append(lambda t=typed, f=folder: t(new).write.mode("overwrite").parquet(f))
    side_by_side(*writes)
    new.unpersist()


def config_batch(spark: SparkSession, tables: LiveTables, batch: int, *ended: Callable[[], None]) -> None:
    """Work out the configuration of recordings whose commands the batch changed.

    Once the ends of configuration are stored, the jobs ``ended`` run beside the rest of it.
    """
    packets, commands = tables.table("packets"), F.col("payload_type") == LCS_CMD
    touched = packets.written(spark, batch).filter(commands).select("recording_id")
    if packets.withdrew(spark, batch):
        gone = packets.withdrawn(spark).filter(F.col("batch") == batch)
        touched = touched.union(gone.filter(commands).select("recording_id"))
    touched = touched.distinct()
    stored = packets.current(spark, before=batch + 1).filter(commands).join(touched, "recording_id", "left_semi")
    # Everything below is worked out by recording, so this is the only shuffle.
    stored = stored.select(*L.LANDED_COLUMNS).repartition("recording_id").persist()
    lcs = M.lcs_packets(stored)
    eos = C.eos_packets(lcs)
    landed = stored.select("recording_id", F.col("packet_id").alias("eos_packet_id"), F.col("landed_at").alias("eos_landed_at"))
    at = eos.join(landed, ["recording_id", "eos_packet_id"], "left")
    at = at.groupBy("recording_id", "eos_packet_id").agg(F.min("eos_landed_at").alias("eos_landed_at"))
    channel_config = lambda: C.channel_config_of(eos, C.config_state_of(C.parse_lines(lcs), eos))
    ends, configs = tables.table("eos"), tables.table("channel_config")

    def withdraw(table: Versioned) -> None:
        table.withdraw(touched, batch) if table.batches(spark, before=batch) else table.withdraw_none(spark, batch)

    try:
        side_by_side(lambda: ends.write(at, batch), lambda: withdraw(ends))
        side_by_side(*ended, lambda: configs.write(channel_config(), batch), lambda: withdraw(configs))
    finally:
        # A repeated batch must not find rows of files that it has replaced.
        stored.unpersist()


def typed(spark: SparkSession, tables: LiveTables, name: str) -> DataFrame:
    """One of the typed metadata tables (a key of TYPED) as it is now."""
    of, kind = TYPED[name]
    packets, key = tables.table("packets"), ["recording_id", "system_id", "packet_id"]
    schema = of(packets.current(spark).limit(0)).schema.add("batch", "long")
    r, g = spark.read.schema(schema).parquet(tables.path(name)).alias("r"), packets.withdrawn(spark).filter(F.col("payload_type") == kind).alias("g")
    same = [F.col(f"r.{k}") == F.col(f"g.{k}") for k in key]
    return r.join(g, [*same, F.col("g.batch") > F.col("r.batch")], "left_anti").drop("batch")


def decode_batch(spark: SparkSession, tables: LiveTables, batch: int) -> None:
    """Decode channel packets of configured recordings that landed no earlier than their ``state eos`` packet.

    Those are the batch's own packets, and stored ones of recordings whose configuration now ends at another time; stored
    packets that landed before the new end are withdrawn, as are replaced ones.
    """
    table, ends, packets = tables.table("decoded"), tables.table("eos"), tables.table("packets")
    now = ends.current(spark, before=batch + 1).select("recording_id", F.col("eos_landed_at").alias("__now"))
    counts = lambda end: F.coalesce(F.col("landed_at") >= F.col(end), F.lit(False))
    new = L.data_packets(packets.written(spark, batch))
    kept, gone = new.join(now, "recording_id").filter(counts("__now")).select(*L.LANDED_COLUMNS), []
    if packets.withdrew(spark, batch):
        gone.append(packets.withdrawn(spark).filter((F.col("batch") == batch) & (F.col("payload_type") == 2)).select(*L.DATA_KEY))
    if packets.batches(spark, before=batch):
        was = ends.current(spark, before=batch).select("recording_id", F.col("eos_landed_at").alias("__was"))
        ended = ends.written(spark, batch).select("recording_id", F.col("eos_landed_at").alias("__now"))
        moved = ended.join(was, "recording_id", "left").filter(~F.col("__now").eqNullSafe(F.col("__was")))
        # Only packets that landed after an old or new end are concerned; files of older ones are not read.
        since = moved.agg(F.unix_micros(F.min(F.least("__now", "__was")))).first()[0]
        if since is not None:
            stored = L.data_packets(packets.current(spark, before=batch + 1)).filter(F.col("batch") < batch)
            stored = stored.filter(F.col("landed_at") >= F.timestamp_micros(F.lit(since))).join(moved, "recording_id")
            kept = kept.unionByName(stored.filter(counts("__now") & ~counts("__was")).select(*L.LANDED_COLUMNS))
            gone.append(stored.filter(counts("__was") & ~counts("__now")).select(*L.DATA_KEY))
    d = decode(kept)
    zero = F.array_repeat(F.lit(0), F.greatest(F.col("n_samples"), F.lit(0)).cast("int"))
    d = d.withColumn("samples", F.when(F.col("muted"), zero).otherwise(F.col("samples")))
    out = d.select(*L.DATA_KEY, "t0_ns", "decode_error", "muted", "samples", "landed_at")
    withdraw = lambda: table.withdraw(reduce(DataFrame.unionByName, gone), batch) if gone else table.withdraw_none(spark, batch)
    side_by_side(lambda: table.write(out, batch), withdraw)


def decoded_units(spark: SparkSession, tables: LiveTables) -> DataFrame:
    """The decoded table with engineering units (``eu``) by each recording's latest configuration, so that a units line
    that lands late counts for all packets."""
    decoded = tables.read(spark, "decoded").drop("batch")
    scaled = with_channel_scale(decoded, tables.read(spark, "channel_config"))
    return scaled.select(*decoded.columns, eu_expr(F.col("samples"), F.col("mu_per_volt")).alias("eu"))


def start_landing(
    spark: SparkSession,
    landing_dir: str,
    tables: LiveTables,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start the landing, metadata and decode stream; returns the StreamingQuery."""
    tables.create(spark)

    def each(rows: DataFrame, batch: int) -> None:
        s = rows.sparkSession
        land_batch(s, rows, tables, batch)

        # Packets wait only for the end of their recording's configuration; all else is written while they are decoded.
        config_batch(s, tables, batch, lambda: decode_batch(s, tables, batch), lambda: metadata_batch(s, tables, batch))

    w = read_landing(spark, landing_dir, max_files_per_trigger).writeStream.foreachBatch(each)
    w = w.option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def wait(query) -> None:
    """Block until a started query has consumed its input (availableNow) or stopped."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
