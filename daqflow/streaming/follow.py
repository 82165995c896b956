"""Live capture straight from recording files that boxes are still writing.

Each micro-batch gets the bytes that the files gained (see ``growing_files``), wherever these end. A packet is passed on as
soon as no later byte can change how it is read:

* The last 672 bytes may turn out to be the footer, so only packets that end before them count.
* Behind damage, a packet is taken only if another one follows. That is certain for positions at least two packets of the
  greatest length before those bytes.

What is undecided, at most about 130 kB of a file, is kept in the table of tails and read again with the next bytes. Old bytes
of the files are never opened again. ``finish`` reads the tails as the ends of their files; if a file grows after all, the next
micro-batch takes the place of what ``finish`` wrote.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.constants import BLOCK_SIZE, COUNTS_PER_VOLT, FOOTER_PACKET_BYTES
from ..operators import landing as L
from ..operators.decode import decoded_series
from ..operators.summary import CHANNEL_KEY, SYS_KEY
from ..sources import recording_file as RF
from ..sources.growing_files import GrowingFiles
from .blocks import aligned_blocks, reblock_batch
from .live import LiveTables, config_batch, land_batch, metadata_batch, of_batch
from .versions import Versioned, side_by_side

TAIL = "known long, base long, kept binary, offset long, searching boolean"
STATUS_KEY = "recording_id string, system_id int, channel int"
#: Running totals of a channel and how two of them are merged.
TOTALS = {
    "packets": F.sum,
    "samples": F.sum,
    "first_id": F.min,
    "last_id": F.max,
    "min_count": F.min,
    "max_count": F.max,
    "first_t_ns": F.min,
    "last_t_ns": F.max,
}


def tails(tables: LiveTables) -> Versioned:
    """What is undecided at the end of each file, and where reading goes on."""
    return Versioned(tables.path("tails"), f"recording_id string, {TAIL}", ("recording_id",), "recording_id string")


def totals(tables: LiveTables) -> Versioned:
    """Running totals of each channel."""
    values = ", ".join(f"{name} {'int' if name.endswith('count') else 'long'}" for name in TOTALS)
    return Versioned(tables.path("totals"), f"{STATUS_KEY}, {values}", tuple(CHANNEL_KEY), STATUS_KEY)


# ---------------------------------------------------------------- bytes to packets


def joined_pieces(pieces: DataFrame, tail: DataFrame) -> DataFrame:
    """New pieces, the first of each file behind its tail, with the place where reading goes on in the file."""
    t = tail.select(F.col("recording_id").alias("file"), F.col("known").alias("lo"), "base", "kept")
    p = pieces.join(t, ["file", "lo"], "left")
    piece = F.when(F.col("kept").isNull(), F.col("piece")).otherwise(F.concat("kept", "piece"))
    p = p.select("file", "known", F.coalesce("base", "lo").alias("lo"), "upto", piece.alias("piece"))
    at = tail.select(F.col("recording_id").alias("file"), "offset", "searching")
    return p.join(at, "file", "left").withColumns(
        {"offset": F.coalesce("offset", F.lit(RF.FIRST_PACKET)).cast("long"), "searching": F.coalesce("searching", F.lit(False))}
    )


def read_pieces(pieces: DataFrame, file_end: Column) -> DataFrame:
    """Packets and skipped ranges of pieces from ``joined_pieces``, up to ``file_end``."""
    cut = pieces.select("file", file_end.cast("long").alias("file_end"), "lo", F.least("upto", file_end).cast("long").alias("hi"), "piece")
    return RF.packets(cut, pieces.select("file", "offset", "searching").distinct())


def _end(of: str = "payload") -> Column:
    head = F.when(F.col("packet_type").isNull(), 0).otherwise(RF.BASE_PACKET_BYTES)
    return F.col("byte_offset") + head + F.octet_length(of)


def decided(found: DataFrame, pieces: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The part of ``found`` that later bytes can't change, and the new tail of each file."""
    limit = F.col("known") - FOOTER_PACKET_BYTES
    certain = limit - 2 * RF.MAX_PACKET
    files = pieces.groupBy("file").agg(*[F.first(c).alias(c) for c in ("known", "offset", "searching")])
    ends = found.select("file", "byte_offset", F.col("packet_type").isNull().alias("skipped"), _end().alias("end"))
    open_skip = F.min(F.when(F.col("skipped") & (F.col("end") > certain), F.col("byte_offset")))
    ends = ends.join(files, "file").groupBy("file").agg(open_skip.alias("open"), F.max("end").alias("end"))
    at = files.join(ends, "file", "left").select(
        "file",
        "known",
        F.coalesce(F.when(F.col("open").isNotNull(), F.greatest("open", certain)), "end", "offset").alias("offset"),
        F.when(F.col("open").isNotNull(), (F.col("open") <= certain) | (F.col("searching") & (F.col("open") == F.col("offset"))))
        .otherwise(F.col("end").isNull() & F.col("searching"))
        .alias("searching"),
    )
    at = at.withColumn("base", F.least("offset", F.greatest(limit, F.lit(0))))
    sure = found.join(at.select("file", F.col("offset").alias("__to")), "file").filter(F.col("byte_offset") < F.col("__to"))
    part = F.substring("payload", F.lit(1), (F.col("__to") - F.col("byte_offset")).cast("int"))
    sure = sure.withColumn("payload", F.when(F.col("packet_type").isNull(), part).otherwise(F.col("payload"))).drop("__to")
    holds = pieces.select("file", "lo", "upto", "piece").join(at, "file").filter((F.col("lo") <= F.col("base")) & (F.col("base") < F.col("upto")))
    kept = F.substring("piece", (F.col("base") - F.col("lo") + 1).cast("int"), (F.col("known") - F.col("base")).cast("int"))
    return sure, holds.select(F.col("file").alias("recording_id"), "known", "base", kept.alias("kept"), "offset", "searching")


def read_tails(tail: DataFrame) -> DataFrame:
    """Packets and skipped ranges of the tails if the files are complete."""
    at = F.col("known") - FOOTER_PACKET_BYTES
    mark = F.substring("kept", (at - F.col("base") + 1).cast("int"), F.lit(1))
    end = F.when((at >= 0) & (F.hex(mark) == f"{RF.FOOTER_TYPE:X}"), at).otherwise(F.col("known"))
    pieces = tail.withColumn("file_end", end)
    pieces = pieces.selectExpr("recording_id file", "file_end", "base lo", "known upto", "kept piece", "offset", "searching")
    return read_pieces(pieces, F.col("file_end"))


# ---------------------------------------------------------------- packets to tables


def count_batch(spark: SparkSession, tables: LiveTables, batch: int) -> None:
    """Add the batch's decoded packets to the totals of their channels; older packets are not read."""
    table = totals(tables)
    new = of_batch(tables.read(spark, "decoded"), batch).select(
        *CHANNEL_KEY,
        F.lit(1).cast("long").alias("packets"),
        F.greatest(F.coalesce(F.size("samples"), F.lit(0)), F.lit(0)).cast("long").alias("samples"),
        F.col("packet_id").alias("first_id"),
        F.col("packet_id").alias("last_id"),
        F.array_min("samples").alias("min_count"),
        F.array_max("samples").alias("max_count"),
        F.col("t0_ns").alias("first_t_ns"),
        F.col("t0_ns").alias("last_t_ns"),
    )
    merge = lambda df: df.groupBy(*CHANNEL_KEY).agg(*[of(name).alias(name) for name, of in TOTALS.items()])
    new = merge(new).persist()
    old = table.current(spark, before=batch).join(new.select(*CHANNEL_KEY), CHANNEL_KEY, "left_semi")
    now = merge(old.select(*new.columns).unionByName(new))
    side_by_side(lambda: table.write(now, batch), lambda: table.withdraw(new, batch))
    new.unpersist()


def store_batch(spark: SparkSession, found: DataFrame, tables: LiveTables, batch: int, block_size: int) -> None:
    """Land found packets, the first in a file of equal ones, and bring all tables that depend on them up to date."""
    raw = found.withColumnRenamed("file", "recording_id").withColumn("landed_at", F.timestamp_micros("byte_offset")).persist()
    land_batch(spark, raw, tables, batch)
    side_by_side(
        lambda: metadata_batch(spark, tables, batch),
        lambda: config_batch(spark, tables, batch),
        lambda: decoded_batch(spark, tables, batch, block_size),
    )
    raw.unpersist()


def decoded_batch(spark: SparkSession, tables: LiveTables, batch: int, block_size: int) -> None:
    """Decode the batch's packets, whatever the configuration, and bring totals and blocks up to date."""
    decoded = tables.table("decoded")
    new = of_batch(tables.read(spark, "packets"), batch)
    series = decoded_series(new).select(*L.DATA_KEY, "t0_ns", "decode_error", "muted", "samples", "landed_at")
    gone = tables.table("packets").withdrawn(spark).filter((F.col("batch") == batch) & (F.col("payload_type") == 2))
    side_by_side(lambda: decoded.write(series, batch), lambda: decoded.withdraw(gone, batch))
    changed = of_batch(tables.read(spark, "decoded"), batch).select(*L.DATA_KEY)
    side_by_side(lambda: count_batch(spark, tables, batch), lambda: reblock_batch(spark, changed, tables, batch, block_size))


def follow_batch(spark: SparkSession, pieces: DataFrame, tables: LiveTables, batch: int, block_size: int = BLOCK_SIZE) -> None:
    """One micro-batch: new bytes of the files to packets, blocks and totals."""
    table = tails(tables)
    pieces = joined_pieces(pieces, table.current(spark, before=batch)).persist()
    found = read_pieces(pieces, F.col("known") - FOOTER_PACKET_BYTES).persist()
    sure, tail = decided(found, pieces)
    store_batch(spark, sure, tables, batch, block_size)
    side_by_side(lambda: table.write(tail, batch), lambda: table.withdraw(tail, batch))
    found.unpersist()
    pieces.unpersist()


def create(spark: SparkSession, tables: LiveTables) -> None:
    tables.create(spark)
    tails(tables).create(spark)
    totals(tables).create(spark)


def start_following(
    spark: SparkSession,
    folder: str,
    tables: LiveTables,
    checkpoint: str,
    block_size: int = BLOCK_SIZE,
    available_now: bool = True,
    processing_time: str = "10 seconds",
):
    """Follow all recording files in ``folder``; returns the streaming query.

    File names take the place of recording ids. With ``available_now`` the query ends once it has read what is there.
    """
    create(spark, tables)
    spark.dataSource.register(GrowingFiles)

    def each(pieces: DataFrame, batch: int) -> None:
        follow_batch(pieces.sparkSession, pieces, tables, batch, block_size)

    w = spark.readStream.format("growing_files").load(folder).writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    return (w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time)).start()


def finish(spark: SparkSession, tables: LiveTables, block_size: int = BLOCK_SIZE) -> None:
    """Take the files as complete and read their tails to the end. Call it while no query follows them."""
    table = tails(tables)
    last = table.current(spark).agg(F.max("batch")).first()[0]
    if last is None:
        return
    # The next micro-batch has this number too, and would replace these rows.
    store_batch(spark, read_tails(table.current(spark)), tables, last + 1, block_size)


def channel_status(spark: SparkSession, tables: LiveTables) -> DataFrame:
    """Each channel of each file so far: packets, ids missing between its first and last, samples, range and blocks.

    ``min_v`` and ``max_v`` are null without samples. ``blocks`` counts those that all 16 channels of the box have.
    """
    volts = lambda count: F.col(count).cast("double") / F.lit(COUNTS_PER_VOLT)
    full = aligned_blocks(tables.read(spark, "blocks")).groupBy(*SYS_KEY).agg(F.count("*").alias("blocks"))
    return totals(tables).current(spark).join(full, SYS_KEY, "left").select(
        *CHANNEL_KEY,
        "packets",
        (F.col("last_id") - F.col("first_id") + 1 - F.col("packets")).alias("lost_packets"),
        "samples",
        volts("min_count").alias("min_v"),
        volts("max_count").alias("max_v"),
        "first_t_ns",
        "last_t_ns",
        F.coalesce("blocks", F.lit(0)).cast("long").alias("blocks"),
    )
