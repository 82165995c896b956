"""Write jobs: land packets, export chunks with their attributes, dump text.

A rerun replaces exactly the recordings it touches and never appends a second
copy; and each job only removes what it wrote itself. Landed packets and dumps
have a folder for each recording. In datasets and typed tables, which are many
and mostly small, recordings share folders (see ``_replace_recordings``).
"""

from __future__ import annotations

import os
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.constants import BLOCK_SIZE, PACKET_START
from ..session import scratch_path
from ..operators import config as C
from ..operators import decode as D
from ..operators import dumps as DU
from ..operators import files as FI
from ..operators import landing as L
from ..operators import meta as M
from ..operators import overwrite as O
from ..operators import reblock as R
from ..operators import repair as RP
from ..operators import scale as S
from ..operators import summary as Y
from ..sources import recording_file as RF
from ..sources.file_writer import WholeFiles
from ..sources.tables import PACKETS_SCHEMA, read_packets
from ..streaming.versions import side_by_side

#: Rows of one recording that go to one file: packets by their id, chunks by their block.
PACKETS_A_FILE, BLOCKS_A_FILE = 1 << 15, 1 << 6
#: Folders that the recordings of a table share.
FOLDERS = 64


def _overwrite_partitions(df: DataFrame, path: str, fmt: str = "parquet", spread: Column | None = None, **options) -> None:
    """Replace the recordings that ``df`` holds.

    The rows of a recording meet in one file, or in one for each value of ``spread``, so the number of files follows the
    data and not the number of tasks. Opening a file takes longer than writing a small one, so recordings are dealt to a
    fixed number of tasks: left to itself, Spark gathers small rows of thousands of recordings in one task, which then
    writes thousands of files one after the other. Tasks also move their files to where the last step swaps whole folders.
    """
    if fmt == "parquet" and _shares_folders(df.sparkSession, path):
        return _replace_recordings(df, path, spread)
    keys = [F.col("recording_id")] + ([spread] if spread is not None else [])
    w = (
        df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), F.xxhash64(*keys)).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("mapreduce.fileoutputcommitter.algorithm.version", "2")
        .partitionBy("recording_id")
    )
    for k, v in options.items():
        w = w.option(k, v)
    w.format(fmt).save(path)


def _folder(recording: Column) -> Column:
    return F.pmod(F.xxhash64(recording), F.lit(FOLDERS)).cast("int")


def _shares_folders(spark: SparkSession, path: str) -> bool:
    """Whether the table at ``path`` was written by ``_replace_recordings``."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path, "folder=*")
    return len(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(p) or []) > 0


def _replace_recordings(df: DataFrame, path: str, spread: Column | None = None) -> None:
    """Replace the recordings that ``df`` holds in a table whose recordings share a fixed number of folders.

    So the number of files follows the number of tasks, and not that of recordings, each of which may have a few rows only.
    Rows are sorted by recording, so one can still be read alone (see ``read_recording``). Other recordings in the same
    folders are written again as they are. ``spread`` deals the rows of a long recording to several tasks. A table that has
    a folder for each recording keeps them.
    """
    spark = df.sparkSession
    rows = df.withColumn("folder", _folder(F.col("recording_id")))
    if _shares_folders(spark, path):
        new = rows.select("folder", "recording_id").distinct().persist()
        old = spark.read.schema(df.schema).parquet(path).join(F.broadcast(new.select("folder").distinct()), "folder", "left_semi")
        same = old["recording_id"].eqNullSafe(new["recording_id"])
        rows = rows.unionByName(old.join(new, same, "left_anti"))
    elif _exists(spark, path):
        return _overwrite_partitions(df, path, spread=spread)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    share = max(1, tasks // FOLDERS)
    keys = [F.col("recording_id")] + ([spread] if spread is not None else [])
    dealt = rows.repartitionById(tasks, (F.col("folder") * share + F.pmod(F.xxhash64(*keys), F.lit(share))).cast("int"))
    w = dealt.sortWithinPartitions("folder", "recording_id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    w.partitionBy("folder").parquet(path)


def read_recording(spark: SparkSession, path: str, recording: str) -> DataFrame:
    """One recording of a dataset's or typed table; only the files of its folder are opened."""
    rows = spark.read.parquet(path)
    return rows.filter((F.col("folder") == _folder(F.lit(recording))) & (F.col("recording_id") == recording)).drop("folder")


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def state_of(spark: SparkSession, path: str) -> tuple[int, int, int]:
    """Files, bytes and last change of a table, which tell whether it was written anew; no list of its files is made."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    held = store.getContentSummary(p)
    return held.getFileCount(), held.getLength(), store.getFileStatus(p).getModificationTime()


def read_landed(spark: SparkSession, path: str) -> DataFrame:
    """A landed packet table. Its schema is declared, so recordings named by numbers keep their names."""
    schema = L.land_packets(spark.createDataFrame([], PACKETS_SCHEMA)).schema
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def _by_packet() -> Column:
    return F.floor(F.col("packet_id") / PACKETS_A_FILE)


# ---------------------------------------------------------------- landing


def land(spark: SparkSession, raw_path: str, table_path: str, quarantine_path: str) -> None:
    """Land raw packet files into the clean packet table, upserting by packet key.

    Rows already in the table take part in the repeat choice, so landing the
    same input again, or input whose rows landed before, leaves the table as
    it was.  Only recordings present in the new input are rewritten.
    """
    raw = read_packets(spark, raw_path)
    bad = L.quarantine(raw)
    if _exists(spark, quarantine_path):
        # Rows that an earlier run of the same input has written stay as they are.
        old = spark.read.schema(bad.schema).parquet(quarantine_path)
        bad = bad.exceptAll(old.select(*bad.columns)).checkpoint(eager=True)
    bad.write.mode("append").partitionBy("recording_id").parquet(quarantine_path)
    framed = L.well_framed(raw).select(*L.LANDED_COLUMNS, "packet_type")
    if _exists(spark, table_path):
        touched = framed.select("recording_id").distinct()
        old = read_landed(spark, table_path).join(touched, "recording_id", "left_semi")
        old = old.select(*L.LANDED_COLUMNS, F.lit(PACKET_START).alias("packet_type"))
        framed = framed.unionByName(old)
    valid = L.land_packets(framed)
    # Materialise before overwriting partitions that the plan also reads.
    valid = valid.checkpoint(eager=True) if _exists(spark, table_path) else valid
    _overwrite_partitions(valid, table_path, spread=_by_packet())


def upsert_overrides(spark: SparkSession, table_path: str, overrides: DataFrame, report_path: str) -> None:
    """Rewrite overridden channel payloads in the landed packet table by key, and
    write the overrides that match no packet to ``report_path``."""
    valid = read_landed(spark, table_path)
    O.unmatched_overrides(valid, overrides).write.mode("overwrite").parquet(report_path)
    touched = O.latest_overrides(overrides).select("recording_id").distinct()
    part = valid.join(touched, "recording_id", "left_semi")
    updated = O.apply_overrides(part, overrides).checkpoint(eager=True)
    _overwrite_partitions(updated.select(*valid.columns), table_path, spread=_by_packet())


# ---------------------------------------------------------------- export


def export(
    spark: SparkSession,
    packets_path: str,
    out_path: str,
    block_size: int = BLOCK_SIZE,
    recordings: list[str] | None = None,
    resume: bool = True,
) -> None:
    """Batch export: chunks of engineering units plus channel_config and
    recording_summary, all partitioned by recording.

    ``recordings`` limits the export to those recording ids.  With ``resume``,
    recordings whose summary is already written (the summary is written last,
    so it marks a complete recording) are skipped.
    """
    valid = read_landed(spark, packets_path)
    if recordings is not None:
        valid = valid.filter(F.col("recording_id").isin(list(recordings)))
    if resume:
        valid = _not_in(valid, os.path.join(out_path, "recording_summary"))
    export_packets(valid, out_path, block_size)


def _not_in(rows: DataFrame, path: str) -> DataFrame:
    """Rows of recordings that the table at ``path`` lacks."""
    if not _exists(rows.sparkSession, path):
        return rows
    done = rows.sparkSession.read.schema("recording_id string").parquet(path).distinct()
    return rows.join(done, "recording_id", "left_anti")


def export_packets(valid: DataFrame, out_path: str, block_size: int = BLOCK_SIZE) -> None:
    """Write channel_config, chunks and, last, recording_summary of landed packets."""
    _, eos, state = C.config_state(valid)
    config = C.channel_config_of(eos, state)
    chunks, spread = R.export_blocks(valid, config, block_size), F.floor(F.col("block_id") / BLOCKS_A_FILE)
    side_by_side(
        lambda: _replace_recordings(config, os.path.join(out_path, "channel_config")),
        lambda: _replace_recordings(chunks, os.path.join(out_path, "chunks"), spread),
    )
    _replace_recordings(Y.recording_summary(valid, block_size), os.path.join(out_path, "recording_summary"))


def export_files(files: DataFrame, file: str, content: str, out_path: str, block_size: int = BLOCK_SIZE) -> DataFrame:
    """From whole recording files to the dataset; returns the chunks of ``files`` as written.

    Writes header_packets, footer_packets, skipped_bytes (what no packet could be read from), packets, channel_config,
    chunks and recording_summary. Of packets written twice, the first in the file counts. The summary is written last: a
    rerun skips the files that have one and replaces what a stopped run has left of the others.
    """
    spark, table = files.sparkSession, lambda name: os.path.join(out_path, name)
    todo = _not_in(files.withColumn("recording_id", F.col(file).cast("string")), table("recording_summary"))
    parts = RF.file_parts(todo, "recording_id", content).withColumnRenamed("file", "recording_id")
    _overwrite_partitions(parts.select("recording_id", "stream_byte", F.col("header_raw").alias("raw")), table("header_packets"))
    closed = parts.where("footer_raw IS NOT NULL")
    _overwrite_partitions(closed.select("recording_id", F.col("footer_raw").alias("raw")), table("footer_packets"))

    found = RF.packets(RF.pieces_of_table(todo, "recording_id", content)).withColumnRenamed("file", "recording_id")
    scanned = scratch_path(spark, "scanned-files")
    found.write.parquet(scanned)
    found = spark.read.schema(found.schema).parquet(scanned)
    skipped = L.quarantine(found).select("recording_id", "byte_offset", F.col("payload").alias("bytes"))
    _overwrite_partitions(skipped, table("skipped_bytes"))
    # The place in the file stands for the time of landing, so that the first copy of a packet wins.
    valid = L.land_packets(found.withColumn("landed_at", F.timestamp_micros("byte_offset")))
    _overwrite_partitions(valid, table("packets"), spread=_by_packet())

    landed = read_landed(spark, table("packets")).join(todo.select("recording_id"), "recording_id", "left_semi")
    export_packets(landed, out_path, block_size)
    return read_chunks(spark, out_path).join(files.select(F.col(file).cast("string").alias("recording_id")), "recording_id", "left_semi")


def repair_files(files: DataFrame, file: str, name: str, content: str, out_path: str) -> DataFrame:
    """Write a whole file for each damaged or unclosed one (see ``repaired_files``); returns them with what was left out.

    New files go to ``files`` below ``out_path`` under their old names, all at once when the last is done. Names that occur
    twice get their file's id as a folder. ``not_repaired`` lists the files that end inside their header.
    """
    spark = files.sparkSession
    spark.dataSource.register(WholeFiles)
    old = files.select(F.col(file).cast("string").alias("recording_id"), F.col(name).alias("file_name"), F.col(content).alias("content"))
    size = F.coalesce(F.octet_length("content"), F.lit(0))
    short = old.where(size < RF.FIRST_PACKET).select("recording_id", "file_name", size.alias("file_bytes"))
    short.write.mode("overwrite").parquet(os.path.join(out_path, "not_repaired"))
    scanned, repaired = scratch_path(spark, "scanned-files"), scratch_path(spark, "repaired-files")
    found = RF.packets(RF.pieces_of_table(old, "recording_id", "content")).withColumnRenamed("file", "recording_id")
    found.write.parquet(scanned)
    new = RP.repaired_files(old, spark.read.schema(found.schema).parquet(scanned))
    new.write.parquet(repaired)
    new = spark.read.schema(new.schema).parquet(repaired)
    once = old.groupBy("file_name").agg(F.count("*").alias("__n"))
    names = old.select("recording_id", "file_name").join(once, "file_name")
    target = F.when(F.col("__n") > 1, F.concat_ws("/", "recording_id", "file_name")).otherwise(F.col("file_name"))
    named = new.join(names, "recording_id").select(target.alias("file_name"), "content")
    named.write.format("whole_files").mode("append").save(os.path.join(out_path, "files"))
    return new


def read_chunks(spark: SparkSession, out_path: str) -> DataFrame:
    """The chunks of a written dataset."""
    schema = "recording_id string, system_id int, block_id long, channel int, v array<float>"
    return spark.read.schema(schema).parquet(os.path.join(out_path, "chunks")).select("recording_id", "system_id", "block_id", "channel", "v")


def check_export(valid: DataFrame, out_path: str, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Write the dataset of landed packets, read it back and compare it with values computed afresh.

    One row for each recording and box of the summary, with the missing, extra and wrong chunks.
    """
    spark, box = valid.sparkSession, ["recording_id", "system_id"]
    export_packets(valid, out_path, block_size)
    key = [*box, "block_id", "channel"]
    total = F.aggregate("v", F.lit(0.0), lambda a, x: a + F.abs(x.cast("double")))
    stored = read_chunks(spark, out_path).groupBy(*key).agg(
        F.count("v").alias("copies"), F.min("v").alias("low"), F.max("v").alias("high"), F.sum(total).alias("sum_abs")
    )
    config = C.channel_config(valid)
    counts = S.with_channel_scale(R.reblock_aligned(valid, block_size), config)
    expected = counts.select(*key, S.eu_expr(F.col("counts"), F.col("mu_per_volt")).alias("expected"))
    both = F.col("expected").isNotNull() & F.col("copies").isNotNull()
    chunks = expected.join(stored, key, "full").groupBy(*box).agg(
        F.count_distinct(F.when(F.col("copies") > 0, F.col("block_id"))).alias("blocks"),
        F.count_if(F.col("copies").isNull()).alias("missing"),
        F.sum(F.coalesce("copies", F.lit(0)) - F.when(both, 1).otherwise(0)).alias("extra"),
        F.count_if(both & ((F.col("low") != F.col("expected")) | (F.col("high") != F.col("expected")))).alias("wrong"),
        F.coalesce(F.sum("sum_abs"), F.lit(0.0)).alias("sum_abs"),
    )

    def differing(fresh: DataFrame, name: str, by: list[str]) -> DataFrame:
        back = spark.read.schema(fresh.schema).parquet(os.path.join(out_path, name)).select(*fresh.columns)
        return fresh.exceptAll(back).union(back.exceptAll(fresh)).select(*by, F.lit(False).alias(f"{name}_ok")).distinct()

    summary = Y.recording_summary(valid, block_size)
    rows = summary.select(*box).join(chunks, box, "left")
    rows = rows.join(differing(config, "channel_config", box[:1]), "recording_id", "left").join(differing(summary, "recording_summary", box), box, "left")
    fine = [F.coalesce(f"{name}_ok", F.lit(True)) for name in ("channel_config", "recording_summary")]
    numbers = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("blocks", "missing", "extra", "wrong")]
    out = rows.select(
        *box, F.lit(block_size).alias("block_size"), *numbers, F.coalesce("sum_abs", F.lit(0.0)).alias("sum_abs"), fine[0].alias("config_ok"), fine[1].alias("summary_ok")
    )
    return out.withColumn("ok", F.col("config_ok") & F.col("summary_ok") & (F.col("missing") + F.col("extra") + F.col("wrong") == 0))


# ---------------------------------------------------------------- typed tables


def build_tables(raw: DataFrame, headers: DataFrame, footers: DataFrame, out_path: str) -> DataFrame:
    """Write every typed table of the recordings, and return what they hold.

    The manifest has rows and first and last packet id of every table and recording, taken from the written tables. A
    rerun replaces the recordings it touches, quarantined rows (bad framing) included.
    """
    spark, landed = raw.sparkSession, os.path.join(out_path, "packets")
    side_by_side(
        lambda: _replace_recordings(L.quarantine(raw).distinct(), os.path.join(out_path, "quarantine")),
        lambda: _replace_recordings(L.land_packets(raw), landed, _by_packet()),
    )
    valid = read_landed(spark, landed)
    tables = {
        "lcs": C.lcs_parse(valid),
        "ptp4l": M.ptp4l_stats(valid),
        "phc2sys": M.phc2sys_stats(valid),
        "pps_sync": M.pps_sync_stats(valid),
        "time_stamps": M.time_stamps(valid),
        "record_events": M.record_events(valid),
        "recording_header": FI.recording_header(headers),
        "recording_footer": FI.recording_footer(footers),
        "channel_config": C.channel_config(valid),
        "blocks": D.unpack_samples(valid),
    }
    counts = {name: "packet_id" in rows.columns for name, rows in tables.items()}
    write = lambda name: _replace_recordings(tables[name], os.path.join(out_path, name), _by_packet() if counts[name] else None)
    side_by_side(*[partial(write, name) for name in tables])
    manifest = []
    for name, rows in tables.items():
        path, counted = os.path.join(out_path, name), counts[name]
        ids = F.col("packet_id") if counted else F.lit(None).cast("long")
        back = spark.read.schema(rows.schema).parquet(path).groupBy(F.lit(name).alias("table_name"), "recording_id")
        manifest.append(back.agg(F.count("recording_id").alias("n_rows"), F.min(ids).alias("first_packet_id"), F.max(ids).alias("last_packet_id")))
    return reduce(DataFrame.union, manifest)


def merge_footers(spark: SparkSession, footer_table: str, footers: DataFrame, packets_path: str) -> None:
    """Add rebuilt footers for recordings without a valid one; valid footers stay."""
    valid = spark.read.parquet(packets_path)
    rebuilt = FI.reconstruct_footer(footers, valid).select(
        "recording_id",
        F.lit(False).alias("footer_ok"),
        "start_ns",
        "end_ns",
        "sample_counts",
        F.lit(None).cast("bigint").alias("file_size"),
        F.lit(None).cast("string").alias("keyword_value"),
        F.lit(True).alias("rebuilt"),
    )
    decoded = FI.recording_footer(footers).withColumn("rebuilt", F.lit(False))
    merged = decoded.filter("footer_ok").unionByName(rebuilt)
    if _exists(spark, footer_table):
        kept = spark.read.schema(merged.schema).parquet(footer_table).filter("footer_ok").select("recording_id")
        merged = merged.filter("footer_ok").unionByName(merged.filter("NOT footer_ok").join(kept, "recording_id", "left_anti"))
        merged = merged.checkpoint(eager=True)
    _overwrite_partitions(merged, footer_table)


# ---------------------------------------------------------------- dumps


def dump_csv(spark: SparkSession, packets_path: str, out_path: str) -> None:
    """Long CSV of volts, one line per sample, one folder per recording."""
    rows = DU.volts_rows(read_landed(spark, packets_path))
    _overwrite_partitions(rows, out_path, "csv", spread=F.floor(F.col("packet_id") / 1024), header="true")


def dump_wide(spark: SparkSession, packets_path: str, out_path: str) -> None:
    """Wide capture text: per packet id one header line of sample indices, then one comma-separated line per channel.

    One folder of text files per recording; a packet's lines stay together, and each file holds its packets in order.
    """
    packet = ["recording_id", "system_id", "packet_id"]
    lines = F.transform(F.array_sort(F.collect_list(F.struct("channel", "line"))), lambda x: x["line"])
    texts = DU.wide_lines(read_landed(spark, packets_path)).groupBy(*packet).agg(F.first("header").alias("header"), lines.alias("lines"))
    texts = texts.withColumn("value", F.concat_ws("\n", "header", "lines"))
    spread = F.floor(F.col("packet_id") / 1024)
    ordered = texts.repartition("recording_id", spread).sortWithinPartitions(*packet)
    w = ordered.select("recording_id", "value").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    w.partitionBy("recording_id").text(out_path)
