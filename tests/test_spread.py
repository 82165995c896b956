"""How rows are dealt to tasks and files, where thousands of recordings are small."""

import os

import numpy as np
from pyspark.sql import functions as F

from daqflow.llm.suffix_dedup import anchored
from daqflow.operators import self_test, signal
from daqflow.plans import batch, jobs
from daqflow.sources import recording_file as RF


def test_files_of_many_small_recordings_are_written_by_many_tasks(spark, scratch):
    rows = spark.range(64).select(F.concat(F.lit("r"), "id").alias("recording_id"), "id")
    path = os.path.join(scratch, "t")
    jobs._overwrite_partitions(rows.groupBy("recording_id").agg(F.max("id").alias("id")), path)
    files = [f for _, _, names in os.walk(path) for f in names if f.startswith("part-")]
    assert len(files) == 64 and len({f.split("-")[1] for f in files}) > 4
    assert spark.read.parquet(path).count() == 64


def test_persisted_rows_are_coalesced(spark):
    few = spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count().persist()
    assert few.count() == 7 and few.rdd.getNumPartitions() < 8
    few.unpersist()


def test_quantiles_are_the_same_for_short_and_long_channels(spark, sf_dir):
    valid = batch.valid_packets(spark, sf_dir)
    short, long = (signal.volts_quantiles(valid, whole_bytes=n).collect() for n in (1 << 26, 0))
    assert short and sorted(map(str, short)) == sorted(map(str, long))


def test_channels_are_fitted_in_many_tasks(spark, sf_dir):
    fits = self_test.self_test_report(batch.valid_packets(spark, sf_dir))
    assert fits.rdd.getNumPartitions() > 4


def test_a_short_phrase_in_two_texts_is_no_common_core():
    letters = np.random.default_rng(1).integers(97, 123, 400).astype(np.uint8).tobytes()
    cores = lambda text: set(anchored([text], 50)[5].tolist())
    phrase, passage = letters[:20], letters[:60]
    assert not cores(letters[100:200] + phrase + letters[200:250]) & cores(letters[250:320] + phrase + letters[320:])
    assert cores(letters[100:200] + passage + letters[200:250]) & cores(letters[250:320] + passage + letters[320:])


def test_many_small_recordings_share_files_and_are_replaced_alone(spark, scratch):
    path = os.path.join(scratch, "t")
    rows = spark.range(500).select(F.concat(F.lit("r"), "id").alias("recording_id"), F.col("id").alias("n"))
    jobs._replace_recordings(rows.union(spark.sql("SELECT CAST(NULL AS STRING), -1L")), path)
    files = [f for _, _, names in os.walk(path) for f in names if f.startswith("part-")]
    assert len(files) <= jobs.FOLDERS
    changed = rows.where("n < 2").select("recording_id", F.lit(7000).cast("long").alias("n"))
    jobs._replace_recordings(changed.union(spark.sql("SELECT CAST(NULL AS STRING), -2L")), path)
    got = {r.recording_id: r.n for r in spark.read.parquet(path).collect()}
    assert got == {None: -2, "r0": 7000, "r1": 7000} | {f"r{i}": i for i in range(2, 500)}
    assert spark.read.parquet(path).count() == 501
    one = jobs.read_recording(spark, path, "r17")
    assert [tuple(r) for r in one.collect()] == [("r17", 17)]
    assert "PartitionFilters: [isnotnull(folder" in one._jdf.queryExecution().executedPlan().toString()


def test_a_table_with_a_folder_for_each_recording_keeps_them(spark, scratch):
    path = os.path.join(scratch, "t")
    rows = spark.range(5).select(F.concat(F.lit("r"), "id").alias("recording_id"), "id")
    rows.write.partitionBy("recording_id").parquet(path)
    jobs._replace_recordings(rows.where("id = 3"), path)
    assert sorted(n for n in os.listdir(path) if "=" in n) == [f"recording_id=r{i}" for i in range(5)]
    assert spark.read.parquet(path).count() == 5


def test_pieces_of_many_files_are_linked_in_many_tasks(spark):
    kind = "file string, lo long, hi long, start array<long>, followed array<boolean>, leaves array<long>"
    pieces = spark.createDataFrame([(str(i), RF.FIRST_PACKET, RF.FIRST_PACKET + 10, [], [], []) for i in range(64)], kind)
    linked = RF.entries(pieces)
    assert linked.count() == 64 and linked.rdd.getNumPartitions() > 4
