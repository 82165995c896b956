"""Lost packets of a live capture: zeros take their place, and every loss and every late arrival is reported.

Samples are stored once, in the ``decoded`` table. The places of lost packets are worked out on reading, so a packet that
lands late takes its own place without any rewriting. A stream over the same table notes which packets did so.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.gap_fill import fill_gaps, lost_ranges
from ..operators.landing import DATA_KEY
from ..operators.summary import CHANNEL_KEY, SYS_KEY
from .live import LiveTables
from .versions import make_folder

EXTENT_SCHEMA = "recording_id string, system_id int, channel int, first_id long, last_id long"
LATE_SCHEMA = "recording_id string, system_id int, channel int, packet_id long, batch long"


class PacketLoss(RuntimeError):
    """A capture that must be complete has lost packets."""


def decoded(spark: SparkSession, tables: LiveTables) -> DataFrame:
    return tables.read(spark, "decoded").drop("batch")


def filled(spark: SparkSession, tables: LiveTables) -> DataFrame:
    """The capture so far with zeros for lost and unreadable packets (see ``fill_gaps``)."""
    return fill_gaps(decoded(spark, tables))


def late_fills(spark: SparkSession, tables: LiveTables) -> DataFrame:
    """Packets that landed after zeros had taken their place, with the micro-batch that brought them."""
    return spark.read.schema(LATE_SCHEMA).parquet(tables.path("late_fills"))


def start_loss_watch(spark: SparkSession, tables: LiveTables, checkpoint: str, fail_on_loss: bool = False, available_now: bool = True):
    """Watch the decoded packets for late arrivals; returns the streaming query.

    Each micro-batch writes the range of ids seen so far, and its late packets, into folders of its own number, so a
    replay after a failure replaces them. With ``fail_on_loss`` the query ends with ``PacketLoss`` once a micro-batch
    leaves a recording with missing packets; those that filled a gap before that are no loss.
    """
    tables.create(spark)
    make_folder(spark, tables.path("late_fills"))

    def each(batch: DataFrame, number: int) -> None:
        s = batch.sparkSession
        new = batch.select(*DATA_KEY).distinct().join(decoded(s, tables).select(*DATA_KEY), DATA_KEY, "left_semi").persist()
        now = new.groupBy(*CHANNEL_KEY).agg(F.min("packet_id").alias("first_id"), F.max("packet_id").alias("last_id"))
        folder = f"{tables.path('id_ranges')}/batch="
        before = s.read.schema(EXTENT_SCHEMA).parquet(f"{folder}{number - 1}") if number else now.filter(F.lit(False))
        box = before.groupBy(*SYS_KEY).agg(F.min("first_id").alias("lo"), F.max("last_id").alias("hi"))
        late = new.join(box, SYS_KEY).filter(F.col("packet_id").between(F.col("lo"), F.col("hi")))
        late = late.join(before.select(*CHANNEL_KEY), CHANNEL_KEY, "left_semi").select(*DATA_KEY)
        late.write.mode("overwrite").parquet(f"{tables.path('late_fills')}/batch={number}")
        ranges = before.unionByName(now).groupBy(*CHANNEL_KEY).agg(F.min("first_id").alias("first_id"), F.max("last_id").alias("last_id"))
        ranges.write.mode("overwrite").parquet(f"{folder}{number}")
        if fail_on_loss:
            touched = decoded(s, tables).join(now.select("recording_id").distinct(), "recording_id", "left_semi")
            lost = lost_ranges(touched).first()
            if lost is not None:
                raise PacketLoss(f"packets {lost.first_id} to {lost.last_id} of channel {lost.channel}, recording {lost.recording_id}")
        new.unpersist()

    stream = tables.table("decoded").changes(spark).writeStream.foreachBatch(each)
    stream = stream.option("checkpointLocation", checkpoint)
    return (stream.trigger(availableNow=True) if available_now else stream.trigger(processingTime="10 seconds")).start()
