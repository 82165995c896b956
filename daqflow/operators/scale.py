"""Counts to volts and engineering units.

Two precisions: double volts for text dumps, and single-precision volts as
the exported chunks hold them (the
counts-per-volt constant rounded to float32, the division done in double, the
result rounded to float32).  Engineering units multiply float32 volts by the
channel's units-per-volt in double and round to float32.
"""

from __future__ import annotations

import struct

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.constants import COUNTS_PER_VOLT
from .config import channel_config
from .decode import decoded_series, has_samples
from .landing import DATA_KEY

# The counts-per-volt constant rounded to float32, held as a double.
COUNTS_PER_VOLT_F32 = struct.unpack("<f", struct.pack("<f", COUNTS_PER_VOLT))[0]


def volts_double_expr(samples: Column) -> Column:
    return F.transform(samples, lambda x: x.cast("double") / F.lit(COUNTS_PER_VOLT))


def volts_float_expr(samples: Column) -> Column:
    return F.transform(samples, lambda x: (x.cast("double") / F.lit(COUNTS_PER_VOLT_F32)).cast("float"))


def eu_expr(samples: Column, mu_per_volt: Column) -> Column:
    """Engineering units of counts: float32(float32 volts * units-per-volt)."""
    return F.transform(
        samples,
        lambda x: ((x.cast("double") / F.lit(COUNTS_PER_VOLT_F32)).cast("float").cast("double") * mu_per_volt).cast(
            "float"
        ),
    )


def volts_double(valid: DataFrame) -> DataFrame:
    """Double volts per packet with samples (muted packets zero-filled)."""
    d = decoded_series(valid).filter(has_samples())
    return d.select(*DATA_KEY, volts_double_expr(F.col("samples")).alias("volts"))


def volts_float(valid: DataFrame) -> DataFrame:
    """Single-precision volts per packet with samples, as the dataset writer does."""
    d = decoded_series(valid).filter(has_samples())
    return d.select(*DATA_KEY, volts_float_expr(F.col("samples")).alias("v"))


def with_channel_scale(df: DataFrame, config: DataFrame) -> DataFrame:
    """Add ``mu_per_volt`` (1.0 without a config row) and ``mu_name`` by (recording, channel).

    The config side has at most 16 rows per recording; Spark's size-checked
    join selection (and adaptive execution at runtime) decides whether to
    broadcast it.
    """
    c = config.select("recording_id", "channel", "mu_per_volt", "mu_name")
    j = df.join(c, ["recording_id", "channel"], "left")
    return j.withColumn("mu_per_volt", F.coalesce(F.col("mu_per_volt"), F.lit(1.0)))


def engineering_units_of(series: DataFrame, config: DataFrame) -> DataFrame:
    d = with_channel_scale(series.filter(has_samples()), config)
    return d.select(*DATA_KEY, "mu_name", eu_expr(F.col("samples"), F.col("mu_per_volt")).alias("eu"))


def engineering_units(valid: DataFrame) -> DataFrame:
    """Float32 volts scaled by each channel's units-per-volt."""
    return engineering_units_of(decoded_series(valid), channel_config(valid))
