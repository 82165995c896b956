"""daqflow: Spark jobs for packet recordings of 16-channel data-acquisition boxes.

Recordings land as rows of packets (one row per packet, many recordings per
table).  The jobs in this package split channel data from metadata, decode the
packed ADC words, read each recording's configuration commands, convert counts
to volts and engineering units, measure sample rates, check counts, gaps and
clocks, cut every channel into aligned fixed-size blocks and write the result
as partitioned Parquet or CSV, in batch or with Structured Streaming.

Every function takes and returns Spark DataFrames and stays lazy; nothing is
collected to the driver.
"""

__version__ = "0.1.0"
