"""Fixed values of the packet format: type bytes, payload types, codes and labels.

These values must equal the acquisition box's own definitions for results to
be right, so they are written out plainly here, in the box's own order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Start byte of a base packet, header packet and footer packet.
PACKET_START = 170
FOOTER_TYPE = 171
HEADER_TYPE = 172

# Sizes in bytes: base packet header, recording header packet, footer packet,
# channel payload header (three 32-bit words).
BASE_PACKET_BYTES = 16
HEADER_PACKET_BYTES = 5121
FOOTER_PACKET_BYTES = 672
CHANNEL_HEADER_BYTES = 12

# First byte of a recording file (stream byte, or file version).
STREAM_BYTES = (99, 100)

# Payload types.
CH_DATA = 2
PTP4L = 3
PHC2SYS = 4
PPS_SYNC = 5
LCS_CMD = 6
TIME_STAMPS = 11
RECORD_EVENT = 12
META_TYPES = (PTP4L, PHC2SYS, PPS_SYNC, LCS_CMD, TIME_STAMPS, RECORD_EVENT)
STATS_TYPES = (PTP4L, PHC2SYS, PPS_SYNC, TIME_STAMPS)

# Payload type labels.
PAYLOAD_LABELS = {
    2: "CH_DATA",
    3: "PTP4L",
    4: "PHC2SYS",
    5: "PPS_SYNC",
    6: "LCS_CMD",
    11: "TIME_STAMPS",
    12: "RECORD_EVENT",
}

# Number of channels of a box.
N_CHANNELS = 16

# Counts per volt of the converter: 2^24 / (4.095 * 2) / 2.44180.  Counts are
# divided by it to get volts (full scale about +-9.99917 V).
COUNTS_PER_VOLT = 838930.3473257934

# Sample range of a 24-bit converter, and the largest value a 16-bit pack can
# hold once scaled by 256.
SAMPLE_MIN = -8388608
SAMPLE_MAX = 8388607
SAMPLE_MAX_PACK16 = 8388352

# Decode and time codes.
NO_ERROR = 0
ERR_SIZE_ZERO = -2
ERR_SIZE_GT_SAMPLES = -3
ERR_SIZE_LT_SAMPLES = -4
ERR_BAD_PACK = -5
ERR_SMALLER_THAN_HEADER = -6
ERR_TIME_SIZE = -8
ERR_BAD_PACKET_TYPE = -9
# Codes after which a packet still yields samples (decoded, or zero filled).
USABLE_CODES = (NO_ERROR, ERR_SIZE_GT_SAMPLES, ERR_SIZE_LT_SAMPLES)

# Error texts of the decode codes (-8 prints the text of -6).
ERROR_TEXTS = {
    0: "NO ERROR",
    -2: "SIZE_ZERO_BUFFER_FPGA",
    -3: "BUFFER_SIZE_GT_PAYLOAD_SAMPLES",
    -4: "BUFFER_SIZE_LT_PAYLOAD_SAMPLES",
    -5: "INVALID_FPGA_PACK_MODE",
    -6: "BUFFER_SIZE_SMALLER_THAN_FPGA_HEADER",
    -8: "BUFFER_SIZE_SMALLER_THAN_FPGA_HEADER",
    -9: "INVALID_PACKET_TYPE",
}
UNKNOWN_ERROR_TEXT = "UNKNOWN ERROR"

# Labels of the four 3-bit fields of the time-stamp status word.
PPS_SRC_LABELS = {0: "UNKNOWN", 1: "PTP", 2: "IRIG_AM", 3: "IRIG_DCLS", 4: "EXTERNAL_PPS"}
PTP_STS_LABELS = {0: "UNKNOWN", 1: "GOOD", 2: "REDETECTED_GM", 3: "OFF", 4: "NO_GM", 5: "RESTARING"}
IRIG_STS_LABELS = {0: "UNKNOWN", 1: "GOOD", 2: "NO_SIGNAL", 3: "SIG_ERROR"}
PPS_EXT_STS_LABELS = {0: "UNKNOWN", 1: "ABS_TIME_SET", 2: "ABS_TIME_NOT_SET", 3: "PPS_LOST"}
UNDEFINED_LABEL = "UNDEFINED"

# Default block size of the exported dataset (samples per channel per block)
# and default length of a live capture in blocks (8,388,608 samples).
BLOCK_SIZE = 8192
CAPTURE_BLOCKS = 1024

# Configuration commands read from the command text.
CMD_CHANNEL_NAME = "Channel_Name_"
CMD_MU_NAME = "MU_Name_"
CMD_MU_PER_VOLT = "MU_Per_Volt_"
CMD_SAMPLE_RATE = "Sample_Rate_"
EOS_TEXT = "state eos"


def label_of(col: Column, labels: dict[int, str], default: str) -> Column:
    """Map an integer column to its label with a constant map expression."""
    pairs = []
    for key, value in labels.items():
        pairs += [F.lit(key), F.lit(value)]
    return F.coalesce(F.element_at(F.create_map(*pairs), col), F.lit(default))


def payload_label(col: Column) -> Column:
    return label_of(col, PAYLOAD_LABELS, "UNKNOWN")


def error_text(col: Column) -> Column:
    return label_of(col, ERROR_TEXTS, UNKNOWN_ERROR_TEXT)
