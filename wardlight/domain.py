"""Domain definitions for bedside telemetry: modalities, flags and quality codes."""

from dataclasses import dataclass
from datetime import UTC, datetime

INVALID_SUFFIX = "_INV"
MISSING_SUFFIX = "_NAN"


@dataclass(frozen=True)
class Modality:
    """A measured signal and its inclusive valid range.

    ``name`` is used in flags and long-format rows, ``column`` in wide-format rows, and
    ``packet_field`` in JSON packets.
    """

    name: str
    column: str
    packet_field: str
    min_value: float
    max_value: float

    @property
    def invalid_flag(self) -> str:
        return self.name + INVALID_SUFFIX

    @property
    def missing_flag(self) -> str:
        return self.name + MISSING_SUFFIX


# Signals sent by every monitor, with their plausible ranges in bpm, degrees C, % and %.
HEART_RATE = Modality("hr", "hr", "heart_rate", 0.0, 350.0)
TEMPERATURE = Modality("temp", "temp", "body_temperature", 25.0, 45.0)
OXYGEN = Modality("SpO2", "spo2", "spO2", 0.0, 100.0)
BATTERY = Modality("battery", "battery", "battery_level", 0.0, 100.0)

MODALITIES = (HEART_RATE, TEMPERATURE, OXYGEN, BATTERY)
MEASUREMENT_COLUMNS = tuple(modality.column for modality in MODALITIES)

# Signals that describe the patient rather than the device. These are the model features.
VITALS = (HEART_RATE, TEMPERATURE, OXYGEN)
VITAL_COLUMNS = tuple(modality.column for modality in VITALS)

# Temperatures above this threshold, in degrees C, count towards a fever alert.
FEVER_TEMPERATURE = 40.0

# JSON keys for a packet's sensor ID and event time.
SENSOR_FIELD = "sensor_id"
TIME_FIELD = "event_timestamp"

# Key columns for a sample, key columns for a time series (one signal of one sensor), and sort
# columns for arrival order.
SAMPLE_KEY = ["sensor_id", "ts_smp"]
SERIES_KEY = ["sensor_id", "modality"]
ARRIVAL_ORDER = ["ts_ing", "seq"]

# Flags for an unparseable event time, and for one that is in the future or out of order.
INVALID_TIME_FLAG = "TS_INV"
IMPOSSIBLE_TIME_FLAG = "TS_IMP"

# Values of the warehouse column flag_type_code.
CODE_VALID = 0
CODE_OUT_OF_RANGE = 1
CODE_MISSING = 2
CODE_INVALID_TIME = 3
CODE_IMPOSSIBLE_TIME = 4

BAD_VALUE_CODES = (CODE_OUT_OF_RANGE, CODE_MISSING)
BAD_TIME_CODES = (CODE_INVALID_TIME, CODE_IMPOSSIBLE_TIME)
ACCEPTED_TIME_CODES = (CODE_VALID, *BAD_VALUE_CODES)

# Stored in place of an unparseable event time; also the initial last-seen time of a new sensor.
PLACEHOLDER_TIME = datetime(1970, 1, 1, tzinfo=UTC)
