"""Generate a synthetic dataset with a high rate of edge cases.

Values are drawn from small pools so that ties, duplicates, nulls, NaN and boundary values occur
in every table. The data is also skewed: one sensor accounts for half of the rows, and a third of
the history table consists of duplicates of a single row.
"""

import math
import random
import struct
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tests.builders import ABSENT, make_packet_line
from wardlight.domain import PLACEHOLDER_TIME
from wardlight.sources.catalog import TABLE_SCHEMAS, table_path

SENSORS = ["hub"] * 6 + ["HUB", " hub ", "", "réa#2", 'a,"b"\\\r\nc', "🛏"]
INVALID_VALUES = [None, math.nan, math.inf, -math.inf, -1.0, 999.0]
VALUES = {
    "hr": [0.0, 70.0, 130.0, 350.0] + [140.0] * 12,
    "temp": [25.0, 34.0, 37.0, 40.0, 104.0, 105.0] + [40.5, 41.0, 45.0] * 5,
    "SpO2": [85.0, 88.0, 89.0, 90.0, 100.0],
    "battery": [0.0, 50.0, 55.0, 55.5, 48.0],
    "resp": [12.0, 90.0],
    "Temp": [41.0],
}
DAYS = [0, 1, 4, 8, 13, 14, 17, 18, 20, 22, 25, 26, 27]
MINUTES = [0, 0.00005, 1, 15, 30, 45, 60, 90, 120, 150, 360, 720, 1380, 1410, 1439]

# Deliberately malformed packet payloads.
MALFORMED_LINES = [
    "",
    " ",
    "null",
    "7",
    "[{}]",
    "{}",
    "{} x",
    "{}{}",
    "{},{}",
    "{'a': 1}",
    '{"a":1,}',
]


def february(day: float, minutes: float = 0) -> datetime:
    return datetime(2026, 2, 1, tzinfo=UTC) + timedelta(days=day, minutes=minutes)


class EdgeCaseRowGenerator:
    """Generate edge-case rows. Each table has a method of the same name that returns its rows."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.samples = [(self.pick(SENSORS), self.time()) for _ in range(500)]

    def time(self, days: list[int] = DAYS) -> datetime:
        return february(self.pick(days), self.pick(MINUTES))

    def mostly(self, default, *alternatives):
        return default if self.random.random() < 0.88 else self.pick(alternatives)

    def value(self, modality: str) -> float | None:
        return self.mostly(self.pick(VALUES[modality]), *INVALID_VALUES)

    def measurements(self) -> dict:
        return {
            name.lower(): self.value(name) for name in ("hr", "temp", "SpO2", "battery")
        }

    def with_copies(self, rows: list[dict]) -> list[dict]:
        return rows + self.random.choices(rows, k=len(rows) // 10)

    def vitals_history(self) -> list[dict]:
        rows = []
        for seq, (sensor_id, sampled_at) in enumerate(self.samples):
            ingested_at = sampled_at + timedelta(
                seconds=self.mostly(0, 0.000001, 1800, 86400, -5)
            )
            sample = {"seq": seq, "sensor_id": sensor_id, "ts_ing": ingested_at}
            for modality in (
                "hr",
                "temp",
                "SpO2",
                self.mostly("battery", "resp", "Temp"),
            ):
                flag_code = self.mostly(0, 0, 0, 1, 2, 3, 4)
                timestamp = PLACEHOLDER_TIME if flag_code == 3 else sampled_at
                row = {
                    "modality": modality,
                    "value": self.value(modality),
                    "flag_type_code": flag_code,
                }
                rows.append(
                    sample
                    | row
                    | {"ts_smp": self.mostly(timestamp, None, sampled_at, sampled_at)}
                )
        skewed_row = rows[0] | {
            "seq": -1,
            "modality": "temp",
            "value": 41.0,
            "flag_type_code": 0,
        }
        return (
            self.with_copies(rows)
            + [skewed_row | {"ts_smp": self.samples[0][1]}] * 1000
        )

    def packets(self) -> list[dict]:
        rows = []
        for seq in self.random.sample(range(1000, 2000), 400):
            ingested_at = self.time([28, 29, 30])
            lag = timedelta(seconds=self.mostly(0, -0.000001, 0.0004, 900, 4e5, 2e9))
            line = make_packet_line(
                sensor_id=self.mostly(self.pick(SENSORS), None, ABSENT, 17, "new"),
                event_timestamp=self.mostly(
                    (ingested_at - lag).isoformat(), None, 5, "2026-03", "2026-03-01"
                ),
                heart_rate=self.mostly(self.value("hr"), "71.5", "41f", True, [1]),
                body_temperature=self.value("temp"),
                spO2=self.mostly(self.value("SpO2"), ABSENT, " 9e1 "),
                battery_level=self.value("battery"),
                resp_rate=self.mostly(ABSENT, 12, 90, {"raw": 1}),
            )
            rows.append(
                {
                    "seq": seq,
                    "ts_ing": ingested_at,
                    "line": self.mostly(line, *MALFORMED_LINES),
                }
            )
        return rows

    def stream_data(self) -> list[dict]:
        keys = {sample for sample in self.samples[50:] if sample[1] >= february(22)}
        return [
            {
                "sensor_id": sensor_id,
                "ts_smp": timestamp,
                "ts_ing": timestamp,
                "seq": seq,
            }
            | self.measurements()
            for seq, (sensor_id, timestamp) in enumerate(
                sorted(keys | {("lone", february(27))})
            )
        ]

    def health_check(self) -> list[dict]:
        flags = ["TS_INV", "hr_INV", "SpO2_NAN"]
        flags += ["temp_X_Y", "battery", "spo2_INV", "LEAD_OFF", None]
        return [
            {
                "seq": seq,
                "sensor_id": self.pick([*SENSORS, "troubled"]),
                "ts_ing": self.time([25, 26, 27, 27]),
                "ts_smp": self.mostly(self.time(), PLACEHOLDER_TIME),
                "flags": self.random.choices(flags, k=self.pick([0, 1, 2, 4])),
            }
            | self.measurements()
            for seq in range(120)
        ]

    def hot_cells(self) -> list[dict]:
        numbers = [0.0, -0.0, 36.6, -1e300, 5e-324, math.inf, -math.inf, math.nan]
        packed_doubles = [struct.pack(">d", number) for number in numbers]
        packed_timestamps = [
            struct.pack(">q", millis) for millis in (0, -5, 17 * 10**11, 2**62)
        ]
        column_families = {
            "vitals": (["hr", "temp", "SpO2", "battery", "spo2"], packed_doubles),
            "meta": (["ts_smp", "ts_ing"], packed_timestamps),
            "flag": (["TS_INV", "hr_NAN", "SpO2_INV", "é"], [b"1"]),
        }
        cells = {}
        for _ in range(400):
            family = self.pick(list(column_families))
            qualifiers, values = column_families[family]
            suffix = self.pick(
                ["#8230000000000", "#9999999999999", "#10000000000004", "#x", "#", ""]
            )
            cell = {
                "row_key": self.pick(["hub", "", "réa#2"]) + suffix,
                "table_id": self.pick(["stream_data", "health_check"]),
                "family": family,
                "qualifier": self.pick(qualifiers),
                "cell_ts": self.time(),
            }
            cell_value = self.mostly(self.pick(values), b"", b"1")
            cells[tuple(cell.values())] = cell | {"cell_value": cell_value}
        return list(cells.values())

    def shock_labels(self) -> list[dict]:
        rows = [
            {
                "sensor_id": self.mostly(sensor_id, sensor_id, None),
                "ts_smp": self.mostly(
                    sampled_at, None, sampled_at + timedelta(microseconds=1)
                ),
                "label": self.mostly(self.pick([0, 0, 1]), None, 2),
                "labelled_at": sampled_at
                + timedelta(hours=self.pick([-1, 0, 5, 5, 48, 168, 169])),
            }
            for sensor_id, sampled_at in self.random.choices(self.samples, k=800)
        ]
        return self.with_copies(rows)

    def prediction_log(self) -> list[dict]:
        scores = [0.0, 0.1, 0.25, 0.3, 0.6, 0.7, 0.9, 1.0]
        rows = [
            {
                "request_id": request_id,
                "sensor_id": sensor_id,
                "ts_smp": sampled_at,
                "scored_at": sampled_at,
                "model_version": self.mostly(self.pick([2, 4]), *range(5, 30)),
                "score": self.mostly(
                    self.pick(scores), None, math.nan, math.inf, 1.5, -0.5
                ),
            }
            for request_id, (sensor_id, sampled_at) in enumerate(
                self.random.choices(self.samples, k=400)
            )
        ]
        return self.with_copies(rows)

    def model_versions(self) -> list[dict]:
        bound_columns = (
            "train_start_ts",
            "train_end_ts",
            "test_start_ts",
            "test_end_ts",
        )
        models = [
            ("mean", None, (-40, -30, -29, -20)),
            ("logistic", 0.9, (0, 4, 8, 13)),
            ("mean", 0.05, (1, 14, 13, 18)),
            ("logistic", 0.1, (0, 13, 14, 20)),
        ]
        return [
            {
                "model_version": version,
                "kind": kind,
                "registered_at": february(20),
                "auprc": auprc,
                "intercept": -1.0,
                **dict.fromkeys(
                    ("w_hr", "w_temp", "w_spo2"), 0.0 if kind == "mean" else 1 / 256
                ),
                **dict(zip(bound_columns, map(february, day_offsets))),
            }
            for version, (kind, auprc, day_offsets) in enumerate(models, 1)
        ]

    def modality_ranges(self) -> list[dict]:
        ranges = [
            ("hr", "heart_rate", 70.0, 140.0),
            ("SpO2", "spO2", 88.0, 100.0),
            ("spo2", "SpO2", 0.0, 100.0),
            ("pulse.2 `x`", "heart_rate", 0.0, 100.0),
            ("resp", "resp_rate", 2.0, 80.0),
            ("seq", "sensor_id", 0.0, 10.0),
        ]
        return [
            dict(zip(TABLE_SCHEMAS["modality_ranges"].names, row)) for row in ranges
        ]

    def sensors(self) -> list[dict]:
        frequencies = [0.01, 0.5, None, 0.0, math.inf, math.nan, -1.0]
        firmware_versions = ["1", "1 ", None]
        return [
            {
                "sensor_id": sensor_id,
                "sampling_frequency": frequency,
                "firmware": self.pick(firmware_versions),
            }
            | {"units": self.pick([None, {}, {"temp": "°C"}, {"temp": "°F"}])}
            for sensor_id, frequency in zip([*SENSORS[5:-1], "silent"], frequencies)
        ]

    def patients(self) -> list[dict]:
        birth_years = [None, 0, 1915, 1916, 1946, 1947, 1986, 1987, 2026, 2062]
        sexes = ["F", " f ", "M", "U", None]
        return [
            {
                "patient_id": patient_id,
                "sex": self.pick(sexes),
                "birth_year": self.pick(birth_years),
            }
            for patient_id in range(12)
        ]

    def patient_sensors(self) -> list[dict]:
        rows = []
        for _ in range(70):
            start = self.time([-3, 29, *DAYS])
            duration = timedelta(
                minutes=self.pick([-60, 0, 15, 30, 60, 120, 1440, 6000, 20000])
            )
            interval = {
                "start_date": start,
                "end_date": self.mostly(start + duration, None, self.time()),
            }
            patient_id = self.pick(range(15))
            sensor_id = self.pick([*SENSORS, "silent"])
            rows.append(interval | {"patient_id": patient_id, "sensor_id": sensor_id})
        return self.with_copies(rows)

    def loaner_vitals(self) -> list[dict]:
        return self.vitals_history()

    def spot_checks(self) -> list[dict]:
        return [
            row | {"check_id": check_id}
            for check_id, row in enumerate(self.vitals_history())
        ]


def write_tables(data_dir: str, **tables: list[dict]) -> str:
    """Write every catalog table to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        table = pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema))
        # Disable Parquet statistics: they exclude NaN, which makes DuckDB return wrong results.
        pq.write_table(table, table_path(data_dir, name), write_statistics=False)
    return data_dir


def write_edge_case_tables(data_dir: str, seed: int = 0) -> str:
    generator = EdgeCaseRowGenerator(seed)
    return write_tables(
        data_dir, **{name: getattr(generator, name)() for name in TABLE_SCHEMAS}
    )
