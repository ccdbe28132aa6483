"""Explicit schemas for the input tables. Readers never rely on schema inference."""

from collections.abc import Collection

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from wardlight.domain import MEASUREMENT_COLUMNS

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
STRINGS = ArrayType(STRING)
TIME = TimestampType()


def schema(optional: Collection[str] = (), **columns: DataType) -> StructType:
    """Build a schema in which only the ``optional`` columns are nullable."""
    return StructType(
        [
            StructField(name, data_type, name in optional)
            for name, data_type in columns.items()
        ]
    )


_MEASUREMENT_FIELDS = dict.fromkeys(MEASUREMENT_COLUMNS, DOUBLE)

PACKETS = schema(seq=LONG, ts_ing=TIME, line=STRING)

SAMPLES = schema(
    seq=LONG,
    sensor_id=STRING,
    ts_smp=TIME,
    ts_ing=TIME,
    **_MEASUREMENT_FIELDS,
    flags=STRINGS,
    optional=("sensor_id", *MEASUREMENT_COLUMNS),
)

HOT_VITALS = schema(
    sensor_id=STRING,
    ts_smp=TIME,
    ts_ing=TIME,
    seq=LONG,
    **_MEASUREMENT_FIELDS,
    optional=MEASUREMENT_COLUMNS,
)

HEALTH_LOG = schema(
    seq=LONG,
    sensor_id=STRING,
    ts_ing=TIME,
    ts_smp=TIME,
    **_MEASUREMENT_FIELDS,
    flags=STRINGS,
    optional=MEASUREMENT_COLUMNS,
)

WAREHOUSE = schema(
    seq=LONG,
    modality=STRING,
    sensor_id=STRING,
    ts_smp=TIME,
    ts_ing=TIME,
    value=DOUBLE,
    flag_type_code=LONG,
    optional=("ts_smp", "value"),
)

QUARANTINE = schema(seq=LONG, ts_ing=TIME, line=STRING, reason=STRING, flags=STRINGS)

RECEIPTS = schema(seq=LONG, ts_ing=TIME, digest=LONG, source=STRING)

HOT_CELLS = schema(
    row_key=STRING,
    table_id=STRING,
    family=STRING,
    qualifier=STRING,
    cell_ts=TIME,
    cell_value=BINARY,
)

SHOCK_LABELS = schema(
    sensor_id=STRING,
    ts_smp=TIME,
    label=INT,
    labelled_at=TIME,
    optional=("sensor_id", "ts_smp", "label"),
)

PREDICTION_LOG = schema(
    request_id=LONG,
    sensor_id=STRING,
    ts_smp=TIME,
    scored_at=TIME,
    model_version=LONG,
    score=DOUBLE,
    optional=("score",),
)

# The last two columns are read as null from registries that were exported without them.
MODEL_VERSIONS = schema(
    model_version=LONG,
    kind=STRING,
    display_name=STRING,
    registered_at=TIME,
    train_start_ts=TIME,
    train_end_ts=TIME,
    test_start_ts=TIME,
    test_end_ts=TIME,
    auprc=DOUBLE,
    intercept=DOUBLE,
    w_hr=DOUBLE,
    w_temp=DOUBLE,
    w_spo2=DOUBLE,
    auprc_legacy=DOUBLE,
    run_folder=STRING,
    optional=("display_name", "auprc", "auprc_legacy", "run_folder"),
)

MODALITY_RANGES = schema(
    modality=STRING, packet_field=STRING, min_value=DOUBLE, max_value=DOUBLE
)

SENSORS = schema(
    sensor_id=STRING,
    sampling_frequency=DOUBLE,
    firmware=STRING,
    units=schema(
        **dict.fromkeys(MEASUREMENT_COLUMNS, STRING), optional=MEASUREMENT_COLUMNS
    ),
    optional=("sampling_frequency", "firmware", "units"),
)

PATIENTS = schema(
    patient_id=LONG, sex=STRING, birth_year=INT, optional=("sex", "birth_year")
)

PATIENT_SENSORS = schema(
    patient_id=LONG,
    sensor_id=STRING,
    start_date=TIME,
    end_date=TIME,
    optional=("end_date",),
)

SPOT_CHECKS = schema(
    check_id=LONG,
    sensor_id=STRING,
    ts_smp=TIME,
    modality=STRING,
    value=DOUBLE,
    optional=("sensor_id", "ts_smp", "value"),
)
