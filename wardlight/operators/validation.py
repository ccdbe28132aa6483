"""Parse raw packets into validated samples. Bad data is flagged, never dropped or modified."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    count_distinct,
    greatest,
    inline,
    lit,
    reverse,
    when,
    xxhash64,
)

from wardlight import domain
from wardlight.domain import (
    ARRIVAL_ORDER,
    MODALITIES,
    PLACEHOLDER_TIME,
    SENSOR_FIELD,
    TIME_FIELD,
    Modality,
)
from wardlight.functions import strict_json
from wardlight.functions.quality import (
    has_flag,
    has_time_flag,
    non_null_names,
    value_flag,
)
from wardlight.functions.times import (
    timestamp_from_iso_parts,
    split_iso_timestamp,
    micros_between,
    parse_standard_timestamp,
)
from wardlight.operators.ordered import Ordering, running_exclusive


def _known_keys(modalities: Sequence[Modality]) -> list[str]:
    fields = (modality.packet_field for modality in modalities)
    return list(dict.fromkeys([SENSOR_FIELD, TIME_FIELD, *fields]))


# These large column expressions are cached because every load and batch reuses them.


@cache
def _parsing_steps(modalities: tuple[Modality, ...]) -> list[dict[str, Column]]:
    keys = _known_keys(modalities)
    line, record = col("line"), col("_record")
    values = {key: record[f"f{index}"] for index, key in enumerate(keys)}
    fields = {"malformed": record.isNull()}
    for key in (SENSOR_FIELD, TIME_FIELD):
        fields[key] = strict_json.to_text(values[key], key, line)
    for modality in modalities:
        key = modality.packet_field
        fields[modality.column] = strict_json.to_number(values[key], key, line)
    return [{"_record": strict_json.parse_object(line, keys)}, fields]


@cache
def _event_time_steps() -> list[dict[str, Column]]:
    raw_timestamp = col("event_timestamp")
    return [
        {"ts_smp": parse_standard_timestamp(raw_timestamp)},
        {"_parts": when(col("ts_smp").isNull(), split_iso_timestamp(raw_timestamp))},
        {
            "ts_smp": coalesce(
                "ts_smp", timestamp_from_iso_parts(col("_parts")), lit(PLACEHOLDER_TIME)
            )
        },
        {"ts_invalid": col("ts_smp") == PLACEHOLDER_TIME},
    ]


@cache
def _build_flags(modalities: tuple[Modality, ...]) -> Column:
    time_flag = when(col("ts_invalid"), domain.INVALID_TIME_FLAG).when(
        is_future() | is_late(), domain.IMPOSSIBLE_TIME_FLAG
    )
    flags = non_null_names([time_flag, *map(value_flag, modalities)])
    missing_flags = [
        modality.packet_field + domain.MISSING_SUFFIX for modality in modalities
    ]
    return when(
        col("malformed"), lit([domain.INVALID_TIME_FLAG, *missing_flags])
    ).otherwise(flags)


def parse_lines(
    packets: DataFrame, modalities: Sequence[Modality] = MODALITIES
) -> DataFrame:
    """Add ``malformed``, ``sensor_id``, ``event_timestamp`` and a numeric column per modality.

    A line that is not exactly one JSON object is malformed, and all its fields are null. A valid
    but incomplete object has nulls where a key is missing or a value is not numeric.
    """
    for columns in _parsing_steps(tuple(modalities)):
        packets = packets.withColumns(columns)
    return packets.drop("_record")


def with_event_time(parsed_df: DataFrame) -> DataFrame:
    """Add ``ts_smp`` in UTC. Unparseable timestamps get the placeholder and set ``ts_invalid``."""
    for columns in _event_time_steps():
        parsed_df = parsed_df.withColumns(columns)
    return parsed_df.drop("_parts")


def packet_hash() -> Column:
    """Hash a packet's ingest time and raw line, excluding its sequence number."""
    return xxhash64("ts_ing", "line")


def decode(
    packets: DataFrame, modalities: Sequence[Modality] = MODALITIES
) -> DataFrame:
    """Parse and hash each packet statelessly. Keep the raw line only if ``sensor_id`` is null."""
    decoded_df = with_event_time(parse_lines(packets, modalities)).drop(
        "event_timestamp"
    )
    raw_line = when(col("sensor_id").isNull(), col("line"))
    return decoded_df.withColumns({"line": raw_line, "digest": packet_hash()})


def last_seen(hot_df: DataFrame) -> DataFrame:
    """Return each sensor's latest sample time as ``last_seen``, its initial watermark."""
    return hot_df.groupBy("sensor_id").agg(F.max("ts_smp").alias("last_seen"))


def is_future() -> Column:
    """Check whether a packet's sample time is later than its ingest time."""
    return ~col("ts_invalid") & (col("ts_smp") > col("ts_ing"))


def is_late() -> Column:
    """Check whether a packet's sample time is strictly before the last accepted one."""
    return ~col("ts_invalid") & (col("ts_smp") < col("last_accepted"))


def with_last_accepted(decoded_df: DataFrame, marks: DataFrame) -> DataFrame:
    """Add ``last_accepted``, the sensor's watermark (latest accepted time) at each packet's arrival.

    The rule looks sequential, but a late packet is below the watermark and cannot advance it, so
    the watermark is a running maximum of all valid, non-future timestamps. The stored ``marks``
    are unioned in and sorted before the packets to avoid a join on a skewed key.
    """
    events_df = decoded_df.unionByName(
        marks.select("sensor_id", "last_seen"), allowMissingColumns=True
    )
    can_advance_watermark = (
        col("sensor_id").isNotNull() & ~col("ts_invalid") & ~is_future()
    )
    running_max_df = Ordering.fit(decoded_df, ["sensor_id"], ARRIVAL_ORDER).running(
        events_df,
        _stored=running_exclusive(F.max, "last_seen"),
        _earlier=running_exclusive(F.max, when(can_advance_watermark, col("ts_smp"))),
    )
    watermark = greatest(coalesce("_stored", lit(PLACEHOLDER_TIME)), "_earlier")
    is_packet = col("malformed").isNotNull()
    return running_max_df.filter(is_packet).select(
        *decoded_df.columns, watermark.alias("last_accepted")
    )


def with_flags(
    watermarked_df: DataFrame, modalities: Sequence[Modality] = MODALITIES
) -> DataFrame:
    """Add ``flags``: at most one timestamp flag, followed by at most one flag per modality.

    The missing-value flags of a malformed line are named after the JSON keys, which distinguishes
    it from an empty object.
    """
    return watermarked_df.withColumn("flags", _build_flags(tuple(modalities)))


def validate(
    decoded_df: DataFrame, marks: DataFrame, modalities: Sequence[Modality] = MODALITIES
) -> DataFrame:
    """Return one sample with flags per packet, given the ``last_seen`` watermarks in ``marks``.

    If a sensor has several watermarks, the latest is used. ``decoded_df`` is scanned more than
    once, so cache or materialize it.
    """
    return with_flags(with_last_accepted(decoded_df, marks), modalities)


def validate_sensorless(decoded_df: DataFrame) -> DataFrame:
    """Validate only the packets with a null ``sensor_id``, which needs no state or shuffle."""
    sensorless_df = decoded_df.filter(col("sensor_id").isNull())
    return with_flags(sensorless_df.withColumn("last_accepted", lit(PLACEHOLDER_TIME)))


def accepted(samples_df: DataFrame) -> DataFrame:
    """Filter to samples with a sensor ID and no timestamp flag, regardless of their values."""
    return samples_df.filter(col("sensor_id").isNotNull() & ~has_time_flag())


def latest_marks(marks: DataFrame) -> DataFrame:
    """Return the latest ``last_seen`` watermark for each sensor."""
    return marks.groupBy("sensor_id").agg(F.max("last_seen").alias("last_seen"))


def find_clock_faults(samples_df: DataFrame) -> DataFrame:
    """Return future and late samples with their clock offset in microseconds."""
    ahead_us = micros_between("ts_ing", "ts_smp")
    behind_us = micros_between("ts_smp", "last_accepted")
    has_clock_fault = col("sensor_id").isNotNull() & has_flag(
        domain.IMPOSSIBLE_TIME_FLAG
    )
    return samples_df.filter(has_clock_fault).select(
        "seq",
        "sensor_id",
        "ts_smp",
        "ts_ing",
        "last_accepted",
        when(is_future(), "future").otherwise("late").alias("reason"),
        when(is_future(), ahead_us).otherwise(behind_us).alias("off_by_us"),
    )


def profile_json_keys(packets: DataFrame) -> DataFrame:
    """Count well-formed packets and distinct sensors per top-level key and JSON type."""
    # The last value of a duplicate key wins. Reverse the fields so array_position finds that one.
    fields_df = (
        parse_lines(packets, modalities=())
        .filter(~col("malformed"))
        .withColumn("_members", reverse(strict_json.extract_field_types(col("line"))))
    )
    field_names = col("_members.field_name")
    deduplicated_fields = F.filter(
        "_members",
        lambda field, index: array_position(field_names, field["field_name"])
        == index + 1,
    )
    return (
        fields_df.select("sensor_id", "ts_ing", inline(deduplicated_fields))
        .groupBy("field_name", "json_type")
        .agg(
            count("*").alias("packet_count"),
            count_distinct("sensor_id").alias("sensor_count"),
            F.min("ts_ing").alias("first_seen"),
        )
        .withColumn("expected", col("field_name").isin(*_known_keys(MODALITIES)))
    )
