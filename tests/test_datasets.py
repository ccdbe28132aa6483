"""Tests for label merging, the chronological train/test split and dataset CSV I/O."""

import pytest

from tests.builders import timestamp_at, collect_tuples
from tests.comparison import assert_same_table
from wardlight.operators import splits
from wardlight.operators.labels import get_current_labels, is_usable_label
from wardlight.plans.training.label_store import LabelStore
from wardlight.session import records_to_df
from wardlight.sources.catalog import read_table
from wardlight.sources.dataset_csv import DATASET_SCHEMA, read_dataset, write_dataset
from wardlight.sources.replay import split_into_batches

PREVIOUS_PERIODS = splits.Periods(
    timestamp_at(0), timestamp_at(9), timestamp_at(20), timestamp_at(29)
)


def sample(second: int, **overrides) -> dict:
    key_columns = {
        "sensor_id": "bed-1",
        "ts_smp": timestamp_at(second),
        "ts_ing": timestamp_at(second),
        "seq": second,
    }
    values = {"hr": 0.1 + 0.2, "temp": 1e-300, "spo2": 97.0, "label": 0}
    return {"split": "TRAIN", "origin": "new"} | key_columns | values | overrides


def get_split_assignments(
    spark, seconds, previous_periods=PREVIOUS_PERIODS, **options
) -> dict[str, list[int]]:
    samples_df = records_to_df(spark, map(sample, seconds), DATASET_SCHEMA).drop(
        "split", "origin"
    )
    assignments = collect_tuples(
        splits.assign_splits(samples_df, previous_periods, **options), "split", "seq"
    )
    return {
        name: [seq for split, seq in assignments if split == name]
        for name in splits.SPLITS
    }


@pytest.mark.parametrize(
    ("new_rows", "training_rows"), [(0, 0), (1, 0), (10, 7), (90, 62)]
)
def test_earliest_new_rows_are_assigned_to_train_split(
    either_session, new_rows, training_rows
):
    seconds = list(range(100, 100 + new_rows))
    assignments = get_split_assignments(either_session, seconds)

    assert (assignments["TRAIN"], assignments["TEST_1"]) == (
        seconds[:training_rows],
        seconds[training_rows:],
    )


def test_old_training_rows_are_skipped_or_balanced(either_session):
    seconds = [-1, *range(10), 15, 20, 29, *range(100, 105)]

    assert get_split_assignments(either_session, seconds) == {
        "TRAIN": [3, 4, 5, 6, 7, 8, 9, 100, 101, 102],
        "TEST_0": [20, 29],
        "TEST_1": [103, 104],
    }
    assert get_split_assignments(either_session, seconds, balanced=True)["TRAIN"] == [
        7,
        8,
        9,
        100,
        101,
        102,
    ]


def test_row_in_overlapping_periods_is_assigned_to_both_splits(spark):
    assignments = get_split_assignments(
        spark,
        [1, 5, 9],
        splits.Periods(
            timestamp_at(0), timestamp_at(5), timestamp_at(5), timestamp_at(9)
        ),
    )
    assert assignments == {"TRAIN": [1, 5], "TEST_0": [5, 9], "TEST_1": []}


def test_split_boundary_can_fall_between_duplicate_rows(either_session):
    assignments = get_split_assignments(either_session, [100] * 50)
    assert (len(assignments["TRAIN"]), len(assignments["TEST_1"])) == (35, 15)


def test_csv_round_trip_is_lossless(strained, tmp_path):
    sensor_ids = [
        "",
        " ",
        " padded ",
        "a,b",
        '"',
        '""',
        "back\\",
        "two\nlines\r\n",
        "#1",
        "null",
        "réa 🛏",
    ]
    samples = [
        sample(0, sensor_id=sensor_id, ts_ing=timestamp_at(1e-6))
        for sensor_id in sensor_ids
    ]
    dataset_df = records_to_df(strained, samples, DATASET_SCHEMA)
    write_dataset(dataset_df, str(tmp_path / "csv"))

    assert_same_table(
        read_dataset(strained, str(tmp_path / "csv")).toArrow(), dataset_df.toArrow()
    )
    header = next((tmp_path / "csv").glob("*.csv")).read_text("utf-8").splitlines()[0]
    assert header == "split,origin,sensor_id,ts_smp,ts_ing,seq,hr,temp,spo2,label"


def test_label_merge_is_idempotent_and_order_independent(spark, awkward_data, tmp_path):
    labels_df = read_table(spark, awkward_data, "shock_labels")
    early_batch, late_batch = split_into_batches(labels_df, "labelled_at", 2)
    store = LabelStore(spark, str(tmp_path))
    for batch in (late_batch, early_batch, late_batch):
        store.merge(batch)

    assert_same_table(store.read().toArrow(), get_current_labels(labels_df).toArrow())
    assert_same_table(
        store.rejects.read().toArrow(), labels_df.filter(~is_usable_label()).toArrow()
    )
