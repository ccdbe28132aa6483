"""Tests for the physical plan properties that performance at scale depends on."""

import re

import pytest

from wardlight.directory import all_queries
from wardlight.operators.episode_context import summarize_episode_vitals
from wardlight.operators.episodes import sustained_episodes
from wardlight.operators.history import last_transmissions
from wardlight.sources.catalog import read_table


@pytest.fixture
def plan(capsys, small_data):
    def explain(session, name: str, **options) -> str:
        all_queries()[name](session, small_data, **options).explain("formatted")
        return capsys.readouterr().out

    return explain


def parse_plan_operators(plan_text: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan_text, re.MULTILINE)


@pytest.mark.parametrize(
    "name",
    [
        "sustained_fever_episodes",
        "threshold_episodes",
        "stuck_sensors",
        "battery_cycles",
        "rolling_vitals",
        "store_reconciliation",
        "hot_table_scan",
        "pivot_features",
    ],
)
def test_query_uses_single_shuffle_without_key_skew(spark, plan, name):
    assert parse_plan_operators(plan(spark, name)).count("Exchange") == 1


def test_skewed_key_is_shuffled_by_chunk_from_single_filtered_scan(strained, plan):
    plan_text = plan(strained, "sustained_fever_episodes")

    assert re.search(r"hashpartitioning\(sensor_id#\d+, _chunk#\d+", plan_text)
    assert "EqualTo(modality,temp)" in plan_text
    assert parse_plan_operators(plan_text).count("Scan") == 1


def test_filter_on_parsed_fields_does_not_reparse_json(spark, plan):
    plan_text = plan(spark, "malformed_packets")

    assert plan_text.count("from_json(") == 1
    assert not [
        operator for operator in parse_plan_operators(plan_text) if "Python" in operator
    ]


def test_latest_readings_applies_window_group_limit_before_shuffle(spark, plan):
    operators = parse_plan_operators(plan(spark, "latest_readings"))
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")


def test_attribution_shuffles_readings_only_when_assignments_are_large(
    spark, strained, plan
):
    assert "Exchange" not in parse_plan_operators(plan(spark, "attribute_to_patients"))
    assert "Window" in parse_plan_operators(plan(strained, "attribute_to_patients"))


def test_single_sensor_lookup_pushes_down_row_key_prefix(spark, plan):
    assert "StringStartsWith(row_key,bed-1#)" in plan(
        spark, "hot_table_scan", sensors=["bed-1"]
    )


@pytest.mark.parametrize(
    ("job", "passes"),
    [
        (last_transmissions, 1),
        (sustained_episodes, 2),
        (
            lambda history_df: summarize_episode_vitals(
                sustained_episodes(history_df), history_df
            ),
            3,
        ),
    ],
)
def test_history_scan_count_including_planning_scans(strained, small_data, job, passes):
    history_df = read_table(strained, small_data, "vitals_history")
    rows_read = strained.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    job(history_df.mapInArrow(count_rows, history_df.schema)).toArrow()

    assert rows_read.value == passes * history_df.count()
