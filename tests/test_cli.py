"""End-to-end tests for the CLI commands."""

import json

import pytest

from tests.builders import column, make_packet_line, packets, collect_tuples
from wardlight.cli import main
from wardlight.plans.training.label_store import LabelStore
from wardlight.sources.catalog import table_path
from wardlight.sources.stores import Stores


@pytest.fixture
def wardlight(spark, capsys):
    """Provide a function that runs a CLI command in the test Spark session and returns its stdout."""

    def run_command(command: str, **options) -> str:
        flags = [
            f"--{name.replace('_', '-')}={value}" for name, value in options.items()
        ]
        main([command, *flags])
        return capsys.readouterr().out

    return run_command


def test_dump_ingestion_queries_and_expiry_end_to_end(spark, wardlight, tmp_path):
    dump_path = tmp_path / "dump.txt"
    stores_dir = tmp_path / "stores"
    dump_path.write_text(
        "\n".join(
            make_packet_line(seconds, body_temperature=41) for seconds in (7200, 60, 0)
        )
    )
    now = "2026-02-10T02:30"

    assert (
        wardlight("ingest-dump", dump=dump_path, stores=stores_dir, now=now)
        == "Stored 3 packets.\n"
    )
    assert "stored before" in wardlight(
        "ingest-dump", dump=dump_path, stores=stores_dir
    )
    assert "bed-1" in wardlight("fevers", history=stores_dir / "warehouse")
    assert "bed-1" in wardlight(
        "fevers", history=stores_dir / "warehouse", until="2026-02-10T01:00"
    )
    assert "bed-1" not in wardlight(
        "fevers", history=stores_dir / "warehouse", since=now
    )
    wardlight("compact", stores=stores_dir)
    wardlight("rebuild-hot", history=stores_dir / "warehouse", stores=tmp_path / "copy")
    wardlight("export-cells", stores=tmp_path / "copy", output=tmp_path / "cells")
    assert spark.read.parquet(str(tmp_path / "cells")).count() == 15
    wardlight(
        "recent",
        stores=stores_dir,
        hours=1,
        now=now,
        sensor="bed-1",
        output=tmp_path / "recent",
    )
    assert collect_tuples(spark.read.parquet(str(tmp_path / "recent")), "age_ms") == [
        (1_800_000,)
    ]

    assert "write=" in wardlight("expire", stores=stores_dir, hours=0.1, now=now)
    assert "bed-1" not in wardlight("recent", stores=stores_dir, hours=9, now=now)


def test_streaming_commands_read_from_file_source(spark, wardlight, tmp_path):
    lines = [make_packet_line(seconds, body_temperature=41) for seconds in range(3)]
    packets(spark, lines).write.json(str(tmp_path / "inbox"))
    common_options = {
        "packets": tmp_path / "inbox",
        "format": "json",
        "stores": tmp_path / "stores",
    }

    wardlight(
        "stream-alerts",
        **common_options,
        alerts=tmp_path / "alerts",
        checkpoint=tmp_path / "one",
    )
    wardlight(
        "stream-ingest",
        **common_options,
        checkpoint=tmp_path / "two",
        max_batch_bytes=10**6,
    )

    assert column(spark.read.parquet(str(tmp_path / "alerts")), "seq") == [2]
    assert spark.read.parquet(str(tmp_path / "stores/warehouse")).count() == 12


def test_retraining_and_scoring_share_model_registry(
    spark, wardlight, small_data, tmp_path
):
    common_options = {
        "history": table_path(small_data, "vitals_history"),
        "registry": tmp_path / "models",
    }
    versions_path, labels_path = (
        table_path(small_data, name) for name in ("model_versions", "shock_labels")
    )
    wardlight(
        "create-registry", registry=common_options["registry"], versions=versions_path
    )

    report = json.loads(
        wardlight("retrain", **common_options, labels=labels_path, run=tmp_path / "run")
    )
    wardlight("score", **common_options, scores=tmp_path / "scores")

    assert (
        report["deploy"]
        == json.loads((tmp_path / "run/decision.json").read_text())["deploy"]
    )
    assert (
        spark.read.parquet(str(tmp_path / "scores"))
        .filter("risk BETWEEN 0 AND 1")
        .count()
        > 0
    )


def test_imports_exported_hot_table_and_applies_configured_ranges(
    spark, wardlight, small_data, tmp_path
):
    hot_path, ranges_path = (
        table_path(small_data, name) for name in ("stream_data", "modality_ranges")
    )
    packets(spark, [make_packet_line(resp_rate=14)]).write.parquet(
        str(tmp_path / "packets")
    )

    wardlight("create-stores", stores=tmp_path / "stores", exported_hot=hot_path)
    wardlight(
        "ingest",
        packets=tmp_path / "packets",
        stores=tmp_path / "stores",
        ranges=ranges_path,
    )

    stores = Stores(spark, str(tmp_path / "stores"))
    assert stores.hot.read().count() == spark.read.parquet(hot_path).count() + 1
    assert ("resp", 14) in collect_tuples(stores.warehouse.read(), "modality", "value")


def test_merges_labels_and_reports_drift(spark, wardlight, small_data, tmp_path):
    tables = ("vitals_history", "shock_labels", "model_versions")
    history_path, labels_path, versions_path = (
        table_path(small_data, name) for name in tables
    )
    paths = {"registry": tmp_path / "models", "run": tmp_path / "run"}
    wardlight("create-registry", registry=paths["registry"], versions=versions_path)

    wardlight("merge-labels", labels=labels_path, label_store=tmp_path / "labels")
    report = json.loads(
        wardlight("retrain-on-drift", history=history_path, labels=labels_path, **paths)
    )

    assert LabelStore(spark, str(tmp_path / "labels")).read().count() > 0
    assert bool(report["retraining"]) == any(
        vital["drifted"] for vital in report["drift"]
    )


def test_lists_and_runs_queries_by_name(wardlight, small_data):
    assert "sustained_fever_episodes: Who had" in wardlight("list")
    assert "has_data" in wardlight(
        "query", name="last_seen_per_sensor", data=small_data
    )
