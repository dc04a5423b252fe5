"""End-to-end CLI tests, from CSV ingestion to serving responses."""

import json
import random

import pytest
from pyspark.ml import PipelineModel

from shelfwise import cli
from shelfwise.sources.tables import get_table_path
from tests.awkward_tables import csv_text, make_listing, write_table
from tests.brute_force import assert_cluster_stats_match, impute_and_filter
from tests.compare import rows_of, table


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args, status=0):
        assert cli.main(list(map(str, args))) == status
        return json.loads(capsys.readouterr().out or "null")

    return run_cli


def test_publish_consume_train_and_score(spark, run, awkward_dir, tmp_path):
    rng = random.Random(1)
    (tmp_path / "export.csv").write_text(
        csv_text([make_listing(rng, index) for index in range(20)])
    )
    topic_dir = tmp_path / "topic"
    consumer_dir = tmp_path / "consumer"
    models_dir = tmp_path / "models"

    assert run("publish", tmp_path / "export.csv", topic_dir)["records_sent"] == 20
    consume_summary = run(
        "consume", topic_dir, consumer_dir, "--expected-total", 19, "--source-order"
    )
    assert [
        snapshot["row_count"] for snapshot in consume_summary["snapshots"].values()
    ] == [7, 14, 19]
    assert sorted(run("train", consumer_dir / "snapshots", models_dir)["trained"]) == [
        "full",
        "medium",
        "small",
    ]
    assert set(
        run("refresh", consumer_dir / "snapshots", models_dir)["outcomes"].values()
    ) == {"trained"}
    assert set(
        run("refresh", consumer_dir / "snapshots", models_dir)["outcomes"].values()
    ) == {"kept"}
    export_summary = run("export", consumer_dir / "snapshots", tmp_path / "spark-ml")
    assert (
        len(PipelineModel.load(export_summary["model"]).stages[-1].clusterCenters())
        == len(export_summary["clusters"])
        == 3
    )
    assert (
        run(
            "stream",
            "score",
            topic_dir,
            tmp_path / "live",
            models_dir,
            "--model",
            "small",
        )["accepted"]
        == 20
    )

    scores_path = run(
        "score",
        get_table_path(awkward_dir, "raw_listings"),
        tmp_path / "scores",
        models_dir,
    )["scores"]
    assert spark.read.parquet(scores_path).count() == len(
        table(awkward_dir, "raw_listings")
    )


def test_backfill_ingest_and_run_all(run, awkward_dir, tmp_path):
    source_path = get_table_path(awkward_dir, "raw_listings")
    assert run("backfill", source_path, tmp_path / "topic")["records_sent"] == len(
        table(awkward_dir, "raw_listings")
    )
    assert len(run("run-all", source_path, tmp_path / "system")["clusters"]) == 9
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "export.csv").write_text(csv_text([{"product_id": "P1"}]))
    assert run("ingest", tmp_path / "inbox", tmp_path / "listings")["batches"] == 1


def test_cluster_handles_single_request_from_file(run, tmp_path):
    body_path = tmp_path / "body.json"
    body_path.write_text(
        json.dumps(
            [{"discount_percentage": 60}, {"discount_percentage": 25.0}], indent=2
        )
    )
    assert run("cluster", "discount", body_path)["items"] == [
        {
            "features": {"discount_percentage": 60.0, "prediction": 1},
            "cluster": 1,
            "description": "High Discount",
        },
        {
            "features": {"discount_percentage": 25.0, "prediction": 0},
            "cluster": 0,
            "description": "Low Discount",
        },
    ]
    assert run("cluster", "price_rating", body_path, status=1)["status"] == 400


def test_train_fails_and_reports_missing_snapshots(run, tmp_path):
    summary = run("train", tmp_path / "snapshots", tmp_path / "models", status=1)
    assert summary["failures"] == {
        "small": "absent",
        "medium": "absent",
        "full": "absent",
    }


@pytest.mark.parametrize("command", ["serve", "answer"])
def test_writes_one_response_per_request(spark, run, awkward_dir, tmp_path, command):
    responses_path = run(
        command, get_table_path(awkward_dir, "segment_requests"), tmp_path
    )["responses"]
    assert spark.read.parquet(responses_path).count() == len(
        table(awkward_dir, "segment_requests")
    )


def test_serve_fails_when_required_snapshots_are_missing(
    run, awkward_dir, tmp_path, caplog
):
    run(
        "serve",
        get_table_path(awkward_dir, "segment_requests"),
        tmp_path,
        "--require-snapshots",
        tmp_path,
        status=1,
    )
    assert "small, medium, full" in caplog.text


@pytest.mark.parametrize(
    "command", ["publish", "backfill", "ingest", "consume", "serve", "answer"]
)
def test_missing_input_path_is_logged(run, tmp_path, caplog, command):
    run(command, tmp_path / "mistyped", tmp_path / "output", status=1)
    assert "mistyped" in caplog.text


def test_named_query_writes_output(run, awkward_dir, tmp_path):
    assert (
        run("query", "cleaning_default_audit", awkward_dir, "--output", tmp_path)[
            "rows"
        ]
        == 5
    )
