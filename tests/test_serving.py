"""Tests for serving clustering requests in batch mode, in streaming mode and from saved models."""

import json

import numpy as np
import pytest

from shelfwise.functions.segments import DISCOUNT, PRICE_RATING, RATING_COUNT, RULES
from shelfwise.plans import serving
from shelfwise.queries import requests, requests_sql
from shelfwise.schema import REQUEST_SCHEMA
from shelfwise.sources.tables import read_table, stream_parquet
from shelfwise.streaming.scoring import start_response_stream, read_responses
from tests.awkward_tables import write_table
from tests.brute_force import (
    assert_good_clustering,
    group_by,
    to_feature_matrix,
    nearest,
    scores,
    parse_strict_json,
)
from tests.compare import assert_same_rows, query_duckdb, rows_of, table

FEATURES_BY_ENDPOINT = {rule.name: rule.features for rule in RULES}


def describe(endpoint, values):
    if endpoint == "discount":
        return (
            "High Discount"
            if values[0] > 50
            else "Low Discount" if values[0] < 30 else "Medium Discount"
        )
    first, second = values
    if endpoint == "price_rating":
        if first > 500 and second < 3:
            return "High Price, Low Rating"
        return (
            "Low Price, High Rating"
            if first < 500 and second > 4
            else "Mid Price, Mid Rating"
        )
    if first > 4 and second > 10000:
        return "High Rating, High Reviews"
    return (
        "Low Rating, Low Reviews"
        if first < 3 and second < 1000
        else "Mid Rating, Mid Reviews"
    )


def expected_statuses(data_dir):
    return {
        row["request_id"]: row["status"]
        for row in query_duckdb(data_dir, requests_sql.REQUEST_VALIDATION_RESULTS)
    }


def valid_requests(data_dir):
    """Return the endpoint and feature matrix of each valid request, keyed by request ID."""
    status_by_id = expected_statuses(data_dir)
    return {
        row["request_id"]: (
            row["endpoint"],
            to_feature_matrix(
                json.loads(row["request_body"]), FEATURES_BY_ENDPOINT[row["endpoint"]]
            ),
        )
        for row in table(data_dir, "segment_requests")
        if status_by_id[row["request_id"]] == 200
    }


def check_endpoint_result(
    endpoint, request_features, response_features, clusters, descriptions
):
    np.testing.assert_array_equal(response_features, request_features)
    assert descriptions == [describe(endpoint, item) for item in request_features]
    assert_good_clustering(scores(request_features), clusters)


def check_items(result_df, data_dir, rule):
    items_by_request = group_by(rows_of(result_df.orderBy("item_no")), "request_id")
    expected = {
        request_id: features
        for request_id, (endpoint, features) in valid_requests(data_dir).items()
        if endpoint == rule.name
    }
    assert items_by_request.keys() == expected.keys()
    for request_id, items in items_by_request.items():
        assert [item["item_no"] for item in items] == list(range(1, len(items) + 1))
        clusters, descriptions = (
            [item[name] for item in items] for name in ("cluster_id", "description")
        )
        check_endpoint_result(
            rule.name,
            expected[request_id],
            to_feature_matrix(items, rule.features),
            clusters,
            descriptions,
        )


@pytest.mark.parametrize(
    ("query", "rule"),
    [
        (requests.serve_price_rating_requests, PRICE_RATING),
        (requests.serve_rating_count_requests, RATING_COUNT),
        (requests.serve_discount_requests, DISCOUNT),
    ],
    ids=lambda value: getattr(value, "name", ""),
)
def test_each_request_is_clustered_independently(spark, data_dir, query, rule):
    check_items(query(spark, data_dir), data_dir, rule)


def test_distributed_serving_matches_single_task_serving(
    spark, awkward_dir, tmp_path, monkeypatch
):
    requests_df = read_table(spark, awkward_dir, "segment_requests")
    single_task_df = serving.serve_endpoint(requests_df, PRICE_RATING, tmp_path)
    monkeypatch.setattr(serving, "WHOLE_REQUEST_ITEMS", 1)
    distributed_df = serving.serve_endpoint(requests_df, PRICE_RATING, tmp_path)
    check_items(distributed_df.filter("status = 200"), awkward_dir, PRICE_RATING)
    assert_same_rows(distributed_df, single_task_df)


def test_streaming_clusters_match_distributed_serving(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(serving, "WHOLE_REQUEST_ITEMS", 1)
    distributed_df = serving.serve_endpoint(
        read_table(spark, awkward_dir, "segment_requests"), DISCOUNT, tmp_path
    )
    responses = {
        row["request_id"]: row
        for row in rows_of(requests.stream_answer_requests(spark, awkward_dir))
    }
    for request_id, items in group_by(
        rows_of(distributed_df.filter("status = 200").orderBy("item_no")), "request_id"
    ).items():
        streamed_items = json.loads(responses[request_id]["response_body"])
        assert [item["cluster_id"] for item in items] == [
            item["cluster"] for item in streamed_items
        ]


def test_invalid_requests_are_stored_with_an_error(spark, awkward_dir, tmp_path):
    stored_rows = rows_of(
        serving.serve_endpoint(
            read_table(spark, awkward_dir, "segment_requests"), DISCOUNT, tmp_path
        )
    )
    discount_ids = [
        row["request_id"]
        for row in table(awkward_dir, "segment_requests")
        if row["endpoint"] == "discount"
    ]
    status_by_id = expected_statuses(awkward_dir)
    assert {row["request_id"]: row["status"] for row in stored_rows} == {
        request_id: status_by_id[request_id] for request_id in discount_ids
    }
    assert all(
        bool(row["error"]) == (row["status"] == 400) == (row["item_no"] is None)
        for row in stored_rows
    )


def check_responses(responses, data_dir):
    responses, valid_requests_by_id = rows_of(responses), valid_requests(data_dir)
    assert sorted((row["request_id"], row["status"]) for row in responses) == sorted(
        expected_statuses(data_dir).items()
    )
    for response in responses:
        body = parse_strict_json(response["response_body"])
        if response["status"] != 200:
            assert (list(body), bool(body["error"]), response["item_count"]) == (
                ["error"],
                True,
                0,
            )
            continue
        endpoint, request_features = valid_requests_by_id[response["request_id"]]
        assert response["item_count"] == len(body)
        for item in body:
            assert item.keys() == {"features", "cluster", "description"}
            assert item["features"].keys() == {
                *FEATURES_BY_ENDPOINT[endpoint],
                "prediction",
            }
            assert item["features"]["prediction"] == item["cluster"]
        response_features = to_feature_matrix(
            [item["features"] for item in body], FEATURES_BY_ENDPOINT[endpoint]
        )
        clusters, descriptions = (
            [item[name] for item in body] for name in ("cluster", "description")
        )
        check_endpoint_result(
            endpoint, request_features, response_features, clusters, descriptions
        )


def test_stream_responds_to_every_request(spark, shop_dir):
    check_responses(requests.stream_answer_requests(spark, shop_dir), shop_dir)


def test_stream_responds_exactly_once_across_restarts(spark, awkward_dir, tmp_path):
    request_rows = table(awkward_dir, "segment_requests")
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    for part in range(2):
        write_table(
            "segment_requests", request_rows[part::2], inbox / f"{part}.parquet"
        )
        start_response_stream(
            stream_parquet(spark, inbox, REQUEST_SCHEMA), tmp_path / "job"
        ).awaitTermination()
    check_responses(read_responses(spark, tmp_path / "job"), awkward_dir)
