"""Tests that physical plans have the properties needed to scale to large datasets."""

import re

import pytest

from shelfwise.functions.segments import DISCOUNT
from shelfwise.operators import requests as request_operators
from shelfwise.operators.balancing import spread
from shelfwise.queries import catalog, listings, messages, requests, snapshots, uploads
from shelfwise.sources.tables import read_table
from tests.compare import get_physical_plan

# The JVM interprets a method with more bytecode than this instead of JIT-compiling it.
MAX_JIT_METHOD_BYTES = 8_000


def by_name(query):
    return query.__name__


@pytest.fixture(scope="module")
def session(spark):
    """Return a session with AQE disabled and untruncated scan metadata in its plans."""
    non_adaptive_session = spark.newSession()
    non_adaptive_session.conf.set("spark.sql.adaptive.enabled", False)
    non_adaptive_session.conf.set("spark.sql.maxMetadataStringLength", 10_000)
    return non_adaptive_session


@pytest.mark.parametrize(
    "query",
    [
        uploads.upload_problems,
        listings.segment_listings,
        snapshots.prepare_training_rows,
        requests.validate_requests,
        catalog.assign_given_centers,
        catalog.cluster_catalog_five_features,
    ],
    ids=by_name,
)
def test_row_level_queries_avoid_shuffles_and_python_udfs(session, shop_dir, query):
    assert not re.search("Exchange|Python", get_physical_plan(query(session, shop_dir)))


@pytest.mark.parametrize(
    "query",
    [
        listings.segment_profile,
        listings.segment_mix_by_category,
        snapshots.missing_value_report,
        snapshots.snapshot_range_audit,
    ],
    ids=by_name,
)
def test_feature_reports_prune_review_columns(session, shop_dir, query):
    (read_schema,) = re.findall(
        r"ReadSchema: (.*)", get_physical_plan(query(session, shop_dir), "formatted")
    )
    assert "rating:" in read_schema and "review" not in read_schema


@pytest.mark.parametrize(
    "query",
    [
        messages.decode_messages,
        messages.message_field_audit,
        messages.segment_changes,
        messages.approx_segment_reach,
    ],
    ids=by_name,
)
def test_message_queries_parse_once_and_avoid_single_partition(
    session, shop_dir, query
):
    plan = get_physical_plan(query(session, shop_dir))
    # Only the few messages that hit the parser's limits are parsed again.
    fallback_parses = re.findall(
        r'concat\(\{"members"\S+ (?:lambda )?(?:again|marked)#', plan
    )
    assert plan.count("from_json(") - len(fallback_parses) == 1
    assert not re.search("SinglePartition|Cartesian|NestedLoop|Python", plan)


def test_request_clustering_uses_predicate_pushdown_and_arrow_without_shuffle(
    session, shop_dir
):
    plan = get_physical_plan(
        request_operators.cluster_requests(
            read_table(session, shop_dir, "segment_requests"), DISCOUNT
        ),
        "formatted",
    )
    assert "EqualTo(endpoint,discount)" in plan and "ArrowEvalPython" in plan
    assert not re.search("Exchange|BatchEvalPython", plan)


def test_spread_repartitions_only_with_fewer_partitions_than_cores(session):
    cores = session.sparkContext.defaultParallelism
    assert spread(session.range(100, numPartitions=1)).rdd.getNumPartitions() == cores
    assert "Exchange" not in get_physical_plan(
        spread(session.range(100, numPartitions=cores))
    )


def test_top_products_apply_window_group_limit_before_shuffle(session, shop_dir):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_physical_plan(catalog.cluster_extreme_products(session, shop_dir)),
    )


@pytest.mark.parametrize(
    "query",
    [
        listings.segment_profile,
        catalog.cluster_silhouette,
        catalog.cluster_per_category,
    ],
    ids=by_name,
)
def test_generated_methods_stay_below_jit_size_limit(session, shop_dir, query):
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)",
        get_physical_plan(query(session, shop_dir), "codegen"),
    )
    assert 0 < max(map(int, method_sizes)) < MAX_JIT_METHOD_BYTES
