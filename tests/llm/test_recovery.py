"""Tests that results are unchanged when shuffle outputs are lost mid-job, simulating executor failure."""

import threading
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pytest

import corpus_pipeline
from shelfwise.llm import queries
from tests.compare import assert_same_rows, rows_of


@contextmanager
def losing_shuffle_outputs(spark):
    """Unregister all shuffle outputs once during each job, forcing Spark to recompute the upstream stages."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    status_tracker = spark.sparkContext.statusTracker()
    stop_event = threading.Event()
    faulted_job_ids = set()

    def inject_faults():
        while not stop_event.wait(0.01):
            if new_job_ids := set(status_tracker.getActiveJobsIds()) - faulted_job_ids:
                faulted_job_ids.update(new_job_ids)
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_faults)
        try:
            yield
        finally:
            stop_event.set()
    future.result()
    assert faulted_job_ids


@pytest.mark.parametrize(
    "query",
    [*queries.CORPUS_QUERIES, corpus_pipeline.run],
    ids=lambda query: query.__name__,
)
def test_results_are_unchanged_after_shuffle_output_loss(spark, shop_dir, query):
    expected = rows_of(query(spark, shop_dir))
    with losing_shuffle_outputs(spark):
        assert_same_rows(query(spark, shop_dir), expected)
