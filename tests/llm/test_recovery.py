"""Test that the corpus jobs return the same rows when executors repeatedly lose their shuffle files."""

import threading
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pytest

from kerbline.llm import queries
from tests.support import assert_rows, collect_tuples

SHUFFLING_JOBS = [
    queries.simhash_groups,
    queries.toxicity_scores,
    queries.repeated_passages,
    queries.nearest_embeddings,
    queries.language_predictions,
    queries.source_mix,
    queries.packed_pieces,
    queries.embedding_groups,
    queries.document_shards,
]


@contextmanager
def losing_machines(spark):
    """Repeatedly report the only worker as lost to the DAG scheduler. Yield the ids of the affected Spark jobs.

    Each job gets at most one injected failure, because Spark aborts a stage that fails repeatedly.
    """
    sc = spark.sparkContext
    affected_job_ids = set()
    stop_event = threading.Event()
    scheduler = sc._jsc.sc().dagScheduler()
    host = sc._jsc.sc().env().blockManager().blockManagerId().host()

    def inject_failures():
        while not stop_event.wait(0.002):
            active_job_ids = set(sc.statusTracker().getActiveJobsIds())
            if active_job_ids and affected_job_ids.isdisjoint(active_job_ids):
                scheduler.workerRemoved("worker", host, "lost on purpose")
                affected_job_ids.update(active_job_ids)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_failures)
        try:
            yield affected_job_ids
        finally:
            stop_event.set()
        future.result()


@pytest.mark.parametrize("job", SHUFFLING_JOBS)
def test_output_is_unchanged_after_shuffle_file_loss(spark, small_tables, job):
    expected = collect_tuples(job(spark, small_tables))
    with losing_machines(spark) as affected_job_ids:
        assert_rows(job(spark, small_tables), expected)
    assert affected_job_ids
