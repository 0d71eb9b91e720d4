"""Fault tolerance tests: corpus jobs that shuffle return the same results after repeated shuffle file loss."""

import pytest

import corpus_pipeline
from orderloom.llm.queries import archived_pages, predicted_languages, url_verdicts
from tests.support import assert_recovers_from_shuffle_loss, get_data_dir


@pytest.mark.parametrize(
    ("query", "every"),
    [
        (corpus_pipeline.run, 2),
        (archived_pages, 1),
        (url_verdicts, 1),
        (predicted_languages, 1),
    ],
)
def test_job_recovers_from_shuffle_loss(spark, query, every):
    assert_recovers_from_shuffle_loss(
        spark, lambda: query(spark, get_data_dir("sf0.001")), every
    )
