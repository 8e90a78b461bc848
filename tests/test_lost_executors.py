"""Tests that results stay exact when shuffle output is lost and Spark recomputes stages."""

from __future__ import annotations

import pytest

from labelmill.plans import cleaning, loading, runs
from tests.comparing import assert_meets_specification


@pytest.mark.parametrize(
    "job",
    [cleaning.export_ordered_csv, loading.upsert_current_labels, runs.list_run_history],
)
def test_matches_spec_after_shuffle_loss(
    spark, small_tables, as_if_large, losing_shuffle_output, job
):
    assert_meets_specification(spark, job, small_tables)
