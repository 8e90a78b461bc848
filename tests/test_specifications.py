"""Tests comparing each table job with the SQL specification stored alongside its code."""

from __future__ import annotations

import pytest

from labelmill.plans.catalog import TABLE_JOBS
from labelmill.plans.specifications import specification_path
from tests.comparing import assert_meets_specification
from tests.inputs import generate_edge_case_tables, write_tables

JOBS_WITH_SPEC = [
    name for name, job in TABLE_JOBS.items() if specification_path(job).exists()
]
JOBS_WITHOUT_SPEC = [name for name in TABLE_JOBS if name not in JOBS_WITH_SPEC]


@pytest.fixture(scope="module")
def awkward(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("name", JOBS_WITH_SPEC)
def test_matches_spec_on_sample_tables(spark, small_tables, name):
    assert_meets_specification(spark, TABLE_JOBS[name], small_tables)


@pytest.mark.parametrize("name", JOBS_WITH_SPEC)
def test_matches_spec_on_edge_cases_with_shuffle_joins(
    spark, awkward, as_if_large, configure, name
):
    configure({"spark.sql.session.timeZone": "America/New_York"})
    assert_meets_specification(spark, TABLE_JOBS[name], awkward)


@pytest.mark.parametrize("name", JOBS_WITH_SPEC)
def test_matches_spec_on_empty_tables(spark, empty, name):
    assert_meets_specification(spark, TABLE_JOBS[name], empty)


@pytest.mark.parametrize("name", JOBS_WITHOUT_SPEC)
def test_approximate_job_schemas_match_on_edge_case_and_empty_tables(
    spark, awkward, empty, name
):
    edge_case_df = TABLE_JOBS[name](spark, awkward)
    empty_case_df = TABLE_JOBS[name](spark, empty)
    assert edge_case_df.dtypes == empty_case_df.dtypes
    assert len(edge_case_df.collect()) >= max(1, len(empty_case_df.collect()))
