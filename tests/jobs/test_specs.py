"""Test that every job with an exact expected result matches its SQL spec."""

import pytest

from coursemill.jobs import JOBS
from coursemill.specs import has_sql_spec
from tests.support.compare import assert_matches_spec

parametrize_sql_spec_jobs = pytest.mark.parametrize(
    "name", [name for name in JOBS if has_sql_spec(name)]
)


@parametrize_sql_spec_jobs
@pytest.mark.usefixtures("as_at_scale", "foreign_time_zone")
def test_matches_spec_on_edge_cases_with_hot_key_splitting(spark, awkward_zone, name):
    assert_matches_spec(JOBS[name](spark, awkward_zone), awkward_zone, name)


@parametrize_sql_spec_jobs
@pytest.mark.exhaustive
def test_matches_spec_on_empty_tables(spark, empty_zone, name):
    assert_matches_spec(JOBS[name](spark, empty_zone), empty_zone, name)


@parametrize_sql_spec_jobs
@pytest.mark.exhaustive
def test_matches_spec_on_generated_tables(spark, sample_zone, name):
    assert_matches_spec(JOBS[name](spark, sample_zone), sample_zone, name)
