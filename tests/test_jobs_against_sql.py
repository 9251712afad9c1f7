"""Check that each job matches its reference SQL on sample, edge-case and empty datasets."""

import pytest

from fleetlake.concurrency import map_concurrently
from fleetlake.plans import sql
from fleetlake.plans.catalog import JOBS
from tests.comparing import assert_matches_sql


@pytest.mark.parametrize("job", sql.names())
def test_job_matches_reference_sql(spark, sample_dir, odd_dir, empty_dir, job):
    def assert_job_matches_sql(data_dir):
        assert_matches_sql(
            JOBS[job](spark, data_dir), sql.load_statement(job), data_dir
        )

    map_concurrently(spark, assert_job_matches_sql, [sample_dir, odd_dir, empty_dir])


@pytest.mark.parametrize("job", sorted(set(JOBS) - set(sql.names())))
def test_job_without_reference_sql_returns_no_rows_for_empty_input(
    spark, empty_dir, job
):
    assert JOBS[job](spark, empty_dir).collect() == []
