"""Specification jobs against SQL statements of their results."""

import os

import pytest

from pricestar.plans import specs as jobs
from tests.oracle import assert_same

CASES = [
    ("spec_current", jobs.spec_current, jobs.SPEC_CURRENT_SQL),
    ("spec_history_ranges", jobs.spec_history_ranges, jobs.SPEC_HISTORY_RANGES_SQL),
    ("spec_change_log", jobs.spec_change_log, jobs.SPEC_CHANGE_LOG_SQL),
    ("spec_assessment_mismatch", jobs.spec_assessment_mismatch, jobs.SPEC_ASSESSMENT_MISMATCH_SQL),
    ("orphan_series", jobs.orphan_series, jobs.ORPHAN_SERIES_SQL),
    ("terminated_series_activity", jobs.terminated_series_activity, jobs.TERMINATED_SERIES_ACTIVITY_SQL),
    ("dim_series_versioned", jobs.dim_series_versioned, jobs.DIM_SERIES_VERSIONED_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_spec_job_matches_sql(spark, data_root, folder, name, job, sql):
    d = os.path.join(data_root, folder)
    assert_same(job(spark, d), sql, d)
