"""Every job with reference SQL returns the same rows as DuckDB at sf0.01."""

import pytest

from streamlens.plans import ingest_jobs, sensor_jobs, sink_jobs, stream_jobs, text_jobs
from streamlens.plans.reference import reference_sql, reference_sql_names
from tests.conftest import assert_same_rows, data_dir, duck

JOBS = {}
for module in (sensor_jobs, text_jobs, ingest_jobs, sink_jobs, stream_jobs):
    for name in dir(module):
        JOBS.setdefault(name, getattr(module, name))
# The running word count is checked in its streaming form.
JOBS["running_word_count"] = stream_jobs.running_word_count_stream


@pytest.fixture(scope="module")
def base():
    return data_dir("sf0.01")


@pytest.fixture(scope="module")
def con(base):
    return duck(base)


@pytest.mark.parametrize("name", reference_sql_names())
def test_job_matches_reference_sql(spark, base, con, name):
    df = JOBS[name](spark, base)
    assert_same_rows(df, con, reference_sql(name))
