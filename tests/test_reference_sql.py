"""Every job with reference SQL returns what its SQL states (DuckDB oracle)."""

from __future__ import annotations

import os

import pytest

from compare import assert_same
from datafolder import data_root
from jobs import job
from vigil.plans.reference_sql import reference_names, reference_sql

# The streaming and writing jobs keep state under the checkpoint folder; the
# comparison holds on every run, first or resumed.
NAMES = reference_names()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, name, folder):
    data = os.path.join(data_root(), folder)
    assert_same(job(name)(spark, data), reference_sql(name), data)
