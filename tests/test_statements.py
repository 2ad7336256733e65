"""Each job against its SQL restatement, row for row, on the sf0.01 tables."""

from __future__ import annotations

import pytest

from shelfscope import jobs
from shelfscope.operators import statements

from .conftest import assert_same_rows

EXCEPTIONS = {"competitor_daily_prices": "competitor_daily_prices_frame", "preview_rows": "preview_rows_frame"}


@pytest.mark.parametrize("name", sorted(statements.ALL))
def test_job_matches_statement(spark, sf001, name):
    job = getattr(jobs, EXCEPTIONS.get(name, name))
    assert_same_rows(job(spark, sf001), sf001, statements.ALL[name])
