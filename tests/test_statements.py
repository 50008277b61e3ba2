"""Every job that ships a SQL statement returns exactly what the statement returns,
over the landed test tables and over the odd copy (nulls, repeated rows and keys)."""

from __future__ import annotations

import pytest

from freightdesk.plans import jobs
from freightdesk.statements import available, statement

from .compare import diff, duck, duck_rows, spark_rows

NAMES = available()


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_statement(spark, request, folder, name):
    path = request.getfixturevalue(folder)
    job = getattr(jobs, name)
    cols, got = spark_rows(job(spark, path))
    want_cols, want = duck_rows(duck(path), statement(name))
    assert cols == want_cols
    assert got == want, diff(got, want)
