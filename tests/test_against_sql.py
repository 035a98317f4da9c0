"""Compare each job expressible in SQL with its reference query on realistic, edge-case and empty tables."""

from __future__ import annotations

from importlib import import_module

import pytest

from sobremesa import models
from sobremesa.cli import JOBS, PACKAGES
from tests.tables import assert_tables_equal, run_query

STATEMENTS = {
    name.lower(): statement
    for package in PACKAGES
    if package is not models
    for name, statement in vars(import_module(f"{package.__name__}.sql")).items()
    if name.lower() in package.__all__
}


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("job", STATEMENTS)
def test_job_matches_reference_sql(request, spark, job, tables):
    folder = request.getfixturevalue(tables)
    expected = run_query(folder, STATEMENTS[job])
    assert_tables_equal(JOBS[job](spark, folder), expected)
    assert expected.num_rows or tables == "empty"
