"""Tests that every deterministic job returns exactly the same result as its SQL definition.

Each job is checked on regular data, on dirty data with lowered scale thresholds, and on empty data.
"""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

import bibliolake
from bibliolake.definitions import load_definition
from bibliolake.reports import REPORTS
from tests.support.compare import assert_matches_sql, run_duckdb_sql
from tests.support.scale import lower_scale_thresholds

SQL_DEFINITION_NAMES = {
    path.stem for path in Path(bibliolake.__file__).parent.glob("*/sql/*.sql")
}
REPORTS_WITH_SQL = [name for name in REPORTS if name in SQL_DEFINITION_NAMES]


@pytest.fixture(scope="module", params=["tiny_archive", "odd_archive", "empty_archive"])
def comparisons(request, spark):
    """Run the selected comparisons on one archive concurrently, as each leaves most cores idle."""
    archive_dir = request.getfixturevalue(request.param)
    selected_reports = [
        test.callspec.params["name"]
        for test in request.session.items
        if "comparisons" in test.fixturenames
        and test.callspec.params.get("comparisons") == request.param
    ]

    def compare_with_sql(name: str) -> None:
        assert_matches_sql(
            REPORTS[name](spark, archive_dir), archive_dir, load_definition(name)
        )

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(4) as pool:
        if request.param == "odd_archive":
            lower_scale_thresholds(patch)
        return {name: pool.submit(compare_with_sql, name) for name in selected_reports}


@pytest.mark.parametrize("name", REPORTS_WITH_SQL)
def test_job_matches_sql_definition(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize("name", REPORTS_WITH_SQL)
def test_sql_definition_returns_rows_on_dirty_data(odd_archive, name):
    assert run_duckdb_sql(odd_archive, load_definition(name))[1]
