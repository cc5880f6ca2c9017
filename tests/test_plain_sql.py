"""Compare Spark and DuckDB results for every query that has reference SQL."""

import inspect
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from stumpline import catalog
from stumpline.session import settings
from tests.support import CLUSTER_SETTINGS, assert_matches_sql

QUERIES = {
    name: query
    for name, query in catalog.get_queries().items()
    if catalog.get_reference_sql(query)
}
SETTINGS_BY_ARCHIVE = {"sample_dir": {}, "messy_dir": CLUSTER_SETTINGS, "empty_dir": {}}
# The reference SQL computes elapsed years as of this date.
AS_OF = date(2025, 6, 30)


def compare(spark, query, folder: str, session_settings: dict[str, str]) -> None:
    session = spark.newSession()
    kwargs = {"as_of": AS_OF} if "as_of" in inspect.signature(query).parameters else {}
    with settings(session, session_settings):
        assert_matches_sql(
            query(session, folder, **kwargs), catalog.get_reference_sql(query), folder
        )


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Run the selected comparisons concurrently, since a single one leaves most cores idle."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["name"], case["archive"]): pool.submit(
            compare,
            spark,
            QUERIES[case["name"]],
            request.getfixturevalue(case["archive"]),
            SETTINGS_BY_ARCHIVE[case["archive"]],
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("archive", SETTINGS_BY_ARCHIVE)
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(comparisons, name, archive):
    comparisons[name, archive].result()
