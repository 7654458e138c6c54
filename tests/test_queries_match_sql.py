"""Check each query against the reference SQL of the same name in its package's ``sql`` module."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from garoa.catalog import QUERIES
from garoa.climate import sql as climate
from garoa.plans import sql as plans
from garoa.quality import sql as quality
from garoa.spatial import sql as spatial
from garoa.steps import sql as steps
from garoa.streaming import sql as streaming
from tests.support import assert_matches_sql

STATEMENTS = {
    name: getattr(module, name.upper())
    for module in (plans, streaming, quality, climate, spatial, steps)
    for name in QUERIES
    if hasattr(module, name.upper())
}


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since a single small query leaves cores idle."""

    def compare(name, dataset):
        assert_matches_sql(QUERIES[name](spark, dataset), dataset, STATEMENTS[name])

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (name, fixture): pool.submit(compare, name, request.getfixturevalue(fixture))
        for item in selected_tests
        for name, fixture in [
            (item.callspec.params["name"], item.callspec.params["fixture"])
        ]
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("fixture", ["dataset", "awkward_dataset"])
@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(comparisons, name, fixture):
    comparisons[name, fixture].result()
