"""Every query with a stated result is compared with an independent DuckDB query
over the same Parquet tables, on the regular and on the odd test tables."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same_rows, duck, rows_of_duck, rows_of_spark
from vitrina.plans import  reports

ORDERED = [
    (reports.monoblocks_newest_first, reports.MONOBLOCKS_NEWEST_FIRST_SQL, (0, 1)),
    (reports.avg_price_by_year, reports.AVG_PRICE_BY_YEAR_SQL, None),
    (reports.review_count_by_product, reports.REVIEW_COUNT_BY_PRODUCT_SQL, None),
    (reports.review_count_by_user, reports.REVIEW_COUNT_BY_USER_SQL, None),
    (reports.products_most_popular, reports.PRODUCTS_MOST_POPULAR_SQL, (4, 0)),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def dataset(request):
    import os

    from tests.conftest import data_root
    folder = os.path.join(data_root(), request.param)
    return folder, duck(folder)


@pytest.mark.parametrize("fn,sql,keys", ORDERED, ids=[f.__name__ for f, _, _ in ORDERED])
def test_ordered_reports(spark, dataset, fn, sql, keys):
    """Same rows, and the sort keys appear in the same order (ties may swap)."""
    folder, con = dataset
    got = rows_of_spark(fn(spark, folder))
    want = rows_of_duck(con, sql)
    assert_same_rows(got, want)
    if keys is None:
        assert got == want
    else:
        assert [tuple(r[i] for i in keys) for r in got] == [tuple(r[i] for i in keys) for r in want]
