"""Check approximate queries against exact results and error bounds, using edge-case data and the large sample."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest

from tests.comparison import run_sql
from tillhouse.columns import SALE_FIELDS
from tillhouse.plans import estimates

_FIELDS = ", ".join(SALE_FIELDS)


@pytest.fixture(params=["odd_dir", "large_sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def _assert_close_counts(actual, exact):
    """Assert that both mappings have the same keys and their counts agree within 5% or 3, whichever is larger."""
    assert actual.keys() == exact.keys()
    for key, counts in exact.items():
        assert actual[key] == pytest.approx(counts, rel=0.05, abs=3), key


def _index_by_two_keys(rows):
    return {tuple(row[:2]): tuple(row[2:]) for row in rows}


def test_column_cardinality(spark, data_dir):
    exact = run_sql(
        data_dir,
        f"""
        WITH cells AS (
            SELECT batch_no, name, value, min(batch_no) OVER (PARTITION BY name, value) AS first_batch
            FROM order_feed UNPIVOT INCLUDE NULLS (value FOR name IN ({_FIELDS}))
        )
        SELECT batch_no, name, count(value), count(DISTINCT value),
            sum(count(DISTINCT value) FILTER (batch_no = first_batch)) OVER (PARTITION BY name ORDER BY batch_no)
        FROM cells GROUP BY batch_no, name
        """,
    )
    actual = estimates.approx_column_cardinality(spark, data_dir).collect()
    assert {row[:3] for row in actual} == {row[:3] for row in exact}
    _assert_close_counts(_index_by_two_keys(actual), _index_by_two_keys(exact))


def test_active_customers(spark, data_dir):
    exact = run_sql(
        data_dir,
        """
        WITH visits AS (
            SELECT DISTINCT country, customer_id, date_trunc('month', ordered) AS month
            FROM checked_feed WHERE customer_id IS NOT NULL AND ordered IS NOT NULL
        )
        SELECT report.country, strftime(report.month, '%Y-%m'),
            count(DISTINCT customer_id) FILTER (visits.month = report.month),
            count(DISTINCT customer_id) FILTER (visits.month > report.month - INTERVAL 6 MONTH),
            count(DISTINCT customer_id) FILTER (visits.month > report.month - INTERVAL 12 MONTH)
        FROM (SELECT DISTINCT country, month FROM visits) AS report
        JOIN visits ON visits.country IS NOT DISTINCT FROM report.country AND visits.month <= report.month
        GROUP BY ALL
        """,
    )
    actual = estimates.approx_active_customers(spark, data_dir).collect()
    _assert_close_counts(_index_by_two_keys(actual), _index_by_two_keys(exact))


def test_sales_quantiles(spark, data_dir):
    amounts = dict(
        run_sql(
            data_dir,
            "SELECT category, list_sort(list(sales)) FROM silver_lines WHERE sales NOTNULL GROUP BY 1",
        )
    )
    actual = estimates.approx_sales_quantiles(spark, data_dir).collect()
    assert {row.category: row.value_count for row in actual} == {
        name: len(values) for name, values in amounts.items()
    }
    for row in actual:
        values, tolerance = amounts[row.category], row.value_count / 1000 + 1
        for quantile, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            min_rank = bisect_left(values, value) + 1
            max_rank = bisect_right(values, value)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(values)
                <= max_rank + tolerance
            )


def test_hot_keys(spark, data_dir):
    unpivot_sql = "order_feed UNPIVOT (value FOR name IN (customer_id, product_id, city, order_id))"
    exact = {
        row[:2]: row[2]
        for row in run_sql(
            data_dir, f"SELECT name, value, count(*) FROM {unpivot_sql} GROUP BY ALL"
        )
    }
    [(total,)] = run_sql(data_dir, "SELECT count(*) FROM order_feed")
    actual = _index_by_two_keys(estimates.approx_hot_keys(spark, data_dir).collect())
    assert {
        key for key, row_count in exact.items() if row_count >= total * 0.01
    } <= actual.keys()
    for key, (approx_rows, total_rows) in actual.items():
        assert total_rows == total and exact[key] >= total * 0.005
        assert abs(approx_rows - exact[key]) <= total * 0.0025 + 1


def test_new_row_screen(spark, data_dir):
    latest_batch_sql = "(SELECT max(batch_no) FROM order_feed)"
    statement = f"SELECT {_FIELDS}, min(batch_no) < {latest_batch_sql} FROM order_feed GROUP BY {_FIELDS}"
    is_stored = {
        row[:-1]: row[-1]
        for row in run_sql(
            data_dir, f"{statement} HAVING max(batch_no) = {latest_batch_sql}"
        )
    }
    actual = estimates.approx_new_row_screen(spark, data_dir).collect()
    flagged_rows = {row[:-1] for row in actual if row.maybe_stored}
    new_rows = {row for row, stored in is_stored.items() if not stored}
    assert len(actual) == len(is_stored) and flagged_rows | new_rows == is_stored.keys()
    assert len(flagged_rows & new_rows) <= len(new_rows) * 0.02 + 5
