import pytest

from mikomi.queries import exploration, trends
from tests.support import assert_same_rows, losing_executors


@pytest.mark.parametrize(
    "query",
    [
        exploration.exploration_report,
        trends.category_trend_season_forecast,
    ],
)
def test_results_are_unchanged_by_executor_loss(spark, tiny_dir, query):
    with losing_executors(spark):
        actual = query(spark, tiny_dir).toArrow()
    assert_same_rows(actual, query(spark, tiny_dir), tolerance=1e-6)
