"""Repeated views of one item: only rows near two such views are put in order."""

from clickpulse.plans.events import repeated_item_views
from tests.conftest import result


def test_views_are_paired_across_cells_of_time(spark, shop):
    def view(user, ts, item=880001):
        return (user, item, 7, "pv", ts)

    rows = [view(1, 599), view(1, 601), view(1, 1201), view(2, 10), view(2, 20, 5), view(2, 30), view(3, 0), view(3, 599), view(3, 599),
            view(4, -1), view(4, 598), view(5, 0), view(5, 90_000)]
    pairs = repeated_item_views(spark, shop(user_behavior=rows))
    assert result(pairs) == [(1, 599, 601), (3, 0, 599), (3, 599, 599), (4, -1, 598)]
    assert "_cell" in pairs._jdf.queryExecution().optimizedPlan().toString()
