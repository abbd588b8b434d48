import pytest

from eventide import analyses
from eventide.operators import traffic

from helpers import assert_matches_sql, data_dir

CASES = [
    ("item_view_counts", traffic.ITEM_VIEW_COUNTS_SQL),
    ("hot_items", traffic.HOT_ITEMS_SQL),
    ("hot_items_report", traffic.HOT_ITEMS_REPORT_SQL),
    ("page_views", traffic.PAGE_VIEWS_SQL),
    ("unique_visitors", traffic.UNIQUE_VISITORS_SQL),
    ("unique_visitors_bloom", traffic.UNIQUE_VISITORS_BLOOM_SQL),
    ("visitor_bitmap_offsets", traffic.VISITOR_BITMAP_OFFSETS_SQL),
    ("running_unique_visitors", traffic.RUNNING_UNIQUE_VISITORS_SQL),
    ("traffic_hourly", traffic.TRAFFIC_HOURLY_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_oracle_sql(spark, name, sql, sf):
    base = data_dir(sf)
    assert_matches_sql(getattr(analyses, name)(spark, base), sql, base)


def test_sketch_is_within_five_percent_of_the_exact_count(spark):
    base = data_dir("sf0.01")
    exact = analyses.unique_visitors(spark, base)
    est = analyses.unique_visitors_sketch(spark, base)
    joined = exact.join(est, ["window_start", "window_end"], "full_outer").collect()
    assert len(joined) == exact.count()
    for row in joined:
        assert abs(row.uv_estimate - row.uv) <= 0.05 * row.uv
