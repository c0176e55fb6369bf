"""Test regional profiles against hand-calculated results."""

from geoevents.regions.queries import region_character
from tests.support import record, collect_sorted_rows, write_tables


def test_eligible_regions_report_dominant_category_and_effective_category_count(
    spark, tmp_path
):
    balanced_rows = [record("volcanoes", 1, 1)] * 5 + [record("caves", 1, 1)] * 5
    skewed_rows = [record("fireballs", 2, 2)] * 9 + [record("caves", 2, 2)] * 3
    below_threshold_rows = [record("caves", 3, 3)] * 9 + [record(None, 3, 3)]
    result_df = region_character(
        spark,
        write_tables(
            tmp_path, raw_places=balanced_rows + skewed_rows + below_threshold_rows
        ),
    )
    assert collect_sorted_rows(result_df) == [
        ("1:1", 10, 2, "caves", 50.0, 2.0),
        ("2:2", 12, 2, "fireballs", 75.0, 1.6),
    ]
