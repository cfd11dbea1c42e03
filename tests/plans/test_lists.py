"""Test that lists too long to expand are quarantined rather than silently dropped."""

from tallyforge.plans.lists.expansion import filter_expandable_lists
from tallyforge.sources.tables import SCHEMAS
from tests.support.frames import assert_rows


def test_oversized_lists_are_quarantined_and_logged(spark, tmp_path, caplog):
    lists_df = spark.createDataFrame(
        [(1, [0] * 8), (77, [0] * 9), (3, [])], SCHEMAS["item_lists"]
    )
    assert_rows(
        filter_expandable_lists(lists_df, f"{tmp_path}/refused"),
        [(1, [0] * 8), (3, [])],
    )
    assert_rows(spark.read.parquet(f"{tmp_path}/refused"), [(77, 9)])
    assert '"list_id":77' in caplog.text
