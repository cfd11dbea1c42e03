import pyarrow as pa

from tallyforge.llm.steps import BATCH_BYTES, map_in_arrow, store


def test_map_in_arrow_limits_batch_size_for_large_rows(spark):
    def measure_batches(batches):
        for batch in batches:
            yield pa.record_batch({"size": [batch.nbytes], "rows": [len(batch)]})

    df = spark.range(300, numPartitions=1).selectExpr(
        "repeat(string(id % 10), 100000) AS text"
    )
    batch_stats = store(
        map_in_arrow(df, measure_batches, "size bigint, rows bigint")
    ).collect()
    assert sum(batch.rows for batch in batch_stats) == 300
    assert max(batch.size for batch in batch_stats) < 5 * BATCH_BYTES
