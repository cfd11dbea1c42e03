"""DuckDB SQL equivalents of the stored table queries, used as references in tests."""

# Omits `table_bytes` and `index_bytes`, which can only be measured from the stored files.
PROBED_LINE_ITEMS = """
WITH cells AS (
    SELECT unnest(['l_orderkey', 'l_partkey']) AS target_column,
           unnest([l_orderkey, l_partkey]) AS lookup_value, lineitem AS item
    FROM lineitem
), probes AS (
    SELECT target_column, unnest(['smallest', 'greatest', 'commonest']) AS probe,
           unnest([min(lookup_value), max(lookup_value),
                   first(lookup_value ORDER BY uses DESC, lookup_value)]) AS lookup_value
    FROM (SELECT target_column, lookup_value, count(*) AS uses FROM cells
          WHERE lookup_value IS NOT NULL GROUP BY ALL)
    GROUP BY target_column
)
SELECT probes.*, item.* FROM probes JOIN cells USING (target_column, lookup_value)
"""
