"""DuckDB SQL implementations of the integer table queries."""

_COLUMNS = ", ".join(f"column_{n}" for n in range(5))
_PARSED_COLUMNS = ", ".join(
    f"try_cast(fields[{n + 1}] AS BIGINT) AS column_{n}" for n in range(5)
)

LINES_CTE = f"""
lines AS (
    SELECT *, string_split(line, ',') AS fields,
           list_position(
               list_transform(fields, lambda cell: regexp_full_match(cell, '(-?[0-9]{{1,18}})?')),
               false
           ) AS first_bad
    FROM (SELECT DISTINCT * FROM bulk_csv_lines)
),
good_rows AS (
    SELECT file_id, line_no, {_PARSED_COLUMNS} FROM lines WHERE len(fields) = 5 AND first_bad IS NULL
)"""

_CELLS_CTE = f"cells AS (UNPIVOT int_records ON {_COLUMNS} INTO NAME column_name VALUE cell_value)"

CSV_LOAD_INDEXED_TABLE = f"""
WITH {LINES_CTE}
SELECT {_COLUMNS} FROM int_records UNION ALL SELECT {_COLUMNS} FROM good_rows
"""

CSV_REJECTED_LINES = f"""
WITH {LINES_CTE}
SELECT file_id, line_no, line,
       CASE WHEN line = 'column_0,column_1,column_2,column_3,column_4' THEN 'repeated_header'
            WHEN len(fields) <> 5 THEN 'field_count'
            ELSE 'not_integer' END AS reason,
       CASE WHEN reason = 'not_integer' THEN first_bad - 1 END AS bad_column
FROM lines ANTI JOIN good_rows USING (file_id, line_no)
WHERE line <> '' AND NOT (line_no = 1 AND reason = 'repeated_header')
"""

CSV_LOAD_RESUME = f"""
WITH {LINES_CTE}
SELECT file_id, count(line_no) AS rows_loaded,
       coalesce(sum(list_sum([{_COLUMNS}])), 0)::DECIMAL(38, 0) AS cell_sum
FROM (SELECT DISTINCT file_id FROM bulk_csv_lines) LEFT JOIN good_rows USING (file_id)
GROUP BY file_id
"""

POINT_LOOKUPS = """
SELECT 'column_0' AS target_column, column_0 AS lookup_value, *
FROM int_records WHERE column_0 IN (42, 5000000)
UNION ALL SELECT 'column_1', column_1, * FROM int_records WHERE column_1 = 101
UNION ALL SELECT 'column_2', column_2, * FROM int_records WHERE column_2 IN (42, 5000000)
"""

LOOKUP_BATCH = f"""
WITH {_CELLS_CTE}
SELECT request_id, target_column, lookup_value,
       CASE WHEN regexp_full_match(target_column, 'column_[0-4]') THEN count(cell_value) END
           AS match_count,
       CASE WHEN match_count > 0 THEN 'hit' WHEN match_count = 0 THEN 'miss'
            ELSE 'unknown_column' END AS status
FROM lookup_requests LEFT JOIN cells ON column_name = target_column AND cell_value = lookup_value
GROUP BY request_id, target_column, lookup_value
"""

INT_VALUE_COUNTS = f"""
WITH {_CELLS_CTE}
SELECT column_name, cell_value, count(*) AS row_count,
       count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS share,
       row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, cell_value)
           AS frequency_rank
FROM cells GROUP BY column_name, cell_value
"""
