"""DuckDB SQL for the motion queries that do not require low-pass filtering."""

_NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

_CELL_CTES = f"""
lines AS (SELECT DISTINCT * FROM accel_csv_lines),
headers AS (
    SELECT recording_id, min(line_no) AS header_no, arg_min(line, line_no) AS header,
           if(contains(header, ';'), ';', ',') AS separator,
           string_split(regexp_replace(header, '^' || chr(65279), ''), separator) AS names
    FROM lines GROUP BY recording_id
),
cells AS (
    SELECT recording_id, line_no, names,
           list_transform(
               string_split(line, separator), lambda cell: trim(cell, ' ')
           ) AS fields,
           list_transform(fields, lambda cell: cell NOT IN ('', 'NA', 'NaN')) AS filled,
           list_transform(fields, lambda cell: CASE
               WHEN regexp_full_match(cell, '{_NUMBER_PATTERN}') AND isfinite(try_cast(cell AS DOUBLE))
               THEN try_cast(cell AS DOUBLE) END
           ) AS numbers
    FROM lines JOIN headers USING (recording_id) WHERE line_no > header_no AND line <> ''
)"""

SAMPLES_CTE = """
samples AS (
    SELECT *, sqrt(acc_x * acc_x + acc_y * acc_y + acc_z * acc_z) AS magnitude,
           row_number() OVER in_order - 1 AS idx, time_s - lag(time_s) OVER in_order AS gap
    FROM (SELECT DISTINCT * FROM accel_samples)
    WHERE isfinite(time_s) AND isfinite(acc_x) AND isfinite(acc_y) AND isfinite(acc_z)
    WINDOW in_order AS (PARTITION BY recording_id ORDER BY sample_no)
)"""

_LABELLED_CTES = f"""{SAMPLES_CTE},
labelled AS (
    SELECT samples.*, coalesce(activity, 'unknown') AS activity, interval_id
    FROM samples LEFT JOIN activity_intervals AS spans
      ON spans.recording_id = samples.recording_id AND start_s <= time_s AND time_s < end_s
     AND activity IS NOT NULL AND NOT isnan(end_s)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY samples.recording_id, sample_no ORDER BY interval_id DESC
    )
)"""

ACCEL_CSV_INGEST = f"""
WITH {_CELL_CTES}
SELECT recording_id, line_no,
       row_number() OVER (PARTITION BY recording_id ORDER BY line_no) - 1 AS idx,
       numbers[1] AS time_s, numbers[2] AS acc_x, numbers[3] AS acc_y, numbers[4] AS acc_z
FROM cells
WHERE len(fields) = len(names) AND list_bool_and(filled) AND list_count(numbers[1:4]) = 4
"""

ACCEL_CSV_EXTRA_COLUMNS = f"""
WITH {_CELL_CTES}
SELECT recording_id, line_no, place::INT AS column_no, numbers[1] AS time_s,
       trim(names[place + 1], ' ') AS column_name, fields[place + 1] AS text_value,
       numbers[place + 1] AS number_value
FROM (SELECT *, unnest(range(4, len(names))) AS place FROM cells)
WHERE len(fields) = len(names) AND list_bool_and(filled) AND list_count(numbers[1:4]) = 4
"""

ACCEL_CSV_PROFILE = f"""
WITH {_CELL_CTES},
named AS (
    SELECT recording_id, unnest(range(len(names)))::INT AS column_no,
           trim(unnest(names), ' ') AS column_name
    FROM headers
)
SELECT recording_id, column_no, column_name, count(line_no) AS data_lines,
       count(*) FILTER (filled[column_no + 1]) AS filled_cells,
       count(numbers[column_no + 1]) AS numeric_cells
FROM named LEFT JOIN cells USING (recording_id) GROUP BY ALL
"""

ACCEL_PREVIEW = f"""
WITH {SAMPLES_CTE}
SELECT recording_id, idx, sample_no, time_s, acc_x, acc_y, acc_z FROM samples WHERE idx < 5
"""

ACCEL_SAMPLING_RATE = f"""
WITH {SAMPLES_CTE},
clocks AS (
    SELECT recording_id, count(idx) AS samples, max(gap) FILTER (idx = 1) AS first_gap,
           arg_max(time_s, idx) - arg_min(time_s, idx) AS span, max(gap) AS max_gap_s
    FROM (SELECT DISTINCT recording_id FROM accel_samples) LEFT JOIN samples USING (recording_id)
    GROUP BY recording_id
)
SELECT recording_id, samples, CASE WHEN first_gap > 0 THEN 1 / first_gap END AS fs,
       CASE WHEN span > 0 THEN (samples - 1) / span END AS mean_rate, max_gap_s
FROM clocks
"""

ACTIVITY_LABEL_SAMPLES = f"""
WITH {_LABELLED_CTES} SELECT recording_id, sample_no, time_s, activity, interval_id FROM labelled
"""

ACTIVITY_LABEL_COUNTS = f"""
WITH {_LABELLED_CTES}
SELECT activity, count(*) AS samples, count(DISTINCT recording_id) AS recordings,
       count(*) / sum(count(*)) OVER () AS share,
       row_number() OVER (ORDER BY count(*) DESC, activity) AS frequency_rank
FROM labelled WHERE activity <> 'unknown' GROUP BY activity
"""

ACTIVITY_BASELINE_REPORT = f"""
WITH {_LABELLED_CTES},
sizes AS (
    SELECT recording_id, floor(1 / gap)::BIGINT AS size, size // 2 AS step
    FROM samples WHERE idx = 1 AND gap > 0 AND 1 / gap >= 2
),
known AS (
    SELECT *, row_number() OVER (PARTITION BY recording_id ORDER BY idx) - 1 AS place,
           count(*) OVER (PARTITION BY recording_id) AS n
    FROM labelled JOIN sizes USING (recording_id) WHERE activity <> 'unknown'
),
members AS (
    SELECT *, count(*) OVER (PARTITION BY recording_id, window_no, activity) AS votes
    FROM known, unnest(range(place // step - 2, place // step + 1)) AS nearby(window_no)
    WHERE window_no >= 0 AND place < window_no * step + size AND window_no * step < n - size
),
verdicts AS (
    SELECT first(activity ORDER BY votes DESC, activity) AS truth,
           if(stddev_samp(magnitude) > 0.5, 'walking', 'standing') AS guess
    FROM members GROUP BY recording_id, window_no
),
classes AS (
    SELECT label, count(*) FILTER (truth = guess) AS hits,
           count(*) FILTER (truth = label) AS support,
           coalesce(hits / nullif(count(*) FILTER (guess = label), 0), 0) AS p,
           coalesce(hits / nullif(support, 0), 0) AS r,
           coalesce(2 * p * r / nullif(p + r, 0), 0) AS f
    FROM verdicts, unnest(list_distinct([truth, guess])) AS involved(label) GROUP BY label
),
report(kind, label, precision_score, recall_score, f_score, support) AS (
    SELECT 'class', label, p, r, f, support FROM classes
    UNION ALL
    SELECT 'macro', 'all', avg(p), avg(r), avg(f), sum(support)::BIGINT FROM classes
    UNION ALL
    SELECT 'weighted', 'all', weighted_avg(p, support), weighted_avg(r, support),
           weighted_avg(f, support), sum(support)::BIGINT
    FROM classes
)
SELECT *, (SELECT avg((truth = guess)::INT) FROM verdicts) AS accuracy
FROM report WHERE support IS NOT NULL
"""
