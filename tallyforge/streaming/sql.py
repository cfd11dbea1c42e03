"""DuckDB SQL batch queries that compute each streaming job's final state from the full table."""

from tallyforge.plans.comments.sql import SCORED_CTE, SHARE_AGGREGATES
from tallyforge.plans.integers.sql import LINES_CTE
from tallyforge.plans.load.sql import DAILY_SCHEDULE_CTES
from tallyforge.plans.motion.sql import SAMPLES_CTE
from tallyforge.plans.readings.sql import READINGS_CTE

STREAM_CSV_LOAD = f"WITH {LINES_CTE} SELECT * FROM good_rows"

STREAM_CONSUMPTION_FEATURES = f"""
WITH {READINGS_CTE}
SELECT customer_id, received_at::DATE AS reading_date, count(*) AS reading_count,
       avg(amount) AS mean_consumption, max(amount) AS max_consumption
FROM readings WHERE customer_id IS NOT NULL AND amount IS NOT NULL
GROUP BY customer_id, reading_date
"""

STREAM_LOAD_SCHEDULES = f"WITH {DAILY_SCHEDULE_CTES} SELECT * FROM costs"

STREAM_VIDEO_SENTIMENT = f"""
WITH {SCORED_CTE} SELECT video_id, count(*) AS comment_count, {SHARE_AGGREGATES} FROM newest GROUP BY video_id
"""

STREAM_ACCEL_SECOND_STATS = f"""
WITH {SAMPLES_CTE}
SELECT recording_id, floor(time_s)::BIGINT AS second_no, count(*) AS samples,
       avg(magnitude) AS magnitude_mean, min(magnitude) AS magnitude_min,
       max(magnitude) AS magnitude_max, stddev_samp(magnitude) AS magnitude_std
FROM samples GROUP BY recording_id, second_no
"""
