"""Load queries in DuckDB SQL. The optimal schedule greedily fills the cheapest hours first."""

_TARIFF_PRICE_EXPR = (
    "CASE WHEN hour(ts) BETWEEN 17 AND 20 THEN 0.2::DOUBLE ELSE 0.1::DOUBLE END"
)

HOURS_CTE = f"""
hours AS (
    SELECT site_id, ts::DATE AS load_date, ts, forecast_id, greatest(load_forecast, 0) AS hour_load,
           CASE WHEN isfinite(energy_price) THEN energy_price ELSE {_TARIFF_PRICE_EXPR} END AS price,
           NOT coalesce(isfinite(energy_price), false) AS price_filled
    FROM hourly_load WHERE isfinite(load_forecast)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY site_id, ts ORDER BY issued_at DESC, forecast_id DESC
    )
)"""


def _build_schedule_ctes(source: str, period_keys: str, shiftable: str = "20") -> str:
    """Build the `schedules` and `costs` CTEs over `source`, partitioned by `period_keys`."""
    return f"""
flagged AS (
    SELECT *, price = max(price) OVER period AS is_peak,
           price = min(price) OVER period AS is_offpeak
    FROM {source} WINDOW period AS (PARTITION BY {period_keys})
),
totals AS (
    SELECT *, sum(hour_load) FILTER (is_peak) OVER period AS peak_load,
           count(*) FILTER (is_offpeak) OVER period AS offpeak_hours,
           sum(hour_load) OVER period - coalesce(sum(hour_load + {shiftable}) OVER cheaper, 0)
               AS unplaced
    FROM flagged
    WINDOW period AS (PARTITION BY {period_keys}),
           cheaper AS (period ORDER BY price, ts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
schedules AS (
    SELECT *, least(greatest(unplaced, 0), hour_load + {shiftable}) AS optimal_load,
           hour_load + least({shiftable}, peak_load) * (
               CASE WHEN is_offpeak THEN 1 / offpeak_hours ELSE 0 END
               - CASE WHEN is_peak AND peak_load > 0 THEN hour_load / peak_load ELSE 0 END
           ) AS new_load
    FROM totals
),
costs AS (
    SELECT {period_keys}, count(*) AS hour_count, sum(hour_load * price) AS original_cost,
           sum(optimal_load * price) AS optimal_cost, sum(new_load * price) AS heuristic_cost
    FROM schedules GROUP BY {period_keys}
)"""


DAILY_SCHEDULE_CTES = (
    f"{HOURS_CTE}, {_build_schedule_ctes('hours', 'site_id, load_date')}"
)

_PLAN_CTES = """
entries AS (
    SELECT plan_id, site_id, plan_date + to_hours(place - 1) AS ts, shifts[place] AS shift
    FROM shift_plans, unnest(range(1, 25)) AS places(place)
    WHERE len(shifts) = 24 AND isfinite(shifts[place])
),
plans AS (
    SELECT plan_id, shift_plans.site_id, plan_date,
           CASE WHEN count(shift) < 24 THEN 'malformed'
                WHEN count(hour_load) < 24 THEN 'no_forecast'
                WHEN abs(sum(shift)) > 1e-6 OR max(shift) > 20 OR min(hour_load + shift) < 0
                    THEN 'infeasible'
                ELSE 'feasible' END AS status,
           CASE WHEN count(hour_load) = 24 THEN
               sum((hour_load + shift) * price + 1000 * greatest(-(hour_load + shift), 0))
           END AS penalized_cost
    FROM shift_plans
    LEFT JOIN entries USING (plan_id)
    LEFT JOIN hours ON hours.site_id = entries.site_id AND hours.ts = entries.ts
    GROUP BY plan_id, shift_plans.site_id, plan_date
)"""

LOAD_FORECAST_UPSERT = f"WITH {HOURS_CTE} SELECT * EXCLUDE (load_date) FROM hours"

LOAD_FORECAST_REVISIONS = f"""
WITH latest AS (WITH {HOURS_CTE} FROM hours),
earliest AS (WITH {HOURS_CTE.replace("DESC", "ASC")} FROM hours)
SELECT site_id, ts, earliest.forecast_id AS forecast_id_first,
       earliest.hour_load AS hour_load_first, earliest.price AS price_first,
       latest.forecast_id AS forecast_id_latest, latest.hour_load AS hour_load_latest,
       latest.price AS price_latest, hour_load_latest - hour_load_first AS load_change,
       hour_load_latest * price_latest - hour_load_first * price_first AS cost_change
FROM earliest JOIN latest USING (site_id, ts)
"""

LOAD_DAILY_COST = f"""
WITH {HOURS_CTE}
SELECT site_id, load_date, count(*) AS hour_count, sum(hour_load) AS total_load,
       sum(hour_load * price) AS energy_cost, sum(hour_load * {_TARIFF_PRICE_EXPR}) AS standard_cost
FROM hours GROUP BY site_id, load_date
"""

LOAD_PRICE_EXTREMES = f"WITH {DAILY_SCHEDULE_CTES} SELECT site_id, ts, price, is_peak, is_offpeak FROM flagged"

LOAD_SHIFT_HEURISTIC = f"WITH {DAILY_SCHEDULE_CTES} SELECT site_id, ts, hour_load, price, new_load FROM schedules"

LOAD_SHIFT_FLATTEST = f"""
WITH {DAILY_SCHEDULE_CTES},
tiers AS (
    SELECT *, hour_load + 20 AS room, sum(optimal_load) OVER tier AS allotted,
           list(hour_load + 20) OVER tier AS rooms
    FROM schedules WINDOW tier AS (PARTITION BY site_id, load_date, price)
),
filled AS (
    SELECT *,
           list_sum(list_transform(rooms, lambda its: least(its, room))) <= allotted AS full_up
    FROM tiers
)
SELECT site_id, ts, hour_load,
       CASE WHEN full_up THEN room
            ELSE (allotted - coalesce(sum(room) FILTER (full_up) OVER tier, 0))
                 / count(*) FILTER (NOT full_up) OVER tier END AS new_load
FROM filled WINDOW tier AS (PARTITION BY site_id, load_date, price)
"""

LOAD_MONTHLY_SAVINGS = f"""
WITH {DAILY_SCHEDULE_CTES}
SELECT site_id, date_trunc('month', load_date)::DATE AS month_start, count(*) AS day_count,
       sum(original_cost) AS original_cost, sum(optimal_cost) AS optimal_cost,
       sum(heuristic_cost) AS heuristic_cost,
       count(*) FILTER (heuristic_cost - optimal_cost > 1e-6) AS days_optimum_better
FROM costs GROUP BY site_id, month_start
"""

LOAD_FLEXIBILITY_SWEEP = f"""
WITH {HOURS_CTE},
trials AS (SELECT *, unnest([0, 5, 10, 20, 40, 80]) AS shiftable FROM hours),
{_build_schedule_ctes("trials", "site_id, load_date, shiftable", "shiftable")}
SELECT site_id, shiftable, sum(optimal_cost) AS optimal_cost, sum(heuristic_cost) AS heuristic_cost
FROM costs GROUP BY site_id, shiftable
"""

# The optimal schedule may not be unique, so this query returns only the first day's costs.
FIRST_DAY_COSTS = f"""
WITH {HOURS_CTE},
first_day AS (
    SELECT * FROM hours QUALIFY ts < min(ts) OVER (PARTITION BY site_id) + INTERVAL 24 HOURS
),
{_build_schedule_ctes("first_day", "site_id")}
SELECT * FROM costs
"""

FLEET_LOAD_PROFILE = f"""
WITH {DAILY_SCHEDULE_CTES}
SELECT ts, count(*) AS site_count, sum(hour_load) AS original_load, sum(new_load) AS shifted_load,
       sum(hour_load * price) AS original_cost, sum(new_load * price) AS shifted_cost
FROM schedules GROUP BY ts
"""

SHIFT_PLAN_PENALIZED_COST = f"""
WITH {HOURS_CTE}, {_PLAN_CTES}
SELECT plan_id, status, penalized_cost FROM plans
"""

SHIFT_PLAN_BEST = f"""
WITH {HOURS_CTE}, {_PLAN_CTES},
full_hours AS (SELECT * FROM hours WHERE ts = date_trunc('hour', ts)),
{_build_schedule_ctes("full_hours", "site_id, load_date")},
contenders AS (
    SELECT *, count(*) OVER day AS feasible_plans FROM plans WHERE status = 'feasible'
    WINDOW day AS (PARTITION BY site_id, plan_date)
    QUALIFY penalized_cost - min(penalized_cost) OVER day <= 1e-6
)
SELECT costs.site_id, plan_date, feasible_plans, plan_id, penalized_cost AS plan_cost,
       original_cost, optimal_cost
FROM contenders JOIN costs ON costs.site_id = contenders.site_id AND load_date = plan_date
QUALIFY plan_id = min(plan_id) OVER (PARTITION BY costs.site_id, plan_date)
"""
