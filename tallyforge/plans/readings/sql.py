"""DuckDB SQL equivalents of the meter reading queries."""

READINGS_CTE = """
readings AS (
    SELECT *, CASE WHEN isfinite(energy_consumption) THEN energy_consumption END AS amount
    FROM meter_readings
)"""

READINGS_PREVIEW = (
    "SELECT * FROM meter_readings ORDER BY received_at, reading_id LIMIT 5"
)

READING_ROW_INDEX = """
SELECT reading_id, row_number() OVER (ORDER BY received_at, reading_id) - 1 AS row_index
FROM meter_readings
"""

READING_ENTITY_TABLES = """
SELECT 'customer' AS entity, customer_id AS entity_id, count(*) AS reading_count,
       count(*) - count(product_id) AS unlinked_readings
FROM meter_readings WHERE customer_id IS NOT NULL GROUP BY customer_id
UNION ALL
SELECT 'product', product_id, count(*), count(*) - count(customer_id)
FROM meter_readings WHERE product_id IS NOT NULL GROUP BY product_id
"""

ENTITY_PARENT_FEATURES = """
SELECT orders.*, c_name AS customer__c_name, c_nationkey AS customer__c_nationkey,
       c_acctbal AS customer__c_acctbal, c_mktsegment AS customer__c_mktsegment,
       n_name AS customer__nation__n_name, n_regionkey AS customer__nation__n_regionkey
FROM orders
LEFT JOIN customer ON o_custkey = c_custkey
LEFT JOIN nation ON c_nationkey = n_nationkey
"""

CONSUMPTION_FEATURE_MATRIX = f"""
WITH {READINGS_CTE}
SELECT reading_id, customer_id AS customer_id_manual, product_id AS product_id_manual,
       amount AS energy_consumption_manual,
       CASE WHEN customer_id IS NOT NULL THEN avg(amount) OVER (PARTITION BY customer_id) END
           AS mean_energy_consumption,
       CASE WHEN product_id IS NOT NULL THEN max(amount) OVER (PARTITION BY product_id) END
           AS max_energy_consumption,
       customer_id AS customer_id_ft, product_id AS product_id_ft, amount AS energy_consumption_ft
FROM readings
"""

CONSUMPTION_FEATURES_MERGE = f"""
WITH {READINGS_CTE}
SELECT 'customer' AS entity, customer_id AS entity_id, count(*) AS reading_count,
       avg(amount) AS feature_value
FROM readings WHERE customer_id IS NOT NULL AND amount IS NOT NULL GROUP BY customer_id
UNION ALL
SELECT 'product', product_id, count(*), max(amount)
FROM readings WHERE product_id IS NOT NULL AND amount IS NOT NULL GROUP BY product_id
"""

CUSTOMER_STATISTICAL_FEATURES = f"""
WITH {READINGS_CTE},
favourites AS (
    SELECT customer_id, product_id AS top_product_id
    FROM readings WHERE product_id IS NOT NULL GROUP BY customer_id, product_id
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, product_id) = 1
)
SELECT customer_id, count(*) AS reading_count, count(DISTINCT product_id) AS product_count,
       top_product_id, count(amount) AS value_count, avg(amount) AS mean_consumption,
       min(amount) AS min_consumption, max(amount) AS max_consumption,
       stddev_samp(amount) AS std_consumption
FROM readings LEFT JOIN favourites USING (customer_id)
WHERE customer_id IS NOT NULL GROUP BY customer_id, top_product_id
"""

CONSUMPTION_BASELINE_RMSE = f"""
WITH {READINGS_CTE},
predictors(predictor) AS (VALUES ('overall'), ('customer'), ('product'), ('customer_product')),
guesses AS (
    SELECT predictor, amount,
           (sum(amount) OVER own - amount) / nullif(count(*) OVER own - 1, 0) AS by_group,
           (sum(amount) OVER whole - amount) / nullif(count(*) OVER whole - 1, 0) AS by_all
    FROM predictors
    LEFT JOIN readings ON customer_id IS NOT NULL AND product_id IS NOT NULL AND amount IS NOT NULL
    WINDOW whole AS (PARTITION BY predictor),
           own AS (PARTITION BY predictor,
                   CASE WHEN predictor LIKE 'customer%' THEN customer_id END,
                   CASE WHEN predictor LIKE '%product' THEN product_id END)
)
SELECT predictor, count(amount) AS reading_count,
       count(amount) FILTER (by_group IS NULL AND predictor <> 'overall') AS fallback_count,
       sqrt(avg(pow(coalesce(by_group, by_all) - amount, 2))) AS rmse
FROM guesses GROUP BY predictor
"""


def _build_statistics_sql(column: str, prefix: str) -> str:
    agg_functions = {
        "sum": "sum",
        "mean": "avg",
        "min": "min",
        "max": "max",
        "std": "stddev_samp",
    }
    agg_exprs = {
        stat: f"{func}({column}) FILTER (isfinite({column}))"
        for stat, func in agg_functions.items()
    }
    agg_exprs["sum"] = f"coalesce({agg_exprs['sum']}, 0)"
    return ", ".join(
        f"{expression} AS {prefix}_{stat}" for stat, expression in agg_exprs.items()
    )


ENTITY_AGGREGATE_FEATURES = f"""
WITH own_orders AS (
    SELECT c_custkey, o_orderkey, o_totalprice,
           (SELECT coalesce(sum(l_quantity), if(o_orderkey IS NULL, NULL, 0)) FROM lineitem
            WHERE l_orderkey = o_orderkey AND isfinite(l_quantity)) AS total
    FROM customer LEFT JOIN orders ON o_custkey = c_custkey
),
own_lines AS (FROM own_orders LEFT JOIN lineitem ON l_orderkey = o_orderkey),
counts AS (
    SELECT c_custkey, count(DISTINCT o_orderkey) AS orders__count,
           count(l_orderkey) AS lineitem__count
    FROM own_lines GROUP BY ALL
),
prices AS (
    SELECT c_custkey, {_build_statistics_sql("o_totalprice", "orders__o_totalprice")}
    FROM own_orders GROUP BY ALL
),
quantities AS (
    SELECT c_custkey, {_build_statistics_sql("l_quantity", "lineitem__l_quantity")}
    FROM own_lines GROUP BY ALL
),
totals AS (
    SELECT c_custkey, {_build_statistics_sql("total", "orders__l_quantity_total")}
    FROM own_orders GROUP BY ALL
)
SELECT * FROM counts NATURAL JOIN prices NATURAL JOIN quantities NATURAL JOIN totals
"""
