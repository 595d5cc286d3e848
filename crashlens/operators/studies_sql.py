"""Reference SQL (DuckDB dialect) for the order study and point clustering."""

PRICED_ORDERS_CTE = """
WITH priced AS (SELECT o.order_id, o.time, o.fruit, o.name, o.kilogram, p.price, o.kilogram * p.price AS amount
  FROM produce_orders o JOIN produce_prices p ON o.fruit = p.fruit)
"""

ORDER_AMOUNTS_SQL = PRICED_ORDERS_CTE + "SELECT * FROM priced"

ORDER_CALENDAR_SQL = PRICED_ORDERS_CTE + """
SELECT order_id, year(time) AS year, month(time) AS month, strftime(time, '%Y%m') AS year_month FROM priced
"""

MONTHLY_VOLUME_SQL = PRICED_ORDERS_CTE + """
SELECT strftime(time, '%Y%m') AS year_month, coalesce(sum(kilogram), 0)::BIGINT AS kilogram FROM priced GROUP BY 1
"""

MONTHLY_REVENUE_SQL = PRICED_ORDERS_CTE + """
SELECT strftime(time, '%Y%m') AS year_month, round(coalesce(sum(amount), 0), 2) AS amount FROM priced GROUP BY 1
"""

CUSTOMER_RFM_SQL = PRICED_ORDERS_CTE + """
SELECT name, count(*) AS frequency, coalesce(sum(amount), 0)::DOUBLE AS monetary,
  floor(epoch_us(TIMESTAMP '2022-01-01 00:00:00' - max(time)) / 86400000000)::BIGINT AS recency
FROM priced GROUP BY name
"""

REPURCHASE_CYCLE_SQL = PRICED_ORDERS_CTE + """,
l AS (SELECT order_id, name, time, lag(time) OVER (PARTITION BY name ORDER BY time, order_id) AS prev_time FROM priced)
SELECT order_id, name, time, prev_time, floor(epoch_us(time - prev_time) / 86400000000)::BIGINT AS repurchase_cycle
FROM l WHERE prev_time IS NOT NULL
"""

KEPT_POINTS_CTE = """
WITH kept AS (SELECT point_id, features FROM cluster_points
  WHERE len(features) = 3 AND list_bool_and(list_transform(features, lambda x: x IS NOT NULL AND NOT isnan(x)))),
s AS (SELECT stddev_pop(features[1]) AS s1, stddev_pop(features[2]) AS s2, stddev_pop(features[3]) AS s3 FROM kept),
w AS (SELECT point_id, [features[1] / CASE WHEN s1 = 0 THEN 1 ELSE s1 END,
                        features[2] / CASE WHEN s2 = 0 THEN 1 ELSE s2 END,
                        features[3] / CASE WHEN s3 = 0 THEN 1 ELSE s3 END] AS whitened FROM kept, s)
"""

WHITEN_FEATURES_SQL = KEPT_POINTS_CTE + "SELECT point_id, whitened FROM w"

CLUSTER_ASSIGN_SQL = KEPT_POINTS_CTE + """,
d AS (SELECT point_id,
  sqrt((whitened[1] - 1.0) ^ 2 + (whitened[2] - 1.0) ^ 2 + (whitened[3] - 1.0) ^ 2) AS d0,
  sqrt((whitened[1] - 2.5) ^ 2 + (whitened[2] - 2.5) ^ 2 + (whitened[3] - 2.5) ^ 2) AS d1 FROM w)
SELECT point_id, CASE WHEN d1 < d0 THEN 1 ELSE 0 END AS cluster, CASE WHEN d1 < d0 THEN d1 ELSE d0 END AS distance FROM d
"""
