-- The rows in each dump of the BUILDING customers, and the time of their first order.
WITH
chosen AS (
  SELECT c_custkey, min(o_orderdate) AS created_at
  FROM customer LEFT JOIN orders ON o_custkey = c_custkey
  WHERE c_mktsegment = 'BUILDING' GROUP BY ALL),
stored AS (
  SELECT o_custkey AS c_custkey, 'orders' AS step FROM orders
  UNION ALL SELECT o_custkey, 'lineitem' FROM orders JOIN lineitem ON l_orderkey = o_orderkey
  UNION ALL SELECT c_custkey, 'customer' FROM customer
  UNION ALL SELECT c_custkey, 'nation' FROM customer JOIN nation ON n_nationkey = c_nationkey)
SELECT c_custkey::VARCHAR AS id, step, count(stored.step) AS row_count, created_at
FROM (SELECT *, unnest(['orders', 'lineitem', 'customer', 'nation']) AS step FROM chosen)
LEFT JOIN stored USING (c_custkey, step)
GROUP BY ALL
