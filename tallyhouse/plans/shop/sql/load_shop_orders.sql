WITH customers AS (
    SELECT c_custkey, if(c_name IS NULL, '23502', 'accepted') AS outcome FROM customer
), products AS (
    SELECT p_partkey,
           CASE WHEN p_name IS NULL OR p_retailprice IS NULL THEN '23502'
                WHEN p_retailprice <= 0 THEN '23514'
                ELSE 'accepted' END AS outcome
    FROM part
), headers AS (
    SELECT o_orderkey,
           CASE WHEN o_custkey IS NULL OR o_totalprice IS NULL THEN '23502'
                WHEN o_orderstatus NOT IN ('O', 'P', 'F') THEN '23514'
                WHEN o_custkey NOT IN (SELECT c_custkey FROM customers WHERE outcome = 'accepted')
                THEN '23503'
                ELSE 'accepted' END AS outcome
    FROM orders
), checked_lines AS (
    SELECT *,
           CASE WHEN l_linenumber + l_quantity + l_extendedprice IS NULL THEN '23502'
                WHEN l_quantity <= 0 THEN '23514' END AS failure
    FROM lineitem
), lines AS (
    SELECT CASE WHEN failure IS NOT NULL THEN failure
                WHEN count(*) OVER (PARTITION BY failure, l_orderkey, l_linenumber) > 1 THEN '23505'
                WHEN headers.outcome IS DISTINCT FROM 'accepted'
                  OR l_partkey IS NOT NULL AND products.outcome IS DISTINCT FROM 'accepted'
                THEN '23503'
                ELSE 'accepted' END AS outcome
    FROM checked_lines
    LEFT JOIN headers ON o_orderkey = l_orderkey
    LEFT JOIN products ON p_partkey = l_partkey
)
SELECT table_name, outcome, count(*) AS row_count
FROM (SELECT 'customer' AS table_name, outcome FROM customers
      UNION ALL SELECT 'part', outcome FROM products
      UNION ALL SELECT 'orders', outcome FROM headers
      UNION ALL SELECT 'lineitem', outcome FROM lines)
GROUP BY ALL
