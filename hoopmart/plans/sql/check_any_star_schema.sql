WITH keys AS (
    SELECT 'customer' AS name, [c_custkey] AS key, count(*) AS copies FROM customer GROUP BY ALL
    UNION ALL SELECT 'orders', [o_orderkey], count(*) FROM orders GROUP BY ALL
    UNION ALL SELECT 'lineitem', [l_orderkey, l_linenumber], count(*) FROM lineitem GROUP BY ALL
    UNION ALL SELECT unnest(['customer', 'orders', 'lineitem']), [NULL], 0
), counts AS (
    SELECT name || '.duplicate_keys' AS check_name, 'duplicate_key_groups' AS label, count(*) FILTER (copies > 1) AS n
    FROM keys GROUP BY name
    UNION ALL
    SELECT name || '.null_keys', 'null_key_rows', sum(copies) FILTER (list_count(key) < len(key))
    FROM keys GROUP BY name
    UNION ALL
    SELECT 'customer.c_nationkey_relationship', 'missing_parent_rows', count(c_nationkey)
    FROM customer ANTI JOIN nation ON c_nationkey = n_nationkey
    UNION ALL
    SELECT 'orders.o_custkey_relationship', 'missing_parent_rows', count(*)
    FROM orders ANTI JOIN customer ON o_custkey = c_custkey
    UNION ALL
    SELECT 'lineitem.l_orderkey_relationship', 'missing_parent_rows', count(*)
    FROM lineitem ANTI JOIN orders ON l_orderkey = o_orderkey
)
SELECT check_name AS name, n = 0 AS passed, label || '=' || n AS detail FROM counts
