"""Expected result of the custom orders step, as a DuckDB SQL query."""

OPEN_ORDERS_AND_LINES = """
SELECT 'lineitem' AS table_name, l_orderkey AS order_key, l_linenumber AS line_number,
       l_linestatus AS status
FROM lineitem WHERE l_orderkey NOT IN (SELECT o_orderkey FROM orders WHERE o_orderstatus = 'F')
UNION ALL
SELECT 'orders', o_orderkey, NULL, o_orderstatus
FROM orders WHERE o_orderstatus IS DISTINCT FROM 'F'
"""
