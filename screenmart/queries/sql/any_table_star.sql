SELECT o_orderkey,
       dense_rank() OVER (ORDER BY o_custkey NULLS FIRST, o_orderpriority NULLS FIRST) AS customer_priority_id,
       dense_rank() OVER (ORDER BY o_orderstatus NULLS FIRST) AS status_id,
       o_totalprice
FROM orders
