"""Reference DuckDB SQL for each stream's expected final output. Most match the result of a batch job."""

from orderloom.demand.sql import DEMAND_CELLS, RAW_FILES
from orderloom.warehouse.sql import (
    ACCEPTED_ORDERS,
    CUSTOMER_HISTORY_BY_CALL,
    SUMMARY_AFTER_CALLS,
    UPSERT_ORDERS_SUMMARY,
)

STREAM_CUSTOMER_SPEND = """
SELECT id AS customer_id, count(o.customer_id) AS number_of_orders, count(seq) AS new_orders,
       sum(total_amount)::DECIMAL(28, 2) AS total_spent
FROM store_customers LEFT JOIN (
    SELECT customer_id, total_amount, NULL AS seq FROM store_orders
    UNION ALL
    SELECT DISTINCT customer_id, total_amount, seq FROM store_calls WHERE op = 'add_order' AND parent_seq IS NULL
) o ON o.customer_id = id
GROUP BY id
"""

STREAM_DELIVERY_STATUS = """
SELECT id, d.order_id, d.delivery_date, CASE WHEN seq IS NULL THEN d.status ELSE c.status END AS status,
       seq AS last_seq
FROM store_deliveries d
LEFT JOIN store_calls c ON c.delivery_id = id AND op = 'update_delivery_status' AND parent_seq IS NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1
"""

STREAM_SCD2_CUSTOMERS = CUSTOMER_HISTORY_BY_CALL

STREAM_FACT_LOAD = ACCEPTED_ORDERS

STREAM_CALLS_TO_SUMMARY = SUMMARY_AFTER_CALLS

STREAM_SUMMARY_SYNC = UPSERT_ORDERS_SUMMARY

STREAM_AMOUNT_PER_CITY = """
SELECT city, count(*) AS order_count, sum(amount)::DECIMAL(20, 2) AS total_amount, max(loaded_at) AS last_loaded_at
FROM fact_orders, dim_customers WHERE id = customer_dim_id GROUP BY ALL
"""

DEMAND_STREAM = DEMAND_CELLS

STREAM_DEMAND_FILES = f"{RAW_FILES} SELECT * EXCLUDE (taken_count) FROM day_demand"
