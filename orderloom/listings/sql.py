"""DuckDB reference SQL for the listings. Tests compare the Spark queries against it."""

from orderloom.demand.sql import UNPIVOT_CATEGORIES

ORDER_LINES = """
SELECT id AS order_id, order_date, product_category AS category, product_name AS product, total_amount
FROM store_orders
"""

ORDERS_BY_DATE = f"{ORDER_LINES} ORDER BY order_date NULLS LAST, order_id"

DELIVERIES_IN_STATUS = "SELECT * FROM store_deliveries WHERE status = 'Delivered'"

DELIVERIES_IN_OTHER_STATUS = (
    "SELECT * FROM store_deliveries WHERE status <> 'Delivered'"
)

DELIVERIES_PER_STATUS = (
    "SELECT status, count(*) AS deliveries FROM store_deliveries GROUP BY ALL"
)

DELIVERIES_PER_ORDER = """
SELECT o.id AS order_id, count(d.id) AS deliveries, count(delivery_date) AS dated_deliveries
FROM store_orders o LEFT JOIN store_deliveries d ON d.order_id = o.id GROUP BY o.id
"""

ORDERS_IN_SEVERAL_DELIVERIES = """
SELECT order_id, count(*) AS deliveries FROM store_deliveries GROUP BY order_id HAVING count(*) >= 2
"""

ALL_DELIVERIES = """
SELECT d.id AS delivery_id, order_id, order_date, total_amount, product_name, name AS customer_name,
       delivery_date, status AS delivery_status
FROM store_deliveries d, store_orders o, store_customers c WHERE o.id = d.order_id AND c.id = o.customer_id
"""

CUSTOMERS_WITH_ORDERS = """
SELECT c.id AS customer_id, name AS customer_name, email, o.id AS order_id, order_date, total_amount
FROM store_customers c LEFT JOIN store_orders o ON o.customer_id = c.id
"""

ORDERS_WITH_CUSTOMER = f"{CUSTOMERS_WITH_ORDERS} WHERE o.id IS NOT NULL"

_ORDER_FIELDS = (
    "customer_id, order_date, total_amount, product_id, product_category, product_name"
)

PENDING_ORDERS_OF_STORED_CUSTOMERS = f"""
SELECT DISTINCT seq, {_ORDER_FIELDS} FROM store_calls
WHERE op = 'add_order' AND parent_seq IS NULL AND customer_id IN (SELECT id FROM store_customers)
"""

STORED_AND_PENDING_ORDERS = f"""
SELECT {_ORDER_FIELDS} FROM store_orders
UNION ALL SELECT {_ORDER_FIELDS} FROM (SELECT DISTINCT * FROM store_calls WHERE op = 'add_order')
"""

DAILY_CATEGORY_SALES = """
SELECT order_date, product_category, sum(total_amount)::DECIMAL(28, 2) AS total_sales_amount
FROM store_orders GROUP BY ALL
"""

AVERAGE_ORDER_VALUES = """
SELECT product_category,
       (sign(cents) * ((abs(cents) * 20000 + n) // (2 * n)) * 0.000001)::DECIMAL(22, 6) AS average_order_value
FROM (
    SELECT product_category, (sum(total_amount) * 100)::HUGEINT AS cents, nullif(count(total_amount), 0) AS n
    FROM store_orders GROUP BY ALL
)
"""

BUYERS_PER_CATEGORY = "SELECT product_category, count(DISTINCT customer_id) AS buyers FROM store_orders GROUP BY ALL"

PRODUCTS_BY_ORDERS = """
SELECT product_id, count(*) AS number_of_orders, sum(total_amount)::DECIMAL(28, 2) AS total_sales_amount
FROM store_orders GROUP BY ALL
ORDER BY number_of_orders DESC, total_sales_amount DESC NULLS FIRST, product_id NULLS LAST
"""

MOST_ORDERED_PRODUCTS = f"{PRODUCTS_BY_ORDERS} LIMIT 10"

PINNED_ORDERS = """
SELECT order_id, order_date, customer_id, c.name AS customer_name, city AS customer_city,
       product_id, p.name AS product_name, price AS product_price, amount
FROM fact_orders, dim_customers c, dim_products p WHERE c.id = customer_dim_id AND p.id = product_dim_id
"""

ORDER_DISCOUNTS = """
SELECT order_id, price, amount, price - amount AS price_minus_amount
FROM fact_orders, dim_products WHERE id = product_dim_id
"""

TOTAL_REVENUE = "SELECT sum(amount)::DECIMAL(20, 2) AS total_amount FROM fact_orders"

CONVERTED_AMOUNTS = """
SELECT order_id, amount, amount::DOUBLE AS as_double, regexp_replace(amount::VARCHAR, '0$', '') AS as_text,
       as_text::DOUBLE AS read_back
FROM fact_orders
"""

PENDING_NEW_CUSTOMERS = """
SELECT DISTINCT seq, customer_id, name, email, city FROM warehouse_calls w
WHERE op = 'add_customer' AND NOT EXISTS (FROM dim_customers c WHERE is_current AND c.customer_id = w.customer_id)
"""

ORDERED_CITIES = """
SELECT customer_id, list_sort(list_distinct(list(customer_city))) AS cities FROM summary_docs GROUP BY ALL
"""

MOVING_CUSTOMERS = f"SELECT *, len(cities)::INT AS city_count FROM ({ORDERED_CITIES}) WHERE city_count > 1"

SOLD_CATEGORIES = f"SELECT DISTINCT category FROM ({UNPIVOT_CATEGORIES})"

ITEMS_PER_CATEGORY = f"""
SELECT category, sum(items_count)::BIGINT AS items_count FROM ({UNPIVOT_CATEGORIES}) GROUP BY ALL
"""

ITEMS_PER_CATEGORY_AS_CSV = ITEMS_PER_CATEGORY

HOURLY_RATES = f"""
SELECT category, printf('%.2f', items_count / 168)::DOUBLE AS items_per_hour FROM ({ITEMS_PER_CATEGORY})
"""

REQUEST_KEYS = """
SELECT DISTINCT request_id, day_of_week, hour_of_day, category,
       day_of_week || ':' || hour_of_day || ':' || category AS key
FROM forecast_requests
"""
