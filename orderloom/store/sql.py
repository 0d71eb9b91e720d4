"""DuckDB reference queries for the store. Tests compare the Spark jobs' output against their results."""

LIST_CUSTOMERS = (
    "SELECT *, rank() OVER (ORDER BY name NULLS LAST) AS name_rank FROM store_customers"
)

COUNT_ORDERS = "SELECT count(*) AS total_orders FROM store_orders"

ORDERS_BY_CUSTOMER_NAME = """
SELECT o.id AS order_id, order_date, total_amount, product_id, product_category, product_name,
       name AS customer_name, email
FROM store_orders o JOIN store_customers c ON c.id = o.customer_id
WHERE name = 'Orsolene Vantrick'
"""

UNDELIVERED_ORDERS = """
SELECT order_id, order_date, total_amount, product_name, name AS customer_name,
       delivery_date, status AS delivery_status
FROM store_deliveries d, store_orders o, store_customers c
WHERE status <> 'Delivered' AND o.id = d.order_id AND c.id = o.customer_id
"""

_SPEND = """
WITH spend AS (
    SELECT id AS customer_id, name AS customer_name, email, phone,
           (SELECT count(*) FROM store_orders o WHERE o.customer_id = c.id) AS number_of_orders,
           (SELECT sum(total_amount) FROM store_orders o WHERE o.customer_id = c.id)::DECIMAL(28, 2) AS total_spent
    FROM store_customers c
)"""

CUSTOMER_SPEND = f"""{_SPEND}
SELECT * EXCLUDE (phone), rank() OVER (ORDER BY total_spent DESC NULLS FIRST) AS spend_rank FROM spend
"""

REPEAT_CUSTOMERS = f"{_SPEND} SELECT * FROM spend WHERE number_of_orders >= 2"

CATEGORY_SALES = """
SELECT product_category, count(*) AS number_of_orders, sum(total_amount)::DECIMAL(28, 2) AS total_sales_amount
FROM store_orders GROUP BY ALL
"""

TOP_CATEGORY = """
SELECT product_category, count(*) AS number_of_orders, sum(total_amount)::DECIMAL(28, 2) AS total_sales_amount,
       sum(total_amount)::DOUBLE / count(total_amount) AS average_order_value
FROM store_orders GROUP BY ALL
ORDER BY total_sales_amount DESC NULLS FIRST, product_category NULLS LAST LIMIT 1
"""

_CSV_RECORDS = r"""
WITH records AS (
    SELECT file_path, line_no AS id,
           CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
               nullif(CASE WHEN x[1] = '"' THEN replace(x[2:-2], '""', '"') ELSE x END, '')
               FOR x IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
           ] ELSE [] END AS f,
           [x IS NULL OR regexp_full_match(x, '\d{1,18}') FOR x IN f] AS is_id,
           [x IS NULL OR (regexp_full_match(x, '\d{4}-\d\d-\d\d') AND x >= '0001' AND try_cast(x AS DATE) IS NOT NULL)
            FOR x IN f] AS is_date,
           [x IS NULL OR (regexp_full_match(x, '-?\d+(\.\d+)?') AND try_cast(x AS DECIMAL(18, 2)) IS NOT NULL)
            FOR x IN f] AS is_amount
    FROM landing_lines WHERE file_path LIKE 'store/%' AND line_no > 0 AND line_text <> ''
), checked AS (
    SELECT file_path[7:-5] AS table_name, id, f,
           CASE file_path
               WHEN 'store/customers.csv' THEN len(f) = 4
               WHEN 'store/orders.csv' THEN len(f) = 6 AND is_id[1] AND is_date[2] AND is_amount[3] AND is_id[4]
               ELSE len(f) = 3 AND is_id[1] AND is_date[2]
           END AS well_formed
    FROM records WHERE file_path IN ('store/customers.csv', 'store/orders.csv', 'store/deliveries.csv')
), loaded_customers AS (
    SELECT table_name, id, f[1] AS name, f[2] AS email, f[3] AS phone, f[4] AS address
    FROM checked WHERE table_name = 'customers' AND well_formed
), loaded_orders AS (
    SELECT table_name, id, try_cast(f[1] AS BIGINT) AS customer_id, try_cast(f[2] AS DATE) AS order_date,
           try_cast(f[3] AS DECIMAL(18, 2)) AS total_amount, try_cast(f[4] AS BIGINT) AS product_id,
           f[5] AS product_category, f[6] AS product_name
    FROM checked
    WHERE table_name = 'orders' AND well_formed AND try_cast(f[1] AS BIGINT) IN (SELECT id FROM loaded_customers)
), loaded_deliveries AS (
    SELECT table_name, id, try_cast(f[1] AS BIGINT) AS order_id, try_cast(f[2] AS DATE) AS delivery_date,
           f[3] AS status
    FROM checked
    WHERE table_name = 'deliveries' AND well_formed AND try_cast(f[1] AS BIGINT) IN (SELECT id FROM loaded_orders)
), loaded AS (
    FROM loaded_customers UNION ALL BY NAME FROM loaded_orders UNION ALL BY NAME FROM loaded_deliveries
)"""

TYPED_CSV_RECORDS = f"{_CSV_RECORDS} SELECT * FROM loaded"

STORE_CSV_LOAD = f"""{_CSV_RECORDS}
SELECT c.table_name, c.id,
       CASE WHEN NOT well_formed THEN 'malformed' WHEN l.id IS NULL THEN 'no_parent' ELSE 'loaded' END AS outcome,
       l.* EXCLUDE (table_name, id)
FROM checked c LEFT JOIN loaded l ON l.table_name = c.table_name AND l.id = c.id
"""

CUSTOMER_SPEND_FROM_FILES = f"""{_CSV_RECORDS}
SELECT c.id AS customer_id, name AS customer_name, email,
       count(o.id) AS number_of_orders, sum(total_amount)::DECIMAL(28, 2) AS total_spent
FROM loaded_customers c LEFT JOIN loaded_orders o ON o.customer_id = c.id GROUP BY ALL
"""

RECREATE_ORDERS = "SELECT * FROM store_orders"

_REPLAY = """
WITH calls AS (
    SELECT DISTINCT * FROM store_calls
), new_customers AS (
    SELECT (SELECT coalesce(max(id), 0) FROM store_customers) + row_number() OVER (ORDER BY seq) AS id,
           name, email, phone, address, seq
    FROM calls WHERE op = 'add_customer'
), new_orders AS (
    SELECT (SELECT coalesce(max(id), 0) FROM store_orders) + row_number() OVER (ORDER BY c.seq) AS id,
           coalesce(added.id, kept.id) AS customer_id,
           order_date, total_amount, product_id, product_category, product_name, c.seq
    FROM calls c
    LEFT JOIN new_customers added ON added.seq = c.parent_seq AND added.seq < c.seq
    LEFT JOIN store_customers kept ON kept.id = c.customer_id AND c.parent_seq IS NULL
    WHERE op = 'add_order' AND coalesce(added.id, kept.id) IS NOT NULL
), new_deliveries AS (
    SELECT (SELECT coalesce(max(id), 0) FROM store_deliveries) + row_number() OVER (ORDER BY c.seq) AS id,
           coalesce(added.id, kept.id) AS order_id, delivery_date, status, c.seq
    FROM calls c
    LEFT JOIN new_orders added ON added.seq = c.parent_seq AND added.seq < c.seq
    LEFT JOIN store_orders kept ON kept.id = c.order_id AND c.parent_seq IS NULL
    WHERE op = 'add_delivery' AND coalesce(added.id, kept.id) IS NOT NULL
), updates AS (
    SELECT coalesce(added.id, kept.id) AS id, c.status, c.seq
    FROM calls c
    LEFT JOIN new_deliveries added ON added.seq = c.parent_seq AND added.seq < c.seq
    LEFT JOIN store_deliveries kept ON kept.id = c.delivery_id AND c.parent_seq IS NULL
    WHERE op = 'update_delivery_status' AND coalesce(added.id, kept.id) IS NOT NULL
), all_customers AS (
    FROM store_customers UNION ALL BY NAME FROM new_customers
), all_orders AS (
    FROM store_orders UNION ALL BY NAME FROM new_orders
), all_deliveries AS (
    SELECT d.id, order_id, delivery_date, CASE WHEN u.id IS NULL THEN d.status ELSE u.status END AS status, d.seq,
           u.seq AS last_seq, count(u.id) OVER (PARTITION BY d.id) AS update_count
    FROM (FROM store_deliveries UNION ALL BY NAME FROM new_deliveries) d LEFT JOIN updates u ON u.id = d.id
    QUALIFY row_number() OVER (PARTITION BY d.id ORDER BY u.seq DESC) = 1
)"""

STORE_APPLY_CALLS = f"""{_REPLAY}
SELECT seq, op, row_id IS NOT NULL AS accepted, row_id, parent_id
FROM calls LEFT JOIN (
    SELECT seq, id AS row_id, customer_id AS parent_id FROM new_orders
    UNION ALL SELECT seq, id, order_id FROM new_deliveries
    UNION ALL SELECT seq, id, NULL FROM new_customers
    UNION ALL SELECT seq, id, NULL FROM updates
) USING (seq)
WHERE op IN ('add_customer', 'add_order', 'add_delivery', 'update_delivery_status')
"""

NEXT_CUSTOMER_IDS = f"{_REPLAY} SELECT * FROM new_customers"

APPEND_CUSTOMERS = f"""{_REPLAY}
SELECT *, NULL::BIGINT AS seq FROM store_customers
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM store_customers) + row_number() OVER (ORDER BY seq), n.* EXCLUDE (id)
FROM new_customers n
WHERE NOT EXISTS (FROM all_customers a WHERE a.email = n.email AND (a.seq IS NULL OR a.seq < n.seq))
"""

APPEND_ORDERS = f"{_REPLAY} SELECT * FROM all_orders"

APPEND_DELIVERIES = (
    f"{_REPLAY} SELECT id, order_id, delivery_date, status, seq FROM all_deliveries"
)

UPDATE_DELIVERY_STATUS = f"""{_REPLAY}
SELECT id, order_id, delivery_date, status, update_count FROM all_deliveries WHERE seq IS NULL
"""

UNDELIVERED_AFTER_CALLS = f"""{_REPLAY}
SELECT d.id AS delivery_id, order_id, order_date, total_amount, product_name, name AS customer_name,
       delivery_date, status AS delivery_status
FROM all_deliveries d, all_orders o, all_customers c
WHERE status <> 'Delivered' AND o.id = d.order_id AND c.id = o.customer_id
"""

CATEGORY_SALES_AFTER_CALLS = f"""{_REPLAY}
SELECT product_category,
       count(*) FILTER (seq IS NULL) AS orders_before,
       (sum(total_amount) FILTER (seq IS NULL))::DECIMAL(28, 2) AS sales_before,
       count(*) AS orders_after, sum(total_amount)::DECIMAL(28, 2) AS sales_after
FROM all_orders GROUP BY ALL
"""

PENDING_CART_ITEMS = """
SELECT DISTINCT seq, customer_id, product_id, coalesce(quantity, 1) AS quantity,
       coalesce(added_at, called_at) AS added_at
FROM store_calls WHERE op = 'add_cart_item'
"""

_CHECK_PARENTS = """
    WHEN customer_id IS NOT NULL AND NOT EXISTS (FROM store_customers k WHERE k.id = c.customer_id)
        THEN 'unknown_customer'
    WHEN product_id IS NOT NULL AND NOT EXISTS (FROM store_orders o WHERE o.product_id = c.product_id)
        THEN 'unknown_product'
    ELSE 'loaded'
"""

_LOADED_ID = "CASE WHEN outcome = 'loaded' THEN row_number() OVER (PARTITION BY outcome ORDER BY seq) END"

LOAD_CART_ITEMS = f"""
SELECT seq, outcome, {_LOADED_ID} AS cart_item_id, customer_id, product_id, quantity, added_at
FROM (
    SELECT *, CASE WHEN customer_id IS NULL OR product_id IS NULL THEN 'missing_value' {_CHECK_PARENTS} END AS outcome
    FROM ({PENDING_CART_ITEMS}) c
)
"""

LOAD_REVIEWS = f"""
SELECT seq, outcome, {_LOADED_ID} AS review_id, customer_id, product_id, rating, review_comment, review_date
FROM (
    SELECT DISTINCT *, CASE WHEN rating < 1 OR rating > 5 THEN 'bad_rating' {_CHECK_PARENTS} END AS outcome
    FROM store_calls c WHERE op = 'add_review'
)
"""

PRODUCT_SCORECARD = f"""
SELECT product_id, order_count, total_sales, coalesce(cart_customers, 0) AS cart_customers,
       coalesce(cart_quantity, 0)::BIGINT AS cart_quantity, coalesce(review_count, 0) AS review_count, average_rating
FROM (
    SELECT product_id, count(*) AS order_count, sum(total_amount)::DECIMAL(28, 2) AS total_sales
    FROM store_orders WHERE product_id IS NOT NULL GROUP BY ALL
) LEFT JOIN (
    SELECT product_id, count(DISTINCT customer_id) AS cart_customers, sum(quantity) AS cart_quantity
    FROM ({LOAD_CART_ITEMS}) WHERE outcome = 'loaded' GROUP BY ALL
) USING (product_id) LEFT JOIN (
    SELECT product_id, count(*) AS review_count, avg(rating) AS average_rating
    FROM ({LOAD_REVIEWS}) WHERE outcome = 'loaded' GROUP BY ALL
) USING (product_id)
"""

MIGRATE_STORE_WITH_VALIDATION = """
WITH checked_orders AS (
    SELECT id, customer_id, if(customer_id IN (SELECT id FROM store_customers), 'loaded', 'no_parent') AS outcome
    FROM store_orders
)
SELECT 'customers' AS table_name, id, NULL::BIGINT AS parent_id, 'loaded' AS outcome FROM store_customers
UNION ALL SELECT 'orders', * FROM checked_orders
UNION ALL
SELECT 'deliveries', d.id, order_id,
       CASE outcome WHEN 'loaded' THEN 'loaded' WHEN 'no_parent' THEN 'parent_rejected' ELSE 'no_parent' END
FROM store_deliveries d LEFT JOIN checked_orders o ON o.id = order_id
"""
