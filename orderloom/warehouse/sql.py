"""Reference DuckDB SQL for the warehouse queries. The tests compare the Spark jobs against these results."""

AMOUNT_PER_CITY = """
SELECT city, sum(amount)::DECIMAL(20, 2) AS total_amount
FROM fact_orders, dim_customers WHERE id = customer_dim_id GROUP BY ALL
"""

REVENUE_BY_CURRENT_CITY = """
WITH paired AS (
    SELECT amount, city,
           (SELECT city FROM dim_customers n WHERE n.customer_id = c.customer_id AND is_current
            ORDER BY id DESC LIMIT 1) AS current_city
    FROM fact_orders, dim_customers c WHERE id = customer_dim_id
)
SELECT city, sum(past)::DECIMAL(20, 2) AS historical_amount, sum(present)::DECIMAL(20, 2) AS current_amount
FROM (SELECT city, amount AS past, 0 AS present FROM paired UNION ALL SELECT current_city, 0, amount FROM paired)
GROUP BY ALL
"""

CITIES_PER_CUSTOMER = "SELECT customer_id, count(DISTINCT city) AS city_count FROM dim_customers GROUP BY ALL"

CITY_HISTORY_VERSUS_ORDERS = """
SELECT customer_id,
       coalesce(list(DISTINCT city ORDER BY city) FILTER (city IS NOT NULL), []) AS lived_cities,
       coalesce(list(DISTINCT city ORDER BY city) FILTER (city IS NOT NULL AND ordered), []) AS ordered_cities,
       (len(lived_cities) - len(ordered_cities))::INT AS cities_without_orders,
       bool_or(ordered AND city IS NULL) AS ordered_without_city
FROM (SELECT *, id IN (SELECT customer_dim_id FROM fact_orders) AS ordered FROM dim_customers)
GROUP BY customer_id
"""


def _denormalized_orders_sql(
    facts: str = "fact_orders",
    customers: str = "dim_customers",
    products: str = "dim_products",
) -> str:
    return f"""(
    SELECT f.*, c.customer_id, c.name AS customer_name, c.city AS customer_city,
           p.product_id, p.name AS product_name, p.price AS product_price
    FROM {facts} f, {customers} c, {products} p WHERE c.id = f.customer_dim_id AND p.id = f.product_dim_id
)"""


_DOCUMENT_COLUMNS = """order_id, order_date, customer_id, customer_name, customer_city, product_id, product_name,
    product_price::DOUBLE AS product_price, amount::DOUBLE AS amount"""

CUSTOMER_ORDER_HISTORY = f"""
SELECT order_id, order_date, customer_city, product_name, product_price, amount FROM {_denormalized_orders_sql()} WHERE customer_id = 'C1'
"""

TOTAL_PRICE_GAP = """
SELECT sum(price - amount)::DECIMAL(21, 2) AS total_price_minus_amount
FROM fact_orders, dim_products WHERE id = product_dim_id
"""

PRICE_GAP_BY_PRODUCT = """
SELECT product_id, count(*) AS order_count, count(DISTINCT id) AS versions_sold,
       count(*) FILTER (amount < price) AS discounted_orders,
       sum(price)::DECIMAL(20, 2) AS list_total, sum(amount)::DECIMAL(20, 2) AS paid_total,
       sum(price - amount)::DECIMAL(21, 2) AS price_minus_amount
FROM fact_orders, dim_products WHERE id = product_dim_id GROUP BY ALL
"""

SUMMARY_AMOUNT_PER_CITY = """
SELECT customer_city AS city, coalesce(sum(amount), 0) AS total_amount FROM summary_docs GROUP BY ALL
"""

SUMMARY_CITIES_PER_CUSTOMER = """
SELECT customer_id, count(DISTINCT [customer_city]) AS city_count FROM summary_docs GROUP BY ALL
"""

SUMMARY_ORDER_HISTORY = """
SELECT order_id, order_date, customer_city, product_name, product_price, amount
FROM summary_docs WHERE customer_id = 'C1'
"""

SUMMARY_PRICE_GAP = """
SELECT coalesce(sum(product_price - amount), 0) AS total_price_minus_amount FROM summary_docs HAVING count(*) > 0
"""

_VERSIONS = """(
    SELECT 'customer' AS dimension, customer_id AS business_key, * FROM dim_customers
    UNION ALL BY NAME SELECT 'product' AS dimension, product_id AS business_key, * FROM dim_products
)"""

_MEMBER_COLUMNS = (
    "dimension, business_key, id, name, email, city, category, price, start_date"
)

FILTER_CURRENT_VERSION = f"""
SELECT {_MEMBER_COLUMNS} FROM {_VERSIONS} WHERE is_current QUALIFY id = max(id) OVER (PARTITION BY dimension, business_key)
"""

CHECK_ROW_CONSTRAINTS = """
SELECT DISTINCT seq, op, column_name,
       CASE WHEN argument IS NULL AND column_name NOT IN ('email', 'city', 'category') THEN 'missing'
            WHEN column_name IN ('price', 'amount')
                THEN CASE WHEN abs(argument::DECIMAL(12, 2)) > 99999999.99 THEN 'too_large' END
            WHEN length(argument) > CASE WHEN suffix(column_name, '_id') THEN 20 ELSE 100 END THEN 'too_long'
       END AS violation
FROM (SELECT seq, op, COLUMNS(* EXCLUDE (seq, op))::VARCHAR FROM warehouse_calls)
     UNPIVOT INCLUDE NULLS (
         argument FOR column_name IN (customer_id, product_id, order_id, name, email, city, category, price, amount)
     )
WHERE violation IS NOT NULL AND list_contains(CASE op
    WHEN 'add_customer' THEN ['customer_id', 'name', 'email', 'city']
    WHEN 'add_product' THEN ['product_id', 'name', 'category', 'price']
    WHEN 'update_customer_city' THEN ['customer_id', 'city']
    WHEN 'update_product_price' THEN ['product_id', 'price']
    WHEN 'add_order' THEN ['order_id', 'product_id', 'customer_id', 'amount']
END, column_name)
"""


def _dimension_replay_sql(entity: str, tracked_col: str, carried_col: str) -> str:
    """Build the CTEs for call outcomes (``<entity>_outcomes``) and the full updated dimension (``<entity>_versions``)."""
    key, table = f"{entity}_id", f"dim_{entity}s"
    return f"""
{entity}_origins AS (
    FROM (
        SELECT {key}, NULL::BIGINT AS seq, id, name, {carried_col}, {tracked_col} FROM {table} WHERE is_current
        UNION ALL SELECT {key}, seq, NULL, name, {carried_col}, {tracked_col} FROM calls WHERE op = 'add_{entity}' AND valid
    ) QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY seq NULLS FIRST, id DESC) = 1
), {entity}_changes AS (
    SELECT c.*, o AS origin, o.{key} IS NOT NULL AND coalesce(o.seq < c.seq, true) AS live
    FROM calls c LEFT JOIN {entity}_origins o ON o.{key} = c.{key}
    WHERE op IN ('add_{entity}', 'update_{entity}_{tracked_col}')
), {entity}_outcomes AS (
    SELECT *, CASE
        WHEN op = 'add_{entity}' THEN CASE WHEN live THEN 'exists' WHEN valid THEN 'applied' ELSE 'invalid' END
        WHEN NOT live THEN 'unknown_{entity}'
        WHEN {tracked_col} IS NOT DISTINCT FROM coalesce(
            lag(CASE WHEN live AND valid AND op <> 'add_{entity}' THEN [{tracked_col}] END IGNORE NULLS)
                OVER (PARTITION BY {key} ORDER BY seq),
            [origin.{tracked_col}]
        )[1] THEN 'unchanged'
        WHEN valid THEN 'applied' ELSE 'invalid' END AS outcome
    FROM {entity}_changes
), {entity}_opened AS (
    SELECT (SELECT coalesce(max(id), 0) FROM {table}) + row_number() OVER (ORDER BY seq) AS id,
           {key}, origin.name AS name, origin.{carried_col} AS {carried_col}, {tracked_col}, called_at AS start_date,
           lead(called_at) OVER (PARTITION BY {key} ORDER BY seq) AS end_date, end_date IS NULL AS is_current,
           seq AS from_seq, origin.id AS origin_id
    FROM {entity}_outcomes WHERE outcome = 'applied'
), {entity}_versions AS (
    SELECT d.* REPLACE (coalesce(closed_at, end_date) AS end_date, is_current AND closed_at IS NULL AS is_current)
    FROM {table} d LEFT JOIN (
        SELECT origin_id, arg_min(start_date, from_seq) AS closed_at FROM {entity}_opened GROUP BY ALL
    ) ON origin_id = id
    UNION ALL BY NAME SELECT * EXCLUDE (origin_id) FROM {entity}_opened
)"""


def _replay_sql(predicate: str = "true") -> str:
    return f"""
WITH calls AS (
    SELECT DISTINCT *, seq NOT IN (SELECT seq FROM ({CHECK_ROW_CONSTRAINTS})) AS valid
    FROM warehouse_calls WHERE {predicate}
), {_dimension_replay_sql("customer", "city", "email")}, {_dimension_replay_sql("product", "price", "category")},
pinned AS (
    SELECT c.*, coalesce(pn.id, po.id) AS product_dim_id, coalesce(cn.id, co.id) AS customer_dim_id,
           CASE WHEN product_dim_id IS NULL THEN 'unknown_product' WHEN customer_dim_id IS NULL THEN 'unknown_customer'
                WHEN NOT valid THEN 'invalid' END AS refusal
    FROM calls c
    ASOF LEFT JOIN product_opened pn ON pn.product_id = c.product_id AND c.seq > pn.from_seq
    ASOF LEFT JOIN customer_opened cn ON cn.customer_id = c.customer_id AND c.seq > cn.from_seq
    LEFT JOIN product_origins po ON po.product_id = c.product_id
    LEFT JOIN customer_origins co ON co.customer_id = c.customer_id
    WHERE op = 'add_order'
), order_outcomes AS (
    SELECT *, coalesce(refusal, CASE
        WHEN order_id IN (SELECT order_id FROM fact_orders)
             OR row_number() OVER (PARTITION BY order_id, refusal ORDER BY seq) > 1 THEN 'duplicate_order'
        ELSE 'applied' END) AS outcome
    FROM pinned
), new_facts AS (
    SELECT order_id, product_dim_id, customer_dim_id, coalesce(order_date, called_at) AS order_date,
           amount::DECIMAL(10, 2) AS amount, called_at AS loaded_at, seq
    FROM order_outcomes WHERE outcome = 'applied'
), all_facts AS (
    FROM fact_orders UNION ALL BY NAME FROM new_facts
)"""


_CUSTOMER_HISTORY = "SELECT * EXCLUDE (from_seq) FROM customer_versions"
_PRODUCT_HISTORY = "SELECT * EXCLUDE (from_seq) REPLACE (price::DECIMAL(10, 2) AS price) FROM product_versions"

WAREHOUSE_APPLY_CALLS = f"""{_replay_sql()}
SELECT seq, op, coalesce(outcome, 'unknown_op') AS outcome
FROM calls LEFT JOIN (
    SELECT seq, outcome FROM customer_outcomes
    UNION ALL SELECT seq, outcome FROM product_outcomes
    UNION ALL SELECT seq, outcome FROM order_outcomes
) USING (seq)
"""

WAREHOUSE_CALL_RESULTS = f"""{_replay_sql()}
SELECT seq, op, coalesce(outcome, 'rejected') AS result, version_id
FROM calls LEFT JOIN (
    FROM (
        SELECT c.seq, outcome, coalesce(v.id, origin.id) AS version_id FROM customer_outcomes c
        ASOF LEFT JOIN customer_opened v ON v.customer_id = c.customer_id AND c.seq >= v.from_seq
        UNION ALL
        SELECT c.seq, outcome, coalesce(v.id, origin.id) FROM product_outcomes c
        ASOF LEFT JOIN product_opened v ON v.product_id = c.product_id AND c.seq >= v.from_seq
        UNION ALL SELECT seq, outcome, NULL FROM order_outcomes
    ) WHERE outcome IN ('applied', 'unchanged')
) USING (seq)
"""

SCD2_CUSTOMERS = _replay_sql() + _CUSTOMER_HISTORY

SCD2_PRODUCTS = _replay_sql() + _PRODUCT_HISTORY

SCD2_CHANGE_CITY = _replay_sql("op = 'update_customer_city'") + _CUSTOMER_HISTORY

SCD2_CHANGE_PRICE = _replay_sql("op = 'update_product_price'") + _PRODUCT_HISTORY

SCD2_ADD_MEMBERS = f"""{_replay_sql("op IN ('add_customer', 'add_product')")}
SELECT {_MEMBER_COLUMNS} FROM (
    SELECT 'customer' AS dimension, customer_id AS business_key, * FROM customer_opened
    UNION ALL BY NAME
    SELECT 'product' AS dimension, product_id AS business_key, * REPLACE (price::DECIMAL(10, 2) AS price)
    FROM product_opened
)
"""

FACT_LOAD_ORDERS = f"{_replay_sql()} SELECT * EXCLUDE (seq) FROM new_facts"

CUSTOMER_HISTORY_BY_CALL = (
    f"{_replay_sql()} SELECT * EXCLUDE (id) FROM customer_versions"
)

ACCEPTED_ORDERS = f"""{_replay_sql()}
SELECT order_id, seq, order_date, customer_id, customer_city, product_id,
       product_price::DECIMAL(10, 2) AS product_price, amount
FROM {_denormalized_orders_sql("new_facts", "customer_versions", "product_versions")}
"""

WAREHOUSE_CALLS_TO_SUMMARY = f"""{_replay_sql()}
SELECT {_DOCUMENT_COLUMNS} FROM {_denormalized_orders_sql("all_facts", "customer_versions", "product_versions")}
"""

SUMMARY_AFTER_CALLS = f"""
WITH documents AS ({WAREHOUSE_CALLS_TO_SUMMARY})
SELECT documents.*, note FROM documents LEFT JOIN summary_docs USING (order_id)
UNION ALL FROM summary_docs ANTI JOIN documents USING (order_id)
"""

ORDERS_SUMMARY = f"SELECT {_DOCUMENT_COLUMNS} FROM {_denormalized_orders_sql()}"

DOCUMENT_EXPORT = ORDERS_SUMMARY


def _build_sync_query(predicate: str) -> str:
    return f"""
WITH documents AS (SELECT {_DOCUMENT_COLUMNS} FROM {_denormalized_orders_sql()} WHERE {predicate})
SELECT documents.*, note, true AS synced FROM documents LEFT JOIN summary_docs USING (order_id)
UNION ALL SELECT *, false FROM summary_docs ANTI JOIN documents USING (order_id)
"""


UPSERT_ORDERS_SUMMARY = f"SELECT * EXCLUDE (synced) FROM ({_build_sync_query('true')})"

SUMMARY_SYNC_SINCE = _build_sync_query("loaded_at > TIMESTAMP '2025-10-01'")

SUMMARY_RECONCILE = f"""
SELECT order_id,
       CASE WHEN s.order_id IS NULL THEN 'missing' WHEN e.order_id IS NULL THEN 'extra' ELSE 'outdated' END AS state,
       CASE WHEN state <> 'outdated' THEN [] ELSE [field FOR field IN [
           CASE WHEN s.amount IS NULL OR abs(e.amount - s.amount) >= 0.005 THEN 'amount' END,
           CASE WHEN e.customer_city IS DISTINCT FROM s.customer_city THEN 'customer_city' END,
           CASE WHEN e.customer_id IS DISTINCT FROM s.customer_id THEN 'customer_id' END,
           CASE WHEN e.customer_name IS DISTINCT FROM s.customer_name THEN 'customer_name' END,
           CASE WHEN e.order_date IS DISTINCT FROM s.order_date THEN 'order_date' END,
           CASE WHEN e.product_id IS DISTINCT FROM s.product_id THEN 'product_id' END,
           CASE WHEN e.product_name IS DISTINCT FROM s.product_name THEN 'product_name' END,
           CASE WHEN s.product_price IS NULL OR abs(e.product_price - s.product_price) >= 0.005 THEN 'product_price' END
       ] IF field IS NOT NULL] END AS differing_fields
FROM ({ORDERS_SUMMARY}) e FULL JOIN summary_docs s USING (order_id)
WHERE state <> 'outdated' OR len(differing_fields) > 0
"""

SCD2_INTEGRITY_AUDIT = f"""
WITH spans AS (
    SELECT *, lead(start_date) OVER (PARTITION BY dimension, business_key ORDER BY start_date, id) AS next_start,
           max(id) FILTER (is_current) OVER (PARTITION BY dimension, business_key) AS live_id
    FROM {_VERSIONS}
)
SELECT * FROM (
    SELECT dimension, id, unnest([
        CASE WHEN is_current AND id < live_id THEN 'extra_current' END,
        CASE WHEN next_start IS NULL AND live_id IS NULL THEN 'no_current' END,
        CASE WHEN is_current <> (end_date IS NULL) THEN 'flag_mismatch' END,
        CASE WHEN end_date < start_date THEN 'ends_before_start' END,
        CASE WHEN end_date < next_start THEN 'gap' END,
        CASE WHEN coalesce(end_date, 'infinity') > next_start THEN 'overlap' END
    ]) AS problem, business_key
    FROM spans
) WHERE problem IS NOT NULL
"""

BACKDATED_ORDER_VERSIONS = f"""
SELECT order_id, pinned.dimension, pinned.business_key, order_date, pinned.id AS pinned_id, dated.id AS dated_id
FROM (
    SELECT order_id, order_date, unnest(['customer', 'product']) AS dimension,
           unnest([customer_dim_id, product_dim_id]) AS id
    FROM fact_orders
) f
JOIN {_VERSIONS} pinned ON pinned.dimension = f.dimension AND pinned.id = f.id
ASOF LEFT JOIN {_VERSIONS} dated
    ON dated.dimension = pinned.dimension AND dated.business_key = pinned.business_key
    AND f.order_date >= dated.start_date
WHERE dated.id IS DISTINCT FROM pinned.id
"""

CHECK_UNIQUE_KEYS = """
SELECT seq, order_id, CASE WHEN is_stored THEN 'stored' ELSE 'batch' END AS clash,
       CASE WHEN NOT is_stored THEN first_seq END AS owner_seq
FROM (
    SELECT DISTINCT seq, order_id, min(seq) OVER (PARTITION BY order_id) AS first_seq,
           order_id IN (SELECT order_id FROM fact_orders) AS is_stored
    FROM warehouse_calls WHERE op = 'add_order' AND order_id IS NOT NULL
) WHERE is_stored OR seq > first_seq
"""

CHECK_FOREIGN_KEYS = """
SELECT 'store_orders' AS child_table, 'customer_id' AS child_column, id::VARCHAR AS child_key, customer_id AS missing_id
FROM store_orders WHERE customer_id NOT IN (SELECT id FROM store_customers)
UNION ALL SELECT 'store_deliveries', 'order_id', id::VARCHAR, order_id
FROM store_deliveries WHERE order_id NOT IN (SELECT id FROM store_orders)
UNION ALL SELECT 'fact_orders', 'customer_dim_id', order_id, customer_dim_id
FROM fact_orders WHERE customer_dim_id NOT IN (SELECT id FROM dim_customers)
UNION ALL SELECT 'fact_orders', 'product_dim_id', order_id, product_dim_id
FROM fact_orders WHERE product_dim_id NOT IN (SELECT id FROM dim_products)
"""
