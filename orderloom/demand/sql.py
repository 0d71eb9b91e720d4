"""Reference demand queries in DuckDB SQL. The tests validate the Spark jobs against their results."""

UNPIVOT_CATEGORIES = """
SELECT order_id, order_dow AS day_of_week, order_hour_of_day AS hour_of_day, category, items_count
FROM (
    UNPIVOT baskets ON COLUMNS(* EXCLUDE (order_id, order_dow, order_hour_of_day, days_since_prior_order))
    INTO NAME category VALUE items_count
) WHERE items_count > 0
"""

_CELL = "day_of_week, hour_of_day, category"

DEMAND_CELLS = f"SELECT {_CELL}, sum(items_count)::BIGINT AS items_count FROM ({UNPIVOT_CATEGORIES}) GROUP BY ALL"

DEMAND_FULL = DEMAND_CELLS

CSV_SPLIT_BY_KEY = """
SELECT order_dow, count(*) AS row_count, count(DISTINCT order_id) AS distinct_orders,
       (max(len(counts)) + 4)::INT AS column_count, sum(len(counts) - list_count(counts))::BIGINT AS null_counts,
       coalesce(sum(list_sum(counts)), 0)::BIGINT AS items_total
FROM (
    SELECT order_dow, order_id,
           [*COLUMNS(* EXCLUDE (order_id, order_dow, order_hour_of_day, days_since_prior_order))] AS counts
    FROM baskets
) GROUP BY order_dow
"""

RAW_FILES = r"""
WITH raw_lines AS (
    FROM landing_lines WHERE regexp_full_match(file_path, 'raw/[^/]+/[^/]+\.csv')
), headers AS (
    SELECT file_path, string_split(line_text, ',') AS names FROM raw_lines WHERE line_no = 0
), header_fields AS (
    SELECT file_path, name, min(place) AS place,
           name NOT IN ('order_id', 'order_dow', 'order_hour_of_day', 'days_since_prior_order') AS is_category
    FROM (SELECT file_path, unnest(names) AS name, generate_subscripts(names, 1) AS place FROM headers)
    GROUP BY file_path, name
), data_lines AS (
    SELECT file_path, line_no, string_split(line_text, ',') AS texts, len(texts) = len(names) AS fits,
           [CASE WHEN regexp_full_match(x, '-?[0-9]{1,9}') THEN try_cast(x AS INT) END FOR x IN texts] AS numbers,
           numbers[list_position(names, 'order_dow')] AS day_of_week,
           numbers[list_position(names, 'order_hour_of_day')] AS hour_of_day
    FROM raw_lines JOIN headers USING (file_path) WHERE line_no > 0
), line_fields AS (
    FROM (
        SELECT file_path, line_no, day_of_week, hour_of_day,
               unnest(texts) AS content, unnest(numbers) AS number, generate_subscripts(texts, 1) AS place
        FROM data_lines WHERE fits
    ) JOIN header_fields USING (file_path, place)
), file_items AS (
    SELECT file_path, day_of_week, hour_of_day, name AS category, number AS items_count
    FROM line_fields WHERE is_category AND number > 0
), day_files AS (
    SELECT file_path, try_cast(split_part(file_path, '/', 2) AS INT) AS day, max(arrived_at) AS arrival,
           count(*) AS line_count,
           CASE WHEN arrival <= '2026-01-09' THEN 1 WHEN arrival <= '2026-01-13' THEN 2 ELSE 3 END AS run_no
    FROM raw_lines WHERE regexp_matches(file_path, '^raw/[0-9]{1,9}/') GROUP BY file_path
), intake AS (
    SELECT file_path, day, run_no,
           (SELECT coalesce(max(day), -1) FROM day_files e WHERE e.run_no < f.run_no) AS mark_before,
           (SELECT max(day) FROM day_files e WHERE e.run_no <= f.run_no) AS mark_after, line_count
    FROM day_files f
), day_demand AS (
    SELECT day_of_week, hour_of_day, category, sum(items_count)::BIGINT AS items_count,
           coalesce(sum(items_count) FILTER (day > mark_before), 0)::BIGINT AS taken_count
    FROM file_items JOIN intake USING (file_path) GROUP BY ALL
)"""

DEMAND_FULL_FROM_FILES = f"""{RAW_FILES}
SELECT {_CELL}, sum(items_count)::BIGINT AS items_count FROM file_items GROUP BY ALL
"""

DEMAND_MERGE = f"""{RAW_FILES}
SELECT {_CELL}, sum(kept)::BIGINT AS stored_count, sum(added)::BIGINT AS added_count,
       sum(kept + added)::BIGINT AS items_count
FROM (
    SELECT {_CELL}, items_count AS kept, 0 AS added FROM ({DEMAND_CELLS})
    UNION ALL SELECT {_CELL}, 0, items_count FROM day_demand
) GROUP BY ALL
"""

SCAN_PREFERRED_SOURCE = f"""{RAW_FILES}
SELECT 1 AS read_no, 'full' AS source, * FROM ({DEMAND_CELLS})
UNION ALL SELECT 2, 'incremental', {_CELL}, items_count FROM day_demand
"""

DEMAND_INCREMENTAL = f"{RAW_FILES} SELECT {_CELL}, taken_count AS items_count FROM day_demand WHERE taken_count > 0"

DEMAND_RECOVER_LOST_MARK = f"""{RAW_FILES}
SELECT {_CELL}, items_count, (SELECT max(day) FROM day_files) AS last_day FROM day_demand
"""

PARTITIONS_AFTER_MARK = f"""{RAW_FILES}
SELECT file_path, day, run_no, mark_before, mark_after, day > mark_before AS taken, line_count FROM intake
"""

DEMAND_MISSED_BY_MARK = f"""{RAW_FILES}
SELECT {_CELL}, taken_count AS incremental_count, items_count - taken_count AS missed_count, items_count AS full_count
FROM day_demand WHERE items_count > taken_count
"""

AVAILABLE_PARTITIONS = f"""{RAW_FILES}
SELECT day, count(*) AS file_count, min(arrival) AS first_arrival, max(arrival) AS last_arrival
FROM day_files GROUP BY ALL
"""

CSV_SCAN_INFERRED = rf"""{RAW_FILES}
SELECT name AS column_name, coalesce(inferred_type, 'text') AS inferred_type, file_count,
       coalesce(value_count, 0) AS value_count, coalesce(empty_count, 0) AS empty_count
FROM (SELECT name, count(*) AS file_count FROM header_fields GROUP BY ALL) LEFT JOIN (
    SELECT name, count(nullif(content, '')) AS value_count, count(*) FILTER (content = '') AS empty_count,
           CASE WHEN bool_and(regexp_full_match(nullif(content, ''), '-?[0-9]+')) THEN 'integer'
                WHEN bool_and(regexp_full_match(nullif(content, ''), '-?[0-9]+(\.[0-9]+)?')) THEN 'fractional'
           END AS inferred_type
    FROM line_fields GROUP BY name
) USING (name)
"""

UNION_BY_NAME = f"""{RAW_FILES}
SELECT file_path, line_no, day_of_week AS order_dow, hour_of_day AS order_hour_of_day,
       coalesce(list_sort(list(name || '=' || number) FILTER (is_category AND number <> 0)), []) AS items
FROM line_fields
WHERE file_path IN (
    SELECT file_path FROM headers
    WHERE list_sort(list_distinct(names)) = (SELECT list_sort(list_distinct(arg_min(names, file_path))) FROM headers)
)
GROUP BY file_path, line_no, day_of_week, hour_of_day
"""

BASKET_FILE_AUDIT = f"""{RAW_FILES}
SELECT file_path, category_count, coalesce(COLUMNS(* EXCLUDE (file_path, category_count)), 0)
FROM (SELECT file_path, (count(*) FILTER (is_category))::INT AS category_count FROM header_fields GROUP BY ALL)
LEFT JOIN (
    SELECT file_path, count(*) FILTER (fits) AS good_lines, count(*) FILTER (NOT fits) AS bad_lines,
           count(*) FILTER (fits AND (day_of_week BETWEEN 0 AND 6 AND hour_of_day BETWEEN 0 AND 23) IS NOT TRUE)
               AS bad_slots
    FROM data_lines GROUP BY ALL
) USING (file_path)
LEFT JOIN (
    SELECT file_path, count(*) FILTER (number IS NULL) AS null_values, count(*) FILTER (number < 0) AS negative_values,
           (sum(number) FILTER (number > 0))::BIGINT AS items_total
    FROM line_fields WHERE is_category GROUP BY ALL
) USING (file_path)
"""

REJECTED_BASKET_LINES = f"""{RAW_FILES}
SELECT file_path, line_no, CASE WHEN fits IS NULL THEN 'no_header' ELSE 'wrong_field_count' END AS reason, line_text
FROM raw_lines LEFT JOIN data_lines USING (file_path, line_no) WHERE line_no > 0 AND fits IS NOT TRUE
"""

REFUSED_BASKET_FILES = f"""{RAW_FILES}
SELECT file_path,
       list_sort(list_distinct([x FOR x IN expected IF NOT list_contains(names, x)])) AS missing_names,
       list_sort(list_distinct([x FOR x IN names IF NOT list_contains(expected, x)])) AS extra_names
FROM (SELECT *, (SELECT arg_min(names, file_path) FROM headers) AS expected FROM headers)
WHERE NOT (list_has_all(names, expected) AND list_has_all(expected, names))
"""

SPLIT_TO_PUBLISHED_DEMAND = f"""
SELECT {_CELL}, items_count AS full_count,
       CASE WHEN day_of_week BETWEEN 0 AND 3 THEN items_count END AS first_run_count,
       CASE WHEN day_of_week >= 0 THEN items_count END AS second_run_count
FROM ({DEMAND_CELLS})
"""
