"""DuckDB reference SQL for the forecast queries that need no model. Tests compare the Spark jobs against it."""

from orderloom.demand.sql import DEMAND_CELLS

_CELLS_CTE = f"""
WITH demand AS ({DEMAND_CELLS}), cells AS (
    FROM demand WHERE day_of_week IS NOT NULL AND hour_of_day IS NOT NULL
), indexed AS (
    SELECT category, count(*) AS cell_count, row_number() OVER (ORDER BY count(*) DESC, category) - 1 AS category_index
    FROM cells GROUP BY category
)"""

ML_INDEX_CATEGORY = f"""{_CELLS_CTE}
SELECT category, coalesce(cell_count, 0) AS cell_count,
       coalesce(category_index, (SELECT count(*) FROM indexed))::INT AS category_index
FROM (SELECT category FROM cells UNION SELECT category FROM forecast_requests) LEFT JOIN indexed USING (category)
"""

ML_ASSEMBLE_FEATURES = f"""{_CELLS_CTE}
SELECT cells.*, [day_of_week, hour_of_day, category_index]::DOUBLE[] AS features
FROM cells JOIN indexed USING (category)
"""

FORECAST_GRID = f"""{_CELLS_CTE}
SELECT (slot // 24)::INT AS day_of_week, (slot % 24)::INT AS hour_of_day, category,
       day_of_week || ':' || hour_of_day || ':' || category AS key
FROM (SELECT category, unnest(range(168)) AS slot FROM (SELECT DISTINCT category FROM demand))
"""

FORECAST_COVERAGE = f"""{_CELLS_CTE}
SELECT category, count(*) AS requests, count(*) FILTER (verdict = 1) AS bad_slot,
       count(*) FILTER (verdict = 2) AS unknown_category, count(*) FILTER (verdict = 3) AS observed,
       count(*) FILTER (verdict = 4) AS extrapolated
FROM (
    SELECT category, CASE
        WHEN (day_of_week BETWEEN 0 AND 6 AND hour_of_day BETWEEN 0 AND 23) IS NOT TRUE THEN 1
        WHEN (category IN (SELECT category FROM demand)) IS NOT TRUE THEN 2
        WHEN items_count > 0 THEN 3 ELSE 4 END AS verdict
    FROM (SELECT DISTINCT * FROM forecast_requests) LEFT JOIN cells USING (day_of_week, hour_of_day, category)
) GROUP BY ALL
"""
