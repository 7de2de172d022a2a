"""Expected-result SQL (DuckDB dialect) for the load pipelines and their sinks."""

from tillroll.operators.cleaning_sql import SALES_BATCH_TYPED_CTE, STANDARDIZED_SQL

SALES = "salesid, dateid, productid, storeid, qtysold, revenue"

CLEANED_COUNTS = f"""
SELECT 'products' AS dataset, CAST(count(*) AS BIGINT) AS {{c}} FROM products
UNION ALL SELECT 'stores', CAST(count(*) AS BIGINT) FROM ({STANDARDIZED_SQL}) s
UNION ALL SELECT 'calendar', CAST(count(*) AS BIGINT) FROM calendar
UNION ALL SELECT 'sales', CAST(count(*) AS BIGINT) FROM sales_extract
"""

CLEAN_STAGE_SQL = CLEANED_COUNTS.format(c="rows")

CSV_OVERWRITE_SQL = CLEANED_COUNTS.format(c="rows_written")

# New keys of the deliveries: per key the latest line, kept when its date text is a number.
NEW_KEYS_APPENDED_SQL = f"""
WITH {SALES_BATCH_TYPED_CTE},
winners AS (SELECT * FROM batch_typed
            QUALIFY row_number() OVER (PARTITION BY salesid ORDER BY batch_line DESC) = 1)
SELECT DISTINCT {SALES} FROM sales_extract
UNION ALL
SELECT {SALES} FROM winners
WHERE valid AND salesid NOT IN (SELECT salesid FROM sales_extract WHERE salesid IS NOT NULL)
"""

CSV_APPEND_SQL = NEW_KEYS_APPENDED_SQL

INCREMENTAL_RESTART_SQL = NEW_KEYS_APPENDED_SQL

TABLE_LAYOUT_SQL = f"SELECT {SALES} FROM sales_extract"

_TEXT_OVER = {
    "dimproduct": "length(productname) > 100 OR length(category) > 50 OR length(subcategory) > 50",
    "dimstore": "length(storename) > 100 OR length(city) > 50 OR length(region) > 50",
    "dimdate": "length(weekday) > 15",
    "factsales": "false",
}

FULL_LOAD_SQL = f"""
WITH p AS (SELECT * FROM products), st AS ({STANDARDIZED_SQL}), c AS (SELECT * FROM calendar),
f AS (SELECT * FROM sales_extract),
counts AS (
  SELECT 'dimproduct' AS table_name, (SELECT count(*) FROM p) AS rows_read,
         (SELECT coalesce(sum(n), 0) FROM (SELECT productid, count(*) AS n FROM p GROUP BY 1) k
          WHERE productid IS NULL OR n > 1) AS key_violations,
         0 AS reference_violations,
         (SELECT count(*) FROM p WHERE coalesce({_TEXT_OVER['dimproduct']}, false)) AS text_violations
  UNION ALL
  SELECT 'dimstore', (SELECT count(*) FROM st),
         (SELECT coalesce(sum(n), 0) FROM (SELECT storeid, count(*) AS n FROM st GROUP BY 1) k
          WHERE storeid IS NULL OR n > 1), 0,
         (SELECT count(*) FROM st WHERE coalesce({_TEXT_OVER['dimstore']}, false))
  UNION ALL
  SELECT 'dimdate', (SELECT count(*) FROM c),
         (SELECT coalesce(sum(n), 0) FROM (SELECT dateid, count(*) AS n FROM c GROUP BY 1) k
          WHERE dateid IS NULL OR n > 1), 0,
         (SELECT count(*) FROM c WHERE coalesce({_TEXT_OVER['dimdate']}, false))
  UNION ALL
  SELECT 'factsales', (SELECT count(*) FROM f),
         (SELECT coalesce(sum(n), 0) FROM (SELECT salesid, count(*) AS n FROM f GROUP BY 1) k
          WHERE salesid IS NULL OR n > 1),
         (SELECT count(*) FROM f WHERE
            (dateid IS NOT NULL AND dateid NOT IN (SELECT dateid FROM c WHERE dateid IS NOT NULL))
            OR (productid IS NOT NULL AND productid NOT IN (SELECT productid FROM p WHERE productid IS NOT NULL))
            OR (storeid IS NOT NULL AND storeid NOT IN (SELECT storeid FROM st WHERE storeid IS NOT NULL))),
         0),
ok AS (SELECT bool_and(key_violations = 0 AND reference_violations = 0 AND text_violations = 0) AS ok
       FROM counts)
SELECT table_name, CAST(rows_read AS BIGINT) AS rows_read, CAST(key_violations AS BIGINT) AS key_violations,
       CAST(reference_violations AS BIGINT) AS reference_violations,
       CAST(text_violations AS BIGINT) AS text_violations,
       CAST(CASE WHEN ok THEN rows_read ELSE 0 END AS BIGINT) AS rows_loaded
FROM counts, ok
"""

KPI_VIEWS_REGISTER_SQL = """
SELECT * FROM (VALUES ('v_sales_by_region', 3), ('v_monthly_sales', 6), ('v_weekly_sales', 4),
  ('v_weekend_sales_comparison', 4), ('v_product_performance', 7), ('v_monthly_sales_by_category', 6),
  ('v_top_region', 2), ('v_profit_margin_by_product', 3)) v(view_name, column_count)
"""

