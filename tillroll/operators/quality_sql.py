"""Expected-result SQL (DuckDB dialect) for the quality checks."""

from tillroll.operators.cleaning_sql import SALES_BATCH_TYPED_CTE

_LIMITS = (("products", "productname", 100), ("products", "category", 50),
           ("products", "subcategory", 50), ("stores", "storename", 100), ("stores", "city", 50),
           ("stores", "region", 50), ("calendar", "weekday", 15))

CONFORM_TYPES_SQL = (
    "\nUNION ALL\n".join(
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
        f"CAST(count(*) FILTER (WHERE length({c}) > {n}) AS BIGINT) AS violations FROM {t}"
        for t, c, n in _LIMITS)
    + f"\nUNION ALL\nSELECT 'sales_batch', 'dateid', CAST(count(*) FILTER (WHERE NOT valid) AS BIGINT) "
      f"FROM (WITH {SALES_BATCH_TYPED_CTE} SELECT valid FROM batch_typed) v")

PRIMARY_KEY_CHECK_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST({k} AS BIGINT) AS key_value, CAST(count(*) AS BIGINT) AS n_rows "
    f"FROM {t} GROUP BY {k} HAVING {k} IS NULL OR count(*) > 1"
    for t, k in (("products", "productid"), ("stores", "storeid"), ("calendar", "dateid"),
                 ("sales_extract", "salesid")))

FOREIGN_KEY_CHECK_SQL = """
SELECT DISTINCT salesid, 'dateid' AS column_name, dateid AS key_value FROM sales_extract
  WHERE dateid IS NOT NULL AND dateid NOT IN (SELECT dateid FROM calendar WHERE dateid IS NOT NULL)
UNION
SELECT DISTINCT salesid, 'productid', productid FROM sales_extract
  WHERE productid IS NOT NULL AND productid NOT IN (SELECT productid FROM products WHERE productid IS NOT NULL)
UNION
SELECT DISTINCT salesid, 'storeid', storeid FROM sales_extract
  WHERE storeid IS NOT NULL AND storeid NOT IN (SELECT storeid FROM stores WHERE storeid IS NOT NULL)
"""

DUPLICATE_SALES_KEYS_SQL = """
WITH r AS (SELECT salesid, dateid, productid, storeid, qtysold, revenue, count(*) AS c
           FROM sales_extract GROUP BY ALL)
SELECT salesid, CAST(sum(c) AS BIGINT) AS n_rows, CAST(count(*) AS BIGINT) AS n_distinct
FROM r GROUP BY salesid HAVING count(*) >= 2
"""
