"""Expected-result SQL (DuckDB dialect) for the incremental operators."""

from tillroll.operators.cleaning_sql import SALES_BATCH_TYPED_CTE

SALES = "salesid, dateid, productid, storeid, qtysold, revenue"
PRODUCTS = "productid, productname, category, subcategory, costprice, saleprice"

EXISTING_KEYS_SQL = "SELECT DISTINCT salesid FROM sales_extract WHERE salesid IS NOT NULL"

NEW_ROWS_SQL = """
SELECT batch_line, salesid, dateid, productid, storeid, qtysold, revenue FROM sales_batch
WHERE salesid NOT IN (SELECT salesid FROM sales_extract WHERE salesid IS NOT NULL)
"""

# Latest incoming line per key (largest batch_line), date text made integer.
_SALES_WINNERS = f"""
{SALES_BATCH_TYPED_CTE},
winners AS (SELECT * FROM batch_typed
            QUALIFY row_number() OVER (PARTITION BY salesid ORDER BY batch_line DESC) = 1)"""

UPSERT_SQL = f"""
WITH {_SALES_WINNERS}, merged AS (SELECT {SALES} FROM winners WHERE valid),
t AS (SELECT DISTINCT {SALES} FROM sales_extract)
SELECT {SALES} FROM t WHERE salesid NOT IN (SELECT salesid FROM merged)
UNION ALL SELECT {SALES} FROM merged
"""

_PRODUCT_WINNERS = f"""
pw AS (SELECT {PRODUCTS} FROM products_batch
       QUALIFY row_number() OVER (PARTITION BY productid ORDER BY batch_line DESC) = 1)"""

PRODUCTS_NEW_ROWS_SQL = f"""
WITH {_PRODUCT_WINNERS}
SELECT {PRODUCTS} FROM pw WHERE productid NOT IN (SELECT productid FROM products WHERE productid IS NOT NULL)
"""

PRODUCTS_UPSERT_SQL = f"""
WITH {_PRODUCT_WINNERS}, t AS (SELECT DISTINCT {PRODUCTS} FROM products)
SELECT {PRODUCTS} FROM t WHERE productid NOT IN (SELECT productid FROM pw)
UNION ALL SELECT {PRODUCTS} FROM pw
"""

BATCH_CHANGE_AUDIT_SQL = f"""
WITH {SALES_BATCH_TYPED_CTE},
loaded AS (SELECT DISTINCT {SALES} FROM sales_extract),
per_key AS (SELECT salesid, count(*) AS n_loaded_rows FROM loaded GROUP BY salesid)
SELECT b.batch_line, b.salesid,
       NOT (b.valid AND EXISTS (SELECT 1 FROM loaded l WHERE l.salesid = b.salesid
              AND l.dateid IS NOT DISTINCT FROM b.dateid AND l.productid IS NOT DISTINCT FROM b.productid
              AND l.storeid IS NOT DISTINCT FROM b.storeid AND l.qtysold IS NOT DISTINCT FROM b.qtysold
              AND l.revenue IS NOT DISTINCT FROM b.revenue)) AS changed,
       CAST(k.n_loaded_rows AS BIGINT) AS n_loaded_rows
FROM batch_typed b JOIN per_key k ON b.salesid = k.salesid
"""

PRODUCT_CHANGE_AUDIT_SQL = f"""
WITH loaded AS (SELECT DISTINCT {PRODUCTS} FROM products),
per_key AS (SELECT productid, count(*) AS n_loaded_rows FROM loaded GROUP BY productid)
SELECT b.batch_line, b.productid,
       NOT EXISTS (SELECT 1 FROM loaded l WHERE l.productid = b.productid
              AND l.productname IS NOT DISTINCT FROM b.productname
              AND l.category IS NOT DISTINCT FROM b.category
              AND l.subcategory IS NOT DISTINCT FROM b.subcategory
              AND l.costprice IS NOT DISTINCT FROM b.costprice
              AND l.saleprice IS NOT DISTINCT FROM b.saleprice) AS changed,
       CAST(k.n_loaded_rows AS BIGINT) AS n_loaded_rows
FROM products_batch b JOIN per_key k ON b.productid = k.productid
"""

LATE_SALES_REPORT_SQL = f"""
WITH {SALES_BATCH_TYPED_CTE},
days AS (SELECT batch_line, salesid,
                CASE WHEN regexp_full_match(CAST(dateid AS VARCHAR), '[0-9]{{8}}')
                     THEN try_strptime(CAST(dateid AS VARCHAR), '%Y%m%d')::DATE END AS sale_day
         FROM batch_typed),
w AS (SELECT *, max(sale_day) OVER (ORDER BY batch_line ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                AS latest
      FROM days WHERE sale_day IS NOT NULL)
SELECT batch_line, salesid, sale_day, CAST(latest - sale_day AS INTEGER) AS lag_days
FROM w WHERE latest - sale_day > 30
"""

DELIVERY_SUMMARY_SQL = """
WITH loaded AS (SELECT DISTINCT salesid FROM sales_extract WHERE salesid IS NOT NULL),
first_seen AS (SELECT salesid, min(batch_id) AS batch_id FROM sales_batch
               WHERE salesid NOT IN (SELECT salesid FROM loaded) GROUP BY salesid),
new_keys AS (SELECT batch_id, count(*) AS n_new FROM first_seen GROUP BY batch_id)
SELECT b.batch_id, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE b.salesid IN (SELECT salesid FROM loaded)) AS BIGINT) AS n_resent,
       CAST(coalesce(any_value(n.n_new), 0) AS BIGINT) AS n_new,
       CAST(sum(b.revenue) AS DECIMAL(20,2)) AS revenue
FROM sales_batch b LEFT JOIN new_keys n ON b.batch_id = n.batch_id
GROUP BY b.batch_id
"""
