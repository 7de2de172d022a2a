"""Expected-result SQL (DuckDB dialect) for the final state after the delivery streams."""

from tillroll.operators.cleaning_sql import SALES_BATCH_TYPED_CTE

SALES = "salesid, dateid, productid, storeid, qtysold, revenue"

# Per key, the latest incoming line among those whose date text is a number.
_VALID_WINNERS = f"""
{SALES_BATCH_TYPED_CTE},
winners AS (SELECT * FROM batch_typed WHERE valid
            QUALIFY row_number() OVER (PARTITION BY salesid ORDER BY batch_line DESC) = 1)"""

SALES_BATCH_STREAM_LOAD_SQL = f"""
WITH {_VALID_WINNERS}
SELECT {SALES} FROM winners
WHERE salesid NOT IN (SELECT salesid FROM sales_extract WHERE salesid IS NOT NULL)
"""

SALES_BATCH_STREAM_UPSERT_SQL = f"""
WITH {_VALID_WINNERS}, t AS (SELECT DISTINCT {SALES} FROM sales_extract)
SELECT {SALES} FROM t WHERE salesid NOT IN (SELECT salesid FROM winners)
UNION ALL SELECT {SALES} FROM winners
"""

REGION_TOTALS_STREAM_SQL = f"""
WITH appended AS ({SALES_BATCH_STREAM_LOAD_SQL}),
s AS (SELECT DISTINCT {SALES} FROM sales_extract UNION ALL SELECT * FROM appended),
st AS (SELECT DISTINCT * FROM stores)
SELECT st.region, CAST(sum(s.revenue) AS DECIMAL(20,2)) AS total_revenue,
       CAST(sum(s.qtysold) AS BIGINT) AS total_quantity
FROM s JOIN st ON s.storeid = st.storeid GROUP BY st.region
"""
