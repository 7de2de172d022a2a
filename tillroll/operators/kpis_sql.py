"""Expected-result SQL (DuckDB dialect) stating what each KPI returns, over tables registered
under their raw names. Tests run it and compare with the Spark jobs."""

# The calendar with its date parsed strictly (yyyy-M-d, real days only), the ISO week
# and the weekend flag, over its distinct rows.
CALENDAR_FLAGS_CTE = r"""
cal_raw AS (SELECT DISTINCT * FROM calendar),
cal AS (
  SELECT *, weekofyear(d)::INTEGER AS weeknumber,
         coalesce(dayofweek(d) IN (0, 6), false) AS isweekend
  FROM (SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                       THEN try_strptime(date, '%Y-%m-%d')::DATE END AS d FROM cal_raw)
)"""

TOTALS = ("CAST(sum(s.revenue) AS DECIMAL(20,2)) AS total_revenue, "
          "CAST(sum(s.qtysold) AS BIGINT) AS total_quantity")

SALES_BY_REGION_SQL = f"""
WITH s AS (SELECT DISTINCT * FROM sales_extract), st AS (SELECT DISTINCT * FROM stores)
SELECT st.region, {TOTALS}
FROM s JOIN st ON s.storeid = st.storeid GROUP BY st.region
"""

MONTHLY_SALES_SQL = f"""
WITH {CALENDAR_FLAGS_CTE}, s AS (SELECT DISTINCT * FROM sales_extract)
SELECT cal.year, cal.month, min(cal.weeknumber) AS first_week_of_month,
       max(cal.weeknumber) AS last_week_of_month, {TOTALS}
FROM s JOIN cal ON s.dateid = cal.dateid GROUP BY cal.year, cal.month
"""

WEEKLY_SALES_SQL = f"""
WITH {CALENDAR_FLAGS_CTE}, s AS (SELECT DISTINCT * FROM sales_extract)
SELECT cal.year, cal.weeknumber, {TOTALS}
FROM s JOIN cal ON s.dateid = cal.dateid GROUP BY cal.year, cal.weeknumber
"""

WEEKEND_SALES_COMPARISON_SQL = f"""
WITH {CALENDAR_FLAGS_CTE}, s AS (SELECT DISTINCT * FROM sales_extract)
SELECT cal.isweekend, cal.month, {TOTALS}
FROM s JOIN cal ON s.dateid = cal.dateid GROUP BY cal.isweekend, cal.month
"""

# Margins in whole hundredths, rounded half away from zero, from integer cents:
# n = price - cost, d = price, both in cents.
MARGIN_HUNDREDTHS = ("sign(n) * sign(d) * ((200 * abs(n) + abs(d)) // (2 * abs(d)))")

PRODUCT_PERFORMANCE_SQL = f"""
WITH s AS (SELECT DISTINCT * FROM sales_extract),
p AS (SELECT *, CAST((saleprice - costprice) * 100 AS HUGEINT) AS n,
             CAST(saleprice * 100 AS HUGEINT) AS d FROM (SELECT DISTINCT * FROM products)),
j AS (SELECT p.productid, p.productname, p.category, p.subcategory, s.revenue, s.qtysold,
             CASE WHEN d <> 0 THEN sign(n) * sign(d) * (abs(n) * 1000000000000 // abs(d)) END AS m12
      FROM s JOIN p ON s.productid = p.productid),
g AS (SELECT productid, productname, category, subcategory,
             CAST(sum(revenue) AS DECIMAL(20,2)) AS total_revenue,
             CAST(sum(qtysold) AS BIGINT) AS total_quantity,
             sum(m12) AS m_sum, count(m12) AS m_n
      FROM j GROUP BY productid, productname, category, subcategory)
SELECT productid, productname, category, subcategory, total_revenue, total_quantity,
       CASE WHEN m_n > 0 THEN CAST(sign(m_sum) * ((abs(m_sum) // m_n + 5000000000) // 10000000000)
                                   AS DECIMAL(12,0)) * 0.01::DECIMAL(3,2) END::DECIMAL(10,2)
         AS avg_profit_margin
FROM g
"""

MONTHLY_SALES_BY_CATEGORY_SQL = f"""
WITH {CALENDAR_FLAGS_CTE}, s AS (SELECT DISTINCT * FROM sales_extract),
p AS (SELECT DISTINCT * FROM products)
SELECT cal.year, cal.month, p.category, p.subcategory, {TOTALS}
FROM s JOIN cal ON s.dateid = cal.dateid JOIN p ON s.productid = p.productid
GROUP BY cal.year, cal.month, p.category, p.subcategory
"""

TOP_REGION_SQL = f"""
SELECT region, total_revenue FROM ({SALES_BY_REGION_SQL}) t
ORDER BY total_revenue DESC NULLS FIRST, region ASC NULLS LAST LIMIT 1
"""

PROFIT_MARGIN_BY_PRODUCT_SQL = f"""
WITH p AS (SELECT *, CAST((saleprice - costprice) * 100 AS HUGEINT) AS n,
                  CAST(saleprice * 100 AS HUGEINT) AS d FROM (SELECT DISTINCT * FROM products))
SELECT productid, productname,
       CASE WHEN d <> 0 THEN CAST({MARGIN_HUNDREDTHS} AS DECIMAL(12,0)) * 0.01::DECIMAL(3,2)
       END::DECIMAL(10,2) AS profit_margin
FROM p
"""

SALES_BY_REGION_MONTH_SQL = f"""
WITH {CALENDAR_FLAGS_CTE}, s AS (SELECT DISTINCT * FROM sales_extract),
st AS (SELECT DISTINCT * FROM stores)
SELECT st.region, cal.year, cal.month, {TOTALS}
FROM s JOIN st ON s.storeid = st.storeid JOIN cal ON s.dateid = cal.dateid
GROUP BY st.region, cal.year, cal.month
"""

STANDARDIZED_STORES_CTE = r"""
std AS (SELECT DISTINCT st.storeid, st.storename, st.region, lk.standardcity AS city
        FROM stores st LEFT JOIN cities_lookup lk ON st.city IS NOT DISTINCT FROM lk.rawcity)"""

STORE_PERFORMANCE_SQL = f"""
WITH {STANDARDIZED_STORES_CTE}, s AS (SELECT DISTINCT * FROM sales_extract),
per AS (SELECT storeid, count(*) AS n, sum(revenue) AS r, sum(qtysold) AS q FROM s GROUP BY storeid)
SELECT std.storeid, std.storename, std.city, std.region,
       CAST(coalesce(per.n, 0) AS BIGINT) AS n_sales,
       CAST(per.r AS DECIMAL(20,2)) AS total_revenue, CAST(per.q AS BIGINT) AS total_quantity
FROM std LEFT JOIN per ON std.storeid = per.storeid
"""

DAILY_REVENUE_SQL = f"""
WITH s AS (SELECT DISTINCT * FROM sales_extract)
SELECT s.dateid, CAST(count(*) AS BIGINT) AS n_sales, {TOTALS} FROM s GROUP BY s.dateid
"""

CATEGORY_WEEKEND_MIX_SQL = f"""
WITH {CALENDAR_FLAGS_CTE}, s AS (SELECT DISTINCT * FROM sales_extract),
p AS (SELECT DISTINCT * FROM products),
g AS (SELECT p.category,
             CAST(coalesce(sum(CASE WHEN cal.isweekend THEN s.revenue END), 0) AS DECIMAL(20,2)) AS weekend_revenue,
             CAST(coalesce(sum(s.revenue), 0) AS DECIMAL(20,2)) AS total_revenue
      FROM s JOIN cal ON s.dateid = cal.dateid JOIN p ON s.productid = p.productid
      GROUP BY p.category)
SELECT category, weekend_revenue, total_revenue,
       CASE WHEN total_revenue <> 0 THEN CAST(weekend_revenue AS DOUBLE) / CAST(total_revenue AS DOUBLE) END
         AS weekend_share
FROM g
"""

STRIP_WS = r"regexp_replace({}, '^[\t\n\x0B\f\r\x{{85}}\p{{Z}}]+|[\t\n\x0B\f\r\x{{85}}\p{{Z}}]+$', '', 'g')"

TOP_PRODUCTS_PER_CATEGORY_SQL = f"""
WITH pp AS ({PRODUCT_PERFORMANCE_SQL}),
n AS (SELECT *, lower({STRIP_WS.format('category')}) AS norm FROM pp),
c AS (SELECT *, CASE WHEN norm IS NULL OR norm IN ('', 'null') THEN NULL ELSE norm END AS cat FROM n),
r AS (SELECT *, row_number() OVER (PARTITION BY cat ORDER BY total_revenue DESC NULLS LAST, productid,
                                   productname NULLS LAST, subcategory NULLS LAST, category NULLS LAST) AS rank
      FROM c)
SELECT cat AS category, CAST(rank AS INTEGER) AS rank, productid, productname, total_revenue
FROM r WHERE rank <= 5
"""

YEAR_OVER_YEAR_MONTHLY_SQL = f"""
WITH ms AS (SELECT year, month, total_revenue AS revenue FROM ({MONTHLY_SALES_SQL}) m
            WHERE year IS NOT NULL AND month IS NOT NULL)
SELECT a.year, a.month, a.revenue, b.revenue AS prior_revenue,
       CAST(a.revenue - b.revenue AS DECIMAL(21,2)) AS change
FROM ms a LEFT JOIN ms b ON b.year = a.year - 1 AND b.month = a.month
"""

REVENUE_BY_STANDARD_CITY_SQL = f"""
WITH {STANDARDIZED_STORES_CTE}, s AS (SELECT DISTINCT * FROM sales_extract)
SELECT std.city, CAST(sum(s.revenue) AS DECIMAL(20,2)) AS total_revenue,
       CAST(count(DISTINCT std.storeid) AS BIGINT) AS n_stores
FROM s JOIN std ON s.storeid = std.storeid GROUP BY std.city
"""

UNSOLD_PRODUCTS_SQL = """
SELECT DISTINCT productid FROM products
WHERE productid NOT IN (SELECT productid FROM sales_extract WHERE productid IS NOT NULL)
"""

STORE_TOP_BY_REGION_SQL = """
WITH s AS (SELECT DISTINCT * FROM sales_extract), st AS (SELECT DISTINCT * FROM stores),
per AS (SELECT storeid, sum(revenue) AS r, sum(qtysold) AS q FROM s GROUP BY storeid),
j AS (SELECT st.region, st.storeid, st.storename, CAST(per.r AS DECIMAL(20,2)) AS total_revenue,
             CAST(per.q AS BIGINT) AS total_quantity
      FROM per JOIN st ON per.storeid = st.storeid),
r AS (SELECT *, row_number() OVER (PARTITION BY region ORDER BY total_revenue DESC NULLS LAST, storeid,
                                   storename NULLS LAST) AS rank FROM j)
SELECT region, CAST(rank AS INTEGER) AS rank, storeid, storename, total_revenue, total_quantity
FROM r WHERE rank <= 10
"""

GROSS_PROFIT_BY_CATEGORY_SQL = f"""
WITH {CALENDAR_FLAGS_CTE}, s AS (SELECT DISTINCT * FROM sales_extract),
p AS (SELECT DISTINCT * FROM products),
g AS (SELECT cal.year, cal.month, p.category, CAST(sum(s.revenue) AS DECIMAL(20,2)) AS total_revenue,
             CAST(sum(s.qtysold * p.costprice) AS DECIMAL(22,2)) AS total_cost
      FROM s JOIN cal ON s.dateid = cal.dateid JOIN p ON s.productid = p.productid
      GROUP BY cal.year, cal.month, p.category)
SELECT year, month, category, total_revenue, total_cost,
       CAST(total_revenue - total_cost AS DECIMAL(22,2)) AS gross_profit
FROM g
"""

CATEGORY_SHARE_BY_REGION_SQL = """
WITH s AS (SELECT DISTINCT * FROM sales_extract), st AS (SELECT DISTINCT * FROM stores),
p AS (SELECT DISTINCT * FROM products),
mix AS (SELECT st.region, p.category, CAST(sum(s.revenue) AS DECIMAL(20,2)) AS revenue
        FROM s JOIN st ON s.storeid = st.storeid JOIN p ON s.productid = p.productid
        GROUP BY st.region, p.category),
w AS (SELECT *, sum(revenue) OVER (PARTITION BY region) AS allrev FROM mix)
SELECT region, category, revenue,
       CASE WHEN revenue IS NOT NULL AND allrev <> 0
            THEN CAST(revenue AS DOUBLE) / CAST(allrev AS DOUBLE) END AS share
FROM w
"""

REGION_REVENUE_SHARE_SQL = f"""
WITH sbr AS ({SALES_BY_REGION_SQL}), t AS (SELECT sum(total_revenue) AS allrev FROM sbr)
SELECT region, total_revenue,
       CASE WHEN total_revenue IS NOT NULL AND allrev <> 0
            THEN CAST(total_revenue AS DOUBLE) / CAST(allrev AS DOUBLE) END AS share
FROM sbr, t
"""
