"""Expected-result SQL (DuckDB dialect) for the exploratory distribution tables."""

REVENUE_BY_CITY_SQL = """
SELECT st.city, CAST(coalesce(sum(s.revenue), 0) AS DECIMAL(20,2)) AS revenue
FROM sales_extract s JOIN stores st ON s.storeid = st.storeid
WHERE st.city IS NOT NULL GROUP BY st.city ORDER BY revenue DESC, st.city
"""

REVENUE_BY_MONTH_SQL = """
SELECT c.month, CAST(coalesce(sum(s.revenue), 0) AS DECIMAL(20,2)) AS revenue
FROM sales_extract s JOIN calendar c ON s.dateid = c.dateid
WHERE c.month IS NOT NULL GROUP BY c.month ORDER BY c.month
"""

REVENUE_HISTOGRAM_SQL = """
WITH v AS (SELECT CAST(revenue * 100 AS BIGINT) AS x FROM sales_extract WHERE revenue IS NOT NULL),
mm AS (SELECT min(x) AS lo0, max(x) AS hi0 FROM v),
b AS (SELECT CASE WHEN lo0 = hi0 THEN lo0 - 50 ELSE lo0 END AS lo,
             CASE WHEN lo0 = hi0 THEN hi0 + 50 ELSE hi0 END AS hi FROM mm WHERE lo0 IS NOT NULL),
c AS (SELECT least(30, (30 * (x - lo)) // (hi - lo) + 1) AS bin, count(*) AS n FROM v, b GROUP BY 1),
g AS (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 31))
SELECT g.bin,
       CAST(lo AS DOUBLE) / 100 + (g.bin - 1) * (CAST(hi AS DOUBLE) / 100 - CAST(lo AS DOUBLE) / 100) / 30.0
         AS bin_start,
       CAST(lo AS DOUBLE) / 100 + g.bin * (CAST(hi AS DOUBLE) / 100 - CAST(lo AS DOUBLE) / 100) / 30.0
         AS bin_end,
       CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM g CROSS JOIN b LEFT JOIN c ON g.bin = c.bin ORDER BY g.bin
"""

_QUARTILES = """
q AS (SELECT quantile_cont(qtysold, 0.25) AS q1, quantile_cont(qtysold, 0.5) AS med,
             quantile_cont(qtysold, 0.75) AS q3, count(qtysold) AS n FROM sales_extract),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo_f, q3 + 1.5 * (q3 - q1) AS hi_f FROM q WHERE n > 0)"""

QUANTITY_BOXPLOT_SQL = f"""
WITH {_QUARTILES}
SELECT CAST(q1 AS DOUBLE) AS q1, CAST(med AS DOUBLE) AS median, CAST(q3 AS DOUBLE) AS q3,
       (SELECT min(qtysold) FROM sales_extract WHERE qtysold BETWEEN lo_f AND hi_f) AS lower_whisker,
       (SELECT max(qtysold) FROM sales_extract WHERE qtysold BETWEEN lo_f AND hi_f) AS upper_whisker,
       (SELECT CAST(count(*) AS BIGINT) FROM sales_extract WHERE qtysold < lo_f OR qtysold > hi_f)
         AS n_outliers
FROM f
"""

QUANTITY_OUTLIER_ROWS_SQL = f"""
WITH {_QUARTILES}
SELECT s.* FROM sales_extract s, f WHERE s.qtysold < f.lo_f OR s.qtysold > f.hi_f
"""

TOP_PRODUCTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, productid) AS INTEGER) AS rank, productid, revenue
FROM (SELECT productid, CAST(coalesce(sum(revenue), 0) AS DECIMAL(20,2)) AS revenue
      FROM sales_extract WHERE productid IS NOT NULL GROUP BY productid) t
ORDER BY revenue DESC, productid LIMIT 10
"""
