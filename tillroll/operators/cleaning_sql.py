"""Expected-result SQL (DuckDB dialect) for the cleaning operators, over tables registered
under their raw names. Tests run it and compare with the Spark jobs."""

# Strict parse of the calendar's date text: yyyy-M-d, real days only.
PARSED_DATE = (r"CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') "
               r"THEN try_strptime(date, '%Y-%m-%d')::DATE END")

# Stripping of any Unicode white space at both ends of a text.
STRIP_WS = r"regexp_replace({}, '^[\t\n\x0B\f\r\x{{85}}\p{{Z}}]+|[\t\n\x0B\f\r\x{{85}}\p{{Z}}]+$', '', 'g')"

# Incoming sales lines with the date text made an integer and a validity flag.
SALES_BATCH_TYPED_CTE = rf"""
b_strip AS (SELECT *, {STRIP_WS.format('dateid')} AS _s FROM sales_batch),
b_flag AS (SELECT *, (_s IS NULL OR _s = '' OR lower(_s) = 'nan') AS _missing,
                  regexp_full_match(coalesce(_s, ''), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') AS _numeric,
                  regexp_extract(coalesce(_s, ''), '^([+-]?)', 1) AS _sign,
                  regexp_extract(coalesce(_s, ''), '^[+-]?([0-9]*)', 1) AS _digits FROM b_strip),
b_val AS (SELECT *, CASE WHEN NOT _missing AND _numeric
                         THEN TRY_CAST(_sign || CASE WHEN _digits = '' THEN '0' ELSE _digits END AS BIGINT)
                    END AS _value FROM b_flag),
batch_typed AS (SELECT salesid, _value AS dateid, productid, storeid, qtysold, revenue, batch_id,
                       batch_line, (_missing OR (_numeric AND _value IS NOT NULL)) AS valid FROM b_val)"""

STANDARDIZED_SQL = """
SELECT st.storeid, st.storename, st.region, lk.standardcity AS city
FROM stores st LEFT JOIN cities_lookup lk ON st.city IS NOT DISTINCT FROM lk.rawcity
"""

STANDARDIZE_CITY_SQL = STANDARDIZED_SQL

UNMAPPED_CITIES_SQL = f"""
SELECT storeid, storename, region FROM ({STANDARDIZED_SQL}) s WHERE city IS NULL
"""

PARSE_DATES_SQL = f"SELECT dateid, {PARSED_DATE} AS date FROM calendar"

INVALID_DATES_SQL = f"SELECT dateid, date AS date_text FROM calendar WHERE {PARSED_DATE} IS NULL"

ISO_WEEK_SQL = f"SELECT dateid, weekofyear({PARSED_DATE})::INTEGER AS weeknumber FROM calendar"

IS_WEEKEND_SQL = (f"SELECT dateid, coalesce(dayofweek({PARSED_DATE}) IN (0, 6), false) AS isweekend "
                  "FROM calendar")

DATEID_TO_INT_SQL = f"WITH {SALES_BATCH_TYPED_CTE} SELECT batch_line, dateid, valid FROM batch_typed"
