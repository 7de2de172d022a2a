"""Expected-result SQL (DuckDB dialect) for the profiles of the five raw extracts."""

from tillroll.operators.cleaning_sql import STRIP_WS

# Columns of the raw extracts with their Spark type names, in table order.
RAW_COLUMNS = {
    "products": [("productid", "bigint"), ("productname", "string"), ("category", "string"),
                 ("subcategory", "string"), ("costprice", "decimal(10,2)"), ("saleprice", "decimal(10,2)")],
    "stores": [("storeid", "bigint"), ("storename", "string"), ("city", "string"), ("region", "string")],
    "cities_lookup": [("rawcity", "string"), ("standardcity", "string")],
    "calendar": [("dateid", "bigint"), ("date", "string"), ("year", "int"), ("quarter", "int"),
                 ("month", "int"), ("day", "int"), ("weekday", "string")],
    "sales_extract": [("salesid", "bigint"), ("dateid", "bigint"), ("productid", "bigint"),
                      ("storeid", "bigint"), ("qtysold", "int"), ("revenue", "decimal(10,2)")],
}


def _hidden(col: str) -> str:
    return f"{STRIP_WS.format(f'CAST({col} AS VARCHAR)')} IN ('', 'NaN', 'NULL')"


PROFILE_SHAPE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS dataset, {i + 1} AS position, '{c}' AS column_name, '{ty}' AS data_type, "
    f"CAST((SELECT count(*) FROM {t}) AS BIGINT) AS n_rows, {len(cols)} AS n_cols"
    for t, cols in RAW_COLUMNS.items() for i, (c, ty) in enumerate(cols))

PROFILE_NULLS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS dataset, '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) "
    f"AS n_null FROM {t}"
    for t, cols in RAW_COLUMNS.items() for c, _ in cols)

PROFILE_HIDDEN_NULLS_SQL = "SELECT * FROM (" + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS dataset, '{c}' AS column_name, CAST(count(*) FILTER (WHERE {_hidden(c)}) AS BIGINT) "
    f"AS n_hidden FROM {t}"
    for t, cols in RAW_COLUMNS.items() for c, _ in cols) + ") h WHERE n_hidden > 0"

PROFILE_DUPLICATES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS dataset, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS BIGINT) "
    f"AS n_duplicates FROM {t}"
    for t in RAW_COLUMNS)

_ORDER = ", ".join(f"{c} ASC NULLS FIRST" for c, _ in RAW_COLUMNS["sales_extract"])
PROFILE_HEAD_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY {_ORDER}) AS INTEGER) AS rank, *
FROM sales_extract ORDER BY {_ORDER} LIMIT 3
"""

CITY_CONSISTENCY_SQL = f"""
SELECT lower({STRIP_WS.format('city')}) AS city FROM stores WHERE city IS NOT NULL
EXCEPT
SELECT lower({STRIP_WS.format('rawcity')}) FROM cities_lookup WHERE rawcity IS NOT NULL
"""


def _scorecard(t: str, cols) -> str:
    key = cols[0][0]
    nulls = " + ".join(f"count(*) FILTER (WHERE {c} IS NULL)" for c, _ in cols)
    hidden = " + ".join(f"count(*) FILTER (WHERE {_hidden(c)})" for c, _ in cols)
    return (f"SELECT '{t}' AS dataset, CAST(count(*) AS BIGINT) AS n_rows, "
            f"CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS BIGINT) AS n_duplicates, "
            f"CAST((SELECT coalesce(sum(c), 0) FROM (SELECT {key}, count(*) AS c FROM {t} GROUP BY {key}) k "
            f"WHERE {key} IS NULL OR c > 1) AS BIGINT) AS n_key_problems, "
            f"CAST({nulls} AS BIGINT) AS n_null, CAST({hidden} AS BIGINT) AS n_hidden FROM {t}")


QUALITY_SCORECARD_SQL = "\nUNION ALL\n".join(_scorecard(t, cols) for t, cols in RAW_COLUMNS.items())
