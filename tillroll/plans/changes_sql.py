"""Expected-result SQL (DuckDB dialect) for the loads in :mod:`tillroll.plans.changes`."""

from tillroll.operators.cleaning_sql import PARSED_DATE, SALES_BATCH_TYPED_CTE
from tillroll.schemas import SALES_COLUMNS, STAR_SCHEMA

SALES = ", ".join(SALES_COLUMNS)
COLUMNS = list(dict.fromkeys(c for spec in STAR_SCHEMA.values() for c in spec.columns))


def star_union(source: str, more: str = "") -> str:
    """All rows of the relations ``source.format(table)`` under each other."""
    return " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, {more}" + ", ".join(c if c in spec.columns else f"NULL AS {c}" for c in COLUMNS)
        + f" FROM {source.format(t)}" for t, spec in STAR_SCHEMA.items())


def cleaned(products: str, stores: str, calendar: str, sales: str, lookup: str = "cities_lookup", more: str = "") -> dict[str, str]:
    """The cleaned rows of raw relations, by warehouse table; ``more`` names a further column."""
    return {
        "dimproduct": f"SELECT productid, productname, category, subcategory, costprice, saleprice{more} FROM {products}",
        "dimstore": f"SELECT storeid, storename, standardcity AS city, region{more} FROM {stores} s "
                    f"LEFT JOIN {lookup} l ON s.city IS NOT DISTINCT FROM l.rawcity",
        "dimdate": f"""SELECT dateid, {PARSED_DATE} AS date, year, quarter, month, day, weekday, CAST(weekofyear({PARSED_DATE}) AS INT) AS weeknumber,
                       coalesce(dayofweek({PARSED_DATE}) IN (0, 6), false) AS isweekend{more} FROM {calendar}""",
        "factsales": f"SELECT {SALES}{more} FROM {sales}",
    }


_OLD = cleaned("products", "stores", "calendar", "sales_extract")
_NEW = cleaned("product_changes", "store_changes", "calendar_changes", "sales_changes", more=", change_line")
_STATES = ", ".join(
    f"old_{t} AS (SELECT DISTINCT * FROM ({_OLD[t]})), new_{t} AS (SELECT * EXCLUDE (change_line) FROM ({_NEW[t]}) "
    f"QUALIFY row_number() OVER (PARTITION BY {spec.key} ORDER BY change_line DESC) = 1)" for t, spec in STAR_SCHEMA.items())
_AFTER = ", ".join(
    f"after_{t} AS (SELECT * FROM old_{t} UNION ALL SELECT * FROM new_{t} WHERE {spec.key} NOT IN (SELECT {spec.key} FROM old_{t}))"
    for t, spec in STAR_SCHEMA.items())
_ACTIONS = ", ".join(
    f"""held_{t} AS (SELECT {spec.key} AS k, count(*) AS n FROM old_{t} GROUP BY ALL),
        same_{t} AS (SELECT {spec.key} AS k FROM (SELECT * FROM old_{t} INTERSECT SELECT * FROM new_{t})),
        acted_{t} AS (SELECT *, CASE WHEN {spec.key} NOT IN (SELECT k FROM held_{t}) THEN 'inserted'
                                     WHEN {spec.key} IN (SELECT k FROM held_{t} WHERE n = 1 AND k IN (SELECT k FROM same_{t})) THEN 'unchanged'
                                     ELSE 'updated' END AS action FROM new_{t})""" for t, spec in STAR_SCHEMA.items())

INCREMENTAL_LOAD_ROWS_SQL = f"WITH {_STATES}, {_AFTER} {star_union('after_{}')}"

INCREMENTAL_LOAD_UPDATES_SQL = f"WITH {_STATES}, {_ACTIONS} {star_union('acted_{}', 'action, ')}"

FACT_COMPACTION_SQL = f"""
WITH {SALES_BATCH_TYPED_CTE},
last AS (SELECT * FROM batch_typed WHERE valid QUALIFY row_number() OVER (PARTITION BY salesid ORDER BY batch_id DESC, batch_line DESC) = 1)
SELECT {SALES} FROM (SELECT DISTINCT * FROM sales_extract) WHERE salesid NOT IN (SELECT salesid FROM last)
UNION ALL SELECT {SALES} FROM last
"""
