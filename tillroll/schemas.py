"""Table specifications: columns, Spark types, keys, references and text limits.

The warehouse is a star schema: one fact (``factsales``) and three dimensions. Keys
are 64-bit, money is ``decimal(10,2)``, and text columns carry a maximum length in
characters that loads enforce.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    key: str
    text_limits: dict[str, int] = field(default_factory=dict)
    references: dict[str, tuple[str, str]] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    def ddl(self) -> str:
        return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in self.schema.fields)


def _struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


DIM_PRODUCT = TableSpec(
    "dimproduct",
    _struct(("productid", T.LongType()), ("productname", T.StringType()),
            ("category", T.StringType()), ("subcategory", T.StringType()),
            ("costprice", MONEY), ("saleprice", MONEY)),
    key="productid",
    # Column length limits of the product dimension, in characters.
    text_limits={"productname": 100, "category": 50, "subcategory": 50},
)

DIM_STORE = TableSpec(
    "dimstore",
    _struct(("storeid", T.LongType()), ("storename", T.StringType()),
            ("city", T.StringType()), ("region", T.StringType())),
    key="storeid",
    # Column length limits of the store dimension, in characters.
    text_limits={"storename": 100, "city": 50, "region": 50},
)

DIM_DATE = TableSpec(
    "dimdate",
    _struct(("dateid", T.LongType()), ("date", T.DateType()), ("year", T.IntegerType()),
            ("quarter", T.IntegerType()), ("month", T.IntegerType()),
            ("day", T.IntegerType()), ("weekday", T.StringType()),
            ("weeknumber", T.IntegerType()), ("isweekend", T.BooleanType())),
    key="dateid",
    # Column length limit of the date dimension, in characters.
    text_limits={"weekday": 15},
)

FACT_SALES = TableSpec(
    "factsales",
    _struct(("salesid", T.LongType()), ("dateid", T.LongType()), ("productid", T.LongType()),
            ("storeid", T.LongType()), ("qtysold", T.IntegerType()), ("revenue", MONEY)),
    key="salesid",
    references={"dateid": ("dimdate", "dateid"), "productid": ("dimproduct", "productid"),
                "storeid": ("dimstore", "storeid")},
)

STAR_SCHEMA = {s.name: s for s in (DIM_PRODUCT, DIM_STORE, DIM_DATE, FACT_SALES)}

# Rows that a load could not hold: their table, why, their key and the whole row as JSON.
REJECTED_ROWS = TableSpec(
    "rejectedrows",
    _struct(("table_name", T.StringType()), ("reason", T.StringType()), ("row_key", T.LongType()), ("content", T.StringType())),
    key="row_key",
)

WAREHOUSE_TABLES = STAR_SCHEMA | {"rejectedrows": REJECTED_ROWS}

# Raw extracts as received.
RAW_DATASETS = ("products", "stores", "cities_lookup", "calendar", "sales_extract")

SALES_COLUMNS = FACT_SALES.columns
PRODUCT_COLUMNS = DIM_PRODUCT.columns
