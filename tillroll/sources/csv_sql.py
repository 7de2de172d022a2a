"""Expected-result SQL (DuckDB dialect) for the CSV and table sources and sinks."""

RAW_BUNDLE_LOAD_SQL = "\nUNION ALL\n".join(
    f"SELECT '{d}' AS dataset, 'loaded' AS status, CAST(count(*) AS BIGINT) AS n_rows, {n} AS n_cols FROM {t}"
    for d, t, n in (("products", "products", 6), ("stores", "stores", 4),
                    ("cities_lookup", "cities_lookup", 2), ("calendar", "calendar", 7),
                    ("sales", "sales_extract", 6)))
