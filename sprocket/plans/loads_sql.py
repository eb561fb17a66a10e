"""Reference SQL (DuckDB dialect) for the loads: CSV line parsing, rejects,
per-file reports and the row counts the silver and gold loads report."""

from sprocket import schemas
from sprocket.plans.gold_sql import GOLD_CTES
from sprocket.plans.silver_sql import SILVER_CTES

# File name (last two path parts) of each extract, mapped to its table.
_SOURCE_OF = {table: source for source, table in schemas.SOURCE_FILES.items()}

_SHAPE = {
    "int": "[+-]?[0-9]+",
    "bigint": "[+-]?[0-9]+",
    "date": "[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "timestamp_ntz": r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?",
}
_DUCK_TYPE = {"int": "INTEGER", "bigint": "BIGINT", "date": "DATE", "timestamp_ntz": "TIMESTAMP"}


def _field(i: int) -> str:
    return f"string_split(line, ',')[{i + 1}]"


def _value(i: int, kind: str) -> str:
    f = _field(i)
    if kind == "string":
        return f"nullif({f}, '')"
    text = f"trim({f}, ' ')" if kind in ("int", "bigint") else f
    return f"CASE WHEN regexp_full_match({text}, '{_SHAPE[kind]}') THEN try_cast({text} AS {_DUCK_TYPE[kind]}) END"


def _reason(table: str) -> str:
    cols = schemas.BRONZE[table]
    long = " OR ".join(
        f"length({_field(i)}) > 50" for i, (_, t) in enumerate(cols) if t == "string"
    ) or "false"
    bad = " OR ".join(
        f"({_field(i)} <> '' AND ({_value(i, t)}) IS NULL)" for i, (_, t) in enumerate(cols) if t != "string"
    ) or "false"
    return (
        f"CASE WHEN len(string_split(line, ',')) <> {len(cols)} THEN 'field_count' "
        f"WHEN {long} THEN 'too_long' WHEN {bad} THEN 'conversion' END"
    )


def _lines_of(table: str) -> str:
    return (
        f"SELECT * FROM extract_lines WHERE line_no <> 1 AND line <> '' "
        f"AND (file_path = '{_SOURCE_OF[table]}' OR file_path LIKE '%/{_SOURCE_OF[table]}')"
    )


QUARANTINE_REJECTED_LINES_SQL = " UNION ALL ".join(
    f"SELECT file_path, line_no, line, reason FROM (SELECT *, {_reason(t)} AS reason FROM ({_lines_of(t)}) l) r "
    f"WHERE reason IS NOT NULL"
    for t in schemas.TABLE_ORDER
)

CSV_INGEST_SALES_LINES_SQL = (
    "SELECT file_path, line_no, "
    + ", ".join(
        f"{_value(i, t)} AS {c}" for i, (c, t) in enumerate(schemas.BRONZE["crm_sales_details"])
    )
    + f" FROM ({_lines_of('crm_sales_details')}) l WHERE ({_reason('crm_sales_details')}) IS NULL"
)

LOAD_BRONZE_SQL = " UNION ALL ".join(
    f"SELECT file_path, '{t}' AS target_table, 'ok' AS status, "
    f"count(*) FILTER (WHERE line_no <> 1 AND line <> '' AND ({_reason(t)}) IS NULL) AS rows_loaded, "
    f"count(*) FILTER (WHERE line_no <> 1 AND line <> '' AND ({_reason(t)}) IS NOT NULL) AS rows_rejected "
    f"FROM extract_lines WHERE file_path = '{_SOURCE_OF[t]}' OR file_path LIKE '%/{_SOURCE_OF[t]}' "
    f"GROUP BY file_path"
    for t in schemas.TABLE_ORDER
)

_SILVER_ALIASES = {
    "crm_cust_info": "s_cust",
    "crm_prd_info": "s_prd",
    "crm_sales_details": "s_sales",
    "erp_cust_az12": "s_demo",
    "erp_loc_a101": "s_loc",
    "erp_px_cat_g1v2": "s_cat",
}

LOAD_SILVER_SQL = f"WITH {SILVER_CTES} " + " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, 'ok' AS status, count(*) AS rows FROM {a}" for t, a in _SILVER_ALIASES.items()
)

APPEND_LOAD_SILVER_SQL = f"WITH {SILVER_CTES} " + " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, 2 * count(*) AS rows FROM {a}" for t, a in _SILVER_ALIASES.items()
)

PUBLISH_GOLD_VIEWS_SQL = f"WITH {GOLD_CTES} " + " UNION ALL ".join(
    f"SELECT '{g}' AS object_name, count(*) AS rows FROM {g}" for g in ("dim_customers", "dim_products", "fact_sales")
)

WAREHOUSE_REFRESH_SQL = f"WITH {GOLD_CTES} " + " UNION ALL ".join(
    [f"SELECT 'silver' AS layer, '{t}' AS table_name, count(*) AS rows FROM {a}" for t, a in _SILVER_ALIASES.items()]
    + [f"SELECT 'gold', '{g}', count(*) FROM {g}" for g in ("dim_customers", "dim_products", "fact_sales")]
)
