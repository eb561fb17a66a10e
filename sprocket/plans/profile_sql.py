"""Reference SQL (DuckDB dialect) for the column profile."""

from sprocket import schemas


def _text(expr: str, kind: str) -> str:
    if kind == "timestamp_ntz":
        return f"strftime({expr}, '%Y-%m-%d %H:%M:%S')"
    return f"CAST({expr} AS VARCHAR)"


COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{col}' AS column_name, count(*) AS rows, "
    f"count(*) - count({col}) AS nulls, count(DISTINCT {col}) AS distinct_values, "
    f"{_text(f'min({col})', kind)} AS min_value, {_text(f'max({col})', kind)} AS max_value FROM {table}"
    for table in schemas.TABLE_ORDER
    for col, kind in schemas.BRONZE[table]
)
