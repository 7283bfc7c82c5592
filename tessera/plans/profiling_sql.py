"""DuckDB statements stating what the table profiles return, generated from the declared schemas."""

from tessera.sources.tables import SCHEMAS


def _near_constant(limit: float = 0.01) -> str:
    parts = []
    for table, schema in SCHEMAS.items():
        for f in schema.fields:
            c = f.name
            parts.append(
                f"SELECT '{table}' AS table_name, '{c}' AS column_name, CAST({c} AS VARCHAR) AS level, "
                f"count(*)::BIGINT AS count, count(*) / any_value(n.n) AS ratio "
                f"FROM {table}, (SELECT count(*) AS n FROM {table}) n WHERE {c} IS NOT NULL GROUP BY {c} "
                f"HAVING (SELECT count(DISTINCT {c}) FROM {table}) = 2 AND count(*) / any_value(n.n) < {limit}"
            )
    return "\nUNION ALL\n".join(parts)


NEAR_CONSTANT_COLUMNS_SQL = _near_constant()


def _duplicates() -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t})::BIGINT AS n_rows, "
        f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t}))::BIGINT AS distinct_rows, "
        f"((SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})))::BIGINT AS duplicates"
        for t in SCHEMAS
    )


DUPLICATE_ROWS_SQL = _duplicates()


def _profile_rows() -> list[str]:
    out = []
    for t, schema in SCHEMAS.items():
        for f in schema.fields:
            c, kind = f.name, f.dataType.simpleString()
            out.append(
                f"SELECT '{t}' AS table_name, '{c}' AS column_name, '{kind}' AS data_type, count(*)::BIGINT AS n_rows, "
                f"count({c})::BIGINT AS non_null, (count(*) - count({c}))::BIGINT AS nulls, "
                f"count(DISTINCT {c})::BIGINT AS n_distinct FROM {t}"
            )
    return out


COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(_profile_rows())

COLUMN_ROLES_SQL = f"""
WITH p AS ({COLUMN_PROFILE_SQL})
SELECT table_name, column_name, n_distinct,
       CASE WHEN data_type = 'string' AND n_distinct <= 20 THEN 'categorical'
            WHEN data_type = 'string' THEN 'high_cardinality'
            WHEN data_type IN ('int', 'bigint', 'double') AND n_distinct < 10 THEN 'categorical'
            WHEN data_type IN ('int', 'bigint', 'double') THEN 'numeric'
            ELSE 'other' END AS role
FROM p
"""


def _describe_rows() -> list[str]:
    out = []
    for t, schema in SCHEMAS.items():
        for f in schema.fields:
            if f.dataType.simpleString() != "string":
                continue
            c = f.name
            out.append(
                f"SELECT '{t}' AS table_name, '{c}' AS column_name, count({c})::BIGINT AS n_values, "
                f"count(DISTINCT {c})::BIGINT AS n_unique, "
                f"(SELECT {c} FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1) AS top, "
                f"(SELECT count(*) FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1)::BIGINT AS freq "
                f"FROM {t}"
            )
    return out


CATEGORICAL_DESCRIBE_SQL = "\nUNION ALL\n".join(_describe_rows())

_PCTS = [("p05", 0.05), ("p10", 0.10), ("p25", 0.25), ("p50", 0.50), ("p75", 0.75), ("p90", 0.90), ("p95", 0.95), ("p99", 0.99)]


def _summary_rows() -> list[str]:
    out = []
    for t, schema in SCHEMAS.items():
        for i, f in enumerate(schema.fields):
            c = f.name
            if i == 0 or c in ("course_id", "buyer_id") or f.dataType.simpleString() not in ("int", "bigint", "double"):
                continue
            q = ", ".join(f"quantile_cont({c}::DOUBLE, {p}) AS {n}" for n, p in _PCTS)
            out.append(
                f"SELECT '{t}' AS table_name, '{c}' AS column_name, count({c})::BIGINT AS count, avg({c}::DOUBLE) AS mean, "
                f"stddev_samp({c}::DOUBLE) AS std, min({c})::DOUBLE AS min, max({c})::DOUBLE AS max, {q} FROM {t}"
            )
    return out


NUMERIC_SUMMARY_SQL = "\nUNION ALL\n".join(_summary_rows())
