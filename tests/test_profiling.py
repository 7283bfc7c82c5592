import math

import pytest
from pyspark.sql import functions as F

from tessera.operators import profile
from tessera.plans import profiling, profiling_sql
from tests.conftest import assert_same, sf_dir


@pytest.mark.parametrize("fn,sql", [
    (profiling.near_constant_columns, profiling_sql.NEAR_CONSTANT_COLUMNS_SQL),
    (profiling.duplicate_rows, profiling_sql.DUPLICATE_ROWS_SQL),
    (profiling.column_profile, profiling_sql.COLUMN_PROFILE_SQL),
    (profiling.column_roles, profiling_sql.COLUMN_ROLES_SQL),
    (profiling.categorical_describe, profiling_sql.CATEGORICAL_DESCRIBE_SQL),
    (profiling.numeric_summary, profiling_sql.NUMERIC_SUMMARY_SQL),
], ids=["near_constant_columns", "duplicate_rows", "column_profile", "column_roles", "categorical_describe", "numeric_summary"])
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_matches_sql(spark, fn, sql, sf):
    d = sf_dir(sf)
    assert_same(fn(spark, d), sql, d)


def test_roles_cover_every_column(spark):
    rows = profiling.column_roles(spark, sf_dir("sf0.001")).collect()
    assert all(r.role in {"categorical", "numeric", "high_cardinality", "other"} for r in rows)
    assert len({(r.table_name, r.column_name) for r in rows}) == len(rows)


def test_column_profile_of_odd_values(spark):
    rows = [(1, 1, 0.0, "a", None), (1, 2, -0.0, "A", None), (2, None, math.nan, "a ", None), (2, 2, math.nan, "", None), (2, 2, None, None, None)]
    df = spark.createDataFrame(rows, "id long, n int, x double, t string, none timestamp_ntz")
    expected = {"id": ("bigint", 5, 0, 2), "n": ("int", 4, 1, 2), "x": ("double", 4, 1, 2), "t": ("string", 4, 1, 4), "none": ("timestamp_ntz", 0, 5, 0)}
    for table, counts in ((df, expected), (df.limit(0), {c: (kind, 0, 0, 0) for c, (kind, *_) in expected.items()})):
        found = profile.column_profile(table, "t").collect()
        assert {r.column_name: (r.data_type, r.non_null, r.nulls, r.n_distinct) for r in found} == counts
        assert len(found) == 5 and {r.n_rows for r in found} == {table.count()}


def test_column_profile_groups_on_narrow_rows(spark):
    """What a task holds for one value must not grow with the number of columns."""
    def widest(node):
        keys = node.groupingExpressions().size() if node.nodeName() == "Aggregate" else 0
        return max([keys, *(widest(node.children().apply(i)) for i in range(node.children().size()))])

    df = spark.range(3).select(*[F.col("id").alias(f"c{i}") for i in range(30)])
    assert widest(profile.column_profile(df, "t")._jdf.queryExecution().optimizedPlan()) <= 2
