import pytest

from tessera.plans import sales, sales_sql
from tests.conftest import assert_same, sf_dir

CASES = [
    (sales.persona_revenue, sales_sql.PERSONA_REVENUE_SQL),
    (sales.persona_segments, sales_sql.PERSONA_SEGMENTS_SQL),
    (sales.segment_summary, sales_sql.SEGMENT_SUMMARY_SQL),
    (sales.persona_level_segments, sales_sql.PERSONA_LEVEL_SEGMENTS_SQL),
    (sales.persona_lookup, sales_sql.PERSONA_LOOKUP_SQL),
    (sales.sales_breakdowns, sales_sql.SALES_BREAKDOWNS_SQL),
    (sales.level_frequencies, sales_sql.LEVEL_FREQUENCIES_SQL),
    (sales.sales_ingest, sales_sql.SALES_INGEST_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_matches_sql(spark, fn, sql, sf):
    d = sf_dir(sf)
    assert_same(fn(spark, d), sql, d)


def test_mean_of_means(spark, tmp_path):
    # Made-up sales: three at age 19 priced 10, one at age 20 priced 40.
    import pyarrow as pa
    import pyarrow.parquet as pq
    import datetime as dt

    t = dt.datetime(2024, 1, 1)
    rows = [(i, 1, p, "ios", "male", "usa", a, t, t) for i, (p, a) in enumerate([(10, 19), (10, 19), (10, 19), (40, 20)])]
    rows.append((3, 1, 40, "ios", "male", "usa", 20, t, t))  # replay of sale 3
    cols = ["sale_id", "buyer_id", "price", "source", "sex", "country", "age", "sold_at", "received_at"]
    tbl = pa.table({c: [r[i] for r in rows] for i, c in enumerate(cols)})
    tbl = tbl.cast(pa.schema([("sale_id", pa.int64()), ("buyer_id", pa.int64()), ("price", pa.int32()),
                              ("source", pa.string()), ("sex", pa.string()), ("country", pa.string()),
                              ("age", pa.int32()), ("sold_at", pa.timestamp("us")), ("received_at", pa.timestamp("us"))]))
    pq.write_table(tbl, str(tmp_path / "shop_sales.parquet"))
    got = sales.persona_revenue(spark, str(tmp_path)).collect()
    assert [(r.persona, r.revenue) for r in got] == [("USA_IOS_MALE_19_23", 25.0)]


def test_equal_edges_fail(spark, tmp_path):
    import pyarrow as pa
    import pyarrow.parquet as pq
    import datetime as dt

    t = dt.datetime(2024, 1, 1)
    n = 8
    tbl = pa.table({
        "sale_id": pa.array(range(n), pa.int64()), "buyer_id": pa.array([1] * n, pa.int64()),
        "price": pa.array([10] * n, pa.int32()), "source": ["ios"] * n, "sex": ["male"] * n,
        "country": ["usa"] * n, "age": pa.array(list(range(20, 20 + n)), pa.int32()),
        "sold_at": pa.array([t] * n, pa.timestamp("us")), "received_at": pa.array([t] * n, pa.timestamp("us")),
    })
    pq.write_table(tbl, str(tmp_path / "shop_sales.parquet"))
    with pytest.raises(ValueError):
        sales.persona_segments(spark, str(tmp_path)).collect()


def test_sample_is_reproducible(spark):
    d = sf_dir()
    a = sorted(r.sale_id for r in sales.sale_sample(spark, d, n=50, seed=3).collect())
    b = sorted(r.sale_id for r in sales.sale_sample(spark, d, n=50, seed=3).collect())
    c = sorted(r.sale_id for r in sales.sale_sample(spark, d, n=50, seed=4).collect())
    assert a == b and a != c and len(set(a)) == 50
