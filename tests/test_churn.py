import uuid

import pyarrow.parquet as pq
import pytest

from tessera.plans import churn, churn_sql
from tessera.session import job_dir
from tessera.sources.tables import read_table, table_path
from tests.conftest import assert_same, sf_dir

CASES = [
    (churn.subscribers_upsert, churn_sql.SUBSCRIBERS_UPSERT_SQL),
    (churn.churn_prepare, churn_sql.CHURN_PREPARE_SQL),
    (churn.churn_encode, churn_sql.CHURN_ENCODE_SQL),
    (churn.churn_crosstab, churn_sql.CHURN_CROSSTAB_SQL),
    (churn.scale_compare, churn_sql.SCALE_COMPARE_SQL),
    (churn.churn_correlation, churn_sql.CHURN_CORRELATION_SQL),
    (churn.churn_one_hot, churn_sql.CHURN_ONE_HOT_SQL),
    (churn.charges_density, churn_sql.CHARGES_DENSITY_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_matches_sql(spark, fn, sql, sf):
    d = sf_dir(sf)
    assert_same(fn(spark, d), sql, d)


def test_merge_takes_files_in_any_order(spark, tmp_path):
    feed = pq.read_table(table_path(sf_dir("sf0.001"), "subscribers")).sort_by([("updated_at", "descending")])
    source, root = tmp_path / "subscribers", job_dir(spark, f"test_upsert/{uuid.uuid4().hex}")
    source.mkdir()
    cuts = [i * feed.num_rows // 4 for i in range(5)]
    newest = sorted(map(tuple, churn.latest_versions(read_table(spark, sf_dir("sf0.001"), "subscribers")).collect()))
    for number, (a, b) in enumerate(zip(cuts, cuts[1:])):
        pq.write_table(feed.slice(a, b - a), source / f"part-{9 - number}.parquet")
        got = churn.merge_feed(spark, str(source), root, max_files=1)
    assert sorted(map(tuple, got.collect())) == newest
    assert churn.merge_feed(spark, str(source), root).count() == len(newest)


def test_density_integrates_to_one(spark):
    rows = churn.charges_density(spark, sf_dir("sf0.01")).collect()
    for cls in {r.churn for r in rows}:
        pts = sorted((r.x, r.density) for r in rows if r.churn == cls)
        area = sum((b[0] - a[0]) * (a[1] + b[1]) / 2 for a, b in zip(pts, pts[1:]))
        assert 0.85 < area < 1.05
