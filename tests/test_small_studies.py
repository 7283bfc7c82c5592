import numpy as np
import pytest

from tessera.plans import districts, loans, loans_sql, reviews, reviews_sql
from tests.conftest import assert_same, sf_dir

CASES = [
    (loans.rare_analysis, loans_sql.RARE_ANALYSIS_SQL),
    (loans.rare_encode, loans_sql.RARE_ENCODE_SQL),
    (reviews.review_date_features, reviews_sql.REVIEW_DATE_FEATURES_SQL),
    (reviews.comment_text_features, reviews_sql.COMMENT_TEXT_FEATURES_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_matches_sql(spark, fn, sql, sf):
    d = sf_dir(sf)
    assert_same(fn(spark, d), sql, d)


def test_kmeans_is_a_fixed_point(spark):
    d = sf_dir("sf0.01")
    labels = {r.district: r.cluster for r in districts.district_kmeans(spark, d, 4).collect()}
    pdf = districts.read_table(spark, d, "districts").toPandas()
    x = pdf[districts.FEATURES].astype(float)
    span = (x.max() - x.min()).replace(0, 1)
    z = ((x - x.min()) / span).to_numpy()
    lab = np.array([labels[n] for n in pdf.district])
    assert set(lab) == {1, 2, 3, 4}
    centres = {c: z[lab == c].mean(axis=0) for c in set(lab)}
    for row, c in zip(z, lab):
        own = np.sum((row - centres[c]) ** 2)
        assert all(own <= np.sum((row - m) ** 2) + 1e-9 for m in centres.values())


def test_cluster_profile_counts(spark):
    d = sf_dir("sf0.01")
    rows = districts.cluster_profile(spark, d).collect()
    n = districts.read_table(spark, d, "districts").count()
    assert sum(r["count"] for r in rows if r.column_name == "murder") == n


def test_knee_of_a_bent_curve():
    assert districts.knee([1, 2, 3, 4, 5, 6], [100, 40, 20, 15, 12, 10]) == 3
