import numpy as np
import pytest

from tessera.plans import ads, ads_sql, homes, homes_sql, passengers, passengers_sql, players, players_sql
from tests.conftest import assert_same, sf_dir

CASES = [
    (homes.homes_ingest, homes_sql.HOMES_INGEST_SQL),
    (homes.drop_sparsest_columns, homes_sql.DROP_SPARSEST_COLUMNS_SQL),
    (homes.frontage_by_neighborhood, homes_sql.FRONTAGE_BY_NEIGHBORHOOD_SQL),
    (homes.homes_rare_levels, homes_sql.HOMES_RARE_LEVELS_SQL),
    (players.players_ingest, players_sql.PLAYERS_INGEST_SQL),
    (players.salary_features, players_sql.SALARY_FEATURES_SQL),
    (players.outlier_report, players_sql.OUTLIER_REPORT_SQL),
    (players.box_statistics, players_sql.BOX_STATISTICS_SQL),
    (players.outlier_remove, players_sql.OUTLIER_REMOVE_SQL),
    (players.outlier_cap, players_sql.OUTLIER_CAP_SQL),
    (ads.ad_simple_regression, ads_sql.AD_SIMPLE_REGRESSION_SQL),
    (passengers.title_summary, passengers_sql.TITLE_SUMMARY_SQL),
    (passengers.passengers_fill_mode, passengers_sql.PASSENGERS_FILL_MODE_SQL),
    (passengers.survival_features, passengers_sql.SURVIVAL_FEATURES_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_matches_sql(spark, fn, sql, sf):
    d = sf_dir(sf)
    assert_same(fn(spark, d), sql, d)


def test_multiple_regression_normal_equations(spark):
    d = sf_dir("sf0.01")
    coef = {r.term: r.coefficient for r in ads.ad_multiple_regression(spark, d).collect()}
    pdf = ads.markets(spark, d, ads.BUDGETS).toPandas()
    X = np.column_stack([np.ones(len(pdf))] + [pdf[c] for c in ads.BUDGETS])
    beta = np.linalg.lstsq(X, pdf[ads.LABEL], rcond=None)[0]
    assert np.allclose([coef["intercept"], coef["tv"], coef["radio"], coef["newspaper"]], beta, rtol=1e-8)


def test_gradient_descent_matches_the_loop(spark):
    d = sf_dir("sf0.01")
    got = ads.ad_gradient_descent(spark, d, steps=300).orderBy("step").collect()
    pdf = ads.markets(spark, d, ["radio"]).toPandas()
    x, y = pdf.radio.to_numpy(), pdf.units_sold.to_numpy()
    b, w = 0.001, 0.001
    for row in got:
        e = b + w * x - y
        b, w = b - 0.001 * e.mean(), w - 0.001 * (e * x).mean()
        assert np.isclose(row.b, b, rtol=1e-9) and np.isclose(row.w, w, rtol=1e-9)
        assert np.isclose(row.mse, np.mean((b + w * x - y) ** 2), rtol=1e-9)


def test_pca_ratios(spark):
    rows = players.pca_variance(spark, sf_dir("sf0.01")).orderBy("component").collect()
    r = [x.ratio for x in rows]
    assert len(r) == 16 and abs(sum(r) - 1) < 1e-9 and all(a >= b - 1e-12 for a, b in zip(r, r[1:]))


def test_penalized_optimality(spark):
    d = sf_dir("sf0.01")
    got = {(r.model, r.term): r.coefficient for r in players.penalized_regression(spark, d).collect()}
    p = players.players(spark, d).where("salary IS NOT NULL").withColumns(players.category_codes())
    feats = [*players.STATS, *players.CATEGORIES]
    pdf = p.toPandas()
    X = pdf[feats].astype(float).to_numpy()
    sd = X.std(axis=0)
    Z = np.where(sd > 0, (X - X.mean(axis=0)) / np.where(sd > 0, sd, 1), 0.0)
    y = pdf.salary.to_numpy()
    n = len(y)
    w = np.array([got[("lasso", f)] for f in feats])
    r = y - Z @ w - got[("lasso", "intercept")]
    g = Z.T @ r / n
    assert np.all(np.abs(g) <= 0.1 + 1e-6)
    assert np.allclose(g[w != 0], 0.1 * np.sign(w[w != 0]), atol=1e-6)


def test_cabin_ztest_formula(spark):
    row = passengers.cabin_ztest(spark, sf_dir("sf0.01")).first()
    p1, p2 = row.s1 / row.n1, row.s2 / row.n2
    p = (row.s1 + row.s2) / (row.n1 + row.n2)
    assert np.isclose(row.z, (p1 - p2) / np.sqrt(p * (1 - p) * (1 / row.n1 + 1 / row.n2)))


def test_correlated_columns_against_pandas(spark):
    d = sf_dir("sf0.01")
    got = {r.column_name: (r.first_partner, r.corr) for r in players.correlated_columns(spark, d).collect()}
    pdf = players.players(spark, d).toPandas()
    cols = players.numeric_columns(players.players(spark, d))
    c = pdf[cols].astype(float).corr()
    exp = {}
    for j, b in enumerate(cols):
        for a in cols[:j]:
            if abs(c.loc[a, b]) > 0.9:
                exp[b] = (a, c.loc[a, b])
                break
    assert set(got) == set(exp)
    for k, (a, r) in exp.items():
        assert got[k][0] == a and np.isclose(got[k][1], r, rtol=1e-9)
