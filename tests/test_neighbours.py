import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from tessera.plans import clinical, homes, neighbours, players
from tests.conftest import sf_dir


def _patients(spark, d):
    pdf = clinical.complete_patients(spark, d).toPandas().sort_values("patient_id").reset_index(drop=True)
    x = pdf[clinical.MEASURES].astype(float).to_numpy()
    sd = x.std(axis=0)
    z = np.where(sd > 0, (x - x.mean(axis=0)) / np.where(sd > 0, sd, 1), 0.0)
    return pdf, z


def _brute(z, ids, k, exclude_self):
    d = np.sqrt(((z[:, None] - z[None]) ** 2).sum(2))
    out = []
    for i in range(len(z)):
        row = d[i].copy()
        if exclude_self:
            row[i] = np.inf
        order = np.lexsort((ids, row))[:k]
        out.append((order, row[order]))
    return out


@pytest.fixture(scope="module")
def data(spark):
    d = sf_dir("sf0.001")
    pdf, z = _patients(spark, d)
    return d, pdf, z


def test_knn_classify_matches_brute_force(spark, data):
    d, pdf, z = data
    ids = pdf.patient_id.to_numpy()
    nb = _brute(z, ids, 5, exclude_self=False)
    got = {r.patient_id: r for r in neighbours.knn_classify(spark, d).collect()}
    for i, (order, _) in enumerate(nb):
        p = pdf.outcome.to_numpy()[order].mean()
        assert np.isclose(got[ids[i]].probability, p)
        assert got[ids[i]].prediction == int(p > 0.5)


def test_lof_matches_brute_force(spark, data):
    d, pdf, z = data
    ids = pdf.patient_id.to_numpy()
    k = 20
    nb = _brute(z, ids, k, exclude_self=True)
    kdist = np.array([dist[-1] for _, dist in nb])
    lrd = np.array([1.0 / (np.mean(np.maximum(kdist[o], dist)) + 1e-10) for o, dist in nb])
    lof = np.array([np.mean(lrd[o]) / lrd[i] for i, (o, _) in enumerate(nb)])
    got = {r.patient_id: r.score for r in neighbours.lof_scores(spark, d).collect()}
    assert np.allclose([got[i] for i in ids], -lof, rtol=1e-9)


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_lof_filter_drops_the_lowest_scores(spark, sf):
    d = sf_dir(sf)
    scores = neighbours.lof_scores(spark, d).toPandas().set_index("patient_id")["score"].sort_values()
    kept = neighbours.lof_filter(spark, d).toPandas().set_index("patient_id")
    assert np.allclose(kept["threshold"], scores.iloc[3], rtol=1e-9)
    assert set(scores.index) - set(kept.index) == set(scores.index[scores < scores.iloc[3] * (1 + 1e-9)])
    assert np.allclose(kept["score"], scores[kept.index], rtol=1e-9)


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "sf0.1"])
def test_approx_recall(spark, size):
    pdf, z = _patients(spark, sf_dir(size))
    ids = pdf.patient_id.to_numpy()
    got = neighbours.approx_neighbours(spark, sf_dir(size)).toPandas()
    assert (got.patient_id != got.neighbour_id).all() and not got.duplicated(["patient_id", "neighbour_id"]).any()
    near = got.groupby("patient_id").neighbour_id.agg(set)
    assert len(near) == len(ids) and (near.map(len) == 5).all()
    found = []
    for i in range(0, len(ids), max(1, len(ids) // 500)):
        row = np.sqrt(((z - z[i]) ** 2).sum(1))
        row[i] = np.inf
        found.append(len(near[ids[i]] & set(ids[np.lexsort((ids, row))[:5]])) / 5)
    assert np.mean(found) >= 0.9


def _points(spark, x):
    return spark.createDataFrame([(i, [float(c) for c in v]) for i, v in enumerate(x)], "id long, v array<double>")


def test_salary_fill_matches_brute_force(spark):
    d = sf_dir("sf0.001")
    pdf = players.players(spark, d).toPandas()
    x = pdf[players.STATS].astype(float).to_numpy()
    sd = x.std(axis=0)
    z = np.where(sd > 0, (x - x.mean(axis=0)) / np.where(sd > 0, sd, 1), 0.0)
    paid = pdf.salary.notna().to_numpy()
    got = {r.player_id: r.estimate for r in neighbours.salary_knn_fill(spark, d).collect()}
    ids = pdf.player_id.to_numpy()
    for i in np.nonzero(~paid)[0]:
        dist = np.sqrt(((z[paid] - z[i]) ** 2).sum(1))
        order = np.lexsort((ids[paid], dist))[:5]
        assert np.isclose(got[ids[i]], pdf.salary.to_numpy()[paid][order].mean())


def _scaled_distance(x, y):
    both = ~np.isnan(x) & ~np.isnan(y)
    return np.sqrt(len(x) / both.sum() * ((x[both] - y[both]) ** 2).sum()) if both.any() else np.inf


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_missing_house_values_come_from_similar_homes(spark, size):
    pdf = homes.homes(spark, sf_dir(size)).toPandas().sort_values("home_id", ignore_index=True)
    raw = pdf.select_dtypes("number").drop(columns=["home_id", "sale_price"]).astype(float)
    x = ((raw - raw.min()) / (raw.max() - raw.min()).replace(0, 1)).to_numpy()
    got = {(r.home_id, r.column_name): r.value for r in homes.homes_knn_impute(spark, sf_dir(size)).collect()}
    lacking = np.argwhere(np.isnan(x))
    assert len(got) == len(lacking) > 0
    for i, c in lacking:
        donors = [j for j in range(len(x)) if not np.isnan(x[j, c])]
        near = sorted((round(_scaled_distance(x[i], x[j]), 12), j) for j in donors)[:5]
        assert np.isclose(got[pdf.home_id[i], raw.columns[c]], raw.iloc[[j for _, j in near], c].mean())
