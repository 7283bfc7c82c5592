import numpy as np
import pytest

from tessera.operators import relational
from tessera.plans import clinical
from tests.conftest import sf_dir


def test_small_operations(spark):
    pts = clinical.clean_patients(spark, sf_dir("sf0.001")).cache()
    assert relational.uppercase_names(pts).columns[0] == "PATIENT_ID"
    flagged = relational.outlier_rows(pts, "insulin")
    kept = relational.exclude_keys(pts, flagged, "patient_id")
    assert kept.count() + flagged.count() == pts.count()
    assert relational.rows_with_nulls(pts).count() == pts.count() - pts.na.drop().count()
    a = [r.patient_id for r in relational.shuffle_rows(pts, "patient_id", 3).collect()]
    b = [r.patient_id for r in relational.shuffle_rows(pts.repartition(7), "patient_id", 3).collect()]
    assert a == b and sorted(a) == sorted(r.patient_id for r in pts.collect())
    srt = [r.glucose for r in relational.sort_rows(pts, "glucose", "patient_id", ascending=False).collect()]
    known = [g for g in srt if g is not None]
    assert known == sorted(known, reverse=True) and all(g is None for g in srt[len(known):])


def test_pairwise_trends(spark):
    pts = clinical.complete_patients(spark, sf_dir("sf0.001"))
    rows = relational.pairwise_trends(pts, [("glucose", "insulin")], "outcome").collect()
    pdf = pts.toPandas()
    for r in rows:
        sub = pdf[pdf.outcome == r.outcome]
        slope, icpt = np.polyfit(sub.glucose.astype(float), sub.insulin.astype(float), 1)
        assert np.isclose(r.slope, slope) and np.isclose(r.intercept, icpt)


def test_uppercase_collision(spark):
    df = spark.createDataFrame([(1, 2)], "a int, A2 int").toDF("a", "A")
    with pytest.raises(ValueError):
        relational.uppercase_names(df)
