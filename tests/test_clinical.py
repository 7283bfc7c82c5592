import pytest

from tessera.plans import clinical, clinical_sql
from tests.conftest import assert_same, sf_dir

CASES = [
    (clinical.patients_ingest, clinical_sql.PATIENTS_INGEST_SQL),
    (clinical.complete_patients, clinical_sql.COMPLETE_PATIENTS_SQL),
    (clinical.zero_counts, clinical_sql.ZERO_COUNTS_SQL),
    (clinical.missing_summary, clinical_sql.MISSING_SUMMARY_SQL),
    (clinical.missing_patterns, clinical_sql.MISSING_PATTERNS_SQL),
    (clinical.missing_vs_target, clinical_sql.MISSING_VS_TARGET_SQL),
    (clinical.numeric_by_outcome, clinical_sql.NUMERIC_BY_OUTCOME_SQL),
    (clinical.impute_simple, clinical_sql.IMPUTE_SIMPLE_SQL),
    (clinical.impute_by_outcome, clinical_sql.IMPUTE_BY_OUTCOME_SQL),
    (clinical.quantile_clip, clinical_sql.QUANTILE_CLIP_SQL),
    (clinical.outlier_to_median, clinical_sql.OUTLIER_TO_MEDIAN_SQL),
    (clinical.correlation_matrix, clinical_sql.CORRELATION_MATRIX_SQL),
    (clinical.screening_metrics, clinical_sql.SCREENING_METRICS_SQL),
    (clinical.histogram, clinical_sql.HISTOGRAM_SQL),
    (clinical.marker_auc, clinical_sql.MARKER_AUC_SQL),
    (clinical.roc_curve, clinical_sql.ROC_CURVE_SQL),
    (clinical.screening_report, clinical_sql.SCREENING_REPORT_SQL),
    (clinical.outcome_by_level, clinical_sql.OUTCOME_BY_LEVEL_SQL),
    (clinical.clinical_features, clinical_sql.CLINICAL_FEATURES_SQL),
    (clinical.quantile_trim, clinical_sql.QUANTILE_TRIM_SQL),
    (clinical.missing_correlation, clinical_sql.MISSING_CORRELATION_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_matches_sql(spark, fn, sql, sf):
    d = sf_dir(sf)
    assert_same(fn(spark, d), sql, d)


def test_iterative_fill_keeps_observed_values(spark):
    d = sf_dir("sf0.001")
    got = clinical.impute_iterative(spark, d, rounds=3).toPandas().set_index("patient_id").sort_index()
    raw = clinical.clean_patients(spark, d).toPandas().set_index("patient_id").sort_index()
    assert not got[clinical.MEASURES].isna().any().any()
    for c in clinical.MEASURES:
        seen = raw[c].notna()
        assert (abs(got.loc[seen, c] - raw.loc[seen, c].astype(float)) < 1e-9).all()
