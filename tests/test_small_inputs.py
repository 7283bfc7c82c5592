"""Results that small hand-made or held-out cases decide."""

import math

from pyspark.sql import functions as F
from tessera.plans import churn, clinical, districts, leaderboards
from tessera.sources.tables import read_table, table_path
from tests.conftest import sf_dir


def test_elbow_places_every_district_at_the_knee(spark):
    rows = districts.kmeans_elbow(spark, sf_dir("sf0.001"), k_max=6).collect()
    knee = [r for r in rows if r["knee"]]
    assert {r["k"] for r in rows} == set(range(1, 7)) and len({r["district"] for r in knee}) == len(knee) > 1
    assert len({r["cluster"] for r in knee}) == knee[0]["k"] and all(r["district"] is None for r in rows if not r["knee"])


def test_survival_forest_beats_the_majority(spark):
    scored = leaderboards.survival_model(spark, sf_dir("sf0.01"))
    right, survived = scored.agg(F.avg((F.col("prediction") == F.col("survived")).cast("int")), F.avg("survived")).first()
    assert right >= max(survived, 1 - survived) and scored.filter("probability between 0 and 1").count() == scored.count()


def test_density_of_equal_charges_is_null(spark, tmp_path):
    flat = F.when(F.col("churn") == "Yes", 50.0).otherwise(F.col("monthly_charges"))
    read_table(spark, sf_dir("sf0.001"), "subscribers").withColumn("monthly_charges", flat).write.parquet(table_path(str(tmp_path), "subscribers"))
    found = churn.charges_density(spark, str(tmp_path)).groupBy("churn").agg(F.count("*").alias("n"), F.count("density").alias("known"))
    assert {r["churn"]: (r["n"], r["known"]) for r in found.collect()} == {"Yes": (200, 0), "No": (200, 200)}


def test_a_measure_without_values_has_a_null_auc(spark, tmp_path):
    empty = F.lit(None).cast("double")
    read_table(spark, sf_dir("sf0.001"), "patients").withColumn("bmi", empty).write.parquet(table_path(str(tmp_path), "patients"))
    found = {r["column_name"]: (r["positives"], r["negatives"], r["auc"]) for r in clinical.marker_auc(spark, str(tmp_path)).collect()}
    assert sorted(found) == sorted(clinical.MEASURES) and found["bmi"] == (0, 0, None)
