import numpy as np
from pyspark.sql import functions as F
from tessera.plans.leaderboards import price_adaboost
from tests.conftest import sf_dir


def test_boosted_prices_beat_the_mean(spark):
    found = price_adaboost(spark, sf_dir("sf0.001"), rounds=12).cache()
    train, held = found.where("split = 'train'"), found.where("split = 'validation'")
    low, high = train.agg(F.min("sale_price"), F.max("sale_price")).first()
    assert found.where(~F.col("predicted_price").between(low, high)).isEmpty() and found.where("split = 'test' AND sale_price IS NOT NULL").isEmpty()
    assert held.count() == -(-(train.count() + held.count()) // 5)
    error, spread = held.agg(F.sqrt(F.avg(F.pow(F.col("predicted_price") - F.col("sale_price"), 2))), F.stddev_pop("sale_price")).first()
    assert error < spread
