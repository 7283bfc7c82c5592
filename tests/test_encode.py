from pyspark.sql import functions as F

from tessera.operators import encode


def test_many_levels_get_the_same_codes_as_few(spark):
    fitted = spark.range(60_000).select((F.col("id") % 3).cast("string").alias("few"), F.concat(F.lit("é"), "id").alias("many"))
    rows = [("0", "é7"), ("2", "é59999"), (None, None), ("9", "unseen"), ("1", "é0"), ("1", "é0")]
    got = encode.with_ordinal_codes(spark.createDataFrame(rows, "few string, many string"), fitted, ["few", "many"])
    place = {level: i for i, level in enumerate(sorted(f"é{i}" for i in range(60_000)))}
    want = [({"0": 0, "1": 1, "2": 2}.get(few), place.get(many)) for few, many in rows]
    assert got.columns == ["few", "many"]
    assert sorted(map(str, got.collect())) == sorted(f"Row(few={few}, many={many})" for few, many in want)


def test_codes_do_not_depend_on_how_they_are_found(spark):
    df = spark.createDataFrame([("b", "x"), ("a", None), (None, "y"), ("b", "x"), ("B", "")], "one string, two string")
    by_map, by_join = (encode.with_ordinal_codes(df, df, ["one", "two"], most=most) for most in (10, 0))
    assert sorted(map(str, by_map.collect())) == sorted(map(str, by_join.collect()))
    assert encode.with_ordinal_codes(df.limit(0), df.limit(0), ["one"], most=0).count() == 0


def test_columns_with_too_many_levels_are_left_out(spark):
    df = spark.createDataFrame([("a", "x"), ("b", "x"), ("c", None)], "one string, two string")
    assert encode.sorted_levels(df, ["one", "two"], most=2) == {"two": ["x"]}
