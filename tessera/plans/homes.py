"""House prices: ingestion with NA as a level, sparse columns, model inputs and level reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.quantiles import exact_quantiles, quantile_table
from tessera.operators.neighbors import neighbour_fills
from tessera.operators.profile import INTEGER_TYPES, NUMERIC_TYPES, long_text, string_columns
from tessera.sources import store
from tessera.sources.tables import read_table

KEY, LABEL, SPLIT = "home_id", "sale_price", "dataset"


def homes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "homes")


def training_homes(spark: SparkSession, data_dir: str) -> DataFrame:
    return homes(spark, data_dir).where(F.col(SPLIT) == "train")


def _problem():
    c = F.col
    return (
        F.when(~c(SPLIT).isin("train", "test") | c(SPLIT).isNull(), "dataset not train or test")
        .when((c(SPLIT) == "train") & c(LABEL).isNull(), "training home without price")
        .when((c(SPLIT) == "test") & c(LABEL).isNotNull(), "test home with price")
        .when(c(LABEL) <= 0, "price not positive")
        .when(c("year_remod_add") < c("year_built"), "remodelled before built")
        .when(c("gr_liv_area") != c("first_flr_sf") + c("second_flr_sf"), "living area differs from floors")
    )


def homes_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean house table (all columns, NA kept as text) and a quarantine with reasons."""
    h = homes(spark, data_dir).withColumn("problem", _problem())
    base = store.new_version(spark, "homes_clean")
    h.where(F.col("problem").isNull()).drop("problem").write.parquet(f"{base}/clean")
    h.where(F.col("problem").isNotNull()).withColumnRenamed("problem", "reason").write.parquet(f"{base}/quarantine")
    store.write_marker(spark, f"{base}/_SUCCESS")
    clean = spark.read.schema(homes(spark, data_dir).schema).parquet(f"{base}/clean")
    return clean.select(KEY, SPLIT, "neighborhood", LABEL)


def _missing(c: str, is_string: bool):
    return F.col(c).isNull() | (F.col(c) == F.lit("NA")) if is_string else F.col(c).isNull()


def sparsest_columns(train: DataFrame, top: int = 6) -> list[tuple[str, int]]:
    kinds = {f.name: f.dataType.simpleString() == "string" for f in train.schema.fields}
    cols = [c for c in train.columns if c not in (KEY, SPLIT, LABEL)]
    row = train.agg(*[F.count_if(_missing(c, kinds[c])).alias(c) for c in cols]).first()
    ranked = sorted(((c, int(row[c])) for c in cols), key=lambda t: (-t[1], t[0]))
    return ranked[:top]


def drop_sparsest_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = [(c, n, i + 1) for i, (c, n) in enumerate(sparsest_columns(training_homes(spark, data_dir)))]
    return spark.createDataFrame(rows, "column_name string, n_missing bigint, rank int")


def model_columns(train: DataFrame) -> list[tuple[str, str]]:
    """(column, kind) of the model inputs, in table order."""
    dropped = {c for c, _ in sparsest_columns(train)}
    cands = [f for f in train.schema.fields if f.name not in (KEY, SPLIT, LABEL) and f.name not in dropped]
    strings = [f.name for f in cands if f.dataType.simpleString() == "string"]
    n = {}
    if strings:
        row = train.agg(*[F.count_distinct(c).alias(c) for c in strings]).first()
        n = {c: row[c] for c in strings}
    out = []
    for f in cands:
        if isinstance(f.dataType, NUMERIC_TYPES):
            out.append((f.name, "numeric"))
        elif f.name in n and n[f.name] < 10:
            out.append((f.name, "categorical"))
    return out


def select_model_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.createDataFrame(model_columns(training_homes(spark, data_dir)), "column_name string, kind string")


def prepare_expressions(train: DataFrame, chosen: list[tuple[str, str]]):
    """Fitted on training homes: {feature name: expression} of the model inputs."""
    from tessera.plans.clinical import mode_values

    nums = [c for c, k in chosen if k == "numeric"]
    cats = [c for c, k in chosen if k == "categorical"]
    med = quantile_table(train, nums, [0.5]) if nums else {}
    filled = {c: F.coalesce(F.col(c).cast("double"), F.lit(med[c][0.5])) for c in nums}
    stats = train.agg(
        *[F.avg(e).alias(f"m_{c}") for c, e in filled.items()], *[F.stddev_pop(e).alias(f"s_{c}") for c, e in filled.items()]
    ).first() if nums else {}
    feats = {}
    for c in nums:
        m, s = stats[f"m_{c}"], stats[f"s_{c}"]
        feats[c] = (filled[c] - F.lit(m)) / F.lit(s if s else 1.0) if m is not None else filled[c]
    if cats:
        counts = long_text(train, cats).groupBy("column", "level").count()
        rows = counts.collect()
        levels = {c: sorted(r["level"] for r in rows if r["column"] == c) for c in cats}
        modes = {}
        for c in cats:
            best = sorted(((-r["count"], r["level"]) for r in rows if r["column"] == c))
            modes[c] = best[0][1] if best else None
        for c in cats:
            v = F.coalesce(F.col(c), F.lit(modes[c]))
            for lv in levels[c]:
                feats[f"{c}_{lv}"] = F.when(v == F.lit(lv), F.lit(1.0)).otherwise(F.lit(0.0))
    return feats


def price_inputs(spark: SparkSession, data_dir: str, train: DataFrame | None = None) -> DataFrame:
    """Every home as a wide row of model inputs fitted on ``train`` (training homes by default)."""
    all_homes = homes(spark, data_dir)
    train = train if train is not None else all_homes.where(F.col(SPLIT) == "train")
    train = train.cache()
    feats = prepare_expressions(train, model_columns(train))
    return all_homes.select(KEY, SPLIT, LABEL, *[e.alias(n) for n, e in feats.items()]), list(feats)


def price_prepare(spark: SparkSession, data_dir: str) -> DataFrame:
    wide, names = price_inputs(spark, data_dir)
    arr = F.array(*[F.struct(F.lit(n).alias("feature"), F.col(f"`{n}`").alias("value")) for n in names])
    return wide.select(KEY, F.explode(arr).alias("f")).select(KEY, "f.feature", "f.value")


def frontage_by_neighborhood(spark: SparkSession, data_dir: str) -> DataFrame:
    h = homes(spark, data_dir)
    med = exact_quantiles(h, ["lot_frontage"], [0.5], by=["neighborhood"]).select(
        "neighborhood", F.col("value").alias("__m")
    )
    j = h.select(KEY, "neighborhood", "lot_frontage").join(med, "neighborhood", "left")
    return j.select(
        KEY, "neighborhood", F.coalesce("lot_frontage", "__m").alias("lot_frontage"),
        (F.col("lot_frontage").isNull() & F.col("__m").isNotNull()).alias("filled"),
    )


def homes_knn_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """A value for every missing number of a home, from the five most similar homes that have it."""
    h = homes(spark, data_dir)
    numbers = [f.name for f in h.schema.fields if isinstance(f.dataType, NUMERIC_TYPES) and f.name not in (KEY, LABEL)]
    return neighbour_fills(h, KEY, numbers)


def homes_rare_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    train = training_homes(spark, data_dir)
    cols = string_columns(train, exclude=(SPLIT,))
    n = train.count()
    long = long_text(train, cols, by=[LABEL])
    g = long.groupBy("column", "level").agg(F.count(F.lit(1)).alias("count"), F.avg(LABEL).alias("mean_price"))
    ratio = F.col("count") / F.lit(max(n, 1))
    return g.select(
        F.col("column").alias("column_name"), "level",
        F.count(F.lit(1)).over(Window.partitionBy("column")).alias("n_levels"),
        "count", ratio.alias("ratio"), "mean_price", (ratio < 0.01).alias("rare"),
    )
