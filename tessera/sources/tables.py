"""Declared schemas of the workload's tables and a reader that applies them.

Reading with a declared schema keeps every job independent of schema
inference and fails fast when a delivered file changes type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "string": T.StringType(),
    "timestamp_ntz": T.TimestampNTZType(),
}


def _schema(spec: str) -> T.StructType:
    fields = []
    for item in spec.split(","):
        name, kind = item.split()
        fields.append(T.StructField(name, _TYPES[kind], True))
    return T.StructType(fields)


SCHEMAS: dict[str, T.StructType] = {
    "shop_sales": _schema(
        "sale_id bigint, buyer_id bigint, price int, source string, sex string, country string, "
        "age int, sold_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "prospects": _schema("prospect_id bigint, country string, source string, sex string, age int"),
    "patients": _schema(
        "patient_id bigint, pregnancies int, glucose int, blood_pressure int, skin_thickness int, "
        "insulin int, bmi double, pedigree double, age int, outcome int"
    ),
    "subscribers": _schema(
        "customer_id string, updated_at timestamp_ntz, gender string, senior_citizen int, "
        "partner string, dependents string, tenure int, phone_service string, multiple_lines string, "
        "internet_service string, online_security string, online_backup string, "
        "device_protection string, tech_support string, streaming_tv string, streaming_movies string, "
        "contract string, paperless_billing string, payment_method string, monthly_charges double, "
        "total_charges string, churn string"
    ),
    "players": _schema(
        "player_id bigint, at_bat int, hits int, hm_run int, runs int, rbi int, walks int, years int, "
        "c_at_bat int, c_hits int, c_hm_run int, c_runs int, c_rbi int, c_walks int, league string, "
        "division string, put_outs int, assists int, errors int, salary double, new_league string"
    ),
    "homes": _schema(
        "home_id bigint, dataset string, ms_sub_class int, ms_zoning string, lot_frontage double, "
        "lot_area int, alley string, neighborhood string, overall_qual int, overall_cond int, "
        "year_built int, year_remod_add int, first_flr_sf int, second_flr_sf int, gr_liv_area int, "
        "total_bsmt_sf int, garage_cars int, garage_type string, fireplace_qu string, pool_qc string, "
        "fence string, misc_feature string, mas_vnr_area double, sale_condition string, "
        "sale_price double"
    ),
    "passengers": _schema(
        "passenger_id bigint, survived int, pclass int, name string, sex string, age double, "
        "sib_sp int, parch int, ticket string, fare double, cabin string, embarked string"
    ),
    "ad_markets": _schema("market_id bigint, tv double, radio double, newspaper double, units_sold double"),
    "districts": _schema("district string, murder double, assault int, urban_pop int, rape double"),
    "course_reviews": _schema(
        "review_id bigint, course_id bigint, rating double, review_ts string, "
        "enrolled_at timestamp_ntz, progress double, questions_asked int, questions_answered int, "
        "comment string"
    ),
    "loan_applications": _schema(
        "application_id bigint, target int, name_contract_type string, code_gender string, "
        "cnt_children int, amt_income_total double, amt_credit double, name_income_type string, "
        "name_education_type string, occupation_type string, days_birth int, days_employed int"
    ),
}

TABLES: tuple[str, ...] = tuple(SCHEMAS)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


DAMAGED = "damaged_record"
NO_VALUE = "\ue000no value\ue000"  # stands for an unquoted empty field while reading, as Spark would take a quoted one for the same
# How delivered CSV files are written: quotes are doubled, texts keep their blanks and line breaks, times their microseconds.
CSV_OPTIONS = {
    "header": True, "quote": '"', "escape": '"', "lineSep": "\n", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}


def read_csv_table(spark: SparkSession, path: str, name: str, na_is_missing: bool = True) -> DataFrame:
    """Read delivered CSV files of one of the tables with its declared schema.

    Columns go by their position, whatever the header calls them. An empty field
    is missing, a quoted empty one is an empty text. A record with a value of the
    wrong type or with too few or too many fields has its text in the column
    ``damaged_record``, which is null for all others; read all columns together,
    as Spark only looks at those it needs. ``na_is_missing`` reads the text NA
    as a missing value; tables in which NA is a real text pass False.
    """
    schema = T.StructType([*SCHEMAS[name].fields, T.StructField(DAMAGED, T.StringType())])
    reader = spark.read.schema(schema).options(**CSV_OPTIONS, multiLine=True, columnNameOfCorruptRecord=DAMAGED)
    return reader.option("nullValue", "NA" if na_is_missing else NO_VALUE).csv(path)
