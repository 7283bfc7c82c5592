import uuid

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tessera.functions.text import fold
from tessera.plans.reviews import parse_review_time
from tessera.session import job_dir
from tessera.sources.tables import read_table, table_path
from tessera.streaming import jobs
from tests.conftest import sf_dir


def _arrivals(tmp_path, name, order_col, parts):
    """Split a small table into files in arrival order, as a feed would deliver them."""
    tbl = pq.read_table(table_path(sf_dir("sf0.001"), name)).sort_by(order_col)
    src = tmp_path / name
    src.mkdir()
    n = tbl.num_rows
    files = []
    for i in range(parts):
        piece = tbl.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        files.append((src / f"part-{i:03d}.parquet", piece))
    return src, files, tbl


def test_daily_sales_survives_restart(spark, tmp_path):
    src, files, _ = _arrivals(tmp_path, "shop_sales", "received_at", 4)
    root = job_dir(spark, f"test_stream/{uuid.uuid4().hex}")
    for path, piece in files[:2]:
        pq.write_table(piece, str(path))
    jobs.run_daily_sales(spark, str(src), root, max_files=1)
    for path, piece in files[2:]:
        pq.write_table(piece, str(path))
    # a replayed file of sales already counted
    pq.write_table(files[0][1], str(src / "part-900.parquet"))
    got = jobs.run_daily_sales(spark, str(src), root, max_files=1)
    again = jobs.run_daily_sales(spark, str(src), root, max_files=1)
    sales = read_table(spark, sf_dir("sf0.001"), "shop_sales").dropDuplicates(["sale_id"])
    exp = sales.groupBy(F.to_date("sold_at").alias("sale_date"), fold(F.col("country")).alias("country")).agg(
        F.count(F.lit(1)).alias("sales"), F.coalesce(F.sum(F.col("price").cast("long")), F.lit(0)).alias("revenue")
    )
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, exp.collect()), key=str)
    assert again.count() == got.count()


def test_course_stats_by_batches(spark, tmp_path):
    src, files, _ = _arrivals(tmp_path, "course_reviews", "review_id", 3)
    for path, piece in files:
        pq.write_table(piece, str(path))
    root = job_dir(spark, f"test_stream/{uuid.uuid4().hex}")
    got = {r.course_id: r for r in jobs.run_course_stats(spark, str(src), root, max_files=1).collect()}
    rev = read_table(spark, sf_dir("sf0.001"), "course_reviews")
    exp = rev.groupBy("course_id").agg(F.count(F.lit(1)).alias("n"), F.sum("questions_asked").alias("q")).collect()
    assert {r.course_id: (r.n, r.q) for r in exp} == {k: (v.reviews, v.questions) for k, v in got.items()}


def test_stream_results_match_sql(spark):
    from tessera.streaming import jobs_sql
    from tests.conftest import assert_same

    for sf in ("sf0.01", "odd"):
        d = sf_dir(sf)
        assert_same(jobs.sales_stream_daily(spark, d), jobs_sql.SALES_STREAM_DAILY_SQL, d)
        assert_same(jobs.course_review_stream(spark, d), jobs_sql.COURSE_REVIEW_STREAM_SQL, d)


def _daily(spark):
    sales = read_table(spark, sf_dir("sf0.001"), "shop_sales").dropDuplicates(["sale_id"])
    exp = sales.groupBy(F.to_date("sold_at").alias("sale_date"), fold(F.col("country")).alias("country")).agg(
        F.count(F.lit(1)).alias("sales"), F.coalesce(F.sum(F.col("price").cast("long")), F.lit(0)).alias("revenue")
    )
    return sorted(map(tuple, exp.collect()), key=str)


def test_daily_sales_newest_first_and_with_a_stop_while_writing(spark, tmp_path, monkeypatch):
    src, files, _ = _arrivals(tmp_path, "shop_sales", "sold_at", 4)
    root = job_dir(spark, f"test_stream/{uuid.uuid4().hex}")
    for number, (path, piece) in enumerate(reversed(files)):
        pq.write_table(piece, str(path))
        if number == 2:
            with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped here"):
                patch.setattr(jobs.sink.store, "write_marker", _stop)
                jobs.run_daily_sales(spark, str(src), root)
        got = jobs.run_daily_sales(spark, str(src), root, max_files=1)
    assert sorted(map(tuple, got.collect()), key=str) == _daily(spark)


def _stop(*_):
    raise RuntimeError("stopped here")


def test_days_and_review_times_do_not_depend_on_the_session_zone(spark, tmp_path):
    src, files, _ = _arrivals(tmp_path, "shop_sales", "received_at", 1)
    pq.write_table(files[0][1], str(files[0][0]))
    times = spark.createDataFrame([("2024-03-10 02:30:00",), ("2024-03-10",), ("2024-13-10",), ("10.03.2024",), (None,)], "t string")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = jobs.run_daily_sales(spark, str(src), job_dir(spark, f"test_stream/{uuid.uuid4().hex}"))
        assert sorted(map(tuple, got.collect()), key=str) == _daily(spark)
        parsed = [r[0] for r in times.select(parse_review_time(F.col("t")).cast("string")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert parsed == ["2024-03-10 02:30:00", "2024-03-10 00:00:00", None, None, None]
