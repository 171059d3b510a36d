"""Physical plans: no Python in the hot path, one shuffle per rollup, pushed-down scans."""

from behaviorhour import queries
from behaviorhour.operators import prepare as P
from behaviorhour.operators import reports, rollups
from behaviorhour.sources import key_range, read_raw, table_path


def plan_of(df):
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")


def _raw(spark, small_dir):
    return read_raw(spark, table_path(small_dir, "behavior_log"))


def test_rollups_run_without_python_and_with_one_shuffle(spark, small_dir):
    events = P.valid_events(_raw(spark, small_dir))
    plan = plan_of(rollups.stacked_results(rollups.both_hourly_counts(events)))
    assert "Python" not in plan
    assert plan.count("Exchange hashpartitioning") == 1


def test_key_range_and_id_checks_reach_the_scan(spark, small_dir):
    raw = key_range(_raw(spark, small_dir), "1772928000000", "1773532800000")
    plan = plan_of(P.valid_events(raw).select("uid", "hour_key"))
    assert "GreaterThanOrEqual(rowkey,1772928000000)" in plan
    assert "LessThan(rowkey,1773532800000)" in plan
    assert "IsNotNull(uid)" in plan and "IsNotNull(aid)" in plan


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = plan_of(reports.hot_key_report(P.valid_events(_raw(spark, small_dir))))
    assert "ReadSchema: struct<uid:string,aid:string,behavior_time:string>" in plan


def test_hot_hour_is_limited_before_the_shuffle(spark, small_dir):
    articles = rollups.article_hourly(P.valid_events(_raw(spark, small_dir)))
    logical = reports.top_articles_per_hour(articles)._jdf.queryExecution().optimizedPlan().toString()
    assert "WindowGroupLimit" in logical


def test_ready_made_jobs_shuffle_only_for_their_result(spark, small_dir):
    assert plan_of(queries.user_hourly(spark, small_dir)).count("Exchange") == 1
    counted = plan_of(queries.count_rows(spark, small_dir))
    assert counted.count("Exchange") == 1 and "RoundRobin" not in counted
