"""Ready-to-run jobs over a folder of input tables.

Each function takes a :class:`SparkSession` and the folder holding the
input tables (see :mod:`behaviorhour.catalog`) and returns a DataFrame.
Jobs that write get fresh output folders under the session's checkpoint
directory and fresh catalog table names, so runs never collide.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from behaviorhour.catalog import Tables
from behaviorhour.functions.times import UTC
from behaviorhour.operators import activity, audiences, audits, behavior, history, publishers, reading, reports, rollups
from behaviorhour.operators import prepare as P
from behaviorhour.plans import erasure, layout, refresh
from behaviorhour.schema import RAW_COLUMNS
from behaviorhour.sources.cells import cells_to_rows
from behaviorhour.sources.tables import key_range, read_raw_source
from behaviorhour.streaming.behavior import ReactionSinks, SessionSinks
from behaviorhour.streaming.landing import LandingSinks, run_landing_stream
from behaviorhour.workspace import fresh_dir, fresh_table_name, staged

logger = logging.getLogger(__name__)

# The account of the crawler, the busiest user.
CRAWLER = "100001"
# Seconds that a delivery may arrive after its event and still count for live visits.
LATE_BY = 7200
# Seconds from an hour's start until late deliveries no longer count.
LATE_AFTER = 10800
# The production run's scan bound: row keys below this stop key.
PRODUCTION_STOP_KEY = "1772928000000"
# A one-week key range, start inclusive and stop exclusive.
SAMPLE_RANGE = ("1772928000000", "1773532800000")
# The hour starting 2026-03-05 12:00:00 UTC.
SAMPLE_HOUR_KEY = 1772712000
# The hours from 2026-03-05 00:00 up to 2026-03-12 00:00 UTC.
SAMPLE_WEEK = (1772668800, 1773273600)
# The landing table inside a data folder. As a pattern, it lets a stream read a single file as well as a folder of files.
LANDING_FILES = "{behavior_landing}.parquet"
# A zone half an hour off whole hours, where local buckets start at :30.
SAMPLE_ZONE = "Asia/Kolkata"


def _events(spark: SparkSession, data_dir: str, zone: str = UTC) -> DataFrame:
    return P.valid_events(Tables(spark, data_dir).raw(), zone)


# Scans and decoding.


def scan_behavior_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored raw row with the fixed schema."""
    return Tables(spark, data_dir).raw()


def scan_rowkey_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows whose row key lies in the sample range."""
    return key_range(Tables(spark, data_dir).raw(), *SAMPLE_RANGE)


def cells_to_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows rebuilt from the cell export."""
    return cells_to_rows(Tables(spark, data_dir).cells())


def decode_behavior_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Action flags and the malformed-code mark of every raw row."""
    decoded = P.decode_flags(Tables(spark, data_dir).raw())
    return decoded.select("rowkey", "is_publish", "is_view", "is_comment", "bad_code")


def parse_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lenient parse of every raw row's time text, in UTC."""
    return P.parse_event_time(Tables(spark, data_dir).raw()).select("rowkey", "event_time")


def assign_hour_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hour bucket key of every raw row."""
    return P.assign_hour_bucket(Tables(spark, data_dir).raw()).select("rowkey", "hour_key")


def label_day_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket start text, day and hour of every raw row's bucket."""
    keyed = P.assign_hour_bucket(Tables(spark, data_dir).raw())
    return P.label_day_hour(keyed).select("rowkey", "hour_key", "hour_start", "day_time", "hour_time")


def tag_invalid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw row's hour key and reject reason (null when valid)."""
    return P.tag_invalid_rows(Tables(spark, data_dir).raw()).select("rowkey", "hour_key", "reject_reason")


def drop_invalid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The valid events."""
    return _events(spark, data_dir)


def lookup_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """The valid events of the sample hour."""
    return P.lookup_hour(_events(spark, data_dir), SAMPLE_HOUR_KEY)


# Rollups and reports.


def user_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and hour: publishes, views, comments and total."""
    return rollups.user_hourly(_events(spark, data_dir))


def article_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per article and hour, with publishes capped at one."""
    return rollups.article_hourly(_events(spark, data_dir))


def record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid rows per user-hour and per article-hour."""
    return rollups.record_counts(_events(spark, data_dir))


def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of scanned raw rows."""
    return reports.count_rows(Tables(spark, data_dir).raw())


def distinct_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct hour keys of all raw rows."""
    return reports.distinct_hours(P.assign_hour_bucket(Tables(spark, data_dir).raw()))


def hourly_rollups_in_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both rollups with times read and labelled in the sample zone."""
    events = _events(spark, data_dir, SAMPLE_ZONE)
    return rollups.stacked_results(rollups.both_hourly_counts(events), SAMPLE_ZONE)


def daily_user_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and UTC day: summed hourly counts and active hours."""
    return rollups.daily_rollup(user_hourly(spark, data_dir), "uid")


def daily_article_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per article and UTC day: summed hourly counts and active hours."""
    return rollups.daily_rollup(article_hourly(spark, data_dir), "aid")


def active_users_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users, distinct articles and valid rows per hour."""
    return reports.active_users_per_hour(_events(spark, data_dir))


def top_articles_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top three articles of every hour by total, ties kept."""
    return reports.top_articles_per_hour(article_hourly(spark, data_dir))


def top_users_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most active users over the whole table, ties kept."""
    return reports.top_users_overall(user_hourly(spark, data_dir))


def hot_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users and articles holding at least one percent of the valid rows."""
    return reports.hot_key_report(_events(spark, data_dir))


def first_publish_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each published article's first publish hour and number of publish hours."""
    return reports.first_publish_hour(_events(spark, data_dir))


def approx_distinct_users_per_article_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users per article-hour."""
    return reports.approx_distinct_users_per_article_hour(_events(spark, data_dir))


def approx_hourly_total_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p50, p90 and p99 of user totals per hour."""
    return reports.approx_hourly_total_quantiles(user_hourly(spark, data_dir))


def publish_cap_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Article-hours whose publishes the one-per-hour cap reduced."""
    return reports.publish_cap_effect(_events(spark, data_dir))


def rollup_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour, the user and article rollups' sums side by side."""
    return reports.rollup_reconciliation(_events(spark, data_dir))


def reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows counted by validation outcome."""
    return reports.reject_summary(Tables(spark, data_dir).raw())


def scan_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row summary of what a refresh scans and produces."""
    raw = Tables(spark, data_dir).raw()
    return reports.scan_summary(raw, P.valid_events(raw))


def duplicate_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid actions stored under more than one row key."""
    valid = P.valid_raw_rows(Tables(spark, data_dir).raw()).select(*RAW_COLUMNS)
    return reports.duplicate_event_report(valid)


def find_malformed_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed deliveries with malformed code cells, cell by cell."""
    return audits.find_malformed_codes(Tables(spark, data_dir).landing())


def cell_version_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reader cells of the cell export with several versions."""
    return audits.cell_version_audit(Tables(spark, data_dir).cells())


def late_row_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event hour, landed deliveries and late ones."""
    return audits.late_row_report(Tables(spark, data_dir).landing())


def check_result_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the current result tables that break their laws."""
    t = Tables(spark, data_dir)
    return audits.check_result_tables(t.prior_users(), t.prior_articles())


def refresh_diff_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """User-hours that a refresh would change, add or remove."""
    return audits.refresh_diff_preview(Tables(spark, data_dir).prior_users(), user_hourly(spark, data_dir))


# Jobs that write.


def export_hourly_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both rollups written as delimited text; the lines read back."""
    base = fresh_dir(spark, "export_hourly_text")
    return refresh.export_hourly_text(Tables(spark, data_dir).raw(), f"{base}/uid_hour", f"{base}/aid_hour")


def export_delimited_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-user rollup written as delimited text; the lines read back."""
    folder = fresh_dir(spark, "export_delimited_text")
    return refresh.export_text(user_hourly(spark, data_dir), "uid", folder)


def quarantine_invalid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows split into clean and quarantined; the quarantine read back."""
    base = fresh_dir(spark, "quarantine")
    return layout.quarantine_invalid_rows(Tables(spark, data_dir).raw(), f"{base}/clean", f"{base}/quarantine")


def group_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid events written by day and hour; rows per hour read back."""
    folder = fresh_dir(spark, "events_by_hour")
    return layout.group_by_hour(_events(spark, data_dir), folder)


# Behavior over time.


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's visits, which end after 30 idle minutes."""
    return behavior.user_sessions(Tables(spark, data_dir).raw())


def publisher_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per publishing user, what others viewed and commented of the published articles."""
    return behavior.publisher_audience(_events(spark, data_dir))


def user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users by first active day, and how many come back on each later day."""
    return behavior.user_retention(_events(spark, data_dir))


def views_after_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each view with the article's latest publish before it."""
    return reading.views_after_publish(Tables(spark, data_dir).raw())


def reading_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per published article, who viewed it within a day and who then commented."""
    return reading.reading_funnel(Tables(spark, data_dir).raw())


def similar_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of articles that share at least a tenth of their readers."""
    return audiences.similar_audiences(_events(spark, data_dir))


def audience_overlap_by_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Common readers of the most viewed articles of the sample week, from stored summaries."""
    path = fresh_dir(spark, "audiences")
    audiences.store_audiences(_events(spark, data_dir), path)
    return audiences.audience_overlap(spark, path, *SAMPLE_WEEK)


def publisher_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishers scored by who comments on their articles."""
    return publishers.publisher_rank(_events(spark, data_dir))


def weighted_action_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thirty users of each hour, with the activity that each stands for."""
    return activity.weighted_action_sample(user_hourly(spark, data_dir))


def unusual_article_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours in which an article drew far more or less than usual at that time of day."""
    return activity.unusual_article_hours(_events(spark, data_dir))


def article_hour_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every state of the per-article hourly counts while deliveries arrived, kept as a catalog table."""
    name = fresh_table_name("article_hour_history")
    states = history.article_hour_history(Tables(spark, data_dir).landing())
    states.write.option("path", fresh_dir(spark, "article_hour_history")).saveAsTable(name)
    return spark.table(name)


# Streams over the landing table.


def _streamed(spark: SparkSession, data_dir: str, log: DataFrame | None = None, kind: type = LandingSinks, **kwargs) -> LandingSinks:
    """Results of the landing stream once it has taken in the whole landing table."""
    base = fresh_dir(spark, "landing_stream")
    sinks = kind(f"{base}/results", **kwargs)
    sinks.initialize(spark, log)
    run_landing_stream(spark, f"{data_dir}/{LANDING_FILES}", sinks, f"{base}/checkpoint")
    return sinks


def stream_landing_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row key's current delivery, maintained from the landing stream."""
    return _streamed(spark, data_dir).current_rows(spark)


def stream_landing_into_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw table kept current from the landing stream."""
    return _streamed(spark, data_dir, Tables(spark, data_dir).raw()).current_rows(spark).select(*RAW_COLUMNS)


def stream_user_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-user hourly table maintained from the landing stream."""
    return _streamed(spark, data_dir, rollups=True).user_hourly(spark)


def stream_article_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-article hourly table maintained from the landing stream."""
    return _streamed(spark, data_dir, rollups=True).article_hourly(spark)


def stream_validate_and_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct rejected delivery of the landing stream, with its reason."""
    return _streamed(spark, data_dir, deliveries=False, quarantine=True).rejected(spark)


def stream_late_cutoff_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-user hourly table from the stream, each hour closed two hours after it ends."""
    return _streamed(spark, data_dir, rollups=True, late_after=LATE_AFTER).user_hourly(spark)


def stream_article_late_cutoff_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The closed per-article hourly table, and where later deliveries change the capped publish."""
    closed = _streamed(spark, data_dir, rollups=True, late_after=LATE_AFTER).article_hourly(spark)
    full = _streamed(spark, data_dir, rollups=True).article_hourly(spark)
    return audits.late_publish_changes(closed, full)


def live_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's visits kept from the landing stream, open or finished."""
    return _streamed(spark, data_dir, kind=SessionSinks, late_by=LATE_BY).sessions(spark)


def stream_first_reactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes that someone else commented on within an hour, kept from the landing stream."""
    return _streamed(spark, data_dir, kind=ReactionSinks).first_reactions(spark)
