"""DuckDB SQL that states what the read-only jobs return.

Each statement runs over the input tables registered as views under their
names (``behavior_log``, ``behavior_landing``, ``uid_hour_prior``, ...).
The tests compare the Spark jobs with these statements row for row. The
lenient time layout is the one of :mod:`behaviorhour.functions.times`,
with the look-ahead rewritten as a consumed non-digit, since DuckDB's
regular expressions have no look-ahead.
"""

# Decoded raw rows: flags, malformed mark, hour key, rollups. Shared by the
# statements below; {local_seconds} reads the wall-clock seconds in a zone and
# {bucket_start} is the bucket start's local timestamp.
DECODED_TEMPLATE = r"""
WITH {prelude} parts AS (
  SELECT *,
    regexp_extract(behavior_time,
      '^[ \t]*([0-9]{{4}})-[ \t]*([0-9]{{1,2}})-[ \t]*([0-9]{{1,2}}) [ \t]*([0-9]{{1,2}}):[ \t]*([0-9]{{1,2}}):[ \t]*([0-9]{{1,2}})(?:[^0-9]|$)',
      ['y', 'mo', 'd', 'h', 'mi', 's']) AS f
  FROM {source}
), fields AS (
  SELECT *,
    TRY_CAST(f.y AS INTEGER) AS y, TRY_CAST(f.mo AS INTEGER) AS mo, TRY_CAST(f.d AS INTEGER) AS d,
    TRY_CAST(f.h AS INTEGER) AS h, TRY_CAST(f.mi AS INTEGER) AS mi, TRY_CAST(f.s AS INTEGER) AS s
  FROM parts
), secs AS (
  SELECT *,
    CAST(date_diff('day', DATE '1970-01-01',
      CAST(make_date(y, 1, 1) + to_months(mo - 1) + to_days(d - 1) AS DATE)) AS BIGINT) * 86400
      + h * 3600 + mi * 60 + s AS event_seconds
  FROM fields
), decoded AS (
  SELECT rowkey, uid, publish_code, view_code, comment_code, aid, behavior_time, event_seconds,
    CASE WHEN regexp_full_match(publish_code, '[+-]?[0-9]+') AND TRY_CAST(publish_code AS INTEGER) = 0 THEN 1 ELSE 0 END AS is_publish,
    CASE WHEN regexp_full_match(view_code, '[+-]?[0-9]+') AND TRY_CAST(view_code AS INTEGER) = 1 THEN 1 ELSE 0 END AS is_view,
    CASE WHEN regexp_full_match(comment_code, '[+-]?[0-9]+') AND TRY_CAST(comment_code AS INTEGER) = 2 THEN 1 ELSE 0 END AS is_comment,
    (publish_code IS NOT NULL AND publish_code <> 'null' AND NOT coalesce(regexp_full_match(publish_code, '[+-]?[0-9]+') AND TRY_CAST(publish_code AS INTEGER) IS NOT NULL, false))
    OR (view_code IS NOT NULL AND view_code <> 'null' AND NOT coalesce(regexp_full_match(view_code, '[+-]?[0-9]+') AND TRY_CAST(view_code AS INTEGER) IS NOT NULL, false))
    OR (comment_code IS NOT NULL AND comment_code <> 'null' AND NOT coalesce(regexp_full_match(comment_code, '[+-]?[0-9]+') AND TRY_CAST(comment_code AS INTEGER) IS NOT NULL, false)) AS bad_code,
    coalesce(local_seconds - local_seconds % 3600, 0) AS hour_key
  FROM (SELECT *, {local_seconds} AS local_seconds FROM secs)
), tagged AS (
  SELECT *,
    CASE WHEN aid IS NULL THEN 'missing_aid' WHEN uid IS NULL THEN 'missing_uid'
         WHEN hour_key = 0 THEN 'bad_time' END AS reject_reason
  FROM decoded
), valid AS (
  SELECT * FROM tagged WHERE reject_reason IS NULL
), labelled AS (
  SELECT *, strftime({bucket_start}, '%Y-%m-%d') AS day_time,
    CAST(hour({bucket_start}) AS INTEGER) AS hour_time
  FROM valid
), user_hourly AS (
  SELECT uid, CAST(sum(is_publish + is_view + is_comment) AS INTEGER) AS behavior_total,
    CAST(sum(is_publish) AS INTEGER) AS behavior_publish, CAST(sum(is_view) AS INTEGER) AS behavior_view,
    CAST(sum(is_comment) AS INTEGER) AS behavior_comment, day_time, hour_time, hour_key
  FROM labelled GROUP BY uid, day_time, hour_time, hour_key
), article_hourly AS (
  SELECT aid, CAST(max(is_publish) + sum(is_view + is_comment) AS INTEGER) AS behavior_total,
    CAST(max(is_publish) AS INTEGER) AS behavior_publish, CAST(sum(is_view) AS INTEGER) AS behavior_view,
    CAST(sum(is_comment) AS INTEGER) AS behavior_comment, day_time, hour_time, hour_key,
    sum(is_publish) AS raw_publish
  FROM labelled GROUP BY aid, day_time, hour_time, hour_key
), stacked AS (
  SELECT 'user' AS entity, uid AS entity_id, behavior_total, behavior_publish, behavior_view,
    behavior_comment, day_time, hour_time FROM user_hourly
  UNION ALL
  SELECT 'article', aid, behavior_total, behavior_publish, behavior_view,
    behavior_comment, day_time, hour_time FROM article_hourly
)
"""

UTC_SECONDS = "event_seconds"
UTC_BUCKET_START = "make_timestamp(hour_key * 1000000)"


def decoded_in_zone(zone: str) -> str:
    """The shared statement with times read and labelled in ``zone``."""
    return DECODED_TEMPLATE.format(
        prelude="",
        source="behavior_log",
        local_seconds=f"CAST(epoch(make_timestamp(event_seconds * 1000000) AT TIME ZONE '{zone}') AS BIGINT)",
        bucket_start=f"timezone('{zone}', to_timestamp(hour_key))",
    )


DECODED = DECODED_TEMPLATE.format(
    prelude="", source="behavior_log", local_seconds=UTC_SECONDS, bucket_start=UTC_BUCKET_START
)


def _malformed(c: str) -> str:
    return (
        f"({c} IS NOT NULL AND {c} <> 'null' AND NOT coalesce(regexp_full_match({c}, '[+-]?[0-9]+') "
        f"AND TRY_CAST({c} AS INTEGER) IS NOT NULL, false))"
    )


# Each row key's current landed delivery: malformed deliveries never count; the
# latest arrival wins, then the greatest text, compared bytewise, nulls lowest.
CURRENT_DELIVERIES = f"""
counting AS (
  SELECT * FROM behavior_landing
  WHERE NOT ({_malformed('publish_code')} OR {_malformed('view_code')} OR {_malformed('comment_code')})
), current_rows AS (
  SELECT rowkey, uid, publish_code, view_code, comment_code, aid, behavior_time, arrived_at FROM counting
  QUALIFY row_number() OVER (PARTITION BY rowkey ORDER BY arrived_at DESC, behavior_time DESC NULLS LAST,
    uid DESC NULLS LAST, aid DESC NULLS LAST, publish_code DESC NULLS LAST, view_code DESC NULLS LAST,
    comment_code DESC NULLS LAST) = 1
),"""
CURRENT_DECODED = DECODED_TEMPLATE.format(
    prelude=CURRENT_DELIVERIES, source="current_rows", local_seconds=UTC_SECONDS, bucket_start=UTC_BUCKET_START
)

RESULT = "behavior_total, behavior_publish, behavior_view, behavior_comment, day_time, hour_time"


def _q(body: str) -> str:
    return DECODED + body


SCAN_BEHAVIOR_TABLE_SQL = "SELECT rowkey, uid, publish_code, view_code, comment_code, aid, behavior_time FROM behavior_log"
SCAN_ROWKEY_RANGE_SQL = (
    SCAN_BEHAVIOR_TABLE_SQL + " WHERE rowkey >= '1772928000000' AND rowkey < '1773532800000'"
)
DECODE_BEHAVIOR_FLAGS_SQL = _q("SELECT rowkey, is_publish, is_view, is_comment, bad_code FROM decoded")
ASSIGN_HOUR_BUCKET_SQL = _q("SELECT rowkey, hour_key FROM decoded")
LABEL_DAY_HOUR_SQL = _q(
    """SELECT rowkey, hour_key,
  CASE WHEN hour_key <> 0 THEN strftime(make_timestamp(hour_key * 1000000), '%Y-%m-%d %H:%M:%S') END AS hour_start,
  CASE WHEN hour_key <> 0 THEN strftime(make_timestamp(hour_key * 1000000), '%Y-%m-%d') END AS day_time,
  CASE WHEN hour_key <> 0 THEN CAST(hour(make_timestamp(hour_key * 1000000)) AS INTEGER) END AS hour_time
FROM decoded"""
)
TAG_INVALID_ROWS_SQL = _q(
    "SELECT rowkey, CASE WHEN reject_reason IS NULL THEN hour_key ELSE 0 END AS hour_key, reject_reason FROM tagged"
)
DROP_INVALID_ROWS_SQL = _q("SELECT rowkey, uid, aid, hour_key, is_publish, is_view, is_comment FROM valid")
LOOKUP_HOUR_SQL = DROP_INVALID_ROWS_SQL + " WHERE hour_key = 1772712000"
USER_HOURLY_SQL = _q(f"SELECT uid, {RESULT} FROM user_hourly")
ARTICLE_HOURLY_SQL = _q(f"SELECT aid, {RESULT} FROM article_hourly")
FULL_REFRESH_SQL = _q("SELECT * FROM stacked")
RECORD_COUNTS_SQL = _q(
    """SELECT 'user' AS entity, uid AS entity_id, hour_key, count(*) AS record_count FROM valid GROUP BY uid, hour_key
UNION ALL SELECT 'article', aid, hour_key, count(*) FROM valid GROUP BY aid, hour_key"""
)
COUNT_ROWS_SQL = "SELECT count(*) AS row_count FROM behavior_log"
DISTINCT_HOURS_SQL = _q("SELECT DISTINCT hour_key FROM decoded")
DAILY_USER_ROLLUP_SQL = _q(
    """SELECT uid, day_time, sum(behavior_total)::BIGINT AS behavior_total, sum(behavior_publish)::BIGINT AS behavior_publish,
  sum(behavior_view)::BIGINT AS behavior_view, sum(behavior_comment)::BIGINT AS behavior_comment,
  count(*)::INTEGER AS active_hours FROM user_hourly GROUP BY uid, day_time"""
)
DAILY_ARTICLE_ROLLUP_SQL = _q(
    """SELECT aid, day_time, sum(behavior_total)::BIGINT AS behavior_total, sum(behavior_publish)::BIGINT AS behavior_publish,
  sum(behavior_view)::BIGINT AS behavior_view, sum(behavior_comment)::BIGINT AS behavior_comment,
  count(*)::INTEGER AS active_hours FROM article_hourly GROUP BY aid, day_time"""
)
ACTIVE_USERS_PER_HOUR_SQL = _q(
    """SELECT hour_key, day_time, hour_time, count(DISTINCT uid) AS active_users,
  count(DISTINCT aid) AS active_articles, count(*) AS valid_rows
FROM labelled GROUP BY hour_key, day_time, hour_time"""
)
TOP_ARTICLES_PER_HOUR_SQL = _q(
    """SELECT day_time, hour_time, aid, behavior_total, rnk AS rank FROM (
  SELECT *, CAST(rank() OVER (PARTITION BY day_time, hour_time ORDER BY behavior_total DESC) AS INTEGER) AS rnk
  FROM article_hourly) WHERE rnk <= 3"""
)
TOP_USERS_OVERALL_SQL = _q(
    """SELECT uid, behavior_total, rnk AS rank FROM (
  SELECT uid, behavior_total, CAST(rank() OVER (ORDER BY behavior_total DESC) AS INTEGER) AS rnk
  FROM (SELECT uid, sum(behavior_total)::BIGINT AS behavior_total FROM user_hourly GROUP BY uid)) WHERE rnk <= 20"""
)
HOT_KEY_REPORT_SQL = _q(
    """, n AS (SELECT count(*) AS n FROM valid), c AS (
  SELECT 'user' AS entity, uid AS entity_id, count(*) AS row_count FROM valid GROUP BY uid
  UNION ALL SELECT 'article', aid, count(*) FROM valid GROUP BY aid)
SELECT entity, entity_id, row_count, row_count / n AS share FROM c, n WHERE row_count >= 0.01 * n"""
)
FIRST_PUBLISH_HOUR_SQL = _q(
    """SELECT aid, min(hour_key) AS hour_key,
  strftime(make_timestamp(min(hour_key) * 1000000), '%Y-%m-%d') AS day_time,
  CAST(hour(make_timestamp(min(hour_key) * 1000000)) AS INTEGER) AS hour_time,
  count(DISTINCT hour_key) AS publish_hours
FROM valid WHERE is_publish = 1 GROUP BY aid"""
)
PUBLISH_CAP_EFFECT_SQL = _q(
    """SELECT aid, day_time, hour_time, count(*) AS raw_publishes, count(DISTINCT uid) AS publishers
FROM labelled WHERE is_publish = 1 GROUP BY aid, day_time, hour_time HAVING count(*) >= 2"""
)
ROLLUP_RECONCILIATION_SQL = _q(
    """, u AS (SELECT hour_key, sum(behavior_publish)::BIGINT AS user_publish, sum(behavior_view)::BIGINT AS user_view,
  sum(behavior_comment)::BIGINT AS user_comment FROM user_hourly GROUP BY hour_key),
a AS (SELECT hour_key, day_time, hour_time, sum(behavior_publish)::BIGINT AS article_publish,
  sum(behavior_view)::BIGINT AS article_view, sum(behavior_comment)::BIGINT AS article_comment,
  count(*) FILTER (WHERE raw_publish >= 2) AS capped_article_hours FROM article_hourly GROUP BY hour_key, day_time, hour_time)
SELECT a.hour_key, day_time, hour_time, user_publish, article_publish, user_view, article_view,
  user_comment, article_comment, capped_article_hours FROM a JOIN u USING (hour_key)"""
)
REJECT_SUMMARY_SQL = _q("SELECT coalesce(reject_reason, 'valid') AS outcome, count(*) AS row_count FROM tagged GROUP BY 1")
SCAN_SUMMARY_SQL = _q(
    """SELECT (SELECT count(*) FROM behavior_log) AS scanned_rows, (SELECT count(*) FROM valid) AS valid_rows,
  (SELECT count(DISTINCT hour_key) FROM valid) AS valid_hours, (SELECT count(*) FROM user_hourly) AS user_rows,
  (SELECT count(*) FROM article_hourly) AS article_rows,
  (SELECT coalesce(sum(behavior_total), 0) FROM user_hourly)::BIGINT AS user_total,
  (SELECT coalesce(sum(behavior_total), 0) FROM article_hourly)::BIGINT AS article_total"""
)
DUPLICATE_EVENT_REPORT_SQL = _q(
    """SELECT uid, aid, publish_code, view_code, comment_code, behavior_time, count(*) AS copies,
  min(rowkey) AS first_rowkey FROM valid
GROUP BY uid, aid, publish_code, view_code, comment_code, behavior_time HAVING count(*) >= 2"""
)
EXPORT_DELIMITED_TEXT_SQL = _q(
    """SELECT concat_ws(chr(1), uid, behavior_total, behavior_publish, behavior_view, behavior_comment,
  day_time, hour_time) AS line FROM user_hourly"""
)
EXPORT_HOURLY_TEXT_SQL = _q(
    """SELECT entity, concat_ws(chr(1), entity_id, behavior_total, behavior_publish, behavior_view, behavior_comment,
  day_time, hour_time) AS line FROM stacked"""
)
RECREATE_TABLE_SQL = ARTICLE_HOURLY_SQL
GROUP_BY_HOUR_SQL = _q("SELECT hour_key, day_time, hour_time, count(*) AS record_count FROM labelled GROUP BY ALL")
QUARANTINE_INVALID_ROWS_SQL = _q(
    """SELECT rowkey, uid, publish_code, view_code, comment_code, aid, behavior_time, reject_reason
FROM tagged WHERE reject_reason IS NOT NULL"""
)
STREAM_LANDING_DEDUP_SQL = "WITH " + CURRENT_DELIVERIES.rstrip(",") + " SELECT * FROM current_rows"
MERGED_LOG_SQL = (
    "WITH "
    + CURRENT_DELIVERIES.rstrip(",")
    + """
SELECT rowkey, uid, publish_code, view_code, comment_code, aid, behavior_time FROM behavior_log
WHERE rowkey NOT IN (SELECT rowkey FROM current_rows)
UNION ALL
SELECT rowkey, uid, publish_code, view_code, comment_code, aid, behavior_time FROM current_rows"""
)
STREAM_USER_HOURLY_SQL = CURRENT_DECODED + f"SELECT uid, {RESULT} FROM user_hourly"
STREAM_ARTICLE_HOURLY_SQL = CURRENT_DECODED + f"SELECT aid, {RESULT} FROM article_hourly"
HOURLY_ROLLUPS_IN_ZONE_SQL = decoded_in_zone("Asia/Kolkata") + "SELECT * FROM stacked"
REFRESH_BELOW_STOP_KEY_SQL = FULL_REFRESH_SQL.replace(
    "FROM behavior_log\n", "FROM behavior_log WHERE rowkey < '1772928000000'\n", 1
)
REFRESH_DIFF_PREVIEW_SQL = _q(
    """, hours AS (SELECT DISTINCT day_time, hour_time FROM user_hourly),
p AS (SELECT * FROM uid_hour_prior WHERE (day_time, hour_time) IN (SELECT (day_time, hour_time) FROM hours))
SELECT coalesce(p.uid, n.uid) AS uid, coalesce(p.day_time, n.day_time) AS day_time,
  coalesce(p.hour_time, n.hour_time) AS hour_time,
  p.behavior_total AS prior_total, n.behavior_total AS new_total,
  p.behavior_publish AS prior_publish, n.behavior_publish AS new_publish,
  p.behavior_view AS prior_view, n.behavior_view AS new_view,
  p.behavior_comment AS prior_comment, n.behavior_comment AS new_comment
FROM p FULL OUTER JOIN user_hourly n ON p.uid = n.uid AND p.day_time = n.day_time AND p.hour_time = n.hour_time
WHERE p.uid IS NULL OR n.uid IS NULL
  OR p.behavior_total IS DISTINCT FROM n.behavior_total OR p.behavior_publish IS DISTINCT FROM n.behavior_publish
  OR p.behavior_view IS DISTINCT FROM n.behavior_view OR p.behavior_comment IS DISTINCT FROM n.behavior_comment"""
)
COUNT_IS_INT = "CASE WHEN regexp_full_match({f}, '[+-]?[0-9]+') THEN TRY_CAST({f} AS INTEGER) END"
LOAD_TEXT_INTO_TABLE_SQL = "SELECT " + ", ".join(
    [
        "CASE WHEN string_split(line, chr(1))[1] = '\\N' THEN NULL ELSE string_split(line, chr(1))[1] END AS uid",
    ]
    + [
        COUNT_IS_INT.format(f=f"string_split(line, chr(1))[{i}]") + f" AS {name}"
        for i, name in [(2, "behavior_total"), (3, "behavior_publish"), (4, "behavior_view"), (5, "behavior_comment")]
    ]
    + [
        "CASE WHEN string_split(line, chr(1))[6] = '\\N' THEN NULL ELSE string_split(line, chr(1))[6] END AS day_time",
        COUNT_IS_INT.format(f="string_split(line, chr(1))[7]") + " AS hour_time",
    ]
) + " FROM uid_hour_export"
FIND_MALFORMED_CODES_SQL = """
SELECT rowkey, arrived_at, min(batch_id) AS batch_id, cell_name, cell_value FROM (
  UNPIVOT (SELECT rowkey, arrived_at, batch_id, publish_code, view_code, comment_code FROM behavior_landing)
  ON publish_code, view_code, comment_code INTO NAME cell_name VALUE cell_value)
WHERE cell_value <> 'null' AND NOT coalesce(regexp_full_match(cell_value, '[+-]?[0-9]+')
  AND TRY_CAST(cell_value AS INTEGER) IS NOT NULL, false)
GROUP BY rowkey, arrived_at, cell_name, cell_value
"""
CHECK_RESULT_TABLES_SQL = """
WITH t AS (
  SELECT 'user' AS entity, uid AS entity_id, * EXCLUDE (uid), count(*) OVER (PARTITION BY uid, day_time, hour_time) AS copies FROM uid_hour_prior
  UNION ALL
  SELECT 'article', aid, * EXCLUDE (aid), count(*) OVER (PARTITION BY aid, day_time, hour_time) FROM aid_hour_prior
), r AS (
  SELECT entity, entity_id, day_time, hour_time, unnest([
    CASE WHEN behavior_total <> behavior_publish + behavior_view + behavior_comment THEN 'total' END,
    CASE WHEN least(behavior_total, behavior_publish, behavior_view, behavior_comment) < 0
      OR behavior_total IS NULL OR behavior_publish IS NULL OR behavior_view IS NULL OR behavior_comment IS NULL THEN 'negative' END,
    CASE WHEN hour_time IS NULL OR hour_time NOT BETWEEN 0 AND 23 THEN 'hour' END,
    CASE WHEN day_time IS NULL OR NOT regexp_full_match(day_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      OR try_strptime(day_time, '%Y-%m-%d') IS NULL THEN 'day' END,
    CASE WHEN entity = 'article' AND behavior_publish NOT IN (0, 1) THEN 'publish_cap' END,
    CASE WHEN copies > 1 THEN 'duplicate' END]) AS rule
  FROM t)
SELECT * FROM r WHERE rule IS NOT NULL
"""

USER_SESSIONS_SQL = _q(
    """, gaps AS (SELECT *, CASE WHEN event_seconds - lag(event_seconds) OVER w <= 1800 THEN 0 ELSE 1 END AS starts
    FROM valid WINDOW w AS (PARTITION BY uid ORDER BY event_seconds, rowkey)
), numbered AS (SELECT *, sum(starts) OVER (PARTITION BY uid ORDER BY event_seconds, rowkey) AS session FROM gaps)
SELECT uid, make_timestamp(min(event_seconds) * 1000000) AS session_start, make_timestamp(max(event_seconds) * 1000000) AS session_end,
  count(*) AS valid_rows, count(DISTINCT aid) AS articles, sum(is_publish)::BIGINT AS behavior_publish,
  sum(is_view)::BIGINT AS behavior_view, sum(is_comment)::BIGINT AS behavior_comment
FROM numbered GROUP BY uid, session"""
)
PUBLISHER_AUDIENCE_SQL = _q(
    """, published AS (SELECT DISTINCT uid, aid FROM valid WHERE is_publish = 1)
SELECT p.uid, count(DISTINCT p.aid) AS articles, coalesce(sum(v.is_view), 0)::BIGINT AS views,
  coalesce(sum(v.is_comment), 0)::BIGINT AS comments
FROM published p LEFT JOIN valid v ON v.aid = p.aid AND v.uid <> p.uid GROUP BY p.uid"""
)
USER_RETENTION_SQL = _q(
    """, days AS (SELECT DISTINCT uid, day_time::DATE AS day FROM labelled
), firsts AS (SELECT uid, min(day) AS first_day FROM days GROUP BY uid
), sizes AS (SELECT first_day, count(*) AS cohort_users FROM firsts GROUP BY first_day)
SELECT strftime(first_day, '%Y-%m-%d') AS first_day, date_diff('day', first_day, day)::INTEGER AS days_later,
  count(*) AS active_users, any_value(cohort_users) AS cohort_users, count(*) / any_value(cohort_users) AS share
FROM days JOIN firsts USING (uid) JOIN sizes USING (first_day) GROUP BY first_day, day"""
)

VIEWS_AFTER_PUBLISH_SQL = _q(
    """, seen AS (SELECT *, max(CASE WHEN is_publish = 1 THEN {'at': event_seconds, 'rowkey': rowkey} END)
    OVER (PARTITION BY aid ORDER BY event_seconds) AS publish FROM valid)
SELECT rowkey, uid, aid, make_timestamp(event_seconds * 1000000) AS view_time, publish.rowkey AS publish_rowkey,
  make_timestamp(publish.at * 1000000) AS publish_time, event_seconds - publish.at AS seconds_since FROM seen WHERE is_view = 1"""
)
READING_FUNNEL_SQL = _q(
    """, p AS (SELECT DISTINCT aid, event_seconds AS at FROM valid WHERE is_publish = 1
), v AS (SELECT DISTINCT aid, uid, event_seconds AS at FROM valid WHERE is_view = 1
), c AS (SELECT DISTINCT aid, uid, event_seconds AS at FROM valid WHERE is_comment = 1
), viewed AS (SELECT p.aid, v.uid, p.at AS published, v.at AS viewed FROM p JOIN v ON v.aid = p.aid AND v.at BETWEEN p.at AND p.at + 86400
), commented AS (SELECT aid, uid FROM viewed JOIN c USING (aid, uid) WHERE c.at BETWEEN viewed AND published + 86400)
SELECT aid, (SELECT count(DISTINCT uid) FROM viewed w WHERE w.aid = a.aid) AS readers,
  (SELECT count(DISTINCT uid) FROM commented w WHERE w.aid = a.aid) AS commenters FROM (SELECT DISTINCT aid FROM p) a"""
)
SIMILAR_AUDIENCES_SQL = _q(
    """, readers AS (SELECT DISTINCT aid, uid FROM valid WHERE is_view = 1
), sizes AS (SELECT aid, count(*) AS n FROM readers GROUP BY aid
), shared AS (SELECT a.aid AS aid_a, b.aid AS aid_b, count(*) AS shared_readers
  FROM readers a JOIN readers b ON a.uid = b.uid AND a.aid < b.aid GROUP BY ALL)
SELECT aid_a, aid_b, shared_readers, x.n + y.n - shared_readers AS combined_readers, shared_readers / (x.n + y.n - shared_readers) AS share
FROM shared JOIN sizes x ON x.aid = aid_a JOIN sizes y ON y.aid = aid_b WHERE shared_readers * 10 >= x.n + y.n - shared_readers"""
)
UNUSUAL_ARTICLE_HOURS_SQL = _q(
    """, firsts AS (SELECT aid, min(hour_key) AS first_hour FROM article_hourly GROUP BY aid
), series AS (SELECT aid, day * 86400 + h * 3600 AS hour_key, h
  FROM firsts, (SELECT DISTINCT hour_key // 86400 AS day FROM valid), range(24) r(h)
  WHERE day * 86400 + h * 3600 BETWEEN first_hour AND (SELECT max(hour_key) FROM valid)
), filled AS (SELECT s.aid, s.hour_key, h, coalesce(behavior_total, 0) AS total FROM series s LEFT JOIN article_hourly USING (aid, hour_key)
), usuals AS (SELECT *, median(total) OVER (PARTITION BY aid, h) AS usual FROM filled
), spreads AS (SELECT *, median(abs(total - usual)) OVER (PARTITION BY aid, h) AS spread FROM usuals)
SELECT aid, strftime(make_timestamp(hour_key * 1000000), '%Y-%m-%d') AS day_time, h::INTEGER AS hour_time, total::INTEGER AS behavior_total, usual, spread
FROM spreads WHERE abs(total - usual) > 4 * greatest(spread, 1)"""
)
STREAM_FIRST_REACTIONS_SQL = CURRENT_DECODED + """
SELECT p.rowkey, p.aid, p.uid, make_timestamp(p.event_seconds * 1000000) AS publish_time,
  make_timestamp(min(c.event_seconds) * 1000000) AS first_comment_time, count(*) AS comments
FROM valid p JOIN valid c ON c.aid = p.aid AND c.uid <> p.uid AND c.event_seconds BETWEEN p.event_seconds AND p.event_seconds + 3600
WHERE p.is_publish = 1 AND c.is_comment = 1 GROUP BY ALL"""
_VALUES = ["uid", "publish_code", "view_code", "comment_code", "aid", "behavior_time"]
RAW_TABLE_CHANGES_SQL = f"""
WITH new_log AS (SELECT * FROM ({MERGED_LOG_SQL}) WHERE uid IS DISTINCT FROM '100001')
SELECT coalesce(o.rowkey, n.rowkey) AS rowkey, CASE WHEN o.rowkey IS NULL THEN 'added' WHEN n.rowkey IS NULL THEN 'removed' ELSE 'changed' END AS change,
  {", ".join(f"o.{c} AS old_{c}" for c in _VALUES)}, {", ".join(f"n.{c} AS new_{c}" for c in _VALUES)}
FROM behavior_log o FULL JOIN new_log n ON o.rowkey = n.rowkey
WHERE o.rowkey IS NULL OR n.rowkey IS NULL OR {" OR ".join(f"o.{c} IS DISTINCT FROM n.{c}" for c in _VALUES)}"""

# Query name -> statement, for every job whose result these statements state.
# The per-article table is computed anew for every batch; equal neighbours then form a run.
_AS_OF = CURRENT_DELIVERIES.replace("SELECT * FROM behavior_landing\n  WHERE", "SELECT l.*, b.batch FROM behavior_landing l JOIN batches b ON l.batch_id <= b.batch\n  WHERE")
ARTICLE_HOUR_HISTORY_SQL = (
    DECODED_TEMPLATE.format(
        prelude="batches AS (SELECT DISTINCT batch_id AS batch FROM behavior_landing),"
        + _AS_OF.replace("PARTITION BY rowkey", "PARTITION BY batch, rowkey").replace("SELECT rowkey, uid", "SELECT batch, rowkey, uid"),
        # The batch travels in front of the row key through the shared statement.
        source="(SELECT * REPLACE ({'batch': batch, 'rowkey': rowkey} AS rowkey) FROM current_rows)",
        local_seconds=UTC_SECONDS,
        bucket_start=UTC_BUCKET_START,
    )
    + """, numbered AS (SELECT batch, row_number() OVER (ORDER BY batch) AS n, lead(batch) OVER (ORDER BY batch) AS next_batch FROM batches
), states AS (SELECT aid, (max(is_publish) + sum(is_view + is_comment))::INTEGER AS behavior_total, max(is_publish)::INTEGER AS behavior_publish,
  sum(is_view)::INTEGER AS behavior_view, sum(is_comment)::INTEGER AS behavior_comment, day_time, hour_time, rowkey.batch AS batch
  FROM labelled GROUP BY ALL
), islands AS (SELECT *, n - row_number() OVER (PARTITION BY aid, day_time, hour_time, behavior_publish, behavior_view, behavior_comment ORDER BY batch) AS island
  FROM states JOIN numbered USING (batch))
SELECT aid, behavior_total, behavior_publish, behavior_view, behavior_comment, day_time, hour_time,
  min(batch) AS first_batch, arg_max({'next': next_batch}, batch).next - 1 AS last_batch
FROM islands GROUP BY aid, behavior_total, behavior_publish, behavior_view, behavior_comment, day_time, hour_time, island"""
)

EXPECTED_SQL = {
    "scan_behavior_table": SCAN_BEHAVIOR_TABLE_SQL,
    "scan_rowkey_range": SCAN_ROWKEY_RANGE_SQL,
    "decode_behavior_flags": DECODE_BEHAVIOR_FLAGS_SQL,
    "assign_hour_bucket": ASSIGN_HOUR_BUCKET_SQL,
    "label_day_hour": LABEL_DAY_HOUR_SQL,
    "tag_invalid_rows": TAG_INVALID_ROWS_SQL,
    "drop_invalid_rows": DROP_INVALID_ROWS_SQL,
    "lookup_hour": LOOKUP_HOUR_SQL,
    "user_hourly": USER_HOURLY_SQL,
    "article_hourly": ARTICLE_HOURLY_SQL,
    "record_counts": RECORD_COUNTS_SQL,
    "count_rows": COUNT_ROWS_SQL,
    "distinct_hours": DISTINCT_HOURS_SQL,
    "daily_user_rollup": DAILY_USER_ROLLUP_SQL,
    "daily_article_rollup": DAILY_ARTICLE_ROLLUP_SQL,
    "active_users_per_hour": ACTIVE_USERS_PER_HOUR_SQL,
    "top_articles_per_hour": TOP_ARTICLES_PER_HOUR_SQL,
    "top_users_overall": TOP_USERS_OVERALL_SQL,
    "hot_key_report": HOT_KEY_REPORT_SQL,
    "first_publish_hour": FIRST_PUBLISH_HOUR_SQL,
    "publish_cap_effect": PUBLISH_CAP_EFFECT_SQL,
    "rollup_reconciliation": ROLLUP_RECONCILIATION_SQL,
    "reject_summary": REJECT_SUMMARY_SQL,
    "scan_summary": SCAN_SUMMARY_SQL,
    "duplicate_event_report": DUPLICATE_EVENT_REPORT_SQL,
    "export_delimited_text": EXPORT_DELIMITED_TEXT_SQL,
    "export_hourly_text": EXPORT_HOURLY_TEXT_SQL,
    "group_by_hour": GROUP_BY_HOUR_SQL,
    "quarantine_invalid_rows": QUARANTINE_INVALID_ROWS_SQL,
    "stream_landing_dedup": STREAM_LANDING_DEDUP_SQL,
    "stream_landing_into_log": MERGED_LOG_SQL,
    "stream_user_hourly": STREAM_USER_HOURLY_SQL,
    "stream_restart_from_checkpoint": STREAM_USER_HOURLY_SQL,
    "stream_article_hourly": STREAM_ARTICLE_HOURLY_SQL,
    "hourly_rollups_in_zone": HOURLY_ROLLUPS_IN_ZONE_SQL,
    "refresh_diff_preview": REFRESH_DIFF_PREVIEW_SQL,
    "find_malformed_codes": FIND_MALFORMED_CODES_SQL,
    "check_result_tables": CHECK_RESULT_TABLES_SQL,
    "user_sessions": USER_SESSIONS_SQL,
    "publisher_audience": PUBLISHER_AUDIENCE_SQL,
    "user_retention": USER_RETENTION_SQL,
    "views_after_publish": VIEWS_AFTER_PUBLISH_SQL,
    "similar_audiences": SIMILAR_AUDIENCES_SQL,
    "article_hour_history": ARTICLE_HOUR_HISTORY_SQL,
    "unusual_article_hours": UNUSUAL_ARTICLE_HOURS_SQL,
    "reading_funnel": READING_FUNNEL_SQL,
    "stream_first_reactions": STREAM_FIRST_REACTIONS_SQL,
}
