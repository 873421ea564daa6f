"""Access-log analyses over ``access_log`` (one raw line per row in ``value``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.accesslog import LOG_LINE_PATTERN, is_error_status, response_bytes
from tessera.functions.utc import utc_day_text, utc_hour, utc_minute_start
from tessera.operators import accesslog as log_ops
from tessera.operators import daily_sketches, pageflow, runs
from tessera.operators.sessions import sessions
from tessera.operators.timeseries import temporal_analysis
from tessera.operators.topk import approx_top_k, top_k, top_k_per_group
from tessera.sources.storage import fresh_folder, materialize
from tessera.sources.tables import read_table

TOP_N = 10


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "access_log")


def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return log_ops.clean_lines(_lines(spark, tables_dir))


def weblog_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line split into its six fields and parsed timestamp."""
    return log_ops.parse_lines(_lines(spark, tables_dir))


def weblog_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid, distinct parsed rows with their query strings."""
    return _clean(spark, tables_dir)


def weblog_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines that cleaning drops, with the reason for each."""
    return log_ops.rejects(_lines(spark, tables_dir))


def top_pages(spark: SparkSession, tables_dir: str, n: int = TOP_N) -> DataFrame:
    """The ``n`` most requested URLs (query string included)."""
    return top_k(_clean(spark, tables_dir), ["url"], n)


def top_errors(spark: SparkSession, tables_dir: str, n: int = TOP_N) -> DataFrame:
    """The ``n`` most frequent 4xx/5xx statuses."""
    return top_k(_clean(spark, tables_dir).where(is_error_status()), ["status_code"], n)


def top_query_strings(spark: SparkSession, tables_dir: str, n: int = TOP_N) -> DataFrame:
    """The ``n`` most frequent query strings ('' included, NULL excluded)."""
    return top_k(_clean(spark, tables_dir).where(F.col("query_params").isNotNull()), ["query_params"], n)


def top_client_ips(spark: SparkSession, tables_dir: str, n: int = TOP_N) -> DataFrame:
    """The ``n`` client addresses sending the most clean requests."""
    return top_k(_clean(spark, tables_dir), ["ip"], n)


def top_error_pages(spark: SparkSession, tables_dir: str, n: int = TOP_N) -> DataFrame:
    """The ``n`` URLs with the most error responses."""
    return top_k(_clean(spark, tables_dir).where(is_error_status()), ["url"], n, count_name="errors")


def top_pages_by_date(spark: SparkSession, tables_dir: str, n: int = TOP_N) -> DataFrame:
    """The ``n`` most requested URLs of each UTC day, ranked from 1."""
    dated = _clean(spark, tables_dir).select(utc_day_text("timestamp").alias("date"), "url")
    return top_k_per_group(dated, ["date"], ["url"], n)


def top_pages_approx(spark: SparkSession, tables_dir: str, n: int = TOP_N) -> DataFrame:
    """Approximate ``n`` most requested URLs in one pass; counts within 0.001 of all rows."""
    return approx_top_k(_clean(spark, tables_dir), "url", n)


def traffic_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean requests per UTC hour of day over all days, by ascending hour."""
    hours = _clean(spark, tables_dir).select(utc_hour("timestamp").alias("hour"))
    return hours.groupBy("hour").agg(F.count(F.lit(1)).alias("count")).orderBy("hour")


def traffic_by_date_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean requests per UTC day and hour."""
    stamped = _clean(spark, tables_dir).select(
        utc_day_text("timestamp").alias("date"), utc_hour("timestamp").alias("hour")
    )
    return stamped.groupBy("date", "hour").agg(F.count(F.lit(1)).alias("count"))


def error_share_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests, error responses and their share per UTC hour of day."""
    rows = _clean(spark, tables_dir).select(
        utc_hour("timestamp").alias("hour"), is_error_status().alias("_err")
    )
    return rows.groupBy("hour").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(F.col("_err"), F.lit(1))).alias("errors"),
    ).select("hour", "requests", "errors", (F.col("errors") / F.col("requests")).alias("error_share"))


def request_spikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours whose requests per active minute depart from the last 24 active hours."""
    per_minute = (
        _clean(spark, tables_dir)
        .select(utc_minute_start("timestamp").alias("minute"))
        .groupBy("minute")
        .agg(F.count(F.lit(1)).alias("requests"))
    )
    return temporal_analysis(per_minute, "minute", [], "requests", "1 hour", "1 hour", 24, 3.0)


def response_bytes_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sliding 10-minute windows (every 5 minutes) whose mean response size per method
    departs from its last 12 windows."""
    rows = _clean(spark, tables_dir).select("method", "timestamp", response_bytes().alias("bytes"))
    return temporal_analysis(rows, "timestamp", ["method"], "bytes", "10 minutes", "5 minutes", 12, 3.0)


def weblog_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits of each client address, split by pauses over 30 minutes."""
    # The clean rows are stored once: visits read them in two ways.
    return sessions(materialize(_clean(spark, tables_dir), "clean-log"))


def requests_in_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests, failed or not, that fell into a burst of errors of the page they asked for."""
    return runs.requests_in_incidents(materialize(_clean(spark, tables_dir), "clean-log"))


def page_flow_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages by the traffic that flows through them when visitors follow real steps at random."""
    return pageflow.page_flow_rank(materialize(_clean(spark, tables_dir), "clean-log"))


def _daily_summaries(spark: SparkSession, tables_dir: str, path: str | None) -> DataFrame:
    path = path or fresh_folder(spark, "log-days")
    daily_sketches.add_days(_clean(spark, tables_dir), path)
    return daily_sketches.read_days(spark, path)


def response_size_quantiles(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Median and tail response sizes of every seven days, from daily summaries stored under ``path``."""
    return daily_sketches.weekly_size_quantiles(_daily_summaries(spark, tables_dir, path))


def visitors_by_period(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Distinct client addresses per day, week and month, from daily summaries stored under ``path``."""
    return daily_sketches.visitors_by_period(_daily_summaries(spark, tables_dir, path))


# --- reference SQL (DuckDB dialect) --------------------------------------------------------

_TIME_SHAPE = r"^[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}$"

PARSED_SQL = f"""
SELECT ip, timestamp_str, method, url, status_code, response_size,
       CASE WHEN regexp_matches(timestamp_str, '{_TIME_SHAPE}')
            THEN make_timestamp(epoch_us(try_strptime(timestamp_str, '%d/%b/%Y:%H:%M:%S %z'))) END AS timestamp
FROM (SELECT regexp_extract(value, '{LOG_LINE_PATTERN}', 1) AS ip,
             regexp_extract(value, '{LOG_LINE_PATTERN}', 2) AS timestamp_str,
             regexp_extract(value, '{LOG_LINE_PATTERN}', 3) AS method,
             regexp_extract(value, '{LOG_LINE_PATTERN}', 4) AS url,
             regexp_extract(value, '{LOG_LINE_PATTERN}', 5) AS status_code,
             regexp_extract(value, '{LOG_LINE_PATTERN}', 6) AS response_size
      FROM access_log)
"""

WEBLOG_PARSE_SQL = PARSED_SQL

CLEAN_SQL = f"""
SELECT *, CASE WHEN strpos(url, '?') > 0 THEN split_part(url, '?', 2) END AS query_params
FROM (SELECT DISTINCT * FROM ({PARSED_SQL})
      WHERE timestamp IS NOT NULL AND method <> '' AND url <> '' AND status_code <> '')
"""

WEBLOG_CLEAN_SQL = CLEAN_SQL

WEBLOG_REJECTS_SQL = f"""
SELECT value, CASE WHEN regexp_extract(value, '{LOG_LINE_PATTERN}', 1) = '' THEN 'no_match' ELSE 'bad_timestamp' END AS reason
FROM (SELECT value,
             regexp_extract(value, '{LOG_LINE_PATTERN}', 2) AS ts
      FROM access_log)
WHERE regexp_extract(value, '{LOG_LINE_PATTERN}', 1) = ''
   OR NOT regexp_matches(ts, '{_TIME_SHAPE}')
   OR try_strptime(ts, '%d/%b/%Y:%H:%M:%S %z') IS NULL
"""


def _top_sql(key: str, where: str = "TRUE", count_name: str = "count", n: int = TOP_N) -> str:
    return f"""
SELECT {key}, count(*) AS {count_name} FROM ({CLEAN_SQL}) WHERE {where}
GROUP BY {key} ORDER BY {count_name} DESC, {key} ASC LIMIT {n}
"""


_ERROR = "(starts_with(status_code, '4') OR starts_with(status_code, '5'))"

TOP_PAGES_SQL = _top_sql("url")
TOP_ERRORS_SQL = _top_sql("status_code", _ERROR)
TOP_QUERY_STRINGS_SQL = _top_sql("query_params", "query_params IS NOT NULL")
TOP_CLIENT_IPS_SQL = _top_sql("ip")
TOP_ERROR_PAGES_SQL = _top_sql("url", _ERROR, "errors")

_UTC_HOUR = "CAST(hour(timestamp) AS INTEGER)"
_UTC_DAY = "strftime(timestamp, '%Y-%m-%d')"

TRAFFIC_BY_HOUR_SQL = f"SELECT {_UTC_HOUR} AS hour, count(*) AS count FROM ({CLEAN_SQL}) GROUP BY 1 ORDER BY 1"

TRAFFIC_BY_DATE_HOUR_SQL = f"""
SELECT {_UTC_DAY} AS date, {_UTC_HOUR} AS hour, count(*) AS count FROM ({CLEAN_SQL}) GROUP BY 1, 2
"""

ERROR_SHARE_BY_HOUR_SQL = f"""
SELECT {_UTC_HOUR} AS hour, count(*) AS requests, count(*) FILTER (WHERE {_ERROR}) AS errors,
       count(*) FILTER (WHERE {_ERROR}) / count(*) AS error_share
FROM ({CLEAN_SQL}) GROUP BY 1
"""

TOP_PAGES_BY_DATE_SQL = f"""
SELECT date, url, count, CAST(rank AS INTEGER) AS rank FROM (
  SELECT date, url, count, row_number() OVER (PARTITION BY date ORDER BY count DESC, url ASC) AS rank
  FROM (SELECT {_UTC_DAY} AS date, url, count(*) AS count FROM ({CLEAN_SQL}) GROUP BY 1, 2))
WHERE rank <= {TOP_N}
"""

REQUEST_SPIKES_SQL = f"""
WITH m AS (SELECT date_trunc('minute', timestamp) AS minute, count(*) AS requests FROM ({CLEAN_SQL}) GROUP BY 1),
w AS (SELECT time_bucket(INTERVAL 1 HOUR, minute, TIMESTAMP '1970-01-01') AS window_start,
             avg(requests) AS avg_metric, CAST(sum(requests) AS DOUBLE) AS sum_metric,
             stddev_samp(requests) AS stddev_metric
      FROM m GROUP BY 1),
r AS (SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, avg_metric, sum_metric, stddev_metric,
             avg(avg_metric) OVER f AS rolling_avg, sum(sum_metric) OVER f AS rolling_sum,
             stddev_samp(avg_metric) OVER f AS rolling_stddev
      FROM w WINDOW f AS (ORDER BY window_start ROWS BETWEEN 23 PRECEDING AND CURRENT ROW))
SELECT *, coalesce(abs(avg_metric - rolling_avg) > 3.0 * rolling_stddev, false) AS is_outlier FROM r
"""

RESPONSE_BYTES_OUTLIERS_SQL = f"""
WITH c AS (SELECT method, timestamp,
                  CASE WHEN regexp_matches(response_size, '^[0-9]+$') THEN CAST(response_size AS DOUBLE) END AS b
           FROM ({CLEAN_SQL})),
s AS (SELECT method, epoch_us(timestamp) AS us, b,
             (epoch_us(timestamp) // 300000000) * 300000000 AS last_start FROM c),
x AS (SELECT method, b, last_start - k * 300000000 AS ws FROM s, (VALUES (0), (1)) t(k)
      WHERE last_start - k * 300000000 + 600000000 > us),
w AS (SELECT method, make_timestamp(ws) AS window_start, make_timestamp(ws + 600000000) AS window_end,
             avg(b) AS avg_metric, sum(b) AS sum_metric, stddev_samp(b) AS stddev_metric
      FROM x GROUP BY method, ws),
r AS (SELECT *, avg(avg_metric) OVER f AS rolling_avg, sum(sum_metric) OVER f AS rolling_sum,
             stddev_samp(avg_metric) OVER f AS rolling_stddev
      FROM w WINDOW f AS (PARTITION BY method ORDER BY window_start ROWS BETWEEN 11 PRECEDING AND CURRENT ROW))
SELECT *, coalesce(abs(avg_metric - rolling_avg) > 3.0 * rolling_stddev, false) AS is_outlier FROM r
"""

WEBLOG_ARCHIVE_SQL = f"SELECT *, strftime(timestamp, '%Y-%m-%d') AS date FROM ({CLEAN_SQL})"

ARCHIVE_WEEK_SQL = f"SELECT * FROM ({WEBLOG_ARCHIVE_SQL}) WHERE date BETWEEN '2024-03-10' AND '2024-03-16'"

WEBLOG_SESSIONS_SQL = f"""
WITH c AS ({WEBLOG_CLEAN_SQL}),
s AS (SELECT *, sum(fresh) OVER (PARTITION BY ip ORDER BY timestamp) AS visit FROM (
        SELECT *, CASE WHEN timestamp <= lag(timestamp) OVER (PARTITION BY ip ORDER BY timestamp) + INTERVAL 30 MINUTE
                       THEN 0 ELSE 1 END AS fresh FROM c)),
e AS (SELECT *, min(timestamp) OVER (PARTITION BY ip, visit) AS a, max(timestamp) OVER (PARTITION BY ip, visit) AS b FROM s)
SELECT ip, a AS session_start, b AS session_end, count(*) AS requests, count(DISTINCT url) AS pages,
       count(*) FILTER (status_code[1] IN ('4', '5')) AS errors,
       min(url) FILTER (timestamp = a) AS entry_url, min(url) FILTER (timestamp = b) AS exit_url
FROM e GROUP BY ip, visit, a, b
"""

REQUESTS_IN_INCIDENTS_SQL = f"""
WITH c AS ({WEBLOG_CLEAN_SQL}),
e AS (SELECT url, timestamp, lag(timestamp) OVER w AS before FROM c WHERE {_ERROR} WINDOW w AS (PARTITION BY url ORDER BY timestamp)),
b AS (SELECT url, timestamp, sum(CASE WHEN timestamp <= before + INTERVAL 10 MINUTE THEN 0 ELSE 1 END)
             OVER (PARTITION BY url ORDER BY timestamp ROWS UNBOUNDED PRECEDING) AS burst FROM e),
i AS (SELECT url, min(timestamp) AS incident_start, max(timestamp) AS incident_end FROM b GROUP BY url, burst HAVING count(*) > 1)
SELECT ip, timestamp_str, method, c.url, status_code, response_size, timestamp, incident_start, incident_end
FROM c JOIN i ON c.url = i.url AND timestamp BETWEEN incident_start AND incident_end
"""
