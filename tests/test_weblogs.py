"""Access-log analyses against reference SQL over the sf0.01 tables."""

from __future__ import annotations

import pytest

from compare import assert_same_rows, run_sql
from tessera.plans import weblogs as plans

CASES = [
    ("weblog_parse", plans.weblog_parse, plans.WEBLOG_PARSE_SQL, False),
    ("weblog_clean", plans.weblog_clean, plans.WEBLOG_CLEAN_SQL, False),
    ("weblog_rejects", plans.weblog_rejects, plans.WEBLOG_REJECTS_SQL, False),
    ("top_pages", plans.top_pages, plans.TOP_PAGES_SQL, True),
    ("top_errors", plans.top_errors, plans.TOP_ERRORS_SQL, True),
    ("top_query_strings", plans.top_query_strings, plans.TOP_QUERY_STRINGS_SQL, True),
    ("top_client_ips", plans.top_client_ips, plans.TOP_CLIENT_IPS_SQL, True),
    ("top_error_pages", plans.top_error_pages, plans.TOP_ERROR_PAGES_SQL, True),
    ("traffic_by_hour", plans.traffic_by_hour, plans.TRAFFIC_BY_HOUR_SQL, True),
    ("traffic_by_date_hour", plans.traffic_by_date_hour, plans.TRAFFIC_BY_DATE_HOUR_SQL, False),
    ("error_share_by_hour", plans.error_share_by_hour, plans.ERROR_SHARE_BY_HOUR_SQL, False),
    ("top_pages_by_date", plans.top_pages_by_date, plans.TOP_PAGES_BY_DATE_SQL, False),
    ("weblog_sessions", plans.weblog_sessions, plans.WEBLOG_SESSIONS_SQL, False),
    ("request_spikes", plans.request_spikes, plans.REQUEST_SPIKES_SQL, False),
    ("response_bytes_outliers", plans.response_bytes_outliers, plans.RESPONSE_BYTES_OUTLIERS_SQL, False),
]


@pytest.mark.parametrize("name,query,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, any_tables_dir, name, query, sql, ordered):
    assert_same_rows(query(spark, any_tables_dir), run_sql(any_tables_dir, sql), ordered=ordered)


def test_one_busy_hour_is_a_spike(spark, scratch_dir):
    """23 hours with one request, then an hour with five in one minute. Its baseline of 24 hours
    has a mean of 28 / 24 and a sample deviation of 4 / sqrt(24), so it lies 4.7 deviations off."""
    line = '198.51.100.{i} - - [01/Mar/2024:{h:02d}:07:{i:02d} +0000] "GET /a HTTP/1.1" 200 1'
    lines = [line.format(i=1, h=h) for h in range(23)] + [line.format(i=i, h=23) for i in range(5)]
    spark.createDataFrame([(text,) for text in lines], "value string").write.parquet(f"{scratch_dir}/access_log.parquet")
    rows = sorted(plans.request_spikes(spark, scratch_dir).collect(), key=lambda r: r.window_start)
    assert [r.is_outlier for r in rows] == [False] * 23 + [True]
    last = rows[-1]
    assert last.avg_metric == 5 and last.rolling_avg == pytest.approx(28 / 24)
    assert last.rolling_stddev == pytest.approx(4 / 24**0.5)


def test_one_large_response_is_an_outlier(spark, scratch_dir):
    """A request every 5 minutes, so each 10-minute window holds two; the 13th response is larger.

    The first window with it averages 250 against eleven of 100: 11 / sqrt(12) = 3.2 deviations
    off. The next one, with 400, shares its baseline with that one and lies only 2.8 off.
    """
    line = '198.51.100.1 - - [01/Mar/2024:{h:02d}:{m:02d}:00 +0000] "GET /a HTTP/1.1" 200 {size}'
    lines = [line.format(h=i // 12, m=i % 12 * 5, size=400 if i == 12 else 100) for i in range(13)]
    lines.append(line.format(h=0, m=0, size="-").replace("GET", "POST"))
    spark.createDataFrame([(text,) for text in lines], "value string").write.parquet(f"{scratch_dir}/access_log.parquet")
    rows = sorted(plans.response_bytes_outliers(spark, scratch_dir).collect(), key=lambda r: (r.method, r.window_start))
    gets, posts = [r for r in rows if r.method == "GET"], [r for r in rows if r.method == "POST"]
    assert [r.avg_metric for r in gets] == [100] * 12 + [250, 400]
    assert [r.is_outlier for r in gets] == [False] * 12 + [True, False]
    assert gets[12].rolling_avg == pytest.approx(112.5) and gets[13].rolling_avg == pytest.approx(137.5)
    assert [(r.avg_metric, r.is_outlier) for r in posts] == [(None, False)] * 2
