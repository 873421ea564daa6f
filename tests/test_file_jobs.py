"""Jobs over text files, visits and numbered messages, on small made-up inputs with known results."""

from __future__ import annotations

import datetime as dt
from tessera.operators.sensor_feed import reconcile
from tessera.operators.sessions import sessions
from tessera.plans import jobs

DAY = dt.date(2025, 3, 4)
ENTRY_LINES = {
    "007,2025-03-04,K1,-12.5,EUR,Bizum": ("007", DAY, "K1", -12.5, "EUR", "Bizum"),
    '" 7 ","2025-03-04","a,""b""","3",,""': (" 7 ", DAY, 'a,"b"', 3.0, None, ""),
    '"""",,"","",eur,': ('"', None, "", None, "eur", None),
    ",,,,,": (None,) * 6,
}
REJECTED_LINES = [
    "007,04/03/2025,K1,1,EUR,Bizum",
    "007,2025-02-30,K1,1,EUR,Bizum",
    '007,2025-03-04,K1,"1,5",EUR,Bizum',
    "007,2025-03-04,K1,NaN,EUR,Bizum",
    "007,2025-03-04,K1,1,EUR",
    "007,2025-03-04,K1,1,EUR,Bizum,",
    '007,2025-03-04,"K1,1,EUR,Bizum',
    "junk",
    " ",
]


def write_lines(spark, path, lines):
    spark.createDataFrame([(line,) for line in lines], "value string").write.text(path)
    return path


def test_report_lengths_are_the_callers(spark, scratch_dir):
    line = '198.51.100.{i} - - [02/Mar/2024:0{h}:00:00 +0000] "GET /{p} HTTP/1.1" {s} 1'
    requests = [(1, 3, "b", 200), (2, 3, "b", 404), (3, 4, "a", 404), (4, 4, "c", 500), (4, 4, "c", 500)]
    source = write_lines(spark, f"{scratch_dir}/in", [line.format(i=i, h=h, p=p, s=s) for i, h, p, s in requests])
    rows = jobs.weblog_report(spark, source, f"{scratch_dir}/out", pages=2, errors=1).collect()
    assert sorted(map(tuple, rows)) == [
        ("top_errors", "404", 2), ("top_pages", "/a", 1), ("top_pages", "/b", 2),
        ("traffic_by_hour", "3", 2), ("traffic_by_hour", "4", 2),
    ]


def test_a_visit_runs_over_hours_and_ends_after_a_long_pause(spark):
    def at(minute, second=0):
        return dt.datetime(2024, 3, 1, 23, 0) + dt.timedelta(minutes=minute, seconds=second)

    rows = [
        ("a", at(50), "/z", "200"), ("a", at(50), "/b", "404"), ("a", at(80), "/b", "200"), ("a", at(105), "/c", "500"),
        ("a", at(135, 1), "/d", "200"), ("b", at(60), "/e", "200"),
    ]
    clean = spark.createDataFrame(rows, "ip string, timestamp timestamp, url string, status_code string")
    assert sorted(map(tuple, sessions(clean).collect())) == [
        ("a", at(50), at(105), 4, 3, 2, "/b", "/c"),
        ("a", at(135, 1), at(135, 1), 1, 1, 0, "/d", "/d"),
        ("b", at(60), at(60), 1, 1, 0, "/e", "/e"),
    ]


def test_feed_finds_missing_numbers_across_blocks(spark):
    def at(second):
        return dt.datetime(2024, 3, 1, 0, 0, second)

    nan = float("nan")
    rows = [("s", 8, at(1), 1.0, at(5)), ("s", 8, at(0), 2.0, at(9)), ("s", 8, at(2), None, at(10)),
            ("s", 11, at(3), nan, at(4)), ("s", 12, at(4), 5.0, at(5)), ("s", 35, at(5), 6.0, at(6))]
    messages = spark.createDataFrame(rows, "sensor_id string, seq long, ts timestamp, value double, sent_at timestamp")
    for block in (1, 10, 1000):
        assert sorted(map(tuple, reconcile(messages, block).collect())) == [
            ("s", 8, at(0), 2.0, 3, True, 0), ("s", 11, at(3), None, 1, False, 2),
            ("s", 12, at(4), 5.0, 1, False, 0), ("s", 35, at(5), 6.0, 1, False, 22),
        ]
