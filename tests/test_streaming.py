"""Streams and incremental jobs on hand-built files: exactly-once archiving, replays and
restarts. Log lines, codes and amounts are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import re

import pytest

from tessera.functions.accesslog import LOG_FIELDS
from tessera.operators import accesslog as log_ops
from tessera.plans import incremental
from tessera.plans.incremental import merge_log_batch
from tessera.sources.archive import read_archive
from tessera.sources.tables import LEDGER_SCHEMA, MESSAGE_SCHEMA
from tessera.streaming import common, messages
from tessera.streaming import ledger as ledger_stream
from tessera.streaming import weblogs as log_stream

LINE = '198.51.100.{ip} - - [{day:02d}/Mar/2024:10:00:00 +0000] "GET /p{page} HTTP/1.1" 200 5'


def lines_df(spark, values):
    return spark.createDataFrame([(v,) for v in values], "value string")


def add_source_file(spark, source, values):
    lines_df(spark, values).repartition(1).write.mode("append").parquet(source)


def test_archive_stream_keeps_each_row_once(spark, scratch_dir):
    source, root = os.path.join(scratch_dir, "src"), os.path.join(scratch_dir, "out")
    first = [LINE.format(ip=1, day=1, page=1), LINE.format(ip=2, day=2, page=1), "broken"]
    second = [LINE.format(ip=1, day=1, page=1), LINE.format(ip=3, day=2, page=2)]  # a repeat, far apart
    add_source_file(spark, source, first)
    reports = {"hour_counts": log_stream.hour_counts, "url_counts": log_stream.url_counts}

    def run():
        q = log_stream.start_archive_stream(spark, source, f"{root}/cp", f"{root}/archive", f"{root}/reports", reports)
        q.awaitTermination()

    run()
    add_source_file(spark, source, second)
    run()  # a restart from the checkpoint
    archived = log_stream.archive_result(spark, f"{root}/archive").collect()
    assert sorted(r.ip for r in archived) == ["198.51.100.1", "198.51.100.2", "198.51.100.3"]
    assert {r.date for r in archived} == {"2024-03-01", "2024-03-02"}
    assert [tuple(r) for r in log_stream.traffic_by_hour_result(spark, f"{root}/reports").collect()] == [(10, 3)]
    top = [tuple(r) for r in log_stream.top_pages_result(spark, f"{root}/reports").collect()]
    assert top == [("/p1", 2), ("/p2", 1)]


def test_replaying_a_batch_changes_nothing(spark, scratch_dir):
    archive = os.path.join(scratch_dir, "archive")
    batch0 = lines_df(spark, [LINE.format(ip=1, day=1, page=1), LINE.format(ip=2, day=3, page=1)])
    batch1 = lines_df(spark, [LINE.format(ip=1, day=1, page=1), LINE.format(ip=4, day=3, page=4)])
    log_stream.archive_batch(batch0, 0, archive)
    log_stream.archive_batch(batch1, 1, archive)
    before = sorted(map(tuple, log_stream.archive_result(spark, archive).collect()))
    log_stream.archive_batch(batch1, 1, archive)  # the same batch again, as after a crash
    after = sorted(map(tuple, log_stream.archive_result(spark, archive).collect()))
    assert before == after and len(after) == 3


def test_a_batch_reads_earlier_rows_once(spark, scratch_dir, monkeypatch):
    """Reports and the archive share one comparison with the rows that earlier batches archived."""
    archive, rows_read, read_days = f"{scratch_dir}/archive", spark.sparkContext.accumulator(0), log_stream.read_archive_days

    def counted(parts):
        for part in parts:
            rows_read.add(part.num_rows)
            yield part

    def read_counted(*args):
        earlier = read_days(*args)
        return earlier.mapInArrow(counted, earlier.schema)

    monkeypatch.setattr(log_stream, "read_archive_days", read_counted)
    reports = {"hour_counts": log_stream.hour_counts, "url_counts": log_stream.url_counts}
    first = [LINE.format(ip=1, day=1, page=1), LINE.format(ip=2, day=1, page=1)]
    second = [first[0], LINE.format(ip=3, day=1, page=2), None, "", "broken"]
    for number, values in enumerate((first, second, second)):
        log_stream.archive_batch(lines_df(spark, values), number, archive, f"{scratch_dir}/reports", reports)
    assert rows_read.value == 0 + 2 + 3
    assert log_stream.archive_result(spark, archive).count() == 3
    top = log_stream.top_pages_result(spark, f"{scratch_dir}/reports").collect()
    assert [tuple(r) for r in top] == [("/p1", 2), ("/p2", 1)]


def test_clean_rows_of_a_batch_are_shuffled_once(shuffle_joins, scratch_dir):
    """The comparison with earlier rows takes the clean rows as their cleaning left them."""
    plans = []

    def planned(new_rows):
        plans.append(new_rows._jdf.queryExecution().executedPlan().toString())
        return log_stream.hour_counts(new_rows)

    first = [LINE.format(ip=1, day=1, page=1), LINE.format(ip=2, day=1, page=1)]
    for number, values in enumerate((first, [first[0], first[0], LINE.format(ip=3, day=1, page=1)])):
        batch = lines_df(shuffle_joins, values)
        log_stream.archive_batch(batch, number, f"{scratch_dir}/archive", f"{scratch_dir}/reports", {"hour_counts": planned})
    below_join = re.search(r"SortMergeJoin.*\n\W*Sort .*\n\W*(\w+)", plans[-1])
    assert below_join and below_join.group(1) == "InMemoryTableScan"
    assert log_stream.archive_result(shuffle_joins, f"{scratch_dir}/archive").count() == 3


def test_a_batch_is_compared_with_rows_of_its_hours(spark, scratch_dir, monkeypatch):
    archive, compared, not_archived = f"{scratch_dir}/archive", [], log_stream.not_archived

    def watched(rows, earlier):
        compared.append(sorted(r.ip for r in earlier.collect()))
        return not_archived(rows, earlier)

    monkeypatch.setattr(log_stream, "not_archived", watched)
    ten = [LINE.format(ip=ip, day=day, page=1) for ip, day in ((1, 1), (2, 1), (3, 2))]
    late = ten[1].replace("10:00:00 +0000", "23:59:59 +0000")
    early = ten[0].replace("01/Mar/2024:10:00:00 +0000", "29/Feb/2024:23:30:00 -0100")  # 00:30 on 1 March
    batches = [[*ten, late, early], [late, early, late.replace("23:59:59", "23:00:00")], ["broken", "", None], [ten[0], ten[0]]]
    for number, values in enumerate(batches):
        log_stream.archive_batch(lines_df(spark, values), number, archive)
    assert compared == [[], ["198.51.100.1", "198.51.100.2"], [], ["198.51.100.1", "198.51.100.2"]]
    assert log_stream.archive_result(spark, archive).count() == 6


def test_merged_batches_move_only_the_text_fields(spark, scratch_dir):
    archive, store = f"{scratch_dir}/archive", f"{scratch_dir}/store"
    lines = [LINE.format(ip=1, day=1, page="1?q=a"), LINE.format(ip=2, day=1, page=2), "not a log line"]
    assert merge_log_batch(spark, archive, store, lines_df(spark, [*lines, lines[0]]), 0)
    assert merge_log_batch(spark, archive, store, lines_df(spark, [lines[1], LINE.format(ip=3, day=2, page=3)]), 1)
    staged = spark.read.parquet(f"{store}/staging/batch=1")
    assert set(staged.columns) == {*LOG_FIELDS, "date"}
    rows = read_archive(spark, archive)
    every = lines_df(spark, [*lines, LINE.format(ip=3, day=2, page=3)])
    expected = log_ops.with_archive_date(log_ops.clean_lines(every)).select(*rows.columns)
    assert sorted(map(tuple, rows.collect())) == sorted(map(tuple, expected.collect()))


def test_incremental_archive_rewrites_only_touched_days(spark, scratch_dir):
    archive, store = os.path.join(scratch_dir, "archive"), os.path.join(scratch_dir, "store")
    assert merge_log_batch(spark, archive, store, lines_df(spark, [LINE.format(ip=1, day=1, page=1)]), 0)
    day1 = os.path.join(archive, "date=2024-03-01")
    files_before = sorted(os.listdir(day1))
    second = lines_df(spark, [LINE.format(ip=2, day=2, page=1), LINE.format(ip=2, day=2, page=1)])
    assert merge_log_batch(spark, archive, store, second, 1)
    assert not merge_log_batch(spark, archive, store, second, 1)  # already merged: skipped
    assert sorted(os.listdir(day1)) == files_before  # an untouched day is not rewritten
    assert sorted(r.date for r in read_archive(spark, archive).collect()) == ["2024-03-01", "2024-03-02"]


@pytest.mark.parametrize("every", [common.COMPACTED_EVERY, 2])
def test_balance_stream_survives_a_restart(spark, scratch_dir, monkeypatch, every):
    monkeypatch.setattr(common, "COMPACTED_EVERY", every)
    source, root = os.path.join(scratch_dir, "src"), os.path.join(scratch_dir, "out")
    d = dt.date(2024, 1, 1)
    parts = [
        [("1", d, "A", 10.10, "EUR", "Tarjeta"), ("1", d, None, 5.0, "EUR", "Tarjeta")],
        [("2", d, "A", 0.005, "EUR", "Bizum"), ("2", d, "B", float("nan"), "EUR", "Bizum")],
        [("2", d, "A", 0.0, "EUR", "Bizum"), ("2", d, "A", 0.0, "EUR", "Bizum")],
    ]

    def run():
        ledger_stream.start_balance_stream(spark, source, f"{root}/cp", f"{root}/out").awaitTermination()

    for rows in parts:
        spark.createDataFrame(rows, LEDGER_SCHEMA).repartition(1).write.mode("append").parquet(source)
        run()
    result = {r.customer_code: (r.entries, r.balance) for r in ledger_stream.balance_result(spark, f"{root}/out").collect()}
    assert result == {"A": (4, 10.11), "B": (1, None)}


def test_stopped_archive_merge_loses_nothing(spark, scratch_dir, monkeypatch):
    """A stop after a day folder is gone and before its new state is in place."""
    archive, store = os.path.join(scratch_dir, "archive"), os.path.join(scratch_dir, "store")
    merge_log_batch(spark, archive, store, lines_df(spark, [LINE.format(ip=i, day=1, page=1) for i in (1, 2, 3)]), 0)

    def stopped(*args, **kwargs):
        os.rename(os.path.join(archive, "date=2024-03-01"), os.path.join(scratch_dir, "gone"))
        raise RuntimeError("stopped")

    batch = lines_df(spark, [LINE.format(ip=4, day=1, page=1)])
    with monkeypatch.context() as patch:
        patch.setattr(incremental, "write_archive", stopped)
        with pytest.raises(RuntimeError):
            merge_log_batch(spark, archive, store, batch, 2)
    assert merge_log_batch(spark, archive, store, batch, 2)
    assert read_archive(spark, archive).count() == 4
    with pytest.raises(ValueError):
        merge_log_batch(spark, archive, store, batch, 1)  # never merged, and too late


def test_compacted_batches_are_not_read_again(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(common, "COMPACTED_EVERY", 2)
    schema, root = common.StructType().add("name", "string").add("total", "long"), f"{scratch_dir}/out"
    batches = [[("a", 1), ("b", 1)], [("a", 2)], [("a", 5), ("c", 1)]]
    for number, rows in enumerate(batches):
        common.write_updates(spark.createDataFrame(rows, schema), root, number, schema, ["name"])
    common.write_updates(spark.createDataFrame(batches[1], schema), root, 1, schema, ["name"])  # repeated after a stop
    common.write_batch(spark.createDataFrame([("never read", 9)], schema), root, 0)
    found = common.current_rows(spark, root, schema, ["name"])
    assert sorted(map(tuple, found.collect())) == [("a", 5), ("b", 1), ("c", 1)]


def run_message_streams(spark, scratch_dir, batches):
    """Feed batches of messages one by one, with a stop after each, and return both results."""
    source = os.path.join(scratch_dir, "messages")
    for rows in batches:
        spark.createDataFrame(rows, MESSAGE_SCHEMA).repartition(1).write.mode("append").parquet(source)
        for name, begin in (("silence", messages.start_silence_stream), ("corrections", messages.start_correction_stream)):
            begin(spark, source, f"{scratch_dir}/{name}-state", f"{scratch_dir}/{name}").awaitTermination()
    found = messages.silence_result(spark, f"{scratch_dir}/silence"), messages.correction_result(spark, f"{scratch_dir}/corrections")
    return [sorted(tuple(r) for r in x.collect()) for x in found]


def test_silent_sensors_and_resent_messages(spark, scratch_dir):
    start, hour = dt.datetime(2024, 3, 1), dt.timedelta(hours=1)

    def sent(sensor, number, hours, value=1.0):
        return (sensor, number, start, value, start + hours * hour)

    batches = [
        [sent("a", 1, 0), sent("b", 1, 0), sent("a", 2, 6), sent("a", 1, 6, 2.0)],  # a answers at the last moment
        [sent("a", 3, 12.1), sent("b", 1, 12.2, 3.0)],  # both were silent, b since the start
        [sent("c", 1, 20), sent("a", 1, 24, 4.0), sent("b", 1, 36.3, 5.0), sent("c", 1, 44, 6.0), sent("c", 1, 44, 7.0)],
    ]
    silent, resent = run_message_streams(spark, scratch_dir, batches)
    expected = [("a", 6), ("a", 12.1), ("a", 24), ("b", 0), ("b", 12.2), ("b", 36.3), ("c", 20)]  # c may still answer
    assert silent == [(s, start + h * hour, start + (h + 6) * hour) for s, h in expected]
    assert [(s, number, (a - start) / hour, (b - start) / hour, x, y) for s, number, a, b, x, y in resent] == [
        ("a", 1, 0, 6, 1.0, 2.0), ("a", 1, 0, 24, 1.0, 4.0), ("a", 1, 6, 24, 2.0, 4.0),
        ("b", 1, 0, 12.2, 1.0, 3.0), ("c", 1, 20, 44, 1.0, 6.0), ("c", 1, 20, 44, 1.0, 7.0),
    ]
