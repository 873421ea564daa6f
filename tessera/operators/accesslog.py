"""Access-log parsing, validation and de-duplication.

``parse_lines`` -> six text fields and ``timestamp`` for every line (malformed ones included).
``clean`` -> rows with a readable time and non-empty method, url and status, exact repeats
over the seven parsed columns removed, plus ``query_params``.
``rejects`` -> the raw lines that yield no clean row, with a reason.

Everything is a projection or a filter except the de-duplication, which Spark plans as a
partial aggregation: repeated lines (such as a health probe sending identical requests in
the same second) collapse map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.accesslog import LOG_FIELDS, PARSED_COLUMNS, log_field, log_parts, log_time, query_params
from tessera.functions.utc import utc_day_text

REASON_NO_MATCH = "no_match"
REASON_BAD_TIMESTAMP = "bad_timestamp"


def parse_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """One row per line: ip, timestamp_str, method, url, status_code, response_size and the
    parsed ``timestamp`` (NULL when unreadable). The raw line is not kept."""
    parts = lines.select(log_parts(value).alias("_parts"))
    fields = parts.select(*[log_field("_parts", f).alias(f) for f in LOG_FIELDS])
    return fields.select(*LOG_FIELDS, log_time("timestamp_str").alias("timestamp"))


def clean(parsed: DataFrame) -> DataFrame:
    """Valid, distinct rows of ``parse_lines`` output, with ``query_params``.

    Valid means a readable time and non-empty method, url and status. For ``parse_lines``
    output a readable time implies the rest: the time is only read when the line pattern
    fits, and a fitting line always has a method, url and three-digit status.

    Repeats are removed by grouping on the six text fields and carrying the parsed time as
    an aggregate; the time is a function of its own text, so this is exactly "distinct over
    all seven columns". Testing the time after the aggregation keeps the test after the
    shuffle: a filter on the parsed fields would be pushed below the parse and run the line
    pattern a second time in the scan.
    """
    distinct = parsed.groupBy(*LOG_FIELDS).agg(F.max("timestamp").alias("timestamp"))
    kept = distinct.where(F.col("timestamp").isNotNull())
    return kept.select(*PARSED_COLUMNS, query_params("url").alias("query_params"))


def clean_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Parse and clean raw lines in one plan."""
    return clean(parse_lines(lines, value))


def with_archive_date(clean_rows: DataFrame) -> DataFrame:
    """Add ``date``, the UTC day of the request as ``yyyy-MM-dd`` text (the archive partition)."""
    return clean_rows.select("*", utc_day_text("timestamp").alias("date"))


def rejects(lines: DataFrame, value: str = "value") -> DataFrame:
    """Lines that yield no clean row, repeats included: ``value`` (the raw line) and ``reason``.

    ``no_match`` when the line pattern fits nowhere; ``bad_timestamp`` when it fits but the
    time does not read. A line that fits always has a method, url and status, so these are
    the only ways a line is dropped (repeats are not rejects: they yield the same clean row).
    """
    parts = lines.select(F.col(value).alias("value"), log_parts(value).alias("_parts"))
    time = log_time(log_field("_parts", "timestamp_str"))
    reason = F.when(log_field("_parts", "ip") == "", F.lit(REASON_NO_MATCH)).when(time.isNull(), F.lit(REASON_BAD_TIMESTAMP))
    return parts.select("value", reason.alias("reason")).where(F.col("reason").isNotNull())
