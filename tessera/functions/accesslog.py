"""Expressions over web-server access-log lines (Common Log Format).

A line reads ``ip ident user [dd/MMM/yyyy:HH:mm:ss Z] "method url protocol" status size``,
optionally followed by a referrer and a user agent. The pattern is searched, not anchored,
so leading junk and Combined Log Format suffixes are tolerated; a line where it fits nowhere
yields six empty strings.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Groups: 1 ip, 2 time text, 3 method, 4 url, 5 status (three digits), 6 size.
# ident and user are two non-space runs; the protocol is a non-space run that is not kept.
LOG_LINE_PATTERN = r'(\S+) \S+ \S+ \[([^\]]+)\] "(\S+) (\S+) \S+" (\d{3}) (\S+)'

# Field names in group order.
LOG_FIELDS = ("ip", "timestamp_str", "method", "url", "status_code", "response_size")

# Time text such as 05/Mar/2021:10:00:00 +0000: two-digit day, English month, numeric offset.
LOG_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"

# Columns that identify a parsed row; cleaning removes exact repeats over all of them.
PARSED_COLUMNS = LOG_FIELDS + ("timestamp",)


# The whole line becomes its fields, one per line, in one match: the first fit of the pattern, or
# all fields empty. The time text comes last, as it alone may hold a line break.
_FIRST_FIT = rf"(?s)\A.*?{LOG_LINE_PATTERN}.*\z|\A.*\z"
_FIT_ORDER = ("ip", "method", "url", "status_code", "response_size", "timestamp_str")
_FITTED = "\n".join(f"${LOG_FIELDS.index(field) + 1}" for field in _FIT_ORDER)


def log_parts(value: Column | str) -> Column:
    """All fields of the line as an array, for ``log_field``; one pattern match."""
    return F.split(F.regexp_replace(value, _FIRST_FIT, _FITTED), "\n", len(_FIT_ORDER))


def log_field(parts: Column | str, field: str) -> Column:
    """One field of ``log_parts``, or '' when the line pattern fits nowhere."""
    return F.get(parts, F.lit(_FIT_ORDER.index(field)))


def log_time(timestamp_str: Column | str) -> Column:
    """The time text as an instant, or NULL when it does not read (never an error)."""
    c = F.col(timestamp_str) if isinstance(timestamp_str, str) else timestamp_str
    return F.try_to_timestamp(c, F.lit(LOG_TIME_FORMAT))


def query_params(url: Column | str) -> Column:
    """Text after the first '?' up to any next '?'; NULL when there is no '?'.

    ``/a`` gives NULL, ``/a?`` gives '', ``/a?x=1?y`` gives ``x=1`` and ``/a?x=1#f`` gives
    ``x=1#f`` (fragments are kept).
    """
    c = F.col(url) if isinstance(url, str) else url
    return F.get(F.split(c, "[?]"), 1)


def is_error_status(status_code: Column | str = "status_code") -> Column:
    """True for 4xx and 5xx statuses (text starting with '4' or '5')."""
    c = F.col(status_code) if isinstance(status_code, str) else status_code
    return c.startswith("4") | c.startswith("5")


def response_bytes(response_size: Column | str = "response_size") -> Column:
    """The size as a number, NULL unless it is all digits (``-`` means no body was counted)."""
    c = F.col(response_size) if isinstance(response_size, str) else response_size
    return F.when(c.rlike("^[0-9]+$"), c.try_cast("double"))
