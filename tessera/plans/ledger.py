"""Ledger analyses over ``ledger_entries``, ``account_holders`` and ``currency_rates``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import holders as holder_ops
from tessera.operators import ledger as ledger_ops
from tessera.operators import identities, ledger_files, statements, totals
from tessera.operators.joins import Lookup, enrich
from tessera.operators.timeseries import temporal_analysis, window_stats, rolling_stats
from tessera.sources.tables import read_table

# Reference date of the holder age flags in the standard reports.
REPORT_AS_OF = "2025-01-01"


def _ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ledger_entries")


def _holders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "account_holders")


def customer_summary(spark: SparkSession, tables_dir: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """One row per account code with balance, latest entry, holder details and flags."""
    return ledger_ops.customer_summary(_ledger(spark, tables_dir), _holders(spark, tables_dir), as_of)


def customer_profile(spark: SparkSession, tables_dir: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """One row per account code with its latest entry and holder details."""
    return ledger_ops.customer_profile(_ledger(spark, tables_dir), _holders(spark, tables_dir), as_of)


def transaction_detail(spark: SparkSession, tables_dir: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """One row per entry and matching holder with the three statistics and flags."""
    return ledger_ops.transaction_detail(_ledger(spark, tables_dir), _holders(spark, tables_dir), as_of)


def max_amount_per_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every entry with the largest amount of its customer id."""
    return ledger_ops.with_max_amount(_ledger(spark, tables_dir))


def latest_date_per_pair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every entry with the latest date of its (customer id, code) pair."""
    return ledger_ops.with_latest_date(_ledger(spark, tables_dir))


def balance_per_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every entry with the exact balance of its code."""
    return ledger_ops.with_balance(_ledger(spark, tables_dir))


def holder_age_flags(spark: SparkSession, tables_dir: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Every holder row with ages under both rounding rules and both flags."""
    return holder_ops.holder_age_flags(_holders(spark, tables_dir), as_of)


def holder_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The holder master reduced to one row per code, deterministically."""
    return holder_ops.holder_dedup(_holders(spark, tables_dir))


def holder_identities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The person behind each account code, spelling errors included."""
    return identities.holder_identities(_holders(spark, tables_dir))


def ledger_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals with all subtotals by currency, transaction type and month."""
    return totals.ledger_totals(_ledger(spark, tables_dir))


def unmatched_ledger_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger codes that no holder has, with their entry counts."""
    return ledger_ops.unmatched_codes(_ledger(spark, tables_dir), _holders(spark, tables_dir))


def balance_in_eur(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per code, the balance converted at the same day's reference rate."""
    return ledger_ops.balance_in_eur(_ledger(spark, tables_dir), read_table(spark, tables_dir, "currency_rates"))


def enrich_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries with holder details (by code) and the same day's rate (by currency and date).

    Holders grow with the data, so their join is the balanced shuffle join; the rate table
    is a fixed reference list and is broadcast. Keys compare exactly.
    """
    rates = read_table(spark, tables_dir, "currency_rates")
    return enrich(
        _ledger(spark, tables_dir),
        [
            Lookup(_holders(spark, tables_dir), ["customer_code"]),
            Lookup(rates, {"currency": "currency", "txn_date": "rate_date"}, broadcast=True),
        ],
    )


def ledger_duplicate_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger rows exported more than once, with the number of copies."""
    return ledger_ops.duplicate_entries(_ledger(spark, tables_dir))


def holder_code_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account codes registered with more than one distinct holder row."""
    return holder_ops.code_conflicts(_holders(spark, tables_dir))


def ledger_daily_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average, total and spread of amounts per currency (as given) and UTC day."""
    return window_stats(_ledger(spark, tables_dir), "txn_date", ["currency"], "amount", "1 day")


def ledger_amount_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days whose mean amount per transaction type strays from its 30-day baseline."""
    return temporal_analysis(
        _ledger(spark, tables_dir), "txn_date", ["txn_type"], "amount", "1 day", "1 day", 30, 3.0
    )


def rolling_flows_per_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily flows per code with a baseline over its last seven active days."""
    daily = window_stats(_ledger(spark, tables_dir), "txn_date", ["customer_code"], "amount", "1 day")
    return rolling_stats(daily, ["customer_code"], 7)


def monthly_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account code and month, the statement in euros at the latest known rates."""
    return statements.monthly_statements(_ledger(spark, tables_dir), read_table(spark, tables_dir, "currency_rates"))


def ledger_export_differences(spark: SparkSession, tables_dir: str, year: int = 2025) -> DataFrame:
    """Entries of a year that the ledger and its exported lines hold in different numbers."""
    exported = ledger_files.parse_entry_lines(read_table(spark, tables_dir, "ledger_export"))
    in_year = F.col("txn_date").between(F.make_date(F.lit(year), F.lit(1), F.lit(1)), F.make_date(F.lit(year), F.lit(12), F.lit(31)))
    entries = exported.where(F.col("rejected_line").isNull() & in_year)
    return ledger_files.count_differences(_ledger(spark, tables_dir).where(in_year), entries)


# --- reference SQL (DuckDB dialect), for checking the functions above ----------------------

_CLEAN_LEDGER = """
l AS (
  SELECT customer_id, txn_date, customer_code,
         CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount, currency, txn_type
  FROM ledger_entries
)"""

_BEST_HOLDER = """
holder AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_code ORDER BY
        address ASC NULLS LAST, national_id ASC NULLS LAST, first_name ASC NULLS LAST,
        surname1 ASC NULLS LAST, surname2 ASC NULLS LAST, birth_date ASC NULLS LAST) AS rn
    FROM account_holders) WHERE rn = 1
)"""

HOLDER_DEDUP_SQL = f"WITH {_BEST_HOLDER.strip()} SELECT * FROM holder"

_PER_CODE_ENTRY = """
picked AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY coalesce(customer_code, '') ORDER BY
        txn_date DESC NULLS LAST, customer_id DESC NULLS LAST, amount DESC NULLS LAST,
        currency DESC NULLS LAST, txn_type DESC NULLS LAST, customer_code DESC NULLS LAST) AS rn
    FROM l) WHERE rn = 1
)"""

CUSTOMER_SUMMARY_SQL = f"""
WITH {_CLEAN_LEDGER.strip()}, {_BEST_HOLDER.strip()}, {_PER_CODE_ENTRY.strip()},
by_id AS (SELECT customer_id, max(amount) AS max_amount FROM l
          WHERE customer_id IS NOT NULL GROUP BY customer_id),
by_pair AS (SELECT customer_id, customer_code, max(txn_date) AS latest_date FROM l
            WHERE customer_id IS NOT NULL AND customer_code IS NOT NULL GROUP BY ALL),
by_code AS (SELECT customer_code, round(sum(CAST(amount AS DECIMAL(38, 18))), 2) AS balance FROM l
            WHERE customer_code IS NOT NULL GROUP BY customer_code)
SELECT coalesce(p.customer_id, '') AS customer_id, p.txn_date, coalesce(p.customer_code, '') AS customer_code,
       p.amount, coalesce(p.currency, '') AS currency, coalesce(p.txn_type, '') AS txn_type,
       i.max_amount, pr.latest_date, CAST(c.balance AS DOUBLE) AS balance,
       coalesce(h.first_name, '') AS first_name, coalesce(h.surname1, '') AS surname1,
       coalesce(h.surname2, '') AS surname2, coalesce(h.address, '') AS address, h.birth_date,
       coalesce(h.national_id, '') AS national_id,
       concat_ws(' ', coalesce(h.first_name, ''), coalesce(h.surname1, ''), coalesce(h.surname2, '')) AS full_name,
       CASE WHEN floor(datediff('day', h.birth_date, DATE '{REPORT_AS_OF}') / 365) < 30 THEN 'SI' ELSE 'NO' END AS under_30
FROM picked p
LEFT JOIN by_id i ON p.customer_id = i.customer_id
LEFT JOIN by_pair pr ON p.customer_id = pr.customer_id AND p.customer_code = pr.customer_code
LEFT JOIN by_code c ON p.customer_code = c.customer_code
LEFT JOIN holder h ON p.customer_code = h.customer_code
"""

CUSTOMER_PROFILE_SQL = f"""
WITH l AS (FROM ledger_entries), {_BEST_HOLDER.strip()}, {_PER_CODE_ENTRY.strip()}
SELECT coalesce(p.customer_id, '') AS customer_id, p.txn_date, coalesce(p.customer_code, '') AS customer_code,
       p.amount, coalesce(p.currency, '') AS currency, coalesce(p.txn_type, '') AS txn_type,
       coalesce(h.first_name, '') AS first_name, coalesce(h.surname1, '') AS surname1,
       coalesce(h.surname2, '') AS surname2, coalesce(h.address, '') AS address, h.birth_date,
       coalesce(h.national_id, '') AS national_id,
       concat_ws(' ', coalesce(h.first_name, ''), coalesce(h.surname1, ''), coalesce(h.surname2, '')) AS full_name,
       CASE WHEN floor(datediff('day', h.birth_date, DATE '{REPORT_AS_OF}') / 365) < 30 THEN 'SI' ELSE 'NO' END AS under_30
FROM picked p LEFT JOIN holder h ON p.customer_code = h.customer_code
"""

TRANSACTION_DETAIL_SQL = f"""
WITH {_CLEAN_LEDGER.strip()},
by_id AS (SELECT customer_id, max(amount) AS max_amount FROM l
          WHERE customer_id IS NOT NULL GROUP BY customer_id),
by_pair AS (SELECT customer_id, customer_code, max(txn_date) AS latest_date FROM l
            WHERE customer_id IS NOT NULL AND customer_code IS NOT NULL GROUP BY ALL),
by_code AS (SELECT customer_code, round(sum(CAST(amount AS DECIMAL(38, 18))), 2) AS balance FROM l
            WHERE customer_code IS NOT NULL GROUP BY customer_code)
SELECT e.customer_id, e.txn_date, e.customer_code, coalesce(e.amount, 0) AS amount, e.currency, e.txn_type,
       coalesce(i.max_amount, 0) AS max_amount, pr.latest_date, coalesce(CAST(c.balance AS DOUBLE), 0) AS balance,
       coalesce(h.first_name, '') AS first_name, coalesce(h.surname1, '') AS surname1,
       coalesce(h.surname2, '') AS surname2, coalesce(h.address, '') AS address, h.birth_date,
       coalesce(h.national_id, '') AS national_id,
       concat_ws(' ', coalesce(h.first_name, ''), coalesce(h.surname1, ''), coalesce(h.surname2, '')) AS full_name,
       CASE WHEN round(datediff('day', h.birth_date, DATE '{REPORT_AS_OF}') / 365) < 30 THEN 'SI' ELSE 'NO' END AS under_30
FROM l e
LEFT JOIN by_id i ON e.customer_id = i.customer_id
LEFT JOIN by_pair pr ON e.customer_id = pr.customer_id AND e.customer_code = pr.customer_code
LEFT JOIN by_code c ON e.customer_code = c.customer_code
LEFT JOIN account_holders h ON e.customer_code = h.customer_code
"""

MAX_AMOUNT_PER_ID_SQL = """
SELECT e.*, CASE WHEN e.customer_id IS NOT NULL THEN
         max(CASE WHEN isnan(e.amount) THEN NULL ELSE e.amount END) OVER (PARTITION BY e.customer_id) END AS max_amount
FROM ledger_entries e
"""

LATEST_DATE_PER_PAIR_SQL = """
SELECT e.*, CASE WHEN e.customer_id IS NOT NULL AND e.customer_code IS NOT NULL THEN
         max(e.txn_date) OVER (PARTITION BY e.customer_id, e.customer_code) END AS latest_date
FROM ledger_entries e
"""

BALANCE_PER_CODE_SQL = """
SELECT e.*, CASE WHEN e.customer_code IS NOT NULL THEN CAST(round(
         sum(CAST(CASE WHEN isnan(e.amount) THEN NULL ELSE e.amount END AS DECIMAL(38, 18)))
         OVER (PARTITION BY e.customer_code), 2) AS DOUBLE) END AS balance
FROM ledger_entries e
"""

HOLDER_AGE_FLAGS_SQL = f"""
SELECT customer_code, birth_date,
       CAST(floor(datediff('day', birth_date, DATE '{REPORT_AS_OF}') / 365) AS INTEGER) AS age_floor,
       CAST(round(datediff('day', birth_date, DATE '{REPORT_AS_OF}') / 365) AS INTEGER) AS age_nearest,
       CASE WHEN floor(datediff('day', birth_date, DATE '{REPORT_AS_OF}') / 365) < 30 THEN 'SI' ELSE 'NO' END AS under_30_floor,
       CASE WHEN round(datediff('day', birth_date, DATE '{REPORT_AS_OF}') / 365) < 30 THEN 'SI' ELSE 'NO' END AS under_30_nearest
FROM account_holders
"""

UNMATCHED_LEDGER_CODES_SQL = """
SELECT customer_code, count(*) AS entries FROM ledger_entries e
WHERE customer_code IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM account_holders h WHERE h.customer_code = e.customer_code)
GROUP BY customer_code
"""

BALANCE_IN_EUR_SQL = """
WITH r AS (SELECT DISTINCT upper(trim(currency)) AS cur, rate_date, rate_to_eur FROM currency_rates),
e AS (SELECT customer_code, txn_date, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount,
             upper(trim(currency)) AS cur FROM ledger_entries WHERE customer_code IS NOT NULL)
SELECT e.customer_code,
       sum(CASE WHEN e.amount IS NOT NULL AND r.rate_to_eur IS NOT NULL THEN e.amount * r.rate_to_eur END) AS balance_eur,
       count(CASE WHEN e.amount IS NOT NULL AND r.rate_to_eur IS NOT NULL THEN 1 END) AS converted,
       count(CASE WHEN e.amount IS NOT NULL AND r.rate_to_eur IS NULL THEN 1 END) AS unconverted
FROM e LEFT JOIN r ON e.cur = r.cur AND e.txn_date = r.rate_date
GROUP BY e.customer_code
"""

ENRICH_LEDGER_SQL = """
SELECT e.*, h.first_name, h.surname1, h.surname2, h.address, h.birth_date, h.national_id, r.rate_to_eur
FROM ledger_entries e
LEFT JOIN account_holders h ON e.customer_code = h.customer_code
LEFT JOIN (SELECT DISTINCT * FROM currency_rates) r ON e.currency = r.currency AND e.txn_date = r.rate_date
"""

def _daily_stats_sql(group: str) -> str:
    return f"""
SELECT {group}, CAST(txn_date AS TIMESTAMP) AS window_start,
       CAST(txn_date AS TIMESTAMP) + INTERVAL 1 DAY AS window_end,
       avg(m) AS avg_metric, sum(m) AS sum_metric, stddev_samp(m) AS stddev_metric
FROM (SELECT {group}, txn_date, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS m
      FROM ledger_entries WHERE txn_date IS NOT NULL)
GROUP BY ALL
"""


def _rolling_sql(stats: str, group: str, n: int) -> str:
    return f"""
SELECT *, avg(avg_metric) OVER w AS rolling_avg, sum(sum_metric) OVER w AS rolling_sum,
       stddev_samp(avg_metric) OVER w AS rolling_stddev
FROM ({stats})
WINDOW w AS (PARTITION BY {group} ORDER BY window_start ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)
"""


LEDGER_DAILY_FLOWS_SQL = _daily_stats_sql("currency")

LEDGER_AMOUNT_OUTLIERS_SQL = f"""
SELECT *, coalesce(abs(avg_metric - rolling_avg) > 3.0 * rolling_stddev, false) AS is_outlier
FROM ({_rolling_sql(_daily_stats_sql("txn_type"), "txn_type", 30)})
"""

ROLLING_FLOWS_PER_CODE_SQL = _rolling_sql(_daily_stats_sql("customer_code"), "customer_code", 7)

LEDGER_STREAM_BALANCE_SQL = """
SELECT customer_code, count(*) AS entries,
       CAST(round(sum(CAST(CASE WHEN isnan(amount) THEN NULL ELSE amount END AS DECIMAL(38, 18))), 2) AS DOUBLE) AS balance
FROM ledger_entries WHERE customer_code IS NOT NULL GROUP BY customer_code
"""

LEDGER_DUPLICATE_ENTRIES_SQL = """
SELECT customer_id, txn_date, customer_code, amount, currency, txn_type, count(*) AS copies
FROM ledger_entries GROUP BY ALL HAVING count(*) > 1
"""

HOLDER_CODE_CONFLICTS_SQL = """
SELECT customer_code, CAST(sum(n) AS BIGINT) AS holder_rows, count(*) AS distinct_rows
FROM (SELECT customer_code, first_name, surname1, surname2, address, birth_date, national_id, count(*) AS n
      FROM account_holders GROUP BY ALL)
GROUP BY customer_code HAVING count(*) > 1
"""

MONTHLY_STATEMENTS_SQL = """
WITH e AS (SELECT customer_code, txn_date, upper(trim(currency)) AS currency,
                  CASE WHEN isfinite(amount) THEN CAST(amount AS DECIMAL(26, 14)) END AS amount
           FROM ledger_entries WHERE customer_code IS NOT NULL AND txn_date IS NOT NULL),
m AS (SELECT customer_code, CAST(date_trunc('month', txn_date) AS DATE) AS month,
             round(amount * CAST(rate_to_eur AS DECIMAL(11, 6)), 2)::DECIMAL(18, 2) AS eur
      FROM e ASOF LEFT JOIN currency_rates r ON e.currency = r.currency AND e.txn_date >= r.rate_date),
s AS (SELECT customer_code, month, coalesce(sum(eur) FILTER (eur > 0), 0) AS credits,
             coalesce(sum(eur) FILTER (eur < 0), 0) AS debits, count(*) AS entries,
             count(*) FILTER (eur IS NULL) AS unconverted FROM m GROUP BY ALL),
b AS (SELECT *, sum(credits + debits) OVER (PARTITION BY customer_code ORDER BY month) AS closing FROM s)
SELECT customer_code, month, CAST(closing - credits - debits AS DOUBLE) AS opening_balance,
       CAST(credits AS DOUBLE) AS credits, CAST(debits AS DOUBLE) AS debits,
       CAST(closing AS DOUBLE) AS closing_balance, entries, unconverted
FROM b
"""

LEDGER_TOTALS_SQL = """
WITH e AS (SELECT upper(trim(currency)) AS currency, txn_type, CAST(date_trunc('month', txn_date) AS DATE) AS month,
                  CASE WHEN isfinite(amount) THEN CAST(CAST(amount AS VARCHAR) AS DECIMAL(38, 15)) END AS amount
           FROM ledger_entries)
SELECT concat_ws(',', CASE WHEN grouping(currency) = 0 THEN 'currency' END, CASE WHEN grouping(txn_type) = 0 THEN 'txn_type' END,
                 CASE WHEN grouping(month) = 0 THEN 'month' END) AS grouped_by,
       currency, txn_type, month, count(*) AS entries, CAST(round(sum(amount), 2) AS DOUBLE) AS total
FROM e GROUP BY CUBE (currency, txn_type, month)
"""
