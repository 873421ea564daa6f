"""Money arithmetic that does not depend on row order.

Amounts arrive as doubles. Summing doubles gives last-bit differences that depend on the
order in which partitions are combined, so balances are summed as decimals: each double is
converted through its shortest decimal text (``1234.5600000001`` stays exact), summed
exactly, then rounded half up to cents.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Wide enough for the float noise seen in exports (up to 18 decimals) and for sums of
# 10^20 in magnitude, far beyond any ledger total.
EXACT_MONEY = DecimalType(38, 18)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL; every other value, NULL included, passes through."""
    c = _col(c)
    return F.when(F.isnan(c), F.lit(None)).otherwise(c)


def exact_amount(c: Column | str) -> Column:
    """The amount as an exact decimal; NaN and NULL give NULL.

    An amount that does not fit (1e20 or more, or infinite) raises an error when the query
    runs, as leaving it out would make an exact sum wrong.
    """
    amount = nan_to_null(c)
    too_large = F.raise_error(F.concat(F.lit("amount is too large for an exact sum: "), amount.cast("string")))
    return F.coalesce(amount.try_cast(EXACT_MONEY), F.when(amount.isNotNull(), too_large.cast(EXACT_MONEY)))


def exact_sum(c: Column | str) -> Column:
    """Aggregate: exact decimal sum of an amount column (NULL when no amount is a number)."""
    return F.sum(exact_amount(c))


def to_cents(total: Column) -> Column:
    """Round an exact decimal total half up to 2 places and return it as a double."""
    return F.round(total, 2).cast("double")
