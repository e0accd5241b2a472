"""Exact decimal sums, means and rates, rounded half away from zero.

Summing doubles gives results that depend on row order, and therefore on partitioning. Summing
Spark decimals is exact but several times slower. Each value therefore goes to the cheapest of
three accumulators that can represent it exactly:

* moderate values with at most 2 decimal places (nearly all data) are summed as integer hundredths;
* other values are summed as decimals with scale 18;
* very large values are split into whole trillions, summed as a double, and a remainder, summed as
  a decimal. This is exact up to a total of 1e27. Beyond that, extreme outliers still contribute to
  the result without causing an overflow.

The accumulators can also be stored as *partial sums*, to be merged later and rounded at the end.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, LongType, StructType

PARTIAL_SUM_SCHEMA = (
    StructType()
    .add("count", LongType())
    .add("hundredths", LongType())
    .add("decimals", DecimalType(38, 18))
    .add("trillions", DoubleType())
)

_INTEGER_LIMIT = "1e5"
_DECIMAL_LIMIT = "1e13"
_TRILLION = 10**12


def exact_sum(column: str) -> Column:
    """Aggregate: sum non-null values to 2 decimal places, or return null if there are none."""
    return _rounded_total(_partial_sum_exprs(column), divisor="1", places=2)


def exact_mean(column: str, places: int = 2) -> Column:
    """Aggregate: average non-null values to 0-2 decimal places, or return null if there are none."""
    totals = _partial_sum_exprs(column)
    return _rounded_total(totals, totals["count"], places)


def exact_partial_sum(column: str) -> Column:
    """Aggregate: sum non-null values into an unrounded :data:`PARTIAL_SUM_SCHEMA` struct."""
    return _to_partial_sum_struct(_partial_sum_exprs(column))


def merge_partial_sums(column: str) -> Column:
    """Aggregate: merge a column of partial sums into a single partial sum."""
    return _to_partial_sum_struct(
        {name: f"sum({total})" for name, total in _partial_sum_fields(column).items()}
    )


def finalize_sum(column: str) -> Column:
    """Convert a partial sum to the :func:`exact_sum` of its underlying values."""
    return _rounded_total(_partial_sum_fields(column), divisor="1", places=2)


def finalize_mean(column: str, places: int = 2) -> Column:
    """Convert a partial sum to the :func:`exact_mean` of its underlying values."""
    totals = _partial_sum_fields(column)
    return _rounded_total(totals, totals["count"], places)


def exact_percent(count_col: str, total_col: str) -> Column:
    """Return ``100 * count_col / total_col`` to 2 decimal places, for two count columns."""
    return F.expr(
        f"{_rounded_quotient_sql(f'10000 * `{count_col}`', f'`{total_col}`')} / 100"
    )


def _rounded_quotient_sql(dividend: str, divisor: str) -> str:
    """Build SQL rounding ``dividend / divisor`` to the nearest integer. Requires ``divisor > 0``."""
    return f"((2 * {dividend} + if({dividend} < 0, -1, 1) * {divisor}) div (2 * {divisor}))"


def _partial_sum_exprs(column: str) -> dict[str, str]:
    value = f"double(`{column}`)"
    decimal_value = f"try_cast(`{column}` AS DECIMAL(33, 3))"
    fits_hundredths = (
        f"(abs({value}) < {_INTEGER_LIMIT} AND rint({value} * 100) / 100 = {value})"
    )
    is_large = f"(abs({value}) >= {_DECIMAL_LIMIT})"
    remainder = f"({decimal_value} % {_TRILLION})"
    trillions = (
        f"coalesce(double({decimal_value} div {_TRILLION}), {value} / {_TRILLION})"
    )
    return {
        "count": f"count(`{column}`)",
        "hundredths": f"sum(if({fits_hundredths}, bigint(rint({value} * 100)), NULL))",
        "decimals": f"""sum(CASE WHEN {is_large} THEN cast({remainder} AS DECIMAL(38, 18))
            WHEN NOT {fits_hundredths} THEN try_cast(`{column}` AS DECIMAL(38, 18)) END)""",
        "trillions": f"sum(if({is_large}, {trillions}, NULL))",
    }


def _partial_sum_fields(column: str) -> dict[str, str]:
    return {name: f"`{column}`.{name}" for name in PARTIAL_SUM_SCHEMA.names}


def _to_partial_sum_struct(totals: Mapping[str, str]) -> Column:
    return F.expr(
        f"struct({', '.join(f'{total} AS {name}' for name, total in totals.items())})"
    )


def _rounded_total(totals: Mapping[str, str], divisor: str, places: int) -> Column:
    if not 0 <= places <= 2:
        raise ValueError(f"places must be 0, 1 or 2, not {places}")
    _, hundredths, decimals, trillions = totals.values()
    subtotal = f"(coalesce({hundredths}, 0) * 0.01 + coalesce({decimals}, 0))"
    total = f"(try_cast({trillions} AS DECIMAL(16, 0)) * {_TRILLION} + {subtotal})"
    scaled_quotient = _rounded_quotient_sql(
        hundredths, f"{divisor} * {10 ** (2 - places)}"
    )
    return F.expr(f"""
        CASE WHEN {trillions} IS NOT NULL THEN coalesce(
                double(round({total} / {divisor}, {places})), {trillions} / {divisor} * {_TRILLION})
            WHEN {decimals} IS NOT NULL THEN double(round({subtotal} / {divisor}, {places}))
            ELSE {scaled_quotient} / {10**places} END
        """)
