"""Money, percentage and interval helpers that handle zero divisors and bad input in any SQL mode."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

Z_95 = 1.96


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def finite_sql(value_sql: str) -> str:
    """Build SQL that maps NaN and infinite doubles to null, referencing ``value_sql`` only once.

    Modulo infinity leaves finite values unchanged and turns non-finite values into NaN.
    """
    return f"nanvl({value_sql} % double('inf'), NULL)"


def exact(amount: Column | str) -> Column:
    """Cast ``amount`` to a decimal with scale 12, so that sums do not depend on row order.

    Values with 16 or more integer digits become null, leaving headroom to sum billions of rows.
    """
    return _to_column(amount).try_cast("decimal(27, 12)")


def excess(amount: Column | str) -> Column:
    """Return a finite ``amount`` if it overflows the decimal used by ``exact``, otherwise null."""
    return F.when(F.abs(amount) >= 1e15, _to_column(amount))


def exact_sums(amount: Column, name: str) -> list[Column]:
    """Sum all finite amounts into ``name`` (decimal) and ``<name>_excess`` (overflow)."""
    return [
        F.sum(exact(amount)).alias(name),
        F.sum(excess(amount)).alias(f"{name}_excess"),
    ]


def round_half_up(amount: Column | str, places: int) -> Column:
    """Round a decimal half away from zero, and cast it to double."""
    return F.round(amount, places).cast("double")


def _null_safe_add(left: Column, right: Column) -> Column:
    return F.coalesce(left + right, left, right)


def _combine_totals(
    decimal_cols: Iterable, overflow_cols: Iterable, places: int
) -> Column:
    decimal_sum, overflow_sum = (
        reduce(_null_safe_add, map(F.sum, cols))
        for cols in (decimal_cols, overflow_cols)
    )
    return _null_safe_add(round_half_up(decimal_sum, places), overflow_sum)


def sum_amounts(*amounts: Column | str, places: int = 12) -> Column:
    """Aggregate all finite ``amounts`` into a rounded double sum, or null if there are none."""
    return _combine_totals(map(exact, amounts), map(excess, amounts), places)


def merge_partial_sums(*names: str, places: int) -> Column:
    """Merge partial aggregates from ``exact_sums`` into the total ``sum_amounts`` would return."""
    return _combine_totals(names, (f"{name}_excess" for name in names), places)


def round_to_long(value: Column) -> Column:
    """Round half away from zero to a long, returning 0 for null, NaN or out-of-range values."""
    in_range = (value >= -(2.0**63)) & (value < 2.0**63)
    return F.when(in_range, F.round(value).try_cast("long")).otherwise(0)


def percent(part: Column | str, total: Column | str) -> Column:
    """Return ``part`` as a percentage of ``total``, or null when ``total`` is 0."""
    return F.try_divide(_to_column(part) * 100.0, total)


def rounded_percent(part: Column | str, total: Column | str) -> Column:
    """Return the ratio of two counts as a percentage to one decimal, or null when ``total`` is 0.

    Uses integer arithmetic to guarantee half-up rounding, which floating-point division cannot.
    """
    total = _to_column(total)
    tenths = F.call_function(
        "div", _to_column(part) * 2000 + total, F.nullif(total * 2, F.lit(0))
    )
    return tenths / 10.0


def wilson_interval(successes: str, trials: str, z: float = Z_95) -> dict[str, Column]:
    """Return the success rate ``pct`` and its Wilson score bounds ``lo`` and ``hi``, in percent.

    All three are null with zero trials or when ``successes`` is null. See Wilson, "Probable
    inference, the law of succession, and statistical inference", JASA 22 (1927).
    """
    k = f"double({successes})"
    n = f"nullif(double({trials}), 0)"
    centre = f"{k} + {z * z / 2}D"
    margin = f"{z}D * sqrt({k} * ({n} - {k}) / {n} + {z * z / 4}D)"
    denominator = f"({n} + {z * z}D)"
    return {
        "pct": F.expr(f"100 * {k} / {n}"),
        "lo": F.expr(f"100 * if({k} = 0, 0, {centre} - {margin}) / {denominator}"),
        "hi": F.expr(
            f"if({k} = {n}, 100, 100 * ({centre} + {margin}) / {denominator})"
        ),
    }


def magnitude_bucket(column: str, resolution: float = 1.0) -> Column:
    """Return a log-scale bucket index, non-decreasing in ``column``, with about 0.4% bucket width.

    Values closer to zero than ``resolution`` are bucketed roughly linearly instead.
    """
    magnitude = f"least(abs({column}) / {resolution}D, 1e300)"
    return F.expr(f"bigint(signum({column}) * log1p({magnitude}) * 256)")


def hash_uniform(*columns: Column | str) -> Column:
    """Hash ``columns`` to a pseudo-random number in the open interval (0, 1).

    Unlike ``rand``, the result is deterministic across repartitioning and task retries.
    """
    return (F.shiftrightunsigned(F.xxhash64(*columns), 12) + 0.5) / 2.0**52
