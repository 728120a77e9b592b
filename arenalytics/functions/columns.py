"""Scalar column functions: ratios, rounding, flags, hashing and rule notes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_SPACE = 2 ** 32


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_ratio(num: Column | str, den: Column | str, on_zero: str = "null") -> Column:
    """Real division that never raises.

    A NULL divisor gives NULL. A zero divisor gives NULL (``on_zero='null'``)
    or divides by one (``on_zero='one'``).
    """
    n = _col(num).cast("double")
    d = _col(den).cast("double")
    if on_zero == "null":
        return F.try_divide(n, F.nullif(d, F.lit(0.0)))
    if on_zero == "one":
        return F.try_divide(n, F.when(d == 0, F.lit(1.0)).otherwise(d))
    raise ValueError(f"on_zero must be 'null' or 'one', not {on_zero!r}")


def round_half_up(c: Column | str, digits: int = 0) -> Column:
    """Round half away from zero to ``digits`` places, as a double."""
    return F.round(_col(c).cast("double"), digits)


def scaled_round(c: Column | str, factor: float, digits: int) -> Column:
    """Multiply (for a percent, say) and round half away from zero."""
    return round_half_up(_col(c).cast("double") * F.lit(float(factor)), digits)


def flag_indicator(c: Column | str) -> Column:
    """1 when a flag is true or 1, otherwise 0 (NULL included)."""
    return F.when(_col(c).cast("int") == 1, F.lit(1)).otherwise(F.lit(0))


def not_missing(c: Column | str, numeric: bool = True) -> Column:
    """True when the value is neither NULL nor (for doubles) NaN."""
    col = _col(c)
    return col.isNotNull() & ~F.isnan(col) if numeric else col.isNotNull()


def row_hash(key: Column | str, seed: int = 42) -> Column:
    """Integer of the first 8 hex digits of md5('seed:key'), in [0, 2^32).

    It depends only on the key, so splits and samples built on it do not
    change with row order or partitioning. A null key hashes like an empty one.
    """
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(_col(key).cast("string"), F.lit("")))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")


def explain_rules(rules: Sequence[tuple[str, Column]], default: str) -> Column:
    """The names of the rules that hold, in order, or ``[default]`` when none does.

    A rule whose condition is NULL does not hold.
    """
    fired = F.array(*[F.when(cond, F.lit(name)) for name, cond in rules])
    kept = F.array_compact(fired)
    return F.when(F.size(kept) > 0, kept).otherwise(F.array(F.lit(default)))
