"""Null-safe ratios and aggregate helpers shared by marts and measures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio_pos(num, den) -> Column:
    """num / den when den > 0, else null."""
    num, den = _col(num), _col(den)
    return F.when(den > 0, num / den)


def ratio_nz(num, den) -> Column:
    """num / den when den is not zero, else null (SQL ``x / NULLIF(y, 0)``)."""
    num, den = _col(num), _col(den)
    return F.when(den != 0, num / den)


def divide(num, den, alternate: float = 0.0) -> Column:
    """Measure-language DIVIDE: ``alternate`` when den is 0 or null."""
    num, den = _col(num), _col(den)
    return F.when(den.isNull() | (den == 0), F.lit(alternate)).otherwise(num / den)


def sum0(c) -> Column:
    """Sum that is 0 over no values (null inputs ignored)."""
    return F.coalesce(F.sum(_col(c)), F.lit(0.0))


def count_where(cond) -> Column:
    """Number of rows where ``cond`` is true."""
    return F.count_if(_col(cond))


def sum_where(c, cond) -> Column:
    """Sum of ``c`` over rows where ``cond`` is true; null when none."""
    return F.sum(F.when(_col(cond), _col(c)))


def round2(c, digits: int = 2) -> Column:
    """Half away from zero, as SQL ROUND."""
    return F.round(_col(c), digits)


def bround2(c, digits: int = 2) -> Column:
    """Half to even, as pandas / numpy rounding."""
    return F.bround(_col(c), digits)


def literal_rows(columns: list[tuple[str, str]], rows: list[tuple]) -> Column:
    """Generator of fixed rows from one input row: ``select(literal_rows(...))``.

    ``columns`` are (name, type) pairs; each row is a tuple of Columns or
    plain values.  Used to unpivot one-row aggregates into labelled rows.
    """
    structs = []
    for row in rows:
        fields = []
        for (name, dtype), value in zip(columns, row):
            v = value if isinstance(value, Column) else F.lit(value)
            fields.append(v.cast(dtype).alias(name))
        structs.append(F.struct(*fields))
    return F.inline(F.array(*structs))


def round_scaled_even(c, digits: int) -> Column:
    """Half-to-even rounding of the scaled double (``rint(x * 10^d) / 10^d``).

    This is how array rounding in pandas and numpy behaves: 121.725 stored
    as 121.72500000000001 scales to exactly 12172.5 and rounds to 121.72,
    where rounding the decimal text (Spark ``bround``, Python ``round``)
    gives 121.73.
    """
    scale = float(10 ** digits)
    return F.bround(_col(c) * scale, 0) / scale
