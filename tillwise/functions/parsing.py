"""Column expressions that turn landed feed text into typed values.

All of them are built from Spark SQL functions so they stay inside
whole-stage code generation; none of them needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain decimal text: optional sign, digits with an optional fraction.
PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

# Date layouts accepted by the feeds, as (shape, Spark pattern).
DATE_LAYOUTS = (
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "yyyy-MM-dd"),
    (r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$", "MM/dd/yyyy"),
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$", "yyyy-MM-dd HH:mm:ss"),
)

# Letters that have case; Python's str.title starts a word after anything else.
_CASED = r"\p{Lu}\p{Ll}\p{Lt}"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c) -> Column:
    """Trimmed text, with empty or white-space-only text as null."""
    t = F.trim(_col(c))
    return F.when(F.length(t) > 0, t)


def clean_id(c) -> Column:
    """Identifier: trimmed, blank becomes null."""
    return blank_to_null(c)


def parse_number(c) -> Column:
    """Trimmed plain decimal text as double; anything else is null."""
    t = F.trim(_col(c))
    return F.when(t.rlike(PLAIN_NUMBER), t.try_cast("double"))


def parse_date(c) -> Column:
    """Trimmed text in one of the feed date layouts as a date, else null."""
    t = F.trim(_col(c))
    expr = None
    for shape, pattern in DATE_LAYOUTS:
        if "HH" in pattern:
            value = F.to_date(F.try_to_timestamp(t, F.lit(pattern)))
        else:
            value = F.try_to_date(t, pattern)
        expr = F.when(t.rlike(shape), value) if expr is None else expr.when(t.rlike(shape), value)
    return expr


def title_case(c) -> Column:
    """Python ``str.title`` over trimmed, lower-cased text.

    The text is split into runs of cased letters and runs of anything else;
    each letter run gets its first letter upper-cased.
    """
    runs = F.regexp_extract_all(F.lower(F.trim(_col(c))),
                                F.lit(f"([{_CASED}]+|[^{_CASED}]+)"), 1)
    return F.array_join(F.transform(runs, lambda r: F.initcap(r)), "")


def label(c) -> Column:
    """Category text: trimmed, title-cased; blank becomes null.

    Text of ASCII letters and spaces only title-cases exactly like
    ``initcap``, which skips the regular-expression split for most values.
    """
    t = blank_to_null(c)
    return (F.when(t.rlike("^[A-Za-z ]+$"), F.initcap(F.lower(t)))
            .when(t.isNotNull(), title_case(t)))


def upper_code(c) -> Column:
    """Status-like code: trimmed upper case; blank becomes null."""
    return F.upper(blank_to_null(c))


def lower_text(c) -> Column:
    """E-mail-like text: trimmed lower case; blank becomes null."""
    return F.lower(blank_to_null(c))


def non_negative(c) -> Column:
    """Negative values become 0; null stays null."""
    c = _col(c)
    return F.when(c < 0, F.lit(0.0)).otherwise(c)


def last_word(c) -> Column:
    """Last white-space-separated word of a text."""
    return F.regexp_extract(F.trim(_col(c)), r"(\S+)$", 1)


def date_key(c) -> Column:
    """Date as a yyyymmdd integer, null-safe."""
    c = _col(c)
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def money_text(c) -> Column:
    """Spreadsheet money text as double.

    Currency symbols, spaces and thousands commas are removed; ``(x)`` is
    negative; ``x%`` is a fraction; placeholders such as ``n/a`` or ``-``
    are null; anything else that does not parse is null.
    """
    t = F.trim(_col(c).cast("string"))
    low = F.lower(t)
    stripped = F.regexp_replace(t, r"[$€£¥₹,\s]", "")
    negative = stripped.rlike(r"^\(.*\)$")
    inner = F.regexp_replace(stripped, r"^\((.*)\)$", "$1")
    percent = inner.endswith("%")
    digits = F.regexp_replace(inner, "%$", "")
    number = F.when(digits.rlike(PLAIN_NUMBER), digits.try_cast("double"))
    number = F.when(percent, number / 100.0).otherwise(number)
    number = F.when(negative, -number).otherwise(number)
    placeholder = low.isin("", "-", "n/a", "null", "none", "nan", "na")
    return F.when(t.isNull() | placeholder, F.lit(None).cast("double")).otherwise(number)
