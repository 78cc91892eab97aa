"""Text builders for reference SQL (DuckDB dialect) of the parsing rules.

The reference SQL of a query restates its result in plain SQL over the
landed tables, independently of the DataFrame code, so tests can compare
the two.  These helpers keep the shared parsing rules in one place.
"""

from __future__ import annotations

CASED = r"\p{Lu}\p{Ll}\p{Lt}"


def blank(c: str) -> str:
    return f"nullif(trim({c}), '')"


def number(c: str) -> str:
    t = f"trim({c})"
    return (f"(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
            f"THEN CAST({t} AS DOUBLE) END)")


def date(c: str) -> str:
    t = f"trim({c})"
    return ("(CASE "
            f"WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN CAST(try_strptime({t}, '%Y-%m-%d') AS DATE) "
            f"WHEN regexp_full_match({t}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') THEN CAST(try_strptime({t}, '%m/%d/%Y') AS DATE) "
            f"WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
            f"THEN CAST(try_strptime({t}, '%Y-%m-%d %H:%M:%S') AS DATE) END)")


def label(c: str) -> str:
    b = blank(c)
    runs = f"regexp_extract_all(lower({b}), '([{CASED}]+|[^{CASED}]+)')"
    return f"(CASE WHEN {b} IS NOT NULL THEN array_to_string(list_transform({runs}, lambda x: upper(x[1]) || x[2:]), '') END)"


def clip(expr: str) -> str:
    return f"(CASE WHEN ({expr}) < 0 THEN 0.0 ELSE ({expr}) END)"


def ratio_pos(num: str, den: str) -> str:
    return f"(CASE WHEN ({den}) > 0 THEN ({num}) / ({den}) END)"


def divide(num: str, den: str, alt: str = "0.0") -> str:
    return f"(CASE WHEN ({den}) IS NULL OR ({den}) = 0 THEN {alt} ELSE ({num}) / ({den}) END)"


def lines(table: str) -> str:
    """Each (source_file, raw_row) line of a landed table once."""
    return f"(SELECT DISTINCT ON (source_file, raw_row) * FROM {table})"


def with_ctes(ctes: dict[str, str], body: str) -> str:
    return "WITH " + ",\n".join(f"{name} AS ({sql})" for name, sql in ctes.items()) + "\n" + body


def bround(expr: str, digits: int) -> str:
    """Half-to-even rounding of the scaled double, as pandas and Spark ``bround`` do."""
    scale = 10 ** digits
    return f"(round_even(({expr}) * {scale}, 0) / {scale})"


def decimal_rounding(text: str) -> str:
    """Rewrite every ``round(x, n)`` to round the decimal form of ``x``.

    SQL ``ROUND`` on exact numerics rounds half away from zero on the decimal
    value; rounding a double directly can fall on the other side of a tie
    (154.325 held as 154.32499999999999).  Casting to DECIMAL first matches
    exact-numeric rounding and Spark's ``round`` of a double.
    """
    out, i = [], 0
    while True:
        j = text.find("round(", i)
        if j < 0 or (j > 0 and (text[j - 1].isalnum() or text[j - 1] == "_")):
            if j < 0:
                out.append(text[i:])
                break
            out.append(text[i:j + 6])
            i = j + 6
            continue
        out.append(text[i:j])
        k = j + len("round(")
        depth, m = 1, k
        while depth:
            depth += {"(": 1, ")": -1}.get(text[m], 0)
            m += 1
        inner = decimal_rounding(text[k:m - 1])
        expr, _, digits = inner.rpartition(",")
        out.append(f"CAST(round(CAST(({expr.strip()}) AS DECIMAL(38, 9)), {digits.strip()}) AS DOUBLE)")
        i = m
    return "".join(out)
