"""Measure expressions written as text, compiled to Spark aggregate columns.

Supported: ``SUM``, ``AVERAGE``, ``MIN``, ``MAX`` and ``DISTINCTCOUNT`` of a
``table[column]``, ``COUNTROWS(table)``, ``DIVIDE(a, b[, alternate])``,
numbers, parentheses, ``+ - * /`` with the usual precedence and left
associativity, and names of other measures in a catalog (exact name,
case-insensitive).  Each expression becomes one aggregate ``Column``; a
batch of expressions over one table is evaluated by a single ``agg`` pass,
so the table is scanned once however many expressions there are.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TOKEN = re.compile(r"\s*(?:(\d+(?:\.\d*)?|\.\d+)|([A-Za-z_][A-Za-z0-9_ ]*?)\s*\[\s*([^\]]+?)\s*\]"
                    r"|([A-Za-z_][A-Za-z0-9_]*)|(\[[^\]]+\])|\"([^\"]*)\"|(.))")

AGGREGATES = ("SUM", "AVERAGE", "MIN", "MAX", "DISTINCTCOUNT", "COUNTROWS", "DIVIDE")


class ExpressionError(ValueError):
    """An expression that cannot be evaluated."""


@dataclass
class _Tok:
    kind: str
    value: object


def _tokens(text: str) -> list[_Tok]:
    out, pos = [], 0
    text = text.strip()
    while pos < len(text):
        m = _TOKEN.match(text, pos)
        if not m or m.end() == pos:
            break
        pos = m.end()
        num, tab, col, name, bracket, quoted, sym = m.groups()
        if num is not None:
            out.append(_Tok("num", float(num)))
        elif tab is not None:
            out.append(_Tok("ref", (tab.strip(), col.strip())))
        elif name is not None:
            out.append(_Tok("name", name))
        elif bracket is not None:
            out.append(_Tok("measure", bracket[1:-1].strip()))
        elif quoted is not None:
            out.append(_Tok("text", quoted))
        elif sym is not None and not sym.isspace():
            out.append(_Tok("sym", sym))
    return out


class MeasureCompiler:
    """Compile measure text against tables and a catalog of named measures."""

    def __init__(self, tables: dict[str, DataFrame], measures: dict[str, str] | None = None):
        self.tables = {k.lower(): v for k, v in tables.items()}
        self.measures = {k.lower(): v for k, v in (measures or {}).items()}
        self._stack: list[str] = []

    # -- resolution ---------------------------------------------------------
    def _named(self, name: str) -> Column:
        key = name.lower()
        if key not in self.measures:
            raise ExpressionError(f"unknown measure or function '{name}'")
        if key in self._stack:
            raise ExpressionError(f"measure '{name}' refers to itself")
        self._stack.append(key)
        saved = (self._toks, self._i)
        try:
            return self.compile(self.measures[key])
        finally:
            self._toks, self._i = saved
            self._stack.pop()

    # -- parsing ------------------------------------------------------------
    def compile(self, text: str) -> Column:
        body = text.split("=", 1)[1] if re.match(r"^\s*[^=()\[\]]+=[^=]", text) else text
        self._toks, self._i = _tokens(body), 0
        if not self._toks:
            raise ExpressionError("empty expression")
        value = self._sum()
        if self._i != len(self._toks):
            raise ExpressionError(f"unexpected '{self._toks[self._i].value}'")
        return value

    def _peek(self):
        return self._toks[self._i] if self._i < len(self._toks) else None

    def _take(self, sym: str | None = None) -> _Tok:
        tok = self._peek()
        if tok is None or (sym is not None and tok.value != sym):
            raise ExpressionError(f"expected '{sym}'" if sym else "unexpected end of expression")
        self._i += 1
        return tok

    def _sum(self) -> Column:
        left = self._product()
        while (tok := self._peek()) is not None and tok.kind == "sym" and tok.value in "+-":
            self._i += 1
            right = self._product()
            left = left + right if tok.value == "+" else left - right
        return left

    def _product(self) -> Column:
        left = self._unary()
        while (tok := self._peek()) is not None and tok.kind == "sym" and tok.value in "*/":
            self._i += 1
            right = self._unary()
            left = left * right if tok.value == "*" else F.when(right == 0, F.lit(0.0)).otherwise(left / right)
        return left

    def _unary(self) -> Column:
        tok = self._peek()
        if tok is not None and tok.kind == "sym" and tok.value == "-":
            self._i += 1
            return -self._unary()
        return self._atom()

    def _atom(self) -> Column:
        tok = self._take()
        if tok.kind == "num":
            return F.lit(tok.value)
        if tok.kind == "sym" and tok.value == "(":
            inner = self._sum()
            self._take(")")
            return inner
        if tok.kind == "measure":
            return self._named(tok.value)
        if tok.kind == "name":
            nxt = self._peek()
            if nxt is not None and nxt.kind == "sym" and nxt.value == "(":
                return self._call(tok.value.upper())
            return self._named(tok.value)
        raise ExpressionError(f"unexpected '{tok.value}'")

    def _column(self, fn: str) -> Column:
        """The ``table[column]`` that comes next."""
        ref = self._take()
        if ref.kind != "ref":
            raise ExpressionError(f"{fn} needs a table[column] argument")
        table, column = ref.value
        df = self.tables.get(table.lower())
        if df is None:
            raise ExpressionError(f"unknown table '{table}'")
        by_lower = {c.lower(): c for c in df.columns}
        if column.lower() not in by_lower:
            raise ExpressionError(f"unknown column '{table}[{column}]'")
        return F.col(by_lower[column.lower()])

    # -- hooks for filter contexts -------------------------------------------
    def _in_context(self, c: Column) -> Column:
        """``c`` in the rows that an aggregate sees, null in others."""
        return c

    def _aggregate(self, agg: Column) -> Column:
        """The value of an aggregate within its expression."""
        return agg

    def _call(self, fn: str) -> Column:
        self._take("(")
        if fn in ("SUM", "AVERAGE", "MIN", "MAX", "DISTINCTCOUNT"):
            c = self._in_context(self._column(fn))
            self._take(")")
            if fn == "DISTINCTCOUNT":
                return self._aggregate(F.count_distinct(c).cast("double"))
            num = c.try_cast("double")
            agg = {"SUM": F.sum, "AVERAGE": F.avg, "MIN": F.min, "MAX": F.max}[fn](num)
            return self._aggregate(F.coalesce(agg, F.lit(0.0)))
        if fn == "COUNTROWS":
            tok = self._take()
            if tok.kind not in ("name", "measure") or str(tok.value).lower() not in self.tables:
                raise ExpressionError("COUNTROWS needs a table name")
            self._take(")")
            return self._aggregate(F.count(self._in_context(F.lit(1))).cast("double"))
        if fn == "DIVIDE":
            num = self._sum()
            self._take(",")
            den = self._sum()
            alt = F.lit(0.0)
            if (tok := self._peek()) is not None and tok.value == ",":
                self._i += 1
                alt = self._sum()
            self._take(")")
            return F.when(den.isNull() | (den == 0), alt).otherwise(num / den)
        raise ExpressionError(f"unknown function '{fn}'")


def evaluate_expressions(table: DataFrame, table_name: str, expressions: list[tuple[int, str]],
                         measures: dict[str, str] | None = None) -> DataFrame:
    """One row per (expr_id, expression) with its value, or an error message.

    All valid expressions over ``table`` are computed in one aggregate.
    """
    compiler = MeasureCompiler({table_name: table}, measures)
    compiled, errors = {}, {}
    for expr_id, text in expressions:
        try:
            compiled[expr_id] = compiler.compile(text)
        except ExpressionError as exc:
            errors[expr_id] = str(exc) or "invalid expression"
    aggs = [c.cast("double").alias(f"e{i}") for i, c in compiled.items()]
    base = table.agg(*aggs) if aggs else table.sparkSession.range(1).select(F.lit(0).alias("_none"))
    rows = []
    for expr_id, text in expressions:
        value = F.col(f"e{expr_id}") if expr_id in compiled else F.lit(None).cast("double")
        err = F.lit(errors.get(expr_id)).cast("string")
        rows.append(F.struct(F.lit(expr_id).cast("int").alias("expr_id"), F.lit(text).alias("expression"),
                             value.alias("value"), err.alias("error")))
    return base.select(F.inline(F.array(*rows)))


# --------------------------------------------------------------------------
# Filter contexts
# --------------------------------------------------------------------------

MEMBER = "member"


class ContextCompiler(MeasureCompiler):
    """Measures under a slicer on one column, with ``CALCULATE``.

    ``CALCULATE(measure, condition, ...)`` evaluates a measure with further
    conditions (``table[column]`` compared with a number or text), each in
    place of any filter on the same column; ``ALL(table[column])`` lifts the
    filter of a column. Aggregates are gathered in two groups: those that the
    slicer holds for, computed per member, and those it does not, computed
    once. Expressions then refer to them by name.
    """

    def __init__(self, tables: dict[str, DataFrame], slicer: str, measures: dict[str, str] | None = None):
        super().__init__(tables, measures)
        self._filters: dict[str, Column | str] = {slicer.lower(): MEMBER}
        self.per_member: list[Column] = []
        self.overall: list[Column] = []

    def _in_context(self, c: Column) -> Column:
        for condition in self._filters.values():
            if not isinstance(condition, str):
                c = F.when(condition, c)
        return c

    def _aggregate(self, agg: Column) -> Column:
        sliced = MEMBER in [f for f in self._filters.values() if isinstance(f, str)]
        group, prefix = (self.per_member, "member") if sliced else (self.overall, "overall")
        name = f"_{prefix}{len(group)}"
        group.append(agg.alias(name))
        return F.col(name)

    def _call(self, fn: str) -> Column:
        if fn != "CALCULATE":
            return super()._call(fn)
        self._take("(")
        start, outer = self._i, self._filters
        self._skip_argument()
        self._filters = dict(outer)
        while self._take().value == ",":
            self._condition()
        end, self._i = self._i, start
        value = self._sum()
        self._i, self._filters = end, outer
        return value

    def _skip_argument(self) -> None:
        """Go to the comma or bracket that ends the argument which starts here."""
        depth = 0
        while depth or self._peek() is None or self._peek().kind != "sym" or self._peek().value not in ",)":
            tok = self._take()
            if tok.kind == "sym":
                depth += {"(": 1, ")": -1}.get(tok.value, 0)

    def _condition(self) -> None:
        if self._peek() is not None and self._peek().kind == "name" and self._peek().value.upper() == "ALL":
            self._take()
            self._take("(")
            name = self._peek().value[1].lower() if self._peek().kind == "ref" else ""
            self._column("ALL")
            self._take(")")
            self._filters.pop(name, None)
            return
        name = self._peek().value[1].lower() if self._peek() is not None and self._peek().kind == "ref" else ""
        left = self._column("CALCULATE")
        sign = self._take().value
        while self._peek() is not None and self._peek().kind == "sym" and self._peek().value in "<>=":
            sign += self._take().value
        right = self._take()
        compare = {"=": left.__eq__, "<>": left.__ne__, "<": left.__lt__, "<=": left.__le__, ">": left.__gt__,
                   ">=": left.__ge__}.get(sign)
        if compare is None or right.kind not in ("num", "text"):
            raise ExpressionError(f"cannot filter by '{sign} {right.value}'")
        self._filters[name] = compare(F.lit(right.value))


def evaluate_by_member(lines: DataFrame, tables: tuple[str, ...], slicer: str,
                       expressions: list[tuple[int, str]]) -> DataFrame:
    """Each expression for every non-null value of the column ``slicer`` in ``lines``.

    ``lines`` carry the columns of all ``tables``, so a filter on any of them applies to rows.
    """
    compiler = ContextCompiler({t: lines for t in tables}, slicer)
    values = [(i, compiler.compile(text)) for i, text in expressions]
    members = lines.where(F.col(slicer).isNotNull()).groupBy(F.col(slicer).alias("member")).agg(
        F.count("*").alias("_lines"), *compiler.per_member)
    if compiler.overall:
        members = members.crossJoin(F.broadcast(lines.agg(*compiler.overall)))
    return members.select("member", F.inline(F.array(*[
        F.struct(F.lit(i).alias("expr_id"), v.cast("double").alias("value")) for i, v in values])))
