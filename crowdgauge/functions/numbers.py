"""Exact arithmetic for KPIs.

Monetary amounts are summed as decimals, so totals are independent of partitioning and half cents
always round away from zero. Anything beyond the decimal's range or scale is tracked as a double
residual, so very large and very small values still count. Results that overflow a double are
infinite.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StringType

from crowdgauge.functions.text import quote_identifier

# 18 integer digits and 12 fractional digits; sums get 8 extra integer digits.
_EXACT_TYPE = "decimal(30,12)"
_SUM_TYPE = "decimal(38,12)"

_NUMBER_PATTERN = r"r'\A *[+-]?([0-9]++\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *\z'"
_EXACT_DECIMAL_PATTERN = r"r'\A-?[0-9]{1,18}+(\.[0-9]{1,12})?\z'"

# Matches a column reference, or a non-throwing function called on columns and numeric literals.
_SAFE_EXPRESSION_PATTERN = re.compile(
    r"\w+|(read_amount|exact_amount|length|size|xxhash64)\([\w, ]*\)"
)


def _double_sql(expr: str) -> str:
    return (
        f"CASE WHEN {expr} RLIKE {_NUMBER_PATTERN} THEN try_cast({expr} AS double) END"
    )


class Amount(NamedTuple):
    """A number represented as the sum of two SQL expressions.

    `exact` is a decimal or an integer, and is null if and only if the number is null. `rest` is
    the residual as a double, or null if there is none.
    """

    exact: str
    rest: str | None = None

    @classmethod
    def of_text(cls, expr: str) -> Amount:
        """Parse a string expression, accepting the same formats as `read_amount`."""
        double = f"try_cast({expr} AS double)"
        # The range check guards the decimal parser against extreme exponents.
        decimal = f"IF(abs({double}) BETWEEN 1e-13 AND 1e18, try_cast({expr} AS {_EXACT_TYPE}), 0)"
        exact = f"coalesce({decimal}, 0)"
        when_exact, when_numeric = (
            f"WHEN {expr} RLIKE {pattern}"
            for pattern in (_EXACT_DECIMAL_PATTERN, _NUMBER_PATTERN)
        )
        return cls(
            f"CASE {when_exact} THEN try_cast({expr} AS {_EXACT_TYPE}) {when_numeric} THEN {exact} END",
            f"CASE {when_exact} THEN NULL {when_numeric} THEN {double} - double({exact}) END",
        )

    @classmethod
    def of_number(cls, expr: str) -> Amount:
        """Split a decimal or double expression, ignoring floating-point error in the residual."""
        exact = (
            f"IF({expr} IS NULL, NULL, coalesce(try_cast({expr} AS {_EXACT_TYPE}), 0))"
        )
        residual = f"double({expr}) - double({exact})"
        return cls(
            exact, f"IF(abs({residual}) >= 1e-15 * abs({expr}), {residual}, NULL)"
        )

    @classmethod
    def named(cls, name: str) -> Amount:
        """Return an amount that references the columns created by `columns(name)`."""
        return cls(f"{name}__exact", f"{name}__rest")

    def columns(self, name: str) -> list[Column]:
        parts = self.exact, self.rest or "double(NULL)"
        return [
            F.expr(sql).alias(column) for sql, column in zip(parts, Amount.named(name))
        ]

    def apply(self, template: str) -> Amount:
        """Apply a linear SQL function, such as `sum({})`, to both parts."""
        return Amount(*(part and template.replace("{}", part) for part in self))

    def as_double(self) -> Column:
        return F.expr(f"double({self.exact}) + coalesce({self.rest or '0D'}, 0D)")

    def to_cents(self) -> Column:
        """Round to two decimal places, half away from zero, and return a double."""
        rounded = f"round({self.exact}, 2)"
        if self.rest is None:
            return F.expr(f"double({rounded})")
        correction = f"round(double({self.exact} - {rounded}) + {self.rest}, 2)"
        corrected = f"round(double({rounded}) + {correction}, 2)"
        return F.expr(f"IF({self.rest} != 0, {corrected}, double({rounded}))")

    def mean_to_cents(self, count: str) -> Column:
        """Divide by `count` and round as in `to_cents`. Return null if the count is 0."""
        widened = self._replace(exact=f"CAST({self.exact} AS {_SUM_TYPE})")
        return widened.apply(f"try_divide({{}}, {count})").to_cents()


def read_amount(column: str) -> Column:
    """Parse text like ` 12.50 `, `+7` or `1250e-2` as a double; `n/a`, `12,50` or `NaN` as null."""
    return F.expr(_double_sql(quote_identifier(column)))


def register_read_amount(spark: SparkSession) -> None:
    """Register `read_amount(text)` as a temporary SQL function. Spark inlines the definition.

    Also register `exact_amount(text)`, which returns a decimal, or null if the cast would be lossy.
    """
    exact, residual = Amount.of_text("text")
    for name, return_type, body in (
        ("read_amount", "double", _double_sql("text")),
        ("exact_amount", _EXACT_TYPE, f"IF({residual} != 0, NULL, {exact})"),
    ):
        signature = f"{name}(text STRING) RETURNS {return_type}"
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {body}")


def null_on_error(expr: str, data_type: DataType) -> str:
    """Wrap a SQL expression to return null on malformed input, division by zero or overflow.

    Spark SQL has no general `try`, but `try_to_binary` catches any error raised by its argument.
    """
    can_be_wrapped = isinstance(data_type, NumericType | StringType)
    if _SAFE_EXPRESSION_PATTERN.fullmatch(expr) or not can_be_wrapped:
        return expr
    string_expr = f"string(try_to_binary(string({expr}), 'utf-8'))"
    return f"CAST({string_expr} AS {data_type.simpleString()})"
