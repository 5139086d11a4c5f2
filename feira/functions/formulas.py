"""SQL expression builders for metrics shared across jobs.

Metrics are written as SQL strings so that analysts can review them easily, and so that planning a mart
with hundreds of them takes one JVM call per metric rather than several per operator.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from feira.sources.schemas import MONEY


def aliased_exprs(**formulas: str) -> list[Column]:
    """Return one column per SQL expression, aliased to its keyword name."""
    return [F.expr(f"{expr} AS `{name}`") for name, expr in formulas.items()]


def named_struct_sql(**formulas: str) -> str:
    """Return SQL for a struct with one field per keyword argument."""
    return (
        f"struct({', '.join(f'{expr} AS `{name}`' for name, expr in formulas.items())})"
    )


def literal(value: str | float | date | datetime) -> str:
    """Format a string, float, date or datetime (as TIMESTAMP_NTZ) as a SQL literal."""
    if isinstance(value, float):
        return f"double('{value}')"
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ '{value.replace(tzinfo=None).isoformat(' ')}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
    return f"'{escaped}'"


def constant_array(values: Iterable[str | float], element_type: str) -> str:
    """Return SQL for a large constant array, using one JSON literal rather than thousands of expressions."""
    return f"from_json({literal(json.dumps(list(values)))}, 'array<{element_type}>')"


def cast_money(amount: str) -> str:
    """Cast ``amount`` to the ``MONEY`` type. Decimals keep sums and ranks independent of partitioning."""
    return f"CAST({amount} AS {MONEY})"


def money_sum(amount: str) -> str:
    """Return SQL for the exact sum of the non-null amounts, or null if there are none."""
    return cast_money(f"sum({amount})")


def exact_mean(amount: str) -> str:
    """Return SQL for the mean as a double. Spark's built-in decimal average is limited to six decimal places."""
    return safe_divide(f"sum({amount})", f"count({amount})")


def safe_divide(dividend: str, divisor: str) -> str:
    """Return SQL for floating-point division that yields null if the divisor is zero or either operand is null."""
    return f"try_divide(CAST({dividend} AS DOUBLE), {divisor})"


def finite_or_null(expr: str) -> str:
    """Replace NaN and infinite values of ``expr`` with null. Relies on Spark ordering NaN above infinity."""
    return f"IF(abs({expr}) < double('infinity'), {expr}, NULL)"


def elapsed_days(end: str, start: str) -> str:
    """Return SQL for the fractional days between two TIMESTAMP_NTZ values, independent of the session time zone."""
    return f"(CAST(CAST({end} - {start} AS DECIMAL(18,6)) AS DOUBLE) / 86400)"


def label_by_threshold(
    value: str, thresholds: Mapping[str, float], default: str
) -> str:
    """Return SQL for the first label whose threshold ``value`` meets, or ``default`` if it meets none or is null."""
    branches = " ".join(
        f"WHEN {value} >= {threshold} THEN {literal(label)}"
        for label, threshold in thresholds.items()
    )
    return f"CASE {branches} ELSE {literal(default)} END"


def train_test_split(*key_columns: str, seed: int = 42, num_folds: int = 5) -> str:
    """Return SQL that assigns about one in ``num_folds`` keys to 'test' and the rest to 'train'.

    The split is a hash of only the seed and the key, so it is stable across row ordering, task
    retries and newly added rows.
    """
    digest = f"md5(concat_ws(':', '{seed:d}', {', '.join(key_columns)}))"
    return f"IF(CAST(conv(substr({digest}, 1, 8), 16, 10) AS BIGINT) % {num_folds:d} = 0, 'test', 'train')"
