"""Cleaning expressions given as text, such as ``trim(lower(col('status')))``, as Columns.

The text is read as a syntax tree and never run.  Only the calls listed here are built, on one column, so a reply of a
language model can't reach other columns, files or code.
"""

from __future__ import annotations

import ast
import operator

from pyspark.sql import Column
from pyspark.sql import functions as F

# Functions that an expression may call, with the fewest and most arguments.
FUNCTIONS = {"lit": (1, 1), "trim": (1, 1), "lower": (1, 1), "upper": (1, 1), "regexp_replace": (3, 3),
             "coalesce": (1, 99), "round": (1, 2), "to_date": (1, 2), "when": (2, 2)}
COMPARISONS = {ast.Eq: operator.eq, ast.NotEq: operator.ne, ast.Lt: operator.lt, ast.LtE: operator.le, ast.Gt: operator.gt, ast.GtE: operator.ge}


class ExpressionError(ValueError):
    """Text that is not a cleaning expression on the given column."""


def cleaning_expression(text: str, column: str) -> Column:
    """The Column that ``text`` describes; raises ``ExpressionError`` if it uses anything but the listed functions on ``column``.

    ``when`` takes a comparison and may be followed by further ``.when(...)`` and ``.otherwise(...)``.
    """
    def constant(node):
        if isinstance(node, ast.UnaryOp) and isinstance(node.op, ast.USub) and isinstance(node.operand, ast.Constant) and type(node.operand.value) in (int, float):
            return -node.operand.value
        if isinstance(node, ast.Constant) and isinstance(node.value, (str, int, float, bool, type(None))):
            return node.value
        raise ExpressionError("a constant is expected")

    def value(node) -> Column:
        return build(node) if isinstance(node, (ast.Call, ast.Compare)) else F.lit(constant(node))

    def build(node) -> Column:
        if isinstance(node, ast.Compare) and len(node.ops) == 1 and type(node.ops[0]) in COMPARISONS:
            return COMPARISONS[type(node.ops[0])](value(node.left), value(node.comparators[0]))
        if not isinstance(node, ast.Call) or node.keywords:
            raise ExpressionError("only calls of the listed functions are allowed")
        called, args = node.func, node.args
        if isinstance(called, ast.Attribute) and called.attr in ("when", "otherwise") and _starts_with_when(called.value):
            if len(args) != (2 if called.attr == "when" else 1):
                raise ExpressionError(f"{called.attr} has a wrong number of arguments")
            return getattr(build(called.value), called.attr)(*map(value, args))
        name = called.id if isinstance(called, ast.Name) else None
        if name == "col" and len(args) == 1:
            if constant(args[0]) != column:
                raise ExpressionError(f"only column {column} may be used")
            return F.col(f"`{column}`")
        fewest, most = FUNCTIONS.get(name, (1, 0))
        if not fewest <= len(args) <= most:
            raise ExpressionError(f"{name or 'this call'} is not allowed, or has a wrong number of arguments")
        if name == "lit":
            return F.lit(constant(args[0]))
        if name in ("regexp_replace", "round", "to_date"):  # further arguments are plain constants
            return getattr(F, name)(value(args[0]), *map(constant, args[1:]))
        return getattr(F, name)(*map(value, args))

    try:
        return build(ast.parse(text.strip(), mode="eval").body)
    except (SyntaxError, ValueError, RecursionError, MemoryError) as exc:
        raise exc if isinstance(exc, ExpressionError) else ExpressionError(f"not an expression: {exc}") from exc


def _starts_with_when(node) -> bool:
    while isinstance(node, ast.Call) and isinstance(node.func, ast.Attribute) and node.func.attr == "when":
        node = node.func.value
    return isinstance(node, ast.Call) and isinstance(node.func, ast.Name) and node.func.id == "when"
