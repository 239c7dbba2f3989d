"""Rule builders: each returns a named predicate that is true when a row fails.

A rule is evaluated as ``coalesce(failed, false)``: a predicate that comes out
NULL lets the row pass, as a SQL ``CHECK`` does.  Each builder states its own
NULL policy explicitly so the shipped rules never rely on that fallback.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text formats of the raw time columns.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"
DATE_FORMAT = "yyyy-MM-dd"


@dataclass(frozen=True)
class Rule:
    """A named row check; ``failed`` is true for rows the rule rejects.

    The predicate is built on use, so definitions can live at module level
    before any Spark session exists.
    """

    label: str
    predicate: Callable[[], Column]

    @property
    def failed(self) -> Column:
        return self.predicate()


def parse_timestamp(c: Column) -> Column:
    """Strict parse of ``yyyy-MM-ddTHH:mm:ss`` text; NULL when not exactly that."""
    exact = c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\z")
    return F.when(exact, F.try_to_timestamp(c, F.lit(TIMESTAMP_FORMAT)))


def parse_date(c: Column) -> Column:
    """Strict parse of ``yyyy-MM-dd`` text; NULL when not exactly that."""
    # The parser alone also takes signed years.
    return F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(c, DATE_FORMAT))


def is_blank(c: Column) -> Column:
    """NULL, or empty after stripping leading and trailing U+0020 only."""
    return c.isNull() | (F.btrim(c, F.lit(" ")) == F.lit(""))


def not_null(column: str, label: str | None = None) -> Rule:
    return Rule(label or f"null_{column}", lambda: F.col(column).isNull())


def not_blank(column: str, label: str | None = None) -> Rule:
    return Rule(label or f"blank_{column}", lambda: is_blank(F.col(column)))


def valid_timestamp_text(column: str, label: str | None = None) -> Rule:
    return Rule(label or f"invalid_{column}", lambda: parse_timestamp(F.col(column)).isNull())


def valid_date_text(column: str, label: str | None = None) -> Rule:
    return Rule(label or f"invalid_{column}", lambda: parse_date(F.col(column)).isNull())


def non_negative(column: str, label: str | None = None, null_fails: bool = True) -> Rule:
    """Below zero fails; NaN passes (it orders above every number)."""
    def failed() -> Column:
        c = F.col(column)
        return (c.isNull() | (c < 0)) if null_fails else (c < 0)
    return Rule(label or f"negative_{column}", failed)


def positive(column: str, label: str | None = None) -> Rule:
    """NULL or at most zero fails."""
    return Rule(label or f"invalid_{column}", lambda: F.col(column).isNull() | (F.col(column) <= 0))


def one_of(column: str, values: tuple, label: str | None = None) -> Rule:
    """NULL or a value outside ``values`` fails."""
    return Rule(label or f"invalid_{column}",
                lambda: F.col(column).isNull() | ~F.col(column).isin(*values))


def reasons(rules: tuple[Rule, ...] | list[Rule]) -> Column:
    """Comma-joined labels of the failed rules in rule order; NULL if none failed."""
    labels = [F.when(F.coalesce(r.failed, F.lit(False)), F.lit(r.label)) for r in rules]
    return F.nullif(F.concat_ws(",", *labels), F.lit(""))
