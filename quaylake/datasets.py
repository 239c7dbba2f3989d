"""Dataset definitions: schema, key, dedupe order, rules, parents and typing.

Each retail dataset is described as data and runs through one generic load.
Raw schemas list the columns in file order; columns bind by position and times
stay text so that a bad value can be reported with the row.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from quaylake.functions.rules import (
    Rule,
    non_negative,
    not_blank,
    not_null,
    one_of,
    parse_date,
    parse_timestamp,
    positive,
    valid_date_text,
    valid_timestamp_text,
)

# Columns naming the file version a raw row came from.
VERSION_COLUMNS = ("source_file", "file_time")


@dataclass(frozen=True)
class ForeignKey:
    """``column`` must name a key of the ``parent`` dataset; failures get ``label``."""

    column: str
    parent: str
    label: str


@dataclass(frozen=True)
class Dataset:
    """Everything the generic load needs to know about one dataset."""

    name: str
    raw_schema: StructType
    key: tuple[str, ...]
    rules: tuple[Rule, ...]
    latest_by: str | None = None
    parents: tuple[ForeignKey, ...] = ()
    typed: dict[str, str] = field(default_factory=dict)
    partition_by: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.raw_schema.fields]

    @property
    def duplicate_label(self) -> str:
        return "duplicate:" + ",".join(self.key)

    def dedupe_order(self) -> list[Column]:
        """Winner first: the latest text (string order, NULL last), then the
        remaining raw columns ascending with NULLs last, so ties are decided by
        content and the result never depends on partitioning."""
        order: list[Column] = []
        if self.latest_by:
            order.append(F.col(self.latest_by).desc_nulls_last())
        order += [F.col(c).asc_nulls_last() for c in self.columns
                  if c not in self.key and c != self.latest_by]
        return order

    def typed_columns(self) -> list[Column]:
        """Raw columns with the time texts parsed, in schema order."""
        out = []
        for c in self.columns:
            kind = self.typed.get(c)
            if kind == "timestamp":
                out.append(parse_timestamp(F.col(c)).alias(c))
            elif kind == "date":
                out.append(parse_date(F.col(c)).alias(c))
            else:
                out.append(F.col(c))
        return out

    def typed_schema(self) -> StructType:
        from pyspark.sql.types import DateType, TimestampType
        fields = []
        for f in self.raw_schema.fields:
            kind = self.typed.get(f.name)
            dtype = {"timestamp": TimestampType(), "date": DateType()}.get(kind, f.dataType)
            fields.append(StructField(f.name, dtype, True))
        return StructType(fields)


def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in cols])


PRODUCTS = Dataset(
    name="products",
    raw_schema=_schema(("product_id", LongType()), ("department_id", LongType()),
                       ("department", StringType()), ("product_name", StringType())),
    key=("product_id",),
    rules=(
        not_null("product_id"),
        not_null("department_id"),
        not_blank("department"),
        not_blank("product_name"),
    ),
)

ORDERS = Dataset(
    name="orders",
    raw_schema=_schema(("order_num", LongType()), ("order_id", LongType()), ("user_id", LongType()),
                       ("order_timestamp", StringType()), ("total_amount", DoubleType()),
                       ("date", StringType())),
    key=("order_id",),
    latest_by="order_timestamp",
    rules=(
        not_null("order_id"),
        not_null("user_id"),
        valid_timestamp_text("order_timestamp"),
        valid_date_text("date"),
        non_negative("total_amount"),
    ),
    typed={"order_timestamp": "timestamp", "date": "date"},
    partition_by=("date",),
)

ORDER_ITEMS = Dataset(
    name="order_items",
    raw_schema=_schema(("id", LongType()), ("order_id", LongType()), ("user_id", LongType()),
                       ("days_since_prior_order", LongType()), ("product_id", LongType()),
                       ("add_to_cart_order", LongType()), ("reordered", LongType()),
                       ("order_timestamp", StringType()), ("date", StringType())),
    key=("id",),
    latest_by="order_timestamp",
    rules=(
        not_null("id"),
        not_null("order_id"),
        not_null("product_id"),
        valid_timestamp_text("order_timestamp"),
        valid_date_text("date"),
        positive("add_to_cart_order"),
        one_of("reordered", (0, 1)),
        non_negative("days_since_prior_order", null_fails=False),
    ),
    parents=(
        ForeignKey("order_id", "orders", "unknown_order_id"),
        ForeignKey("product_id", "products", "unknown_product_id"),
    ),
    typed={"order_timestamp": "timestamp", "date": "date"},
    partition_by=("date",),
)

DATASETS = {d.name: d for d in (PRODUCTS, ORDERS, ORDER_ITEMS)}
