"""The row rules, written once more as DuckDB SQL, to test the Spark plans against.

The fragments below state each dataset's reject reasons as a SQL expression
over a table's raw columns.  DuckDB's ``strptime`` accepts unpadded fields, so
every time text must also match its exact shape first.
"""

from __future__ import annotations


def timestamp_ok(c: str) -> str:
    return (f"(regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
            f"AND try_strptime({c}, '%Y-%m-%dT%H:%M:%S') IS NOT NULL)")


def date_ok(c: str) -> str:
    return f"(regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND try_strptime({c}, '%Y-%m-%d') IS NOT NULL)"


def timestamp_of(c: str) -> str:
    return f"CAST(strptime({c}, '%Y-%m-%dT%H:%M:%S') AS TIMESTAMP)"


def date_of(c: str) -> str:
    return f"CAST(strptime({c}, '%Y-%m-%d') AS DATE)"


def not_nan(c: str) -> str:
    """A NaN test that stays a row filter: DuckDB can push ``isnan`` into a
    Parquet scan and there trust column statistics that miss NaN values."""
    return f"CAST({c} AS VARCHAR) <> 'nan'"


def blank(c: str) -> str:
    return f"({c} IS NULL OR trim({c}, ' ') = '')"


PRODUCT_REASONS = ("NULLIF(concat_ws(',', "
                   "CASE WHEN product_id IS NULL THEN 'null_product_id' END, "
                   "CASE WHEN department_id IS NULL THEN 'null_department_id' END, "
                   f"CASE WHEN {blank('department')} THEN 'blank_department' END, "
                   f"CASE WHEN {blank('product_name')} THEN 'blank_product_name' END), '')")

ORDER_REASONS = ("NULLIF(concat_ws(',', "
                 "CASE WHEN order_id IS NULL THEN 'null_order_id' END, "
                 "CASE WHEN user_id IS NULL THEN 'null_user_id' END, "
                 f"CASE WHEN NOT coalesce({timestamp_ok('order_timestamp')}, false) THEN 'invalid_order_timestamp' END, "
                 f"CASE WHEN NOT coalesce({date_ok('date')}, false) THEN 'invalid_date' END, "
                 "CASE WHEN total_amount IS NULL OR total_amount < 0 THEN 'negative_total_amount' END), '')")

ITEM_REASONS = ("NULLIF(concat_ws(',', "
                "CASE WHEN id IS NULL THEN 'null_id' END, "
                "CASE WHEN order_id IS NULL THEN 'null_order_id' END, "
                "CASE WHEN product_id IS NULL THEN 'null_product_id' END, "
                f"CASE WHEN NOT coalesce({timestamp_ok('order_timestamp')}, false) THEN 'invalid_order_timestamp' END, "
                f"CASE WHEN NOT coalesce({date_ok('date')}, false) THEN 'invalid_date' END, "
                "CASE WHEN add_to_cart_order IS NULL OR add_to_cart_order <= 0 THEN 'invalid_add_to_cart_order' END, "
                "CASE WHEN reordered IS NULL OR reordered NOT IN (0, 1) THEN 'invalid_reordered' END, "
                "CASE WHEN days_since_prior_order < 0 THEN 'negative_days_since_prior_order' END), '')")

# Per-version winner order of each dataset (key excluded).
PRODUCT_ORDER = "department_id ASC NULLS LAST, department ASC NULLS LAST, product_name ASC NULLS LAST"
ORDER_ORDER = ("order_timestamp DESC NULLS LAST, order_num ASC NULLS LAST, user_id ASC NULLS LAST, "
               "total_amount ASC NULLS LAST, date ASC NULLS LAST")
ITEM_ORDER = ("order_timestamp DESC NULLS LAST, order_id ASC NULLS LAST, user_id ASC NULLS LAST, "
              "days_since_prior_order ASC NULLS LAST, product_id ASC NULLS LAST, add_to_cart_order ASC NULLS LAST, "
              "reordered ASC NULLS LAST, date ASC NULLS LAST")


def tagged_versions(table: str, key: str, order: str, reasons: str) -> str:
    """Every raw row with its reasons under per-version loading (no parent checks)."""
    return (f"SELECT *, CASE WHEN row_number() OVER (PARTITION BY source_file, file_time, {key} ORDER BY {order}) > 1 "
            f"THEN 'duplicate:{key}' ELSE {reasons} END AS reject_reasons FROM {table}")
