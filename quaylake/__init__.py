"""quaylake: a PySpark ingestion engine for retail order data.

Raw CSV batches of products, orders and order items are deduplicated, validated
against named rules, checked against their parent tables, quarantined with the
reasons they failed, and upserted into partitioned Parquet tables registered in
the Spark catalog.  Everything runs as DataFrame plans; see the README for the
module map.
"""

from quaylake.session import build_session, prepare_session, scratch_root

__all__ = ["build_session", "prepare_session", "scratch_root"]
