"""Load audits agree with each other on real tables: every raw row is accounted for once."""

from __future__ import annotations

from pyspark.sql import functions as F

from quaylake.plans import loads


def test_counts_reconcile(spark, data_dir):
    folder = f"{data_dir}/odd"
    recon = {r.dataset: r for r in loads.load_reconciliation(spark, folder).collect()}
    batches = loads.batch_counts(spark, folder).groupBy("dataset").agg(
        F.sum("raw_rows").alias("raw"), F.sum("rejected_rows").alias("rej"), F.sum("valid_rows").alias("ok"))
    for b in batches.collect():
        r = recon[b.dataset]
        assert (b.raw, b.rej, b.ok) == (r.source_rows, r.rejected_rows, r.valid_rows)
        assert r.source_rows == r.rejected_rows + r.valid_rows
    union = loads.quarantine_all_datasets(spark, folder).groupBy("dataset").count().collect()
    assert {u.dataset: u["count"] for u in union} == {d: r.rejected_rows for d, r in recon.items()}
    volume = loads.daily_load_volume(spark, folder).agg(F.sum("raw_rows"), F.sum("rejected_rows")).first()
    assert tuple(volume) == (sum(r.source_rows for r in recon.values()), sum(r.rejected_rows for r in recon.values()))
    labels = loads.reject_label_counts(spark, folder).filter(F.col("label").startswith("duplicate:"))
    dup = {r.dataset: r.rows for r in labels.collect()}
    breakdown = loads.reject_breakdown(spark, folder).filter(F.col("reject_reasons").startswith("duplicate:"))
    assert dup == {r.dataset: r.rows for r in breakdown.groupBy("dataset").agg(F.sum("rows").alias("rows")).collect()}


def test_late_children_are_orphans_whose_order_loads_later(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    late = loads.late_children(spark, folder)
    assert late.filter(F.col("order_loaded_time") < F.col("item_file_time")).count() == 0
    orphans = loads.order_items_rejects(spark, folder).filter(F.col("reject_reasons") == "unknown_order_id")
    assert late.join(orphans.select("id", "source_file"), ["id", "source_file"], "left_anti").count() == 0
