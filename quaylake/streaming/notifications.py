"""Load what upload notifications name, as a stream.

Every upload raises a notification, also one under an old name, so this stream
loads corrected files that a stream over the files themselves would skip.  A
notification names a file; what it loads is the file's version at that time.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaylake.datasets import DATASETS, VERSION_COLUMNS
from quaylake.plans.batch import load_increment
from quaylake.plans.curated import as_one_table
from quaylake.plans.uploads import dataset_of
from quaylake.sources.store import BATCH_ID, Lakehouse, read_if_present

LOG = "event_id string, source_file string, file_time timestamp, status string, epoch long"


class NotifiedLoader:
    """``foreachBatch`` handler: load the file versions that notifications name, in their order.

    ``versions`` holds the rows of all file versions by dataset.  A version that has
    loaded is not loaded again, whoever names it; one without valid rows is quarantined,
    and tried again by a later notification.  ``stream`` names the stream across
    restarts: a batch repeated after a stop keeps the decisions of its first run.
    """

    def __init__(self, lake: Lakehouse, versions: dict[str, DataFrame], stream: str):
        self.lake = lake
        self.versions = versions
        self.stream = stream

    def log(self) -> DataFrame:
        """The notifications that named a version to load, and how its load ended."""
        log = read_if_present(self.lake.spark, f"{self.lake.root}/notified", LOG)
        return self.lake.spark.createDataFrame([], LOG) if log is None else log

    def due(self, events: DataFrame, epoch_id: int) -> list:
        """The events that name a version to load, in order, with that version."""
        before = self.log().filter(F.col("epoch") < epoch_id)
        landed = self.versions["products"].select(*VERSION_COLUMNS).distinct().withColumn("dataset", F.lit("products"))
        for name in ("orders", "order_items"):
            landed = landed.unionByName(self.versions[name].select(*VERSION_COLUMNS).distinct().withColumn("dataset", F.lit(name)))
        routed = events.select("event_id", "event_time", F.col("object_key").alias("source_file"), dataset_of(F.col("object_key")).alias("dataset"))
        named = (routed.filter("dataset is not null").join(landed, ["source_file", "dataset"]).filter("file_time <= event_time")
                 .groupBy("event_id", "event_time", "dataset", "source_file").agg(F.max("file_time").alias("file_time")))
        return (named.join(before.select("event_id").distinct(), "event_id", "left_anti")
                .join(before.filter("status = 'loaded'").select(*VERSION_COLUMNS), list(VERSION_COLUMNS), "left_anti")
                .orderBy("event_time", "event_id").collect())

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        due, loaded, part = self.due(batch, epoch_id), set(), 0
        log = []
        while due:
            # Versions load together up to an event that names one of them again:
            # whether it has anything to do depends on how the first load ends.
            several, named = [], set()
            while due and (due[0]["source_file"], due[0]["file_time"]) not in named:
                event = due.pop(0)
                version = event["source_file"], event["file_time"]
                if version not in loaded:
                    several.append(event)
                    named.add(version)
            if several:
                outcomes = self._load(several, epoch_id, part)
                loaded |= {version for version, status in outcomes.items() if status == "loaded"}
                log += [(e["event_id"], e["source_file"], e["file_time"], outcomes[e["source_file"], e["file_time"]], epoch_id) for e in several]
                part += 1
        # One folder for each batch, so that a repeated batch replaces its entries.
        self.lake.spark.createDataFrame(log, LOG).drop("epoch").write.mode("overwrite").parquet(f"{self.lake.root}/notified/epoch={epoch_id}")

    def _load(self, events: list, epoch_id: int, part: int) -> dict:
        """Load one version for each event; the status of each version."""
        # Events stand for versions here, so that versions load in the events' order.
        order = self.lake.spark.createDataFrame(
            [(e["source_file"], e["file_time"], e["event_id"], e["event_time"]) for e in events],
            "landed_file string, landed_time timestamp, source_file string, file_time timestamp")
        feeds = {}
        for name in sorted({e["dataset"] for e in events}):
            rows = self.versions[name].withColumnsRenamed({"source_file": "landed_file", "file_time": "landed_time"})
            feeds[name] = rows.join(F.broadcast(order), ["landed_file", "landed_time"]).select(*DATASETS[name].columns, *VERSION_COLUMNS)
        name = hashlib.sha256("\n".join([self.stream, str(epoch_id), str(part), *(e["event_id"] for e in events)]).encode()).hexdigest()
        counts = {c["source_file"]: c["status"] for _, c in load_increment(self.lake, feeds, f"{self.lake.root}/judged/{name[:32]}", order)}
        return {(e["source_file"], e["file_time"]): counts[e["event_id"]] for e in events}


def run_notified_load_stream(events: DataFrame, versions: dict[str, DataFrame], lake: Lakehouse, checkpoint: str) -> DataFrame:
    """Load what the notifications in a stream name so far, then stop; the curated tables as one.

    ``events`` is a stream of event_id, object_key and event_time.  Column event_id of
    the result is the event that last wrote the row (NULL: stored before any).
    """
    (events.writeStream.foreachBatch(NotifiedLoader(lake, versions, checkpoint)).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())
    return as_one_table({name: lake.with_batches(ds).withColumn("event_id", F.regexp_extract(BATCH_ID, "^(.*)@", 1))
                         for name, ds in DATASETS.items() if lake.exists(ds)}, "event_id")
