"""The relay as a stream over newly landed polls.

Each micro-batch plans against the ledger as it stands, delivers, appends the attempts to the
ledger, then acknowledges. The ledger is append-only. A replayed micro-batch (after a crash
between the ledger write and the checkpoint commit) plans against a ledger that already shows
its deliveries, so it does not resend them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedrelay.operators import acks as A
from feedrelay.operators import delivery as D
from feedrelay.plans import relay as RL
from feedrelay.plans.relay_run import RelayTargets, read_ledger
from feedrelay.sources.files import read_or_empty
from feedrelay.sources.tables import FEED_POLLS
from feedrelay.streaming.delivered_index import DeliveredIndex


def poll_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed poll files read as a stream with the declared schema, oldest files first."""
    reader = spark.readStream.schema(FEED_POLLS).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_dir)


def _about(ledger: DataFrame, run_id: int) -> DataFrame:
    """The ledger's rows of the polls and cases that a run touched."""
    touched = ledger.where(F.col("run_id") == run_id)
    pubs = ledger.where(F.col("feed") == "publication").join(touched.where(F.col("feed") == "publication").select("poll_id").distinct(), "poll_id", "left_semi")
    cases = ledger.where(F.col("feed") == "distribution").join(touched.where(F.col("feed") == "distribution").select("case_no").distinct(), "case_no", "left_semi")
    return pubs.unionByName(cases)


def start_relay_stream(spark: SparkSession, landing_dir: str, ledger_path: str, ack_log_path: str,
                       checkpoint_dir: str, targets: RelayTargets,
                       transport_factory: Callable[[], D.Transport], auth_header: Callable[[], str],
                       basic_auth: Callable[[str], str], run_id_base: int = 1 << 40,
                       max_files_per_trigger: int | None = None, available_now: bool = True,
                       delivered_index_path: str | None = None):
    """Start the relay stream; returns the StreamingQuery.

    With ``delivered_index_path`` each micro-batch looks its records up in a bucketed index of
    delivered keys kept beside the ledger, instead of scanning the ledger."""
    index = DeliveredIndex(spark, delivered_index_path) if delivered_index_path else None

    def relay_batch(batch: DataFrame, epoch_id: int) -> None:
        run_id = run_id_base + epoch_id
        ledger = read_ledger(spark, ledger_path)
        if index is not None:
            index.catch_up(ledger_path)
            plan = RL.send_plan(batch, None, with_record_fields=True, delivered_lookup=index.lookup)
        else:
            plan = RL.send_plan(batch, ledger, with_record_fields=True, small_batch=True)
        D.deliver(plan, targets.document_url, run_id, transport_factory, auth_header, ledger=ledger).write.mode(
            "append").parquet(ledger_path)
        written = read_ledger(spark, ledger_path)
        if index is not None:
            index.catch_up(ledger_path)
        acks = A.acks_owed(_about(written, run_id), read_or_empty(spark, ack_log_path, D.ACK_SCHEMA))
        D.send_acks(acks, targets.ack_endpoints, transport_factory, basic_auth).write.mode(
            "append").parquet(ack_log_path)

    writer = poll_stream(spark, landing_dir, max_files_per_trigger).writeStream.foreachBatch(relay_batch).option(
        "checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def sent_records(spark: SparkSession, ledger_path: str) -> DataFrame:
    """Records the stream sent (rows it appended carry their payload), first send of each."""
    from feedrelay.operators.delivery import ATTEMPT_SCHEMA
    rows = spark.read.schema(ATTEMPT_SCHEMA).parquet(ledger_path).where(F.col("payload").isNotNull())
    first = rows.groupBy("feed", "item_key").agg(F.min(F.struct("run_id", "poll_id", "pos", "payload",
                                                                "idempotency_key")).alias("f"))
    return first.select("feed", "item_key", F.col("f.poll_id").alias("poll_id"), F.col("f.pos").alias("pos"),
                        F.col("f.payload").alias("payload"), F.col("f.idempotency_key").alias("idempotency_key"))
