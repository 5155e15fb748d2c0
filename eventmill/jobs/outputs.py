"""Sinks for loaded uploads: the event table, the error log and the trigger topic."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from eventmill.folders import staged
from eventmill.operators.records import UPLOAD_POSITION, to_event_rows, filter_rejected
from eventmill.operators.triggers import to_messages
from eventmill.schemas import LINEAGE
from eventmill.session import run_concurrently
from eventmill.sinks.error_log import ErrorLog
from eventmill.sinks.event_table import EventTable
from eventmill.sinks.topic import Topic
from eventmill.sinks.versions import get_batch_folder
from eventmill.vocabulary import TRIGGERS, TriggerNames

# A single task reads an entire CSV file or archive member, regardless of size. Staging its records
# in files of this many rows parallelizes the downstream work without a shuffle.
STAGED_ROWS_PER_FILE = 100_000


@dataclass(frozen=True)
class LoaderOutputs:
    """The sinks that a load writes to. Without a ``topic``, profiles are not updated."""

    events: EventTable
    errors: ErrorLog
    topic: Topic | None = None
    trigger_names: TriggerNames = TRIGGERS

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        events_path: str,
        errors_path: str,
        topic_path: str | None = None,
        trigger_names: TriggerNames = TRIGGERS,
    ) -> "LoaderOutputs":
        """Open the sinks at the given paths, creating any that do not exist."""
        event_table = EventTable.create(spark, events_path, LINEAGE)
        error_log = ErrorLog(spark, errors_path)
        return cls(
            event_table,
            error_log,
            Topic(spark, topic_path) if topic_path else None,
            trigger_names,
        )

    def hold(self, label: str) -> bool:
        """Return whether the load with this label has been committed to all sinks."""
        logs = [self.errors, self.topic] if self.topic else [self.errors]
        is_logged = all(get_batch_folder(log.folder, label).exists() for log in logs)
        return is_logged and any(
            version.label == label for version in self.events.history.all()
        )

    def load(self, validated_df: DataFrame, label: str | None = None) -> None:
        """Stage the uploads to avoid recomputing them, then write valid records and log the rest."""
        with staged(validated_df, STAGED_ROWS_PER_FILE) as staged_df:
            self.write(staged_df, filter_rejected(staged_df, UPLOAD_POSITION), label)

    def write(
        self, validated_df: DataFrame, errors_df: DataFrame, label: str | None = None
    ) -> None:
        """Write to all sinks concurrently.

        After a partial failure, a retry with the same label skips the sinks already written.
        """
        run_concurrently(
            self.events.spark,
            partial(self.events.append, to_event_rows(validated_df), label),
            partial(self.errors.append, errors_df, label),
            partial(self.publish, validated_df, label),
        )

    def publish(self, validated_df: DataFrame, label: str | None = None) -> None:
        """Publish the valid records that update a profile, if a topic is configured."""
        if self.topic:
            self.topic.publish(to_messages(validated_df, self.trigger_names), label)
