"""End-to-end pipeline: the upload loader and the profile updater consuming its trigger topic."""

from pyspark.sql import DataFrame

from eventmill.jobs.outputs import LoaderOutputs
from eventmill.sinks.keyed_table import ProfileTable
from eventmill.sources.buckets import Bucket
from eventmill.streaming.loader import start_loader
from eventmill.streaming.profile_updater import start_profile_updater
from eventmill.streaming.runner import Schedule, finish


def run_system(
    notifications: DataFrame,
    bucket: Bucket,
    outputs: LoaderOutputs,
    profiles: ProfileTable,
    schedule: Schedule,
    time_zone: str = "UTC",
) -> None:
    """Run both stages: concurrently if a trigger interval is set, otherwise sequentially."""
    loader = start_loader(
        notifications, bucket, outputs, schedule.stage("loader"), time_zone
    )
    if not schedule.every:
        finish(loader)
    messages = outputs.topic.subscribe()
    updater_schedule = schedule.stage("updater")
    trigger_names = outputs.trigger_names
    finish(
        loader,
        start_profile_updater(
            messages, profiles, outputs.errors, updater_schedule, trigger_names
        ),
    )
