"""Consumer queries that run to the end of the `topic_records` dataset, and a publisher query."""

import math
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tallymill.plans.reuse import scratch_path
from tallymill.sources.database import database_from_config
from tallymill.sources.datasets import dataset_path, load
from tallymill.streaming import control
from tallymill.streaming.live import LiveTable
from tallymill.streaming.replay import Replay
from tallymill.streaming.sources import dataset_glob, read_dataset_stream

TOPIC = "item_actions"


def _build_replay(spark: SparkSession, data_dir: str) -> Replay:
    return Replay.in_order(
        load(spark, data_dir, "topic_records"), F.unix_millis("msg_time")
    )
