"""The notification queue published as a catalog view over the gold table."""

from __future__ import annotations

from pyspark.sql import SparkSession

from noctua.config import DEFAULT, NocConfig
from noctua.operators.notify import queue_rules
from noctua.schema import QUEUE_NAMES


def publish_queue_view(spark: SparkSession, cfg: NocConfig = DEFAULT) -> str:
    """Publish the queue as a view over the stored gold table."""
    name = cfg.qualified("queue")
    gold = cfg.qualified("gold")
    rules = queue_rules(cfg.notify_min_customers)
    derived = ", ".join(f"{rule} AS {column}" for column, rule in rules.items())
    spark.sql(f"CREATE OR REPLACE VIEW {name} "
              f"COMMENT 'Prioritised notification queue. Upstream: {gold}' AS "
              f"SELECT {', '.join(QUEUE_NAMES)} "
              f"FROM (SELECT *, {derived} FROM {gold} WHERE requiere_notificacion)")
    return name
