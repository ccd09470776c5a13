"""Validate archived input and quarantine invalid records for repair."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, isnull, lit

from stakewatch.operators.ledger import rejection_reason
from stakewatch.schemas import BETS, QUARANTINE, TEXT, require_schema, schema
from stakewatch.sinks.folders import Folder
from stakewatch.sinks.tables import Table
from stakewatch.sources.messages import DECODERS


def quarantine_messages(
    warehouse: Folder, messages_by_topic: Mapping[str, DataFrame]
) -> DataFrame:
    """Overwrite the quarantine table with the malformed messages from the given topics, and return it.

    Each row retains the original key and value so the message can be repaired and replayed.
    """
    malformed_dfs = [
        DECODERS[topic](messages)
        .where(isnotnull("reason"))
        .withColumn("source_table", lit(topic))
        .select(*QUARANTINE.names)
        for topic, messages in messages_by_topic.items()
    ]
    table = Table(warehouse / "message_quarantine", QUARANTINE)
    table.replace(reduce(DataFrame.unionByName, malformed_dfs))
    return table.read()


def validate_and_split_bets(
    warehouse: Folder, bets: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Validate ``bets`` against the bet schema, then write and return the accepted and rejected rows."""
    validated_df = require_schema(bets, BETS).withColumn("reason", rejection_reason())
    accepted_table = Table(warehouse / "accepted_bets", BETS)
    rejected_table = Table(warehouse / "rejected_bets", schema(BETS, reason=TEXT))
    accepted_table.replace(validated_df.where(isnull("reason")))
    rejected_table.replace(validated_df.where(isnotnull("reason")))
    return accepted_table.read(), rejected_table.read()
