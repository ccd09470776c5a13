"""Reader for the archive, which stores each input table as a ``<name>.parquet`` file or directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from stakewatch import schemas
from stakewatch.settings import batch_limit_options
from stakewatch.sources.feeds import read_file_stream

TABLE_SCHEMAS = {
    "bet_records": schemas.BETS,
    "withdrawals": schemas.WITHDRAWALS,
    "risk_config": schemas.RISK_CONFIG,
    "risk_config_changes": schemas.CONFIG_CHANGES,
    "read_requests": schemas.READ_REQUESTS,
    "bet_messages": schemas.MESSAGES,
    "withdrawal_messages": schemas.MESSAGES,
    "config_messages": schemas.MESSAGES,
}


@dataclass(frozen=True)
class Archive:
    """Reads archived input tables by name, using their declared schemas."""

    spark: SparkSession
    folder: str

    def path_of(self, name: str) -> str:
        """Return the table's path."""
        return f"{self.folder}/{name}.parquet"

    def pattern_of(self, name: str) -> str:
        """Return the table's path as a glob pattern, which Spark requires to stream a single file."""
        return f"{self.folder}/{{{name}.parquet}}"

    def read(self, name: str) -> DataFrame:
        """Read the entire table with its declared schema."""
        table_schema = TABLE_SCHEMAS[name]
        return (
            self.spark.read.schema(table_schema)
            .parquet(self.path_of(name))
            .select(*table_schema.names)
        )

    def read_as_stored(self, name: str) -> DataFrame:
        """Read the table with the schema inferred from its files, for validation against the declared schema."""
        return self.spark.read.parquet(self.path_of(name))

    def stream(self, name: str) -> DataFrame:
        """Stream the table in size-limited micro-batches, with no ordering guarantee."""
        return read_file_stream(
            self.spark,
            self.pattern_of(name),
            TABLE_SCHEMAS[name],
            **batch_limit_options(self.spark),
        )

    @property
    def bets(self) -> DataFrame:
        """Decoded bet events."""
        return self.read("bet_records")

    @property
    def withdrawals(self) -> DataFrame:
        """Decoded withdrawal events."""
        return self.read("withdrawals")
