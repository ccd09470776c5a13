"""Helpers for building test rows as dicts and loading them into Spark."""

import os
import uuid
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stakewatch.operators.ledger import SETTLED
from stakewatch.operators.thresholds import Thresholds
from stakewatch.schemas import CONFIG_CHANGES, RISK_CONFIG
from stakewatch.sources.archive import TABLE_SCHEMAS
from stakewatch.sources.feeds import read_file_stream

BASE_RECORD_TS = datetime(2024, 1, 15, 3)
BASE_BUSINESS_TIME = datetime(2024, 1, 15, 10)


def at(seconds: float) -> datetime:
    """Return ``BASE_RECORD_TS`` (``BASE_BUSINESS_TIME`` in the business time zone) offset by ``seconds``."""
    return BASE_RECORD_TS + timedelta(seconds=seconds)


def make_bet(
    seq, username, stake=None, payout=None, win_loss=None, **overrides
) -> dict:
    """Build a settled bet recorded ``seq`` seconds after ``BASE_RECORD_TS``, with optional field overrides."""
    row = {
        "seq": seq,
        "record_ts": at(seq),
        "username": username,
        "event_type": SETTLED,
        "valid_bet_amount": stake,
        "settle": payout,
        "win_loss": win_loss,
        "settle_diff": None,
        "settle_time": BASE_BUSINESS_TIME,
        "last_withdraw": None,
        **overrides,
    }
    amount_columns = ("valid_bet_amount", "settle", "win_loss", "settle_diff")
    return {
        **row,
        **{
            name: Decimal(row[name]) for name in amount_columns if row[name] is not None
        },
    }


def make_withdrawal(
    seq, username, finished_time=BASE_BUSINESS_TIME, **overrides
) -> dict:
    """Build a withdrawal recorded ``seq`` seconds after ``BASE_RECORD_TS``."""
    return {
        "seq": seq,
        "record_ts": at(seq),
        "username": username,
        "finished_time": finished_time,
        **overrides,
    }


def make_threshold_change(seq, offset_seconds, reward_bet, config_type=0) -> dict:
    """Build a threshold change recorded ``offset_seconds`` after ``BASE_RECORD_TS``."""
    return {
        "seq": seq,
        "record_ts": at(offset_seconds),
        "config_type": config_type,
        "reward_bet": reward_bet,
    }


def make_message(seq, value, key=None, **overrides) -> dict:
    """Build a raw message, encoding a string key or value as UTF-8."""
    key, value = (
        part.encode() if isinstance(part, str) else part for part in (key, value)
    )
    return {
        "seq": seq,
        "record_ts": at(seq),
        "msg_key": key,
        "msg_value": value,
        **overrides,
    }


def create_df(spark: SparkSession, rows: list[dict], schema: StructType) -> DataFrame:
    """Create a DataFrame from row dicts with the given schema."""
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def thresholds_of(
    spark: SparkSession, changes=(), stored: int | None = 2, **options
) -> Thresholds:
    """Build ``Thresholds`` from config changes and an optional stored member threshold."""
    config = [{"config_type": 1, "reward_bet": 9}] + [
        {"config_type": 0, "reward_bet": stored}
    ] * (stored is not None)
    return Thresholds(
        create_df(spark, list(changes), CONFIG_CHANGES),
        create_df(spark, config, RISK_CONFIG),
        **options,
    )


def write_rows(path: Path, rows: list[dict], schema: StructType) -> None:
    """Atomically write rows to a single Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    temp_path = path.with_name(f".{path.name}")
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(schema)), temp_path)
    temp_path.rename(path)


def write_archive(archive_dir: Path, **tables: list[dict]) -> str:
    """Write an archive and return its path. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        write_rows(archive_dir / f"{name}.parquet", tables.get(name, []), schema)
    return str(archive_dir)


def read_rows(archive_dir: str, name: str) -> list[dict]:
    """Read an archived table into row dicts without using Spark."""
    return pq.read_table(Path(archive_dir, f"{name}.parquet")).to_pylist()


class FileStreamSource:
    """A directory-backed source for sending test rows of the named table to a streaming job."""

    def __init__(self, spark: SparkSession, parent_dir: Path, name: str) -> None:
        self.folder = parent_dir / name
        self._schema = TABLE_SCHEMAS[name]
        self.folder.mkdir()
        self.stream = read_file_stream(spark, str(self.folder), self._schema)

    def send(self, *rows: dict) -> DataFrame:
        """Write the rows to a new Parquet file and return the streaming DataFrame."""
        write_rows(
            self.folder / f"{uuid.uuid4().hex}.parquet", list(rows), self._schema
        )
        return self.stream


def delete_last_commit(checkpoint_dir: Path) -> None:
    """Delete a stopped query's latest commit to simulate a crash between writing output and committing."""
    latest_commit = max(
        (checkpoint_dir / "commits").glob("[0-9]*"), key=lambda path: int(path.name)
    )
    latest_commit.unlink()
    latest_commit.with_name(f".{latest_commit.name}.crc").unlink(missing_ok=True)


def get_sample_archive(scale_factor: str) -> str:
    """Return the sample archive path for a scale factor. Abort the test run if ``TEST_DATA_DIR`` is unset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            returncode=2,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))
