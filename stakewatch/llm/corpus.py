"""Read a corpus directory that stores each table as ``<name>.parquet``, either a file or a directory of files."""

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def read_table_splits(
    spark: SparkSession, corpus_dir: str, name: str, max_splits: int
) -> list[DataFrame]:
    """Read a table as at most ``max_splits`` DataFrames, each covering a disjoint subset of its files."""
    table = read_table(spark, corpus_dir, name)
    files = sorted(map(unquote, table.inputFiles()))
    reader = spark.read.schema(table.schema)
    return [
        reader.parquet(*files[offset::max_splits])
        for offset in range(min(max_splits, len(files)))
    ]
