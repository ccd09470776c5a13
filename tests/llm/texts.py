"""Small test corpora and helpers. All text is synthetic, and some is intentionally malformed."""

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit


def generate_text(
    seed: int,
    num_words: int,
    syllables: Sequence[str] = ("ka", "lo", "mi", "ren", "tu", "sha", "ve", "on"),
) -> str:
    """Generate ``num_words`` random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "  It's  THE cat's\n\npyjamas, isn't it?!  ",
    "12 345.6 <|endoftext|>x<|startoftext|> <|ENDOFTEXT|> <|end",
    "Café café ́a İstanbul ΟΔΟΣ Straße ẞ ½ ²",
    "no break em\u0085next\u001cfile​zero­soft \x00nul\x7f",
    "中文没有空格 🙂🙃 👩‍🔬 привет мир �",
    "x" * 3000,
    generate_text(0, 30_000),
]


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` tuples."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def with_extra_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add the named columns, each set to the literal ``extra``."""
    return df.withColumns({name: lit("extra") for name in column_names})


def read_corpus_texts(corpus_dir: str) -> dict[int, str]:
    """Read a corpus directory into a mapping of ``doc_id`` to text."""
    return {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{corpus_dir}/documents.parquet").to_pylist()
    }


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
