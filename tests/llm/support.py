"""Helpers for building small test corpora. All text is synthetic."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame

from tests.support import get_physical_plan

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "one",
    "ONE",
    "one two",
    " one\ttwo\n",
    "É é \u00a0 \u2028 \x1c \x85 x\x00y \x00 😀😀 漢字 ▁",
    "x" * 70_000,
    "la " * 9_000,
]

# Names that collide with columns the operators create.
CONFLICTING_COLUMN_NAMES = [
    "doc",
    "size",
    "count",
    "digest",
    "bucket",
    "kept",
    "spans",
    "gone",
    "_column0",
    "a.b",
    "N_WORDS",
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(rng: random.Random, n_words: int, vocabulary: int = 5_000) -> str:
    return " ".join(_number_to_word(rng.randrange(vocabulary)) for _ in range(n_words))


def _number_to_word(number: int) -> str:
    return "".join("etaoinshrd"[int(digit)] for digit in str(number))


def replace_random_words(rng: random.Random, text: str, n_changes: int) -> str:
    words = text.split(" ")
    for pos in rng.sample(range(len(words)), n_changes):
        words[pos] = f"new{rng.randrange(10**9)}"
    return " ".join(words)


def table(spark, rows, n_partitions: int = 3) -> DataFrame:
    """Create a DataFrame from (doc_id, text) or (doc_id, text, lang, source) tuples."""
    records = [dict(zip(SCHEMA.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, SCHEMA)).coalesce(
        n_partitions
    )


def documents(spark, texts, n_partitions: int = 3) -> DataFrame:
    return table(spark, enumerate(texts), n_partitions)


def collect_by_doc_id(df: DataFrame, *columns: str) -> list:
    """Collect the given columns ordered by `doc_id`, as tuples or, for a single column, as scalars."""
    arrow_table = df.select("doc_id", *columns).toArrow().sort_by("doc_id")
    values = [arrow_table[name].to_pylist() for name in columns]
    return values[0] if len(columns) == 1 else list(zip(*values))


def uses_python_udf(df: DataFrame) -> bool:
    return bool(re.search("Python|InPandas|InArrow", get_physical_plan(df)))
