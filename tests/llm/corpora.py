"""Small synthetic test corpora generated from random syllables."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo zu é ñ".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "a",
    "!!! ???",
    "\x00\x00 \x00",
    "日本語 😀 ß",
    "x" * 300_000,
]

# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "bucket bytes class_id copy counts doc key label more overlap plan rest salt score shard size "
    "spans start ticket turn variant words a.b".split()
)
_DOCUMENTS_SCHEMA = pa.schema(
    {"doc_id": "int64", "text": "string", "lang": "string", "source": "string"}
)


def words(count: int, seed: int, syllables: list[str] = SYLLABLES) -> list[str]:
    """Generate random words; different seeds produce no shared word sequences."""
    rng = random.Random(seed)
    return ["".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(count)]


def generate_prose(count: int, seed: int, syllables: list[str] = SYLLABLES) -> str:
    """Generate random text with ten words per sentence and thirty per line."""
    separators = [*[" "] * 9, ". ", *[" "] * 9, ". ", *[" "] * 9, ".\n"]
    return "".join(
        word + separators[i % 30]
        for i, word in enumerate(words(count, seed, syllables))
    )


def documents(
    spark: SparkSession, texts: Iterable[str | None], **columns: Iterable
) -> DataFrame:
    """Build a documents DataFrame with three partitions. IDs start at 0 unless `doc_id` is given."""
    texts = list(texts)
    count = len(texts)
    defaults = {"doc_id": range(count), "lang": [None] * count, "source": ["s"] * count}
    values = {name: list(column) for name, column in (defaults | columns).items()}
    return spark.createDataFrame(
        pa.table(values | {"text": texts}, _DOCUMENTS_SCHEMA)
    ).repartition(3)


def edge_case_documents(spark: SparkSession) -> DataFrame:
    """Build edge-case documents that include the `CONFLICTING_COLUMNS`.

    The rows are `EDGE_CASE_TEXTS` (IDs 0 to 7), a duplicated row (ID 8) and a row with a null ID.
    """
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(60, 1),
        generate_prose(60, 1),
        generate_prose(60, 2),
    ]
    return with_conflicting_columns(
        documents(spark, texts, doc_id=[*range(9), 8, None])
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add the `CONFLICTING_COLUMNS`, each set to its own name as a literal."""
    return df.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def labels(
    spark: SparkSession, column_name: str, values: Iterable[int | None]
) -> DataFrame:
    """Build a DataFrame of labels keyed by sequential `doc_id`, starting at 0."""
    values = pa.array(list(values), pa.int32())
    ids = pa.array(range(len(values)), pa.int64())
    return spark.createDataFrame(pa.table({"doc_id": ids, column_name: values}))


def collect_sorted_by_id(df: DataFrame) -> list[dict]:
    """Collect rows as dicts, sorted by the first column with nulls last."""
    table = df.toArrow()
    return table.sort_by(table.column_names[0]).to_pylist()
