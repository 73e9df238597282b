"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnel_analytics.session import configure

_STEPS = 1 << 52


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet` without enforcing a schema."""
    return configure(spark).read.parquet(f"{data_dir}/{name}.parquet")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix `name` with underscores until it does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def row_key() -> list[Column]:
    """Return a composite key that distinguishes documents even with null or duplicate `doc_id`s."""
    return [
        F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text")).alias("doc"),
        F.hash("text").alias("variant"),
    ]


def uniform(*keys: Column | str) -> Column:
    """Hash the keys to a uniform value in (0, 1) that is deterministic across task retries."""
    return (F.pmod(F.xxhash64(*keys), F.lit(_STEPS)) + 0.5) / _STEPS


def in_fold(n_folds: int, fold: int) -> Column:
    """Test whether CRC-32(decimal `doc_id`) mod `n_folds` is `fold`. Null ids are in no fold."""
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return F.coalesce(checksum % n_folds == fold, F.lit(False))


def sample_by_hash(df: DataFrame, keys: list[str], limit: int) -> DataFrame:
    """Sample at most `limit` rows by a hash of `keys`, independent of partitioning."""
    sample_key = uniform(*keys)
    # Pre-filter so the global limit does not receive `limit` rows from every partition.
    fraction = (1.2 * limit + 100) / max(df.count(), 1)
    return (
        df.filter(sample_key < fraction).orderBy(sample_key, *df.columns).limit(limit)
    )


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, label_col: str, limit: int
) -> DataFrame:
    """Return `(doc_id, label, text)` for a sample of at most `limit` documents with a 0/1 label.

    Null ids and null labels are dropped. Duplicate ids resolve to the maximum label and text.
    """
    valid_labels_df = (
        labels.filter(F.col("doc_id").isNotNull() & F.col(label_col).isNotNull())
        .groupBy("doc_id")
        .agg((F.max(F.col(label_col).cast("int")) > 0).cast("int").alias("label"))
    )
    sampled_labels_df = F.broadcast(sample_by_hash(valid_labels_df, ["doc_id"], limit))
    labelled_df = docs.select("doc_id", "text").join(sampled_labels_df, "doc_id")
    return labelled_df.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
