"""Corpus table schemas and DataFrame helpers shared by several operators."""

import pickle
from collections.abc import Sequence

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealtape.sources.tables import table_path
from dealtape.storage import materialize

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}

# Salting spreads the rows of one join key over at most this many tasks.
NUM_SALTS = 4096


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table using its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def sanitized_text(column_name: str = "text") -> Column:
    """Cast a column to a valid UTF-8 string, replacing null with an empty string."""
    return F.coalesce(F.make_valid_utf8(F.col(column_name).cast("string")), F.lit(""))


def row_key() -> Column:
    """Build a non-null `row_key` that is unique for each distinct (`doc_id`, `text`) pair.

    Its fields are declared nullable to match their schema once stored. Otherwise a join would cast
    the key, and a window over the same key would shuffle the texts again.
    """
    key = F.struct(F.coalesce("doc_id", F.lit(0)), F.xxhash64("doc_id", "text"))
    return key.cast("struct<number: bigint, digest: bigint>").alias("row_key")


def pack_rows(docs: DataFrame, *columns: Column) -> DataFrame:
    """Select `columns` alongside the input row, nested in a `row` struct to avoid name clashes."""
    return docs.select(F.struct("*").alias("row"), *columns)


def unpack_with_text(packed_df: DataFrame, text: Column) -> DataFrame:
    """Flatten the `row` struct, replacing its `text` and recomputing `n_chars` if present."""
    docs = packed_df.select(F.col("row").withField("text", text).alias("row")).select(
        "row.*"
    )
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast("bigint"))


def broadcast(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size with its code, so executors don't need this package."""

    class CloudpickleWrapper:
        def __reduce__(self):
            return pickle.loads, (cloudpickle.dumps(model),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def salted_join(
    skewed_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], spread_by: str
) -> DataFrame:
    """Join `skewed_df` to `lookup_df`, which has one row per key, using salting to handle skew.

    Each lookup row is replicated only for the salts that occur with its key, so rare keys add no
    overhead. `skewed_df` is scanned twice.
    """
    salted_df = skewed_df.withColumn(
        "salt", F.pmod(F.xxhash64(spread_by), F.lit(NUM_SALTS))
    )
    replicated_df = (
        salted_df.select(*keys, "salt").distinct().join(lookup_df, list(keys))
    )
    return salted_df.join(replicated_df, [*keys, "salt"]).drop("salt")


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_documents: int
) -> DataFrame:
    """Return the rows of `docs` for at most `max_documents` labelled ids, with their `label`.

    The ids with the smallest hashes are selected, so the sample is deterministic. `labels` has
    `doc_id` and a `label` of 0 or 1. Other values, null ids and ids with conflicting labels are
    ignored.
    """
    valid_labels = (
        labels.select("doc_id", F.col("label").cast("int"))
        .filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("greatest"))
        .filter("label = greatest")
        .join(docs.select("doc_id").distinct(), "doc_id")
    )
    valid_labels = materialize(valid_labels, "labels")
    id_hash = F.xxhash64("doc_id")
    # Prefilter by hash so that only about twice the sample size reaches the single top-k task.
    hash_threshold = (2 * max_documents + 100) * 2**64 // max(
        valid_labels.count(), 1
    ) - 2**63
    sampled_labels = (
        valid_labels.filter(id_hash <= min(hash_threshold, 2**63 - 1))
        .orderBy(id_hash)
        .limit(max_documents)
    )
    return docs.join(F.broadcast(sampled_labels.select("doc_id", "label")), "doc_id")
