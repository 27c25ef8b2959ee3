"""Approximate analytics using bounded-size sketches."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealtape.functions import fix
from dealtape.functions.times import micros_between
from dealtape.operators.fix_tables import extract_fix_columns
from dealtape.operators.normalize import accepted
from dealtape.schemas import FIX
from dealtape.storage import materialize

# 2^14 registers give a standard error of 0.8% in at most 16 KiB.
HLL_BITS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

# Four ids per 64-bit word, at six bits per id, give a false positive rate of about 0.5%.
_IDS_PER_WORD = 4
_BITS_PER_ID = 6


def daily_id_sketches(messages: DataFrame) -> DataFrame:
    """Count messages with a guid and build a HyperLogLog sketch of the guids, per feed and day."""
    # Hash the guids first because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("guid"), HLL_BITS)
    return (
        messages.filter(F.isnotnull("guid"))
        .groupBy("feed", F.expr("date(ingest_ts) AS day"))
        .agg(F.count("*").alias("messages"), sketch.alias("sketch"))
    )


def distinct_ids_by_period(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct ids per feed-day, per feed-week and overall."""
    periods_expr = """stack(3,
        'day', feed, day,
        'week', feed, date_sub(day, weekday(day)),
        'total', NULL, NULL) AS (level, feed, period_start)"""
    return (
        sketches.selectExpr(periods_expr, "messages", "sketch")
        .groupBy("level", "feed", "period_start")
        .agg(
            F.sum("messages").alias("messages"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_ids"),
        )
    )


def latency_quantiles(envelopes: DataFrame) -> DataFrame:
    """Estimate the p50, p95 and p99 send-to-ingest latency per feed and day."""
    latencies = (
        extract_fix_columns(envelopes, ["sent_at"])
        .filter(F.isnotnull("sent_at"))
        .withColumn("delay", micros_between(F.col("sent_at"), F.col("ingest_ts")))
    )
    summary = latencies.groupBy("feed", F.expr("date(ingest_ts) AS day")).agg(
        F.count("*").alias("messages"),
        F.min("delay").alias("min_micros"),
        F.percentile_approx("delay", [0.5, 0.95, 0.99], QUANTILE_ACCURACY).alias(
            "quantiles"
        ),
        F.max("delay").alias("max_micros"),
    )
    quantile_exprs = (
        f"quantiles[{i}] AS p{percentile}_micros"
        for i, percentile in enumerate((50, 95, 99))
    )
    return summary.selectExpr(
        "feed", "day", "messages", "min_micros", *quantile_exprs, "max_micros"
    )


def frequent_values(
    envelopes: DataFrame, support: float = 0.01, error: float = 0.0025
) -> DataFrame:
    """Find heavy hitters in one pass: FIX fields in at least a `support` fraction of messages.

    Fields are counted per batch, and those with a batch frequency of at most `error` are pruned, so
    rare values are never shuffled. Counts are thus underestimated by at most `error` times the
    message total. Every field that meets `support` is reported, and none below `support - error`.
    """

    def count_frequent_fields(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = pa.RecordBatch.from_struct_array(
                batch.column(0).flatten().value_counts()
            )
            candidates = counts.filter(pc.greater(counts["counts"], error * len(batch)))
            yield candidates
            yield pa.record_batch([[None], [len(batch)]], schema=candidates.schema)

    messages = accepted(envelopes, FIX).select(
        F.array_distinct(fix.fields("payload")).alias("fields")
    )
    # The row with a null field holds the total message count.
    totals = (
        messages.mapInArrow(count_frequent_fields, "values string, counts bigint")
        .groupBy(F.col("values").alias("field"))
        .agg(F.sum("counts").alias("messages"))
    )
    field_counts = materialize(totals, "common-fields")
    (total_messages,) = field_counts.filter(F.isnull("field")).select(
        "messages"
    ).first() or (0,)
    is_frequent = F.isnotnull("field") & (
        F.col("messages") >= (support - error) * total_messages
    )
    return field_counts.filter(is_frequent).select(
        fix.field_tag("field").cast("int").alias("tag"),
        fix.field_value("field").alias("value"),
        "messages",
    )


@dataclass(frozen=True)
class ArchiveBloomFilter:
    """A blocked Bloom filter of archived ids, stored as a table of 64-bit words at `path`.

    All bits for an id fall in one word, so the filter is built with an aggregation and probed with
    a join. It never has to fit on a single machine, regardless of the archive's size.
    """

    spark: SparkSession
    path: str

    @staticmethod
    def _with_bits(
        ids: DataFrame, stream_column: str, id_column: str, num_words: int
    ) -> DataFrame:
        bit_positions = (
            f"int(shiftright(choice, {6 * i}) & 63)" for i in range(_BITS_PER_ID)
        )
        return ids.withColumn(
            "choice", F.xxhash64(F.lit("bits"), stream_column, id_column)
        ).withColumns(
            {
                "word_no": F.pmod(
                    F.xxhash64(stream_column, id_column), F.lit(num_words)
                ),
                "bits": F.expr(
                    " | ".join(
                        f"shiftleft(1L, {position})" for position in bit_positions
                    )
                ),
            }
        )

    def build(self, entries: DataFrame, capacity: int) -> None:
        """Build and write the filter, sized for at most `capacity` archive entries."""
        num_words = max(1, math.ceil(capacity / _IDS_PER_WORD))
        hashed_entries = self._with_bits(entries, "stream", "id", num_words)
        filter_words = hashed_entries.groupBy("word_no").agg(
            F.bit_or("bits").alias("word")
        )
        filter_words.withColumn("words", F.lit(num_words).cast("bigint")).write.parquet(
            self.path
        )

    def ask(self, requests: DataFrame) -> DataFrame:
        """Return `maybe_archived` per distinct requested stream and id, with no false negatives."""
        schema = "word_no bigint, word bigint, words bigint"
        filter_words = self.spark.read.schema(schema).parquet(self.path)
        (num_words,) = filter_words.select("words").first() or (1,)
        requested_ids = requests.select("stream_name", "doc_id").dropna().distinct()
        probes = self._with_bits(requested_ids, "stream_name", "doc_id", num_words)
        return probes.join(filter_words, "word_no", "left").selectExpr(
            "stream_name", "doc_id", "((word & bits) = bits) IS TRUE AS maybe_archived"
        )
