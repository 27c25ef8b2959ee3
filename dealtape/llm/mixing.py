"""Mix sources to target weights with weighted fair queueing, using only native Spark expressions.

Each source is a queue of documents, randomly reordered for each epoch. A document's virtual finish
time is the cumulative word count of its queue, including itself, divided by the source's weight.
The mix merges all queues by finish time and is truncated at the word budget. Any contiguous slice
contains the sources in proportion to their weights, and an exhausted queue's share is redistributed
to the others.

A null source is treated as a regular source. Duplicate rows and rows with a null id are treated as
regular documents. Documents without words and sources without a positive weight are never sampled.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from dealtape.llm.corpus import pack_rows, row_key
from dealtape.operators import ordered
from dealtape.operators.frames import skew_safe_join
from dealtape.storage import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Running totals are computed within ranges, each holding about 2 ** -RANGE_BITS of a source.
# This setting does not affect the result.
RANGE_BITS = 12

# Adds a `weight` column to a DataFrame with `source` and `source_size` columns.
WeightFunction = Callable[[DataFrame], DataFrame]


def _accumulate_across_sources(
    sources: DataFrame,
    order_by: Sequence[str],
    measures: Mapping[str, ordered.WindowMeasure],
) -> DataFrame:
    single_group = sources.withColumn("all", F.lit(True))
    return ordered.with_window_measures(single_group, ["all"], order_by, measures).drop(
        "all"
    )


def weights_by_name(weights: Mapping[str | None, float]) -> WeightFunction:
    """Return a function that assigns weights by source name. Unlisted sources get weight 0."""

    def add_weights(sources: DataFrame) -> DataFrame:
        cases = (
            F.when(F.col("source").eqNullSafe(name), float(weights[name]))
            for name in weights
        )
        return sources.withColumn("weight", F.coalesce(*cases, F.lit(0.0)))

    return add_weights


def cyclic_weights(*weights: float) -> WeightFunction:
    """Return a function that assigns `weights` round-robin in source code point order, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        sortable = sources.withColumn("unnamed", F.isnull("source"))
        ranked = _accumulate_across_sources(
            sortable, ["unnamed", "source"], {"place": ordered.row_number()}
        )
        index = ((F.col("place") - 1) % len(weights)).cast("int")
        return ranked.withColumn(
            "weight", F.lit([float(weight) for weight in weights])[index]
        )

    return add_weights


def _with_targets(sources: DataFrame, budget: float, epochs: int) -> DataFrame:
    """Add `target`: the source's weighted share of the budget, capped at `epochs` times its size.

    Uses water-filling. Sources are exhausted in order of size per unit weight. For each source,
    assuming all earlier ones are exhausted gives a candidate level (words per unit weight) for the
    remaining sources. The actual level is the maximum of these candidates.
    """
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    capacity = F.when(weight > 0, F.col("source_size") * epochs).otherwise(0)
    queues = sources.select(
        "source",
        "source_size",
        weight.alias("weight"),
        capacity.alias("supply"),
        (-F.try_divide(capacity, weight)).alias("last_to_run_dry"),
    )
    measures = {
        "rest_weight": ordered.running_sum("weight"),
        "rest_supply": ordered.running_sum("supply"),
        "all_supply": ordered.group_sum("supply"),
    }
    cumulative = _accumulate_across_sources(
        queues, ["last_to_run_dry", "source"], measures
    )
    remaining_budget = budget - (F.col("all_supply") - F.col("rest_supply"))
    (level,) = cumulative.agg(
        F.max(F.try_divide(remaining_budget, "rest_weight"))
    ).first()
    target = F.least(F.col("supply").cast("double"), F.col("weight") * (level or 0.0))
    return cumulative.select("source", "source_size", "weight", target.alias("target"))


def _source_key() -> Column:
    """Wrap the source in a non-null struct key so that a join and a window can share a shuffle."""
    return F.struct(F.col("source").cast("string").alias("source")).alias("queue")


def _running_size(window: WindowSpec) -> Column:
    return F.sum("size").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def _range_word_offsets(
    df: DataFrame, queue: Sequence[str], range_cols: Sequence[str]
) -> DataFrame:
    """For each range of each queue, return the word count of all preceding ranges as `before`."""
    totals = df.groupBy(*queue, *range_cols).agg(F.sum("size").alias("size"))
    offset = _running_size(Window.partitionBy(*queue).orderBy(*range_cols)) - F.col(
        "size"
    )
    return totals.select(*queue, *range_cols, offset.alias("before"))


def _assign_finish_times(
    sizes: DataFrame, sources: DataFrame, epochs: int, seed: int
) -> DataFrame:
    """Return one row per document and `epoch`, with its virtual `finish` time."""
    queued = (
        sizes.filter("size > 0")
        .withColumn("epoch", F.explode(F.sequence(F.lit(1), F.lit(epochs))))
        .withColumn("lot", F.xxhash64(F.lit(seed), "epoch", "row_key"))
        .withColumn("lots", F.shiftright("lot", 64 - RANGE_BITS))
        .withColumn("queue", _source_key())
    )
    weights = sources.filter("weight > 0").select(_source_key(), "weight")
    offsets = _range_word_offsets(queued, ["queue"], ["epoch", "lots"]).join(
        weights, "queue"
    )
    range_window = Window.partitionBy("queue", "epoch", "lots").orderBy(
        "lot", "row_key", "row_no"
    )
    finish_time = (F.col("before") + _running_size(range_window)) / F.col("weight")
    return queued.join(offsets, ["queue", "epoch", "lots"]).select(
        "row_no", "row_key", "source", "size", "epoch", finish_time.alias("finish")
    )


def _truncate_to_budget(finish_times: DataFrame, budget: float) -> DataFrame:
    """Sort by finish time, add each row's word offset as `position`, and truncate at the budget.

    Finish times are bucketed into equal-width ranges on a log scale, so no range holds more than a
    fixed fraction of any source, regardless of the weights. The number of ranges is bounded by the
    range of a double, and is about 30 * 2 ** RANGE_BITS for the largest corpora.
    """
    bucketed = finish_times.withColumn(
        "period", F.floor(F.log("finish") * (1 << RANGE_BITS))
    )
    offsets = _range_word_offsets(bucketed, [], ["period"]).filter(
        F.col("before") < budget
    )
    range_window = Window.partitionBy("period").orderBy(
        "finish", "source", "row_key", "epoch"
    )
    return (
        bucketed.join(F.broadcast(offsets), "period")
        .repartitionByRange("period")
        .withColumn(
            "position", F.col("before") + _running_size(range_window) - F.col("size")
        )
        .filter(F.col("position") + F.col("size") <= budget)
        .drop("period", "before")
    )


@dataclass(frozen=True)
class MixPlan:
    """A planned mix. `sources` holds the targets; `draws` has one row per sampled document and epoch."""

    docs: DataFrame
    sizes: DataFrame
    sources: DataFrame
    draws: DataFrame

    def report(self) -> DataFrame:
        """Return each row's `size`, its source's size and `target`, and its sampled words (`taken`)."""
        sampled_words = self.draws.groupBy("row_no").agg(F.sum("size").alias("taken"))
        return (
            skew_safe_join(self.sizes, self.sources, ["source"])
            .join(sampled_words, "row_no", "left")
            .fillna(0, ["taken"])
            .select(
                "doc_id", "size", "source_size", "target", "taken", "source", "weight"
            )
        )

    def documents(self) -> DataFrame:
        """Return the sampled rows in training order.

        Adds or overwrites `mix_epoch` and `mix_position` (the number of words before the row).
        If several rows have the same id, text and source, one of them is used for all their draws.
        """
        join_keys = ["row_key", "queue"]
        tiebreaker = F.col("row").dropFields("text").cast("string")
        row_number = F.row_number().over(
            Window.partitionBy(*join_keys).orderBy(tiebreaker)
        )
        ranked = pack_rows(self.docs, row_key(), _source_key()).withColumn(
            "place", row_number
        )
        row = F.col("row").withField("mix_epoch", F.col("epoch"))
        return (
            self.draws.withColumn("queue", _source_key())
            .join(ranked.filter("place = 1"), join_keys)
            .select(row.withField("mix_position", F.col("position")).alias("row"))
            .select("row.*")
            .orderBy("mix_position")
        )


def mix_sources(
    docs: DataFrame,
    weight_fn: WeightFunction,
    budget_share: float = 1.0,
    epochs: int = 1,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix weighted by `source`, capped at `budget_share` times the word count of `docs`.

    Documents are sampled whole and at most `epochs` times, so a source can miss its target by about
    one document. The mix is deterministic for the same rows and `seed`, regardless of partitioning.
    """
    if epochs < 1 or budget_share < 0:
        raise ValueError(
            "epochs must be at least 1, and budget_share must not be negative"
        )
    word_count = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "bigint"
    )
    sizes = docs.select(
        "doc_id",
        row_key(),
        F.monotonically_increasing_id().alias("row_no"),
        F.col("source").cast("string"),
        word_count.alias("size"),
    )
    sizes = materialize(sizes, "sizes")
    totals = materialize(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size")), "sources"
    )
    budget = budget_share * (totals.agg(F.sum("source_size")).first()[0] or 0)
    sources = materialize(_with_targets(weight_fn(totals), budget, epochs), "targets")
    finish_times = materialize(
        _assign_finish_times(sizes, sources, epochs, seed), "finish-times"
    )
    return MixPlan(docs, sizes, sources, _truncate_to_budget(finish_times, budget))
