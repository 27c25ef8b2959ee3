"""Build a training mix from raw documents: filter, deduplicate, decontaminate and mix.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All
stages except the last preserve the input schema, including any extra columns. See the operator
docstrings for how nulls, empty texts and duplicate rows are handled; empty input produces empty
output.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from dealtape.llm.corpus import read_table
from dealtape.llm.decontamination import decontaminate
from dealtape.llm.jobs import standard_mix
from dealtape.llm.line_dedup import drop_duplicate_lines, residual_passages
from dealtape.llm.quality_rules import drop_low_quality, fit_line_model
from dealtape.llm.simhash import drop_near_duplicates
from dealtape.storage import materialize, stored


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, too short, too repetitive or mostly boilerplate."""
    return drop_low_quality(docs, fit_line_model(docs))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each duplicate line only in its first document. Keeps all rows and updates `n_chars`."""
    return drop_duplicate_lines(docs)


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster. Texts with no words form one cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def benchmark_decontamination(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a benchmark item from `sf_dir`. Null and empty texts are kept.

    Line dedup removes the inner lines of most quoted items, so residual passages are matched too.
    """
    benchmark_items = read_table(spark, sf_dir, "benchmark")
    return decontaminate(
        docs, benchmark_items.union(residual_passages(benchmark_items))
    )


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the mix in training order, one row per sample, with `mix_epoch` and `mix_position`."""
    return standard_mix(docs).documents()


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("simhash_near_dedup", simhash_near_dedup),
    ("benchmark_decontamination", benchmark_decontamination),
    ("source_mixing", source_mixing),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing Parquet to shared storage after each.

    Intermediate tables are deleted on exit; only the final table is kept.
    """
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_stages, (final_name, final_stage) = STAGES
    with ExitStack() as stack:
        for name, stage in intermediate_stages:
            docs = stack.enter_context(stored(stage(spark, docs, sf_dir), name))
        return materialize(final_stage(spark, docs, sf_dir), final_name)
