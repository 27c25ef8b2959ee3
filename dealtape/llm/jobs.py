"""Jobs that run each corpus operator with its production settings on a directory of tables."""

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealtape.llm.corpus import read_table
from dealtape.llm.decontamination import find_benchmark_passages
from dealtape.llm.html_text import extract_main_text
from dealtape.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from dealtape.llm.mixing import MixPlan, mix_sources, cyclic_weights
from dealtape.llm.pii import replace_personal_data
from dealtape.llm.quality_classifier import fit_quality_classifier
from dealtape.llm.quality_rules import fit_line_model, evaluate_documents
from dealtape.llm.simhash import near_duplicate_groups
from dealtape.llm.toxicity import fit_toxicity_classifier

QUALITY_THRESHOLD = 0.7
TOXICITY_THRESHOLD = 0.3

# Spark redacts config values from its logs when the key contains "secret".
SURROGATE_KEY_SETTING = "spark.dealtape.surrogates.secret"


def shared_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and dropped line counts and the SHA-256 of its kept text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    digest = F.sha2(F.coalesce("kept_text", F.lit("")), 256)
    deduplicated = apply_bitmaps(docs, build_keep_bitmaps(docs))
    return deduplicated.select(
        "row.doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256")
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and return the match locations."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    matches = find_benchmark_passages(docs, benchmark)
    return matches.select(
        "doc_id", (F.size("matches") > 0).alias("contaminated"), "matches"
    )


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with its PII replaced by surrogates."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    secret_key = spark.conf.get(SURROGATE_KEY_SETTING, "").encode()
    pseudonymised = replace_personal_data(docs, secret_key or None)
    return pseudonymised.withColumn("n_replaced", F.size("surrogates").cast("bigint"))


def _is_held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return labels.select("doc_id", F.col(label_col).alias("label"))


def _apply_threshold(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    extra_cols = scored.drop("doc_id", "score").columns
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", predicted, *extra_cols
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, holding out 25% of the labels."""
    docs = read_table(spark, data_dir, "documents")
    # Exclude language and source from the features to avoid biasing scores by a document's origin.
    size_bucket = F.floor(F.log2("n_chars"))
    labels = _read_training_labels(spark, data_dir, "quality")
    classifier = fit_quality_classifier(docs, labels, metadata=[size_bucket])
    return _apply_threshold(classifier.score(docs), QUALITY_THRESHOLD)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic, holding out 25% of the labels."""
    docs = read_table(spark, data_dir, "documents")
    classifier = fit_toxicity_classifier(
        docs, _read_training_labels(spark, data_dir, "toxic")
    )
    return _apply_threshold(classifier.score(docs), TOXICITY_THRESHOLD)


def quality_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base metrics, fraction of content lines, and whether it is kept."""
    docs = read_table(spark, data_dir, "documents")
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    evaluated = evaluate_documents(docs, fit_line_model(docs))
    return evaluated.select(
        "doc_id", *metric_cols, "base_failed", "kept", "content_share"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def standard_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix with a budget of 1.5x the corpus, cyclic weights 3, 1, 2, and up to two epochs."""
    return mix_sources(docs, cyclic_weights(3, 1, 2), budget_share=1.5, epochs=2)


def mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count the standard mix samples from each document, and its source's target."""
    return standard_mix(read_table(spark, data_dir, "documents")).report()


JOBS = (
    page_texts,
    quality_rule_report,
    quality_scores,
    toxicity_scores,
    shared_line_report,
    near_duplicate_report,
    contamination_report,
    pseudonymised_documents,
    mix_report,
)


def reference_sql(name: str) -> str:
    """Load the DuckDB reference query `name`, which reads views named after the corpus tables."""
    return (
        resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )
