"""Jobs that search and summarize the indexed documents and the archive.

If `stored` is set to the output root of a previous ingestion, a job reads documents from there
instead of the raw feed. `days` then restricts the read to those ingestion date partitions.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealtape.analytics import archive, traffic
from dealtape.analytics.history import search_history
from dealtape.loads import load_batch
from dealtape.operators import relevance, search
from dealtape.operators.documents import FIX_INDEX, fix_documents, route_index
from dealtape.operators.normalize import normalize, filter_by_format
from dealtape.operators.search_text import parse_search
from dealtape.options import select_stages
from dealtape.schemas import FIX, TABLE_SCHEMAS
from dealtape.sinks.outputs import Outputs
from dealtape.sources.history import open_history
from dealtape.sources.tables import (
    read_queue_envelopes,
    read_table,
    read_topic_envelopes,
)
from dealtape.storage import new_temp_path

INVESTIGATION_TERMS = ("dispute", "unwind", "margin call")


def _load_documents(
    spark: SparkSession, data_dir: str, stored: str | None, days: Sequence[date]
) -> DataFrame:
    if stored:
        return open_history(spark, stored, days).documents
    return route_index(normalize(read_queue_envelopes(spark, data_dir), convert=()))


def _load_searches(
    spark: SparkSession, data_dir: str, texts: Sequence[str]
) -> DataFrame:
    """Validate `texts` and number them from 1, or return the dashboard searches if empty."""
    if not texts:
        return read_table(spark, data_dir, "dashboard_searches")
    for text in texts:
        parse_search(text)
    return spark.createDataFrame(
        list(enumerate(texts, 1)), TABLE_SCHEMAS["dashboard_searches"]
    )


def activity_counts(
    spark: SparkSession,
    data_dir: str,
    stored: str | None = None,
    days: Sequence[date] = (),
) -> DataFrame:
    """Count the FIX messages on the topic by sender, message type and trade date."""
    if stored:
        documents = open_history(spark, stored, days).documents
        return traffic.activity_counts(
            documents.filter(F.col("index_name") == FIX_INDEX)
        )
    records = normalize(
        filter_by_format(read_topic_envelopes(spark, data_dir), FIX), convert=()
    )
    return traffic.activity_counts(fix_documents(records))


def dashboard_top_terms(
    spark: SparkSession,
    data_dir: str,
    stored: str | None = None,
    days: Sequence[date] = (),
) -> DataFrame:
    """Return the ten most frequent values of each dashboard field per day."""
    return traffic.dashboard_top_terms(_load_documents(spark, data_dir, stored, days))


def search_documents(
    spark: SparkSession,
    data_dir: str,
    stored: str | None = None,
    days: Sequence[date] = (),
) -> DataFrame:
    """Run the saved searches and return the 20 latest hits and total hit count of each."""
    conditions = read_table(spark, data_dir, "saved_searches")
    hits = search.search_documents(
        _load_documents(spark, data_dir, stored, days), conditions
    )
    return hits.select("search_id", "place", "delivery_id", "id", "total_hits")


def search_then_fetch(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    stored: str | None = None,
) -> DataFrame:
    """Index and archive the queues, run the saved searches, and fetch all messages for each hit."""
    root = stored or output or new_temp_path(spark, "evidence")
    outputs = Outputs(spark, root, select_stages("index", "archive"))
    if not stored:
        load_batch(read_queue_envelopes(spark, data_dir), outputs)
    conditions = read_table(spark, data_dir, "saved_searches")
    hits = search.search_documents(outputs.read("index"), conditions)
    return archive.fetch_hits(hits, outputs.read("archive"))


def search_archive_text(
    spark: SparkSession, data_dir: str, terms: Sequence[str] = INVESTIGATION_TERMS
) -> DataFrame:
    """Count words and phrases in the full text of archived messages, which is not indexed."""
    return archive.search_archive_text(
        read_table(spark, data_dir, "archive_files"), terms
    )


def ranked_search(
    spark: SparkSession,
    data_dir: str,
    searches: Sequence[str] = (),
    stored: str | None = None,
    days: Sequence[date] = (),
) -> DataFrame:
    """Run free-form searches and return all matches, ranked by relevance."""
    searches_df = _load_searches(spark, data_dir, searches)
    return relevance.ranked_search(
        _load_documents(spark, data_dir, stored, days), searches_df
    )


def search_stored_history(
    spark: SparkSession,
    data_dir: str,
    searches: Sequence[str] = (),
    stored: str | None = None,
    days: Sequence[date] = (),
) -> DataFrame:
    """Count free-form search matches in existing stores and fetch the original messages."""
    searches_df = _load_searches(spark, data_dir, searches)
    return search_history(open_history(spark, stored or data_dir, days), searches_df)
