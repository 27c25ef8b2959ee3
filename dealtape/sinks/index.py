"""Sink for search documents, partitioned by search index."""

from pyspark.sql import DataFrame

from dealtape.operators.documents import ALL_FIELDS, documents_to_json, route_index
from dealtape.schemas import PROVENANCE_SCHEMA
from dealtape.sinks.base import LOAD_COLUMN, FolderSink, string_schema


def index_documents(records: DataFrame) -> DataFrame:
    """Build the search document for each accepted record, as searchable columns and as JSON."""
    return documents_to_json(
        route_index(records, *{LOAD_COLUMN}.intersection(records.columns))
    )


def index_sink(root: str) -> FolderSink:
    string_fields = string_schema(
        "stream", "doc_type", *ALL_FIELDS, "document", "index_name"
    )
    schema = f"{PROVENANCE_SCHEMA}, {string_fields}"
    return FolderSink(
        f"{root}/index", schema, index_documents, ("index_name",), by_day=True
    )
