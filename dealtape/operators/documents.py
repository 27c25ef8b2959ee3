"""Build search documents from the indexed fields of each record. Payloads are never indexed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealtape.functions.fix import INDEXED_COLUMNS
from dealtape.schemas import FIX_STREAM, PROVENANCE_COLUMNS, TRADE_STREAM
from dealtape.session import built_once

FIX_INDEX = FIX_STREAM.lower()
TRADE_INDEX = TRADE_STREAM.lower()
DOC_TYPE = "search"

# Each index's fields in document order, mapped to their source columns.
INDEX_FIELDS = {
    FIX_INDEX: {name: name for name in ("id", *INDEXED_COLUMNS)},
    TRADE_INDEX: {
        "tradeId": "trade_id",
        "sourceId": "source_id",
        "contentType": "content_type",
        "id": "id",
        "effectiveDate": "effective_date",
        "terminationDate": "termination_date",
    },
}
ALL_FIELDS = tuple({**INDEX_FIELDS[FIX_INDEX], **INDEX_FIELDS[TRADE_INDEX]})


@built_once
def _field_columns() -> tuple[Column, ...]:
    is_trade = F.col("stream") == TRADE_STREAM
    trade_mappings = INDEX_FIELDS[TRADE_INDEX].items()
    columns = {
        field: F.when(is_trade, F.col(source)) for field, source in trade_mappings
    }
    columns.update({field: F.col(field) for field in INDEX_FIELDS[FIX_INDEX]})
    return tuple(columns[field].alias(field) for field in ALL_FIELDS)


def route_index(records: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Map each accepted record to a document and its index. Fields of the other index are null."""
    return records.filter(F.isnull("reason")).select(
        *PROVENANCE_COLUMNS,
        *passthrough_cols,
        "stream",
        F.when(F.col("stream") == FIX_STREAM, FIX_INDEX)
        .otherwise(TRADE_INDEX)
        .alias("index_name"),
        F.lit(DOC_TYPE).alias("doc_type"),
        *_field_columns(),
    )


def _select_index_documents(records: DataFrame, index_name: str) -> DataFrame:
    documents = route_index(records).filter(F.col("index_name") == index_name)
    return documents.select(*PROVENANCE_COLUMNS, *INDEX_FIELDS[index_name])


def fix_documents(records: DataFrame) -> DataFrame:
    """Return the documents for the FIX index."""
    return _select_index_documents(records, FIX_INDEX)


def trade_documents(records: DataFrame) -> DataFrame:
    """Return the documents for the trade index."""
    return _select_index_documents(records, TRADE_INDEX)


@built_once
def _document_json() -> Column:
    json_by_index = {
        index_name: F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
        for index_name, fields in INDEX_FIELDS.items()
    }
    in_fix_index = F.col("index_name") == FIX_INDEX
    return F.when(in_fix_index, json_by_index[FIX_INDEX]).otherwise(
        json_by_index[TRADE_INDEX]
    )


def documents_to_json(documents: DataFrame) -> DataFrame:
    """Add a `document` column with the target index's fields as a JSON object, including nulls."""
    return documents.withColumn("document", _document_json())
