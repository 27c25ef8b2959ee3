"""Input schemas and constants shared by all stages."""

# Payload formats.
FIX = "FIX"
STV = "STV"
XML = "XML"

# Record streams: FIX messages, and trades booked as STV or XML.
FIX_STREAM = "FIX"
TRADE_STREAM = "XML_TXT"

# Table directory for each stream.
TABLE_FOLDERS = {FIX_STREAM: "HIVE_FIX", TRADE_STREAM: "HIVE_XMLTXT"}

# Envelope fields set by the sender, as a mapping of column name to data type.
ENVELOPE_FIELDS = {
    "guid": "string",
    "filename": "string",
    "payload_type": "string",
    "raw_message": "binary",
    "effective_date": "string",
    "termination_date": "string",
}
ENVELOPE_SCHEMA = ", ".join(
    f"{name} {dtype}" for name, dtype in ENVELOPE_FIELDS.items()
)

# Message source and arrival time. A topic record's delivery_id is its offset within its shard;
# queues have no shard. The first three columns identify a delivery and are stable across replays.
DELIVERY_KEY = ("feed", "shard", "delivery_id")
PROVENANCE_COLUMNS = (*DELIVERY_KEY, "ingest_ts")
PROVENANCE_SCHEMA = (
    "feed string, shard int, delivery_id bigint, ingest_ts timestamp_ntz"
)
ARRIVAL_ORDER = ("ingest_ts", "delivery_id")

TABLE_SCHEMAS = {
    "queue_messages": (
        f"delivery_id bigint, feed string, ingest_ts timestamp_ntz, {ENVELOPE_SCHEMA}"
    ),
    "topic_records": "seq bigint, shard int, ingest_ts timestamp_ntz, record_value binary",
    "map_messages": (
        "message_id bigint, feed string, ingest_ts timestamp_ntz, "
        "entries array<struct<entry_name: string, text_value: string, bytes_value: binary>>"
    ),
    "text_messages": "message_id bigint, feed string, ingest_ts timestamp_ntz, body_text string",
    "landed_lines": "line_id bigint, feed string, line_text string",
    "table_lines": "line_id bigint, folder string, file_name string, line_text string",
    "archive_files": "file_path string, modified_ts timestamp_ntz, file_text string",
    "fetch_requests": "case_id bigint, stream_name string, doc_id string",
    "saved_searches": (
        "search_id bigint, index_name string, field_name string, match_kind string, "
        "term string, upper_term string"
    ),
    "dashboard_searches": "search_id bigint, search_text string",
    "watched_messages": (
        f"delivery_id bigint, feed string, ingest_ts timestamp_ntz, {ENVELOPE_SCHEMA}"
    ),
    "feed_routes": "feed string, path_no int, input_queue string, output_queue string",
}
