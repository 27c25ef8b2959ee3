"""Match documents against saved searches.

Every condition (exact, prefix or range) is represented as an interval of byte strings. All values
in an interval share the common prefix of its bounds, so each search is indexed by the longest such
prefix among its conditions and equi-joined only to documents with that prefix. A search with no
common prefix is indexed by every first byte that its interval allows. Neither side of the join
has to be small.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.internal import InternalFunction

from dealtape.operators.documents import INDEX_FIELDS
from dealtape.schemas import ARRIVAL_ORDER, PROVENANCE_COLUMNS
from dealtape.session import built_once
from dealtape.storage import materialize

_INDEX_FIELD_PAIRS = [
    (index, field) for index, fields in INDEX_FIELDS.items() for field in fields
]
_PASSTHROUGH_COLUMNS = (*PROVENANCE_COLUMNS, "stream", "id")

# Prefixes are truncated to one of these lengths to limit the number of join keys per document.
_PREFIX_LENGTHS = (0, 1, 2, 4, 8, 16, 32)

_FIELD_NUMBER_CASES = " ".join(
    f"WHEN index_name = '{index}' AND field_name = '{field}' THEN {field_no}"
    for field_no, (index, field) in enumerate(_INDEX_FIELD_PAIRS)
)

# The byte 0xFF never occurs in UTF-8, so it serves as an upper bound for any text.
_INTERVAL_EXPRS = (
    f"CASE {_FIELD_NUMBER_CASES} END AS field_no",
    "if(match_kind = 'range', coalesce(binary(term), X''), binary(term)) AS low",
    """CASE match_kind
         WHEN 'exact' THEN binary(term)
         WHEN 'prefix' THEN concat(binary(term), X'FF')
         WHEN 'range' THEN coalesce(binary(upper_term), X'FF')
       END AS high""",
)
_FIRST_BYTES_EXPR = """filter(array_prepend(transform(sequence(0, 254), byte -> unhex(hex(byte))), X''),
                         first -> first BETWEEN left(low, 1) AND left(high, 1))"""


def _index_searches_by_prefix(conditions_df: DataFrame) -> DataFrame:
    """Return one row per valid search and join prefix, with the search's `intervals`."""
    field_intervals_df = (
        conditions_df.selectExpr("search_id", *_INTERVAL_EXPRS)
        .groupBy("search_id", "field_no")
        .agg(
            F.expr("max(low) AS low"),
            F.expr("min(high) AS high"),
            F.expr("every(field_no IS NOT NULL AND high IS NOT NULL) AS usable"),
        )
    )
    prefix_length_expr = (
        f"array_max(filter(array{_PREFIX_LENGTHS}, n -> left(low, n) = left(high, n)))"
    )
    return (
        field_intervals_df.withColumn("length", F.expr(prefix_length_expr))
        .withColumn(
            "prefixes",
            F.expr(f"if(length > 0, array(left(low, length)), {_FIRST_BYTES_EXPR})"),
        )
        .withColumn(
            "narrowness", F.expr("octet_length(left(low, length)) - size(prefixes)")
        )
        .groupBy("search_id")
        .agg(
            F.expr("every(usable) AS usable"),
            F.expr("collect_list(struct(field_no, low, high)) AS intervals"),
            F.expr("max(struct(narrowness, length, field_no, prefixes)) AS filed"),
        )
        .where("usable")
        .selectExpr(
            "search_id",
            "intervals",
            "filed.field_no",
            "greatest(filed.length, 1) AS length",
            "explode(filed.prefixes) AS prefix",
        )
    )


@built_once
def _field_values() -> Column:
    value_exprs = (
        f"if(index_name = '{index}', binary({field}), NULL)"
        for index, field in _INDEX_FIELD_PAIRS
    )
    return F.expr(f"array({', '.join(value_exprs)}) AS field_values")


def _data_skipping_filter(searches_df: DataFrame) -> Column:
    """Build a file-skipping predicate from the min/max bounds of the searches' join fields.

    The predicate has one term per indexed field, regardless of the number of searches.
    """
    join_interval = F.expr("filter(intervals, i -> i.field_no = field_no)[0]")
    bounds = (
        searches_df.groupBy("field_no")
        .agg(F.min(join_interval["low"]), F.max(join_interval["high"]))
        .collect()
    )
    predicate = F.lit(False)
    for field_no, low, high in sorted(bounds):
        index, field = _INDEX_FIELD_PAIRS[field_no]
        value = F.col(field)
        upper_bound = high.removesuffix(b"\xff").decode()
        within_upper_bound = value <= upper_bound
        if high.endswith(b"\xff"):
            within_upper_bound |= value.startswith(upper_bound)
        predicate |= (
            (F.col("index_name") == index)
            & (value >= low.decode())
            & within_upper_bound
        )
    return predicate


def match_searches(documents_df: DataFrame, conditions_df: DataFrame) -> DataFrame:
    """Return one row per (search, document) pair where the document meets every condition."""
    searches_df = materialize(_index_searches_by_prefix(conditions_df), "searches")
    # Documents that include their JSON come from a stored index, where a filter can skip files.
    if "document" in documents_df.columns:
        documents_df = documents_df.where(_data_skipping_filter(searches_df))
    # Collects at most one row per indexed field and prefix length, regardless of the search count.
    prefix_specs = sorted(
        searches_df.select("field_no", "length").distinct().collect()
    ) or [(0, 0)]
    stack_args = ", ".join(
        f"{field_no}, {length}, left(field_values[{field_no}], {length})"
        for field_no, length in prefix_specs
    )
    keyed_df = documents_df.select(*_PASSTHROUGH_COLUMNS, _field_values()).selectExpr(
        "*", f"stack({len(prefix_specs)}, {stack_args}) AS (field_no, length, prefix)"
    )
    return (
        keyed_df.join(searches_df, ["field_no", "length", "prefix"])
        .where(
            "forall(intervals, i -> field_values[i.field_no] BETWEEN i.low AND i.high)"
        )
        .select("search_id", *_PASSTHROUGH_COLUMNS)
    )


def search_documents(
    documents_df: DataFrame, conditions_df: DataFrame, max_hits: int = 20
) -> DataFrame:
    """Return each search's latest matches, with their rank (`place`) and its `total_hits`.

    Each task shuffles one count and at most `max_hits` matches per search. This uses the internal
    top-k aggregate behind the pandas API, which `pyspark.sql.functions` doesn't expose yet.
    """
    hit_struct = F.struct(*dict.fromkeys([*ARRIVAL_ORDER, *_PASSTHROUGH_COLUMNS]))
    latest_hits = InternalFunction.collect_top_k(hit_struct, max_hits, reverse=False)
    return (
        match_searches(documents_df, conditions_df)
        .groupBy("search_id")
        .agg(
            F.count("*").alias("total_hits"),
            F.sort_array(latest_hits, asc=False).alias("latest"),
        )
        .selectExpr("search_id", "total_hits", "posexplode(latest) AS (at, hit)")
        .selectExpr("search_id", "at + 1 AS place", "hit.*", "total_hits")
    )
