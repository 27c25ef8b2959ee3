"""BM25 relevance ranking for free-form dashboard searches."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealtape.operators import ordered
from dealtape.operators.documents import ALL_FIELDS
from dealtape.operators.frames import union_all
from dealtape.operators.search_text import (
    SearchTree,
    SearchBlock,
    iter_clauses,
    iter_search_blocks,
)
from dealtape.schemas import ARRIVAL_ORDER, PROVENANCE_COLUMNS
from dealtape.storage import materialize

# Standard BM25 parameters: term frequency saturation (k1) and document length normalization (b).
BM25_K1 = 1.2
B = 0.75


def _score_matches(documents_df: DataFrame, block: SearchBlock) -> DataFrame:
    """Count hits for all clauses in one scan, then derive corpus statistics and BM25 scores."""
    doc_length = F.length(F.concat_ws("\n", *ALL_FIELDS)).alias("length")
    hits_df = block.with_hits(documents_df).select(
        *PROVENANCE_COLUMNS, "index_name", "id", doc_length, "hits"
    )
    hits_df = materialize(
        hits_df.withColumn("row_no", F.monotonically_increasing_id()), "hits"
    )
    doc_count, avg_doc_length, *doc_frequencies = hits_df.selectExpr(
        "count(*)",
        "greatest(avg(length), 1)",
        *(f"count_if(hits[{index}] > 0)" for index in block.clauses.values()),
    ).first()

    def build_score_expr(search: SearchTree) -> str:
        length_norm = f"{BM25_K1} * ({1 - B} + {B} * length / {avg_doc_length}D)"
        score_terms = ["0D"]
        positive_indices = {
            block.clauses[clause]
            for clause, is_positive in iter_clauses(search)
            if is_positive
        }
        for index in sorted(positive_indices):
            idf = math.log((doc_count + 1) / (doc_frequencies[index] + 0.5))
            score_terms.append(
                f"{idf * (BM25_K1 + 1)}D * hits[{index}] / (hits[{index}] + {length_norm})"
            )
        return " + ".join(score_terms)

    score_columns = (
        F.expr(f"if(search_id = {search_id}, {build_score_expr(search)}, NULL)")
        for search_id, search in block.searches.items()
    )
    matches_df = block.matches(hits_df).withColumn(
        "score", F.coalesce(*score_columns, F.lit(0.0))
    )
    return matches_df.drop("hits", "length")


def ranked_search(documents_df: DataFrame, searches_df: DataFrame) -> DataFrame:
    """Return all matches for each search, with their rank (`place`) and the search's `total_hits`.

    The term frequency of a non-negated clause is the number of fields it matches. Ties go to the
    latest document. A search with no matches returns one row with a null `place`, as does an
    invalid search, which also has `error` set.
    """
    blocks = list(iter_search_blocks(searches_df))
    matches_df = union_all(
        *(_score_matches(documents_df, block) for block, _ in blocks)
    )
    measures = {"from_last": ordered.row_number(), "total_hits": ordered.group_size()}
    ranked_df = ordered.with_window_measures(
        matches_df, ["search_id"], ["score", *ARRIVAL_ORDER, "row_no"], measures
    )
    all_searches_df = union_all(*(errors_df for _, errors_df in blocks))
    unmatched_df = all_searches_df.join(
        matches_df.select("search_id").distinct(), "search_id", "left_anti"
    )
    return union_all(ranked_df, unmatched_df).selectExpr(
        "search_id",
        "error",
        "coalesce(total_hits, 0) AS total_hits",
        "total_hits - from_last + 1 AS place",
        "delivery_id",
        "index_name",
        "id",
        "score",
    )
