"""Pseudonymise personal data (PII) by replacing it with realistic surrogates.

An entity maps to the same surrogate throughout the corpus, however it is formatted, and distinct
entities map to distinct surrogates. Candidates are generated from a keyed hash and checked for
collisions across the whole corpus. A surrogate never equals a real address, number or secret in the
corpus. The surrogate for a name part may equal another real name part, which identifies nobody on
its own, but never the original value.

Only documents with PII mentions are materialized and shuffled. The work directory contains the
original values, so it needs the same access controls as the input.
"""

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealtape.llm.corpus import pack_rows, salted_join, sanitized_text, unpack_with_text
from dealtape.llm.entities import (
    GIVEN_NAME,
    GIVEN_NAMES,
    SURNAME,
    PiiDetector,
    NameLexicon,
)
from dealtape.llm.surrogates import ATTEMPTS_PER_SIZE, propose, format_surrogate
from dealtape.operators.frames import union_all
from dealtape.storage import materialize

MAX_ATTEMPTS = 64 * ATTEMPTS_PER_SIZE

_ENTITY_KEYS = ["kind", "value"]
_SPAN_FIELDS = [("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]
_SPANS_SCHEMA = "array<struct<start: int, end: int, kind: string>>"
_MENTIONS_SCHEMA = (
    "array<struct<start: int, end: int, kind: string, value: string, gender: string>>"
)


def _detect_mentions(given_names: NameLexicon) -> Column:
    detector = PiiDetector(given_names)
    mention_type = pa.struct(
        [*_SPAN_FIELDS, ("value", pa.string()), ("gender", pa.string())]
    )

    @F.arrow_udf(_MENTIONS_SCHEMA)
    def detect_udf(texts: pa.Array) -> pa.Array:
        return pa.array(detector.mentions_in(texts), pa.list_(mention_type))

    return detect_udf(sanitized_text())


def _derive_secret_key(entities: DataFrame) -> bytes:
    """Derive a key that can only be reproduced from the full set of entities in the corpus."""
    digests = entities.agg(
        *(F.bit_xor(F.xxhash64(F.lit(salt), *_ENTITY_KEYS)) for salt in range(4))
    )
    return hashlib.sha256(repr(tuple(digests.first())).encode()).digest()


def assign_surrogates(
    entities: DataFrame, key: bytes, given_names: NameLexicon = GIVEN_NAMES
) -> DataFrame:
    """Assign a distinct `surrogate` to each (`kind`, `value`) pair.

    `entities` must be materialized and also have a `gender` column. Each iteration generates the
    next candidates for the unassigned entities. An unused candidate goes to the entity with the
    lowest (attempt, value), so the result does not depend on partitioning.
    """

    @F.arrow_udf("string")
    def propose_udf(
        kind: pa.Array, value: pa.Array, gender: pa.Array, attempt: pa.Array
    ) -> pa.Array:
        rows = zip(*(column.to_pylist() for column in (kind, value, gender, attempt)))
        return pa.array([propose(key, *row, given_names) for row in rows], pa.string())

    is_name = F.col("kind").isin(GIVEN_NAME, SURNAME)
    real_values = entities.filter(~is_name).selectExpr("kind", "value AS surrogate")
    pending = entities
    assigned = []
    attempts = range(2)
    while attempts.start < MAX_ATTEMPTS:
        candidates = (
            pending.withColumn("attempt", F.explode(F.lit(list(attempts))))
            .withColumn("surrogate", propose_udf(*_ENTITY_KEYS, "gender", "attempt"))
            .withColumn(
                "attempt", F.expr(f"if(surrogate = value, {MAX_ATTEMPTS}, attempt)")
            )
        )
        reserved = union_all(real_values, *assigned).withColumn("attempt", F.lit(-1))
        accepted = (
            union_all(candidates, reserved)
            .groupBy("kind", "surrogate")
            .agg(F.min(F.struct("attempt", "value")).alias("claim"))
            .filter(F.col("claim.attempt").between(0, MAX_ATTEMPTS - 1))
            .groupBy("kind", "claim.value")
            .agg(F.min_by("surrogate", "claim.attempt").alias("surrogate"))
        )
        assigned.append(materialize(accepted, "surrogates"))
        if assigned[-1].count() == pending.count():
            return union_all(*assigned)
        pending = materialize(
            pending.join(assigned[-1], _ENTITY_KEYS, "left_anti"), "waiting-entities"
        )
        attempts = range(attempts.stop, attempts.stop + ATTEMPTS_PER_SIZE)
    raise ValueError(
        "the corpus has more entities of one kind than its format has room for"
    )


def _replace_mentions(text: Column, mentions: Column) -> Column:
    """Return a struct of the rewritten `text` and the spans of its `surrogates`."""

    def rewrite(text: str, mentions: list[dict]) -> tuple[str, list[tuple]]:
        pieces, spans, read_pos, write_pos = [], [], 0, 0
        for mention in mentions:
            start = mention["start"]
            end = mention["end"]
            kind = mention["kind"]
            replacement = format_surrogate(kind, mention["surrogate"], text[start:end])
            pieces += [text[read_pos:start], replacement]
            write_pos += start - read_pos
            spans.append((write_pos, write_pos + len(replacement), kind))
            read_pos = end
            write_pos = write_pos + len(replacement)
        return "".join([*pieces, text[read_pos:]]), spans

    @F.arrow_udf(f"text string, surrogates {_SPANS_SCHEMA}")
    def rewrite_udf(texts: pa.Array, mentions: pa.Array) -> pa.Array:
        rows = [
            rewrite(text.as_py(), doc_mentions.as_py())
            for text, doc_mentions in zip(texts, mentions)
        ]
        fields = [
            ("text", pa.string()),
            ("surrogates", pa.list_(pa.struct(_SPAN_FIELDS))),
        ]
        return pa.array(rows, pa.struct(fields))

    return rewrite_udf(text, mentions)


def replace_personal_data(
    docs: DataFrame, key: bytes | None = None, given_names: NameLexicon = GIVEN_NAMES
) -> DataFrame:
    """Replace PII in `text` and add a `surrogates` column with each replacement's span and kind.

    Covers names, email and IP addresses, secrets, and phone, card, bank account and social security
    numbers. Null text and text without PII are unchanged. Duplicate rows and rows with a null id
    are processed normally, and an existing `surrogates` column is overwritten.

    Pass a secret `key` to get consistent surrogates across corpora, except where they collide. By
    default the key is derived from the corpus, which is secure only if the corpus is large.
    """
    mentions_col = _detect_mentions(given_names)
    # Wrapping the UDF in explode stops the optimizer from evaluating it again for the filter.
    detected = pack_rows(docs, F.explode(F.array(mentions_col)).alias("mentions"))
    numbered = detected.filter("size(mentions) > 0").withColumn(
        "row_no", F.monotonically_increasing_id()
    )
    pii_docs = materialize(numbered, "with-mentions")

    mentions = pii_docs.select("row_no", F.inline("mentions"))
    entities = materialize(
        mentions.groupBy(*_ENTITY_KEYS).agg(F.min("gender").alias("gender")), "entities"
    )
    surrogates = assign_surrogates(
        entities, key or _derive_secret_key(entities), given_names
    )
    sorted_replacements = F.sort_array(
        F.collect_list(F.struct("start", "end", "kind", "surrogate"))
    )
    replacements_by_row = (
        salted_join(mentions, surrogates, _ENTITY_KEYS, spread_by="row_no")
        .groupBy("row_no")
        .agg(sorted_replacements.alias("replacements"))
    )

    rewritten_col = _replace_mentions(sanitized_text("row.text"), F.col("replacements"))
    rewritten = pii_docs.join(replacements_by_row, "row_no").select(
        "row", rewritten_col.alias("new")
    )
    row_with_spans = F.col("row").withField("surrogates", F.col("new.surrogates"))
    unchanged = docs.filter(F.size(mentions_col) == 0).withColumn(
        "surrogates", F.array().cast(_SPANS_SCHEMA)
    )
    return unchanged.union(
        unpack_with_text(rewritten.withColumn("row", row_with_spans), F.col("new.text"))
    )
