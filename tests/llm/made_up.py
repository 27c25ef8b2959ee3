"""Small test corpora. All text is synthetic."""

import random

from dealtape.llm.corpus import TABLE_SCHEMAS

_SYLLABLES = "ba ko li mu ne ra si to vé zü ga hi".split()
VOCABULARY = [
    a + b + c for c in ["", *_SYLLABLES] for a in _SYLLABLES for b in _SYLLABLES
]
_ZIPF_WEIGHTS = [1 / rank for rank in range(5, len(VOCABULARY) + 5)]

# Column names that the operators use internally, for testing name collisions.
CONFLICTING_COLUMN_NAMES = (
    "row row_key row_no position line lines n_lines n_dropped keep_bitmap kept_text fingerprint "
    "label component_id place salt matches mentions new score kept measures size weight epoch "
    "target taken identity metadata evidence"
).split()


def words(count, seed):
    return random.Random(seed).choices(VOCABULARY, _ZIPF_WEIGHTS, k=count)


def generate_prose(word_count, seed, line_words=24):
    """Generate lines of sentences containing `word_count` words in total."""
    tokens = words(word_count, seed)
    sentences = [
        " ".join(tokens[i : i + 8]).capitalize() + "." for i in range(0, word_count, 8)
    ]
    step = line_words // 8
    return "\n".join(
        " ".join(sentences[i : i + step]) for i in range(0, len(sentences), step)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "one",
    "ÉCOLE İ ß\u00a0x\u2003y \x00 \x1c \U0001f600 漢字かな",
    "x" * 70_000,
    generate_prose(60_000, "long"),
]


def documents(spark, rows, clashing=False):
    """Build a multi-partition documents DataFrame from (doc_id, text[, source]) tuples."""
    records = [
        (
            doc_id,
            text,
            "en",
            source[0] if source else "web",
            None if text is None else len(text),
        )
        for doc_id, text, *source in rows
    ]
    docs = spark.createDataFrame(records, TABLE_SCHEMAS["documents"]).coalesce(3)
    return docs.selectExpr(
        "*", *(f"'own' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES if clashing)
    )


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
