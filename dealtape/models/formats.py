"""Payload format classification, to detect messages whose declared format is wrong."""

import string
from datetime import date

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealtape.functions.times import start_of_day
from dealtape.operators.normalize import decompress_payloads
from dealtape.schemas import XML
from dealtape.storage import materialize

# Delimiters identify the format. Letters, digits and spaces only reflect the field values.
MARKER_CHARS = string.punctuation + "\x01\t\n\r"


def _count_marker_chars(payload_col: str) -> Column:
    """Count each of the MARKER_CHARS in the full payload, in a single pass over its bytes."""
    byte_to_marker = np.full(256, -1, np.int8)
    byte_to_marker[list(MARKER_CHARS.encode())] = range(len(MARKER_CHARS))
    num_markers = len(MARKER_CHARS)

    def count_markers(texts: pa.Array) -> pa.Array:
        as_list = pa.LargeListArray.from_arrays(
            [0, len(texts)], texts.cast(pa.large_binary())
        )
        joined = pc.binary_join(as_list, pa.scalar(b"", pa.large_binary()))[
            0
        ].as_buffer()
        marker_ids = byte_to_marker[np.frombuffer(joined, np.uint8)]
        marker_offsets = np.flatnonzero(marker_ids >= 0)
        row_indices = np.searchsorted(
            pc.binary_length(texts).to_numpy().cumsum(), marker_offsets, side="right"
        )
        counts = np.bincount(
            row_indices * num_markers + marker_ids[marker_offsets],
            minlength=len(texts) * num_markers,
        )
        return pa.ListArray.from_arrays(
            range(0, len(counts) + 1, num_markers), counts.astype(np.int32)
        )

    return F.arrow_udf(count_markers, "array<int>")(payload_col)


def detect_mistyped_payloads(envelopes: DataFrame, train_before: date) -> DataFrame:
    """Return the declared and predicted format of each readable message from `train_before` on.

    A naive Bayes classifier is trained on the punctuation counts of earlier messages, using their
    declared formats as labels. Mislabeled messages are rare, so the label noise has little effect.
    """
    examples = (
        decompress_payloads(envelopes)
        .filter("payload_format IS NOT NULL AND payload IS NOT NULL")
        .select(
            "delivery_id",
            F.col("payload_format").alias("declared_format"),
            (F.col("ingest_ts") < start_of_day(train_before)).alias("is_training"),
            _count_marker_chars("payload").alias("marks"),
        )
    )
    examples = materialize(examples, "marks")
    # The model needs only each format's mean counts and message count, so train on three rows.
    mean_counts_sql = ", ".join(f"avg(marks[{i}])" for i in range(len(MARKER_CHARS)))
    train_df = (
        examples.filter("is_training")
        .groupBy("declared_format")
        .agg(
            F.expr(f"array({mean_counts_sql}) AS marks"), F.count("*").alias("messages")
        )
    )
    train_df = materialize(train_df, "training")
    formats = sorted(
        name for (name,) in train_df.select("declared_format").collect()
    ) or [XML]

    known_formats = F.lit(formats)
    feature_cols = {"features": array_to_vector(F.col("marks"))}
    scoring_df = examples.filter("NOT is_training").withColumns(feature_cols)
    if len(formats) == 1:
        predictions = scoring_df.withColumn("prediction", F.lit(0))
    else:
        label = F.array_position(known_formats, F.col("declared_format")) - 1
        labeled_df = train_df.withColumns({**feature_cols, "label": label})
        predictions = (
            NaiveBayes(weightCol="messages").fit(labeled_df).transform(scoring_df)
        )
    return predictions.withColumn(
        "predicted_format", F.get(known_formats, F.col("prediction").cast("int"))
    ).selectExpr(
        "delivery_id",
        "declared_format",
        "predicted_format",
        "declared_format != predicted_format AS suspect",
    )
