"""Logistic regression models for binary outcomes: order fills and manual review of bookings."""

from collections.abc import Sequence
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealtape.functions.times import start_of_day
from dealtape.operators.fix_tables import (
    EXECUTION_REPORT,
    ORDER,
    deduplicate_by_arrival,
    extract_fix_columns,
)
from dealtape.operators.frames import skew_safe_join
from dealtape.operators.trade_tables import bookings
from dealtape.storage import materialize

_NUM_HASHED_FEATURES = 1 << 12
_TYPICAL_MAGNITUDE = 5.5


def _magnitude_features(amount_col: str) -> dict[str, Column]:
    """Return an amount's centered log10 magnitude, rounded to 0.1, and a non-null indicator."""
    magnitude = F.round(F.log10(F.abs(amount_col)) - _TYPICAL_MAGNITUDE, 1)
    return {
        "size": F.coalesce(magnitude, F.lit(0.0)),
        "has_size": magnitude.isNotNull(),
    }


def _fit_and_score(
    examples: DataFrame, label_col: str, feature_cols: Sequence[str]
) -> DataFrame:
    """Train on the `is_training` rows and return the remaining rows with a `probability`.

    Identical training rows are aggregated into one weighted row, so the optimizer's input does not
    grow with message volume. Feature hashing handles values not seen during training.
    """
    examples = materialize(examples, "examples")
    weighted_df = (
        examples.filter("is_training")
        .groupBy(*feature_cols, F.col(label_col).cast("double").alias("outcome"))
        .agg(F.count("*").cast("double").alias("weight"))
    )
    train_df = materialize(weighted_df, "training")
    totals = train_df.selectExpr("sum(weight)", "sum(weight * outcome)").first()
    num_examples, num_positive = (value or 0 for value in totals)
    scoring_df = examples.filter("NOT is_training")
    if num_positive in (0, num_examples):
        return scoring_df.withColumn(
            "probability", F.lit((num_positive + 1) / (num_examples + 2))
        )

    hasher = FeatureHasher(
        inputCols=list(feature_cols),
        outputCol="features",
        numFeatures=_NUM_HASHED_FEATURES,
    )
    regression = LogisticRegression(
        labelCol="outcome",
        weightCol="weight",
        regParam=5 / num_examples,
        maxIter=30,
        tol=1e-3,
    )
    predictions = regression.fit(hasher.transform(train_df)).transform(
        hasher.transform(scoring_df)
    )
    return predictions.withColumn(
        "probability", vector_to_array(F.col("probability"))[1]
    )


def predict_order_fill(envelopes: DataFrame, train_before: date) -> DataFrame:
    """Predict the fill probability of each order ingested on or after `train_before`.

    Execution reports supply only the label; all features come from the order's own fields.
    """
    categorical_cols = ["order_type", "time_in_force"]
    fields = ["request_id", "order_id", "exec_type", "quantity", *categorical_cols]
    messages = materialize(
        extract_fix_columns(envelopes, fields, [ORDER, EXECUTION_REPORT]), "order-flow"
    )
    reports = messages.filter(f"msg_type = '{EXECUTION_REPORT}' AND order_id != ''")
    filled_orders = reports.filter("exec_type = 'F'").select("order_id").distinct()
    filled_requests = (
        skew_safe_join(reports, filled_orders, ["order_id"], "left_semi")
        .select("request_id", F.lit(True).alias("filled"))
        .distinct()
    )
    size_features = _magnitude_features("quantity")
    examples = (
        deduplicate_by_arrival(
            messages.filter(F.col("msg_type") == ORDER), "request_id"
        )
        .join(filled_requests, "request_id", "left")
        .fillna(False, ["filled"])
        .withColumns(
            {
                **size_features,
                "is_training": F.col("ingest_ts") < start_of_day(train_before),
            }
        )
        .select(
            "request_id", "filled", "is_training", *categorical_cols, *size_features
        )
    )
    predictions = _fit_and_score(
        examples, "filled", [*categorical_cols, *size_features]
    )
    return predictions.select("request_id", "filled", "probability")


def predict_trade_review(envelopes: DataFrame, train_before: date) -> DataFrame:
    """Predict manual review probability for unlabeled bookings and those from `train_before` on."""
    categorical_cols = ["product", "cleared", "channel"]
    label = F.expr(
        "CASE needs_review WHEN 'true' THEN true WHEN 'false' THEN false END"
    )
    derived_features = {
        **_magnitude_features("notional"),
        "is_reported": F.isnotnull("report_ref"),
    }
    is_training = label.isNotNull() & (F.col("ingest_ts") < start_of_day(train_before))
    examples = (
        bookings(
            envelopes, ["needs_review", "notional", "report_ref", *categorical_cols]
        )
        .withColumns({**derived_features, "label": label, "is_training": is_training})
        .select(
            "trade_id", "label", "is_training", *categorical_cols, *derived_features
        )
    )
    predictions = _fit_and_score(
        examples, "label", [*categorical_cols, *derived_features]
    )
    return predictions.select("trade_id", "label", "probability")
