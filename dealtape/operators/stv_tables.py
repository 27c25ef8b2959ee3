"""Flatten STV messages into line, property, array entry and member tables without a shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealtape.functions import stv
from dealtape.functions.arrays import last
from dealtape.functions.text import substring_after, trim
from dealtape.operators.normalize import accepted, xml_form
from dealtape.schemas import STV


def stv_entries(envelopes: DataFrame) -> DataFrame:
    """Return one row per line of every accepted STV message, without trimming whitespace."""
    lines_df = accepted(envelopes, STV).select(
        "delivery_id", "id", F.posexplode(stv.lines("payload")).alias("at", "line")
    )
    return lines_df.withColumn("entry_key", stv.key("line")).select(
        "delivery_id",
        "id",
        (F.col("at") + 1).alias("pos"),
        stv.kind(F.col("entry_key")).alias("kind"),
        "entry_key",
        stv.value(F.col("line")).alias("value"),
    )


def stv_properties(envelopes: DataFrame) -> DataFrame:
    """Return one row per property with a value, both truncated at a second `=` and in full."""
    properties = F.filter(
        stv.lines("payload"),
        lambda line: stv.has_value(line) & stv.is_property(stv.key(line)),
    )
    properties_df = accepted(envelopes, STV).select(
        "delivery_id", F.posexplode(properties).alias("at", "line")
    )
    return properties_df.select(
        "delivery_id",
        (F.col("at") + 1).alias("pos"),
        stv.key("line").alias("name"),
        trim(stv.value(F.col("line"))).alias("value"),
        trim(stv.full_value(F.col("line"))).alias("full_value"),
    )


def stv_arrays(envelopes: DataFrame) -> DataFrame:
    """Return one row per array entry, numbered in line order. The index in the key is ignored."""
    arrays_df = accepted(envelopes, STV).select(
        "delivery_id",
        F.explode(stv.arrays(stv.parse_entries("payload"))).alias("items"),
    )
    items_df = arrays_df.withColumn("array_size", F.size("items")).select(
        "delivery_id", "array_size", F.posexplode("items").alias("at", "item")
    )
    return items_df.select(
        "delivery_id",
        F.col("item.name").alias("array_name"),
        (F.col("at") + 1).alias("pos"),
        trim(stv.value(F.col("item.line"))).alias("value"),
        "array_size",
    )


def stv_objects(envelopes: DataFrame) -> DataFrame:
    """Return one row per object and member, with the last assigned value."""
    members_df = accepted(envelopes, STV).select(
        "delivery_id",
        F.explode(
            stv.group_entries_by_key(stv.parse_entries("payload"), stv.OBJECT)
        ).alias("assigned"),
    )
    last_assignment = last("assigned")
    return members_df.select(
        "delivery_id",
        F.substring_index(last_assignment["key"], ".", 1).alias("object_name"),
        substring_after(last_assignment["key"], ".").alias("member"),
        trim(stv.value(last_assignment["line"])).alias("value"),
        F.size("assigned").alias("assignments"),
    )


def stv_to_xml(envelopes: DataFrame) -> DataFrame:
    """Convert each accepted STV message to an XML document."""
    return accepted(envelopes, STV).select(
        "delivery_id", "id", xml_form(STV).alias("xml_message")
    )
