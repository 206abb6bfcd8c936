"""Validate offer messages before they are written to the offers table, and repair dead letters."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat_ws, expr, isnull, lit, replace, size, when

from touchline.schemas import OFFER, OFFER_FIELDS, TEXT

_TEXT_FIELDS = [field.name for field in OFFER if field.dataType == TEXT]
# SQL databases reject the NUL character in text columns.
_NUL = "\u0000"

UNREPAIRABLE_ERRORS = ("null_key", "null_value")


def _classify_write_error(has_extra_fields: Column) -> Column:
    return (
        when(isnull("player_id"), "null_key")
        .when(
            expr(" AND ".join(f"{name} IS NULL" for name in OFFER_FIELDS[1:])),
            "null_value",
        )
        .when(has_extra_fields, "unknown_field")
        .when(concat_ws("", *_TEXT_FIELDS).contains(_NUL), "bad_text")
    )


def with_write_error(messages: DataFrame) -> DataFrame:
    """Add ``error``: the first reason the offers table would reject the message, or null if it is valid."""
    has_extra_fields = (
        size("extra_fields") > 0 if "extra_fields" in messages.columns else lit(False)
    )
    return messages.withColumn("error", _classify_write_error(has_extra_fields))


def accepted(messages: DataFrame) -> DataFrame:
    """Return the messages that can be written to the offers table."""
    return with_write_error(messages).filter("error IS NULL").drop("error")


def dead_letters(messages: DataFrame) -> DataFrame:
    """Return the rejected messages, unchanged except for an added ``error`` column."""
    return with_write_error(messages).filter("error IS NOT NULL")


def repair_dead_letters(dead_letter_df: DataFrame) -> DataFrame:
    """Drop extra fields and strip NUL characters (U+0000) from the offer's text fields."""
    cleaned_cols = {name: replace(name, lit(_NUL)) for name in _TEXT_FIELDS}
    return dead_letter_df.withColumns(cleaned_cols).drop("extra_fields")


def delivered(messages: DataFrame) -> DataFrame:
    """Return the deliverable messages: those with both a player and a reward."""
    return messages.filter("player_id IS NOT NULL AND reward IS NOT NULL")
