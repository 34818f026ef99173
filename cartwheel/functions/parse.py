"""Parsing of delivered CSV log lines with native string expressions.

A delivered line is ``user_id,item_id,category_id,behavior_type,timestamp``.
Numeric fields must be an optionally signed decimal integer, optionally inside
one pair of double quotes, that fits 64 bits; anything else is null.  The
behaviour code is kept unchanged, with the empty string as null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartwheel.config import LOG_HEADER

# A leading byte-order mark or the final carriage return.
_STRIP = r"^\x{FEFF}|\r\z"

RAW_FIELDS = ("user_id", "item_id", "category_id", "behavior_type", "timestamp")

# An optionally signed integer, bare or inside one pair of double quotes; \z so
# that a trailing carriage return does not match as an end of line.
_INTEGER_FIELD = r'^("[+-]?[0-9]+"|[+-]?[0-9]+)\z'


def strip_line(line: Column) -> Column:
    """Drop one leading byte-order mark and one trailing carriage return.

    One regular expression does both: ``^\\x{FEFF}`` can only match once at
    the start and ``\\r\\z`` only the very last character.  Keeping this a
    single expression matters because filters on parsed fields are pushed
    below the projection and inline it.
    """
    return F.regexp_replace(line, _STRIP, "")


def integer_field(field: Column) -> Column:
    """A strict 64-bit integer field; null when it is not one."""
    return F.when(field.rlike(_INTEGER_FIELD),
                  F.translate(field, '"', "").try_cast("bigint"))


def line_status(text: Column, fields: Column) -> Column:
    """Why a stripped line cannot be parsed at all: empty, header or field_count."""
    return (F.when(text == "", F.lit("empty"))
            .when(text == LOG_HEADER, F.lit("header"))
            .when(F.size(fields) != 5, F.lit("field_count")))


def parsed_fields(text: Column, fields: Column, status: Column) -> list[Column]:
    """The five typed raw columns of a split line; all null for an invalid line."""
    ok = status.isNull()
    code = fields.getItem(3)
    return [
        F.when(ok, integer_field(fields.getItem(0))).alias("user_id"),
        F.when(ok, integer_field(fields.getItem(1))).alias("item_id"),
        F.when(ok, integer_field(fields.getItem(2))).alias("category_id"),
        F.when(ok & (code != ""), code).alias("behavior_type"),
        F.when(ok, integer_field(fields.getItem(4))).alias("timestamp"),
    ]
