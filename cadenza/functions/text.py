"""Text and type-narrowing column functions.

Narrowing never clips or truncates silently: a value that does not fit its warehouse type
raises an error inside the query, so a bad value fails the load instead of being altered.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_quotes(c: Column) -> Column:
    """Remove every leading and trailing double quote; inner quotes stay."""
    return F.btrim(c, F.lit('"'))


def empty_to_null(c: Column) -> Column:
    return F.when(c != F.lit(""), c)


def folded_name(c: Column) -> Column:
    """A name without outer Unicode white space, in upper case by the full Unicode rules ("ß" gives "SS")."""
    return F.upper(F.regexp_replace(c, r"\A\p{IsWhite_Space}+|\p{IsWhite_Space}+\z", ""))


def is_int_text(c: Column) -> Column:
    """True for the decimal text of an int: optional leading minus, digits only, in range."""
    return c.rlike(r"^-?[0-9]+\z") & c.try_cast("int").isNotNull()


def int_from_text(c: Column, what: str) -> Column:
    """Text to int; NULL stays NULL and any other non-integer text raises an error."""
    return (
        F.when(c.isNull(), F.lit(None).cast("int"))
        .when(is_int_text(c), c.try_cast("int"))
        .otherwise(F.raise_error(F.concat(F.lit(f"{what} is not an integer: "), c)).cast("int"))
    )


def narrow_decimal(c: Column, precision: int, scale: int, what: str) -> Column:
    """Round half away from zero to ``scale`` digits; values beyond ``precision`` raise."""
    rounded = F.round(c, scale)
    limit = F.lit(10 ** (precision - scale))
    return (
        F.when(c.isNull(), F.lit(None).cast(f"decimal({precision},{scale})"))
        .when(F.abs(rounded) < limit, rounded.cast(f"decimal({precision},{scale})"))
        .otherwise(F.raise_error(F.concat(F.lit(f"{what} out of range: "), c.cast("string")))
                   .cast(f"decimal({precision},{scale})"))
    )


def narrow_short(c: Column, what: str) -> Column:
    """Integer to smallint; values outside -32768..32767 raise."""
    return (
        F.when(c.isNull(), F.lit(None).cast("short"))
        .when(c.between(-32768, 32767), c.cast("short"))
        .otherwise(F.raise_error(F.concat(F.lit(f"{what} out of range: "), c.cast("string")))
                   .cast("short"))
    )


def bounded_text(c: Column, max_length: int, what: str) -> Column:
    """Keep text of at most ``max_length`` characters; longer text raises."""
    return (
        F.when(c.isNull() | (F.length(c) <= max_length), c)
        .otherwise(F.raise_error(F.concat(F.lit(f"{what} longer than {max_length}: "), c))
                   .cast("string"))
    )
