"""JSON column functions built on Spark's VARIANT type.

Raw song files and log lines are parsed once into a VARIANT, which keeps the JSON type of
every value. That matters because the loads treat "falsy" JSON values - ``null``, ``""``,
numeric zero, ``false``, ``[]`` and ``{}`` - as missing, while the string ``"0"`` is a real
value; a string schema would erase that difference and an integer schema would reject
``"7"``.

Strict parsing: Spark's parser stops after the first complete value, so ``{..} {..}`` or
``{..}]junk`` would silently keep the first object. We therefore parse the text wrapped in
an array together with a sentinel element, the text's own hash, and accept it only when the
array holds exactly the text's value followed by the sentinel. Any second value, trailing junk
or early close bracket breaks that shape, and no text can hold its own hash.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
_JSON_WHITESPACE_THEN_BRACE = r"^[ \t\r\n]*\{"


def parse_wrapped(text: Column) -> Column:
    """Parse ``text`` inside a sentinel-terminated array; NULL when it is not valid JSON."""
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit('\n,"'), F.md5(text), F.lit('"]')))


def is_one_object(text: Column, wrapped: Column) -> Column:
    """True when ``text`` holds exactly one JSON object and nothing else but whitespace.

    Never NULL: anything that is not exactly one object gives false.
    """
    return F.coalesce(
        text.isNotNull()
        & wrapped.isNotNull()
        & (F.try_variant_get(wrapped, "$[1]", "string") == F.md5(text))
        & F.variant_get(wrapped, "$[2]", "variant").isNull()
        & text.rlike(_JSON_WHITESPACE_THEN_BRACE),
        F.lit(False),
    )


def first_value(wrapped: Column) -> Column:
    """The parsed value of a wrapped text (the object when :func:`is_one_object` holds)."""
    return F.variant_get(wrapped, "$[0]", "variant")


def first_fields(wrapped: Column, keys: list[str], kind: str = "variant") -> Column:
    """The named fields of a wrapped text's object in one pass, as a struct of VARIANT or ``string`` values.

    As with :func:`field`, only an absent key gives SQL NULL among VARIANTs. Other values than objects have no fields.
    """
    return F.try_variant_get(wrapped, "$[0]", f"struct<{', '.join(f'`{k}`: {kind}' for k in keys)}>")


def field(obj: Column, key: str) -> Column:
    """A top-level key of a JSON object as VARIANT; SQL NULL only when the key is absent.

    An explicit JSON ``null`` gives a VARIANT null, which is not SQL NULL, so
    ``field(obj, k).isNull()`` tests for a missing key.
    """
    return F.variant_get(obj, f"$['{key}']", "variant")


def json_type(v: Column) -> Column:
    """Type name of a VARIANT value, e.g. STRING, BIGINT, DECIMAL(5,2), BOOLEAN, VOID."""
    return F.schema_of_variant(v)


def value_text(v: Column) -> Column:
    """Text of a VARIANT value: strings as is, other values as JSON text, NULL for JSON ``null``."""
    return F.variant_get(v, "$", "string")


def _type(v: Column, t: Column | None) -> Column:
    return json_type(v) if t is None else t


def _string(v: Column, s: Column | None) -> Column:
    return value_text(v) if s is None else s


# Each helper below accepts the value's type name ``t`` and its text ``s`` when the caller has already computed
# them (once per field instead of once per helper): reading a value out of a VARIANT costs more than all else.


def is_json_string(v: Column, t: Column | None = None) -> Column:
    return _type(v, t) == F.lit("STRING")


def is_json_number(v: Column, t: Column | None = None) -> Column:
    t = _type(v, t)
    return t.isin(*_INTEGER_TYPES, "FLOAT", "DOUBLE") | t.startswith("DECIMAL")


def is_json_integer(v: Column, t: Column | None = None) -> Column:
    """True for a JSON number without a fractional part (``7`` or ``7.0``)."""
    t = _type(v, t)
    return t.isin(*_INTEGER_TYPES) | (t.startswith("DECIMAL(") & t.endswith(",0)"))


def is_falsy(v: Column, t: Column | None = None, s: Column | None = None) -> Column:
    """True for a missing key and for JSON ``null``, ``""``, ``0``, ``0.0``, ``false``, ``[]``, ``{}``."""
    t = _type(v, t)
    return (
        v.isNull()
        | F.is_variant_null(v)
        | F.when(t == "STRING", _string(v, s) == F.lit(""))
        .when(t == "BOOLEAN", ~F.variant_get(v, "$", "boolean"))
        .when(t.startswith("ARRAY") | t.startswith("OBJECT"),
              F.to_json(v).isin("[]", "{}"))
        .otherwise(F.try_variant_get(v, "$", "double") == F.lit(0.0))
    )


def is_truthy(v: Column, t: Column | None = None, s: Column | None = None) -> Column:
    return ~is_falsy(v, t, s)


def is_fraction(t: Column) -> Column:
    """True for the type of a number that wasn't written as an integer in range; its text may lack the point (``7.0``)."""
    return t.startswith("D") | (t == F.lit("FLOAT"))  # DECIMAL(p,s) and DOUBLE


def _text(v: Column, t: Column | None, written: Column | None, s: Column | None) -> Column:
    text = _string(v, s)
    return text if written is None else F.when(is_fraction(t), written).otherwise(text)


def json_text(v: Column, t: Column | None = None, written: Column | None = None, s: Column | None = None) -> Column:
    """Text of a JSON value, NULL when falsy: strings as is, other values as their JSON text.

    A VARIANT turns ``7.0`` into ``7``. ``written`` is the value's text from a parse that keeps fractions apart from
    integers, and is used for such numbers: ``7.0`` stays, ``12.50`` becomes ``12.5``.
    """
    return F.when(is_truthy(v, t, s), _text(v, t, written, s))


def raw_text(v: Column, t: Column | None = None, written: Column | None = None, s: Column | None = None) -> Column:
    """Text of any non-null JSON value (strings as is, other values as JSON text)."""
    return F.when(v.isNotNull() & ~F.is_variant_null(v), _text(v, t, written, s))


def json_int(v: Column, t: Column | None = None, s: Column | None = None) -> Column:
    """Integer value of a JSON integer number or a string of digits, NULL if not an int.

    Out-of-range values and non-integral numbers give NULL.
    """
    as_text = _string(v, s)
    from_string = F.when(as_text.rlike(r"^-?[0-9]+\z"), as_text.try_cast("int"))
    return (
        F.when(v.isNull() | F.is_variant_null(v), None)
        .when(is_json_string(v, t), from_string)
        .when(is_json_integer(v, t), F.try_variant_get(v, "$", "int"))
    )


def json_long(v: Column, t: Column | None = None) -> Column:
    """Integer value of a JSON integer number (not a string), NULL otherwise."""
    return F.when(is_json_integer(v, t), F.try_variant_get(v, "$", "long"))


def json_decimal(v: Column, precision: int = 38, scale: int = 18, t: Column | None = None) -> Column:
    """Exact decimal value of a JSON number; NULL for other types or values out of range."""
    return F.when(is_json_number(v, t), F.try_variant_get(v, "$", f"decimal({precision},{scale})"))


def json_double(v: Column, t: Column | None = None) -> Column:
    """A JSON number as double; NULL for other types."""
    return F.when(is_json_number(v, t), F.try_variant_get(v, "$", "double"))
