"""Typed access to open JSON documents held as VARIANT.

Messages are parsed once with ``try_parse_json``; every later field access is
a binary lookup in the variant, evaluated in generated JVM code.  The helpers
below add the type tests the warehouse needs: ``try_variant_get`` alone casts
freely (``"12"`` reads as the integer 12, ``1.5`` as 1), while the jobs must
tell text from numbers and integers from decimals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INTEGER_TEXT = r"^-?[0-9]+$"


def parse(text: Column | str) -> Column:
    """Parse JSON text to a VARIANT; null for null, empty or malformed text."""
    return F.try_parse_json(text)


# A character that stands for no text, put before numbers that are kept as strings.
NUMBER_MARK = "\ufdd0"
# Everything up to the next number outside a string, and that number.  The loops give nothing back, so long texts need no deep stack.
BEFORE_NUMBER = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)(-?[0-9][0-9.eE+-]*+)'


def quote_numbers(text: Column) -> Column:
    """JSON text with each number as a marked string, so that parsing keeps it as it is written."""
    return F.regexp_replace(text, BEFORE_NUMBER, f'$1"{NUMBER_MARK}$2"')


def unquote_numbers(text: Column) -> Column:
    """Put back what quote_numbers changed, in JSON text or in a single value's text."""
    return F.regexp_replace(text, f'"?{NUMBER_MARK}([^"]*)"?', "$1")


def with_parsed(df: DataFrame, text: str = "value", name: str = "doc") -> DataFrame:
    """``df`` with column ``name`` holding the parsed ``text``, parsed exactly once per row.

    The parse is produced by a one-row generator.  Catalyst substitutes a
    projected expression into every filter it pushes below the projection, so
    a plain ``withColumn`` would re-parse the message once per predicate on
    the document; predicates on a generator's output stay above it.
    """
    return df.select("*", F.inline(F.array(F.struct(parse(F.col(text)).alias(name)))))


def field(doc: Column, path: str) -> Column:
    """The variant at ``path`` (``$.a.b``); null when absent or not reachable."""
    return F.try_variant_get(doc, path, "variant")


def kind(value: Column) -> Column:
    """Type name of a variant: OBJECT<..>, ARRAY<..>, STRING, BIGINT, VOID (JSON null), ..."""
    return F.schema_of_variant(value)


def is_object(value: Column) -> Column:
    return F.coalesce(kind(value).startswith("OBJECT"), F.lit(False))


def is_text(value: Column) -> Column:
    return F.coalesce(kind(value) == "STRING", F.lit(False))


def is_integer(value: Column) -> Column:
    """A JSON integer that fits a bigint (decimals, doubles and text are not)."""
    return F.coalesce(kind(value) == "BIGINT", F.lit(False))


def is_json_null(value: Column) -> Column:
    return F.coalesce(F.is_variant_null(value), F.lit(False))


def text(value: Column) -> Column:
    """The string of a text variant, else null."""
    return F.when(is_text(value), F.try_variant_get(value, "$", "string"))


def as_string(value: Column) -> Column:
    """Any scalar rendered as text (numbers and booleans cast), null for JSON null."""
    return F.try_variant_get(value, "$", "string")


def integer(value: Column) -> Column:
    """A JSON integer as bigint, else null."""
    return F.when(is_integer(value), F.try_variant_get(value, "$", "bigint"))


def integer_or_text(value: Column) -> Column:
    """A JSON integer, or text holding only an integer, as bigint; else null."""
    as_text = text(value)
    return F.coalesce(
        integer(value),
        F.when(as_text.rlike(INTEGER_TEXT), as_text.try_cast("bigint")))


def money(value: Column) -> Column:
    """A JSON number (or numeric text) as decimal(16,2); null when not a number."""
    return F.try_variant_get(value, "$", "decimal(16,2)")


def object_map(value: Column) -> Column:
    """An object's top-level entries as map<string, variant>; null for non-objects."""
    return F.try_variant_get(value, "$", "map<string,variant>")


def starts_as_object(raw: Column) -> Column:
    """The text's first non-blank character opens an object.

    Together with a successful parse this proves the document is an object,
    without walking the whole variant to find its type.
    """
    return F.coalesce(raw.rlike(r"^[ \t\r\n]*\{"), F.lit(False))


def is_empty_text_or_missing(value: Column) -> Column:
    """Absent, JSON null or the empty string (how clients mark an entry page)."""
    return value.isNull() | is_json_null(value) | (is_text(value) & (text(value) == ""))
