"""JSON text checks used by the ingest jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Spark's parser takes single quotes too unless told otherwise.
STRICT = {"allowSingleQuotes": "false"}


def is_json_object(text: Column) -> Column:
    """True when the text is one JSON object, optionally surrounded by white space.

    Empty, broken or truncated text, arrays, scalars and ``null`` are not, nor
    is an object with anything after it.
    """
    return (text.rlike(r"^\s*\{") & is_single_json(text)).cast("boolean")


def is_single_json(text: Column) -> Column:
    """True when the whole text is one JSON value.

    The parser stops at the end of a value.  So the text is read as the only
    element of an array and as the only member of an object: what follows the
    value breaks one or the other.  Names and text need double quotes, as JSON
    demands.
    """
    element = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", STRICT)
    member = F.json_object_keys(F.concat(F.lit('{"value":'), text, F.lit("}")))
    return text.isNotNull() & F.coalesce((F.size(element) == 1) & (F.size(member) == 1), F.lit(False))


def json_reject_reason(text: Column) -> Column:
    """Short reason why a message body is not a JSON object (NULL when it is)."""
    trimmed = F.regexp_replace(text, r"^\s+|\s+$", "")
    return (
        F.when(text.isNull(), F.lit("null value"))
        .when(trimmed == "", F.lit("empty text"))
        .when(is_json_object(text), F.lit(None).cast("string"))
        .when(trimmed == "null", F.lit("json null"))
        .when(trimmed.startswith("["), F.lit("json array"))
        .when(trimmed.startswith("{"), F.lit("broken or truncated object"))
        .otherwise(F.lit("not a json object"))
    )


def typed_members(text: Column, fields: T.StructType) -> Column:
    """The object's members that ``fields`` names, as a struct; a member of another JSON type is NULL.

    Spark's parser turns numbers and objects into text where text is declared.
    So text members are read as VARIANT, which keeps their type.  A VARIANT
    field stays one.
    """
    read = T.StructType([
        T.StructField(f.name, T.VariantType() if isinstance(f.dataType, T.StringType) else f.dataType) for f in fields])
    body = F.from_json(text, read)

    def member(field: T.StructField) -> Column:
        value = body[field.name]
        if isinstance(field.dataType, T.StringType):
            value = F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))
        return value.alias(field.name)

    return F.struct(*[member(f) for f in fields])


def array_length(text: Column) -> Column:
    """Number of elements when the whole text is one JSON array, else NULL."""
    size = F.size(F.from_json(text, "array<string>"))
    return F.when(text.rlike(r"^\s*\[") & is_single_json(text), size)


def array_elements(text: Column) -> Column:
    """The elements of a text that is wholly one JSON array, as VARIANTs, which keep their JSON types; else NULL."""
    return F.when(text.rlike(r"^\s*\[") & is_single_json(text), F.from_json(text, "array<variant>"))


def integer_member(value: Column, name: str) -> Column:
    """An object's member ``name`` when it is a JSON integer that fits 64 bits, else NULL."""
    member = F.try_variant_get(value, f"$.{name}", "variant")
    return F.when(F.schema_of_variant(member) == "BIGINT", F.try_variant_get(member, "$", "bigint"))


def text_member(value: Column, name: str) -> Column:
    """An object's member ``name`` when it is JSON text, else NULL."""
    member = F.try_variant_get(value, f"$.{name}", "variant")
    return F.when(F.schema_of_variant(member) == "STRING", F.try_variant_get(member, "$", "string"))
