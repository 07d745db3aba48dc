"""Message encoding and decoding as column expressions.

Messages on the quote log are UTF-8 JSON objects.  Decoding is a pure
column expression, so it runs inside whole-stage code generation on the
executors in batch and streaming plans alike:

* UTF-8 validity is checked on the raw bytes before any parse;
* ``from_json`` with ``decimal(38,18)`` price fields reads the exact value
  of each JSON number text (exponent forms included) and rounds half up
  to 18 places;
* a parse into ``map<string,string>`` tells "not a JSON object" apart
  from "an object with a bad price" (NaN, Infinity or a non-number), which
  ``from_json`` reports through its corrupt-record column.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quoteflow.schemas import DECIMAL_MESSAGE_SCHEMA, FLOAT_MESSAGE_SCHEMA, PRICE_FIELDS, QUOTE_FIELDS

CORRUPT_FIELD = "_corrupt_record"
CODE_FIELDS = ["from_currency_code", "to_currency_code"]

# Quarantine reasons of the message consumer, in the order they are checked.
MESSAGE_REASONS = ["not_utf8", "not_json", "missing_code", "bad_price"]

# Standard base64 with canonical padding: whole 4-character groups only, so
# text cut short is rejected (Spark's decoder alone would accept it).
STRICT_BASE64_REGEX = r"^([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?$"

# One object of at most one inner level, without single quotes.
PLAIN_OBJECT_REGEX = r"^\s*+\{[^{}']*+(?:\{[^{}']*+\}[^{}']*+)?\}\s*+$"
# A code that may not be text, or a price that may be: worth a look at the types.
ODD_TYPE_REGEX = rf'"(?:(?:{"|".join(CODE_FIELDS)})"\s*+:\s*+[^"]|(?:{"|".join(PRICE_FIELDS)})"\s*+:\s*+")'

_PERMISSIVE = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_FIELD}


def _with_corrupt(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField(CORRUPT_FIELD, T.StringType())])


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utf8_text(value: Column | str) -> Column:
    """The bytes as text when they are valid UTF-8, else null."""
    text = _col(value).cast("string")
    return F.when(F.is_valid_utf8(text), text)


def json_object(text: Column | str) -> Column:
    """A string map of the text's top-level JSON object; null if not an object."""
    return F.from_json(_col(text), T.MapType(T.StringType(), T.StringType()))


def is_one_object(text: Column | str) -> Column:
    """Whether the text is one JSON object in double quotes, with nothing after it.

    Spark's reader accepts an object with other text behind it and single
    quotes.  Texts with neither are told by their braces; only the others are
    parsed strictly, as the one element of an array.
    """
    text = _col(text)
    strict = F.from_json(F.concat(F.lit("["), text, F.lit("]")),
                         T.ArrayType(T.MapType(T.StringType(), T.StringType())), {"allowSingleQuotes": "false"})
    return F.when(text.rlike(PLAIN_OBJECT_REGEX), F.lit(True)).otherwise(
        F.coalesce((F.size(strict) == 1) & strict[0].isNotNull(), F.lit(False)))


def _typed_otherwise(text: Column, names: list[str], is_string: bool) -> Column:
    """Whether a top-level field among ``names`` holds a string, or else a value that is none.

    A pattern finds the few texts worth a second parse, which tells the
    fields' types; a text that it cannot read counts by the pattern alone.
    """
    value = '"' if is_string else r'[^"\s]'
    likely = text.rlike(rf'"({"|".join(names)})"\s*:\s*{value}')
    fields = F.try_parse_json(text)
    kinds = [F.schema_of_variant(F.try_variant_get(fields, f"$.{n}", "variant")) for n in names]
    found = [(k == "STRING") if is_string else ~k.isin("STRING", "VOID") for k in kinds]
    any_found = F.coalesce(found[0], F.lit(False))
    for f in found[1:]:
        any_found = any_found | F.coalesce(f, F.lit(False))
    return F.when(likely, F.when(fields.isNull(), F.lit(True)).otherwise(any_found)).otherwise(F.lit(False))


def encode_json(*cols: Column | str) -> Column:
    """UTF-8 JSON bytes of the given columns; null fields are written as null."""
    return F.encode(F.to_json(F.struct(*[_col(c) for c in cols]),
                              {"ignoreNullFields": "false"}), "UTF-8")


def once(value: Column) -> Column:
    """The same value, computed once for each row however often later steps use it.

    Catalyst copies a column's expression into every filter and column that
    refers to it, but never the output of a generator.
    """
    return F.explode(F.array(value))


def parse_decimal_message(value: Column | str) -> Column:
    """One parse of a message: struct(text, parsed) for ``message_reason``.

    Select it with ``once`` and derive from it in later projections.
    """
    text = utf8_text(value)
    parsed = F.from_json(text, _with_corrupt(DECIMAL_MESSAGE_SCHEMA), _PERMISSIVE)
    return F.struct(text.alias("text"), parsed.alias("parsed"))


def message_reason(parse: Column | str) -> Column:
    """The first failing check of MESSAGE_REASONS for a ``parse_decimal_message`` column, or null.

    Nearly all messages pass by their one parse and two patterns; only the
    others are looked at again.
    """
    parse = _col(parse)
    text, parsed = parse["text"], parse["parsed"]
    codes = parsed["from_currency_code"].isNotNull() & parsed["to_currency_code"].isNotNull()
    clean = parsed[CORRUPT_FIELD].isNull() & codes & text.rlike(PLAIN_OBJECT_REGEX) & ~text.rlike(ODD_TYPE_REGEX)
    return (
        F.when(clean, F.lit(None).cast("string"))
        .when(text.isNull(), F.lit("not_utf8"))
        .when(parsed.isNull() | ~is_one_object(text), F.lit("not_json"))
        .when(parsed[CORRUPT_FIELD].isNotNull() & json_object(text).isNull(), F.lit("not_json"))
        .when(~codes | _typed_otherwise(text, CODE_FIELDS, is_string=False), F.lit("missing_code"))
        .when(parsed[CORRUPT_FIELD].isNotNull() | _typed_otherwise(text, PRICE_FIELDS, is_string=True),
              F.lit("bad_price"))
    )


def field_types(text: Column) -> Column:
    """Array of (field, type) of a text's top-level JSON object, null if it is not one object.

    Of a name that stands twice, the last value counts.  Objects inside it may
    repeat names only if ``spark.sql.variant.allowDuplicateKeys`` is set.
    """
    fields = F.from_json(text, "map<string, variant>")
    names = F.map_keys(fields)
    kind = F.transform(F.map_values(fields), lambda v: F.schema_of_variant(v))
    pairs = F.arrays_zip(names.alias("field"), kind.alias("kind"))
    last = F.filter(pairs, lambda p, i: ~F.array_contains(F.slice(names, i + 2, F.size(names)), p["field"]))
    named = F.transform(last, lambda p: F.struct(
        p["field"].alias("field"),
        F.when(p["kind"].isNull() | (p["kind"] == "VOID"), "null").when(p["kind"] == "STRING", "string")
        .when(p["kind"] == "BOOLEAN", "boolean").when(p["kind"].startswith("OBJECT"), "object")
        .when(p["kind"].startswith("ARRAY"), "array").otherwise("number").alias("type")))
    return F.when(is_one_object(text), named)


def decode_float_message(value: Column | str) -> Column:
    """Decode a message the way the continuous-SQL table declares it.

    Returns a struct of the nine fields with prices as 32-bit floats (NaN
    kept), or null when the bytes are not UTF-8 text holding a JSON object.
    Absent fields and fields of the wrong type are null.
    """
    text = utf8_text(value)
    parsed = F.from_json(text, FLOAT_MESSAGE_SCHEMA, {"mode": "PERMISSIVE"})
    is_object = json_object(text).isNotNull() & is_one_object(text)
    return F.when(is_object, parsed)


def decode_base64_text(data: Column | str) -> Column:
    """Struct(payload, error) of a standard base64 field decoded to UTF-8 text.

    error is ``bad_base64`` when the data is not valid base64 (cut-short
    text included), ``bad_utf8`` when the bytes are not UTF-8; payload is
    null whenever error is set.
    """
    data = _col(data)
    well_formed = data.rlike(STRICT_BASE64_REGEX)
    raw = F.when(well_formed, F.try_to_binary(data, F.lit("base64")))
    text = raw.cast("string")
    error = (F.when(raw.isNull(), F.lit("bad_base64"))
             .when(~F.is_valid_utf8(text), F.lit("bad_utf8")))
    return F.struct(F.when(error.isNull(), text).alias("payload"), error.alias("error"))
