"""Column helpers for JSON objects and lists, such as the ``rates`` object inside a Bronze envelope.

An object is parsed as ``map<string, variant>``, so each value keeps its JSON type (number, string,
boolean, null, array or object) and one bad value never voids the rest.  JSON allows a key to repeat; the
last occurrence wins, as it does for any dict-based producer of the envelope.

Every text is parsed once, together with a seal behind it.  The parser stops after a complete value, so
only a text that is one JSON value and nothing else lets the seal come back as the second of two values.

Audit outputs also want values exactly as written, while a parser turns ``1.50`` into ``1.5``.  So numbers
are put in quotes, behind a mark, before the text is parsed; that keeps them at any depth.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_STRICT = {"allowNonNumericNumbers": "false", "allowSingleQuotes": "false"}

_BACKSLASH = "\\"
#: Stands before a number that was put in quotes.
_MARK = chr(1)
_MARK_ESCAPED = _BACKSLASH + "u0001"
_HOLD = chr(2)
_STRING = r'"(?:[^"\\]++|\\.)*+"'
#: Everything up to the next number outside strings, and that number.
_NEXT_NUMBER = r'\G((?:[^"0-9-]++|' + _STRING + r')*+)(-?[0-9][0-9.eE+-]*+)'


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def _seal(text: Column) -> Column:
    """A string that a text doesn't hold: a hash of the text."""
    return F.concat(F.lit("seal "), F.xxhash64(text).cast("string"))


def parse_object(text: Column, field: str | None = None, values: str = "variant") -> Column:
    """A text that is one JSON object, or its top-level ``field``, as ``map<string, values>``; else NULL."""
    kind, seal = f"map<string, {values}>", F.concat(F.lit('{"'), _seal(text), F.lit('":0}'))
    if field:
        kind, seal = f"struct<`{field}`: {kind}>", F.concat(F.lit(f'{{"{field}":'), seal, F.lit("}"))
    parsed = F.from_json(F.concat(F.lit("["), text, F.lit(","), seal, F.lit("]")), f"array<{kind}>", _STRICT)

    def sealed(pair: Column) -> Column:
        value, last = (pair[0][field], pair[1][field]) if field else (pair[0], pair[1])
        return F.when((F.size(pair) == 2) & F.map_contains_key(last, _seal(text)), value)

    return _once(parsed, sealed)


def parse_list(text: Column) -> Column:
    """A text that is one JSON array as ``array<variant>``, else NULL."""
    parsed = F.from_json(F.concat(F.lit("["), text, F.lit(',["'), _seal(text), F.lit('"]]')),
                         "array<array<variant>>", _STRICT)
    return _once(parsed, lambda pair: F.when(
        (F.size(pair) == 2) & (F.try_variant_get(F.get(pair[1], F.lit(0)), "$", "string") == _seal(text)), pair[0]))


def numbers_as_text(text: Column) -> Column:
    """JSON text whose numbers are strings that hold a mark and the number as written."""
    return F.regexp_replace(text, F.lit(_NEXT_NUMBER), F.lit(f'$1"{_BACKSLASH}{_MARK_ESCAPED}$2"'))


def _values_as_text(text: Column) -> Column:
    """JSON text whose strings, once parsed, still hold their escapes, and whose numbers are marked strings."""
    kept = F.regexp_replace(text, F.lit(r"\\(.)"), F.lit(f"{_BACKSLASH * 2}u005c{_HOLD}$1"))
    for old, new in ((_HOLD + '"', _BACKSLASH + "u0022"), (_HOLD + _BACKSLASH, _BACKSLASH + "u005c"), (_HOLD, "")):
        kept = F.replace(kept, F.lit(old), F.lit(new))
    return numbers_as_text(F.when(F.contains(text, F.lit(_BACKSLASH)), kept).otherwise(text))


def _without_marks(text: Column) -> Column:
    """An array's or object's text with its numbers out of quotes again."""
    return F.regexp_replace(text, F.lit(f'"{_BACKSLASH}{_MARK_ESCAPED}([^"]*)"'), F.lit("$1"))


def marked_number(value: Column) -> Column:
    """The number as written that a value of :func:`numbers_as_text` stands for, else NULL."""
    text = F.try_variant_get(value, "$", "string")
    return F.when(F.startswith(text, F.lit(_MARK)), F.substring(text, 2, 2**31 - 1))


def marked_value_text(value: Column) -> Column:
    """A value of :func:`numbers_as_text` as JSON text: numbers as written, without white space."""
    return F.coalesce(marked_number(value), _without_marks(F.to_json(value)))


def with_object_entries(df: DataFrame, json_col: str, out: str, with_text: bool = False,
                        field: str | None = None) -> DataFrame:
    """Add ``out``: a JSON object's entries as ``array<struct<key, value[, text]>>``.

    The object is the whole text, or its top-level ``field`` member.  A
    missing, null or non-object member and unparseable JSON give NULL, which
    ``explode`` turns into no rows.  A repeated key keeps only its last value.
    With ``with_text`` each entry also carries ``text``, its value as written,
    for :func:`value_json_text`.
    """
    staged = df.withColumn("_obj_map", parse_object(F.col(json_col), field))
    entries = F.map_entries("_obj_map")
    if with_text:
        texts = F.map_values(parse_object(_values_as_text(F.col(json_col)), field, "string"))
        entries = F.transform(F.arrays_zip(entries.alias("e"), texts.alias("t")), lambda z: F.struct(
            z["e"]["key"].alias("key"), z["e"]["value"].alias("value"), z["t"].alias("text")))
    staged = staged.withColumn("_obj_keys", F.map_keys("_obj_map")).withColumn("_obj_entries", entries)
    n = F.size("_obj_keys")

    def repeated_later(x, i):
        return F.array_contains(F.slice(F.col("_obj_keys"), i + 2, n), x["key"])

    dedup = F.filter("_obj_entries", lambda x, i: ~repeated_later(x, i))
    no_repeats = F.size(F.array_distinct("_obj_keys")) == n
    return (staged
            .withColumn(out, F.when(no_repeats, F.col("_obj_entries")).otherwise(dedup))
            .drop("_obj_map", "_obj_keys", "_obj_entries"))


def with_rate_entries(df: DataFrame, json_col: str = "raw_json", out: str = "entries",
                      with_text: bool = False) -> DataFrame:
    """Add ``out``: the entries of an envelope's ``rates`` object (see ``with_object_entries``)."""
    return with_object_entries(df, json_col, out, with_text=with_text, field="rates")


def json_string(s: Column) -> Column:
    """``s`` as a JSON string literal, quotes and escapes included."""
    arr = F.to_json(F.array(s))
    return arr.substr(F.lit(2), F.length(arr) - 2)


def variant_kind(v: Column) -> Column:
    """The JSON type of a variant value: VOID, BOOLEAN, STRING, ARRAY, OBJECT or a number type."""
    return F.schema_of_variant(v)


def value_json_text(kind: Column, text: Column) -> Column:
    """An entry's value as JSON text: numbers and strings as written, arrays and objects without white space.

    ``kind`` is the value's :func:`variant_kind` and ``text`` comes from :func:`with_object_entries`.
    """
    nested = kind.startswith("ARRAY") | kind.startswith("OBJECT")
    return (F.when(kind == "VOID", F.lit("null"))
            .when(kind == "BOOLEAN", text)
            .when(kind == "STRING", F.concat(F.lit('"'), text, F.lit('"')))
            .when(nested, F.regexp_replace(_without_marks(text), F.lit(r"\\(.)"), F.lit("$1")))
            .otherwise(F.substring(text, 2, 2**31 - 1)))
