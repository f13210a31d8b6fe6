"""Strictly typed access to JSON lines through Spark's VARIANT type.

``from_json`` coerces values (a number read into a string field becomes its
text), which would hide type errors in the lake.  Parsing each line once into a
VARIANT keeps the JSON type of every value, so a string ``"3"`` is never taken
for the number 3 and a present-but-null key is told apart from an absent one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodlake.functions.once import with_columns_once
from moodlake.functions.text import strip_ws_col


#: Follows the line in the array that is parsed in its place.
_LINE_END = "end of line"


def parse_variant(line: Column) -> Column:
    """VARIANT of the stripped line; null unless it is exactly one valid JSON value.

    The parser stops after the first value and ignores what follows, so the line
    is parsed as an array's first element: trailing text then breaks the array,
    and a second value takes the place of the end mark.
    """
    whole = F.try_parse_json(F.concat(F.lit("["), strip_ws_col(line), F.lit(f',"{_LINE_END}"]')))

    def only(v: Column) -> Column:
        ended = F.try_variant_get(v, "$[1]", "string") == _LINE_END
        return F.when(ended & F.variant_get(v, "$[2]", "variant").isNull(), F.variant_get(v, "$[0]", "variant"))

    return F.transform(F.array(whole), only)[0]


def is_object(v: Column) -> Column:
    """True when the variant holds a JSON object."""
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


#: JSON type of each leading word of a variant schema; integral decimals are renamed first.
_JSON_TYPES = {
    "STRING": "string",
    "BIGINT": "integer",
    "INT": "integer",
    "SMALLINT": "integer",
    "TINYINT": "integer",
    "INTEGRAL": "integer",
    "DECIMAL": "number",
    "DOUBLE": "number",
    "FLOAT": "number",
    "BOOLEAN": "boolean",
    "VOID": "null",
    "OBJECT": "object",
    "ARRAY": "array",
}


def json_type(v: Column, path: str) -> Column:
    """JSON type at ``path``: string, integer, number, boolean, null, object, array; null if absent.

    The variant schema is computed once and mapped through a literal lookup, so
    the expression stays small however many fields a query reads.
    """
    t = F.schema_of_variant(F.variant_get(v, path, "variant"))
    word = F.regexp_extract(F.regexp_replace(t, r"^DECIMAL\(\d+,0\)$", "INTEGRAL"), r"^([A-Z]+)", 1)
    lookup = F.create_map(*[F.lit(x) for kv in _JSON_TYPES.items() for x in kv])
    return F.element_at(lookup, word)


def get_string(v: Column, path: str) -> Column:
    return F.when(json_type(v, path) == "string", F.try_variant_get(v, path, "string"))


def get_long(v: Column, path: str) -> Column:
    return F.when(json_type(v, path) == "integer", F.try_variant_get(v, path, "bigint"))


def get_double(v: Column, path: str) -> Column:
    return F.when(json_type(v, path).isin("integer", "number"), F.try_variant_get(v, path, "double"))


def with_parsed(df: DataFrame, source: Column, name: str = "v") -> DataFrame:
    """Add ``name``: the VARIANT of ``source``, parsed exactly once per row.

    Without this, a filter on several fields of a parsed line would be pushed
    below the parse and parse the line once per field (see
    :mod:`moodlake.functions.once`).  Sets the session to accept objects that
    repeat a key: the last value counts.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return with_columns_once(df, {name: source})
