"""Parse semi-structured JSON using Spark's variant type.

Payloads contain mixed types, so a typed ``from_json`` would discard an entire array over one mismatched element.
"""

from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    lit,
    map_entries,
    regexp_replace,
    replace,
    schema_of_variant,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from forgelake.session import configure

# JSON values treated as empty, as serialized by Spark.
_EMPTY_VALUES = ("null", "false", "0", "0.0", "-0.0", '""', "[]", "{}")

# The parser rejects numbers over 1,000 digits and keys over 50,000 characters. The capture groups match
# the parts to keep: the quotes of an oversized key, any other string, and the prefix of an oversized digit sequence.
_STRING_CHARACTER = r"""(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u\p{XDigit}{4})"""
_OVERSIZED_TOKEN_PATTERN = rf"""("){_STRING_CHARACTER}{{25001,}}+(")(?=\s*+:)|("(?:[^"\\]++|\\.)*+"?)|(\d{{300}})\d++"""

# Numbers that may not round-trip through a variant, and non-BMP characters, which it sorts before U+E000 to U+FFFF.
_LOSSY_NUMBER_PATTERN = r"[:,\[]\s*+(?:-0|-?\d++[.eE]|-?\d{19})"
_NON_BMP_PATTERN = r"[\x{10000}-\x{10FFFF}]"


@dataclass(frozen=True, eq=False)
class JsonValue:
    """A JSON path into a variant column. Evaluates to null if a parent is missing or has the wrong type."""

    document: Column
    path: str = "$"

    def __getitem__(self, step: str | int) -> "JsonValue":
        """Access a nested value by dotted field path or array index."""
        return JsonValue(
            self.document,
            self.path + (f"[{step}]" if isinstance(step, int) else f".{step}"),
        )

    def cast(self, data_type: str) -> Column:
        """Cast leniently: as an integer, ``" 12 "`` is 12, ``3.9`` is 3, ``true`` is 1 and invalid input is null."""
        return try_variant_get(self.document, self.path, data_type)

    def text(self) -> Column:
        return self.cast("string")

    def elements(self) -> Column:
        """Return the elements of an array as variants, or null for non-arrays."""
        return self.cast("array<variant>")

    def fields(self) -> Column:
        """Return the ``(key, value)`` entries of an object, or null for non-objects."""
        return map_entries(self.cast("map<string, variant>"))

    def to_json(self) -> Column:
        """Serialize to compact JSON with sorted keys."""
        return F.to_json(self.cast("variant"))

    def is_object(self) -> Column:
        return self.cast("struct<>").isNotNull()

    def is_double(self) -> Column:
        """Return whether the value is a number with an exponent or with too many digits to represent exactly."""
        return self._stored_as() == "DOUBLE"

    def is_empty(self) -> Column:
        """Return whether the value is missing, null, false, zero, or an empty string, array or object."""
        return coalesce(self.to_json().isin(*_EMPTY_VALUES), lit(True))

    def kind(self) -> Column:
        """Return the JSON type name: object, array, string, number, boolean or null. Missing values give SQL NULL."""
        variant_type = self._stored_as()
        return (
            when(self.is_object(), "object")
            .when(self.elements().isNotNull(), "array")
            .when(variant_type == "STRING", "string")
            .when(variant_type == "BOOLEAN", "boolean")
            .when(variant_type == "VOID", "null")
            .when(variant_type.isNotNull(), "number")
        )

    def strict_text(self) -> Column:
        """Return the value of a JSON string, or null for any other type."""
        return when(self._stored_as() == "STRING", self.text())

    def pick(self, types_by_path: Mapping[str, str]) -> Column:
        """Extract several dotted paths into a nested struct, casting each to the given type.

        All paths are read in a single pass over the document. A parent field is null unless it is a JSON object.
        """
        return self.cast(_struct_type(types_by_path))

    def _stored_as(self) -> Column:
        return schema_of_variant(self.cast("variant"))


def _struct_type(types_by_path: Mapping[str, str]) -> str:
    types_by_field = defaultdict(dict)
    for path, data_type in types_by_path.items():
        name, _, subpath = path.partition(".")
        types_by_field[name][subpath] = data_type
    fields = (
        f"`{name}`: {child_types.get('') or _struct_type(child_types)}"
        for name, child_types in types_by_field.items()
    )
    return f"struct<{', '.join(fields)}>"


def with_column_no_pushdown(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column behind a single-row ``explode`` so that predicate pushdown cannot recompute it."""
    return df.withColumn(name, value).withColumn(name, explode(array(name)))


def parse_json_lenient(text: Column) -> Column:
    """Parse JSON into a variant, or null if invalid. Keys and numbers exceeding the parser's limits are truncated."""
    return coalesce(
        try_parse_json(text),
        try_parse_json(regexp_replace(text, _OVERSIZED_TOKEN_PATTERN, "$1$2$3$4")),
    )


def extract_lossless_json(document: Column, path: str, serialized: Column) -> Column:
    """Extract ``path`` from valid JSON as compact JSON, preserving number literals and sorting keys by code point.

    This is usually the ``serialized`` variant. Otherwise the text is reparsed with U+FFFF as a sentinel:
    numbers become tagged strings, and non-BMP characters are prefixed with the sentinel so that they sort last.
    """
    normalized = replace(
        replace(document, lit("\\\\"), lit(r"\u005c")), lit(r"\""), lit(r"\u0022")
    )
    tagged = regexp_replace(normalized, r"\uffff|\\u[fF]{4}", "$0 ")
    tagged = regexp_replace(tagged, rf"{_NON_BMP_PATTERN}|\\u[dD][89abAB]", "\uffff$0")
    tagged = regexp_replace(
        tagged, r"""\G((?:"[^"]*+"|[^"\d-]++)*+)([\d.eE+-]++)""", '$1"\uffff#$2"'
    )
    reserialized = JsonValue(parse_json_lenient(tagged))[path].to_json()
    restored = regexp_replace(
        reserialized, r'"\uffff#([^"]++)"|(\uffff) |\uffff', "$1$2"
    )
    return when(
        serialized.rlike(_NON_BMP_PATTERN) | document.rlike(_LOSSY_NUMBER_PATTERN),
        restored,
    ).otherwise(serialized)


def has_oversized_key(document: Column, path: str, serialized: Column) -> Column:
    """Return whether the value at ``path`` has a key that exceeded the parser limit and is empty in ``serialized``."""
    without_empty_keys = regexp_replace(document, r'(?<=[{,])\s*+""(?=\s*+:)', '"_"')
    reserialized = JsonValue(parse_json_lenient(without_empty_keys))[path].to_json()
    return serialized.contains('"":') & reserialized.rlike(r'[{,]"":')


def with_parsed_json(df: DataFrame, text_column: str) -> tuple[DataFrame, JsonValue]:
    """Parse a text column once per row. Text that is not exactly one JSON value is treated as missing.

    Spark's parser ignores trailing content after the first value. To detect it, the text is wrapped in an
    array with its own hash appended as a sentinel. The hash is parsed as the second element only if the
    text contains exactly one value.
    """
    configure(df.sparkSession)
    sentinel = xxhash64(text_column).cast("string")
    wrapped_json = concat(lit("["), text_column, lit(","), sentinel, lit("]"))
    variant_column = f"_{text_column}_json"
    document = col(variant_column)
    parsed_df = with_column_no_pushdown(
        df, variant_column, parse_json_lenient(wrapped_json)
    )
    validated_df = parsed_df.withColumn(
        variant_column, when(JsonValue(document)[1].text() == sentinel, document)
    )
    return validated_df, JsonValue(document)[0]


def strip_nul_escapes(json_text: Column) -> Column:
    """Remove U+0000 escapes from JSON text, preserving escaped backslashes followed by ``u0000``."""
    cleaned = regexp_replace(json_text, r"(\\\\)|\\u0000", "$1")
    return when(json_text.contains(r"\u0000"), cleaned).otherwise(json_text)
