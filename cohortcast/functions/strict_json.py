"""Strict JSON parsing: exactly one value per string, with no type coercion.

Spark's JSON functions ignore trailing content, accept single quotes and coerce numbers to strings.
All of these cases occur in seller files and stored payloads and must be treated as invalid.
Conversely, valid JSON must not be dropped because it exceeds a parser limit.
"""

import secrets
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortcast.functions.barriers import evaluate_once

_UNLIMITED = str(2**31 - 1)
_STRICT_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxNumLen": _UNLIMITED,
    "maxStringLen": _UNLIMITED,
}
# Variants are built recursively, so they keep the parser's 1,000-level nesting limit. Other types need no limit.
_UNLIMITED_DEPTH_OPTIONS = _STRICT_OPTIONS | {"maxNestingDepth": _UNLIMITED}
# Shorter input cannot exceed the limits on nesting depth, key length or variant size.
_MIN_OVER_LIMIT_LENGTH = 1990
# The deepest level that callers read: the fields of an object nested in a record inside its envelope.
_DEFAULT_PARSE_DEPTH = 3
# Sentinels are random to avoid collisions with input data.
_END_MARK, _KEY_MARK, _VALUE_MARK = (secrets.token_hex(8) for _ in range(3))

_STRING = r'"(?:[^"\\]++|\\(?s:.))*+"?+'
_CHARACTER = r'(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u\p{XDigit}{4})'
_LONG_STRING = rf'"(?![^"\\]{{0,10000}}+"){_CHARACTER}{{10000,}}+"'
_UP_TO_LONG_KEY = (
    rf'\G((?:[^"]++|(?!{_LONG_STRING}\s*+:){_STRING})*+)({_LONG_STRING})(\s*+:)'
)
_BRACKET_OR_CONTENT = rf'[\[\]{{}}]|(?:{_STRING}|[^\[\]{{}}"]++)++'
_RUN_OF_TOKENS = rf"(?:{_BRACKET_OR_CONTENT}){{1,256}}+"
_STRING_OR_NUMBER = r'"((?:[^"\\]++|\\.)*+)"|(-?\d[\d.eE+-]*+)'
_PLAIN_INTEGER = r"\A-?(?:0|[1-9]\d*)\z"
# A JSON number with at most 19 significant digits, the most a 64-bit integer can have.
_SHORT_NUMBER = r"\A-?(?![0.]*+(?:\d\.?){19}[0.]*+[1-9])(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?0*\d{1,4})?\z"
_ZERO = r"\A-?0(?:\.0+)?(?:[eE][+-]?\d+)?\z"
_WHOLE_DECIMAL = r"\A-?[1-9]\d*(?=\.0+\z)"


@dataclass(frozen=True)
class Json:
    """A path into a parsed JSON column. ``json["a"]["b"].string()`` is null unless that value is a string."""

    column: str
    path: str = ""

    @property
    def document(self) -> str:
        return f"_{self.column}_json"

    def __getitem__(self, key: str) -> "Json":
        return Json(self.column, f"{self.path}.{key}")

    def is_valid(self) -> Column:
        """Check whether the entire document is valid strict JSON."""
        return F.expr(f"{self.document} is not null")

    def is_object(self) -> Column:
        return F.expr(f"{self._as('struct<>')} is not null")

    def is_absent(self) -> Column:
        """Check whether the field is missing or JSON null."""
        return F.expr(f"{self._as('string')} is null")

    def cast(self, data_type: str) -> Column:
        """Cast the value using Spark's lenient conversions, returning null if the cast fails."""
        return F.expr(self._as(data_type))

    def string(self) -> Column:
        # Every JSON value converts to string, but only a JSON string converts to binary.
        return F.expr(f"string({self._as('binary')})")

    def boolean(self) -> Column:
        return F.expr(f"if({self._has_type('BOOLEAN')}, {self._as('boolean')}, null)")

    def integer(self, text_col: str | None = None) -> Column:
        """Parse a number or numeric string as a 64-bit integer, or null if it is not exactly one. Never rounds.

        ``text_col`` names the column holding this field if ``members`` has already extracted it.
        """
        text_col = text_col or self._as("string")
        # Numbers with an exponent or over 38 digits were parsed as doubles, so reparse to get the exact digits.
        quoted_json = (
            f"""regexp_replace({self.column}, r'{_STRING_OR_NUMBER}', '"$1$2"')"""
        )
        digits = (
            f"try_variant_get(try_parse_json({quoted_json}), '${self.path}', 'string')"
        )
        return parse_exact_long(
            text_col, f"if({self._has_type('DOUBLE')}, {digits}, {text_col})"
        )

    def texts(self, key: str) -> Column:
        """Return the object at top-level ``key`` as a string map regardless of size, or null if not an object."""
        wrapped_map = F.array(self[key].cast("map<string, string>"))
        fallback = _parse_object_as_map(self.column, key)
        # An object that exceeded the variant limits was truncated to empty, so reparse it from the raw JSON.
        return F.transform(
            wrapped_map,
            lambda parsed: F.when(F.size(parsed) == 0, fallback).otherwise(parsed),
        )[0]

    def members(self, field_types: dict[str, str]) -> Column:
        """Extract multiple fields into a struct in one pass, or return null if the value is not an object.

        ``string`` leaf fields are as strict as the ``string`` method. ``bigint`` leaf fields are returned
        as strings for ``integer`` to parse.
        """
        schema = f"struct<{', '.join(f'{name}: {data_type}' for name, data_type in field_types.items())}>"
        strict_schema = schema.replace(": string", ": binary").replace(
            ": bigint", ": string"
        )
        return F.expr(
            f"cast({self._as(strict_schema)} as {schema.replace(': bigint', ': string')})"
        )

    def _as(self, data_type: str) -> str:
        return f"try_variant_get({self.document}, '$[0]{self.path}', '{data_type}')"

    def _has_type(self, type_name: str) -> str:
        return f"schema_of_variant({self._as('variant')}) = '{type_name}'"


def parse_exact_long(text_col: str, exact_sql: str | None = None) -> Column:
    """Parse the JSON number in ``text_col`` as a 64-bit integer, or null if it is not exactly one. Never rounds.

    ``exact_sql`` is SQL for the original digits, in case ``text_col`` lost precision as a double.
    """
    exact_sql = exact_sql or text_col
    decimal_sql = f"try_cast(try_cast(regexp_extract({exact_sql}, r'{_SHORT_NUMBER}', 0) as decimal(38, 19)) as string)"
    return F.expr(f"""
        case
            when {text_col} is null then null
            when {text_col} rlike r'{_PLAIN_INTEGER}' then try_cast({text_col} as bigint)
            when {exact_sql} rlike r'{_ZERO}' then 0
            else try_cast(regexp_extract({decimal_sql}, r'{_WHOLE_DECIMAL}', 0) as bigint)
        end""")


def _encode_long_keys(json_col: Column | str) -> Column:
    """Split each field whose key is too long for the parser into two sentinel fields holding its key and value."""
    return F.regexp_replace(
        json_col, _UP_TO_LONG_KEY, f'$1"{_KEY_MARK}":$2,"{_VALUE_MARK}"$3'
    )


def _restore_long_keys(entries: Column) -> Column:
    """Reverse ``_encode_long_keys`` on an object's map entries."""

    def restore_entry(entry: Column, index: Column) -> Column:
        key = F.when(
            entry["key"] == _VALUE_MARK, F.get(entries, index - 1)["value"]
        ).otherwise(entry["key"])
        return F.when(
            entry["key"] != _KEY_MARK,
            F.struct(key.alias("key"), entry["value"].alias("value")),
        )

    return F.array_compact(F.transform(entries, restore_entry))


@cache
def _parse_object_as_map(column: str, key: str) -> Column:
    """Parse an object as a map without a variant. The parser retains duplicate keys, so keep the last of each."""
    parsed_map = F.from_json(
        _encode_long_keys(column),
        f"`{key}` map<string, string>",
        _UNLIMITED_DEPTH_OPTIONS,
    )[key]
    entries = F.transform(F.array(F.map_entries(parsed_map)), _restore_long_keys)[0]
    sortable_entries = F.transform(
        entries, lambda entry, index: F.struct(entry["key"], -index, entry.alias("it"))
    )

    def deduplicate_keys(sorted_entries: Column) -> Column:
        return F.filter(
            sorted_entries,
            lambda entry, index: ~entry["key"].eqNullSafe(
                F.get(sorted_entries, index - 1)["key"]
            ),
        )

    return F.map_from_entries(
        F.transform(F.array(F.sort_array(sortable_entries)["it"]), deduplicate_keys)[0]
    )


def _parse_truncated(wrapped_json: Column, depth: int) -> Column:
    """Truncate JSON that failed variant parsing to ``depth`` nesting levels, returning null if it is malformed."""

    def process_token(acc: Column, token: Column) -> Column:
        outer_level = acc["level"] - token.isin("]", "}").cast("int")
        output = F.when(
            outer_level <= depth + 1, F.concat(acc["kept"], token)
        ).otherwise(acc["kept"])
        return F.struct(
            (outer_level + token.isin("[", "{").cast("int")).alias("level"),
            output.alias("kept"),
        )

    def process_chunk(acc: Column, chunk: Column) -> Column:
        # Appending to a string copies it, so accumulate tokens in small chunks and join the chunks once.
        def append_chunk(state: Column) -> Column:
            return F.struct(
                state["level"].alias("level"),
                F.array_append(acc["runs"], state["kept"]).alias("runs"),
            )

        initial = F.struct(acc["level"].alias("level"), F.lit("").alias("kept"))
        return F.aggregate(
            F.regexp_extract_all(chunk, F.lit(_BRACKET_OR_CONTENT), 0),
            initial,
            process_token,
            append_chunk,
        )

    def validate_and_truncate(text: Column) -> Column:
        initial = F.struct(
            F.lit(0).alias("level"), F.array().cast("array<string>").alias("runs")
        )
        chunks = F.aggregate(
            F.regexp_extract_all(text, F.lit(_RUN_OF_TOKENS), 0), initial, process_chunk
        )["runs"]
        # Fields that are not in the schema are validated but not materialized.
        marked_json = F.concat(F.lit('{"text":'), text, F.lit(f',"{_END_MARK}":true}}'))
        return F.when(
            F.from_json(
                marked_json, f"`{_END_MARK}` boolean", _UNLIMITED_DEPTH_OPTIONS
            )[_END_MARK],
            F.array_join(chunks, ""),
        )

    return F.transform(F.array(_encode_long_keys(wrapped_json)), validate_and_truncate)[
        0
    ]


@cache
def _parse_document(column: str, depth: int) -> Column:
    wrapped_json = F.concat(F.lit("["), column, F.lit(f',{{"{_END_MARK}":{{}}}}]'))
    fallback = F.from_json(
        _parse_truncated(wrapped_json, depth),
        "variant",
        _STRICT_OPTIONS | {"mode": "FAILFAST"},
    )
    may_exceed_limits = F.octet_length(column) >= _MIN_OVER_LIMIT_LENGTH
    return F.coalesce(
        F.from_json(wrapped_json, "variant", _STRICT_OPTIONS),
        F.when(may_exceed_limits, fallback),
    )


def parse_json(
    df: DataFrame,
    column: str,
    *,
    drop_invalid: bool = False,
    depth: int = _DEFAULT_PARSE_DEPTH,
) -> tuple[DataFrame, Json]:
    """Parse a JSON column once per row. Return the DataFrame to select from and the root ``Json`` accessor.

    The input is parsed as ``[<json>,<sentinel>]``. The sentinel is the second element only if the input
    is exactly one value. Any other input yields a null document, or is filtered out with ``drop_invalid``.

    Long input that the parser rejects is revalidated without the parser limits. If valid, it is truncated
    to ``depth`` nesting levels. The job fails if the result still exceeds the 128 MiB variant size limit.
    """
    root = Json(column)
    parsed_df = evaluate_once(df, root.document, _parse_document(column, depth))
    is_single_value = (
        f"try_variant_get({root.document}, '$[1].{_END_MARK}', 'struct<>') is not null"
    )
    if drop_invalid:
        return parsed_df.filter(is_single_value), root
    return (
        parsed_df.withColumn(
            root.document, F.expr(f"if({is_single_value}, {root.document}, null)")
        ),
        root,
    )
