"""Strict JVM-side parsing of `{"time": ..., "data": {...}}` lines that preserves every value as written.

On its own, `from_json` ignores trailing content, normalizes numbers (1.50 becomes 1.5) and can't distinguish 7 from
"7". To detect trailing content, the line is wrapped in an array between two sentinels that must parse intact. To
preserve numbers and types, `parse_typed` tags each token first: "text" becomes ":text" and 1.50 becomes "1.50:".
Tagging more than doubles the cost, so `parse` falls back to it only for the lines that need it.

Inside nested values, `from_json` also keeps duplicate keys and escapes characters above U+FFFF. The few values that
may be affected are normalized afterwards. The limits of `from_json` still apply: a line is rejected if it nests more
than 1,000 levels deep or has a key longer than 50,000 characters.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_TAG = ":"
_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_NUMBER = r"-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
# The closing quote is optional so that a truncated line is scanned only once. A number in key position is left
# untagged, so it remains invalid JSON.
_TOKEN = rf'(?s)"({_STRING_BODY})"?|({_NUMBER})(?![ \t\r\n]*+:)'
_TAGGED_TOKEN = rf'(?s)("){_TAG}({_STRING_BODY}")|"([^":]++){_TAG}"'
_NORMALIZABLE_NUMBER = r"[:,\[][ \t\r\n]*+(?:-0|-?+[0-9]++[.eE])"
_MEMBER_NAME = rf'("{_STRING_BODY}"):|"{_STRING_BODY}"?'
_ITEM = rf'"{_STRING_BODY}"|[\[\]{{}}]|[a-z]++'
# Matches an escaped surrogate pair, or else one or two backslashes.
_SURROGATE_PAIR_OR_BACKSLASHES = r"(\\uD[89AB]\w\w\\uD[C-F]\w\w)|(\\\\?)"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}


def parse(line: Column) -> Column:
    """Parse a line into a struct of `time` and a `data` map, or null unless the line is exactly one JSON object.

    Strings are unescaped, numbers and booleans are kept verbatim, and objects and arrays become compact JSON. `data`
    is null if it is not an object. For duplicate keys, the last value wins.
    """
    untagged = F.when(
        ~line.rlike(_NORMALIZABLE_NUMBER),
        _parse_single_object(line, "time: string, data: map<string, string>"),
    )
    fast_path = _evaluate_once(
        untagged, lambda event: F.when(_is_normalized(event["data"]), event)
    )
    return F.coalesce(
        fast_path,
        _evaluate_once(parse_typed(line), lambda event: event.dropFields("types")),
    )


def parse_typed(line: Column) -> Column:
    """Like `parse`, plus the `types` of `data`'s values in order: 'string', 'number', 'boolean', 'nested' or 'null'."""

    def build_event(time: Column, members: Column) -> Column:
        values = F.transform(members["value"], _normalize_value)
        entries = F.zip_with(
            members["key"],
            values,
            lambda name, value: F.struct(_strip_tag(name), _text(value)),
        )
        types = F.transform(members["value"], _infer_json_type)
        return F.struct(
            _text(time).alias("time"),
            F.map_from_entries(entries).alias("data"),
            types.alias("types"),
        )

    def decode_event(event: Column) -> Column:
        data = event[f"{_TAG}data"]
        members = _evaluate_once(
            F.when(data.startswith("{"), F.from_json(data, "map<string, string>")),
            _deduplicate_members,
        )
        return F.when(
            event.isNotNull(),
            _evaluate_once(
                members, lambda entries: build_event(event[f"{_TAG}time"], entries)
            ),
        )

    tagged = F.regexp_replace(line, _TOKEN, f'"$2{_TAG}$1"')
    return _evaluate_once(
        _parse_single_object(tagged, f"`{_TAG}time`: string, `{_TAG}data`: string"),
        decode_event,
    )


def _parse_single_object(text: Column, fields: str) -> Column:
    """Parse `fields` from exactly one JSON object. The sentinels hold the input's hash, so it can't forge them."""
    text_hash = F.xxhash64(text).cast("string")
    sentinel = F.concat(F.lit('{"mark":'), text_hash, F.lit("}"))
    wrapped = F.concat(
        F.lit('{"items":['), F.concat_ws(",", sentinel, text, sentinel), F.lit("]}")
    )
    schema = f"items array<struct<{fields}, mark: string>>, broken string"

    def unwrap_if_valid(parsed: Column) -> Column:
        items = parsed["items"]
        is_intact = (
            (F.size(items) == 3)
            & (F.get(items, 0)["mark"] == text_hash)
            & (F.get(items, 2)["mark"] == text_hash)
        )
        return F.when(
            parsed["broken"].isNull() & is_intact, F.get(items, 1).dropFields("mark")
        )

    return _evaluate_once(
        F.from_json(wrapped, schema, _STRICT_JSON_OPTIONS), unwrap_if_valid
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once no matter how often `func` references it."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def _is_normalized(members: Column) -> Column:
    return _has_unique_names(members) & ~F.exists(
        F.map_values(members), _may_need_normalization
    ).eqNullSafe(True)


def _may_need_normalization(value: Column) -> Column:
    names = F.array_remove(F.regexp_extract_all(value, F.lit(_MEMBER_NAME), 1), "")
    has_duplicate_names = _evaluate_once(
        names, lambda arr: F.size(F.array_distinct(arr)) < F.size(arr)
    )
    return (value.startswith("{") | value.startswith("[")) & (
        value.contains(r"\uD") | has_duplicate_names
    )


def _normalize_value(value: Column) -> Column:
    """Deduplicate keys (last value wins) and unescape surrogate pairs in a tagged value, if it is nested."""
    tokens = F.regexp_extract_all(value, F.lit(_ITEM), 0)
    deduped = F.aggregate(
        tokens, F.array(F.array()).cast("array<array<string>>"), _consume_token
    )[0][0]
    # Re-escape everything except the surrogate pairs, then decode the result as a single JSON string.
    escaped = F.replace(
        F.regexp_replace(deduped, _SURROGATE_PAIR_OR_BACKSLASHES, "$1$2$2"),
        F.lit('"'),
        F.lit(r"\""),
    )
    unescaped = F.from_json(
        F.concat(F.lit('["'), escaped, F.lit('"]')), "array<string>"
    )[0]
    return F.when(_may_need_normalization(value), unescaped).otherwise(value)


def _consume_token(stack: Column, item: Column) -> Column:
    """Apply one token to the parser stack.

    `stack` has one frame of items per open array or object. Frames and their items are both in reverse order.
    """

    def push_item(text: Column, depth: int) -> Column:
        return F.concat(
            F.array(F.array_prepend(stack[depth], text)),
            F.slice(stack, depth + 2, F.size(stack)),
        )

    items = stack[0]
    members = _evaluate_once(
        F.filter(items, lambda _, i: i % 2 == 1),
        lambda names: F.transform(
            F.array_distinct(F.reverse(names)),
            lambda name: F.concat_ws(
                ":", name, items[2 * F.array_position(names, name) - 2]
            ),
        ),
    )
    return (
        F.when(item.isin("[", "{"), F.concat(F.array(F.array()), stack))
        .when(
            item == "]",
            push_item(
                F.concat(F.lit("["), F.array_join(F.reverse(items), ","), item), 1
            ),
        )
        .when(
            item == "}",
            push_item(F.concat(F.lit("{"), F.array_join(members, ","), item), 1),
        )
        .otherwise(push_item(item, 0))
    )


def _has_unique_names(members: Column) -> Column:
    return F.size(F.array_distinct(F.map_keys(members))) == F.size(members)


def _deduplicate_members(members: Column) -> Column:
    names = F.map_keys(members)
    entries = F.map_entries(members)
    deduped = F.filter(
        entries,
        lambda entry, i: ~F.array_contains(
            F.slice(names, i + 2, F.size(names)), entry["key"]
        ),
    )
    return F.when(_has_unique_names(members), entries).otherwise(deduped)


def _strip_tag(tagged: Column) -> Column:
    return F.substr(tagged, F.lit(len(_TAG) + 1))


def _text(value: Column) -> Column:
    return (
        F.when(value.startswith(_TAG), _strip_tag(value))
        .when(value.endswith(_TAG), F.substring_index(value, _TAG, 1))
        .otherwise(F.regexp_replace(value, _TAGGED_TOKEN, "$1$2$3"))
    )


def _infer_json_type(value: Column) -> Column:
    return (
        F.when(value.isNull(), "null")
        .when(value.startswith(_TAG), "string")
        .when(value.endswith(_TAG), "number")
        .when(value.isin("true", "false"), "boolean")
        .otherwise("nested")
    )
