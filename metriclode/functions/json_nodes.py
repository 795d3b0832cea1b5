"""Traverse JSON with an unreliable schema, one level at a time.

Model output can have any type in any position, and a typed ``from_json`` schema would lose the
whole record over one type mismatch. Each level is therefore parsed as strings, which never fails.
Spark then returns the content of strings and the JSON text of other values, making ``"[1]"``
indistinguishable from ``[1]``. To tell them apart, :func:`parse_json_object` first prefixes every
string value with an apostrophe marker.

A *node* is a value in this encoding: a string column whose first character identifies its JSON
type. Decode it with :func:`node_text` or :func:`node_as_count`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from metriclode.functions.columns import let

STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
}
LENIENT_JSON_OPTIONS = {**STRICT_JSON_OPTIONS, "allowUnquotedControlChars": "true"}

_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_UP_TO_STRING_VALUE = rf'(?s)\G((?:[^"]++|"{_STRING_BODY}"\s*+:)*+")'
_STRING_VALUE = rf'{_UP_TO_STRING_VALUE}({_STRING_BODY}")'
_MARKED_STRING_VALUE = rf"""{_UP_TO_STRING_VALUE}'?({_STRING_BODY}")"""
_NUMBER_VALUE = rf'(?s)\G((?:[^"\d-]++|"{_STRING_BODY}")*+)([\d-][\d.eE+-]*+)'
_QUOTED_NUMBER_VALUE = (
    rf"""(?s)\G((?:[^"]++|"'{_STRING_BODY}"|"{_STRING_BODY}"\s*+:)*+)"([^"]++)\""""
)


def compact_single_object(text: Column, options: dict[str, str]) -> Column:
    """Return the text as compact JSON if it is exactly one JSON object, otherwise null.

    ``from_json`` ignores trailing content after the first value. To detect it, the text is wrapped
    in a two-element array whose last element, a sentinel hash the text cannot predict, must parse.
    """
    sentinel = F.xxhash64(text).cast("string")
    wrapped = F.concat(F.lit("["), text, F.lit(","), sentinel, F.lit("]"))
    return let(
        F.from_json(wrapped, ArrayType(StringType()), options),
        lambda items: F.when(
            (F.size(items) == 2)
            & (F.get(items, 1) == sentinel)
            & is_object(F.get(items, 0)),
            F.get(items, 0),
        ),
    )


def parse_json_object(text: Column) -> Column:
    """Return the root node if the text is exactly one JSON object, otherwise null.

    Unescaped control characters inside strings are accepted, because models often emit them.
    """
    marked = F.regexp_replace(text, _STRING_VALUE, "$1'$2")
    return let(
        marked, lambda document: compact_single_object(document, LENIENT_JSON_OPTIONS)
    )


def parse_json_object_exact(valid_text: Column) -> Column:
    """Return the root node of text accepted by :func:`parse_json_object`, keeping numbers verbatim.

    Spark would round-trip decimals through a double, so numbers are encoded as strings without the
    apostrophe marker. Decode nodes under this root with :func:`exact_node_text`.
    """
    marked = F.regexp_replace(valid_text, _STRING_VALUE, "$1'$2")
    return F.regexp_replace(marked, _NUMBER_VALUE, '$1"$2"')


def exact_node_text(node: Column) -> Column:
    """Like :func:`node_text`, but for nodes produced by :func:`parse_json_object_exact`."""
    unquoted = F.regexp_replace(node, _QUOTED_NUMBER_VALUE, "$1$2")
    json_text = F.regexp_replace(unquoted, _MARKED_STRING_VALUE, "$1$2")
    return F.when(node.startswith("'"), F.substr(node, F.lit(2))).otherwise(json_text)


def is_object(node: Column) -> Column:
    """Return true if the node is a JSON object. Never returns null."""
    return F.coalesce(node.startswith("{"), F.lit(False))


def node_type(node: Column) -> Column:
    """Return the type: ``object``, ``array``, ``string``, ``boolean``, ``null`` or ``number``."""
    return (
        F.when(node.isNull(), "null")
        .when(node.startswith("'"), "string")
        .when(node.startswith("{"), "object")
        .when(node.startswith("["), "array")
        .when(node.isin("true", "false"), "boolean")
        .otherwise("number")
    )


def _parse_if_starts_with(node: Column, prefix: str, schema: DataType) -> Column:
    return let(
        node,
        lambda n: F.when(
            n.startswith(prefix), F.from_json(n, schema, LENIENT_JSON_OPTIONS)
        ),
    )


def object_members(node: Column, *names: str) -> Column:
    """Return a struct of the named members' nodes, or null if the node is not an object.

    Names are case-sensitive. For duplicate keys, the last occurrence is used.
    """
    return _parse_if_starts_with(
        node, "{", StructType([StructField(name, StringType()) for name in names])
    )


def member(node: Column, *path: str) -> Column:
    """Return the node at a path of member names, or null."""
    for name in path:
        node = object_members(node, name)[name]
    return node


def _as_map(node: Column) -> Column:
    return _parse_if_starts_with(node, "{", MapType(StringType(), StringType()))


def member_names(node: Column) -> Column:
    """Return an object's distinct keys in ascending order, including those with null values."""
    return F.sort_array(F.array_distinct(F.map_keys(_as_map(node))))


def object_entries(node: Column) -> Column:
    """Return an object's members as ``(key, value)`` structs, keeping the last entry per key."""

    def keep_last_per_key(reversed_entries: Column) -> Column:
        return F.filter(
            reversed_entries,
            lambda entry, i: F.array_position(reversed_entries["key"], entry["key"])
            == i + 1,
        )

    def deduplicate_keys(entries: Column) -> Column:
        all_distinct = F.size(F.array_distinct(entries["key"])) == F.size(entries)
        return F.when(all_distinct, entries).otherwise(
            let(F.reverse(entries), keep_last_per_key)
        )

    return let(F.map_entries(_as_map(node)), deduplicate_keys)


def array_elements(node: Column) -> Column:
    """Return an array's element nodes, or null if the node is not an array."""
    return _parse_if_starts_with(node, "[", ArrayType(StringType()))


def node_text(node: Column) -> Column:
    """Return a string node's content, the JSON text of any other node, or null for null."""
    json_text = F.regexp_replace(node, _MARKED_STRING_VALUE, "$1$2")
    return F.when(node.startswith("'"), F.substr(node, F.lit(2))).otherwise(json_text)


def node_as_count(node: Column) -> Column:
    """Parse one to nine digits, quoted or not, as an integer. Anything else yields null."""
    return F.regexp_extract(node, r"\A'?(\d{1,9})\z", 1).try_cast("int")


def value_paths(root: Column) -> Column:
    """Return ``(json_path, json_type)`` for every value nested in an object, at any depth.

    The traversal is breadth-first, using the number of opening brackets as an upper bound on depth.
    """

    def make_entry(path: Column, node: Column) -> Column:
        return F.struct(path.alias("path"), node.alias("node"))

    def get_children(parent: Column) -> Column:
        path, node = parent["path"], parent["node"]
        object_children = F.transform(
            object_entries(node),
            lambda e: make_entry(F.concat_ws(".", path, e["key"]), e["value"]),
        )
        array_children = F.transform(
            array_elements(node), lambda e: make_entry(F.concat(path, F.lit("[]")), e)
        )
        return (
            F.when(node.startswith("{"), object_children)
            .when(node.startswith("["), array_children)
            .otherwise(F.array())
        )

    def append_next_level(levels: Column, _: Column) -> Column:
        frontier = F.element_at(levels, -1)
        extended = F.concat(
            levels, F.array(F.flatten(F.transform(frontier, get_children)))
        )
        return F.when(F.size(frontier) > 0, extended).otherwise(levels)

    def to_path_and_type(entry: Column) -> Column:
        json_type = node_type(entry["node"])
        return F.struct(entry["path"].alias("json_path"), json_type.alias("json_type"))

    initial_levels = F.array(F.array(make_entry(F.lit(None).cast("string"), root)))
    entries = F.flatten(
        F.aggregate(
            F.regexp_extract_all(root, F.lit(r"[{\[]"), 0),
            initial_levels,
            append_next_level,
        )
    )
    return F.transform(
        F.filter(entries, lambda entry: entry["path"].isNotNull()), to_path_and_type
    )


def _with_string_leaves(data_type: DataType) -> DataType:
    if isinstance(data_type, StructType):
        return StructType(
            [StructField(f.name, _with_string_leaves(f.dataType)) for f in data_type]
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(_with_string_leaves(data_type.elementType))
    if isinstance(data_type, MapType):
        return MapType(StringType(), _with_string_leaves(data_type.valueType))
    return StringType()


def parse_lenient_json(text: Column, schema: StructType) -> Column:
    """Parse plain JSON text into a struct with the given schema.

    Accepts unescaped control characters and quoted numbers. Values that fail to cast become null.
    """
    return F.from_json(
        text, _with_string_leaves(schema), LENIENT_JSON_OPTIONS
    ).try_cast(schema.toNullable())
