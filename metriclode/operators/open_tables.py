"""Build typed tables from JSON records that have no declared schema.

A single aggregation over all members infers the narrowest type for each name, so the schema is
based on every record and only one row per column is collected to the driver. Numbers are typed and
converted from their literal digits, because a variant or a double would round values that have an
exponent or many digits.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import chain, count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DecimalType, StructField

from metriclode.functions import json_nodes as nodes
from metriclode.functions.columns import let, with_columns_once

_MAX_DECIMAL_PRECISION = 38
_STRING_ARRAY_TYPE = "array<string>"
_MEMBER_METADATA_KEY = "member_name"


@dataclass(frozen=True)
class InferredColumn:
    """A JSON ``member`` name with its column ``name`` and DDL ``data_type``."""

    member: str
    name: str
    data_type: str


def infer_columns(
    records: DataFrame, max_columns: int = 10_000
) -> list[InferredColumn]:
    """Infer one column per distinct name in the records' ``members``, sorted by member name.

    ``members`` holds the :func:`~metriclode.functions.json_nodes.object_entries` of an exact node.
    Each column gets the first type that fits all its non-null values: boolean, bigint, a lossless
    decimal, an array of strings, or string as the fallback. Quoted numbers are treated as strings.

    Raises:
        ValueError: If there are more than ``max_columns`` names, e.g. when data is used as keys.
    """
    node = F.col("value")
    node_type = nodes.node_type(node)
    number = F.col("number")
    values = records.select(F.inline_outer("members")).dropna(subset="key")
    parsed = with_columns_once(
        values, number=F.when(node_type == "number", _parse_number_digits(node))
    )

    def all_non_null_match(condition: Column) -> Column:
        return F.every(node.isNull() | F.coalesce(condition, F.lit(False)))

    def max_digits(digit_count: Column) -> Column:
        return F.greatest(F.max(digit_count), F.lit(0))

    is_integer = node.rlike(r"\A-?\d++\z") & node.try_cast("bigint").isNotNull()
    is_string_array = F.forall(
        nodes.array_elements(node), lambda x: x.isNull() | x.startswith("'")
    )
    scale = max_digits(F.length(number["digits"]) - number["point"])
    fits_decimal = max_digits(number["point"]) + scale <= _MAX_DECIMAL_PRECISION
    data_type = (
        F.when(all_non_null_match(node_type == "boolean"), "boolean")
        .when(all_non_null_match(is_integer), "bigint")
        .when(
            all_non_null_match(number["point"].isNotNull()) & fits_decimal,
            F.format_string(f"decimal({_MAX_DECIMAL_PRECISION},%d)", scale),
        )
        .when(all_non_null_match(is_string_array), _STRING_ARRAY_TYPE)
        .otherwise("string")
    )
    types = dict(sorted(parsed.groupBy("key").agg(data_type).take(max_columns + 1)))
    if len(types) > max_columns:
        raise ValueError(
            f"the records use more than {max_columns} different member names"
        )
    names = _sanitize_column_names(types, records.columns)
    return [InferredColumn(member, names[member], types[member]) for member in types]


def _parse_number_digits(number: Column) -> Column:
    """Parse a JSON number into its significant ``digits`` and decimal ``point`` position.

    The position is relative to the first significant digit. Zero has no digits and a point of 0.
    The point is null if the exponent is out of range for every type.
    """
    integer_part, fraction, exponent = (
        F.regexp_extract(number, r"(\d++)\.?(\d*+)[eE]?(.*)", group)
        for group in (1, 2, 3)
    )
    digits = F.ltrim(F.concat(integer_part, fraction), F.lit("0"))
    shift = F.when(exponent == "", 0).otherwise(exponent.try_cast("int")).cast("long")
    point = F.when(digits == "", 0).otherwise(
        F.length(digits) - F.length(fraction) + shift
    )
    return F.struct(F.rtrim(digits, F.lit("0")).alias("digits"), point.alias("point"))


def _sanitize_column_names(
    members: Iterable[str], reserved: Sequence[str]
) -> dict[str, str]:
    """Map members to portable, case-insensitively unique column names.

    Names that are already valid and lowercase take priority in a collision.
    """
    used_names = {name.lower() for name in reserved if name != "members"}
    names = {}
    for member in sorted(
        members, key=lambda name: not re.fullmatch("[a-z0-9_]+", name)
    ):
        base_name = re.sub(r"\W", "_", member) or "_"
        candidates = chain(
            [base_name], (f"{base_name}_{suffix}" for suffix in count(2))
        )
        names[member] = next(
            name for name in candidates if _fold_case(name) not in used_names
        )
        used_names.add(_fold_case(names[member]))
    return names


def _fold_case(name: str) -> str:
    return "".join(char.upper().lower()[0] for char in name)


def to_typed_columns(
    records: DataFrame, columns: Sequence[InferredColumn]
) -> DataFrame:
    """Replace ``members`` with typed columns, storing each original member name in the metadata.

    Non-string values in a string column are kept as JSON text.
    """

    def build_typed_column(column: InferredColumn) -> Column:
        node = F.try_element_at("_by_name", F.lit(column.member))
        if column.data_type == "string":
            value = let(node, nodes.exact_node_text)
        elif column.data_type == _STRING_ARRAY_TYPE:
            value = F.transform(nodes.array_elements(node), nodes.exact_node_text)
        elif column.data_type.startswith("decimal"):
            value = let(node, _strip_redundant_zeros).cast(column.data_type)
        else:
            value = node.cast(column.data_type)
        return value.alias(column.name, metadata={_MEMBER_METADATA_KEY: column.member})

    indexed = with_columns_once(records, _by_name=F.map_from_entries("members"))
    return indexed.select(
        *records.drop("members").columns, *map(build_typed_column, columns)
    )


def _strip_redundant_zeros(number: Column) -> Column:
    """Normalize a number for a decimal cast, which counts literal digits and rejects ``0e99``."""
    prefix = F.when(number.startswith("-"), "-0.").otherwise("0.")
    return let(
        _parse_number_digits(number),
        lambda parts: F.concat(
            prefix, parts["digits"], F.lit("0e"), parts["point"].cast("string")
        ),
    )


def unpivot_to_cells(table: DataFrame) -> DataFrame:
    """Unpivot the output of :func:`to_typed_columns` to one row per non-null value.

    ``column_name`` is the original member name, and ``column_type`` omits precision and scale.
    ``cell`` holds an array unchanged, or a scalar as a single-element string array. Numbers are
    formatted without an exponent or redundant zeros.
    """
    member_fields = [
        field for field in table.schema if _MEMBER_METADATA_KEY in field.metadata
    ]
    key_columns = [
        field.name
        for field in table.schema
        if _MEMBER_METADATA_KEY not in field.metadata
    ]
    cells_schema = f"array<struct<column_name string, column_type string, cell {_STRING_ARRAY_TYPE}>>"
    cells = F.array(*map(_build_cell_struct, member_fields)).cast(cells_schema)
    return table.select(*key_columns, F.inline(cells)).dropna(subset="cell")


def _build_cell_struct(field: StructField) -> Column:
    value = F.col(f"`{field.name}`")
    data_type = field.dataType
    text = value.cast("string")
    if isinstance(data_type, DecimalType):
        text = F.regexp_replace(
            F.format_number(value, data_type.scale + 1), r",|\.?0*+\z", ""
        )
    cell = (
        value
        if isinstance(data_type, ArrayType)
        else F.when(value.isNotNull(), F.array(text))
    )
    type_name = data_type.simpleString().split("(")[0]
    return F.struct(
        F.lit(field.metadata[_MEMBER_METADATA_KEY]),
        F.lit(type_name),
        cell.alias("cell"),
    )
