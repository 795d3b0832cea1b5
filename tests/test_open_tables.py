"""Tests for schema inference on answer fields, checked against Python's json and exact decimals."""

import json
import re
from decimal import Decimal
from fractions import Fraction

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from metriclode.functions import json_nodes as nodes
from metriclode.operators.answers import project_dashboard_analysis
from metriclode.operators.open_tables import (
    unpivot_to_cells,
    infer_columns,
    to_typed_columns,
)
from metriclode.plans import batches
from tests import plain_answers as plain
from tests.support import assert_same_rows, collect_rows

CONSOLIDATION_ROOT = "dashboard_analysis_and_consolidation"
TABLE_SOURCES = {
    "metrics": ("identification", "metrics"),
    "consolidated_metrics": (
        "consolidation",
        CONSOLIDATION_ROOT,
        "consolidated_metrics",
    ),
    "dashboard_analysis": ("consolidation", CONSOLIDATION_ROOT, "dashboard_summary"),
    "domain_recommendations": (
        "standardization",
        "domain_metric_recommendations",
        "recommended_metrics",
    ),
}


def reference_column_type(values: list) -> str:
    if all(isinstance(value, bool) for value in values):
        return "boolean"
    if all(isinstance(value, plain.RawJsonNumber) for value in values):
        texts = [value.text for value in values]
        if all(
            re.fullmatch(r"-?\d+", text) and -(2**63) <= int(text) < 2**63
            for text in texts
        ):
            return "bigint"
        for scale in range(39):
            scaled = [Fraction(text) * 10**scale for text in texts]
            if all(
                number.denominator == 1 and abs(number) < 10**38 for number in scaled
            ):
                return "decimal"
    arrays = (value if isinstance(value, list) else [0] for value in values)
    is_string_array = all(
        isinstance(item, str | None) for array in arrays for item in array
    )
    return "array<string>" if is_string_array else "string"


def reference_cell(value, column_type: str) -> list:
    if column_type in ("bigint", "decimal"):
        text = format(Decimal(value.text), "f") if Fraction(value.text) else "0"
        return [text.rstrip("0").rstrip(".") if "." in text else text]
    return value if column_type == "array<string>" else [plain.as_exact_text(value)]


def reference_cells(records: list[tuple[dict, dict]]):
    for name in {name for _, fields in records for name in fields}:
        non_null = [
            (keys, fields[name])
            for keys, fields in records
            if fields.get(name) is not None
        ]
        column_type = reference_column_type([value for _, value in non_null])
        for keys, value in non_null:
            yield keys | {
                "column_name": name,
                "column_type": column_type,
                "cell": reference_cell(value, column_type),
            }


def reference_records(data, table: str):
    stage, *path = TABLE_SOURCES[table]
    for answer in plain.get_usable_answers(data, stage):
        document = plain.parse_exact_json(answer["json_text"])
        items = plain.get_nested(document, *path)
        summary = document.get("dashboard_summary")
        if table == "dashboard_analysis":
            items = [items or None]
        for item_no, record in enumerate(
            items if isinstance(items, list) else [], start=1
        ):
            if not isinstance(record, dict):
                continue
            if table == "metrics":
                record = record | (summary if isinstance(summary, dict) else {})
                for name in ("dashboard_name", "business_domain"):
                    record.pop(name, None)
            keys = {"prediction_id": answer["prediction_id"], "item_no": item_no}
            yield keys | {"output_table": table}, record


def test_every_answer_field_becomes_typed_column(spark, data, tmp_path):
    result_df = batches.tabulate_answer_fields(spark, data.dir, str(tmp_path))
    records_by_table = {
        table: [*reference_records(data, table)] for table in TABLE_SOURCES
    }
    assert_same_rows(
        result_df,
        [
            row
            for records in records_by_table.values()
            for row in reference_cells(records)
        ],
    )
    for table, records in records_by_table.items():
        output_table = pq.read_table(tmp_path / "answer_fields" / table)
        assert output_table.column_names[:3] == [
            "prediction_id",
            "item_no",
            "request_key",
        ]
        assert output_table.shape == (
            len(records),
            3 + len({name for _, fields in records for name in fields}),
        )


def make_records_df(spark, json_texts):
    df = spark.createDataFrame([*enumerate(json_texts)], "id int, text string")
    entries = nodes.object_entries(nodes.parse_json_object_exact(F.col("text")))
    return df.select("id", entries.alias("members"))


def test_infers_types_for_mixed_values_and_high_precision_numbers(spark, tmp_path):
    samples_by_type = {
        "boolean": [["true", "false"], ["null", "null"]],
        "bigint": [["9223372036854775807", "-9223372036854775808"], ["-0", "null"]],
        "decimal(38,0)": [
            ["9223372036854775808", "1"],
            ["1.0", "1e2"],
            ["9" * 38, "-0.0e99"],
        ],
        "decimal(38,22)": [["1.2345678901234567890123", "-12345678901234567890123E-7"]],
        "decimal(38,38)": [["1e-38", "0.5" + "0" * 60]],
        "array<string>": [['["a", null, "[1]"]', "[]"]],
        "string": [
            ["1", '"1"'],
            ["true", "0"],
            ["1e400", "1.50"],
            ["1e37", "0.1"],
            ['["a"]', '"a"'],
            ['["a"]', '[1.10, "2", {"3": -4e0, "\'": "\\"5"}]'],
            ['{"a": 0.10000000000000000000001}', '"true"'],
        ],
    }
    cases = [
        (data_type, values)
        for data_type, samples in samples_by_type.items()
        for values in samples
    ]
    json_texts = [
        "{"
        + ",".join(f'"c{i:02}": {values[row]}' for i, (_, values) in enumerate(cases))
        + "}"
        for row in (0, 1)
    ]
    records_df = make_records_df(spark, json_texts)
    inferred_columns = infer_columns(records_df)
    assert [column.data_type for column in inferred_columns] == [
        data_type for data_type, _ in cases
    ]
    to_typed_columns(records_df, inferred_columns).write.parquet(
        str(tmp_path / "table")
    )
    stored_df = spark.read.parquet(str(tmp_path / "table"))
    assert Decimal("1.2345678901234567890123") in [
        row["c07"] for row in collect_rows(stored_df)
    ]
    expected = reference_cells(
        [({"id": i}, plain.parse_exact_json(text)) for i, text in enumerate(json_texts)]
    )
    assert_same_rows(unpivot_to_cells(stored_df), expected)


def test_dashboard_analysis_preserves_numeric_literals(spark):
    summary = '{"huge":1e400,"long":[0.12345678901234567890123],"quoted":"1"}'
    text = f'{{"{CONSOLIDATION_ROOT}": {{"dashboard_summary": {summary}}}}}'
    answers_df = spark.createDataFrame(
        [(1, "d", text)], ["prediction_id", "request_key", "json_text"]
    )
    assert project_dashboard_analysis(answers_df).first().summary_json == summary


def test_arbitrary_field_names_map_to_unique_columns(spark, tmp_path):
    names = [
        "name",
        "Name",
        "NAME",
        "name_2",
        "id",
        "members",
        "",
        "a.b",
        "a b",
        *"`éÉ1",
    ]
    text = json.dumps({name: name for name in names}).replace(
        "{", '{"name": "overruled", '
    )
    records_df = make_records_df(spark, [text, "{}"])
    to_typed_columns(records_df, infer_columns(records_df)).write.parquet(
        str(tmp_path / "table")
    )
    stored_df = spark.read.parquet(str(tmp_path / "table"))
    assert (
        stored_df.filter("name = 'name' AND name_2 = 'name_2' AND id = 0").count() == 1
    )
    assert {
        row.column_name: row.cell for row in unpivot_to_cells(stored_df).collect()
    } == {n: [n] for n in names}
    with pytest.raises(ValueError, match="more than 5 different"):
        infer_columns(records_df, max_columns=5)
