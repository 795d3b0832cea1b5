"""Tests for batch request files, with reference prompts rendered by Python's str.format."""

import json
from dataclasses import replace
from itertools import batched

import pytest
from metriclode.plans import batches, steps
from tests.support import group_rows, select_fields

REQUEST_BUILDERS = {
    "identification": batches.build_identification_requests,
    "consolidation": batches.build_consolidation_requests,
    "standardization": batches.build_standardization_requests,
}


def sort_nulls_first(rows, fields):
    return sorted(
        rows,
        key=lambda row: [
            (row[field] is not None, row[field] or "") for field in fields
        ],
    )


def to_compact_json(rows, fields):
    return json.dumps(
        select_fields(rows, *fields), separators=(",", ":"), ensure_ascii=False
    )


def min_non_null(rows, field):
    return min((row[field] for row in rows if row[field] is not None), default=None)


def expected_request(data, stage, **placeholders):
    (template,) = group_rows(data.rows("prompt_templates"), "stage")[stage]
    prompt = template["template_text"].format(
        **{name: v or "" for name, v in placeholders.items()}
    )
    return {"prompt": prompt, "temperature": 0.2, "max_output_tokens": 8192}


def chunk_rows_by_key(rows, key, sort_fields, chunk_size):
    for key_value, group in group_rows(rows, key).items():
        if key_value is not None:
            for chunk_no, chunk in enumerate(
                batched(sort_nulls_first(group, sort_fields), chunk_size), start=1
            ):
                yield {"request_key": key_value, "chunk_no": chunk_no}, chunk


def test_missing_template_or_unknown_placeholder_raises(spark, tiny, tmp_path):
    templates = [{"stage": "consolidation", "template_text": "{nothing_we_know}"}]
    invalid_data = tiny.copy_with(tmp_path, prompt_templates=templates)
    with pytest.raises(LookupError, match="identification"):
        batches.build_identification_requests(spark, invalid_data.dir)
    with pytest.raises(ValueError, match="nothing_we_know"):
        batches.build_consolidation_requests(spark, invalid_data.dir)
