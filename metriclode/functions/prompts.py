"""Column expressions for building model requests and parsing model responses."""

from __future__ import annotations

from string import Formatter, whitespace

from pyspark.sql import Column
from pyspark.sql import functions as F

from metriclode.functions.columns import let
from metriclode.settings import DEFAULTS

_FENCE = "```"
_JSON_FENCE = "```json"
_OUTERMOST_BRACES = r"(?s)\A[^{]*+(\{.*\})"


def records_to_json(records: Column | str) -> Column:
    """Serialize an array of structs to compact JSON, keeping null fields."""
    return F.to_json(records, {"ignoreNullFields": "false"})


def render_prompt(template: str, /, **slots: Column) -> Column:
    """Fill a template's ``{slot}`` placeholders from columns. Double a brace to escape it.

    Nulls render as empty strings. The template is parsed before any data is substituted, so braces
    in the data are never treated as placeholders.

    Raises:
        ValueError: If the template is malformed or references a slot that was not provided.
    """
    parts = [F.lit("")]
    for literal, slot, format_spec, conversion in Formatter().parse(template):
        parts.append(F.lit(literal))
        if slot is None:
            continue
        if slot not in slots or format_spec or conversion:
            raise ValueError(
                f"unknown prompt slot {{{slot}}}; plain slots are {sorted(slots)}"
            )
        parts.append(F.coalesce(slots[slot].cast("string"), F.lit("")))
    return F.concat(*parts)


def build_request(
    prompt: Column,
    temperature: Column | float = DEFAULTS.temperature,
    max_output_tokens: Column | int = DEFAULTS.max_output_tokens,
) -> Column:
    """Build a request struct with the prompt as a single user turn, plus the generation config."""
    parts = F.array(F.struct(prompt.alias("text")))
    return F.struct(
        F.array(F.struct(F.lit("user").alias("role"), parts.alias("parts"))).alias(
            "contents"
        ),
        F.struct(
            F.lit(temperature).cast("double").alias("temperature"),
            F.lit(max_output_tokens).cast("int").alias("max_output_tokens"),
        ).alias("generation_config"),
    )


def request_prompt(request: Column) -> Column:
    """Return the text of the first part of a request's first turn, or null."""
    return F.get(F.get(request["contents"], 0)["parts"], 0)["text"]


def response_text(response: Column) -> Column:
    """Return the text of the first candidate's first part, or an empty string if it is missing."""
    parts = F.get(response["candidates"], 0)["content"]["parts"]
    return F.coalesce(F.get(parts, 0)["text"], F.lit(""))


def extract_json_block(text: Column) -> Column:
    """Extract the first fenced ``json`` block, falling back to the outermost braces, then null."""

    def extract_fenced_block(fence_pos: Column) -> Column:
        rest = F.substr(text, fence_pos + len(_JSON_FENCE))
        block = F.btrim(F.substring_index(rest, _FENCE, 1), F.lit(whitespace))
        return F.when((fence_pos > 0) & rest.contains(_FENCE), block)

    brace_span = F.regexp_extract(text, _OUTERMOST_BRACES, 1)
    return F.coalesce(
        let(F.instr(text, _JSON_FENCE), extract_fenced_block),
        let(brace_span, lambda span: F.when(span != "", span)),
    )
