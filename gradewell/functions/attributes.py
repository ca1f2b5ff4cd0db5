"""Parse JSON arrays of ``{"name": ..., "value": ...}`` objects into maps.

``from_json`` accepts trailing text, cannot distinguish the string "7" from the number 7, and rewrites
decimals and emoji. Values are therefore parsed with the standard library's parser in Arrow batches.
"""

import json
import math
import re
import uuid
from dataclasses import dataclass
from decimal import Decimal, InvalidOperation

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf


def _reject_json_constant(constant: str):
    raise ValueError(f"{constant} is not JSON")


@dataclass(frozen=True)
class _RawNumber:
    """A JSON number kept as raw text because Python would round, overflow or reject it."""

    text: str


def _parse_float(text: str) -> float | _RawNumber:
    try:
        is_exact = math.isfinite(number := float(text)) and Decimal(
            repr(number)
        ) == Decimal(text)
    except InvalidOperation:
        is_exact = False
    return number if is_exact else _RawNumber(text)


def _parse_int(text: str) -> int | _RawNumber:
    return int(text) if len(text) < 20 else _RawNumber(text)


def _parse_attributes(cells: pa.Array) -> pa.Array:
    decode = json.JSONDecoder(
        parse_constant=_reject_json_constant,
        parse_float=_parse_float,
        parse_int=_parse_int,
    ).decode
    # The encoder cannot emit raw numbers, so emit sentinel-prefixed strings and strip the sentinel and quotes later.
    sentinel = uuid.uuid4().hex
    encoder = json.JSONEncoder(
        ensure_ascii=False,
        separators=(",", ":"),
        default=lambda number: sentinel + number.text,
    )

    def to_compact_json(value) -> str:
        text = encoder.encode(value)
        return re.sub(f'"{sentinel}(.*?)"', r"\1", text) if sentinel in text else text

    def to_utf8(value) -> bytes | None:
        # A JSON escape can produce a lone surrogate, which cannot be encoded as UTF-8.
        return (
            None
            if value is None
            else (value if isinstance(value, str) else to_compact_json(value)).encode(
                errors="replace"
            )
        )

    def parse_entries(cell: str | None) -> list[tuple[bytes, bytes | None]]:
        try:
            elements = decode(cell or "")
        except (ValueError, RecursionError):
            return []
        attributes = {}
        for element in elements if isinstance(elements, list) else ():
            if not isinstance(element, (dict, list, str)):
                return []
            if (
                isinstance(element, dict)
                and isinstance(element.get("name"), str)
                and "value" in element
            ):
                attributes[to_utf8(element["name"].replace("*", "").strip())] = to_utf8(
                    element["value"]
                )
        return list(attributes.items())

    return pa.array(
        map(parse_entries, cells.to_numpy(zero_copy_only=False)),
        pa.map_(pa.string(), pa.string()),
    )


def attribute_map(text: Column | str) -> Column:
    """Parse attributes into a string map, removing ``*`` and surrounding whitespace from their names.

    Returns an empty map if the input is not a strictly valid JSON array, or if it has a number, boolean
    or null element. Elements lacking a string ``name`` or a ``value`` key are skipped. For duplicate
    names the last value is kept, even if null. Non-string values are serialised as compact JSON,
    with numbers that don't fit in a double preserved verbatim.
    """
    # Mark as nondeterministic so the optimizer doesn't duplicate the UDF call in each filter on its result.
    return arrow_udf(_parse_attributes, "map<string,string>").asNondeterministic()(text)
