"""Extract ``item`` records from XML response bodies.

The services nest records at varying depths and can return truncated or malformed bodies. ``from_xml``
needs a fixed path and the ``xpath`` functions fail the job on malformed input, so bodies are parsed
with the standard library's parser in Arrow batches.
"""

from collections.abc import Callable, Collection
from itertools import pairwise
from xml.etree import ElementTree

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from gradewell.session import set_default_arrow_batch_size

# Limit the bytes parsed at once, since Python objects use many times more memory than the raw XML.
PARSE_SLICE_BYTES = 1 << 18


def parse_xml(body: str | None) -> ElementTree.Element | None:
    """Return the root element, or None if the body is not well-formed XML."""
    try:
        return ElementTree.fromstring(body) if body else None
    except (ElementTree.ParseError, ValueError):
        return None


def _find_descendants(root: ElementTree.Element, tag: str) -> list[ElementTree.Element]:
    return [element for element in root.iter(tag) if element is not root]


def _parse_once(
    kernel: Callable[[pa.Array], pa.Array], return_type: str, body: Column | str
) -> Column:
    set_default_arrow_batch_size()

    def apply_in_slices(bodies: pa.Array) -> pa.Array:
        end_offsets = np.cumsum(pc.binary_length(bodies).fill_null(0).to_numpy())
        slice_bounds = [
            0,
            *np.flatnonzero(np.diff(end_offsets // PARSE_SLICE_BYTES)) + 1,
            len(bodies),
        ]
        return pa.concat_arrays(
            [kernel(bodies[start:stop]) for start, stop in pairwise(slice_bounds)]
        )

    # Mark as nondeterministic so the optimizer doesn't duplicate the UDF call in each filter on its result.
    return arrow_udf(apply_in_slices, return_type).asNondeterministic()(body)


def xml_item_count(body: Column | str) -> Column:
    """Count the ``item`` elements below the root; null if the body is not well-formed XML."""

    def count_items(bodies: pa.Array) -> pa.Array:
        roots = map(parse_xml, bodies.to_numpy(zero_copy_only=False))
        return pa.array(
            [
                None if root is None else len(_find_descendants(root, "item"))
                for root in roots
            ],
            pa.int32(),
        )

    return _parse_once(count_items, "int", body)


def parse_xml_page(
    body: Column | str, tags: Collection[str] | None = None, *, first_wins: bool = False
) -> Column:
    """Parse a page into a struct of ``items`` (maps of child tag to text) and the first ``totalCount`` value.

    Both fields are null if the body is not well-formed XML. Item order is preserved, and text is decoded
    but not trimmed. By default a repeated tag keeps its last value and an empty tag is null. With
    ``first_wins``, used for fixed-layout records, the first value is kept and an empty tag is ``''``.
    ``tags`` restricts which fields are extracted.
    """
    selected_tags = None if tags is None else frozenset(tags)

    def extract_fields(item: ElementTree.Element) -> list[tuple[str, str | None]]:
        children, empty_value = (reversed(item), "") if first_wins else (item, None)
        fields = {
            child.tag: child.text or empty_value
            for child in children
            if selected_tags is None or child.tag in selected_tags
        }
        return list(fields.items())

    def extract_items(bodies: pa.Array) -> pa.Array:
        items, total_counts = [], []
        for root in map(parse_xml, bodies.to_numpy(zero_copy_only=False)):
            items.append(
                None
                if root is None
                else [extract_fields(item) for item in _find_descendants(root, "item")]
            )
            count_elements = (
                [] if root is None else _find_descendants(root, "totalCount")
            )
            total_counts.append(count_elements[0].text if count_elements else None)
        columns = [
            pa.array(items, pa.list_(pa.map_(pa.string(), pa.string()))),
            pa.array(total_counts, pa.string()),
        ]
        return pa.StructArray.from_arrays(columns, ["items", "total_count"])

    return _parse_once(
        extract_items, "items array<map<string,string>>, total_count string", body
    )
