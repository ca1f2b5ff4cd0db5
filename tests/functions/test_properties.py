"""Property-based tests against the standard library and reference algorithms."""

import json

import numpy as np
import pyarrow as pa
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from gradewell.functions.attributes import attribute_map
from tests.support import brute_force as plain
from tests.support.checks import evaluate

TRICKY_TEXT = st.text('a*~" \\{[,é😀\n\u3000', max_size=5)
JSON_VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.sampled_from([1.5, -0.25, 2.0, 12345678.9, 0.0001])
    | TRICKY_TEXT,
    lambda children: st.lists(children, max_size=2)
    | st.dictionaries(TRICKY_TEXT, children, max_size=2),
    max_leaves=4,
)
ATTRIBUTES = st.fixed_dictionaries({"name": TRICKY_TEXT, "value": JSON_VALUES})
PARTIAL_ATTRIBUTES = st.fixed_dictionaries(
    {}, optional={"name": JSON_VALUES, "value": JSON_VALUES}
)
WELL_FORMED_CELLS = (
    st.lists(ATTRIBUTES, max_size=4)
    | st.lists(ATTRIBUTES | PARTIAL_ATTRIBUTES | JSON_VALUES, max_size=3)
).map(json.dumps)
# Synthetic cells containing truncated or malformed JSON.
CORRUPTED_CELLS = st.builds(
    lambda cell, chars_to_drop, suffix: cell[: len(cell) - chars_to_drop] + suffix,
    WELL_FORMED_CELLS,
    st.integers(0, 6),
    st.sampled_from(["", "]", "}", ',"a":1']),
)
# Cover lengths near the machine word size and above the threshold at which pairs are scored individually.
NAMES = st.sampled_from([0, 1, 5, 30, 31, 32, 62, 63, 100, 260]).flatmap(
    lambda n: st.text("ab\0가😀", min_size=n, max_size=n)
)


@settings(
    max_examples=6,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
    phases=["generate"],
)
@given(st.lists(WELL_FORMED_CELLS | CORRUPTED_CELLS, min_size=80, max_size=80))
def test_attribute_map_matches_json_module(spark, cells):
    for cell, attributes in zip(cells, evaluate(spark, attribute_map, cells)):
        assert attributes == plain.attributes(cell), cell
