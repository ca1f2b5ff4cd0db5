"""Operators that turn a text corpus into training data for language models.

All operators follow these conventions; see each docstring for operator-specific behaviour.

- Null text is treated as empty, and texts are never truncated.
- IDs may be null or duplicated. Each row is treated as a separate document.
- An empty input produces an empty result with the usual schema.
- Other columns may have any name. An output column overwrites an input column of the same name.
"""
