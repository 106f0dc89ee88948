"""Operators that turn a raw text corpus into training data for language models.

All operators read an integer ``doc_id`` and a ``text`` column, and handle edge cases the same way:

- Rows with a null id are dropped. Rows are deduplicated by id, keeping the maximum text value.
- Null text is treated as an empty string. Text is never truncated.
- Operators read only the columns they name, so other columns cannot collide with output columns.
- Empty input produces an empty result with the usual schema.

Intermediate tables are written to ``spark.checkpoint.dir``, so losing an executor only requires
rerunning its tasks.
"""
