"""Operators that turn a web-scale text corpus into training data for language models.

Documents are rows with ``doc_id`` and ``text`` columns. Unless documented otherwise:

- Null text is treated as an empty string, and text is never truncated.
- Every input row produces its own result, including duplicate rows and rows with a null id.
- Operators read only their documented columns, so other columns cannot cause name collisions.
  The ``keep_*`` and ``redact_*`` functions pass all input columns through.
- Empty input produces an empty result with the usual schema.

The rest of the library doesn't depend on this package.
"""
