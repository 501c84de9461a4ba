"""Operators that prepare a text corpus for training a language model.

Documents are rows with ``doc_id`` and ``text``. Unless an operator documents otherwise:

- null text is treated as empty, and text is never truncated, regardless of length;
- every input row is a separate document, even if its id is null or the row is a duplicate;
- an operator that reports on documents returns ``doc_id`` and its own columns, one row per input
  row, and ignores all other input columns;
- an operator that filters or rewrites documents preserves the input columns, whatever their names;
- empty input produces an empty result with the usual schema.

Nothing else in the library imports this package.
"""
