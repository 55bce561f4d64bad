"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with ``doc_id`` and ``text`` columns. Unless documented otherwise:

- null text is treated as empty, and text is never truncated;
- each input row produces one output row, including duplicates and rows with a null ID;
- empty input produces an empty result with the usual schema;
- extra columns are ignored, so their names cannot collide with internal ones.
"""
