"""Text preprocessing for LLM training: filtering, deduplication, mixing and tokenization.

Operators take documents with an integer ``doc_id`` column and a ``text`` column; some also read
``lang`` or ``source``. All operators follow these conventions:

- Words are delimited by ASCII whitespace. Null text is treated as empty.
- Texts are processed in full, regardless of length.
- Every input row gets its own result, including duplicate rows and rows with a null id.
- Empty input produces empty output with the usual schema.
- Operators that add columns overwrite input columns with the same names. Filters return the input
  columns unchanged, regardless of their names.
"""
