"""Text corpus preparation for language-model training: filter, deduplicate, mix and tokenize.

All operators in this package follow these conventions:

- Texts are processed in full. Nulls are treated as empty strings, and invalid UTF-8 is replaced
  with U+FFFD.
- Added columns overwrite input columns of the same name. All other columns are preserved.
- Empty input produces an empty result with the usual schema.
- Intermediate results are stored under ``spark.checkpoint.dir``, so losing an executor only
  requires rerunning its tasks.
"""
