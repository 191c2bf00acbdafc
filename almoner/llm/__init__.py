"""Prepare text corpora for training language models.

The operators accept any DataFrame with their required columns, and ``queries`` applies them to
the tables in a data directory. Nothing outside this subpackage depends on it.

All document operators follow these conventions:

- Null text is treated as an empty string, and text is never truncated.
- A word is a run of characters other than ASCII whitespace.
- Documents are ordered by ``doc_id``, nulls last.
- Extra columns never affect an operator, regardless of their names.
- Empty input produces an empty result with the usual schema.
"""
