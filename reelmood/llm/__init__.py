"""Operators that prepare a text corpus for training a language model.

Nothing else in reelmood imports this package. Its operators follow these conventions:

- A document is a row with an integer `doc_id` and a `text`. A null text is treated as empty.
- A word is a run of characters other than the space and U+0009 to U+000D.
- An operator that returns its input rows preserves their other columns, regardless of name. An
  added column overwrites any existing column with the same name.
- An empty input produces an empty result with the usual schema.
- All randomness is derived from a hash of the data and a seed, so results are deterministic across
  task retries and repartitioning.
"""
