"""Named queries. Each is a function that takes (spark, data_dir) and returns a DataFrame.

`data_dir` contains the input tables. Queries write intermediate stages to a scratch folder; to keep
that output, call the underlying job in `reelmood.jobs` or `reelmood.streaming` with your own output
folder.

If a query can be expressed in plain SQL, a `<query>.sql` file next to its module provides a DuckDB
reference implementation, and the tests check that both give the same result.
"""
