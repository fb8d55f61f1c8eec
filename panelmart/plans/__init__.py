"""Named queries over a data directory containing the six input tables.

Every public function in these modules takes `(spark, data_dir)` and returns a DataFrame. Queries that
write data use a new subdirectory of the session's shared scratch directory; call the underlying jobs
directly to specify your own output paths.

Where a query can be expressed in SQL, it is followed by a `<NAME>_SQL` constant with a DuckDB reference
implementation that is not designed to scale. The tests validate each query against its reference SQL.
"""
