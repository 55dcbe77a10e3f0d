"""Jobs and reports as functions that take a session and a data folder and return a DataFrame.

The data folder contains the Parquet tables defined in `halfstar.sources.tables`. Models are fitted
on `ratings` and evaluated on `probe_ratings`. Queries that write data take an optional `output`
folder, which defaults to a new folder under `spark.checkpoint.dir`.

Each module has a matching NAME_sql.py with reference implementations in plain DuckDB SQL, which
are not designed to scale. The tests compare the Spark and DuckDB results.
"""
