"""Predefined queries over a data directory that stores each table as `<name>.parquet`.

Every query takes `(spark, data_dir)` and returns a DataFrame. Queries that save tables or models write to a new
directory under `spark.checkpoint.dir`; the underlying jobs accept a custom output directory.

Where a query can be expressed in plain SQL, `sql/<name>.sql` provides a reference implementation in DuckDB's
dialect. The tests compare the results of the two.
"""

from importlib.resources import files


def reference_sql(name: str) -> str:
    """Return the statement in `sql/<name>.sql`, prefixed with the shared CTEs."""
    shared_ctes, body = [
        (files(__name__) / "sql" / f"{stem}.sql").read_text("utf-8")
        for stem in ("_shared", name)
    ]
    return f"{shared_ctes}SELECT * FROM (\n{body})"
