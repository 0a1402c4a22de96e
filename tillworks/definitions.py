"""Reference queries in DuckDB SQL that define each job's expected output.

The queries are stored in each package's `sql` directory. They are independent of the Spark code and
are not designed to scale; the tests compare every job's output with its reference query.
"""

from importlib.resources import files


def load_sql_definition(package: str, job_name: str) -> str:
    """Load a job's reference SQL as a self-contained query over views named after the extracts."""
    return with_shared_views(
        files(package).joinpath("sql", f"{job_name}.sql").read_text()
    )


def with_shared_views(query: str) -> str:
    """Prefix the query with the extract views shared by all reference queries."""
    shared_views = files("tillworks").joinpath("shared_views.sql").read_text()
    return f"{shared_views}SELECT * FROM (\n{query})"
