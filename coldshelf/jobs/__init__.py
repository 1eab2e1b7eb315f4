"""Built-in jobs for a campaign application, its existing backups and its configuration.

Each job takes a SparkSession and the directory containing the tables defined in
`coldshelf.jobs.application`, and returns a DataFrame. Input tables are never modified: all output
is written to a new directory under ``spark.checkpoint.dir``.
"""

from importlib import resources


def expected_sql(job_name: str) -> str:
    """Return the DuckDB SQL for a job's expected output, over views named after the tables."""
    return (resources.files(__name__) / "sql" / f"{job_name}.sql").read_text(
        encoding="utf-8"
    )
