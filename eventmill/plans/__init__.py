"""Every job and report, exposed as a function of ``(spark, data_dir)`` that returns its result.

``data_dir`` is a directory of input tables; see ``Dataset``. Plans write any outputs to a new
directory under ``spark.checkpoint.dir`` and never modify their inputs, so they are safe to run on
production data. To choose the output location, use the CLI or call the underlying job.

Where a result can be expressed in SQL, ``sql/`` holds a DuckDB reference query that the tests
compare it against.
"""

from importlib.resources import files


def load_plan_sql(name: str) -> str:
    """Load the reference SQL query for the plan ``name``."""
    return files(__name__).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def list_sql_plans() -> list[str]:
    """List the plans that have a reference query available through ``load_plan_sql``."""
    entries = files(__name__).joinpath("sql").iterdir()
    return sorted(entry.name.removesuffix(".sql") for entry in entries)
