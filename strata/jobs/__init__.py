"""Built-in jobs over a trading firm's tables, which also serve as usage examples for the library.

Every job takes a session and a directory of input tables named ``<name>.parquet``, and returns
a DataFrame. Inputs are never modified: jobs that write data use their own lake in the scratch directory.
A ``.sql`` file named after a job, next to its module, contains the equivalent DuckDB query.
"""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession


def get_all_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Discover all job functions and return them keyed by name."""
    modules = [
        import_module(f"{__name__}.{package.name}.jobs")
        for package in pkgutil.iter_modules(__path__)
        if package.ispkg
    ]
    return {
        name: job
        for module in modules
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(job).parameters) == ["spark", "data_dir"]
    }


def get_reference_sql() -> dict[str, str]:
    """Return the available reference SQL queries, keyed by job name."""
    package_dirs = [entry for entry in files(__name__).iterdir() if entry.is_dir()]
    sql_files = [
        entry
        for package_dir in package_dirs
        for entry in package_dir.iterdir()
        if entry.name.endswith(".sql")
    ]
    return {
        entry.name.removesuffix(".sql"): entry.read_text(encoding="utf-8")
        for entry in sql_files
    }
