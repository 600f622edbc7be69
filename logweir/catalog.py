"""Registry of named jobs that run on a data directory, and their reference SQL queries."""

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]

_JOB_PACKAGES = ("logweir.plans", "logweir.streaming")
_SHARED_SQL = Path(__file__).parent / "operators"
_PLACEHOLDER = re.compile(r"\{\{(\w+)\}\}")
_jobs: dict[str, Job] = {}


def job(job_fn: Job) -> Job:
    """Register a ``(spark, data_dir)`` function in the catalog under its own name.

    A job only locates its input tables and forwards any ``**options`` to the implementation.
    """
    _jobs[job_fn.__name__] = job_fn
    return job_fn


def jobs() -> dict[str, Job]:
    """Discover all registered jobs and return them keyed by name."""
    for package_name in _JOB_PACKAGES:
        package = importlib.import_module(package_name)
        for module in pkgutil.walk_packages(package.__path__, f"{package_name}."):
            importlib.import_module(module.name)
    return dict(sorted(_jobs.items()))


def get_job_description(job_fn: Job) -> str:
    """Return the first line of the job's docstring."""
    return inspect.getdoc(job_fn).splitlines()[0]


def check_sql(job_fn: Job) -> str | None:
    """Return the job's reference DuckDB query, or None if it has no SQL equivalent.

    The query is read from ``<job name>.sql`` next to the job's module. Each ``{{name}}``
    placeholder expands to the subquery ``<name>.sql`` from the same directory or ``operators``.
    """
    path = Path(inspect.getfile(job_fn)).with_name(f"{job_fn.__name__}.sql")
    return _render_sql(path) if path.exists() else None


def _render_sql(path: Path) -> str:
    def render_subquery(placeholder: re.Match) -> str:
        sibling = path.with_name(f"{placeholder[1]}.sql")
        return f"(\n{_render_sql(sibling if sibling.exists() else _SHARED_SQL / sibling.name)})"

    return _PLACEHOLDER.sub(render_subquery, path.read_text(encoding="utf-8"))
