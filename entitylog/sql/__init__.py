"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``<job>.sql`` file computes, over the input tables registered as views
under their names, the same rows as the job of that name. Tests run both and
compare. Jobs whose result depends on strict JSON validation, FarmHash
buckets or JSON re-serialization have no file here: DuckDB's JSON reader is
lenient (it accepts NaN and repeated keys), so it cannot state them exactly.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    """Jobs that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    """The reference SQL of job ``name``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
