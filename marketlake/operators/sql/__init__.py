"""Reference SQL for the model's queries, written for DuckDB.

Each ``<name>.sql`` file holds the final SELECT of one query; ``star_model.sql``
holds the Silver and star-schema steps as common table expressions. Together
they state in plain SQL what each Spark job returns, over the raw tables
registered under their own names, and the test suite compares the two.
"""

from __future__ import annotations

from importlib import resources

PRELUDE = "star_model"


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def names() -> list[str]:
    """Queries that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql") and p.name[:-4] != PRELUDE)


def reference_sql(name: str) -> str:
    """The full statement for query ``name``: the prelude followed by its SELECT."""
    return _read(PRELUDE).rstrip() + "\n" + _read(name)
