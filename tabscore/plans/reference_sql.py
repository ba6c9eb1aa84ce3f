"""DuckDB statements that state what some jobs return.

Each ``sql/<job>.sql`` file is a DuckDB query over the input tables registered as
views under their own names. They are the independent statement the tests check
the Spark jobs against; jobs whose result is learned (models, predictions) have
none.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files("tabscore.plans").joinpath("sql").iterdir()
                  if p.name.endswith(".sql"))


def load(name: str) -> str:
    return resources.files("tabscore.plans").joinpath("sql", f"{name}.sql").read_text()
