"""DuckDB SQL stating what each report returns with its default parameters.

Each file is named after the report it describes and reads the tables as
views of the same names.  The test suite runs both and compares results.
"""

from __future__ import annotations

from importlib import resources


def statement(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(
        p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql")
    )
