"""Reference SQL stating what each query returns, for checking the Spark jobs.

Each ``<name>.sql`` file is one SELECT over the source tables by their own
names, written for DuckDB (binary string order, ``||`` propagating NULL).
A first line ``-- depends: a b`` makes the named files available as common
table expressions, in that order, so the fact's definition is written once.
The load date of the fact is fixed to 2025-01-01 and the e-mail label to
'shop', matching the parameters the checks run the jobs with.
"""

from __future__ import annotations

from functools import cache
from importlib import resources


def _raw(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def _depends(text: str) -> list[str]:
    first = text.lstrip().splitlines()[0] if text.strip() else ""
    if first.startswith("-- depends:"):
        return first.split(":", 1)[1].split()
    return []


def _body(text: str) -> str:
    lines = text.strip().splitlines()
    if lines and lines[0].startswith("-- depends:"):
        lines = lines[1:]
    return "\n".join(lines).strip().rstrip(";")


def _closure(name: str, seen: list[str]) -> None:
    for dep in _depends(_raw(name)):
        if dep not in seen:
            _closure(dep, seen)
            seen.append(dep)


@cache
def reference_sql(name: str) -> str:
    """The complete SQL text for ``name``, with its dependencies inlined as CTEs."""
    deps: list[str] = []
    _closure(name, deps)
    body = _body(_raw(name))
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_body(_raw(d))}\n)" for d in deps)
    if body[:4].upper() == "WITH":
        return f"WITH {ctes},\n{body[4:].lstrip()}"
    return f"WITH {ctes}\n{body}"


def available() -> list[str]:
    """Names of all reference queries shipped with the package."""
    return sorted(
        p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")
    )
