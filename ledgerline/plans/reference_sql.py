"""Reference SQL (DuckDB dialect) stating what the market queries return.

Each ``sql/<name>.sql`` file is one query over the raw tables, named for
what it computes. A first line ``-- needs: a, b`` names other files it reads
as relations; :func:`reference_sql` inlines them as CTEs, so every result is
one self-contained statement. The tests run these statements on DuckDB and
compare them with the Spark jobs.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


@cache
def _text(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def _needs(name: str) -> list[str]:
    first = _text(name).splitlines()[0] if _text(name) else ""
    if first.startswith("-- needs:"):
        return [n.strip() for n in first[len("-- needs:"):].split(",") if n.strip()]
    return []


def _ordered_deps(name: str, seen: list[str]) -> list[str]:
    for dep in _needs(name):
        if dep not in seen:
            _ordered_deps(dep, seen)
            seen.append(dep)
    return seen


def available() -> list[str]:
    """Names of all reference queries."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def reference_sql(name: str) -> str:
    """One self-contained DuckDB statement for the reference query ``name``."""
    deps = _ordered_deps(name, [])
    body = _text(name)
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_text(d)}\n)" for d in deps)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n)"


def with_relations(body: str, needs: list[str]) -> str:
    """``body`` with the named reference queries inlined as CTEs it can read."""
    deps: list[str] = []
    for name in needs:
        for dep in _ordered_deps(name, []) + [name]:
            if dep not in deps:
                deps.append(dep)
    ctes = ",\n".join(f"{d} AS (\n{_text(d)}\n)" for d in deps)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n)"


def sql_text(name: str) -> str:
    """The text of one reference query file, without its dependencies."""
    return _text(name)
