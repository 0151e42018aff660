"""Reference SQL for checking queries against an independent engine.

Each ``<name>.sql`` file beside a query's code states in plain SQL what the query
returns, over the landed tables registered under their own names.  A file may
use other reference relations, listed on a ``-- uses:`` line; :func:`reference_sql`
inlines them as common table expressions so every statement is self-contained.
"""

from __future__ import annotations

import functools
import pathlib
import re

_ROOT = pathlib.Path(__file__).parent
_USES = re.compile(r"^--\s*uses:\s*(.+)$", re.MULTILINE)


@functools.cache
def _files() -> dict[str, pathlib.Path]:
    return {p.stem: p for p in _ROOT.rglob("*.sql")}


def available() -> list[str]:
    return sorted(_files())


def _body(name: str) -> str:
    return _files()[name].read_text()


def _deps(name: str) -> list[str]:
    m = _USES.search(_body(name))
    return [d.strip() for d in m.group(1).split(",")] if m else []


def _order(name: str, seen: list[str]) -> None:
    for dep in _deps(name):
        if dep not in seen:
            _order(dep, seen)
            seen.append(dep)


def reference_sql(name: str) -> str:
    """The self-contained SQL text for ``name``."""
    deps: list[str] = []
    _order(name, deps)
    body = _strip(_body(name))
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_strip(_body(d))}\n)" for d in deps)
    if body.lstrip().upper().startswith("WITH "):
        return "WITH " + ctes + ",\n" + body.lstrip()[5:]
    return "WITH " + ctes + "\n" + body


def _strip(sql: str) -> str:
    lines = [ln for ln in sql.splitlines() if not ln.lstrip().startswith("--")]
    return "\n".join(lines).strip().rstrip(";")
