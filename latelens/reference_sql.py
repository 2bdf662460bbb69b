"""Reference SQL (DuckDB dialect) that restates what some jobs return.

A job's statement lives beside the job's code as ``<job>.sql``, written
independently with plain joins, grouping and window functions over the tables
registered as views under their own names.  The tests compare each job with
its statement.
"""

from __future__ import annotations

from importlib import resources

_PACKAGES = ("latelens.operators", "latelens.plans", "latelens.sources", "latelens.streaming")
_OVER = "-- over: "


def _raw() -> dict[str, str]:
    out = {}
    for pkg in _PACKAGES:
        for f in resources.files(pkg).iterdir():
            if f.name.endswith(".sql"):
                out[f.name[:-4]] = f.read_text(encoding="utf-8").strip()
    return out


def _compose(name: str, raw: dict[str, str]) -> str:
    """A statement whose first line is ``-- over: <job>`` reads that job's rows as a named CTE."""
    text = raw[name]
    if not text.startswith(_OVER):
        return text
    first, body = text.split("\n", 1)
    base = first[len(_OVER):].strip()
    inner = _compose(base, raw)
    body = body.strip()
    if body.upper().startswith("WITH "):
        return f"WITH {base} AS ({inner}),\n{body[5:]}"
    return f"WITH {base} AS ({inner})\n{body}"


def oracle_statements() -> dict[str, str]:
    raw = _raw()
    return {name: _compose(name, raw) for name in sorted(raw)}
