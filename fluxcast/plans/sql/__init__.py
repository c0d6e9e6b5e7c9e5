"""DuckDB statements stating what several jobs return, used to test them.

A file may start with ``-- uses: a, b`` to reuse the statements ``a.sql`` and ``b.sql`` as
common table expressions of the same name.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def _read(name: str) -> str:
    return (HERE / f"{name}.sql").read_text()


def _uses(text: str) -> list[str]:
    for line in text.splitlines():
        line = line.strip()
        if line.startswith("-- uses:"):
            return [u.strip() for u in line[len("-- uses:"):].split(",") if u.strip()]
    return []


def _body(text: str) -> str:
    lines = [ln for ln in text.splitlines() if not ln.strip().startswith("--")]
    return "\n".join(lines).strip().rstrip(";")


def _dependencies(name: str, seen: list[str]) -> None:
    for dep in _uses(_read(name)):
        if dep not in seen:
            _dependencies(dep, seen)
            seen.append(dep)


def statement(name: str) -> str:
    """The full statement for ``name``, with the statements it uses inlined as CTEs."""
    deps: list[str] = []
    _dependencies(name, deps)
    body = _body(_read(name))
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_body(_read(d))}\n)" for d in deps)
    if body[:4].upper() == "WITH":
        return f"WITH {ctes},\n{body[4:].lstrip()}"
    return f"WITH {ctes}\n{body}"


def available() -> list[str]:
    """Names of the statements that state a job's whole result (helpers start with an underscore)."""
    return sorted(p.stem for p in HERE.glob("*.sql") if not p.stem.startswith("_"))
