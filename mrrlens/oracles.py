"""Reference SQL of the models, for checking the Spark jobs against an independent engine.

Each ``operators/sql/<name>.sql`` states what query ``name`` returns as DuckDB SQL over
the raw tables (registered as views under their own names). It is written in a
different shape from the Spark code: range joins instead of per-row month expansion,
direct distinct counts instead of pre-aggregated flags. A file may start with
``-- with: a, b`` to reuse other statements as common table expressions.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "operators" / "sql"


def _raw(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def _deps(text: str) -> list[str]:
    first = text.lstrip().splitlines()[0] if text.strip() else ""
    if first.startswith("-- with:"):
        return [d.strip() for d in first[len("-- with:"):].split(",") if d.strip()]
    return []


def statement(name: str) -> str:
    """Standalone SQL of ``name`` with its dependencies inlined as CTEs."""
    order: list[str] = []

    def visit(n: str) -> None:
        for d in _deps(_raw(n)):
            if d not in order:
                visit(d)
                order.append(d)

    visit(name)
    body = _raw(name).strip().rstrip(";")
    if not order:
        return body
    ctes = ",\n".join(f"{d} as (\n{_raw(d).strip().rstrip(';')}\n)" for d in order)
    return f"with {ctes}\nselect * from (\n{body}\n)"


def oracle_statements() -> dict[str, str]:
    """Every query that has reference SQL, by query name."""
    return {p.stem: statement(p.stem) for p in sorted(SQL_DIR.glob("*.sql"))}
