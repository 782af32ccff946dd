"""DuckDB SQL that states what queries return, used to test the Spark versions.

Each ``<query>.sql`` file reads the raw tables as views named after them (``order_lines`` ...).
A file whose first line is ``-- over: <a>, <b>`` reads the results of ``<a>.sql`` and ``<b>.sql``
as tables of those names (the gold reports read ``silver_sales``, which reads
``bronze_customers`` and ``bronze_weather``).
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def names() -> list[str]:
    """The queries that have a SQL statement of their result."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def text(name: str) -> str:
    """The SQL statement for ``name``, with the statements it reads from as named CTEs."""
    body = (_HERE / f"{name}.sql").read_text()
    first = body.splitlines()[0] if body else ""
    if not first.startswith("-- over: "):
        return body
    sources = [source.strip() for source in first[len("-- over: "):].split(",")]
    head = "WITH " + ",\n".join(f"{source} AS (\n{text(source)}\n)" for source in sources)
    statement = "\n".join(line for line in body.splitlines() if not line.startswith("--"))
    if statement.lstrip().upper().startswith("WITH "):
        return f"{head},\n{statement.lstrip()[len('WITH '):]}"
    return f"{head}\n{statement}"
