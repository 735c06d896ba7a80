"""DuckDB SQL stating what some queries return, over views named like the tables.

Each statement sits in operators/sql/<query>.sql; tests compare the Spark
query with it.
"""

from __future__ import annotations

from pathlib import Path

_DIR = Path(__file__).with_name("sql")


def defining_sql() -> dict[str, str]:
    """Statements by query name; `{name}` inside a statement stands for another statement."""
    raw = {p.stem: p.read_text() for p in sorted(_DIR.glob("*.sql"))}

    def expand(text: str, depth: int = 0) -> str:
        for other, body in raw.items():
            marker = "{" + other + "}"
            if marker in text and depth < 8:
                text = text.replace(marker, expand(_strip_comments(body), depth + 1))
        return text

    return {name: expand(text) for name, text in raw.items()}


def _strip_comments(sql: str) -> str:
    return "\n".join(line for line in sql.splitlines() if not line.lstrip().startswith("--"))
