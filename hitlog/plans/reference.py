"""DuckDB reference SQL for the saved reports and jobs, one ``.sql`` file per result.

Each file in ``sql/`` states, in plain SQL over views named ``log_messages``,
``log_store`` and ``log_extract``, what one report or job returns. Tests run
them with DuckDB and compare with the Spark results. Shared row preparation
(typing the extract, parsing the records) lives in fragment files that other
files include with ``@name@``.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

# Fragments defining one CTE each, included by other files.
FRAGMENTS = ("typed_extract", "parsed_messages")


def reference_sql(name: str) -> str:
    """The reference query ``name`` with its fragments expanded."""
    text = (SQL_DIR / f"{name}.sql").read_text()
    for fragment in FRAGMENTS:
        marker = f"@{fragment}@"
        if marker in text:
            body = (SQL_DIR / f"{fragment}.sql").read_text()
            body = "\n".join(line for line in body.splitlines() if not line.startswith("--"))
            text = text.replace(marker, body)
    return text


def reference_names() -> list[str]:
    """Names of all complete reference queries (fragments excluded)."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem not in FRAGMENTS)
