"""Expected-result SQL (DuckDB dialect) stating what the deterministic jobs return.

Each ``sql/<job>.sql`` file is a query over views named after the raw tables
(ratings, movies, survey_responses, text_lines, embeddings).  A first line
``-- with: _a _b`` pulls shared common-table-expression fragments from
``sql/_a.sql`` and ``sql/_b.sql``.  The tests compare every job with its SQL.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def _fragment(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text().strip()


def expected_sql(job: str) -> str:
    """The complete DuckDB statement for ``job``."""
    text = (SQL_DIR / f"{job}.sql").read_text().strip()
    first, _, rest = text.partition("\n")
    if not first.startswith("-- with:"):
        return text
    ctes = ",\n".join(_fragment(n) for n in first[len("-- with:"):].split())
    body = rest.strip()
    if body.startswith("WITH RECURSIVE"):
        return f"WITH RECURSIVE {ctes},\n{body[len('WITH RECURSIVE'):].lstrip()}"
    if body[:4].upper() == "WITH":
        return f"WITH {ctes},\n{body[4:].lstrip()}"
    return f"WITH {ctes}\n{body}"


def available() -> list[str]:
    """Names of the jobs that have expected-result SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("_"))
