"""DuckDB SQL stating what a query returns, kept beside the queries as ``sql/<name>.sql``.

The SQL runs over the export tables registered as views under their own names
(``app_listings``, ``app_reviews``, ``quality_rules``). A file may start with
``-- uses: silver_apps, silver_reviews`` to build on other files as common table expressions.
It serves as an independent statement of each query's result, for tests.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).resolve().parent / "sql"


def _read(name: str, folders: tuple[Path, ...]) -> str:
    for folder in folders:
        p = folder / f"{name}.sql"
        if p.exists():
            return p.read_text()
    raise FileNotFoundError(f"no SQL named {name!r}")


def _uses(text: str) -> list[str]:
    for line in text.splitlines():
        line = line.strip()
        if line.startswith("-- uses:"):
            return [u.strip() for u in line[len("-- uses:"):].split(",") if u.strip()]
        if line and not line.startswith("--"):
            break
    return []


def has_reference_sql(name: str, folders: tuple[Path, ...] = (SQL_DIR,)) -> bool:
    return any((f / f"{name}.sql").exists() for f in folders)


def reference_sql(name: str, folders: tuple[Path, ...] = (SQL_DIR,)) -> str:
    """The complete SQL statement for ``name``, with the files it uses inlined."""
    search = tuple(folders) + ((SQL_DIR,) if SQL_DIR not in folders else ())
    text = _read(name, search).strip().rstrip(";")
    uses = _uses(text)
    if not uses:
        return text
    ctes = ",\n".join(f"{u} AS (\n{reference_sql(u, search)}\n)" for u in uses)
    return f"WITH {ctes}\nSELECT * FROM (\n{text}\n) AS result"
