"""Expected-result SQL for queries whose result plain SQL can state, one ``sql/<query>.sql`` file each.

The statements are written for DuckDB over the same Parquet tables registered as views under
their names; the tests run them next to the Spark jobs and compare the results row for row. A name in
braces stands for common table expressions that several statements share, kept in ``sql/shared``.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def expected_sql() -> dict[str, str]:
    shared = {p.stem: p.read_text().strip() for p in sorted((SQL_DIR / "shared").glob("*.sql"))}
    out = {}
    for path in sorted(SQL_DIR.glob("*.sql")):
        text = path.read_text()
        for name, part in shared.items():
            text = text.replace(f"{{{name}}}", part)
        out[path.stem] = text
    return out
