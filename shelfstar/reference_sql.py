"""DuckDB statements that state what each query returns, kept beside the
operators as `sql/<query>.sql` files. They read the input tables as views
named `listings`, `wh_category`, `wh_product`, `wh_bridge` and
`wh_snapshot`, and serve as an independent check of the Spark jobs."""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent
_FOLDERS = ("sources/sql", "operators/sql", "plans/sql", "streaming/sql")


def all_reference_sql() -> dict[str, str]:
    out: dict[str, str] = {}
    for folder in _FOLDERS:
        d = _ROOT / folder
        if d.is_dir():
            for f in sorted(d.glob("*.sql")):
                out[f.stem] = f.read_text(encoding="utf-8")
    return out


def reference_sql(name: str) -> str | None:
    return all_reference_sql().get(name)
