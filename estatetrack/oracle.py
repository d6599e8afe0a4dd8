"""DuckDB SQL stating the result of the jobs that plain SQL can state.

Each operators/<job>.sql file is DuckDB SQL over the stored tables registered
as views under their names. The tests run it beside the Spark job and compare
the two results as bags of rows.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "operators"


def all_sql() -> dict[str, str]:
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(SQL_DIR.glob("*.sql"))}


def duckdb_result(sql: str, data_dir: str, tables=("cities", "listing_snapshots", "crawl_pages",
                                                   "summary_history", "geocode_responses")) -> list[tuple]:
    """Run check SQL with DuckDB over the Parquet tables of data_dir."""
    import duckdb

    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir.rstrip('/')}/{t}.parquet')")
    return con.execute(sql).fetchall()
