"""Jobs over stored tables: each takes (spark, base folder) and returns a DataFrame.

The base folder holds one Parquet table per name (``flow_records.parquet`` and
so on). The jobs compose the operators; they read only the columns they use,
so the scans are pruned and the host filter reaches the Parquet reader.
"""

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """DuckDB SQL stating what job ``name`` returns, over tables registered as
    views under their own names. Used to test the Spark jobs."""
    return (_HERE / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
