"""Reference implementations of the plans in DuckDB SQL, used to compute expected results in tests.

`sql/<module>/<plan>.sql` runs against views named after the input tables. The queries favour clarity over
performance. A `$name` placeholder expands to the common table expressions in `sql/shared/<name>.sql`.
"""

import re
from pathlib import Path

SQL_FOLDER = Path(__file__).with_name("sql")


def expand_sql_fragments(statement: str) -> str:
    """Recursively replace each `$name` placeholder with its shared SQL fragment."""
    shared_dir = SQL_FOLDER / "shared"
    return re.sub(
        r"\$([a-z_]+)",
        lambda match: expand_sql_fragments(_read_sql(shared_dir / f"{match[1]}.sql")),
        statement,
    )


def load_expected_sql(folder: Path = SQL_FOLDER) -> dict[str, str]:
    """Load and expand the SQL statements under `folder`, keyed by plan name."""
    paths = sorted(
        path for path in folder.rglob("*.sql") if path.parent.name != "shared"
    )
    return {path.stem: expand_sql_fragments(_read_sql(path)) for path in paths}


def _read_sql(path: Path) -> str:
    return path.read_text(encoding="utf-8").strip()
