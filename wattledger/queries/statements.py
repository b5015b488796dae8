"""Reference SQL (DuckDB dialect) that defines the expected query results for tests.

Each file in `sql/` is named after its result, and a `$name` placeholder expands to the file of
that name as a subquery. A file may shadow a table so that the files it includes run against
different rows.
"""

from __future__ import annotations

from pathlib import Path
from string import Template


def load_statements(*extra_folders: Path) -> dict[str, str]:
    """Return the fully expanded SQL of every statement, keyed by name."""
    folders = (Path(__file__).with_name("sql"), *extra_folders)
    templates = {
        path.stem: Template(path.read_text(encoding="utf-8"))
        for folder in folders
        for path in sorted(folder.glob("*.sql"))
    }

    def expand_template(name: str) -> str:
        refs = templates[name].get_identifiers()
        return templates[name].substitute(
            {ref: f"(\n{expand_template(ref)})" for ref in refs}
        )

    return {name: expand_template(name) for name in templates}
