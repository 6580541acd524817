"""DuckDB reference queries used to verify plan results."""

import re
from pathlib import Path

SQL_FOLDER = Path(__file__).with_name("sql")


def load_check_statements(*extra_folders: Path) -> dict[str, str]:
    """Load every ``<name>.sql`` file, keyed by name, recursively expanding ``{{other}}`` includes."""
    paths = [
        path for folder in (SQL_FOLDER, *extra_folders) for path in folder.glob("*.sql")
    ]
    templates = {path.stem: path.read_text(encoding="utf-8") for path in paths}

    def expand_includes(name: str) -> str:
        return re.sub(
            r"\{\{(\w+)}}", lambda match: expand_includes(match[1]), templates[name]
        )

    return {name: expand_includes(name) for name in templates}
