"""Reference SQL (DuckDB) defining each expected result, used as documentation and in tests.

Every package keeps its `.sql` files in a `sql` directory. They favour clarity over speed and return
timestamps in UTC. `{{name}}` includes another file, and `{{name value}}` includes it with
`value` substituted for `:value`.
"""

from __future__ import annotations

import re
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\{\{(\w+) ?(.*?)\}\}")


class SqlDefinitions:
    def __init__(self, *extra_dirs: Path):
        search_dirs = (Path(__file__).parent, *extra_dirs)
        self._files = {
            file.stem: file
            for directory in search_dirs
            for file in directory.rglob("*.sql")
        }

    def __contains__(self, name: str) -> bool:
        return name in self._files

    def sql(self, name: str, value: str = "") -> str:
        """Render the named query as one self-contained statement over the source tables."""
        lines = self._files[name].read_text(encoding="utf-8").splitlines()
        template = "\n".join(line for line in lines if not line.startswith("--"))
        return _INCLUDE_PATTERN.sub(
            lambda match: f"({self.sql(*match.groups())})",
            template.replace(":value", value),
        )
