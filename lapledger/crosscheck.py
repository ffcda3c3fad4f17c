"""DuckDB reference SQL that defines each query's expected result independently of the Spark code.

The files live in the ``sql`` directory next to the code they verify, and favour obvious correctness over
performance. A file declares its dependencies with a line such as ``-- uses: typed_results, typed_races``.
"""

import re
from pathlib import Path

LIBRARY_DIR = Path(__file__).parent

_USES = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


class SqlFiles:
    """Index of the SQL files under the given root directories, keyed by file stem."""

    def __init__(self, *roots: Path):
        self._paths = {
            path.stem: path for root in roots for path in root.glob("*/sql/*.sql")
        }

    def __contains__(self, name: str) -> bool:
        return name in self._paths

    def statement(self, name: str) -> str:
        """Build a query with its dependencies inlined as CTEs. It expects views named after the raw tables."""
        ctes = ",\n".join(
            f"{cte_name} AS (\n{sql})"
            for cte_name, sql in self._with_uses(name).items()
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    def _with_uses(self, name: str) -> dict[str, str]:
        sql = self._paths[name].read_text(encoding="utf-8")
        ctes: dict[str, str] = {}
        for line in _USES.findall(sql):
            for dependency in line.split(", "):
                ctes |= self._with_uses(dependency)
        return ctes | {name: sql}
