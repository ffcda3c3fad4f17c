"""A storage-independent collection of named tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame


class Tables:
    """Provides access to tables by name, as ``tables["races"]`` or ``tables.races``.

    Each DataFrame is loaded lazily and memoized, so all queries over one ``Tables`` instance read the same files.
    """

    def __init__(self, open_table: Callable[[str], DataFrame]):
        self._open_table = open_table
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened.setdefault(name, self._open_table(name))
        return self._opened[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self[name]

    def replacing(self, **overrides: DataFrame) -> "Tables":
        """Return a new ``Tables`` with the given tables overridden."""
        return Tables(lambda name: overrides[name] if name in overrides else self[name])
