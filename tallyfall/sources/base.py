"""Common interface for table sources."""

from abc import abstractmethod
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame

Tables = Mapping[str, DataFrame]


class Source(Tables):
    """A database exposed as a mapping from table name to lazy DataFrame; ``dict(source)`` loads every table."""

    @abstractmethod
    def list_tables(self) -> list[str]:
        """Return the names of the tables in the source."""

    @abstractmethod
    def read_table(self, name: str) -> DataFrame:
        """Read a table as a DataFrame."""

    def stamp(self, name: str) -> str | None:
        """Return a fingerprint that changes whenever the table does, or None if the source cannot provide one."""
        return None

    def __getitem__(self, name: str) -> DataFrame:
        return self.read_table(name)

    def __contains__(self, name: object) -> bool:
        return name in self.list_tables()

    def __iter__(self) -> Iterator[str]:
        return iter(self.list_tables())

    def __len__(self) -> int:
        return len(self.list_tables())


def get_table_fingerprint(tables: Tables, name: str) -> str | None:
    """Return the table's fingerprint from ``Source.stamp``, or None if ``tables`` is not a ``Source``."""
    return tables.stamp(name) if isinstance(tables, Source) else None
