"""Versioned storage for published scorecards. Each version is a full snapshot."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.scorecards import Scorecard
from riskloom.sources.folders import Folder, MissingOutputError

CARD_TABLES = ("terms", "bins")


class CardStore:
    """Scorecard store that atomically updates the scorecards and the name of the active one."""

    def __init__(self, folder: Folder):
        self.folder = folder

    def publish(
        self,
        tables: Sequence[DataFrame],
        active_name: str | None = None,
        reports: Mapping[str, DataFrame] | None = None,
    ) -> Folder:
        """Save the terms and bins tables, plus any ``reports``, as the new current version."""
        with self.folder.new_version() as version:
            version.write_tables({**dict(zip(CARD_TABLES, tables)), **(reports or {})})
            version.write_manifest("service", {"in_service": active_name})
        return version

    def tables(self) -> list[DataFrame]:
        """Read the terms and bins tables of the current version."""
        version = self._current()
        return [version.read_table(name) for name in CARD_TABLES]

    def in_service(self) -> str | None:
        """Return the name of the active scorecard in the current version, if any."""
        return self._current().read_manifest("service")["in_service"]

    def _current(self) -> Folder:
        version = self.folder.current_version()
        if version is None:
            raise MissingOutputError(
                f"No scorecard has been published in {self.folder.path}"
            )
        return version


def upsert_card(
    tables: Sequence[DataFrame], name: str, card: Scorecard
) -> list[DataFrame]:
    """Return the terms and bins tables with ``card`` inserted or replaced under ``name``."""
    new_tables = card.to_tables(tables[0].sparkSession, name)
    return [
        existing_df.where(F.col("scorecard") != name).unionByName(new_df)
        for existing_df, new_df in zip(tables, new_tables)
    ]
