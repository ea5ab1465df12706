"""Workflow runner that writes versioned stage outputs and resumes interrupted runs."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from riskloom.sources.folders import Folder, MissingOutputError, resolve_output_folder
from riskloom.sources.tables import read_input, get_table_path
from riskloom.workflow.settings import DEFAULT_SETTINGS, Settings

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Stage:
    """A workflow step that builds an output folder from its upstream stages (``needs``).

    The output is stale when an upstream output, an input table in ``reads``, a setting in ``uses``
    or the ``variant`` changes. ``variant`` is a cache key for anything else ``build`` depends on.
    """

    name: str
    build: Callable[[Workflow, Folder], None]
    needs: tuple[Stage, ...] = ()
    reads: tuple[str, ...] = ()
    uses: tuple[str, ...] = ()
    variant: str = ""


class Workflow:
    """Runs stages, saving each run and its lineage as a new version in ``<out_dir>/<stage>``.

    ``data_dir`` may be ``None`` to work from saved outputs alone.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str | None,
        out_dir: str | None,
        settings: Settings = DEFAULT_SETTINGS,
    ):
        self.spark = spark
        self.settings = settings
        self.folder = resolve_output_folder(spark, out_dir)
        # Per-run cache of parsed text tables, keyed by path. Saved tables are immutable.
        self.parsed_tables: dict[str, DataFrame] = {}
        self._data_dir = data_dir

    def raw_accounts(self) -> DataFrame:
        """Read the accounts input, validating that all raw columns are present and numeric."""
        return self.read("accounts")

    def read(self, table: str) -> DataFrame:
        """Read an input table with its declared columns."""
        return read_input(self.spark, self._data_dir, table)

    def has_finished(self, stage: Stage) -> bool:
        """Return whether ``stage`` has a completed run."""
        return (self.folder / stage.name).current_version() is not None

    def output(self, stage: Stage) -> Folder:
        """Return the output folder of the latest completed run of ``stage``."""
        version = (self.folder / stage.name).current_version()
        if version is None:
            raise MissingOutputError(
                f"The stage '{stage.name}' has not finished in {self.folder.path}; run it first."
            )
        return version

    def run(self, stage: Stage) -> Folder:
        """Run one stage from the saved upstream outputs, replacing its own output."""
        lineage = self._origin(stage)
        self._require_consistent(stage)
        with (self.folder / stage.name).new_version() as version:
            log.info("Running stage %s into %s", stage.name, version.path)
            stage.build(self, version)
            version.write_manifest("origin", lineage)
        return version

    def refresh(self, stage: Stage) -> Folder:
        """Run one stage unless it has already completed with the same inputs and settings."""
        version = (self.folder / stage.name).current_version()
        if version is not None and version.read_manifest("origin") == self._origin(
            stage
        ):
            return version
        return self.run(stage)

    def resume(self, stage: Stage) -> Folder:
        """Refresh ``stage`` and all upstream stages, skipping those that are up to date."""
        self._resume_needs(stage)
        return self.refresh(stage)

    def redo(self, stage: Stage) -> Folder:
        """Refresh all upstream stages, then run ``stage`` even if it is up to date."""
        self._resume_needs(stage)
        return self.run(stage)

    def _resume_needs(self, stage: Stage) -> None:
        for upstream in stage.needs:
            self.resume(upstream)

    def _origin(self, stage: Stage) -> dict[str, Any]:
        settings = asdict(self.settings)
        return {
            "inputs": self._input_versions(stage),
            "tables": {name: self._fingerprint(name) for name in stage.reads},
            "settings": {name: settings[name] for name in stage.uses},
            "variant": stage.variant,
        }

    def _input_versions(self, stage: Stage) -> dict[str, str]:
        return {upstream.name: self.output(upstream).name for upstream in stage.needs}

    def _require_consistent(self, stage: Stage) -> None:
        """Raise if upstream outputs come from inconsistent runs, such as two train/test splits."""
        for upstream in stage.needs:
            recorded_versions = self.output(upstream).read_manifest("origin")["inputs"]
            if upstream.needs and recorded_versions != self._input_versions(upstream):
                raise MissingOutputError(
                    f"The stage '{upstream.name}' is older than its inputs; run it again first."
                )
            self._require_consistent(upstream)

    def _fingerprint(self, name: str) -> dict[str, Any]:
        if self._data_dir is None:
            raise FileNotFoundError(
                f"This stage needs a data folder with the raw {name}."
            )
        table_dir = Folder(self.spark, get_table_path(self._data_dir, name))
        if not table_dir.exists():
            raise FileNotFoundError(f"There are no raw {name} at {table_dir.path}")
        return {"path": table_dir.path, **table_dir.fingerprint()}
