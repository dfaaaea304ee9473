"""Where the three layers (raw, processed, presentation) live.

A ``Store`` names one database per layer and the folder holding them.  The
library's default names are ``raw``, ``processed`` and ``presentation``;
``Store.fresh`` makes a new, empty store for one run (unique names and
folder), which is what repeatable end-to-end runs of a load need.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from paddock.session import run_id, shared_folder


@dataclass(frozen=True)
class Store:
    """The folder and database names of the raw, processed and presentation layers."""
    root: str
    raw: str = "raw"
    processed: str = "processed"
    presentation: str = "presentation"

    @classmethod
    def fresh(cls, spark: SparkSession, base: str | None = None) -> Store:
        """A new empty store under ``base`` (default: the session's shared folder)."""
        rid = run_id()
        root = f"{(base or shared_folder(spark)).rstrip('/')}/paddock_store/{rid}"
        return cls(root=root, raw=f"raw_{rid}", processed=f"processed_{rid}",
                   presentation=f"presentation_{rid}")

    def database(self, layer: str) -> str:
        """Database name of a layer."""
        return getattr(self, layer)

    def location(self, layer: str) -> str:
        """Folder of a layer's database."""
        return f"{self.root}/{self.database(layer)}.db"

    def table(self, layer: str, name: str) -> str:
        """Qualified table name in a layer."""
        return f"{self.database(layer)}.{name}"

    def table_path(self, layer: str, name: str) -> str:
        """Folder of a managed table in a layer."""
        return f"{self.location(layer)}/{name}"

    def create(self, spark: SparkSession, layers=("raw", "processed", "presentation")) -> Store:
        """Create the layer databases if missing, each at its own location."""
        for layer in layers:
            spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database(layer)}` "
                      f"LOCATION '{self.location(layer)}'")
        return self
