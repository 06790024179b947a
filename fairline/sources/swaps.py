"""Atomic replacement of entries in a table directory.

New entries are written to a hidden staging directory, and a single rename commits the swap. If the
writer fails before the commit, the table is unchanged. If it fails afterwards, readers already see
the new data, and the next writer completes the remaining moves. Nothing is deleted: old entries
are archived under ``_replaced/<swap id>``.
"""

import re
import uuid
from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fairline.sources import files


@dataclass(frozen=True)
class SwapManager:
    """Manages atomic swaps for one directory. Assumes a single writer at a time."""

    spark: SparkSession
    folder: str

    def new_stage(self) -> str:
        """Return a unique, hidden staging path for the new entries of a swap."""
        return f"{self.folder}/_pending-{uuid.uuid4().hex}/new"

    def commit(
        self, staging_dir: str, swap_id: str, old_entries: Collection[str]
    ) -> None:
        """Replace ``old_entries``, given as relative paths, with the entries in ``staging_dir``."""
        swap_dir = staging_dir.removesuffix("/new")
        files.write_lines(self.spark, f"{swap_dir}/leaving", sorted(old_entries))
        files.rename(self.spark, swap_dir, f"{self.folder}/_committed/{swap_id}")
        self.complete()

    def complete(self) -> None:
        """Roll forward any committed swap by applying its remaining moves."""
        for swap_id in files.names(self.spark, f"{self.folder}/_committed"):
            swap_dir = f"{self.folder}/_committed/{swap_id}"
            for name in self._still_leaving(swap_dir):
                files.rename(
                    self.spark, f"{self.folder}/{name}", f"{swap_dir}/old/{name}"
                )
            for name in files.names(self.spark, f"{swap_dir}/new"):
                files.rename(
                    self.spark, f"{swap_dir}/new/{name}", f"{self.folder}/{name}"
                )
            files.rename(self.spark, swap_dir, f"{self.folder}/_replaced/{swap_id}")

    def has(self, swap_id: str) -> bool:
        """Return whether a swap with this ID was ever committed."""
        paths = (
            f"{self.folder}/{state}/{swap_id}" for state in ("_committed", "_replaced")
        )
        return any(files.exists(self.spark, path) for path in paths)

    def read(self, load: Callable[[str], DataFrame]) -> DataFrame:
        """Read the directory with ``load`` as if all committed swaps had completed."""
        df = load(self.folder)
        for swap_id in files.names(self.spark, f"{self.folder}/_committed"):
            swap_dir = f"{self.folder}/_committed/{swap_id}"
            if exclude_pattern := "|".join(
                map(re.escape, self._still_leaving(swap_dir))
            ):
                df = df.filter(
                    ~col("_metadata.file_path").rlike(f"/({exclude_pattern})(/|$)")
                )
            df = df.unionByName(load(f"{swap_dir}/new"))
        return df

    def _still_leaving(self, swap_dir: str) -> list[str]:
        old_entries = files.read_lines(self.spark, f"{swap_dir}/leaving")
        return [
            name
            for name in old_entries
            if not files.exists(self.spark, f"{swap_dir}/old/{name}")
        ]
