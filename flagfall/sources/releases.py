"""A versioned star schema with atomic releases and snapshot isolation for readers.

Each load writes a self-contained star schema, the facts for its months plus all five dimensions, to a new immutable
directory. A release is a small manifest that maps each month to a load. Readers use a single manifest, so they see
either all of a load or none of it, and a failed load is never referenced.

    root/loads/load-<random>/fact_trips, dim_date, ...
    root/releases/00000001/manifest.json

A release is committed by one directory rename, so the root must be on a file system with atomic renames, such as
HDFS or a POSIX mount. This module never deletes data, so readers can keep using an old release.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, replace
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from flagfall.operators.rowsets import union_all
from flagfall.sources.layers import Gold
from flagfall.sources.storage import Location, OwnedFolder, PathLike
from flagfall.sources.tables import Table


class PublishConflict(RuntimeError):
    """A concurrent load published one of this load's months after it began. Rerun the load to guarantee ordering."""


@dataclass(frozen=True)
class Release:
    """A release manifest. ``holders`` maps months to loads in commit order; ``newest`` is the last committed load."""

    number: int
    holders: dict[str | None, str]
    newest: str | None


@dataclass(frozen=True)
class StagedLoad:
    """An unpublished star schema for ``months``. ``base`` is the release that was current when the load began."""

    gold: Gold
    months: Sequence[str | None]
    base: Release

    @property
    def name(self) -> str:
        return self.gold.root.name


class ReleasedGold:
    """Reads and publishes gold releases under ``root``."""

    def __init__(self, spark: SparkSession, root: PathLike):
        self.spark = spark
        self.root = Location(spark, root)

    def release(self, number: int | None = None) -> Release:
        """Return a release by number, defaulting to the current one. Release 0 is the empty initial state."""
        if number is None:
            number = max(
                (
                    int(release_dir.name)
                    for release_dir in (self.root / "releases").children()
                ),
                default=0,
            )
        if number == 0:
            return Release(0, {}, None)
        manifest = (self._folder(number) / "manifest.json").read_json()
        return Release(number, dict(manifest["holders"]), manifest["newest"])

    def read(self, number: int | None = None) -> dict[str, DataFrame]:
        """Read the six tables of a release, keyed by name. Later releases don't affect the snapshot.

        Dimensions are merged across the loads in the release, taking each key from the latest load that contains it.
        """
        release = self.release(number)
        if release.newest is None:
            raise LookupError(f"nothing has been published under {self.root}")
        months_by_load = defaultdict(list)
        for month, load in release.holders.items():
            months_by_load[load].append(month)
        gold_by_load = {
            load: Gold(self.spark, self.root / "loads" / load)
            for load in [*months_by_load, release.newest]
        }
        facts_df = union_all(
            gold.fact_trips.read(months_by_load[load])
            for load, gold in gold_by_load.items()
        )
        return {
            name: (
                facts_df
                if name == "fact_trips"
                else _get_latest_members(
                    [gold.tables[name] for gold in gold_by_load.values()]
                )
            )
            for name in gold_by_load[release.newest].tables
        }

    def begin(self, months: Sequence[str | None]) -> StagedLoad:
        """Start a load that will replace ``months``. Write its ``gold`` tables, then :meth:`commit` it."""
        return StagedLoad(
            Gold(self.spark, self.root / "loads" / f"load-{uuid4().hex}"),
            list(months),
            self.release(),
        )

    def commit(self, load: StagedLoad) -> Release:
        """Publish a load on top of the current release, failing if a concurrent commit changed any of its months."""
        missing_tables = [
            name
            for name, table in load.gold.tables.items()
            if not table.location.exists()
        ]
        if missing_tables:
            raise ValueError(f"{load.name} lacks {missing_tables}")
        while True:
            current = self.release()
            if load.name == current.newest or load.name in current.holders.values():
                return current
            conflicts = [
                month
                for month in load.months
                if current.holders.get(month) != load.base.holders.get(month)
            ]
            if conflicts:
                raise PublishConflict(
                    f"{conflicts} changed after release {load.base.number}"
                )
            unchanged = {
                month: load_name
                for month, load_name in current.holders.items()
                if month not in load.months
            }
            # Optimistic commit: the next iteration checks whether this attempt succeeded.
            self._offer(
                Release(
                    current.number + 1,
                    unchanged | dict.fromkeys(load.months, load.name),
                    load.name,
                )
            )

    def roll_back(self, number: int) -> Release:
        """Republish the contents of an earlier release under a new release number."""
        restored = replace(self.release(number), number=self.release().number + 1)
        if restored.newest is None:
            raise LookupError("release 0 has no tables to go back to")
        self._offer(restored)
        if self.release(restored.number) != restored:
            raise PublishConflict(f"a load became release {restored.number} meanwhile")
        return restored

    def _offer(self, release: Release) -> None:
        """Try to commit by atomic rename. The first writer wins; later renames fail or become ignored subdirectories."""
        staging_dir = OwnedFolder(self.root / "drafts", "release")
        (staging_dir / "manifest.json").write_json(
            {"holders": list(release.holders.items()), "newest": release.newest}
        )
        release_dir = self._folder(release.number)
        if not staging_dir.try_move(release_dir) and not release_dir.exists():
            raise OSError(f"could not publish {release_dir}")

    def _folder(self, number: int) -> Location:
        return self.root / "releases" / f"{number:08d}"


def _get_latest_members(versions: Sequence[Table]) -> DataFrame:
    """Return the rows for each dimension key from the latest table version that contains it."""
    members_df = union_all(
        table.read().withColumn("_edition", lit(index))
        for index, table in enumerate(versions)
    )
    latest_version = F.max("_edition").over(Window.partitionBy(members_df.columns[0]))
    return (
        members_df.withColumn("_latest", latest_version)
        .filter("_edition = _latest")
        .drop("_edition", "_latest")
    )
