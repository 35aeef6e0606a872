"""Publish tables to a Spark catalog database, where reports and SQL tools query them by name."""

import hashlib
import re
from collections.abc import Mapping
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from salesweave.errors import NotPublishedError, NoWarehouseError, ParameterError
from salesweave.operators.concurrency import run_concurrently
from salesweave.sources import folders
from salesweave.sources.journal import Journal
from salesweave.sources.lake import Lake

DEFAULT_DATABASE = "salesweave"


def catalog_name_for_path(path: str) -> str:
    """Hash ``path`` into a unique catalog identifier that is stable across applications."""
    return f"salesweave_{hashlib.sha256(path.encode()).hexdigest()[:16]}"


def location_clause(path: str) -> str:
    """Build a SQL ``LOCATION`` clause with ``path`` as an escaped string literal."""
    escaped = path.replace("\\", "\\\\").replace("'", "\\'")
    return f"LOCATION '{escaped}'"


class Frozen(NamedTuple):
    """A table snapshot: an immutable Parquet directory and the DDL of its published columns."""

    folder: str
    columns: str

    @classmethod
    def of(cls, path: str, df: DataFrame) -> "Frozen":
        """Create a snapshot that points to ``path`` and uses the schema of ``df``."""
        columns = ", ".join(f"`{name}` {dtype}" for name, dtype in df.dtypes)
        return cls(folders.qualify_path(df.sparkSession, path), columns)


class Release(NamedTuple):
    """A set of tables published together, with the number of the release it superseded."""

    number: int
    previous: int | None
    tables: dict[str, Frozen]


class Warehouse:
    """Published tables, updated together in versioned releases.

    Each release is written to its own directories and activated only once complete, so readers see
    the previous release until then. A journal in ``folder`` is the source of truth for the active
    release. The catalog is synced to it, and an application without a metastore registers each
    table on first use.
    """

    def __init__(
        self, spark: SparkSession, folder: str, database: str | None = None
    ) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.database = _validate_identifier(database or DEFAULT_DATABASE)
        self._journal = Journal(spark, f"{self.folder}/served")

    @classmethod
    def of(cls, lake: Lake, database: str | None = None) -> "Warehouse":
        """Return the warehouse for ``lake``. A scratch lake defaults to a unique database name."""
        scratch_database = catalog_name_for_path(lake.root) if lake.is_scratch else None
        return cls(lake.spark, lake.path("warehouse"), database or scratch_database)

    def full_name(self, name: str) -> str:
        """Return the database-qualified name of a published table."""
        return f"{self.database}.{_validate_identifier(name)}"

    def served(self) -> Release | None:
        """Return the active release, or None if nothing has been published."""
        entry = self._journal.latest()
        return entry and _parse_release(entry)

    def releases(self) -> dict[int, Release]:
        """Return all published releases, keyed by release number."""
        return {
            entry["number"]: _parse_release(entry)
            for entry in self._journal.newest_first()
        }

    def has(self, name: str) -> bool:
        """Return whether the active release contains the table ``name``."""
        active = self.served()
        return active is not None and name in active.tables

    def table(self, name: str) -> DataFrame:
        """Read a published table, registering it in the catalog if needed."""
        full_name = self.full_name(name)
        active = self.served()
        message = (
            f"{name} is not published in the warehouse {self.database} at {self.folder}"
        )
        if active is None:
            raise NoWarehouseError(
                f"{message}, and neither is any other table; publish first"
            )
        if name not in active.tables or not folders.exists(
            self.spark, active.tables[name].folder
        ):
            raise NotPublishedError(f"{message}; publish it first")
        self._register(name, active.tables[name])
        return self.spark.table(full_name)

    def publish(self, name: str, df: DataFrame) -> None:
        """Publish ``df`` as the table ``name``, replacing any existing version."""
        self.release({name: df})

    def release(self, changes: Mapping[str, DataFrame | Frozen | None]) -> Release:
        """Replace several tables in one release and remove those mapped to None.

        Tables not in ``changes`` are carried over. DataFrames are written to a new directory, and
        ``Frozen`` snapshots are published in place.
        """
        release_dir = f"{self.folder}/release-{uuid4().hex}"

        def write_snapshot(name: str) -> Frozen | None:
            if not isinstance(source := changes[name], DataFrame):
                return source
            source.write.parquet(f"{release_dir}/{name}")
            return Frozen.of(f"{release_dir}/{name}", source)

        snapshots = run_concurrently(
            self.spark, write_snapshot, list(map(_validate_identifier, changes))
        )
        previous = self.served()
        tables = (previous.tables if previous else {}) | snapshots
        release_tables = {name: table for name, table in tables.items() if table}
        release_number = max(self.releases(), default=0) + 1
        return self._serve(
            Release(release_number, previous and previous.number, release_tables)
        )

    def roll_back(self) -> Release:
        """Roll back to the previous release. No table data is read or written."""
        active = self.served()
        if active is None or active.previous is None:
            raise NotPublishedError(
                f"the warehouse {self.database} has no earlier release"
            )
        return self._serve(self.releases()[active.previous])

    def _serve(self, release: Release) -> Release:
        previous = self.served()
        self._journal.add(release._asdict())
        for name in previous.tables.keys() - release.tables.keys() if previous else ():
            self._unregister(name)
        for name, table in release.tables.items():
            self._register(name, table)
        return release

    def _register(self, name: str, table: Frozen) -> None:
        """Create or update the catalog entry for ``table``.

        The table comment stores hashes of the registered schema and location to detect changes.
        """
        catalog = self.spark.catalog
        sql = self.spark.sql
        full_name = self.full_name(name)
        schema_hash = catalog_name_for_path(table.columns)
        path_hash = catalog_name_for_path(table.folder)
        location = location_clause(table.folder)
        comment = f"'{schema_hash} {path_hash}'"
        if catalog.tableExists(full_name):
            existing_comment = catalog.getTable(full_name).description or ""
            if schema_hash in existing_comment:
                if path_hash not in existing_comment:
                    sql(f"ALTER TABLE {full_name} SET {location}")
                    sql(
                        f"ALTER TABLE {full_name} SET TBLPROPERTIES (comment = {comment})"
                    )
                catalog.refreshTable(full_name)
                return
            self._unregister(name)
        sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} {location_clause(self.folder)}"
        )
        definition = f"({table.columns}) USING parquet {location} COMMENT {comment}"
        sql(f"CREATE TABLE {full_name} {definition}")

    def _unregister(self, name: str) -> None:
        """Drop a table only if it is external, since dropping a managed table deletes its files."""
        catalog = self.spark.catalog
        full_name = self.full_name(name)
        if catalog.tableExists(full_name):
            if catalog.getTable(full_name).tableType != "EXTERNAL":
                raise ParameterError(
                    f"{full_name} is someone else's; choose another database"
                )
            self.spark.sql(f"DROP TABLE {full_name}")


def _parse_release(entry: dict) -> Release:
    tables = {name: Frozen(*table) for name, table in entry["tables"].items()}
    return Release(entry["number"], entry["previous"], tables)


def _validate_identifier(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", name):
        raise ParameterError(f"{name!r} cannot name a table or database")
    return name
