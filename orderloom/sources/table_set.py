"""A set of tables under one root directory, overwritten as a unit.

A manifest in the root lists the tables and records whether the run completed. This keeps readers
from consuming the partial output of a failed run and tells a rerun which directories it manages.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Iterable, Mapping
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderloom.operators.tables import validate_table_name
from orderloom.session import run_concurrently
from orderloom.sources.files import Location, IncompleteWriteError, join_uri
from orderloom.sources.formats import StorageConfig, read_table, store

MANIFEST = "_manifest.json"
RETIRED = "_retired"

log = logging.getLogger(__name__)


def write_table_set(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    root: str,
    concurrent_writes: int = 8,
    storage: StorageConfig = StorageConfig(),
) -> dict[str, DataFrame]:
    """Write each table to `<root>/<name>` and return the stored tables by name.

    The save mode applies to the whole set. Tables from a previous run that are no longer defined
    are removed from the set and archived under `<root>/_retired`. Anything else in the root is
    untouched. To recover from a failure, rerun in overwrite mode.
    """
    tables, previous_names = dict(tables), _read_manifest(spark, root)["tables"]
    for name in [*tables, *previous_names]:
        validate_table_name(name)
    if not should_write(spark, tables, root, storage):
        return read_table_set(spark, root)

    def write(name: str) -> DataFrame:
        return store(tables[name], join_uri(root, name), storage)

    _write_manifest(
        spark,
        root,
        tables=list(dict.fromkeys([*previous_names, *tables])),
        complete=False,
    )
    stored_dfs = run_concurrently(spark, write, tables, concurrent_writes)
    _archive_tables(
        spark, root, [name for name in previous_names if name not in tables]
    )
    schemas = {name: df.schema.jsonValue() for name, df in tables.items()}
    _write_manifest(
        spark,
        root,
        tables=list(tables),
        complete=True,
        format=storage.file_format,
        schemas=schemas,
    )
    log.info("Stored %d tables in %s", len(tables), root)
    return dict(zip(tables, stored_dfs, strict=True))


def should_write(
    spark: SparkSession, names: Iterable[str], root: str, storage: StorageConfig
) -> bool:
    """Return whether the save mode allows the write, or raise if existing output conflicts."""
    if storage.mode == "overwrite":
        return True
    if not any(
        Location(spark, join_uri(root, name)).exists() for name in [MANIFEST, *names]
    ):
        return True
    if storage.mode == "error":
        raise FileExistsError(f"{root} has output already")
    if (
        storage.mode == "append"
        and _require_complete_manifest(spark, root)["format"] != storage.file_format
    ):
        raise ValueError(
            f"The tables in {root} are not stored as {storage.file_format}"
        )
    return storage.mode == "append"


def has_table_set(spark: SparkSession, root: str) -> bool:
    """Return whether `root` contains a table set, complete or not."""
    return bool(_read_manifest(spark, root)["tables"])


def read_table_set(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Return the latest run's tables by name, or raise if that run did not complete."""
    manifest = _require_complete_manifest(spark, root)
    storage = StorageConfig(manifest["format"])
    schemas = {
        name: StructType.fromJson(schema)
        for name, schema in manifest["schemas"].items()
    }

    def read(name: str) -> DataFrame:
        uri = join_uri(root, name)
        return read_table(
            spark, uri, storage.file_format, schemas.get(name), **storage.options
        )

    return {name: read(name) for name in manifest["tables"]}


def _require_complete_manifest(spark: SparkSession, root: str) -> dict:
    if not (manifest := _read_manifest(spark, root))["complete"]:
        raise IncompleteWriteError(f"No finished run in {root}; run the job again")
    return manifest


def _read_manifest(spark: SparkSession, root: str) -> dict:
    text = Location(spark, join_uri(root, MANIFEST)).read_text()
    defaults = {"tables": [], "complete": False, "format": "parquet", "schemas": {}}
    return defaults | json.loads(text or "{}")


def _write_manifest(spark: SparkSession, root: str, **manifest: object) -> None:
    Location(spark, join_uri(root, MANIFEST)).write_text(json.dumps(manifest, indent=2))


def _archive_tables(spark: SparkSession, root: str, names: Iterable[str]) -> None:
    archive_uri = join_uri(
        root, RETIRED, f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S.%fZ}"
    )
    for name in names:
        table_dir = Location(spark, join_uri(root, name))
        if table_dir.exists():
            table_dir.move_to(Location(spark, join_uri(archive_uri, name)))
            log.warning(
                "Table %s is no longer defined and is now kept in %s", name, archive_uri
            )
