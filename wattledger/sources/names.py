"""Register a warehouse's tables and views in the Spark catalog so sessions can query them by name.

Stored tables are external Parquet tables whose partitions the writer syncs after each commit.
Staging and intermediate relations are SQL views over those tables. This module never deletes files.
"""

from __future__ import annotations

import re
from typing import TYPE_CHECKING

from pyspark.sql.types import StructType

from wattledger import catalog
from wattledger.catalog import Table
from wattledger.sources.days import NULL_DAY_PARTITION
from wattledger.sources.view_texts import VIEW_SQL_TEMPLATES

if TYPE_CHECKING:
    from wattledger.sources.warehouse import Snapshot, Warehouse

_VIEWS_KEY = "views"


def publish_view(tx: Snapshot, view: Table) -> None:
    """Mark a view for catalog registration from this commit onward, if the warehouse is named."""
    tx.marks.setdefault(_VIEWS_KEY, {})[view.name] = True


class CatalogSync:
    """The names `<prefix>_<layer>.<relation>`, such as `energy_marts.cleaner_windows`.

    The catalog follows a commit one table at a time, and drops outdated partitions just before it
    adds the new ones. Only `Warehouse.latest` shows all of a commit at the same instant.
    """

    def __init__(self, prefix: str) -> None:
        if not re.fullmatch(r"[a-z][a-z0-9_]*", prefix):
            raise ValueError(
                f"a name has only lower-case letters, digits and _, unlike {prefix!r}"
            )
        self.prefix = prefix
        self._is_claimed = False
        self._folders: dict[Table, list[str]] = {}
        self._created: set[Table] = set()

    def of(self, table: Table) -> str:
        """Return the fully qualified name of a table or view."""
        return f"{self.prefix}_{catalog.LAYER_OF[table]}.{table.name}"

    def claim(self, warehouse: Warehouse) -> None:
        """Create a namespace for each layer. Raises `ValueError` if one has a different owner."""
        for layer in () if self._is_claimed else catalog.LAYERS:
            namespace = f"{self.prefix}_{layer}"
            owner_comment = f"The {layer} layer of {warehouse.location}"
            warehouse.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {namespace} COMMENT {_quote_sql_string(owner_comment)}"
                f" LOCATION {_quote_sql_string(warehouse.resolve(f'_layers/{layer}'))}"
            )
            if (
                warehouse.spark.catalog.getDatabase(namespace).description
                != owner_comment
            ):
                raise ValueError(
                    f"{namespace} is in use; give the warehouse another name"
                )
        self._is_claimed = True

    def renew(self, snapshot: Snapshot) -> None:
        """Sync the catalog with the snapshot. The first call also performs crash recovery."""
        self.claim(snapshot.warehouse)
        for table in catalog.LAYER_OF:
            # A stream may materialize its own copy of a view; the name still resolves to the view.
            is_table = snapshot.has(table) and table not in VIEW_SQL_TEMPLATES
            if is_table or table.name in snapshot.marks.get(_VIEWS_KEY, ()):
                self._create(snapshot, table)
            if is_table and self._folders.get(table) != snapshot.entry(table).folders:
                self._set_partitions(snapshot, table)

    def _create(self, snapshot: Snapshot, table: Table) -> None:
        if table in self._created:
            return
        name = self.of(table)
        comment = f"COMMENT {_quote_sql_string(table.description)}"
        if table in VIEW_SQL_TEMPLATES:
            template = VIEW_SQL_TEMPLATES[table]
            sources = [
                relation
                for relation in catalog.LAYER_OF
                if relation.name in template.get_identifiers()
            ]
            for source in sources:
                self._create(snapshot, source)
            snapshot.spark.sql(
                f"CREATE OR REPLACE VIEW {name} ({_format_columns_ddl(table.schema, typed=False)}) {comment}"
                f" AS {template.substitute({source.name: self.of(source) for source in sources})}"
            )
        else:
            columns_ddl = _format_columns_ddl(
                StructType([*table.schema, *table.partitioning]), typed=True
            )
            snapshot.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {name} ({columns_ddl}) USING parquet"
                f" PARTITIONED BY ({', '.join(table.partitioning.names)}) {comment}"
                f" LOCATION {_quote_sql_string(snapshot.warehouse.resolve(table.name))}"
            )
        self._created.add(table)

    def _set_partitions(self, snapshot: Snapshot, table: Table) -> None:
        sql = snapshot.spark.sql
        name = self.of(table)
        folders = snapshot.entry(table).folders
        expected_partitions = {
            partition
            for folder in folders
            for partition in snapshot.partitions(table, folder)
        }
        registered_partitions = {
            partition for (partition,) in sql(f"SHOW PARTITIONS {name}").collect()
        }
        if stale_partitions := registered_partitions - expected_partitions:
            sql(
                f"ALTER TABLE {name} DROP {', '.join(map(_format_partition_spec, stale_partitions))}"
            )
        if missing_partitions := expected_partitions - registered_partitions:
            sql(
                f"ALTER TABLE {name} ADD {' '.join(map(_format_partition_spec, missing_partitions))}"
            )
        self._folders[table] = folders


def _format_columns_ddl(schema: StructType, typed: bool) -> str:
    return ", ".join(
        f"{field.name} {field.dataType.simpleString() if typed else ''}"
        f" COMMENT {_quote_sql_string(field.metadata['comment'])}"
        for field in schema
    )


def _format_partition_spec(folder: str) -> str:
    pairs = (segment.split("=") for segment in folder.split("/"))
    assignments = (
        f"{column} = {'NULL' if value == NULL_DAY_PARTITION else _quote_sql_string(value)}"
        for column, value in pairs
    )
    return f"PARTITION ({', '.join(assignments)})"


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
