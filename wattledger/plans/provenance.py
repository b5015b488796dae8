"""Record the provenance of each source table, and trace each relation's lineage to its sources."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import astuple
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattledger.catalog import DATASETS, FUEL_FACTORS, Table
from wattledger.operators.keyed import anti_join_on_key
from wattledger.plans.load import land
from wattledger.plans.relations import get_source_tables
from wattledger.runtime.frames import create_small_dataframe, union_with_labels
from wattledger.runtime.threads import run_concurrently
from wattledger.sources.datasets import Dataset
from wattledger.sources.warehouse import Snapshot, Transaction, Warehouse


def describe_sources(tx: Transaction, datasets: Mapping[Table, Dataset]) -> None:
    """Upsert dataset metadata for source tables, replacing earlier entries with the same address."""
    rows = [(table.name, *astuple(dataset)) for table, dataset in datasets.items()]
    updates_df = create_small_dataframe(tx.spark, rows, DATASETS.schema)
    tx.replace(
        DATASETS,
        anti_join_on_key(tx.read(DATASETS), updates_df, DATASETS.key).union(updates_df),
    )


def land_datasets(
    warehouse: Warehouse, datasets: Mapping[Table, tuple[Dataset, DataFrame]]
) -> None:
    """Load each table's rows together with their dataset metadata. The load is idempotent."""
    with warehouse.transaction() as tx:
        describe_sources(
            tx, {table: dataset for table, (dataset, _) in datasets.items()}
        )

        def load_table(table: Table, df: DataFrame) -> None:
            if table == FUEL_FACTORS:
                tx.replace(table, df)
            else:
                land(tx, table, df, bulk=True)

        run_concurrently(
            tx.spark, *(partial(load_table, t, df) for t, (_, df) in datasets.items())
        )


def get_relation_provenance(
    snapshot: Snapshot, relations: Iterable[Table]
) -> DataFrame:
    """Return one row per relation and upstream dataset, with the source's row count and time range.

    `only_measured` is true if all of the relation's sources are measured. A source without
    dataset metadata has nulls in those columns, and does not count as measured.
    """
    lineage = [
        (table, source) for table in relations for source in get_source_tables(table)
    ]
    lineage_edges = [(table.name, source.name) for table, source in lineage]
    lineage_edges = create_small_dataframe(
        snapshot.spark, lineage_edges, "relation string, source_table string"
    )
    source_summaries = {
        source.name: _summarize_source(snapshot, source)
        for source in {s for _, s in lineage}
    }
    is_measured = F.col("data_kind").eqNullSafe("measured")
    return (
        lineage_edges.join(snapshot.read(DATASETS), "source_table", "left")
        .join(union_with_labels("source_table", source_summaries), "source_table")
        .select(
            "relation",
            *DATASETS.columns,
            "source_rows",
            "first_hour_utc",
            "last_hour_utc",
        )
        .withColumn(
            "only_measured",
            F.bool_and(is_measured).over(Window.partitionBy("relation")),
        )
    )


def _summarize_source(snapshot: Snapshot, source: Table) -> DataFrame:
    hour_expr = source.dated_by or "CAST(NULL AS TIMESTAMP_NTZ)"
    return snapshot.read(source).selectExpr(
        "count(*) AS source_rows",
        f"min({hour_expr}) AS first_hour_utc",
        f"max({hour_expr}) AS last_hour_utc",
    )
