"""Create the warehouse and profile its tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfledger.operators.keyed import union_all
from shelfledger.schemas import (
    CUSTOMERS,
    DATES,
    PRICES,
    PRODUCTS,
    REVIEWS,
    SELLERS,
    WAREHOUSE_TABLES,
    TableSpec,
)
from shelfledger.session import run_concurrently, num_partitions_for_rows
from shelfledger.sources.dataset import Dataset
from shelfledger.storage.scratch import (
    materialize,
    materialize_result,
    resolve_output_folder,
)
from shelfledger.storage.warehouse import Warehouse

# The expression summed over each table to reconcile two copies of it.
CONTROL_TOTAL_EXPRESSIONS = {
    PRODUCTS.name: "category_id",
    SELLERS.name: "store_id",
    CUSTOMERS.name: "char_length(name)",
    DATES.name: "day_of_week",
    PRICES.name: "stock_qty",
    REVIEWS.name: "thank_count",
}


def open_warehouse(
    data: Dataset,
    folder: str | None,
    specs: Sequence[TableSpec] = WAREHOUSE_TABLES,
    *,
    copy: bool = False,
) -> Warehouse:
    """Open the warehouse in ``folder`` or a new shared folder, ensuring the given tables and the reject table exist.

    A missing table is seeded from the dataset's stored table if there is one, and created empty otherwise.
    """
    warehouse = Warehouse(
        data.spark, resolve_output_folder(data.spark, folder, "warehouse").uri
    )

    def create_table(spec: TableSpec) -> None:
        seed_location = data.stored_location(spec)
        warehouse.table(spec).create(
            seed_location if seed_location.exists() else None, copy=copy
        )

    run_concurrently(
        data.spark,
        warehouse.rejects.create,
        *(partial(create_table, spec) for spec in specs),
    )
    return warehouse


def create_warehouse_tables(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Create any of the six tables that are missing, copy in the stored rows, and profile each column.

    Every load begins by creating missing tables, so the profile reflects their state after a second creation pass.
    """
    data = Dataset(spark, data_dir)
    folder = open_warehouse(data, warehouse_dir, copy=True).root.uri
    return describe_columns(open_warehouse(data, folder, copy=True))


def describe_columns(warehouse: Warehouse) -> DataFrame:
    """Return the position, type, key flag and null count of every warehouse column, scanning each table once."""

    def describe_table(spec: TableSpec) -> DataFrame:
        table = warehouse.table(spec)
        version, df = table.version(), table.read()
        stack_args = ", ".join(
            f"'{name}', {position}, '{data_type.removesuffix('_ntz')}', {name in version.key}, "
            f"count(*), count_if({name} IS NULL)"
            for position, (name, data_type) in enumerate(
                version.column_types.items(), start=1
            )
        )
        aliases = "column_name, position, data_type, is_key, table_rows, null_rows"
        return df.selectExpr(
            f"'{spec.name}' AS table_name",
            f"stack({len(df.columns)}, {stack_args}) AS ({aliases})",
        )

    return union_all(map(describe_table, WAREHOUSE_TABLES))


def compute_control_totals(
    tables: Mapping[TableSpec, DataFrame],
    expected_rows: Mapping[TableSpec, int] | None = None,
) -> DataFrame:
    """Compute per-table control totals to detect missing, duplicated or modified rows.

    Keyed tables are first materialized as three numeric columns, so the tasks that merge their versions hold no
    per-id aggregation state. They are then repartitioned by id for the distinct count, with the number of partitions
    based on the row count. ``expected_rows`` avoids a scan to get that count and does not affect the totals.
    """
    spark = next(iter(tables.values())).sparkSession

    def compute_table_totals(spec: TableSpec) -> DataFrame:
        null_count_expr = " + ".join(f"int({name} IS NULL)" for name in spec.columns)
        control_expr = f"CAST({CONTROL_TOTAL_EXPRESSIONS[spec.name]} AS DECIMAL(38, 0))"
        df = (
            tables[spec]
            .selectExpr(spec.columns[0], null_count_expr, control_expr)
            .toDF("id", "nulls", "control")
        )
        if spec.key:
            df = materialize(df)
            row_count = (expected_rows or {}).get(spec) or df.count()
            df = df.repartition(num_partitions_for_rows(spark, row_count), "id")
        return df.selectExpr(
            f"'{spec.name}' AS table_name",
            "count(*) AS table_rows",
            "count(DISTINCT id) AS distinct_ids",
            "coalesce(sum(nulls), 0) AS null_cells",
            "coalesce(sum(control), 0) AS control_total",
        )

    jobs = [partial(compute_table_totals, spec) for spec in tables]
    return materialize_result(spark, lambda: union_all(run_concurrently(spark, *jobs)))
