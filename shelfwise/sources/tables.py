"""Parquet table readers.

Each table is read with its declared schema, so columns bind by name, only
the columns a plan uses are scanned, and filters reach the Parquet reader.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shelfwise.schema import RAW_TABLES


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` under ``tables_dir`` (a ``.parquet`` file or folder)."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read raw table ``name`` with its declared schema, binding columns by name."""
    return spark.read.schema(RAW_TABLES[name]).parquet(table_path(tables_dir, name))


@dataclass(frozen=True)
class RawTables:
    """The raw retail tables as they land, before any cleaning."""

    customers: DataFrame
    products: DataFrame
    stores: DataFrame
    sales: DataFrame

    def clean(self) -> "CleanTables":
        from shelfwise.operators.cleaning import (
            clean_products,
            clean_transactions,
            normalize_customers,
            normalize_stores,
        )

        return CleanTables(
            customers=normalize_customers(self.customers),
            products=clean_products(self.products),
            stores=normalize_stores(self.stores),
            sales=clean_transactions(self.sales),
        )


@dataclass(frozen=True)
class CleanTables:
    """The four cleaned tables every report reads."""

    customers: DataFrame
    products: DataFrame
    stores: DataFrame
    sales: DataFrame


def read_raw_tables(spark: SparkSession, tables_dir: str) -> RawTables:
    """Read the four star-schema tables from ``tables_dir``."""
    return RawTables(
        customers=read_table(spark, tables_dir, "customers"),
        products=read_table(spark, tables_dir, "products"),
        stores=read_table(spark, tables_dir, "stores"),
        sales=read_table(spark, tables_dir, "sales_transactions"),
    )
