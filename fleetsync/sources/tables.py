"""Typed reads of the Parquet tables the jobs work on.

Every table is read with its declared schema. A missing or mistyped column
fails the read at once, instead of turning into NULLs further down the plan.
Only the declared columns are selected, so Parquet column pruning and filter
pushdown work from the first operator on.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fleetsync.schemas import TABLE_SCHEMAS


class SchemaMismatchError(ValueError):
    """A table lacks a declared column or stores it with another type."""


def read_table(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """Read Parquet at ``path`` and check it against ``schema`` (DDL or StructType)."""
    declared = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    found = {f.name: f.dataType for f in spark.read.parquet(path).schema.fields}
    missing = [f.name for f in declared.fields if f.name not in found]
    mistyped = [
        f"{f.name}: declared {f.dataType.simpleString()}, found {found[f.name].simpleString()}"
        for f in declared.fields
        if f.name in found and found[f.name] != f.dataType
    ]
    if missing or mistyped:
        problems = [f"missing column {name}" for name in missing] + mistyped
        raise SchemaMismatchError(f"{path}: " + "; ".join(problems))
    return spark.read.schema(declared).parquet(path)


def table_path(base: str, name: str) -> str:
    """Location of a named table under a folder of Parquet tables."""
    return f"{base.rstrip('/')}/{name}.parquet"


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one of the known tables under ``base`` with its declared schema."""
    return read_table(spark, table_path(base, name), TABLE_SCHEMAS[name])


@dataclass(frozen=True)
class Registry:
    """The eight registry tables the roster is built from."""

    vehicle: DataFrame
    brand: DataFrame
    model: DataFrame
    modality: DataFrame
    body_type: DataFrame
    group: DataFrame
    status_history: DataFrame
    status: DataFrame


def load_registry(spark: SparkSession, base: str) -> Registry:
    """Read the registry tables under ``base``."""
    return Registry(
        vehicle=table(spark, base, "fleet_vehicle"),
        brand=table(spark, base, "fleet_brand"),
        model=table(spark, base, "fleet_model"),
        modality=table(spark, base, "fleet_modality"),
        body_type=table(spark, base, "fleet_body_type"),
        group=table(spark, base, "fleet_group"),
        status_history=table(spark, base, "status_history"),
        status=table(spark, base, "fleet_status"),
    )
