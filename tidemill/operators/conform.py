"""Enforce a table schema's data types and nullability constraints."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, FractionalType, StructField, VariantType

from tidemill.functions.times import parse_iso_timestamp
from tidemill.functions.variants import Json
from tidemill.operators.selection import compute_once
from tidemill.schemas import (
    BIGINT,
    BOOLEAN,
    DOUBLE,
    QUARANTINED_ROW_SCHEMA,
    STRING,
    TIMESTAMP,
    TableSpec,
)

FROM_JSON = {
    STRING: Json.string,
    DOUBLE: Json.number,
    BIGINT: Json.whole_number,
    BOOLEAN: Json.boolean,
    TIMESTAMP: Json.instant,
}


def conform(df: DataFrame, fields: Iterable[StructField]) -> DataFrame:
    """Cast columns to the types in ``fields`` and list the invalid ones in ``bad_columns``.

    A column is invalid if its cast fails, or if it is required but null. Names are comma-separated
    and appended to any from an earlier call, so valid rows have an empty string. Variant columns
    must have the matching JSON type. Missing columns are treated as null, and undeclared columns
    pass through.
    """
    source_types = {field.name: field.dataType for field in df.schema}
    casts, presence_flags = {}, {}
    violations = (
        [F.nullif("bad_columns", F.lit(""))] if "bad_columns" in source_types else []
    )
    for field in fields:
        name = field.name
        source_type = source_types.get(field.name)
        if source_type is None:
            casts[name] = F.lit(None).cast(field.dataType)
        elif source_type != field.dataType:
            casts[name] = _convert(name, source_type, field.dataType)

        if not field.nullable:
            violations.append(F.when(F.isnull(name), name))
        elif source_type not in (None, field.dataType):
            is_json = isinstance(source_type, VariantType)
            presence_flags[f"_had_{name}"] = (
                Json(name).is_given() if is_json else F.isnotnull(name)
            )
            violations.append(
                F.expr(f"if(`_had_{name}` AND `{name}` IS NULL, '{name}', NULL)")
            )
    typed_df = df.withColumns(casts | presence_flags)
    return compute_once(typed_df, "bad_columns", F.concat_ws(",", *violations)).drop(
        *presence_flags
    )


def select_accepted_rows(conformed_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the rows that passed schema validation, projected to the table's columns."""
    return conformed_df.filter(F.col("bad_columns") == "").select(*spec.columns)


def select_rejected_rows(conformed_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the rows that failed schema validation, with their ``message_id`` and ``raw_json``."""
    return (
        conformed_df.filter(F.col("bad_columns") != "")
        .withColumn("target_table", F.lit(spec.name))
        .select(*QUARANTINED_ROW_SCHEMA.fieldNames())
    )


def _convert(name: str, source_type: DataType, target_type: DataType) -> Column:
    if isinstance(source_type, VariantType) and target_type in FROM_JSON:
        return FROM_JSON[target_type](Json(name))
    value = F.col(name)
    if target_type == TIMESTAMP:
        return parse_iso_timestamp(value.cast("string"))
    if target_type == BIGINT and isinstance(source_type, FractionalType):
        return F.when(value % 1 == 0, value.try_cast(target_type))
    return value.try_cast(target_type)
