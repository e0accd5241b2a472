"""Filtering and projection helpers shared by most operators."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tidemill.functions.times import as_utc, instant
from tidemill.schemas import DAY_COLUMN

_SMALL_BATCH_BYTES = 24 << 20


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as empty."""
    return spark.range(1).select(F.inline(F.lit(None).cast(ArrayType(schema)))).limit(0)


def filter_event_types(df: DataFrame, *event_types: str) -> DataFrame:
    """Keep rows with one of the given event types."""
    return df.filter(F.col("event_type").isin(*event_types))


def filter_not_null(df: DataFrame, *col_names: str) -> DataFrame:
    """Keep rows with no nulls in ``col_names``. Unlike ``dropna``, it allows predicate pushdown."""
    return df.filter(" AND ".join(f"`{name}` IS NOT NULL" for name in col_names))


def filter_since(
    df: DataFrame, time_col: str, bound: datetime | None, inclusive: bool = True
) -> DataFrame:
    """Keep rows from ``bound`` onward, or all rows if it is None. There is no upper bound.

    If ``df`` has a day partition column, it must be derived from ``time_col``. The bound is then
    applied to both, since a filter on the timestamp alone would not enable partition pruning.
    """
    if bound is None:
        return df
    predicate = (
        F.col(time_col) >= instant(bound)
        if inclusive
        else F.col(time_col) > instant(bound)
    )
    if DAY_COLUMN in df.columns:
        predicate &= F.col(DAY_COLUMN) >= F.to_date(
            F.lit(as_utc(bound).date().isoformat())
        )
    return df.filter(predicate)


def filter_lookback(
    df: DataFrame, time_col: str, as_of: datetime, lookback: timedelta
) -> DataFrame:
    """Keep rows strictly after ``as_of - lookback``, including future-dated rows."""
    return filter_since(df, time_col, as_utc(as_of) - lookback, inclusive=False)


def compute_once(df: DataFrame, col_name: str, expr: Column) -> DataFrame:
    """Add or replace an expensive column, using a generator that yields a single row.

    This has two advantages over a projection. The optimizer cannot inline the expression into
    downstream filters on the column. Codegen also starts a new method here: a long chain of JSON
    expressions in one method exceeds the JVM's JIT size limit and runs several times slower.
    """
    return df.withColumn(col_name, F.explode(F.array(expr)))


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate without running a job. It is very large if unknown."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small batch across all cores before expensive per-row work.

    The check uses size, not partition count: a small file is one row group, however it is split.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if estimate_size_bytes(df) <= _SMALL_BATCH_BYTES
        else df
    )


def flatten_struct(df: DataFrame, struct_col: str) -> DataFrame:
    """Select the fields of ``struct_col``, then the other columns, which win on name collisions.

    Packing a caller's columns into one struct isolates them from an operator's temporary columns.
    """
    other_cols = [column for column in df.columns if column != struct_col]
    used_names = {column.lower() for column in other_cols}
    fields = [
        field
        for field in df.schema[struct_col].dataType.names
        if field.lower() not in used_names
    ]
    return df.select(
        *(F.col(struct_col)[field].alias(field) for field in fields), *other_cols
    )
