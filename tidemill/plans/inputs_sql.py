"""Shared DuckDB SQL fragments and expression builders."""

AS_OF_TIMESTAMP = "TIMESTAMPTZ '2024-01-31 12:00:30+00'"
EVENT_TYPES_SQL = "('iot_reading', 'app_log', 'transaction')"
IS_SEVERE = "severity IN ('HIGH', 'CRITICAL')"


def day(timestamp: str) -> str:
    """Return SQL for the UTC date of a timestamp."""
    return f"timezone('UTC', {timestamp})::DATE"


def hour(timestamp: str) -> str:
    """Return SQL that truncates a timestamp to the UTC hour."""
    return f"timezone('UTC', date_trunc('hour', timezone('UTC', {timestamp})))"


def rounded_divide(dividend: str, divisor: str, places: int = 2) -> str:
    """Return SQL that divides two integers, rounding half away from zero."""
    scale_factor = 10**places
    scaled_quotient = f"(2 * abs({dividend})::HUGEINT * {scale_factor} + {divisor}) // (2 * nullif({divisor}, 0))"
    return f"(sign({dividend}) * ({scaled_quotient}))::DOUBLE / {scale_factor}"


def decimal_aggregate(aggregate: str, column: str, places: int = 2) -> str:
    """Return SQL for a column's sum, avg, min or max, computed in exact decimal, then rounded."""
    scaled_value = f"({column}::VARCHAR::DECIMAL(28, 9) * 1000000000)::HUGEINT"
    if aggregate == "avg":
        return rounded_divide(
            f"sum({scaled_value})", f"(1000000000::HUGEINT * count({column}))", places
        )
    return rounded_divide(f"{aggregate}({scaled_value})", "1000000000::HUGEINT", places)


def json_field_type(path: str, document: str = "doc") -> str:
    """Return SQL for a field's JSON type, or ABSENT if the field is missing."""
    return f"coalesce(json_type({document}, '$.{path}'), 'ABSENT')"


def text(path: str, document: str = "doc") -> str:
    """Return SQL that extracts a JSON string field, yielding NULL for any other type."""
    return f"(CASE WHEN {json_field_type(path, document)} = 'VARCHAR' THEN {document} ->> '$.{path}' END)"


def number(path: str) -> str:
    """Return SQL that extracts a JSON number field as DOUBLE, yielding NULL for any other type."""
    is_number = f"{json_field_type(path)} IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    return f"(CASE WHEN {is_number} THEN TRY_CAST(doc ->> '$.{path}' AS DOUBLE) END)"


def parse_iso_timestamp(value: str) -> str:
    """Return SQL that parses an ISO-8601 string as TIMESTAMPTZ."""
    pattern = r"\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?"
    return rf"""TRY_CAST(CASE
        WHEN regexp_full_match({value}, '{pattern}') THEN {value} || 'Z'
        WHEN regexp_full_match({value}, '{pattern}(Z|[+-]\d\d:\d\d)') THEN {value}
    END AS TIMESTAMPTZ)"""


def parse_json_object(value: str) -> str:
    """Return SQL that parses a string as JSON, yielding NULL unless it is an object."""
    return f"(CASE WHEN json_type(TRY_CAST({value} AS JSON)) = 'OBJECT' THEN {value}::JSON END)"


def build_error_list(checks: list[tuple[str, str, str]]) -> str:
    """Return SQL for a JSON array of errors from ``(event_type, pass_condition, error)`` checks."""
    error_exprs = ", ".join(
        f"""CASE WHEN event_type = '{event_type}' AND ({pass_condition}) IS NOT TRUE THEN '"{error}"' END"""
        for event_type, pass_condition, error in checks
    )
    return f"'[' || concat_ws(', ', {error_exprs}) || ']'"
