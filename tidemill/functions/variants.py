"""Strictly typed accessors for JSON stored in variant columns.

Variants distinguish a missing key (SQL null) from a JSON null, which the rules depend on. Spark's
own casts are lenient and would coerce ``"12"`` or ``true`` to numbers, so the typed accessors
check the JSON type first and return null on a mismatch.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemill.functions.times import parse_iso_timestamp


def parse_with_sentinel(text: Column) -> Column:
    """Parse ``text`` wrapped in a two-element JSON array, with its hash as a trailing sentinel.

    Spark's parser ignores anything after the first value. The array forces it to keep parsing:
    the text is exactly one JSON value if and only if :func:`has_valid_sentinel` is true.
    """
    sentinel = F.xxhash64(text).cast("string")
    return F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), sentinel, F.lit("]"))
    )


def has_valid_sentinel(parsed: Json, text: Column) -> Column:
    """Check whether the second element of a :func:`parse_with_sentinel` result is the sentinel."""
    return F.equal_null(parsed[1].cast("BIGINT"), F.xxhash64(text))


@dataclass(frozen=True)
class Json:
    """Accessor for a value in a variant column, e.g. ``Json("event")["payload"]["level"].string()``.

    The value is absent if any key in its path is missing, or a parent is not an object or array.
    """

    column: str
    keys: tuple[str | int, ...] = ()

    def __getitem__(self, key: str | int) -> Json:
        if set(str(key)) & set("\"'\\"):
            raise ValueError(
                f"a JSON key with a quote or a backslash cannot be addressed: {key}"
            )
        return Json(self.column, (*self.keys, key))

    def variant(self) -> Column:
        """Return the raw variant, or SQL null if the value is absent."""
        return F.expr(self._sql)

    def cast(self, data_type: str) -> Column:
        """Cast the value using Spark's lenient rules, which is cheaper than checking its type."""
        return F.expr(
            f"try_variant_get(`{self.column}`, '{self._path}', '{data_type}')"
        )

    def is_absent(self) -> Column:
        """Check whether the value is absent. A JSON null counts as present."""
        return F.expr(f"{self._sql} IS NULL")

    def is_given(self) -> Column:
        """Check whether the value is present and not JSON null."""
        return F.expr(f"({self._kind} != 'VOID') IS TRUE")

    def is_empty(self) -> Column:
        """Check whether the value is absent, null, false, zero, or an empty string/array/object."""
        is_falsy = f"to_json({self._sql}) IN ('null', 'false', '0', '0.0', '-0.0', '[]', '{{}}')"
        return F.expr(f"coalesce({self._string} = '', {is_falsy}, true)")

    def type_name(self) -> Column:
        """Return the JSON type name: string, number, boolean, null, array or object."""
        spark_type = F.expr(f"lower(substring_index({self._kind}, '<', 1))")
        return (
            F.when(spark_type.isin("string", "boolean", "array", "object"), spark_type)
            .when(spark_type == "void", "null")
            .when(spark_type.isNotNull(), "number")
        )

    def string(self, if_absent: str | None = None) -> Column:
        """Extract a string. The default applies only when the value is absent."""
        return self._with_default(self._string, if_absent)

    def instant(self) -> Column:
        """Parse an ISO-8601 string as a timestamp."""
        return parse_iso_timestamp(self.string())

    def number(self, if_absent: float | None = None) -> Column:
        """Extract a number as a double. The default applies only when the value is absent."""
        is_number = (
            f"substring_index({self._kind}, '(', 1) IN ('BIGINT', 'DECIMAL', 'DOUBLE')"
        )
        return self._with_default(self._cast_if(is_number, "DOUBLE"), if_absent)

    def boolean(self) -> Column:
        """Extract a boolean."""
        return F.expr(self._cast_if(f"{self._kind} = 'BOOLEAN'", "BOOLEAN"))

    def whole_number(self) -> Column:
        """Extract a number with no fractional part, such as 64 or 64.0, as a bigint."""
        is_whole = f"""{self._kind} = 'BIGINT' OR {self._kind} LIKE 'DECIMAL(%,0)'
            OR {self._kind} = 'DOUBLE' AND try_cast({self._sql} AS DOUBLE) % 1 = 0"""
        return F.expr(self._cast_if(is_whole, "BIGINT"))

    def integer_text(self) -> Column:
        """Extract an integer literal (no fraction or exponent) as a string."""
        return F.expr(self._cast_if(f"{self._kind} = 'BIGINT'", "STRING"))

    def entries(self) -> Column:
        """Extract an object as a map of keys to variants."""
        return F.expr(self._entries)

    def string_map(self) -> Column:
        """Extract an object as a map if all its values are strings or null."""
        is_string_or_null = "value -> schema_of_variant(value) IN ('STRING', 'VOID')"
        is_string_map = f"forall(map_values({self._entries}), {is_string_or_null})"
        return F.expr(self._cast_if(is_string_map, "MAP<STRING, STRING>"))

    def string_list(self) -> Column:
        """Extract an array if all its elements are strings."""
        items = f"try_cast({self._sql} AS ARRAY<VARIANT>)"
        is_string_array = f"forall({items}, item -> schema_of_variant(item) = 'STRING')"
        return F.expr(self._cast_if(is_string_array, "ARRAY<STRING>"))

    @property
    def _path(self) -> str:
        segments = (
            f"[{key}]" if isinstance(key, int) else f'["{key}"]' for key in self.keys
        )
        return "$" + "".join(segments)

    @property
    def _sql(self) -> str:
        column = f"`{self.column}`"
        return f"try_variant_get({column}, '{self._path}')" if self.keys else column

    @property
    def _kind(self) -> str:
        return f"schema_of_variant({self._sql})"

    @property
    def _string(self) -> str:
        return self._cast_if(f"{self._kind} = 'STRING'", "STRING")

    @property
    def _entries(self) -> str:
        return f"try_cast({self._sql} AS MAP<STRING, VARIANT>)"

    def _with_default(self, sql: str, default: str | float | None) -> Column:
        value = F.expr(sql)
        return (
            value
            if default is None
            else F.coalesce(value, F.when(self.is_absent(), default))
        )

    def _cast_if(self, condition: str, data_type: str) -> str:
        return f"if({condition}, try_cast({self._sql} AS {data_type}), NULL)"
