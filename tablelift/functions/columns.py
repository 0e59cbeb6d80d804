"""Helpers for quoting, comparing and hashing columns of any name and type."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructField, StructType


def escaped(name: str) -> str:
    """Quote a column name for Spark SQL so that dots are not parsed as struct field access."""
    return "`" + name.replace("`", "``") + "`"


def to_comparable(value: Column, data_type: DataType) -> Column:
    """Make a value comparable in Spark by recursively converting maps to sorted entry arrays."""
    if "map<" not in data_type.simpleString():
        return value
    if isinstance(data_type, ArrayType):
        return F.transform(
            value, lambda item: to_comparable(item, data_type.elementType)
        )
    if isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        return F.sort_array(to_comparable(F.map_entries(value), ArrayType(entry_type)))
    fields = [
        to_comparable(value[field.name], field.dataType).alias(field.name)
        for field in data_type
    ]
    return F.when(value.isNotNull(), F.struct(*fields))


def row_hash(columns: Iterable[StructField], seed: int = 0) -> Column:
    """Compute a 64-bit row hash that, unlike Spark's built-in, is sensitive to null positions."""
    hash_inputs = [F.lit(seed)]
    for column in columns:
        value = F.col(escaped(column.name))
        hash_inputs.append(value.isNull())
        if isinstance(column.dataType, (ArrayType, MapType, StructType)):
            value = F.to_json(
                to_comparable(value, column.dataType), _MICROSECOND_TIMESTAMP_OPTIONS
            )
        hash_inputs.append(value)
    return F.xxhash64(*hash_inputs)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `func` as a lambda variable.

    Spark would otherwise re-evaluate it for each element inside a higher-order function.
    """
    return F.transform(F.array(value), func)[0]


# JSON serialization truncates timestamps to milliseconds by default.
_MICROSECOND_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
