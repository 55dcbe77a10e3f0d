"""Telling rows of any schema apart by their values.

Hashing columns as they are confuses rows: it skips nulls, so (1, null) is (null, 1) and an empty
array is a missing one; it takes -0.0 for 0.0; and it refuses maps. Casting them to text instead
makes times depend on the session. The encoding keeps values typed and adds what hashing would lose.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    MapType,
    StringType,
    StructType,
    UserDefinedType,
    VariantType,
)


def row_hash(rows: DataFrame, columns: Sequence[str], seed: int = 0) -> Column:
    """A 64-bit hash of some columns, the same in every session. Seeds give independent ones."""
    parts = [
        part
        for name in columns
        for part in encode_for_hashing(rows[name], rows.schema[name].dataType)
    ]
    return F.xxhash64(F.lit(seed), *parts)


def encode_for_hashing(value: Column, data_type: DataType) -> list[Column]:
    """Hashable columns that are all equal only for identical values. A map's order is ignored."""
    match data_type:
        case StructType(fields=fields):
            parts = [
                part
                for each in fields
                for part in encode_for_hashing(value[each.name], each.dataType)
            ]
        case ArrayType(elementType=element):
            parts = [F.array_size(value), _encode_array_elements(value, element)]
        case MapType(keyType=keys, valueType=values):
            entry = StructType().add("key", keys).add("value", values)
            parts = [
                F.size(value),
                F.sort_array(_encode_array_elements(F.map_entries(value), entry)),
            ]
        case FloatType() | DoubleType():
            parts = [value, (value == 0) & (F.pow(value, -1) < 0)]
        case StringType():
            parts = [value.cast("binary")]
        case VariantType():
            parts = [F.to_json(value, {"timeZone": "UTC"})]
        case UserDefinedType():
            parts = encode_for_hashing(F.unwrap_udt(value), data_type.sqlType())
        case _:
            parts = [value]
    return [F.isnull(value), *parts]


def _encode_array_elements(array: Column, element: DataType) -> Column:
    def record(value: Column) -> Column:
        return F.struct(
            *(
                part.alias(f"_{n}")
                for n, part in enumerate(encode_for_hashing(value, element))
            )
        )

    return F.transform(array, record)
