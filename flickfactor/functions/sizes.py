"""In-memory row size estimation, since compressed file size is a poor proxy for memory use."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
    UserDefinedType,
    VariantType,
)

_ROW_OVERHEAD_BYTES = 16
_FIELD_BYTES = 8


def row_bytes(schema: StructType) -> Column:
    """Estimate the uncompressed size in bytes of a row with the given schema."""
    return F.expr(f"{_ROW_OVERHEAD_BYTES}L + {_fields_bytes('', schema)}")


def _fields_bytes(prefix: str, schema: StructType) -> str:
    size_exprs = (
        _value_bytes(f"{prefix}`{field.name.replace('`', '``')}`", field.dataType)
        for field in schema
    )
    return " + ".join(size_exprs) or "0"


def _value_bytes(expr: str, data_type: DataType) -> str:
    if isinstance(data_type, (StringType, BinaryType)):
        return f"coalesce(octet_length({expr}), 0) + {_FIELD_BYTES}"
    if isinstance(data_type, StructType):
        return f"{_FIELD_BYTES} + {_fields_bytes(f'{expr}.', data_type)}"
    if isinstance(data_type, ArrayType):
        item_size = _value_bytes("element", data_type.elementType)
        total = f"aggregate({expr}, 0L, (total, element) -> total + {item_size})"
        return f"{_FIELD_BYTES} + coalesce({f'array_size({expr}) * {item_size}L' if item_size.isdigit() else total}, 0)"
    if isinstance(data_type, MapType):
        keys_size = _value_bytes(f"map_keys({expr})", ArrayType(data_type.keyType))
        return f"{keys_size} + {_value_bytes(f'map_values({expr})', ArrayType(data_type.valueType))}"
    if isinstance(data_type, (UserDefinedType, VariantType)):
        return _value_bytes(f"string({expr})", StringType())
    return str(_FIELD_BYTES)
