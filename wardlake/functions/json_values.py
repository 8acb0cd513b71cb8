"""Convert query results to JSON-compatible types."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    struct,
    transform,
    transform_keys,
    transform_values,
    translate,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    MapType,
    StructType,
    TimestampNTZType,
    TimestampType,
)


def to_json_compatible(df: DataFrame) -> DataFrame:
    """Cast decimals to doubles and dates and timestamps to ISO strings, including inside nested types."""
    # Address columns by position, since a user query may return duplicate or dotted column names.
    renamed_df = df.toDF(*(f"c{index}" for index in range(len(df.columns))))
    json_columns = [
        _convert_for_json(renamed_df[index], field.dataType)
        for index, field in enumerate(df.schema)
    ]
    return renamed_df.select(*json_columns).toDF(*df.columns)


def _convert_for_json(column: Column, dtype: DataType) -> Column:
    match dtype:
        case DecimalType():
            return column.cast("double")
        case DateType():
            return column.cast("string")
        case TimestampType() | TimestampNTZType():
            return translate(column.cast("string"), " ", "T")
        case ArrayType():
            return transform(
                column, lambda element: _convert_for_json(element, dtype.elementType)
            )
        case MapType():
            with_json_keys = transform_keys(
                column, lambda key, _: _convert_for_json(key, dtype.keyType)
            )
            return transform_values(
                with_json_keys,
                lambda _, value: _convert_for_json(value, dtype.valueType),
            )
        case StructType():
            fields = [
                _convert_for_json(column[field.name], field.dataType).alias(field.name)
                for field in dtype
            ]
            return when(column.isNotNull(), struct(*fields))
        case _:
            return column
