"""Helpers for safely passing through columns that are not in the declared schema.

An export may contain arbitrary extra columns, and their types may differ between exports. Like Spark,
these helpers match column names case-insensitively.
"""

from collections.abc import Callable, Collection, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    ByteType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    NullType,
    ShortType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

# Appended to an export's column name when it collides with a name the library uses.
COLLISION_SUFFIX = "_export"

_INTEGER_PRECISION = {ByteType(): 3, ShortType(): 5, IntegerType(): 10, LongType(): 19}
_DOUBLE_SAFE_TYPES = {ByteType(), ShortType(), IntegerType(), FloatType(), DoubleType()}
_NESTED_TYPES = (ArrayType, MapType, StructType, VariantType)


def column(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def get_extra_columns(df: DataFrame, known_columns: Iterable[str]) -> list[str]:
    """Return the names of the columns that are not in `known_columns`."""
    known_lower = {name.lower() for name in known_columns}
    return [name for name in df.columns if name.lower() not in known_lower]


def rename_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Rename columns that collide with `names` by appending `COLLISION_SUFFIX` until they are unique."""
    reserved_names = {name.lower() for name in names}
    used_names = reserved_names | {name.lower() for name in df.columns}
    new_names = []
    for name in df.columns:
        if name.lower() in reserved_names:
            while name.lower() in used_names:
                name += COLLISION_SUFFIX
            used_names.add(name.lower())
        new_names.append(name)
    return df if new_names == df.columns else df.toDF(*new_names)


def rename(df: DataFrame, name: str, new_name: str) -> DataFrame:
    """Rename a column, first renaming any existing column that collides with `new_name`."""
    return rename_conflicting_columns(df, new_name).withColumnRenamed(name, new_name)


def find_common_type(types: Collection[DataType]) -> DataType:
    """Find a lossless common type, widening mixed types to the narrowest numeric type that fits, or to string.

    Spark's type coercion is unsafe here: it casts strings to numbers, which fails on "n/a", and long IDs
    to doubles, which loses precision. Arrays, maps and structs are merged recursively.
    """
    distinct = {data_type for data_type in types if data_type != NullType()}
    if len(distinct) <= 1:
        return next(iter(distinct), StringType())
    ordered_types = [dtype for dtype in types if dtype in distinct]
    type_classes = set(map(type, distinct))
    if type_classes == {StructType}:
        return _merge_struct_types(ordered_types)
    if type_classes == {ArrayType}:
        return ArrayType(
            find_common_type([dtype.elementType for dtype in ordered_types])
        )
    if type_classes == {MapType}:
        key_types, value_types = zip(
            *((dtype.keyType, dtype.valueType) for dtype in ordered_types)
        )
        return MapType(find_common_type(key_types), find_common_type(value_types))
    if distinct <= _INTEGER_PRECISION.keys():
        return max(distinct, key=_INTEGER_PRECISION.get)
    if distinct <= _DOUBLE_SAFE_TYPES:
        return DoubleType()
    widened = [
        DecimalType(_INTEGER_PRECISION[dtype]) if dtype in _INTEGER_PRECISION else dtype
        for dtype in distinct
    ]
    if all(isinstance(dtype, DecimalType) for dtype in widened):
        scale = max(dtype.scale for dtype in widened)
        precision = scale + max(dtype.precision - dtype.scale for dtype in widened)
        if precision <= 38:
            return DecimalType(precision, scale)
    return StringType()


def cast_to_string(field: StructField) -> Column:
    """Cast a column to string, encoding nested values as JSON and binary values as hex."""
    return _cast_by_name(column(field.name), field.dataType, StringType())


def stringify_complex_columns(df: DataFrame) -> DataFrame:
    """Cast nested and binary columns to string, since spreadsheets cannot store them."""
    complex_fields = [
        field
        for field in df.schema
        if isinstance(field.dataType, (*_NESTED_TYPES, BinaryType))
    ]
    return (
        df.withColumns({field.name: cast_to_string(field) for field in complex_fields})
        if complex_fields
        else df
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, resolving type conflicts with `find_common_type`.

    Missing columns are filled with null. Each column takes its casing and position from the first
    DataFrame that contains it.
    """
    if len(dfs) == 1:
        return dfs[0]
    schemas = [df.schema.toNullable() for df in dfs]
    target_schema = _merge_struct_types(schemas)

    def align_schema(df: DataFrame, schema: StructType) -> DataFrame:
        source_types = {field.name.lower(): field.dataType for field in schema}
        fields_to_cast = [
            field
            for field in target_schema
            if source_types.get(field.name.lower()) != field.dataType
        ]
        return (
            df.withColumns(_cast_fields(column, schema, fields_to_cast))
            if fields_to_cast
            else df
        )

    return reduce(DataFrame.unionByName, map(align_schema, dfs, schemas))


def any_not_null(names: Iterable[str]) -> Column:
    return reduce(
        Column.__or__, [column(name).isNotNull() for name in names], F.lit(False)
    )


def unique_value_or_null(name: str) -> Column:
    """Aggregate a column of unknown semantics to its only distinct non-null value, or null if there are several.

    Values are compared by hash because not every type is orderable.
    """
    value = column(name)
    value_hash = F.when(
        value.isNotNull(), F.xxhash64(F.to_json(F.array(value)), value.cast("string"))
    )
    return F.when(
        F.min(value_hash) == F.max(value_hash), F.first(value, ignorenulls=True)
    )


def rows_checksum(df: DataFrame) -> Column:
    """Build an aggregate checksum over all values that is independent of row order.

    Only nested values are cast to string. The hash skips nulls, so each value is prefixed with a column tag.
    """
    hash_inputs = []
    for field in df.schema:
        value = column(field.name)
        column_tag = F.xxhash64(F.lit(field.simpleString()))
        hash_inputs.append(F.when(value.isNotNull(), column_tag))
        hash_inputs.append(
            cast_to_string(field)
            if isinstance(field.dataType, _NESTED_TYPES)
            else value
        )
    return F.sum(F.xxhash64(*hash_inputs).cast("decimal(20,0)")).cast("string")


def _merge_struct_types(structs: Iterable[StructType]) -> StructType:
    """Merge struct types using `find_common_type`, keeping each field's first-seen casing and position."""
    fields_by_name = {}
    for struct in structs:
        for field in struct:
            fields_by_name.setdefault(field.name.lower(), (field.name, []))[1].append(
                field.dataType
            )
    return StructType(
        [
            StructField(name, find_common_type(types))
            for name, types in fields_by_name.values()
        ]
    )


def _cast_fields(
    get_column: Callable[[str], Column],
    source_schema: StructType,
    target_fields: Iterable[StructField],
) -> dict[str, Column]:
    """Cast the fields of a row or struct to `target_fields`, using null for any missing from `source_schema`."""
    source_fields = {field.name.lower(): field for field in source_schema}

    def cast_field(field: StructField) -> Column:
        if source := source_fields.get(field.name.lower()):
            return _cast_by_name(
                get_column(source.name), source.dataType, field.dataType
            )
        return F.lit(None).cast(field.dataType)

    return {field.name: cast_field(field) for field in target_fields}


def _cast_by_name(value: Column, source: DataType, target: DataType) -> Column:
    """Cast to a type from `find_common_type`, matching struct fields by name. Spark's cast matches by position."""
    if target == StringType() and isinstance(source, _NESTED_TYPES):
        return F.to_json(value)
    if target == StringType() and source == BinaryType():
        return F.hex(value)
    if isinstance(source, ArrayType):
        return F.transform(
            value,
            lambda item: _cast_by_name(item, source.elementType, target.elementType),
        )
    if isinstance(source, MapType):
        rekeyed = F.transform_keys(
            value, lambda key, _: _cast_by_name(key, source.keyType, target.keyType)
        )
        return F.transform_values(
            rekeyed,
            lambda _, item: _cast_by_name(item, source.valueType, target.valueType),
        )
    if isinstance(source, StructType):
        fields = _cast_fields(value.getField, source, target)
        return F.when(
            value.isNotNull(),
            F.struct(*(field.alias(name) for name, field in fields.items())),
        )
    return value.cast(target)
