"""Profile JSON row images, infer their schema, and cast them to typed columns.

Spark's own inference widens types, so a single "n/a" turns a numeric column into strings. This
module instead counts every member by path and kind. A field gets the type of most of its values,
and the remaining values are reported as type mismatches by `misfits`.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    create_map,
    every,
    is_variant_null,
    length,
    lit,
    nanvl,
    rtrim,
    schema_of_variant,
    size,
    struct,
    substring,
    to_json,
    try_element_at,
    try_sum,
    try_variant_get,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    IntegralType,
    LongType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from tallybook.functions.names import column_names
from tallybook.operators.stacking import union_by_name
from tallybook.session import materialize, materialize_with_metrics

# Nesting levels expanded per pass over the images. Only deeper objects need another pass.
LEVELS_PER_PASS = 4
# More fields than this suggest that keys are used as data, which doesn't fit a tabular schema.
MAX_FIELDS = 2_000

_NUMERIC_KINDS = ("integer", "decimal")
_MEMBER_MAP_TYPE = "MAP<STRING, VARIANT>"
# The groups of kinds that a field can be inferred as, in tie-breaking order.
_KIND_FAMILIES = (_NUMERIC_KINDS, ("object",), ("boolean",), ("array",), ("text",))


def get_variant_kind(value: Column) -> Column:
    """Classify a variant as 'object', 'array', 'text', 'boolean', 'null', 'integer' or 'decimal'.

    Any whole number is classified as 'integer'.
    """
    type_prefix = substring(schema_of_variant(value), 1, 3)
    kind_by_prefix = {
        "OBJ": "object",
        "ARR": "array",
        "STR": "text",
        "BOO": "boolean",
        "VOI": "null",
    }
    kind_map = create_map(
        *(lit(item) for pair in kind_by_prefix.items() for item in pair)
    )
    has_fraction = when(
        type_prefix == "DOU", nanvl(value.try_cast("double") % 1, lit(0)) != 0
    )
    has_fraction = has_fraction.otherwise(value.try_cast("string").contains("."))
    numeric_kind = when(has_fraction, "decimal").when(value.isNotNull(), "integer")
    return coalesce(try_element_at(kind_map, type_prefix), numeric_kind)


def profile_members(images: DataFrame) -> DataFrame:
    """Profile the members of the ``image`` variants per ``side``, at any depth outside arrays.

    Each ``keys`` path and ``kind`` gets a ``value_count`` and its minimum and maximum ``id`` as
    ``first_log_id`` and ``last_log_id``. Numbers also get their sum, scale and which types fit.
    """
    root_path = "CAST(array() AS ARRAY<STRING>) AS keys"
    objects = images.selectExpr("id", "side", root_path, "image AS value")
    depth = 0
    profiles = []
    while True:
        members = objects
        for level in range(depth, depth + LEVELS_PER_PASS):
            members = _expand_children(members, level)
        members = members.filter(size("keys") > depth)
        depth = depth + LEVELS_PER_PASS
        members = members.withColumn("kind", get_variant_kind(col("value")))
        is_unexpanded = (size("keys") == depth) & (col("kind") == "object")
        profile, metrics = materialize_with_metrics(
            _aggregate_member_stats(members), deeper=bool_or(is_unexpanded)
        )
        profiles.append(profile)
        if not metrics["deeper"]:
            return union_by_name(*profiles)
        objects = materialize(members.filter(is_unexpanded).drop("kind"))


def build_field_report(profile: DataFrame) -> DataFrame:
    """Aggregate the output of `profile_members` by ``side``, dotted ``path`` and ``kind``."""
    return profile.groupBy("side", array_join("keys", ".").alias("path"), "kind").agg(
        F.sum("value_count").alias("value_count"),
        F.min("first_log_id").alias("first_log_id"),
        F.max("last_log_id").alias("last_log_id"),
        try_sum("number_sum").alias("number_sum"),
    )


def infer_schema(profile: DataFrame, max_fields: int = MAX_FIELDS) -> StructType:
    """Infer a single schema for the images of all sides from the output of `profile_members`.

    Numbers become 64-bit integers or decimals where that is lossless for all values. Arrays and
    empty objects remain variants, and a field that is always null becomes a string.

    Raises:
        ValueError: if there are more than ``max_fields`` paths.
    """
    paths = profile.groupBy("keys").agg(collect_list(struct("*")).alias("kinds"))
    if len(path_rows := paths.take(max_fields + 1)) > max_fields:
        raise ValueError(
            f"the images have more than {max_fields} fields; give a schema instead"
        )
    children = defaultdict(dict)
    for (*parent, key), kind_stats in sorted(path_rows, key=lambda row: row["keys"]):
        children[tuple(parent)][key] = kind_stats
    return _infer_struct_type((), children)


def cast_variant(value: Column, data_type: DataType) -> Column:
    """Cast a variant to ``data_type``. Mismatched values become null without affecting siblings."""
    if isinstance(data_type, StructType):
        fields = (
            cast_variant(_get_member(value, f), f.dataType).alias(f.name)
            for f in data_type
        )
        converted = struct(*fields)
    else:
        converted = value.try_cast(data_type)
    return when(get_variant_kind(value).isin(*_compatible_kinds(data_type)), converted)


def misfits(image: Column, schema: StructType) -> Column:
    """List the ``path``, ``value`` and ``expected`` type of members `cast_variant` can't cast."""

    def build_checks(
        value: Column, fields: StructType, prefix: str
    ) -> Iterator[Column]:
        for field in fields:
            member = _get_member(value, field)
            path = prefix + _get_json_key(field)
            data_type = field.dataType
            if isinstance(data_type, StructType):
                yield from build_checks(member, data_type, f"{path}.")
                is_mismatch = get_variant_kind(member) != "object"
            else:
                is_mismatch = cast_variant(member, data_type).isNull()
            mismatch = struct(lit(path), to_json(member), lit(data_type.simpleString()))
            yield when(
                member.isNotNull() & ~is_variant_null(member) & is_mismatch, mismatch
            )

    mismatches = array_compact(array(*build_checks(image, schema, "")))
    return mismatches.cast(
        "ARRAY<STRUCT<path: STRING, value: STRING, expected: STRING>>"
    )


def _expand_children(members: DataFrame, level: int) -> DataFrame:
    """Return ``members`` plus one row per child of each object at depth ``level``."""
    entries = f"IF(size(keys) = {level}, map_entries(try_cast(value AS {_MEMBER_MAP_TYPE})), NULL)"
    child = "struct(array_append(keys, entry.key) AS keys, entry.value AS value)"
    children = f"coalesce(transform({entries}, entry -> {child}), array())"
    children_and_self = f"array_append({children}, struct(keys, value))"
    return members.selectExpr("id", "side", f"inline({children_and_self})")


def _aggregate_member_stats(members: DataFrame) -> DataFrame:
    number = when(col("kind").isin(*_NUMERIC_KINDS), col("value"))
    as_decimal = number.try_cast("decimal(38,18)")
    scale = length(rtrim((F.abs(as_decimal % 1) + 1).cast("string"), lit("0"))) - len(
        "1."
    )
    return members.groupBy("side", "keys", "kind").agg(
        count("*").alias("value_count"),
        F.min("id").alias("first_log_id"),
        F.max("id").alias("last_log_id"),
        try_sum(number.try_cast("decimal(38,9)")).alias("number_sum"),
        F.max(when(col("kind") == "decimal", scale).otherwise(0)).alias("scale"),
        every(number.try_cast("bigint").isNotNull()).alias("fits_bigint"),
        every(as_decimal.cast("double").eqNullSafe(number.try_cast("double"))).alias(
            "fits_decimal"
        ),
    )


def _infer_struct_type(
    path: tuple[str, ...], children: Mapping[tuple, Mapping]
) -> StructType:
    fields, members = [], children[path]
    for name, (key, kind_stats) in zip(
        column_names(members), members.items(), strict=True
    ):
        data_type = _most_common_type(kind_stats)
        if isinstance(data_type, StructType):
            data_type = _infer_struct_type((*path, key), children) or VariantType()
        fields.append(
            StructField(name, data_type, metadata={} if name == key else {"key": key})
        )
    return StructType(fields)


def _most_common_type(kind_stats: Sequence[Row]) -> DataType:
    groups = (
        [row for row in kind_stats if row.kind in family] for family in _KIND_FAMILIES
    )
    dominant_stats = max(
        groups, key=lambda group: sum(row.value_count for row in group)
    )
    kind = dominant_stats[0].kind if dominant_stats else "text"
    if kind not in _NUMERIC_KINDS:
        type_by_kind = {
            "object": StructType(),
            "boolean": BooleanType(),
            "array": VariantType(),
        }
        return type_by_kind.get(kind, StringType())
    if all(row.kind == "integer" and row.fits_bigint for row in dominant_stats):
        return LongType()
    if all(row.fits_decimal for row in dominant_stats):
        return DecimalType(38, max(row.scale for row in dominant_stats))
    return DoubleType()


def _compatible_kinds(data_type: DataType) -> tuple[str, ...]:
    match data_type:
        case IntegralType():
            return ("integer",)
        case NumericType():
            return _NUMERIC_KINDS
        case BooleanType():
            return ("boolean",)
        case StructType() | MapType():
            return ("object",)
        case ArrayType():
            return ("array",)
        case VariantType():
            return tuple(kind for family in _KIND_FAMILIES for kind in family)
    return ("text",)


def _get_json_key(field: StructField) -> str:
    return field.metadata.get("key", field.name)


def _get_member(value: Column, field: StructField) -> Column:
    """Extract a member by JSON path (faster), or by map lookup if the key isn't path-safe."""
    key = _get_json_key(field)
    if key.isidentifier():
        return try_variant_get(value, f"$.{key}", "variant")
    return try_element_at(value.try_cast(_MEMBER_MAP_TYPE), lit(key))
