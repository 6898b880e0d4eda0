"""Publish an audit log with its JSON row images parsed into typed columns, for any set of fields."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, when
from pyspark.sql.types import StructType, VariantType

from tallybook.functions.json_values import is_json_null, parse_object_as_variant
from tallybook.operators import json_shapes
from tallybook.session import materialize
from tallybook.sinks.tables import TableSet

logger = logging.getLogger(__name__)

TYPED_LOG = "inventory_typed_log"
FIELDS = "inventory_fields"
MISFITS = "inventory_misfits"
BROKEN = "inventory_broken_images"

_SIDES = ("old", "new")


def publish_typed_log(
    audit_log: DataFrame, target: TableSet, schema: StructType | None = None
) -> dict[str, int]:
    """Publish the typed log and its reports in one commit, and return their row counts.

    `TYPED_LOG` contains every row of ``audit_log``, with the two JSON strings replaced by the
    structs ``old`` and ``new``. Fields missing from an image are null. `MISFITS` lists values that
    don't match their field's type, and `BROKEN` lists malformed images: strings that are neither a
    single JSON object nor null.

    Args:
        schema: the schema of the row images. By default it is inferred by scanning all images, and
            the discovered fields are published as `FIELDS`.
    """
    images, tables = audit_log, {}
    for side in _SIDES:
        images = images.withColumn(side, parse_object_as_variant(col(f"{side}_data")))
    if schema is None:
        field_counts = json_shapes.profile_members(
            _unpivot_sides(images, "{}", "image")
        )
        schema = json_shapes.infer_schema(field_counts)
        tables[FIELDS] = json_shapes.build_field_report(field_counts)

    derived_columns = {}
    for side in _SIDES:
        image = col(side)
        raw_json = col(f"{side}_data")
        derived_columns[side] = json_shapes.cast_variant(image, schema or VariantType())
        derived_columns[f"{side}_misfits"] = json_shapes.misfits(image, schema)
        derived_columns[f"{side}_data"] = when(
            image.isNull() & ~is_json_null(raw_json), raw_json
        )
    typed_df = materialize(images.withColumns(derived_columns))
    tables |= {
        TYPED_LOG: typed_df.drop(*derived_columns.keys() - _SIDES),
        MISFITS: _unpivot_sides(typed_df, "{}_misfits", "found").selectExpr(
            "id", "side", "inline(found)"
        ),
        BROKEN: _unpivot_sides(typed_df, "{}_data", "text"),
    }
    row_counts = target.commit(replace=tables)
    for name in (MISFITS, BROKEN):
        if row_counts[name]:
            logger.warning(
                "listed %d problems in %s", row_counts[name], target.folder / name
            )
    return row_counts


def _unpivot_sides(df: DataFrame, column_template: str, value_column: str) -> DataFrame:
    """Unpivot the old and new columns into one row per ``id`` and ``side``, dropping nulls.

    ``column_template`` is formatted with the side to get each input column's name.
    """
    stack_args = ", ".join(
        f"'{side}', {column_template.format(side)}" for side in _SIDES
    )
    return df.selectExpr(
        "id", f"stack(2, {stack_args}) AS (side, {value_column})"
    ).filter(isnotnull(value_column))
