"""Helpers for handling arbitrary JSON with Spark's ``variant`` type."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Spark stops parsing after the first JSON value, so append a sentinel to detect trailing content.
END_MARK = "end_of_text_7c1f0b6e"


def with_columns_computed_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns via a generator, since Spark inlines a projection into every filter."""
    aliased_cols = [column.alias(name) for name, column in columns.items()]
    return df.select("*", F.inline(F.array(F.struct(*aliased_cols))))


def with_json_variants(
    df: DataFrame, json_col: Column | str, **paths: str
) -> DataFrame:
    """Parse JSON and add a variant column per path, such as ``root="$"`` or ``page="$.a.b"``.

    All added columns are null unless the input is exactly one valid JSON value. Duplicate keys
    are accepted only if the session allows them, as sessions from ``build_session`` do.
    """
    wrapped_json = F.concat(F.lit("["), json_col, F.lit(f',"{END_MARK}"]'))
    is_single_value = f"try_variant_get(_parsed, '$[1]', 'string') = '{END_MARK}'"
    path_exprs = [
        f"CASE WHEN {is_single_value} THEN variant_get(_parsed, '$[0]{path.removeprefix('$')}') END AS {name}"
        for name, path in paths.items()
    ]
    parsed_df = with_columns_computed_once(df, _parsed=F.try_parse_json(wrapped_json))
    return parsed_df.selectExpr("* EXCEPT (_parsed)", *path_exprs)


def get_field(value: Column | str, key: str) -> Column:
    """Return the variant at ``key``; null if the key is missing."""
    return F.try_variant_get(value, f"$.{key}", "variant")


def as_array(value: Column | str) -> Column:
    """Return the elements of a JSON array; null for any other value."""
    return F.try_variant_get(value, "$", "array<variant>")


def is_object(value: Column | str) -> Column:
    """Return whether the value is a JSON object. Never null."""
    return F.try_variant_get(value, "$", "struct<id: variant>").isNotNull()


def records(value: str) -> Column:
    """Return an array's elements, or wrap a single object in an array; null for any other value."""
    return F.coalesce(as_array(value), F.when(is_object(value), F.array(value)))


def json_type(value: Column | str) -> Column:
    """Return the type: ``object``, ``array``, ``string``, ``number``, ``boolean`` or ``null``."""
    variant_type = F.schema_of_variant(value)
    return (
        F.when(is_object(value), "object")
        .when(as_array(value).isNotNull(), "array")
        .when(variant_type == "STRING", "string")
        .when(variant_type == "BOOLEAN", "boolean")
        .when(variant_type == "VOID", "null")
        .when(variant_type.isNotNull(), "number")
    )


def as_integer(value: Column | str, sql_type: str = "bigint") -> Column:
    """Return the value if it is an integer literal; null for ``"7"``, ``7.5`` or ``true``."""
    return F.when(
        F.schema_of_variant(value) == "BIGINT", F.try_variant_get(value, "$", sql_type)
    )
