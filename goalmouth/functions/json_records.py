"""Parse typed records from JSON text containing one object or an array of objects.

Malformed JSON yields no records, not even partial results from truncated input. In valid JSON, a
value of the wrong type becomes null without affecting other values.

``from_json`` skips undeclared keys and is several times faster than building a variant, but it
cannot distinguish malformed JSON from a type mismatch. It is therefore used as the fast path for
every row, and only the few rows that fail are reparsed as variants.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DoubleType, IntegralType, StructType

from goalmouth.functions.json_values import (
    END_MARK,
    with_columns_computed_once,
    as_array,
    records,
    with_json_variants,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}


def with_json_records(
    df: DataFrame, json_col: str, schema: StructType, under: str | None = None
) -> DataFrame:
    """Add a ``records`` column parsed from the JSON root, or from the top-level key ``under``.

    ``records`` is an array of ``schema``. ``in_array`` distinguishes an array from a single
    object, and ``valid_json`` distinguishes JSON without records from malformed JSON.
    """
    path_suffix = f".{under}" if under else ""
    prefix_pattern = rf'"{under}"\s*:' if under else r"\A"
    # This is a heuristic. A wrong guess causes a type mismatch and falls back to variant parsing.
    looks_like_array = F.col(json_col).rlike(rf"{prefix_pattern}\s*\[")

    def parse_as(expected_type: DataType) -> Column:
        root_type = StructType().add(under, expected_type) if under else expected_type
        wrapped_json = F.concat(
            F.lit('{"value": [['), json_col, F.lit(f']], "{END_MARK}": true}}')
        )
        wrapper_schema = f"value array<array<{root_type.simpleString()}>>, {END_MARK} boolean, fault string"
        return F.from_json(wrapped_json, wrapper_schema, _STRICT_JSON_OPTIONS)

    def is_parsed_sql(wrapper_col: str) -> str:
        has_single_value = (
            f"size({wrapper_col}.value) = 1 AND size(get({wrapper_col}.value, 0)) = 1"
        )
        return f"({wrapper_col}.{END_MARK} AND {wrapper_col}.fault IS NULL AND {has_single_value})"

    first_pass_df = with_columns_computed_once(
        df,
        _array=F.when(looks_like_array, parse_as(ArrayType(schema))),
        _object=F.when(~looks_like_array, parse_as(schema)),
    )
    is_parsed = f"{is_parsed_sql('_array')} OR {is_parsed_sql('_object')}"
    fallback_json = F.expr(f"if({is_parsed}, NULL, {json_col})")
    return (
        with_json_variants(
            first_pass_df, fallback_json, _root="$", _value=f"${path_suffix}"
        )
        .withColumns({"_variants": records("_value"), "_elements": as_array("_value")})
        .selectExpr(
            "* EXCEPT (_array, _object, _root, _value, _variants, _elements)",
            f"""CASE WHEN {is_parsed_sql("_array")} THEN _array.value[0][0]{path_suffix}
                     WHEN {is_parsed_sql("_object")} THEN array(_object.value[0][0]{path_suffix})
                     ELSE transform(_variants, item -> {_strict_cast_sql("item", schema)})
                END AS records""",
            f"{is_parsed_sql('_array')} IS TRUE OR _elements IS NOT NULL AS in_array",
            f"({is_parsed}) IS TRUE OR _root IS NOT NULL AS valid_json",
        )
    )


def explode_records(df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode ``records`` into one row per record with an integer id, lowercasing field names.

    Each row also has the ``passthrough_cols`` and its 1-based position, ``record_no``.
    """
    field_names = df.schema["records"].dataType.elementType.names
    field_exprs = [f"_record.{name} AS {name.lower()}" for name in field_names]
    return (
        df.selectExpr(
            *passthrough_cols, "posexplode_outer(records) AS (_index, _record)"
        )
        .filter("_record.id IS NOT NULL")
        .selectExpr(*passthrough_cols, "_index + 1 AS record_no", *field_exprs)
    )


def _strict_cast_sql(variant: str, target_type: DataType) -> str:
    """Build SQL that casts a variant to ``target_type`` without coercing strings to numbers."""
    if isinstance(target_type, StructType):
        fields = [
            f"""'{f.name}', {_strict_cast_sql(f"variant_get({variant}, '$.{f.name}')", f.dataType)}"""
            for f in target_type
        ]
        is_object = f"try_cast({variant} AS struct<id: variant>) IS NOT NULL"
        return f"CASE WHEN {is_object} THEN named_struct({', '.join(fields)}) END"
    if isinstance(target_type, ArrayType):
        element_sql = _strict_cast_sql("item", target_type.elementType)
        return (
            f"transform(try_cast({variant} AS array<variant>), item -> {element_sql})"
        )
    cast_sql = f"try_cast({variant} AS {target_type.simpleString()})"
    actual_type = f"schema_of_variant({variant})"
    if isinstance(target_type, IntegralType):
        return f"CASE WHEN {actual_type} = 'BIGINT' THEN {cast_sql} END"
    if isinstance(target_type, DoubleType):
        return (
            f"CASE WHEN {actual_type} NOT IN ('STRING', 'BOOLEAN') THEN {cast_sql} END"
        )
    return cast_sql


def quote_number(json_col: str, key: str) -> Column:
    """Quote numeric values of ``key`` in JSON text to preserve their original formatting."""
    number_pattern = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
    return F.regexp_replace(json_col, rf'("{key}"\s*:\s*)({number_pattern})', '$1"$2"')
