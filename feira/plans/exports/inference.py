"""Per-file schema inference, used to detect mixed-type columns and to load files with no declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.functions.formulas import literal, aliased_exprs
from feira.operators.joins import join_summary
from feira.sources.csv_exports import (
    INTEGER_PATTERN,
    NUMBER_PATTERN,
    load_export_files,
    list_export_files,
    split_records,
)
from feira.sources.scratch import materialize
from feira.sources.tables import Source

# Ordered from narrowest to widest: each type accepts every value that the earlier types accept.
_TYPE_PREDICATES = {
    "empty": "field = ''",
    "bigint": f"field RLIKE {literal(INTEGER_PATTERN)} AND try_cast(field AS BIGINT) IS NOT NULL",
    "double": f"field RLIKE {literal(NUMBER_PATTERN)}",
    "string": "true",
}


def infer_export_schemas(
    spark: SparkSession, source: Source, csv_folder: str | None = None
) -> DataFrame:
    """Return the name, non-empty and empty value counts, and narrowest compatible type of each file's columns."""
    return _infer_column_types(load_export_files(spark, source, csv_folder))


def load_inferred_csv(
    spark: SparkSession, source: Source, csv_folder: str | None = None
) -> DataFrame:
    """Return one row per CSV field, cast to the type inferred for its column within that file.

    The value is in ``bigint_value``, ``double_value`` or ``string_value``; all three are null for an empty field.
    Records with the wrong number of fields produce no rows but still count towards record numbering.
    """
    files = load_export_files(spark, source, csv_folder)
    columns_expr = (
        "sort_array(collect_list(struct(column_position, column_name, inferred_type)))"
    )
    # Materialize the headers so that a small table can be broadcast, avoiding a shuffle of the records.
    headers = materialize(
        _infer_column_types(files)
        .groupBy("file_id")
        .agg(*aliased_exprs(columns=columns_expr))
    )
    dtypes = ("bigint", "double", "string")
    value_exprs = {
        f"{dtype}_value": f"CAST(IF(inferred_type = '{dtype}', field, NULL) AS {dtype})"
        for dtype in dtypes
    }
    return (
        join_summary(
            _parse_complete_records(files).filter("record_number > 0"),
            headers,
            ["file_id"],
            "inner",
        )
        .selectExpr("file_id", "record_number", "inline(arrays_zip(columns, fields))")
        .selectExpr(
            "file_id",
            "bigint(record_number) AS record_number",
            "columns.*",
            "nullif(fields, '') AS field",
        )
        .select("*", *aliased_exprs(**value_exprs))
        .drop("field")
    )


def read_inferred_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a single CSV file, naming columns from its header and inferring types as ``load_inferred_csv`` does."""
    files = list_export_files(spark, path)
    if files.count() != 1:
        raise ValueError(f"{path} is not a single file.")
    header = (
        _infer_column_types(files)
        .selectExpr("column_position - 1", "column_name", "inferred_type")
        .collect()
    )
    columns = [
        F.nullif(F.col("fields")[index], F.lit(""))
        .cast(dtype.replace("empty", "string"))
        .alias(name)
        for index, name, dtype in sorted(header)
    ]
    return _parse_complete_records(files).filter("record_number > 0").select(*columns)


def _parse_complete_records(files: DataFrame) -> DataFrame:
    return split_records(files).filter("array_size(fields) = header_size")


def _infer_column_types(files: DataFrame) -> DataFrame:
    type_rank_expr = f"CASE {' '.join(f'WHEN {predicate} THEN {rank}' for rank, predicate in enumerate(_TYPE_PREDICATES.values(), 1))} END"
    return (
        _parse_complete_records(files)
        .selectExpr(
            "file_id",
            "record_number = 0 AS in_header",
            "posexplode_outer(fields) AS (place, field)",
        )
        .groupBy("file_id", *aliased_exprs(column_position="place + 1"))
        .agg(
            *aliased_exprs(
                column_name="max(field) FILTER (WHERE in_header)",
                filled_values="count_if(NOT in_header AND field != '')",
                empty_values="count_if(NOT in_header AND field = '')",
                inferred_type=f"elt(max(IF(in_header, 1, {type_rank_expr})), {', '.join(map(literal, _TYPE_PREDICATES))})",
            )
        )
    )
