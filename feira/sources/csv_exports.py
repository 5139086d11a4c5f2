"""Parse raw CSV files, stored in a table or a folder, into typed records using built-in expressions.

Spark's CSV reader is not suitable here: each file has its own column order, and the reader neither
distinguishes a missing field from an empty one nor preserves the raw record text for the quarantine.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from feira.functions.formulas import finite_or_null, literal, aliased_exprs
from feira.operators.joins import salted_join
from feira.operators.parallelism import spread, get_partition_count
from feira.sources.filesystem import FileSystem
from feira.sources.schemas import COMMERCE_SCHEMAS, MONEY
from feira.sources.scratch import materialize
from feira.sources.tables import Shop, Source

# Possessive quantifiers prevent recursion in the regex engine, so a field can be of any length.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = rf"(?!\A\x{{FEFF}}|\r?\n|\z){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
# Matches a line whose last field has an unclosed quote.
_UNCLOSED_QUOTE_PATTERN = (
    r'\A(?:(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+,)*+"(?:[^"]++|"")*+\z'
)

# A block is the file split read by one task, so it is bounded by Spark's split size.
_LINE_WINDOW = "PARTITION BY file_name, block ORDER BY line"
_BLOCK_WINDOW = "PARTITION BY file_name ORDER BY block"
_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"

# Records from files above this size are repartitioned before their fields are parsed.
LARGE_FILE_BYTES = 2**20

INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
NUMBER_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"

# Valid text format for each type. A cast alone would also accept padded or partial values.
_TYPE_PATTERNS = {
    "int": INTEGER_PATTERN,
    "double": NUMBER_PATTERN,
    MONEY: r"\A[+-]?(?=\.?[0-9])[0-9]*+(?:\.[0-9]{0,2}+0*+)?\z",
    "timestamp_ntz": r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z",
}


def load_export_files(
    spark: SparkSession, source: Source, csv_folder: str | None = None
) -> DataFrame:
    """Return the ``csv_exports`` table of ``source``, or list the ``.csv`` files in ``csv_folder`` if given."""
    if csv_folder is None:
        return Shop(spark, source).table("csv_exports")
    return list_export_files(spark, str(csv_folder)).filter(
        "endswith(file_name, '.csv')"
    )


def list_export_files(spark: SparkSession, path: str) -> DataFrame:
    """List a file, or each file in a folder, in the ``csv_exports`` schema with ``path`` instead of ``content``.

    The dataset is the file name's prefix (``shop_orders_0915.csv``), and the modification time is used as the
    export time. The file ID hashes name, size and modification time, so an overwritten file is a new export.
    """
    files_df = spark.createDataFrame(
        FileSystem(spark, path).files(path), "path string, size bigint, modified bigint"
    )
    return files_df.selectExpr(
        "*", "substring_index(path, '/', -1) AS file_name"
    ).selectExpr(
        "shiftrightunsigned(xxhash64(file_name, size, modified), 1) AS file_id",
        "file_name",
        f"regexp_extract(file_name, '^({'|'.join(COMMERCE_SCHEMAS)})') AS dataset",
        "timestampadd(MILLISECOND, modified, TIMESTAMP_NTZ '1970-01-01') AS exported_at",
        "path",
    )


def split_records(files_df: DataFrame, **file_exprs: str) -> DataFrame:
    """Split files into one row per record: ``record_number`` (0 is the header), raw ``record`` and ``fields``.

    ``header_size`` and the ``file_exprs`` expressions, which may reference ``header``, are constant within a file.
    """
    if "path" in files_df.columns:
        records_df = _read_multiline_records(files_df, file_exprs)
    else:
        repartition_args = (
            get_partition_count(files_df.sparkSession),
            "file_id",
            "record_number",
        )
        is_large = f"octet_length(content) > {LARGE_FILE_BYTES:d}"
        small_file_records_df = _extract_records_from_content(
            spread(files_df.filter(f"NOT {is_large}")), file_exprs
        )
        records_df = small_file_records_df.unionByName(
            _extract_records_from_content(
                files_df.filter(is_large), file_exprs
            ).repartition(*repartition_args)
        )
    return records_df.select("*", *aliased_exprs(fields=_split_fields("record")))


def parse_typed_records(files_df: DataFrame, datasets: Sequence[str]) -> DataFrame:
    """Parse the files belonging to ``datasets`` into records typed according to those datasets' schemas.

    Columns are matched by header name. ``reject_reason`` is null for a valid record; otherwise it describes
    the first validation failure, and ``record`` holds the raw text.
    """
    schemas = {dataset: COMMERCE_SCHEMAS[dataset] for dataset in datasets}
    types = {
        column: data_type
        for schema in schemas.values()
        for column, data_type in schema.columns.items()
    }

    def build_dataset_filter(names: Sequence[str]) -> str:
        return f"dataset IN ({', '.join(map(literal, names))})"

    index_exprs = {}
    reject_cases = [
        "WHEN array_size(fields) != header_size THEN 'field count differs from the header'"
    ]
    for column, data_type in types.items():
        column_datasets = [
            dataset for dataset, schema in schemas.items() if column in schema.columns
        ]
        index_exprs[f"{column}_at"] = (
            f"IF({build_dataset_filter(column_datasets)}, int(array_position(header, '{column}')) - 1, -1)"
        )
        if data_type != "string":
            reject_cases.append(
                f"WHEN {column}_text IS NOT NULL AND {column} IS NULL THEN '{column} is not {data_type}'"
            )
        if required_by := [
            dataset
            for dataset in column_datasets
            if column in schemas[dataset].required
        ]:
            reject_cases.append(
                f"WHEN {build_dataset_filter(required_by)} AND {column} IS NULL THEN '{column} is empty'"
            )

    return (
        split_records(files_df.filter(build_dataset_filter(datasets)), **index_exprs)
        .filter("record_number > 0")
        .selectExpr(
            "*",
            *(
                f"nullif(get(fields, {column}_at), '') AS {column}_text"
                for column in types
            ),
        )
        .selectExpr(
            "*",
            *(
                f"{_parse_value(f'{column}_text', types[column])} AS {column}"
                for column in types
            ),
        )
        .selectExpr("*", f"CASE {' '.join(reject_cases)} END AS reject_reason")
        .selectExpr(
            "file_id",
            "file_name",
            "dataset",
            "exported_at",
            "record_number",
            *types,
            "reject_reason",
            "IF(reject_reason IS NULL, NULL, record) AS record",
        )
    )


def _extract_records_from_content(
    files_df: DataFrame, file_exprs: Mapping[str, str]
) -> DataFrame:
    return (
        files_df.select(
            "*",
            *aliased_exprs(
                records=f"regexp_extract_all(content, {literal(_RECORD_PATTERN)}, 0)"
            ),
        )
        .select("*", *aliased_exprs(header=_split_fields("get(records, 0)")))
        .select("*", *aliased_exprs(header_size="array_size(header)", **file_exprs))
        # A non-outer explode would make Spark evaluate the regex again to filter out empty files.
        .selectExpr(
            "* EXCEPT (content, records, header)",
            "posexplode_outer(records) AS (record_number, record)",
        )
        .filter("record_number IS NOT NULL")
    )


def _read_multiline_records(
    files_df: DataFrame, file_exprs: Mapping[str, str]
) -> DataFrame:
    """Read files in blocks to avoid a single-task bottleneck, and reassemble records with multiline quoted fields."""
    lines = _with_quote_state(_read_lines(files_df), _LINE_WINDOW)
    running_count_expr = f"count_if({_starts_record('entered')}) OVER ({_LINE_WINDOW} ROWS UNBOUNDED PRECEDING)"
    sorted_lines_expr = "sort_array(collect_list(struct(block, line, value))).value"
    record_expr = rf"regexp_replace(array_join({sorted_lines_expr}, '\n'), '\r\\z', '')"
    records_df = materialize(
        lines.join(_compute_block_start_states(lines), ["file_name", "block"])
        .filter(f"{_starts_in_quotes('entered')} = 1 OR NOT blank")
        .select(
            "*",
            *aliased_exprs(
                record_number=f"int(records_before + {running_count_expr}) - 1"
            ),
        )
        .groupBy("file_name", "record_number")
        .agg(*aliased_exprs(record=record_expr))
    )
    headers_df = materialize(
        records_df.filter("record_number = 0")
        .join(files_df.drop("path"), "file_name")
        .select("*", *aliased_exprs(header=_split_fields("record")))
        .select("*", *aliased_exprs(header_size="array_size(header)", **file_exprs))
        .drop("record_number", "record", "header")
    )
    return salted_join(
        spread(records_df),
        headers_df,
        ["file_name"],
        ["record_number"],
        counted=records_df,
    )


def _read_lines(files_df: DataFrame) -> DataFrame:
    """Read lines, flagging if each ends in quotes when it starts outside (``opens``) or inside (``stays_open``)."""
    paths = [
        re.sub(r"[][{}*?\\]", r"\\\g<0>", path)
        for (path,) in files_df.select("path").collect()
    ]
    return files_df.sparkSession.read.text(paths, lineSep="\n").select(
        "value",
        *aliased_exprs(
            file_name="url_decode(replace(_metadata.file_name, '+', '%2B'))",
            block="_metadata.file_block_start",
            line="monotonically_increasing_id()",
            blank=r"value IN ('', '\r')",
            opens=f"int(value RLIKE {literal(_UNCLOSED_QUOTE_PATTERN)})",
            stays_open=f"""int(('"' || value) RLIKE {literal(_UNCLOSED_QUOTE_PATTERN)})""",
        ),
    )


def _compute_block_start_states(lines: DataFrame) -> DataFrame:
    """Compute each block's initial quote state (``entered``) and record offset in its file (``records_before``).

    Each block is aggregated for both possible initial states, reducing it to one state transition like a single line.
    """
    build_end_state_expr = "max_by(IF({} = 1, stays_open, opens), line)".format
    blocks_df = lines.groupBy("file_name", "block").agg(
        *aliased_exprs(
            opens=build_end_state_expr(_starts_in_quotes("0")),
            stays_open=build_end_state_expr(_starts_in_quotes("1")),
            records=f"array(count_if({_starts_record('0')}), count_if({_starts_record('1')}))",
        )
    )
    record_offset_expr = f"coalesce(sum(records[int(entered)]) OVER ({_BLOCK_WINDOW} {_PRECEDING_ROWS_FRAME}), 0)"
    return (
        _with_quote_state(blocks_df, _BLOCK_WINDOW)
        .select("*", *aliased_exprs(entered=_starts_in_quotes("0")))
        .select(
            "file_name",
            "block",
            "entered",
            *aliased_exprs(records_before=record_offset_expr),
        )
    )


def _with_quote_state(steps: DataFrame, window_spec: str) -> DataFrame:
    """Add the columns used by ``_starts_in_quotes``, computed over the preceding steps (lines or blocks).

    Each step either resets the quote state to a fixed value, preserves it or flips it. The state before
    any step is therefore determined by the last ``reset`` and the number of ``flips`` since.
    """
    over_preceding = f"OVER ({window_spec} {_PRECEDING_ROWS_FRAME})"
    steps = steps.select(
        "*", *aliased_exprs(flips=f"count_if(opens > stays_open) {over_preceding}")
    )
    return steps.select(
        "*",
        *aliased_exprs(
            reset=f"last(IF(opens = stays_open, opens + flips, NULL), true) {over_preceding}"
        ),
    )


def _starts_in_quotes(initial_state: str) -> str:
    """Build SQL that is 1 if a line or block starts inside quotes and 0 otherwise, given the first one's state."""
    return f"(coalesce(reset, {initial_state}) + flips) % 2"


def _starts_record(initial_state: str) -> str:
    return f"{_starts_in_quotes(initial_state)} = 0 AND NOT blank"


def _split_fields(record: str) -> str:
    raw_fields = (
        f"regexp_extract_all({record} || ',', {literal(f'({_FIELD_PATTERN}),')})"
    )
    unquoted = """IF(field LIKE '"%"', replace(substr(field, 2, length(field) - 2), '""', '"'), field)"""
    return f"""IF(contains({record}, '"'), transform({raw_fields}, field -> {unquoted}), split({record}, ','))"""


def _parse_value(text: str, data_type: str) -> str:
    if data_type == "string":
        return text
    cast_expr = f"try_cast({text} AS {data_type})"
    if data_type == "double":
        cast_expr = finite_or_null(cast_expr)
    return f"IF({text} RLIKE {literal(_TYPE_PATTERNS[data_type])}, {cast_expr}, NULL)"
