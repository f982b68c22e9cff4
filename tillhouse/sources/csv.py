"""CSV parsing: read files as lines, split lines into string fields, and cast fields to their declared types.

Files are read as splittable text, so large files are parsed in parallel and an unclosed quote affects only its
own line. Lines are not sorted and never leave the JVM.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.functions.parsing import (
    unquote_field,
    split_fields,
    sql_string,
    parse_value,
)
from tillhouse.operators.joins import fits_broadcast
from tillhouse.session import pin
from tillhouse.sources.feeds import CsvFormat, Feed
from tillhouse.sources.files import TemporaryFolder, escape_glob
from tillhouse.sources.stage import (
    get_feed_paths,
    parse_first_line_no,
    parse_upload_name,
)

MALFORMED = "malformed"

# A split is the byte range of a stored file that is read by a single task.
_SPLIT_KEY = ["stored_name", "split_start"]


def read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read all lines from the given files and directories, with the columns of :func:`add_split_metadata`."""
    return add_split_metadata(spark.read.text([escape_glob(path) for path in paths]))


def add_split_metadata(text_scan: DataFrame) -> DataFrame:
    """Project a batch or streaming text scan to ``line_text``, its split key and an ``is_empty`` flag."""
    return text_scan.selectExpr(
        "_metadata.file_name AS stored_name",
        "_metadata.file_block_start AS split_start",
        "value = '' AS is_empty",
        "value AS line_text",
    )


class MaterializedLines:
    """Lines with split metadata, materialized as Parquet so they can be numbered and reread without parsing.

    A text scan has no line numbers, but it can assign consecutive IDs within a split. Per-split line counts give
    the offsets that convert those IDs to line numbers. This replaces a sort with a join against one row per split.
    """

    def __init__(
        self,
        lines: DataFrame,
        csv_format: CsvFormat,
        scratch: TemporaryFolder | None = None,
    ):
        self._header_lines = int(csv_format.header)
        self._lines = pin(
            lines.withColumn("line_id", F.monotonically_increasing_id()), scratch
        )
        splits = self._lines.groupBy(*_SPLIT_KEY).agg(
            F.min("line_id").alias("first_id"), F.count("*").alias("lines")
        )
        preceding_line_count = F.sum("lines").over(
            Window.partitionBy("stored_name").orderBy("split_start")
        ) - F.col("lines")
        offset = (
            parse_first_line_no("stored_name")
            + preceding_line_count
            - F.col("first_id")
        )
        self._splits = pin(
            splits.select(
                *_SPLIT_KEY,
                parse_upload_name("stored_name"),
                offset.alias("line_offset"),
            ),
            scratch,
        )

    def read(self, *excluded_files: DataFrame) -> DataFrame:
        """Return the lines with ``file_name``, ``line_no`` and ``is_record`` (false for headers and empty lines).

        Files whose ``file_name`` appears in any of ``excluded_files`` are skipped.
        """
        splits = self._splits
        for files in excluded_files:
            splits = splits.join(
                files.select("file_name").distinct(), "file_name", "left_anti"
            )
        return self._lines.join(
            F.broadcast(splits) if fits_broadcast(self._splits) else splits, _SPLIT_KEY
        ).selectExpr(
            "* EXCEPT (stored_name, split_start, is_empty, line_id, line_offset)",
            "line_id + line_offset AS line_no",
            f"NOT is_empty AND line_id + line_offset > {self._header_lines} AS is_record",
        )


def split_lines_into_columns(lines: DataFrame, feed: Feed) -> DataFrame:
    """Split each line into the feed's columns as strings, and add an ``is_well_formed`` flag."""
    tokenized = lines.selectExpr(
        "*",
        _build_single_eval_expr(
            {"_fields": split_fields("line_text", feed.format.delimiter)}
        ),
    )
    return tokenized.selectExpr(
        "* EXCEPT (_fields)",
        f"array_size(_fields) <=> {len(feed.columns)} AS is_well_formed",
        *[
            f"{unquote_field(f'get(_fields, {index})', feed.format.null_if)} AS `{name}`"
            for index, name in enumerate(feed.columns)
        ],
    )


def read_csv(spark: SparkSession, stage: str, feed: Feed) -> DataFrame:
    """Read a feed's well-formed records as string columns, with their ``file_name``. Types are not validated."""
    lines = MaterializedLines(
        read_lines(spark, get_feed_paths(spark, stage, feed.folder)), feed.format
    ).read()
    return (
        split_lines_into_columns(lines.filter("is_record"), feed)
        .filter("is_well_formed")
        .select("file_name", *feed.columns)
    )


def cast_to_schema(raw_records: DataFrame, schema: StructType) -> DataFrame:
    """Cast string columns to their declared types. ``reject_reason`` names the first column that fails to cast."""
    reject_clauses = [
        f"WHEN `{name}` IS NOT NULL AND {_typed_column_name(name)} IS NULL THEN {sql_string(name)}"
        for name in schema.names
    ]
    return _with_typed_values(raw_records, schema).selectExpr(
        *[
            (
                f"{_typed_column_name(name)} AS `{name}`"
                if name in schema.names
                else f"`{name}`"
            )
            for name in raw_records.columns
        ],
        f"CASE {' '.join(reject_clauses)} END AS reject_reason",
    )


def parse_lines(lines: DataFrame, feed: Feed) -> DataFrame:
    """Parse each line into typed columns. Invalid lines get a ``reject_reason`` and keep their ``raw_line``."""
    return cast_to_schema(
        split_lines_into_columns(lines, feed), feed.layout
    ).selectExpr(
        "* EXCEPT (line_text, is_well_formed, reject_reason)",
        f"if(is_well_formed, reject_reason, '{MALFORMED}') AS reject_reason",
        "if(is_well_formed AND reject_reason IS NULL, NULL, line_text) AS raw_line",
    )


def profile_type_conformance(raw_records: DataFrame, schema: StructType) -> DataFrame:
    """Count the null, valid and invalid values of each column in ``schema``. Empty input yields no rows."""
    count_exprs = [f"""struct(
            {sql_string(name)} AS column_name,
            count(*) - count(`{name}`) AS null_values,
            count({_typed_column_name(name)}) AS good_values,
            count(`{name}`) - count({_typed_column_name(name)}) AS bad_values
        )""" for name in schema.names]
    summary_expr = f"if(count(*) > 0, array({', '.join(count_exprs)}), NULL) AS counts"
    return (
        _with_typed_values(raw_records, schema)
        .selectExpr(summary_expr)
        .select(F.inline("counts"))
    )


def _with_typed_values(raw_records: DataFrame, schema: StructType) -> DataFrame:
    cast_exprs = {
        _typed_column_name(field.name): parse_value(f"`{field.name}`", field.dataType)
        for field in schema
    }
    return raw_records.selectExpr("*", _build_single_eval_expr(cast_exprs))


def _build_single_eval_expr(column_exprs: dict[str, str]) -> str:
    """Wrap expressions in a one-row generator, as Spark would inline a plain projection into every filter using it."""
    return f"inline(array(struct({', '.join(f'{expr} AS {name}' for name, expr in column_exprs.items())})))"


def _typed_column_name(name: str) -> str:
    return f"`_typed_{name}`"
