"""Queries that list, read and load the staged CSV files."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from tillhouse.jobs.steps import get_file_statuses, load_feeds
from tillhouse.operators.joins import stack
from tillhouse.plans.inputs import create_stage, read_uploads, open_warehouse
from tillhouse.session import run_concurrently
from tillhouse.sources import feeds
from tillhouse.sources import stage as staging
from tillhouse.sources.csv import profile_type_conformance, read_csv
from tillhouse.sources.feeds import ALL_FEEDS, Feed
from tillhouse.sources.loader import LoadMode, OnError, load_feed
from tillhouse.sources.tables import read_table, get_table_path


def _cast_field_sql(field: StructField) -> str:
    name = field.name
    type_name = field.dataType.typeName()
    if type_name == "varchar":
        return f"CASE WHEN length({name}) <= {field.dataType.length} THEN {name} END"
    pattern, sql_type = {
        "long": (r"[+-]?\d+", "BIGINT"),
        "decimal": (r"[+-]?\d+(\.\d+)?", "DECIMAL(10, 2)"),
        "date": (r"\d{4}-\d\d-\d\d", "DATE"),
        "timestamp_ntz": (r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d", "TIMESTAMP"),
    }[type_name]
    return f"CASE WHEN regexp_full_match({name}, '{pattern}') THEN TRY_CAST({name} AS {sql_type}) END"


def text_records_sql(feed: Feed) -> str:
    """Build a subquery that parses a feed's records into string columns with a ``well_formed`` flag."""
    pattern = "^" + ",".join(['("(?:[^"]|"")*"|[^",]*)'] * len(feed.columns)) + "$"
    select_exprs = []
    for name in feed.columns:
        expr = f"""CASE WHEN f.{name} LIKE '"%' THEN replace(f.{name}[2:-2], '""', '"') ELSE nullif(f.{name}, '') END"""
        for token in feed.format.null_if:
            expr = f"nullif({expr}, '{token}')"
        select_exprs.append(f"{expr} AS {name}")
    return f"""(
        SELECT folder, file_name, line_no, line_text, regexp_matches(line_text, '{pattern}') AS well_formed,
               {", ".join(select_exprs)}
        FROM (SELECT *, regexp_extract(line_text, '{pattern}', {feed.columns}) AS f FROM stage_lines)
        WHERE folder = '{feed.folder}' AND line_no > 1 AND line_text <> ''
    )"""


def typed_records_sql(feed: Feed) -> str:
    """Build a subquery that casts a feed's records to its schema and sets ``reject_reason`` on invalid records."""
    reject_cases = [
        f"WHEN {f.name} IS NOT NULL AND {_cast_field_sql(f)} IS NULL THEN '{f.name}'"
        for f in feed.layout
    ]
    return f"""(
        SELECT folder, file_name, line_no, line_text,
               CASE WHEN NOT well_formed THEN 'malformed' {" ".join(reject_cases)} END AS reject_reason,
               {", ".join(f"{_cast_field_sql(f)} AS {f.name}" for f in feed.layout)}
        FROM {text_records_sql(feed)}
    )"""


def good_records_sql(feed: Feed) -> str:
    """Build a subquery of the valid records, matching a load that skips invalid ones."""
    return f"(FROM {typed_records_sql(feed)} WHERE reject_reason IS NULL)"


def accepted_records_sql(feed: Feed) -> str:
    """Build a subquery of the records from files with no validation errors."""
    return f"(FROM {typed_records_sql(feed)} QUALIFY count(reject_reason) OVER (PARTITION BY file_name) = 0)"


LIST_STAGE_SQL = """
    SELECT folder, file_name, strlen(content) AS size_bytes, md5(content) AS md5
    FROM (
        SELECT folder, file_name, string_agg(line_text || chr(13) || chr(10), '' ORDER BY line_no) AS content
        FROM stage_lines GROUP BY ALL
    )
"""


def list_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every staged file with its size and checksum."""
    return staging.list_stage(
        spark, create_stage(read_table(spark, data_dir, "stage_lines"))
    )


RESENT_FILES_SQL = f"""
    SELECT folder, file_name, min(file_name) OVER (PARTITION BY folder, md5) AS original_name, size_bytes
    FROM ({LIST_STAGE_SQL}) QUALIFY file_name > original_name
"""


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged files that duplicate an earlier file under a new name and would load the same data twice."""
    return staging.find_duplicate_files(read_table(spark, data_dir, "stage_lines"))


CSV_DIALECT_SQL = f"""
    SELECT file_name, customer_id, first_name, last_name, email, phone, address
    FROM {text_records_sql(feeds.FOOD_CUSTOMERS)} WHERE well_formed
"""


def csv_dialect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read food customer files as strings, skipping headers, unquoting fields and preserving quoted empty strings."""
    return read_csv(
        spark,
        create_stage(read_uploads(spark, data_dir, [feeds.FOOD_CUSTOMERS])),
        feeds.FOOD_CUSTOMERS,
    )


CSV_NULL_TOKENS_SQL = f"""
    SELECT file_name, customer_id, customer_name, city, state, membership
    FROM {text_records_sql(feeds.CUSTOMERS)} WHERE well_formed
"""


def csv_null_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read retail customer files as strings, converting the configured null tokens to null."""
    return read_csv(
        spark,
        create_stage(read_uploads(spark, data_dir, [feeds.CUSTOMERS])),
        feeds.CUSTOMERS,
    )


CONFORM_SCHEMA_SQL = " UNION ALL ".join(f"""
    SELECT folder, '{field.name}' AS column_name, count(*) - count({field.name}) AS null_values,
           count({_cast_field_sql(field)}) AS good_values, count({field.name}) - good_values AS bad_values
    FROM {text_records_sql(feed)} WHERE well_formed GROUP BY folder
    """ for feed in ALL_FEEDS for field in feed.layout)


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, valid and invalid values in each feed column, based on its declared type and length."""
    stage_url = create_stage(read_uploads(spark, data_dir, ALL_FEEDS))
    raw_dfs = run_concurrently(
        spark, [partial(read_csv, spark, stage_url, feed) for feed in ALL_FEEDS]
    )
    return stack(
        profile_type_conformance(raw_df, feed.layout).select(
            F.lit(feed.folder).alias("folder"), "*"
        )
        for feed, raw_df in zip(ALL_FEEDS, raw_dfs)
    )


_ALL_RECORDS = " UNION ALL ".join(
    f"SELECT folder, file_name, line_no, reject_reason FROM {typed_records_sql(feed)}"
    for feed in ALL_FEEDS
)
LOAD_CSV_SQL = f"""
    WITH records AS ({_ALL_RECORDS})
    SELECT folder, file_name, if(count(reject_reason) = 0, 'LOADED', 'LOAD_FAILED') AS status,
           count(line_no) AS rows_parsed, if(count(reject_reason) = 0, count(line_no), 0) AS rows_loaded,
           count(reject_reason) AS errors_seen, min(line_no) FILTER (reject_reason IS NOT NULL) AS first_error_line
    FROM (SELECT DISTINCT folder, file_name FROM stage_lines WHERE folder IN {[feed.folder for feed in ALL_FEEDS]})
    LEFT JOIN records USING (folder, file_name)
    GROUP BY folder, file_name
"""


def load_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load every feed into its typed table, atomically per file, and return each file's load status."""
    stage_url = create_stage(read_uploads(spark, data_dir, ALL_FEEDS))
    return get_file_statuses(
        load_feeds(
            open_warehouse(spark, output), stage_url, ALL_FEEDS, LoadMode.NEW_FILES
        )
    )


LOAD_SKIP_ERRORS_SQL = f"""
    SELECT file_name, sale_id, customer_id, product_id, branch_id, date_id, quantity, total_amount
    FROM {good_records_sql(feeds.FACT_SALES)}
    UNION ALL BY NAME
    SELECT file_name, reject_reason, line_text AS raw_line
    FROM {typed_records_sql(feeds.FACT_SALES)} WHERE reject_reason IS NOT NULL
"""


def load_skip_errors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load valid records from the fact files and return the union of loaded and rejected records."""
    feed = replace(feeds.FACT_SALES, keep_origin=True)
    warehouse = open_warehouse(spark, output)
    load_feed(
        warehouse,
        create_stage(read_uploads(spark, data_dir, [feed])),
        feed,
        on_error=OnError.CONTINUE,
    )
    rejects_df = warehouse.read(feed.rejects_table).select(
        "file_name", "reject_reason", "raw_line"
    )
    return (
        warehouse.read(feed.table)
        .select("file_name", *feed.columns)
        .unionByName(rejects_df, allowMissingColumns=True)
    )


LOAD_NEW_FILES_SQL = f"""
    SELECT run_no::INT AS run_no, file_name,
           if(run_no > first_run AND status = 'LOADED', 'SKIPPED', status) AS status,
           if(run_no > first_run, 0, rows_loaded) AS rows_loaded
    FROM (SELECT *, if(file_name < '2026-10-28', 1, 2) AS first_run FROM ({LOAD_CSV_SQL})),
         unnest(generate_series(first_run, 3)) AS runs(run_no)
    WHERE folder = 'retail/new_sales'
"""


def load_new_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    first_run_day: str = "2026-10-28",
) -> DataFrame:
    """Run three incremental sales loads: on ``first_run_day``, after the remaining uploads, and with no new files."""
    uploads_df = read_uploads(spark, data_dir, [feeds.NEW_SALES])
    in_first_run = F.col("file_name") < first_run_day
    warehouse = open_warehouse(spark, output)
    stage_url = create_stage(uploads_df.filter(in_first_run))
    runs = [load_feed(warehouse, stage_url, feeds.NEW_SALES)]
    staging.write_lines_to_stage(uploads_df.filter(~in_first_run), stage_url)
    runs += [
        load_feed(warehouse, stage_url, feeds.NEW_SALES),
        load_feed(warehouse, stage_url, feeds.NEW_SALES),
    ]
    return stack(
        run.files.select(
            F.lit(run_no).alias("run_no"), "file_name", "status", "rows_loaded"
        )
        for run_no, run in enumerate(runs, start=1)
    )


LOAD_FORCE_SQL = f"""
    WITH once AS (
        SELECT sale_id, customer_id, product_id, branch_id, quantity, sale_date, total_amount
        FROM {accepted_records_sql(feeds.SALES_HISTORY)}
    )
    FROM once UNION ALL FROM once
"""


def load_force(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the sales history files, force a reload of the same files and return the resulting table."""
    feed = feeds.SALES_HISTORY
    warehouse = open_warehouse(spark, output)
    stage_url = create_stage(read_uploads(spark, data_dir, [feed]))
    load_feed(warehouse, stage_url, feed)
    load_feed(warehouse, stage_url, feed, LoadMode.FORCE)
    return warehouse.read(feed.table)


REPLACE_TABLE_SQL = f"""
    SELECT product_id, product_name, category, brand, price FROM {accepted_records_sql(feeds.PRODUCTS)}
"""


def replace_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run a full refresh of the product table from the staged files and return the result."""
    feed = feeds.PRODUCTS
    warehouse = open_warehouse(spark, output)
    warehouse.table(feed.table).adopt(get_table_path(data_dir, feed.table))
    load_feed(
        warehouse,
        create_stage(read_uploads(spark, data_dir, [feed])),
        feed,
        LoadMode.REPLACE,
    )
    return warehouse.read(feed.table)
