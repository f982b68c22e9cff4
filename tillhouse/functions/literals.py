"""Convert Python values to typed Spark literals."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from tillhouse.functions.parsing import is_parsable_type, sql_string, parse_value


def typed_literal(value: object, data_type: DataType) -> Column:
    """Return ``value`` as a literal cast to ``data_type``, such as a string to a date or an integer to a decimal.

    Casting the literal rather than the column allows predicate pushdown to the Parquet scan.
    """
    return F.lit(value).cast(data_type)


def cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of ``schema`` by name and cast them to its types. A missing column raises an error."""
    return df.selectExpr(
        *[
            f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in schema
        ]
    )


def literal_row(
    spark: SparkSession, schema: StructType, values: Mapping[str, object]
) -> DataFrame:
    """Build a single-row DataFrame with ``schema`` from values keyed by column name. Omitted columns are null."""
    unknown_columns = sorted(set(values) - set(schema.names))
    if unknown_columns:
        raise ValueError(f"No such columns: {unknown_columns}")
    null_row = spark.range(1, numPartitions=1).selectExpr(
        *[f"NULL AS `{name}`" for name in schema.names]
    )
    return cast_to_schema(
        null_row.withColumns({name: F.lit(value) for name, value in values.items()}),
        schema,
    )


def validated_row(
    spark: SparkSession, schema: StructType, values: Mapping[str, object]
) -> DataFrame:
    """Like :func:`literal_row`, but raise ``ValueError`` for values a load would reject, such as a quantity of 1.9."""
    fields = [
        field
        for field in schema
        if values.get(field.name) is not None and is_parsable_type(field.dataType)
    ]
    parse_exprs = [
        parse_value(sql_string(str(values[field.name])), field.dataType)
        for field in fields
    ]
    checks = (
        spark.range(1, numPartitions=1)
        .selectExpr(*[f"{expr} IS NOT NULL" for expr in parse_exprs])
        .first()
    )
    if invalid := [
        f"{field.name} = {values[field.name]!r}"
        for field, is_valid in zip(fields, checks)
        if not is_valid
    ]:
        raise ValueError(f"These values do not fit their columns: {', '.join(invalid)}")
    return literal_row(spark, schema, values)


def empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so joins and unions with it are optimized away."""
    return literal_row(spark, schema, {}).limit(0)
