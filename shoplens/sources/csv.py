"""CSV readers.

Both readers read every field as text first and bind columns by the header
name, then convert the typed columns by name with ``try_cast`` semantics. An
explicit CSV schema would bind by position, and schema inference would need an
extra pass over the data and turn ``0010004711`` into ``10004711``.

Quotes follow RFC 4180 (a quote inside a quoted field is doubled). Large files
are split over many tasks unless quoted fields contain line breaks: then only
reading a file from its start tells lines and values apart. Unless the caller
knows, a first look at the quotes of all lines decides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions.parsing import to_double
from shoplens.sources.schemas import RAW_SCHEMAS

# Field values that count as missing, matched exactly and case-sensitively:
# the default missing-value markers of common dataframe tools.
MISSING_VALUE_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def holds_line_breaks(spark: SparkSession, path: str) -> bool:
    """Whether any value of the CSV files may contain a line break.

    A line that ends inside a quoted value has an odd number of quotes. The lines are
    counted in parallel, however large a file is.
    """
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"')))
    return not spark.read.text(path).where(quotes % 2 == 1).isEmpty()


def _text_reader(spark: SparkSession, path: str, multi_line: bool | None):
    if multi_line is None:
        multi_line = holds_line_breaks(spark, path)
    return (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("enforceSchema", False)  # a file with other or reordered columns fails instead of being misread
        .option("mode", "PERMISSIVE")
    )


def _convert(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Order known columns as in ``schema`` and convert them by name; keep extra columns."""
    fields = [f for f in schema.fields if f.name in df.columns]
    extra = [c for c in df.columns if c not in schema.fieldNames()]
    cols = []
    for f in fields:
        if isinstance(f.dataType, (T.StringType, T.StructType, T.ArrayType, T.MapType)):
            # Nested values have no CSV form; such a column is kept as its text.
            cols.append(F.col(f.name))
        elif isinstance(f.dataType, T.DoubleType):
            cols.append(to_double(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name).try_cast(f.dataType).alias(f.name))
    return df.select(*cols, *extra)


def read_csv_dataset(
    spark: SparkSession,
    path: str,
    schema: T.StructType | str | None = None,
    multi_line: bool | None = None,
    infer_schema: bool = False,
) -> DataFrame:
    """Read CSV files with a header, binding columns by header name.

    ``schema`` gives the wanted column order and types: a ``StructType``, the
    name of a raw table (``'tracks'``, ...), or ``None`` to keep every column as
    text. Values that do not convert become NULL. Repeated lines stay repeated.
    All files must have the same header; reading fails otherwise.

    Values may hold line breaks; only then each file is read by one task. ``multi_line``
    tells whether they do and saves the look at all lines.

    ``infer_schema=True`` (without ``schema``) lets Spark guess column types in
    an extra pass over the data; note that an all-digit identifier column then
    loses its leading zeros.
    """
    if isinstance(schema, str):
        schema = RAW_SCHEMAS[schema]
    reader = _text_reader(spark, path, multi_line)
    if infer_schema and schema is None:
        return reader.option("inferSchema", True).csv(path)
    df = reader.csv(path)
    if schema is None:
        return df
    return _convert(df, schema)


def read_object_csv(
    spark: SparkSession,
    uri: str,
    numeric_columns: tuple[str, ...] = ("order_value",),
    tokens: tuple[str, ...] = MISSING_VALUE_TOKENS,
    multi_line: bool | None = None,
) -> DataFrame:
    """Read UTF-8 CSV from any Hadoop-compatible location (``s3a://``, ``gs://``, ``abfss://``, local).

    A field equal to one of ``tokens`` becomes NULL; then ``numeric_columns``
    are converted to double and every other column stays text. A missing
    location raises Spark's path-not-found error instead of giving an empty table.
    """
    df = _text_reader(spark, uri, multi_line).option("encoding", "UTF-8").csv(uri)
    token_list = list(tokens)
    cols = []
    for c in df.columns:
        cleaned = F.when(~F.col(c).isin(token_list), F.col(c))
        if c in numeric_columns:
            cleaned = to_double(cleaned)
        cols.append(cleaned.alias(c))
    return df.select(*cols)
