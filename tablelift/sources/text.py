"""Read and write delimited text in the format of PostgreSQL's `COPY ... (FORMAT text)`.

Fields are separated by tabs, `\\N` is null, and line breaks inside a value are escaped. Each row
is therefore exactly one line, so Spark can split even a single large file across tasks, which it
cannot do with multiline CSV.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    AtomicType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tablelift.errors import SchemaError
from tablelift.functions.strings import replace_all
from tablelift.operators.screening import ValidationResult
from tablelift.workspace import materialize

# The format's null marker and backslash escape sequences.
NULL_MARKER = "\\N"
_CONTROL_ESCAPES = {
    "\b": "\\b",
    "\f": "\\f",
    "\n": "\\n",
    "\r": "\\r",
    "\t": "\\t",
    "\v": "\\v",
}
_VALID_ESCAPES_PATTERN = r"\A(?:[^\\]++|\\[\\bfnrtv])*+\z"

_DATE_PATTERN = r"[+-]?[0-9]{4,}-[0-9]{2}-[0-9]{2}"
_TIMESTAMP_PATTERN = (
    rf"{_DATE_PATTERN}[ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\.[0-9]{{1,6}}0*)?"
)
_FLOAT_PATTERN = r"[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|Infinity)|NaN"
# Valid literals for each type. A cast alone would also accept strings with only a valid prefix.
_TYPE_PATTERNS = {
    BooleanType: r"(?i:t|f|true|false)",
    IntegralType: r"[+-]?[0-9]+",
    FloatType: _FLOAT_PATTERN,
    DoubleType: _FLOAT_PATTERN,
    DateType: _DATE_PATTERN,
    TimestampNTZType: _TIMESTAMP_PATTERN,
    TimestampType: rf"{_TIMESTAMP_PATTERN}(Z|[+-][0-9]{{2}}(:[0-9]{{2}}){{0,2}})?",
}


def write_text(df: DataFrame, path: str) -> None:
    """Write a DataFrame as text files in a new folder."""
    _require_scalars(df.schema)
    escapes = {"\\": "\\\\", **_CONTROL_ESCAPES}
    fields = []
    for column in df.schema:
        # Unlike `cast`, `try_cast` never formats a decimal in scientific notation.
        text = F.col(column.name).try_cast("string")
        if isinstance(column.dataType, StringType):
            text = replace_all(text, escapes)
        fields.append(F.coalesce(text, F.lit(NULL_MARKER)))
    df.select(F.concat_ws("\t", *fields)).write.mode("errorifexists").text(path)


def read_text(spark: SparkSession, path: str, schema: StructType) -> ValidationResult:
    """Read text files using a declared schema.

    Invalid values are never coerced to null. A malformed line is rejected unparsed, with its
    `file` and a `reason` that names the first invalid column.
    """
    _require_scalars(schema)
    lines_df = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("value").alias("line"),
        F.split("value", "\t").alias("fields"),
    )
    values = []
    rejection_reasons = [
        F.when(~F.is_valid_utf8("line"), "not UTF-8"),
        F.when(F.size("fields") != len(schema), f"expected {len(schema)} fields"),
    ]
    for position, column in enumerate(schema):
        text = F.get("fields", position)
        value = _parse_field(text, column.dataType)
        values.append(F.when(text != NULL_MARKER, value).alias(column.name))
        error_message = f"{column.name} is not a valid {column.dataType.simpleString()}"
        rejection_reasons.append(
            F.when((text != NULL_MARKER) & value.isNull(), error_message)
        )

    validated_df = lines_df.withColumn("reason", F.coalesce(*rejection_reasons))
    is_valid = F.col("reason").isNull()
    # Materialize to parse only once; each of the two outputs then reads only its own columns.
    parsed_df = materialize(
        validated_df.select(
            "reason",
            F.when(is_valid, F.struct(*values)).alias("typed"),
            F.when(
                ~is_valid, F.struct("file", F.make_valid_utf8("line").alias("line"))
            ).alias("raw"),
        )
    )
    return ValidationResult(
        accepted=parsed_df.filter(is_valid).select("typed.*"),
        rejected=parsed_df.filter(~is_valid).select("raw.*", "reason"),
    )


def _parse_field(text: Column, data_type: DataType) -> Column:
    """Parse a field as `data_type`, returning null if it is invalid."""
    if not isinstance(data_type, StringType):
        return F.when(_is_valid_literal(text, data_type), text.try_cast(data_type))
    # Split on escaped backslashes first so that they cannot start another escape sequence.
    unescape_map = {escape: character for character, escape in _CONTROL_ESCAPES.items()}
    segments = F.transform(
        F.split(text, r"\\\\"), lambda part: replace_all(part, unescape_map)
    )
    return F.when(~text.contains("\\"), text).when(
        text.rlike(_VALID_ESCAPES_PATTERN), F.array_join(segments, "\\")
    )


def _is_valid_literal(text: Column, data_type: DataType) -> Column:
    """Check that the entire string is a `data_type` literal needing no rounding or truncation."""
    if isinstance(data_type, DecimalType):
        return text.rlike(rf"\A[+-]?[0-9]*(\.[0-9]{{0,{data_type.scale}}}0*)?\z")
    for type_class, pattern in _TYPE_PATTERNS.items():
        if isinstance(data_type, type_class):
            return text.rlike(rf"\A({pattern})\z")
    return text.try_cast(data_type).cast("string") == text


def _require_scalars(schema: StructType) -> None:
    for column in schema:
        if (
            not isinstance(column.dataType, AtomicType)
            or column.dataType == BinaryType()
        ):
            raise SchemaError(
                f"{column.name} is {column.dataType.simpleString()}, not text-like"
            )
