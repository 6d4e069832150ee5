"""Read and write CSV reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import call_function, lit, when
from pyspark.sql.types import DoubleType

from landloom.functions.points import is_finite
from landloom.functions.text import named
from landloom.operators.ordering import SortOrder
from landloom.sources.outputs import OutputFolder, require_path

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_DECIMAL_FORMAT = "0.0" + "#" * 339


def write_report(
    report: DataFrame,
    folder: str,
    order: SortOrder = (),
    columns: Sequence[str] | None = None,
) -> None:
    """Write a CSV report with a header, overwriting any previous output.

    Doubles are written without scientific notation. A small report is one file; a large one spans
    several files whose names sort in row order. Without ``order``, the input order is preserved.
    """

    def format_column(name):
        value = named(name)
        if not isinstance(report.schema[name].dataType, DoubleType):
            return value
        formatted = call_function("format_number", value, lit(_DECIMAL_FORMAT))
        return (
            when(is_finite(value), formatted)
            .otherwise(value.cast("string"))
            .alias(name)
        )

    output = OutputFolder(report.sparkSession, folder)
    staging_path = output.draft()
    df = report.orderBy(*order) if order else report
    df.select(*map(format_column, columns or report.columns)).write.options(
        **_CSV_OPTIONS
    ).csv(staging_path)
    output.publish(staging_path)


def read_report(
    spark: SparkSession, location: str, schema: str | None = None
) -> DataFrame:
    """Read a CSV report. Without a schema, all columns are read as strings."""
    reader = spark.read.options(**_CSV_OPTIONS, multiLine=True, nullValue="\0")
    return reader.csv(require_path(spark, location, "the report"), schema)
