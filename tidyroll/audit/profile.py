"""Exact column profiling for raw tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tidyroll.datasets import ROW_NO
from tidyroll.functions.names import quote_identifier
from tidyroll.functions.text import strip
from tidyroll.operators.combine import summarise


def profile_columns(df: DataFrame) -> DataFrame:
    """Return null, distinct and top-value counts per column, plus blank and padded counts for string columns.

    A single scan counts every (column, value) pair with partial aggregation, so skewed values
    are combined before the shuffle and each distinct string is checked once.
    """
    dtypes = {name: dtype for name, dtype in df.dtypes if name != ROW_NO}
    casts = (
        (
            f"string(unix_micros({quote_identifier(name)}))"
            if dtype == "timestamp"
            else f"string({quote_identifier(name)})"
        )
        for name, dtype in dtypes.items()
    )
    cells = df.selectExpr(f"posexplode(array({', '.join(casts)})) AS (position, value)")
    # Add a zero-count null per column so that an empty table's profile still lists every column.
    placeholders = df.sparkSession.range(len(dtypes), numPartitions=1).selectExpr(
        "int(id)", "NULL", "0"
    )
    value_counts = summarise(cells, ["position", "value"], copies="count(*)").union(
        placeholders
    )

    is_text = lit([dtype == "string" for dtype in dtypes.values()])[col("position")]
    annotated = value_counts.withColumns(
        {
            "column_name": lit(list(dtypes))[col("position")],
            "is_text": is_text,
            "stripped": strip("value"),
        }
    )
    return summarise(
        annotated,
        ["column_name"],
        row_count="sum(copies)",
        nulls="sum(if(value IS NULL, copies, 0))",
        distinct_values="count(value)",
        top_count="max(if(value IS NULL, 0, copies))",
        blanks="sum(if(stripped = '', copies, 0)) FILTER (WHERE is_text)",
        padded="sum(if(stripped != '' AND stripped != value, copies, 0)) FILTER (WHERE is_text)",
        max_length="max(bigint(length(value))) FILTER (WHERE is_text)",
    )
