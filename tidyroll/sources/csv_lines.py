"""Parse CSV files into records in parallel, including quoted fields that contain line breaks.

Spark's `multiLine` reader assigns a whole file to one task, because a split cannot tell whether it
starts inside a quoted field. Here each split evaluates both cases, a pass over one summary row per
split resolves the actual starting state, and the lines of each record are then reassembled.
"""

from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    lit,
    regexp_extract_all,
    rtrim,
    when,
)

from tidyroll.errors import InputError
from tidyroll.functions.csv_text import has_unclosed_quote
from tidyroll.operators.combine import summarise
from tidyroll.sources.source_order import (
    LOCATION_COLUMNS,
    collect_splits,
    with_source_location,
    join_split_values,
    with_ids,
)
from tidyroll.storage import materialise

_LINE = r"[^\r\n]*+(?:\r\n?+|\n)"
_BLANK_LINE = r"\A[ \t\r\n]*+\z"
_RUNNING_WINDOW = "OVER (PARTITION BY split ORDER BY id)"


def read_lines(spark: SparkSession, path: str, line_sep: str) -> DataFrame:
    """Read each line as a `record` with its source location, keeping its LF, CRLF or CR ending.

    Spark splits the files at the `line_sep` character, which only affects how evenly they are split.
    """
    text = concat("value", lit(line_sep))
    source_df = with_source_location(spark.read.text(path, lineSep=line_sep), text)
    has_cr_and_lf = col("record").contains("\r") & col("record").contains("\n")
    lines = when(has_cr_and_lf, regexp_extract_all("record", lit(_LINE), 0)).otherwise(
        array("record")
    )
    return source_df.withColumn("record", explode(lines))


def parse_single_line_records(lines: DataFrame) -> DataFrame:
    """Return each non-blank line as a record with an id."""
    records_df = lines.where(~col("record").rlike(_BLANK_LINE)).withColumn(
        "record", _strip_line_ending()
    )
    return materialise(with_ids(records_df), "records")


def parse_multiline_records(lines: DataFrame) -> DataFrame:
    """Assemble lines into records, each with an id and the source location of its first line."""
    line = col("record")
    quote_transition = array(
        has_unclosed_quote(line), has_unclosed_quote(concat(lit('"'), line))
    )
    quote_state_df = _with_quote_state(
        with_ids(lines).withColumns(
            {"effect": quote_transition, "blank": line.rlike(_BLANK_LINE)}
        )
    )
    record_count_exprs = (
        f"count_if(NOT (open_before[{initial_state}] OR blank)) {_RUNNING_WINDOW}"
        for initial_state in (0, 1)
    )
    staged_df = materialise(
        quote_state_df.selectExpr(
            "*", f"array({', '.join(record_count_exprs)}) AS started"
        ),
        "lines",
    )

    resolved_df = join_split_values(
        staged_df, _resolve_split_states(staged_df), "inside int, earlier bigint"
    ).selectExpr(
        "*",
        "earlier + started[inside] AS number",
        "open_before[inside] OR open_after[inside] AS is_piece",
    )
    single_line_df = resolved_df.where("NOT is_piece AND NOT blank").selectExpr(
        *LOCATION_COLUMNS, "record", "number AS id"
    )
    multiline_df = summarise(
        resolved_df.where("is_piece"),
        ["path", "number"],
        start="min(start)",
        split="min_by(split, start)",
        record="array_join(sort_array(collect_list(struct(start, id, record))).record, '')",
    )
    return single_line_df.union(
        multiline_df.select(*LOCATION_COLUMNS, "record", "number")
    ).withColumn("record", _strip_line_ending())


def _strip_line_ending() -> Column:
    return rtrim("record", lit("\r\n"))


def _resolve_split_states(lines: DataFrame) -> list[tuple[int, int, int]]:
    """Return each split's id, whether it starts inside quotes, and the number of records that start before it."""
    splits = collect_splits(
        lines, open_after="max_by(open_after, id)", started="max(started)"
    )
    split_states, record_offset = [], 0
    for path, file_splits in groupby(splits, lambda split: split.path):
        in_quotes = False
        for split in file_splits:
            split_states.append((split.split, int(in_quotes), record_offset))
            record_offset = record_offset + split.started[in_quotes]
            in_quotes = split.open_after[in_quotes]
        if in_quotes:
            raise InputError(f"a quote is never closed: {path}")
    return split_states


def _with_quote_state(lines: DataFrame) -> DataFrame:
    """Add `open_before` and `open_after`: whether a quote is open before and after each line.

    Like the line's state transition (`effect`), each is a pair: the state if the split starts outside
    quotes, and if it starts inside them. A line resets the state to a fixed value, toggles it or leaves
    it unchanged, so the state follows from the parity of the toggles since the last reset.
    """
    last_reset_sql = f"max(if(effect[0] = effect[1], flips - int(effect[0]), NULL)) {_RUNNING_WINDOW}"
    open_after_exprs = (
        f"(flips - ifnull({last_reset_sql}, {-initial_state})) % 2 = 1"
        for initial_state in (0, 1)
    )
    return (
        lines.selectExpr("*", f"count_if(effect[0]) {_RUNNING_WINDOW} AS flips")
        .selectExpr("*", f"array({', '.join(open_after_exprs)}) AS open_after")
        .selectExpr(
            "* EXCEPT (effect, flips)",
            f"lag(open_after, 1, array(false, true)) {_RUNNING_WINDOW} AS open_before",
        )
    )
