"""Convert parsed files into rows, mapping fields to columns by each file's own header."""

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    get,
    ifnull,
    lit,
    replace,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from tidyroll.datasets import DATASETS, DATE_CELLS, ROW_NO, DatasetSpec
from tidyroll.functions.cells import null_if_token, parse_serial_timestamp, whole_number
from tidyroll.functions.csv_text import split_fields
from tidyroll.functions.dates import to_utc_ntz
from tidyroll.functions.names import deduplicate_names, quote_identifier
from tidyroll.operators.combine import summarise
from tidyroll.operators.standardise import with_column_once
from tidyroll.sources.uploads import filter_valid_files
from tidyroll.sources.xlsx import DATE_MARKER

# Files are distributed across tasks in chunks of this many lines, so a large file does not cause a straggler.
LINES_PER_CHUNK = 2_000
_FIRST_LINE = "first_line"

# Column names that jobs use internally. A source column with one of these names gets a numeric suffix.
_RESERVED_COLUMNS = (
    ROW_NO,
    DATE_CELLS,
    "file_id",
    "record_no",
    "delivery_id",
    "run_at",
    "phone_std",
)

# Header names with their zero-based positions. Duplicate names resolve to the first occurrence.
_COLUMNS = """transform(array_distinct(header),
                        name -> struct(name AS column_name, int(array_position(header, name)) - 1 AS position))"""


@dataclass
class DatasetStats:
    """A dataset's header `names` (most frequent first) and its counts of valid `records` and `refused` files."""

    names: list[str] = field(default_factory=list)
    records: int = 0
    refused: int = 0


def split_into_chunks(files: DataFrame) -> DataFrame:
    """Split each parsed file into one row per chunk of `lines`, with at least one row per file.

    Store files in this form: value sizes do not grow with the file, and a scan splits large files automatically.
    """
    offsets_sql = f"sequence(0, greatest(size(lines) - 1, 0), {LINES_PER_CHUNK})"
    chunk_sql = f"struct(start AS {_FIRST_LINE}, slice(lines, start + 1, {LINES_PER_CHUNK}) AS lines)"
    return files.selectExpr(
        "* EXCEPT (lines)", f"inline(transform({offsets_sql}, start -> {chunk_sql}))"
    )


def select_file_metadata(files: DataFrame) -> DataFrame:
    """Return one row per parsed file, without its lines. Accepts chunked or unchunked input."""
    first_chunks = (
        files.where(col(_FIRST_LINE) == 0) if _FIRST_LINE in files.columns else files
    )
    return first_chunks.drop(_FIRST_LINE, "lines")


def explode_lines(files: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one row per line: `file_id`, `passthrough_cols`, `record_no` (0 for the header) and `line`.

    Unchunked files are chunked and repartitioned first. Files stored after `split_into_chunks` need no shuffle.
    """
    if _FIRST_LINE not in files.columns:
        files = split_into_chunks(
            files.select("file_id", *passthrough_cols, "lines")
        ).repartition("file_id", _FIRST_LINE)
    lines = files.selectExpr(
        "file_id", *passthrough_cols, _FIRST_LINE, "posexplode(lines) AS (place, line)"
    )
    return lines.selectExpr(
        "file_id",
        *passthrough_cols,
        f"bigint({_FIRST_LINE} + place) AS record_no",
        "line",
    )


def explode_raw_cells(files: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Expand `explode_lines` to one row per header name, with `column_name`, `position` and the unquoted `text`."""
    lines = explode_lines(
        files.selectExpr("*", f"{_COLUMNS} AS columns"), *passthrough_cols, "columns"
    )
    exploded = lines.withColumn("fields", split_fields(col("line"))).selectExpr(
        "*", "inline(columns)"
    )
    return exploded.selectExpr(
        "* EXCEPT (columns, line, fields)", "get(fields, position) AS text"
    )


def explode_cells(files: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one `value` per data record and header name. Null tokens and missing fields become null."""
    cells = (
        explode_raw_cells(files, *passthrough_cols)
        .where("record_no > 0")
        .withColumn("value", null_if_token(col("text")))
    )
    return cells.drop("position", "text")


def parse_field_maps(files: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one row per data record, with `fields` as a map from header name to value."""
    records = _records(
        files.selectExpr("*", f"{_COLUMNS} AS columns"), *passthrough_cols, "columns"
    )
    field_map_sql = "map_from_arrays(columns.column_name, transform(columns.position, at -> get(fields, at)))"
    return records.selectExpr(
        *passthrough_cols, "file_id", "record_no", f"{field_map_sql} AS fields"
    )


def collect_dataset_stats(files: DataFrame) -> dict[str, DatasetStats]:
    """Collect per-dataset statistics from parsed files, using a single aggregation with one row per header name."""
    metadata = select_file_metadata(files).where(col("dataset").isin(*DATASETS))
    columns = metadata.selectExpr(
        "dataset", "records", f"inline_outer(if(verdict = 'ok', {_COLUMNS}, NULL))"
    )
    column_stats = summarise(
        columns,
        ["dataset", "column_name"],
        files="count(*)",
        place="ifnull(min(position), -1)",
        records="sum(if(position = 0, records, 0))",
    )
    stats_by_dataset = {name: DatasetStats() for name in DATASETS}
    for row in sorted(
        column_stats.collect(),
        key=lambda row: (-row.files, row.place, row.column_name or ""),
    ):
        stats = stats_by_dataset[row.dataset]
        if row.place < 0:
            stats.refused = row.files
        else:
            stats.names.append(row.column_name)
            stats.records += row.records
    return stats_by_dataset


def collect_header_names(files: DataFrame) -> dict[str, list[str]]:
    """Collect the header names of each dataset's valid files, ordered by descending frequency, then position."""
    return {name: stats.names for name, stats in collect_dataset_stats(files).items()}


def merge_with_default_columns(
    dataset: DatasetSpec, header_names: Sequence[str]
) -> list[str]:
    """Return the dataset's default columns, followed by any additional header names."""
    return [
        *dataset.columns,
        *(name for name in header_names if name not in dataset.columns),
    ]


def build_dataset_table(
    files: DataFrame,
    dataset: DatasetSpec,
    column_names: Sequence[str] | None = None,
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Build the input table for the cleaning rules from the records of a dataset's valid files.

    `row_no` is a struct of `file_id` and `record_no`. The data columns are `column_names`, falling
    back to the dataset's default columns, and are null for files that lack them.
    """
    column_names = list(column_names or dataset.columns)
    select_exprs = [
        f"get(fields, positions[{i}]) AS {quote_identifier(alias)}"
        for i, alias in enumerate(_resolve_column_names(column_names, dataset))
    ]
    positions = transform(
        lit(column_names), lambda name: array_position("header", name).cast("int") - 1
    )
    records = _records(
        filter_valid_files(files, dataset).withColumn("positions", positions),
        "positions",
        *passthrough_cols,
    )
    if dataset.date_cells:
        records = _with_date_cells(records, column_names)
        select_exprs.append(DATE_CELLS)
    table = records.selectExpr(
        *passthrough_cols, f"struct(file_id, record_no) AS {ROW_NO}", *select_exprs
    )
    parsers = {
        dataset.whole_number: whole_number,
        **dict.fromkeys(dataset.serial_times, parse_serial_timestamp),
    }
    return table.withColumns(
        {
            name: parse(col(name))
            for name, parse in parsers.items()
            if name in column_names
        }
    )


def _records(files: DataFrame, *passthrough_cols: str) -> DataFrame:
    data_lines = explode_lines(files, *passthrough_cols).where("record_no > 0")
    return data_lines.withColumn(
        "fields", transform(split_fields(col("line")), null_if_token)
    )


def _with_date_cells(records: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Format date-marked fields as timestamps and list them in `DATE_CELLS`. Out-of-range serial dates stay numeric."""

    def parse_marked_date(text: Column) -> Column:
        return when(
            text.startswith(DATE_MARKER),
            to_utc_ntz(parse_serial_timestamp(substr(text, lit(2)))),
        )

    def build_date_cell(name: Column, position: Column) -> Column:
        return struct(
            name.alias("column_name"), get("moments", position).alias("moment")
        )

    formatted_fields = zip_with(
        "moments",
        "fields",
        lambda timestamp, text: ifnull(timestamp.cast("string"), text),
    )
    return with_column_once(
        records, "moments", transform("fields", parse_marked_date)
    ).withColumns(
        {
            "fields": transform(
                formatted_fields, lambda text: replace(text, lit(DATE_MARKER))
            ),
            DATE_CELLS: F.filter(
                zip_with(lit(column_names), "positions", build_date_cell),
                lambda cell: cell.moment.isNotNull(),
            ),
        }
    )


def _resolve_column_names(
    column_names: Sequence[str], dataset: DatasetSpec
) -> list[str]:
    extra_names = [name for name in column_names if name not in dataset.columns]
    reserved_names = (
        *_RESERVED_COLUMNS,
        *dataset.reserved,
        *set(column_names).difference(extra_names),
    )
    aliases = dict(zip(extra_names, deduplicate_names(extra_names, reserved_names)))
    return [aliases.get(name, name) for name in column_names]
