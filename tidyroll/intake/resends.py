"""Change detection for files resent by a centre."""

from pyspark.sql import DataFrame

from tidyroll.operators.combine import summarise
from tidyroll.operators.ordered import with_previous
from tidyroll.sources.records import parse_field_maps
from tidyroll.sources.uploads import filter_valid_files

_CHANGE_COUNT_EXPRS = {
    "kept": "least(earlier, later)",
    "added": "later - earlier",
    "removed": "earlier - later",
}


def compare_resends(files: DataFrame) -> DataFrame:
    """Count each parsed file's kept, added and removed records against the previous file of its delivery and dataset.

    Records are compared by their non-null values per header name, so differences in quoting, null
    tokens, column order and record order are ignored. A rejected file is treated as having no records.
    `files` is scanned twice.
    """
    uploads = files.select("file_id", "delivery_id", "dataset", "verdict")
    lagged = with_previous(
        uploads, ["delivery_id", "dataset"], ["file_id"], carry=["file_id", "verdict"]
    )
    resends = lagged.where("previous IS NOT NULL").selectExpr(
        *uploads.columns,
        "previous.file_id AS previous_file_id",
        "previous.verdict AS previous_verdict",
    )
    versions = resends.selectExpr(
        "file_id AS resend",
        "posexplode(array(previous_file_id, file_id)) AS (side, file_id)",
    )
    records = parse_field_maps(
        filter_valid_files(files).join(versions, "file_id"), "resend", "side"
    )
    content_expr = "sort_array(filter(map_entries(fields), field -> field.value IS NOT NULL)) AS content"
    record_counts = summarise(
        records.selectExpr("resend AS file_id", "side", content_expr),
        ["file_id", "content"],
        earlier="count_if(side = 0)",
        later="count_if(side = 1)",
    )
    changes = summarise(
        record_counts,
        ["file_id"],
        **{
            name: f"sum(greatest({expr}, 0))"
            for name, expr in _CHANGE_COUNT_EXPRS.items()
        },
    )
    return resends.join(changes, "file_id", "left").fillna(0, list(_CHANGE_COUNT_EXPRS))
