"""Helpers for building small synthetic corpora and inspecting test results."""

import random
import re
from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENTS = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
PAGES = pa.schema({"page_id": pa.int64(), "url": pa.string(), "html": pa.string()})
EMBEDDINGS = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})

# Output and temporary column names used by the operators, plus one name that needs quoting.
CLASHING_COLUMNS = (
    "size draw digest spans kept node label key count words host path score target weight shard rank start end row"
    " _digest _spans _row _plan _draw _copy _lookup _lookup_0 a.b"
).split()

_SYLLABLES = {
    "en": "th er on an ing wh sh ea ly ou".split(),
    "fr": "eau ou é è oi que ment ç ai eux".split(),
    "de": "sch ein ü ä ung keit pf tz ge ß".split(),
    "es": "ción ñ os as rr ado ue í ja ll".split(),
}


def tokenize(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(rng: random.Random, num_words: int, lang: str = "en") -> str:
    """Generate synthetic words resembling `lang`. About a third come from its ten short, common words."""
    return " ".join(
        "".join(rng.choices(_SYLLABLES[lang], k=rng.choice([1, 3, 4])))
        for _ in range(num_words)
    )


def make_arrow_table(rows, schema):
    """Build an Arrow table from tuples, filling missing trailing values with null."""
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_dataframe(spark, rows, schema=DOCUMENTS, partitions=3):
    """Build a repartitioned DataFrame with extra columns whose names collide with those the operators use."""
    table = make_arrow_table(rows, schema)
    for name in CLASHING_COLUMNS:
        table = table.append_column(
            name, pa.array([f"own {name}"] * len(rows), pa.string())
        )
    return spark.createDataFrame(table).repartition(partitions)


def write_table_to_folder(folder, name, rows, schema):
    pq.write_table(make_arrow_table(rows, schema), f"{folder}/{name}.parquet")
    return str(folder)


def preserves_columns(df):
    """Return whether `df` has exactly the columns from `make_dataframe`, with the colliding ones unchanged."""
    table = df.toArrow()
    values_unchanged = all(
        set(table[name].to_pylist()) <= {f"own {name}"} for name in CLASHING_COLUMNS
    )
    return values_unchanged and table.column_names == [
        *DOCUMENTS.names,
        *CLASHING_COLUMNS,
    ]


def connected_components(size, edges):
    """Return the connected component of each node from 0 to `size` - 1, as a set of nodes."""
    component_by_node = {node: {node} for node in range(size)}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
    return [component_by_node[node] for node in range(size)]


def group_rows_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[row[key]].append(row)
    return groups


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
