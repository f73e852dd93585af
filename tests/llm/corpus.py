"""Helpers for building small test corpora. All texts are synthetic."""

import re
from collections import defaultdict
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from nestweave.frames import create_small_dataframe
from nestweave.llm.queries import TABLE_SCHEMAS

# Column names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "id key row group hash bucket start size length cut count value `a.b` _salt".split()
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c",
    "one",
    "Two WORDS",
    "no\u00a0break\u2003and\x1cseparators stay inside words",
    "ÄÖÜ İ ß 😀 中文 nul\x00byte",
    "  leading and trailing white space \n",
]


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(seed: int, count: int) -> str:
    """Generate ``count`` random words. Texts from different seeds share no passages."""
    rng = Random(seed)
    word_lengths = [rng.randint(2, 8) for _ in range(count)]
    return " ".join(
        "".join(rng.choices("abcdefghijklmnop", k=length)) for length in word_lengths
    )


def documents(spark, rows):
    """Create a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, lang, source)`` rows."""
    full_rows = [
        (*row, *("en", "web")[len(row) - 2 :], len(row[1] or "")) for row in rows
    ]
    return create_small_dataframe(spark, full_rows, TABLE_SCHEMAS["documents"])


def with_conflicting_columns(df):
    return df.selectExpr("*", *(f"'extra' AS {name}" for name in CONFLICTING_COLUMNS))


def read_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*arrow_table.to_pydict().values()))


def sql_rows(data_dir: str, sql: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for table_name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        return list(zip(*pa.table(connection.sql(sql)).to_pydict().values()))


def find_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    neighbours, component_ids = defaultdict(list), {}
    for src, dst in edges:
        neighbours[src].append(dst)
        neighbours[dst].append(src)
    for root in sorted(nodes):
        stack = [root]
        while stack:
            node = stack.pop()
            if node not in component_ids:
                component_ids[node] = root
                stack += neighbours[node]
    return component_ids
