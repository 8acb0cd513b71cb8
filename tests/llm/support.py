"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable, Mapping, Sequence

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df
from wardlake.definitions import definition_sql
from wardlake.llm.corpus import DOCUMENTS, PAGES
from wardlake.schemas import Table
from wardlake.sources.tables import table_path

# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMNS = """anchor block bucket cell class_id cohort content_hash copies count digest distance doc expected host id
    kept key lines lot matches n_words node payload place runs score shard signature size slot start words wrapper
    _key _doc_id""".split()


def random_text(rng: random.Random, n_words: int) -> str:
    """Generate words from random letters to avoid accidentally repeated phrases."""
    return " ".join(
        "".join(rng.choices("abcdefghijklmnopé", k=rng.randint(2, 8)))
        for _ in range(n_words)
    )


def apply_random_edits(
    rng: random.Random, symbols: Sequence[str], n_edits: int, alphabet: Sequence[str]
) -> list[str]:
    """Return a copy of `symbols` with random insertions, deletions and substitutions."""
    result = list(symbols)
    for _ in range(n_edits):
        pos, (n_deleted, n_inserted) = rng.randrange(len(result) + 1), rng.choice(
            [(0, 1), (1, 0), (1, 1)]
        )
        result[pos : pos + n_deleted] = rng.choices(alphabet, k=n_inserted)
    return result


def edit_distance_last_row(
    pattern: Sequence, text: Sequence, anywhere: bool
) -> list[int]:
    """Return the edit distance from `pattern` to each prefix of `text`, or to its closest suffix if `anywhere`."""
    row = [0 if anywhere else end for end in range(len(text) + 1)]
    for pattern_symbol in pattern:
        prev_row, row = row, [row[0] + 1]
        for end, text_symbol in enumerate(text):
            row.append(
                min(
                    prev_row[end] + (pattern_symbol != text_symbol),
                    prev_row[end + 1] + 1,
                    row[end] + 1,
                )
            )
    return row


def split_on_whitespace(text: str | None) -> list[str]:
    """Split on ASCII whitespace only."""
    return [word.decode() for word in (text or "").encode().split()]


def make_documents(texts: Iterable[str | None], **columns: object) -> list[dict]:
    return [
        {"doc_id": n, "text": text, "lang": None, "source": None} | columns
        for n, text in enumerate(texts)
    ]


def with_edge_case_rows(docs: list[dict]) -> list[dict]:
    """Append null, empty, blank and very long texts, rows with null IDs, a duplicate row, and extreme IDs."""
    rng = random.Random(1)
    long_text = random_text(rng, 60_000)
    texts = [
        None,
        None,
        "",
        " \t\n\x0b\x0c\r",
        "one",
        "no\xa0break 😀 \0",
        "x" * 300_000,
        long_text,
        f"{long_text} more",
    ]
    edge_case_rows = [
        docs[0] | {"doc_id": 2**62 + n, "text": text} for n, text in enumerate(texts)
    ]
    null_id_rows = [
        docs[0] | {"doc_id": None},
        {"doc_id": None, "text": random_text(rng, 30), "lang": None, "source": None},
    ]
    return [
        *docs,
        *edge_case_rows,
        *null_id_rows,
        docs[-1],
        docs[0] | {"doc_id": -(2**63), "text": random_text(rng, 25)},
    ]


def make_df_with_conflicting_columns(
    spark: SparkSession,
    rows: Iterable[Mapping],
    table: Table = DOCUMENTS,
    parts: int = 3,
) -> DataFrame:
    """Build a DataFrame with `parts` partitions and extra columns whose names collide with those the operators use."""
    return (
        make_df(spark, table, rows)
        .repartition(parts)
        .withColumns({name: lit("mine") for name in CONFLICTING_COLUMNS})
    )


def run_reference_query(name: str, data_dir: str) -> list[dict]:
    with duckdb.connect() as conn:
        for table in (DOCUMENTS, PAGES):
            conn.read_parquet(table_path(data_dir, table)).create_view(table.name)
        return conn.sql(definition_sql(name)).to_arrow_table().to_pylist()
