"""Corpus table schemas and helpers for joining per-document results back to the documents."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wardlake.schemas import Table

DOCUMENTS = Table(
    "documents",
    {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
)
PAGES = Table("pages", {"page_id": "bigint", "url": "string", "html": "string"})
BENCHMARK = Table("benchmark", {"item_id": "bigint", "text": "string"})
LABELS = Table("labels", {"doc_id": "bigint", "quality": "int", "toxic": "int"})

# SQL regex literal matching one word: a run of characters other than ASCII whitespace.
WORD_PATTERN = r"r'[^\x20\x09-\x0D]+'"


def select_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, replacing null text with an empty string."""
    return docs.selectExpr(
        "CAST(doc_id AS BIGINT) AS doc_id", "coalesce(text, '') AS text"
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def prepare_document_join(metadata_df: DataFrame) -> DataFrame:
    """Add a shuffle hash join hint to a narrow per-document table before it is joined to the texts.

    The table grows with the corpus, so it is never broadcast and the query plan is the same at any scale. Using it
    as the build side of the join avoids sorting the texts.
    """
    return metadata_df.hint("shuffle_hash")


def repeat_documents(
    docs: DataFrame, plan: DataFrame, content_hash_expr: str
) -> DataFrame:
    """Repeat each row of `docs` according to the plan's `copies`, defaulting to one for rows not in the plan.

    The join key is `doc_id` plus `content_hash`, which is computed with `content_hash_expr`. The hash distinguishes
    documents with null or duplicate ids.
    """
    id_col, hash_col, copies_col = (
        unique_column_name(docs, name) for name in ("doc_id", "content_hash", "copies")
    )
    plan = prepare_document_join(
        plan.select("doc_id", "content_hash", "copies").toDF(
            id_col, hash_col, copies_col
        )
    )
    joined_df = docs.join(
        plan, expr(f"doc_id <=> {id_col} AND {content_hash_expr} = {hash_col}"), "left"
    )
    repeated_df = joined_df.withColumn(
        copies_col, expr(f"explode(array_repeat(0, coalesce({copies_col}, 1)))")
    )
    return repeated_df.drop(id_col, hash_col, copies_col)
