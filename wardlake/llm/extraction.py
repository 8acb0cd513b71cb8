"""Extract the main text of web pages using one inferred wrapper (page template) per host.

Pages are first reduced to structural skeletons without text. Each host's skeletons are hash-partitioned into batches
(lots), each batch is aligned into one wrapper, and the wrappers are merged by tree reduction. Every page contributes,
and tasks stay small even if one host has a third of all pages. Pages are then joined to their wrappers and matched
against them.
"""

from functools import cache, reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wardlake.llm.articles import main_text
from wardlake.llm.batches import map_texts, text_udf
from wardlake.llm.markup import Node, parse_page
from wardlake.llm.wrappers import (
    align,
    expression,
    from_json,
    build_initial_wrapper,
    to_json,
)
from wardlake.operators.staging import stage

# Extracts the URL's host without user info or port. Null if there is no host.
_HOST_EXPR = r"nullif(lower(regexp_extract(url, r'^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]*)', 1)), '')"


def infer_wrappers(pages: DataFrame, lot_size: int = 64) -> DataFrame:
    """Infer a `wrapper` and its human-readable `expression` for each `host` in `pages` (`url`, `html`).

    Each task aligns about `lot_size` skeletons at a time. Batch assignment and order are derived from page content,
    so the result is independent of input partitioning and duplicate pages count once.
    """
    if lot_size < 2:
        raise ValueError("lot_size must be at least 2")
    pages_with_host = pages.selectExpr(f"{_HOST_EXPR} AS host", "html").filter(
        "host IS NOT NULL"
    )
    batch_counts = stage(
        pages_with_host.groupBy("host").agg(
            expr(f"ceil(count(*) / {lot_size}) AS n_lots")
        )
    )
    skeletons = pages_with_host.select(
        "host", text_udf(_serialize_skeletons, "string")("html").alias("wrapper")
    )
    wrappers = _align_wrapper_batches(
        skeletons.join(batch_counts, "host"), "pmod(xxhash64(wrapper), n_lots)"
    )
    max_batches = batch_counts.selectExpr("max(n_lots)").first()[0] or 1
    while max_batches > 1:
        wrappers = _align_wrapper_batches(wrappers, f"lot div {lot_size}")
        max_batches /= lot_size
    return stage(
        wrappers.drop("lot").withColumn(
            "expression", text_udf(_render_expressions, "string")("wrapper")
        )
    )


def extract_main_text(pages: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Return the `page_id`, `url` and extracted article `text` for each row of `pages`.

    Menus, headers, footers, sidebars, notices, ads, forms and comments are removed. Character references are
    decoded, whitespace is collapsed, and blocks are joined with a single space. `wrappers` is the output of
    `infer_wrappers`, run on these pages or on earlier ones.

    Null or empty HTML, or a page with no article, yields an empty string. Pages with a null URL, no host or no
    matching wrapper are extracted without a wrapper. Null ids are allowed, and duplicate rows get the same text. Pages
    are never truncated by length or depth, extra columns are ignored, and empty input yields an empty result.
    """
    pages_with_host = pages.selectExpr(
        "CAST(page_id AS BIGINT) AS page_id", "url", "html", f"{_HOST_EXPR} AS host"
    )
    joined_df = pages_with_host.join(wrappers.select("host", "wrapper"), "host", "left")
    return map_texts(
        joined_df, _extract_batch, "page_id bigint, url string, text string", "html"
    )


def _align_wrapper_batches(wrappers: DataFrame, batch_id_expr: str) -> DataFrame:
    batches = wrappers.groupBy("host", expr(f"{batch_id_expr} AS lot"))
    concatenated_df = batches.agg(
        expr(r"concat_ws('\n', sort_array(collect_set(wrapper))) AS wrapper")
    )
    return concatenated_df.withColumn(
        "wrapper", text_udf(_align_json_wrappers, "string")("wrapper")
    )


def _parse_skeletons(markups: pa.Array) -> list[Node]:
    raw_pages = markups.cast(pa.large_binary()).to_pylist()
    return [
        build_initial_wrapper(parse_page((markup or b"").decode(errors="replace")))
        for markup in raw_pages
    ]


def _serialize_skeletons(markups: pa.Array) -> list[str]:
    return [to_json(page) for page in _parse_skeletons(markups)]


def _align_json_wrappers(lots: pa.Array) -> list[str]:
    return [
        to_json(reduce(align, map(from_json, batch.split("\n"))))
        for batch in lots.to_pylist()
    ]


def _render_expressions(wrappers: pa.Array) -> list[str]:
    return [expression(from_json(wrapper)) for wrapper in wrappers.to_pylist()]


def _extract_batch(batch: pa.RecordBatch) -> dict:
    parse_wrapper = cache(from_json)
    wrappers = (
        wrapper and parse_wrapper(wrapper) for wrapper in batch["wrapper"].to_pylist()
    )
    texts = [
        main_text(page, wrapper)
        for page, wrapper in zip(_parse_skeletons(batch["html"]), wrappers)
    ]
    return {"page_id": batch["page_id"], "url": batch["url"], "text": texts}
