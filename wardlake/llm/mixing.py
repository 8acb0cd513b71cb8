"""Mix sources by weight using the cube method of balanced sampling.

If a source's target is 2.4 times its size, each document is included twice, plus a third time with probability 0.4.
Independent draws would deviate from the target through sampling variance. The cube method samples documents jointly,
so that the source's word count and document count both match their expected values.

Each source is hash-partitioned into batches (lots) that run the flight phase in parallel. Each batch leaves at most
two documents undecided. These are merged into new batches until one batch per source remains for the landing phase.
No task holds more than one batch, and document text is never shuffled.
"""

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, expr

from wardlake.functions.sql import exprs, comma_separated
from wardlake.llm.corpus import WORD_PATTERN, repeat_documents
from wardlake.llm.cube import (
    MAX_UNDECIDED_AFTER_FLIGHT,
    run_flight_phase,
    draw_balanced_sample,
)
from wardlake.operators.joins import join_lookup
from wardlake.operators.ranking import add_row_numbers
from wardlake.operators.staging import stage

_CONTENT_HASH = "xxhash64(text, to_json(array(source)))"

# A source's final batch is resampled if its error exceeds this fraction of the target.
_TARGET_TOLERANCE = 0.001


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
    lot_size: int = 512,
) -> DataFrame:
    """Compute the `copies` of each document so that word counts per source follow `weights` (`source`, `weight`).

    A budget of `share` times the corpus word count is allocated to sources by weight. Each `target` is capped at
    `max_repeats` times `source_size`, and the excess is redistributed by weight. A source deviates from its target by
    at most half a document. The plan is deterministic for the same rows and `seed`, regardless of partitioning.

    Returns `doc_id`, `content_hash`, `source`, `size` in words, `n_rows`, `source_size`, `target` and `copies`.
    Duplicate rows are sampled as one unit: they share a plan row, `n_rows` counts them, and each is emitted `copies`
    times. Null and empty texts have size 0, null ids are allowed, and a null source is treated as its own source.
    Sources with no weight or no words get zero copies. Texts are never truncated, extra columns are ignored, and
    empty input yields an empty plan.
    """
    if lot_size < 2 * MAX_UNDECIDED_AFTER_FLIGHT:
        raise ValueError(f"lot_size must be at least {2 * MAX_UNDECIDED_AFTER_FLIGHT}")
    size_expr = f"bigint(coalesce(regexp_count(text, {WORD_PATTERN}), 0)) AS size"
    doc_sizes = docs.selectExpr(
        "doc_id", f"{_CONTENT_HASH} AS content_hash", "source", size_expr
    )
    sampling_units = stage(
        doc_sizes.groupBy(*doc_sizes.columns).agg(expr("count(*) AS n_rows"))
    )
    sources = sampling_units.groupBy("source").agg(
        *exprs(
            "sum(size * n_rows) AS source_size",
            f"(count(*) - 1) div {lot_size} AS last_lot",
        )
    )
    weighted_sources = join_lookup(
        sources,
        weights.groupBy("source").agg(expr("sum(weight) AS weight")),
        ["source"],
        "left",
    )
    sources = _with_targets(
        stage(weighted_sources.fillna(0, "weight")), share, max_repeats
    )

    undecided_df = join_lookup(sampling_units, sources, ["source"]).selectExpr(
        "*",
        f"least(coalesce(try_divide(target, source_size), 0), {max_repeats}) AS expected",
        f"pmod(xxhash64({seed}, doc_id, content_hash), last_lot + 1) AS lot",
    )
    merged_batch_cols = {
        name: expr(f"{name} div {lot_size // MAX_UNDECIDED_AFTER_FLIGHT}")
        for name in ("lot", "last_lot")
    }
    decided_dfs = []
    while not decided_dfs or not undecided_df.isEmpty():
        seeded_df = undecided_df.withColumn(
            "seed", expr(f"xxhash64({seed}, {len(decided_dfs)}, source, lot)")
        )
        sampled_df = stage(
            seeded_df.groupBy("source", "lot").applyInArrow(
                _sample_batch, seeded_df.schema.toNullable()
            )
        )
        decided_dfs.append(sampled_df.filter("expected % 1 = 0"))
        undecided_df = sampled_df.filter("expected % 1 <> 0").withColumns(
            merged_batch_cols
        )
    plan = reduce(DataFrame.union, decided_dfs)
    return plan.selectExpr(
        *sampling_units.columns, "source_size", "target", "int(expected) AS copies"
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Emit each row of `docs` as many times as the `plan_mix` result specifies, leaving all columns unchanged."""
    return repeat_documents(docs, plan.filter("copies <> 1"), _CONTENT_HASH)


def cyclic_weights(docs: DataFrame, cycle: Sequence[float] = (1, 2, 3)) -> DataFrame:
    """Assign weights from `cycle` round-robin to the sources, sorted by code point with nulls last."""
    numbered_sources = add_row_numbers(
        docs.select("source").distinct(), [asc_nulls_last("source")]
    )
    weight_expr = (
        f"array({comma_separated(map(str, cycle))})[int((row_no - 1) % {len(cycle)})]"
    )
    return numbered_sources.selectExpr("source", f"{weight_expr} AS weight")


def _with_targets(sources: DataFrame, share: float, max_repeats: int) -> DataFrame:
    """Add `target` by water-filling: raise the words per unit of weight until uncapped sources use up the budget."""
    cap_expr = f"{max_repeats} * source_size"
    words_per_weight = 0.0
    while True:
        is_capped = f"weight * {words_per_weight!r}D >= {cap_expr}"
        remaining_budget = (
            f"{share!r}D * sum(source_size) - sum(IF({is_capped}, {cap_expr}, 0))"
        )
        next_words_per_weight = sources.selectExpr(
            f"try_divide({remaining_budget}, sum(IF({is_capped}, 0, weight)))"
        ).first()[0]
        if (
            next_words_per_weight is None
            or next_words_per_weight <= words_per_weight * (1 + 1e-12)
        ):
            return sources.selectExpr(
                "*", f"least(weight * {words_per_weight!r}D, {cap_expr}) AS target"
            ).drop("weight")
        words_per_weight = next_words_per_weight


def _sample_batch(lot: pa.Table) -> pa.Table:
    lot = lot.sort_by([("content_hash", "ascending"), ("doc_id", "ascending")])
    probs, base_copies = np.modf(lot["expected"].to_numpy())
    counts = lot["n_rows"].to_numpy().astype(float)
    tokens = counts * lot["size"].to_numpy()
    rng = np.random.default_rng(lot["seed"][0].as_py() % 2**64)
    if lot["last_lot"][0].as_py() > 0:
        probs = run_flight_phase(probs, tokens, counts, rng)
    else:
        probs = draw_balanced_sample(
            probs, tokens, counts, rng, _TARGET_TOLERANCE * lot["target"][0].as_py()
        )
    return lot.set_column(
        lot.column_names.index("expected"), "expected", pa.array(base_copies + probs)
    )
