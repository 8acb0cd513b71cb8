"""Traverse forward-linked chains in parallel, such as pages that each store the offset of the next page.

Chains must be traversed in order, but the work can be split across tasks. Positions are partitioned into
blocks, and the blocks are traversed in parallel from each of their entry points. This yields a much shorter
chain of entries and exits, which is traversed recursively. The number of passes is logarithmic in the length
of the longest chain, and short chains need only one pass.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wardlake.functions.sql import comma_separated
from wardlake.operators.staging import stage

# A block spans 2 ** BLOCK_BITS positions, and each subsequent pass merges that many blocks into one.
BLOCK_BITS = 11

# Links only point forward, so a single scan of a block's sorted links traverses the chain from `entry`.
_TRAVERSAL_SQL = """
    aggregate(
        links,
        named_struct('exit', entry, 'visited', slice(links, 1, 0)),
        (walk, link) -> IF(
            link.position = walk.exit,
            named_struct('exit', link.target, 'visited', concat(walk.visited, array(link))),
            walk
        )
    ) AS walk
"""


def follow_chains(
    links: DataFrame, keys: Sequence[str], block_bits: int = BLOCK_BITS
) -> DataFrame:
    """Return the links reachable from position 0 of each chain, preserving all columns.

    `links` must have non-null `keys` identifying the chain, a bigint `position` that is unique within the chain,
    and a `target` that is greater than `position`, or null at the end of the chain. Traversal also stops at a
    target with no matching position.
    """
    return _traverse_blocks(links, list(keys), block_bits, block_bits)


def _traverse_blocks(
    links: DataFrame, keys: list[str], shift: int, block_bits: int
) -> DataFrame:
    value_columns = [
        column for column in links.columns if column not in (*keys, "position")
    ]
    sorted_links = expr(
        f"sort_array(collect_list(struct(position, {comma_separated(value_columns)}))) AS links"
    )

    if links.groupBy(*keys).count().filter(f"count > {2**block_bits}").isEmpty():
        chains = links.groupBy(*keys).agg(sorted_links, expr("0L AS entry"))
        return chains.selectExpr(*keys, _TRAVERSAL_SQL).selectExpr(
            *keys, "inline(walk.visited)"
        )

    def block_id_expr(column: str) -> str:
        return f"shiftright({column}, {min(shift, 63)})"

    links = stage(links)
    blocks = links.groupBy(*keys, expr(f"{block_id_expr('position')} AS block")).agg(
        sorted_links
    )
    cross_block = links.filter(
        f"{block_id_expr('target')} > {block_id_expr('position')}"
    ).selectExpr(*keys, "target AS entry")
    starts = links.filter("position = 0").selectExpr(*keys, "position AS entry")
    entries = (
        starts.union(cross_block)
        .distinct()
        .selectExpr("*", f"{block_id_expr('entry')} AS block")
    )
    traversals = stage(
        entries.join(blocks, [*keys, "block"]).selectExpr(
            *keys, "entry AS position", _TRAVERSAL_SQL
        )
    )

    contracted_links = traversals.selectExpr(*keys, "position", "walk.exit AS target")
    reachable = _traverse_blocks(contracted_links, keys, shift + block_bits, block_bits)
    return traversals.join(reachable, [*keys, "position"], "left_semi").selectExpr(
        *keys, "inline(walk.visited)"
    )
