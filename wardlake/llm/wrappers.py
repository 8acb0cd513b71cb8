"""Wrapper induction for web pages, based on RoadRunner (Crescenzi et al., 2001).

A wrapper is a union-free regular expression that describes a site's pages. It is initialised from one page and
generalised by aligning it with other pages or wrappers. Mismatches are resolved as follows:

* Different strings at the same position become a text slot.
* Unmatched tags that repeat their adjacent siblings become a repeated group ``( )+``.
* All other unmatched tags become an optional group ``( )?``.
"""

import json
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import takewhile
from operator import add

from wardlake.llm.markup import PROSE_TAGS, TEXT, Node

_NodePair = tuple[Node | None, Node | None]

_MAX_REPEAT_WIDTH = 4


def build_initial_wrapper(page: Node) -> Node:
    """Convert a parsed page to a wrapper in place, collapsing repeated paragraphs and named containers into groups."""
    page.children = _collapse_tandem_repeats(
        [build_initial_wrapper(child) for child in page.children]
    )
    return page


def align(wrapper: Node, sample: Node, count: Callable[[int, int], int] = add) -> Node:
    """Generalise `wrapper` in place to also match `sample`. The sample is consumed and must not be reused.

    `count` combines their page counts: the sum for different pages, the maximum for repetitions of one group.
    """
    wrapper.pages = count(wrapper.pages, sample.pages)
    wrapper.chars += sample.chars
    wrapper.link_chars += sample.link_chars
    wrapper.blocks += sample.blocks
    wrapper.optional |= sample.optional
    wrapper.loop = wrapper.loop or sample.loop
    if wrapper.constant != sample.constant:
        wrapper.constant = None
    children, mismatched = [], False
    for left, right in align_children(wrapper, sample):
        if left and right:
            children.append(align(left, right, count))
        else:
            children.append(left or right)
            children[-1].optional = mismatched = True
    wrapper.children = _collapse_tandem_repeats(children) if mismatched else children
    return wrapper


def align_children(wrapper: Node, sample: Node) -> list[_NodePair]:
    """Align the children of both nodes in order, pairing unmatched children with None."""
    left, right = wrapper.children, sample.children
    prefix = list(
        takewhile(lambda pair: pair[0].label == pair[1].label, zip(left, right))
    )
    if len(prefix) == len(left) == len(right):
        return prefix
    return _match_moved_containers(
        prefix + _align_by_lcs(left[len(prefix) :], right[len(prefix) :])
    )


def walk(root: Node) -> Iterator[Node]:
    """Yield `root` and its descendants in breadth-first order."""
    queue = [root]
    for node in queue:
        queue += node.children
        yield node


def to_json(wrapper: Node) -> str:
    """Serialise the wrapper to JSON, excluding page text."""

    def encode_node(node: Node) -> list:
        attributes = (
            node.optional,
            node.loop,
            node.pages,
            node.chars,
            node.link_chars,
            node.constant,
        )
        return [
            *node.label,
            *attributes,
            [encode_node(child) for child in node.children],
        ]

    return json.dumps(encode_node(wrapper), separators=(",", ":"))


def from_json(text: str) -> Node:
    """Deserialise a wrapper from the output of `to_json`."""

    def decode_node(values: list) -> Node:
        return Node(*values[:-1], [decode_node(child) for child in values[-1]])

    return decode_node(json.loads(text))


def expression(wrapper: Node) -> str:
    """Render the wrapper in human-readable form, e.g. ``<h1>#SLOT</h1>(<p>#SLOT</p>)+(<div.note>#FIXED</div>)?``."""
    groups: list[list[Node]] = []
    for node in wrapper.children:
        if groups and node.loop > 1 and groups[-1][-1].loop:
            groups[-1].append(node)
        else:
            groups.append([node])

    def render_node(node: Node) -> str:
        if node.tag == TEXT:
            pattern = "#SLOT" if node.constant is None else "#FIXED"
        else:
            pattern = f"<{node.tag}{node.name if node.name.startswith('.') else ''}>{expression(node)}</{node.tag}>"
        return f"({pattern})?" if node.optional else pattern

    return "".join(
        ("({})+" if group[0].loop else "{}").format("".join(map(render_node, group)))
        for group in groups
    )


def _labels(nodes: list[Node]) -> list[tuple]:
    return [node.label for node in nodes]


def _align_by_lcs(left: list[Node], right: list[Node]) -> list[_NodePair]:
    """Align nodes by the longest common subsequence (LCS) of their labels, minimising siblings added to the wrapper.

    The LCS length table is bit-parallel (Hyyrö, 2004): each row has a bit set for every node in `right` that
    does not increase the LCS length.
    """
    label_masks: dict[tuple, int] = {}
    for position, label in enumerate(_labels(right)):
        label_masks[label] = label_masks.get(label, 0) | 1 << position
    rows = [(1 << len(right)) - 1]
    for label in _labels(left):
        matches = rows[-1] & label_masks.get(label, 0)
        rows.append(
            ((rows[-1] + matches) | (rows[-1] - matches)) & rows[0]
            if matches
            else rows[-1]
        )
    pairs, left, right = [], list(left), list(right)
    while left or right:
        if left and right and left[-1].label == right[-1].label:
            pairs.append((left.pop(), right.pop()))
        elif right and rows[len(left)] >> (len(right) - 1) & 1:
            pairs.append((None, right.pop()))
        else:
            pairs.append((left.pop(), None))
    return pairs[::-1]


def _match_moved_containers(pairs: list[_NodePair]) -> list[_NodePair]:
    """Match optional containers that occur once on each side at different positions, keeping the wrapper's position.

    Containers that never occur on the same page, such as a site's alternative layouts, are listed in first-seen
    order. If left unmatched, their page counts would be split across several nodes, each possibly too infrequent
    for the template to be detected.
    """
    unmatched = {
        right.label: right
        for left, right in pairs
        if not left and right.tag not in PROSE_TAGS
    }
    if not unmatched:
        return pairs
    label_counts = Counter((left or right).label for left, right in pairs)
    moved = {
        left: match
        for left, right in pairs
        if not right
        and (match := unmatched.get(left.label))
        and label_counts[left.label] == 2
        and (left.optional or match.optional)
    }
    matched_nodes = set(moved.values())
    return [
        (left, moved.get(left, right))
        for left, right in pairs
        if right not in matched_nodes
    ]


def _collapse_tandem_repeats(nodes: list[Node]) -> list[Node]:
    """Collapse consecutive repetitions of a sibling sequence into a repeated group."""
    collapsed: list[Node] = []
    for node in nodes:
        collapsed.append(node)
        while width := _trailing_repeat_width(collapsed):
            collapsed[-2 * width :] = _merge_repeated_group(
                collapsed[-2 * width : -width], collapsed[-width:]
            )
    return collapsed


def _trailing_repeat_width(nodes: list[Node]) -> int:
    """Return the length of a suffix that repeats the nodes immediately before it, or 0 if there is none.

    Adjacent unnamed containers may be layout columns, so they count as repeats only after an alignment mismatch.
    """
    for width in range(1, min(_MAX_REPEAT_WIDTH, len(nodes) // 2) + 1):
        first, second = nodes[-2 * width : -width], nodes[-width:]
        if _labels(first) == _labels(second) and (
            all(
                node.tag in PROSE_TAGS or not node.name.startswith(">")
                for node in first
            )
            or any(
                all(node.optional or node.loop for node in repetition)
                for repetition in (first, second)
            )
        ):
            return width
    return 0


def _merge_repeated_group(first: list[Node], second: list[Node]) -> list[Node]:
    for position, (node, other) in enumerate(zip(first, second), 1):
        optional = node.optional and other.optional
        align(node, other, max)
        node.optional, node.loop = optional, position
    return first
