"""Separate a page's article from the surrounding boilerplate using the site's wrapper.

The wrapper provides site-level information that a single page lacks: which text is constant across pages, which
containers are repeated list records, and where most of the variable text usually appears.
"""

from collections.abc import Iterator

from wardlake.llm.markup import HEADING_TAGS, PROSE_TAGS, TEXT, Node
from wardlake.llm.wrappers import align_children, walk

# Minimum number of distinct pages with the same text at the same position for it to count as template text.
_MIN_TEMPLATE_PAGES = 3

# Weights of template text and of repeated records (such as comments and teasers) when locating the article.
_TEMPLATE_WEIGHT = 0.05
_RECORD_WEIGHT = 0.2

_MENU_LINK_SHARE = 0.8


def main_text(page: Node, wrapper: Node | None) -> str:
    """Extract the article's headline and text in document order. `page` must come from `build_initial_wrapper`."""
    if wrapper:
        _copy_wrapper_stats(page, wrapper)
    _drop_boilerplate(page, _content_weight(page))
    article = _find_article(page)
    texts = [
        (node, tag)
        for node, tag in _iter_text_nodes(article)
        if tag == "p" or tag in HEADING_TAGS or not _is_menu(node)
    ]
    # If most of the text is constant, the site's pages are duplicates of one article, so don't drop it as template.
    if 2 * sum(node.chars for node, _ in texts if _is_template(node)) < sum(
        node.chars for node, _ in texts
    ):
        texts = [
            (node, tag)
            for node, tag in texts
            if tag in HEADING_TAGS or not _is_template(node)
        ]
    if not any(tag == "h1" for _, tag in texts):
        texts += [
            (node, tag)
            for node, tag in _iter_text_nodes(page)
            if tag == "h1" and not _is_template(node)
        ][:1]
    return " ".join(
        text for _, text in sorted(block for node, _ in texts for block in node.blocks)
    )


def _copy_wrapper_stats(node: Node, wrapper: Node) -> None:
    """Align the page with the wrapper and copy the site-wide statistics to each matched node."""
    node.pages, node.chars, node.link_chars = (
        wrapper.pages,
        wrapper.chars,
        wrapper.link_chars,
    )
    node.constant = wrapper.constant if wrapper.constant == node.constant else None
    node.loop = wrapper.loop or node.loop
    loops_by_label = {child.label: child for child in wrapper.children if child.loop}
    for wrapper_child, child in align_children(wrapper, node):
        if child and (
            wrapper_child := wrapper_child or loops_by_label.get(child.label)
        ):
            _copy_wrapper_stats(child, wrapper_child)


def _drop_boilerplate(node: Node, page_weight: float) -> None:
    """Remove nodes marked as boilerplate, unless they wrap the main content (e.g. a page-wide form)."""

    def wraps_main_content(child: Node) -> bool:
        tags = {descendant.tag for descendant in walk(child)}
        return ("main" in tags or {"h1", "p"} <= tags) and 2 * _content_weight(
            child
        ) > page_weight

    node.children = [
        child
        for child in node.children
        if not child.furniture or wraps_main_content(child)
    ]
    for child in node.children:
        _drop_boilerplate(child, page_weight)


def _find_article(node: Node) -> Node:
    """Recursively descend to the innermost container that holds the article."""
    weights = {child: _content_weight(child) for child in node.children}
    containers = [
        child
        for child in node.children
        if child.tag not in PROSE_TAGS and not child.loop
    ]
    if node.tag == "article" or not containers:
        return node
    total_weight = sum(weights.values())
    semantic_containers = [
        c
        for c in containers
        if any(n.tag in ("article", "main") and not n.loop for n in walk(c))
    ]
    if (
        semantic_containers
        and 10 * weights[best := max(semantic_containers, key=weights.get)]
        >= total_weight
    ):
        return _find_article(best)
    best = max(containers, key=weights.get)
    paragraph_weight = sum(
        weight for child, weight in weights.items() if child.tag == "p"
    )
    if any(descendant.tag == "h1" for descendant in walk(best)):
        is_article = (
            weights[best] == max(weights.values())
            and len(list(_iter_text_nodes(best))) > 1
        )
    else:
        is_paragraph = len(list(_iter_text_nodes(best))) == 1 and any(
            child.tag in HEADING_TAGS for child in node.children
        )
        is_paragraph &= sum(child.label == best.label for child in node.children) > 1
        is_article = (
            2 * weights[best] > total_weight
            and 20 * paragraph_weight < total_weight
            and not is_paragraph
        )
    return (
        _find_article(best)
        if is_article
        else _trim_surrounding_containers(node, weights)
    )


def _trim_surrounding_containers(node: Node, weights: dict[Node, float]) -> Node:
    """Drop the containers before and after the body text if the node's own prose is most of its content."""

    def is_body_content(child: Node) -> bool:
        has_heading = any(
            tag in ("h1", "h2") and not _is_template(text)
            for text, tag in _iter_text_nodes(child)
        )
        return (
            has_heading or child.tag in PROSE_TAGS or child.tag in ("section", "table")
        )

    body_indices = [
        index for index, child in enumerate(node.children) if is_body_content(child)
    ]
    if 2 * sum(
        weights[child] for child in node.children if child.tag in PROSE_TAGS
    ) <= sum(weights.values()):
        return node
    return Node(
        node.tag, children=node.children[body_indices[0] : body_indices[-1] + 1]
    )


def _content_weight(node: Node) -> float:
    """Return the subtree's mean non-link characters per page, down-weighting template text and repeated records."""
    if node.tag == TEXT:
        return (
            (node.chars - node.link_chars)
            / node.pages
            * (_TEMPLATE_WEIGHT if _is_template(node) else 1)
        )
    is_record = (
        node.loop and len(node.children) > 1 and node.tag in ("div", "li", "article")
    )
    return sum(map(_content_weight, node.children)) * (
        _RECORD_WEIGHT if is_record else 1
    )


def _iter_text_nodes(node: Node) -> Iterator[tuple[Node, str]]:
    """Yield each descendant text node with its parent's tag."""
    return (
        (child, parent.tag)
        for parent in walk(node)
        for child in parent.children
        if child.tag == TEXT
    )


def _is_template(text_node: Node) -> bool:
    return text_node.constant is not None and text_node.pages >= _MIN_TEMPLATE_PAGES


def _is_menu(text_node: Node) -> bool:
    return text_node.link_chars >= _MENU_LINK_SHARE * text_node.chars
