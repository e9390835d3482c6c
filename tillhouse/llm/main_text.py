"""Extract a page's main text, using branch importance scores from its site's style tree."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence

from tillhouse.llm.dom import HEADING_TAGS, PROSE_TAGS, Block, Page

# Markup that indicates boilerplate. This is the only signal for a site with a single page.
_NOISE_TAGS = {"aside", "dialog", "footer", "header", "menu", "nav"}
_NOISE_NAMES = set(
    """ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies disqus footer gdpr header masthead menu modal
    nav navbar navigation newsletter notice pagination popup promo related replies share sidebar
    social sponsor sponsored subscribe toolbar widget""".split()
)

# Give pure template text a small weight, so that a site of identical pages still yields articles.
_MIN_IMPORTANCE = 0.05
_MAX_LINK_DENSITY = 0.6
_SHARE_WITHOUT_HEADLINE = 0.8
_MAX_BYLINE_LENGTH = 60


def extract_main_text(
    page: Page, style_tree: Mapping[int, float], threshold: float
) -> str:
    """Return the article text, one block per line.

    `style_tree` maps branch paths to importance; a missing branch is unique and so important.
    The article is the branch where important text is concentrated. Its descendants are dropped if
    they score below `threshold` times the importance of its core branch, or are mostly links.
    """
    importance = [
        max(style_tree.get(branch.path, 1.0), _MIN_IMPORTANCE)
        for branch in page.branches
    ]

    def weight(block: Block) -> float:
        return block.prose_chars * importance[block.branch]

    non_template = {
        i
        for i, branch in enumerate(page.branches)
        if style_tree.get(branch.path, 0) >= threshold
    }
    blocks = _drop_comment_threads(page, _drop_marked_boilerplate(page, non_template))
    if not blocks:
        return ""
    # A heading repeated on every page is the site name, not the article headline.
    min_title_importance = threshold * importance[max(blocks, key=weight).branch]
    titles = (
        b
        for b in blocks
        if b.tag == "h1" and importance[b.branch] >= min_title_importance
    )
    headline = max(titles, key=weight, default=None)
    weights = page.per_branch(
        [block for block in blocks if block is not headline], weight
    )
    article_branches = page.below({_find_article_branch(page, weights, headline)})
    core = max(sorted(article_branches), key=weights.__getitem__)

    cutoff = threshold * importance[core]
    link_lists = page.below(_find_link_lists(page, blocks) - page.above({core}))
    selected = {
        index for index in article_branches - link_lists if importance[index] >= cutoff
    }
    return "\n".join(
        block.text for block in blocks if block.branch in selected or block is headline
    )


def _drop_marked_boilerplate(page: Page, non_template: set[int]) -> list[Block]:
    """Drop blocks in branches marked up as navigation, adverts or other boilerplate.

    A header keeps its headline if it is inside the main content or listed in `non_template`.
    """
    prose_chars = page.totals(
        page.per_branch(page.blocks, lambda block: block.prose_chars)
    )
    with_title = page.above(
        {block.branch for block in page.blocks if block.tag == "h1"}
    )
    with_body = page.above(
        {block.branch for block in page.blocks if block.tag not in HEADING_TAGS}
    )
    # A form, or a class such as "has-sidebar", may also wrap the whole page.
    wrappers = {
        index
        for index in with_title & with_body
        if 2 * prose_chars[index] >= prose_chars[0]
    }
    wrappers |= page.above(page.tagged("main"))

    boilerplate, content_headers = page.tagged(*_NOISE_TAGS), set()
    in_content = page.below(page.tagged("article", "main")) | non_template
    for index, (tag, names, *_) in enumerate(
        branch.element for branch in page.branches
    ):
        if index not in wrappers and (
            tag == "form" or not _NOISE_NAMES.isdisjoint(names)
        ):
            boilerplate.add(index)
        if index in boilerplate and index in in_content and "header" in (tag, *names):
            content_headers.add(index)

    noise, content_headers = page.below(boilerplate - content_headers), page.below(
        content_headers
    )
    candidates = (block for block in page.blocks if block.branch not in noise)
    return [
        block
        for block in candidates
        if block.tag == "h1" or block.branch not in content_headers
    ]


def _drop_comment_threads(page: Page, blocks: list[Block]) -> list[Block]:
    """Drop reader comments: similar sibling containers after body text, each with a byline."""
    first_block, last_block = {}, {}
    for bounds, indexed_blocks in (
        (first_block, enumerate(blocks)),
        (last_block, reversed(list(enumerate(blocks)))),
    ):
        for position, block in indexed_blocks:
            index = block.branch
            while index >= 0 and index not in bounds:
                bounds[index], index = position, page.branches[index].parent

    def is_byline(position: int) -> bool:
        return (
            blocks[position].tag not in HEADING_TAGS
            and len(blocks[position].text) <= _MAX_BYLINE_LENGTH
        )

    def markup_differs(position: int, neighbour: int) -> bool:
        return blocks[position][:2] != blocks[neighbour][:2]

    def is_comment(index: int) -> bool:
        start, end = first_block[index], last_block[index]
        if not start or start == end or blocks[start].tag in HEADING_TAGS:
            return False
        edges = ((start, start + 1), (end, end - 1))
        return any(
            is_byline(edge) and markup_differs(edge, inner) for edge, inner in edges
        )

    containers = defaultdict(list)
    for index in sorted(
        page.tagged("article", "div", "li", "section") & first_block.keys()
    ):
        containers[
            page.branches[index].parent, page.branches[index].element.label
        ].append(index)
    body_start = next(
        (i for i, block in enumerate(blocks) if block.tag not in HEADING_TAGS), 0
    )
    threads = set()
    for (parent, _), siblings in containers.items():
        if (
            len(siblings) > 1
            and first_block[siblings[0]] > body_start
            and all(map(is_comment, siblings))
        ):
            # Also drop a thread heading such as "3 replies".
            parent_is_thread = (
                first_block[siblings[0]] - first_block[parent] <= 1
                and first_block[parent] > body_start
            )
            threads.update([parent] if parent_is_thread else siblings)
    threads = page.below(threads)
    return [block for block in blocks if block.branch not in threads]


def _find_link_lists(page: Page, blocks: list[Block]) -> set[int]:
    body_blocks = [block for block in blocks if block.tag not in HEADING_TAGS]
    excess_link_chars = page.per_branch(
        body_blocks, lambda b: b.link_chars - _MAX_LINK_DENSITY * len(b.text)
    )
    link_heavy = {
        index for index, total in enumerate(page.totals(excess_link_chars)) if total > 0
    }
    return link_heavy - page.tagged(*PROSE_TAGS)


def _find_article_branch(
    page: Page, weights: Sequence[float], headline: Block | None
) -> int:
    """Return the smallest branch that contains the headline and enough body text."""
    totals = page.totals(weights)
    articles = page.tagged("article")
    if headline and (enclosing := articles & page.above({headline.branch})):
        return max(enclosing)
    if (
        articles
        and 4 * totals[top_article := max(sorted(articles), key=totals.__getitem__)]
        >= totals[0]
    ):
        return top_article

    body_weights = [0.0] * len(page.branches)
    for index, branch in enumerate(page.branches):
        body_weights[
            branch.parent if branch.element.tag in PROSE_TAGS else index
        ] += weights[index]
    candidate = body_weights.index(max(body_weights))
    min_weight = _SHARE_WITHOUT_HEADLINE * totals[0]
    if headline:
        # Reader comments can outweigh an article in total, but a single comment rarely does.
        candidate = headline.branch
        min_weight = max(body_weights) / 2
    while candidate and (
        totals[candidate] < min_weight
        or page.branches[candidate].element.tag in PROSE_TAGS
    ):
        candidate = page.branches[candidate].parent
    return candidate
