"""Extract article text from web pages using site style trees (Yi, Liu and Li, KDD 2003)."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat_ws,
    count,
    count_if,
    explode,
    isnotnull,
    least,
    lit,
    log,
    lower,
    nullif,
    regexp_extract,
    size,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tillhouse.llm.batches import Batches, Columns, map_batches, map_rows, slices
from tillhouse.llm.dom import PageParser
from tillhouse.llm.frames import (
    with_carried_columns,
    row_key,
    materialise_and_clean_up,
    to_valid_utf8,
)
from tillhouse.llm.main_text import extract_main_text
from tillhouse.operators.joins import left_join
from tillhouse.sources.scratch import materialise

_HOST = r"^\s*(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]+)"
_TREE_COLUMNS = ("paths", "importance")
_RARE_TREE_COLUMNS = ("rare_paths", "rare_importance")
# Nodes on at least this fraction of a host's pages fit in one row (at most 100 average pages' worth).
_COMMON_SHARE = 0.01
# Nodes of similar pages compress so well that Spark would broadcast more than fits in memory.
_MAX_BROADCAST_NODES = 1_000_000
# A node's presentation weight grows with its style count: 1 - _ATTENUATION ** styles.
_ATTENUATION = 0.9
# Text on this many pages counts fully as boilerplate, even if a large site rotates many such texts.
_TEMPLATE_PAGES = 8


def build_style_trees(pages: DataFrame) -> DataFrame:
    """Build a style tree for each `host`, with one row per `path` and its `importance` (0 to 1).

    A node's presentation importance is the entropy of its styles (the layouts of its children).
    Its content importance is one minus the entropy of its text blocks across pages, so widely
    repeated text scores low. Digits are ignored so that dates and counters do not mask boilerplate.

    Trees are merged by aggregation, so no task needs all of a host's pages. Nodes on only one page
    are not boilerplate and are dropped. For the rest, `share` is the fraction of the host's pages
    that contain the node.
    """

    def build_trees() -> DataFrame:
        pages_with_host = pages.select(
            _extract_host().alias("host"), to_valid_utf8("html").alias("html")
        )
        schema = "host string, path long, feature long, chars int"
        features = map_batches(
            pages_with_host.filter(isnotnull("host")), _extract_features, schema
        )
        nodes = materialise(_node_entropies(features), "style-nodes")
        roots = nodes.filter(col("path") == 0).select(
            "host", col("pages").alias("host_pages")
        )
        nodes = left_join(nodes, {"host": roots}, "many_to_one")
        share = (col("pages") / col("host_pages")).alias("share")
        return nodes.select("host", "path", _importance().alias("importance"), share)

    return materialise_and_clean_up(pages.sparkSession, "style-trees", build_trees)


def extract_articles(
    pages: DataFrame,
    trees: DataFrame | None = None,
    keep: Sequence[str] = ("page_id", "url"),
    threshold: float = 0.5,
) -> DataFrame:
    """Extract the main `text` from each page's `html`, one block per line, collapsing whitespace.

    Branches with importance below `threshold` times that of the article's core are pruned. `trees`
    may come from an earlier crawl and by default are built from `pages`. Common nodes are joined by
    host, and rare nodes are looked up per page. Each lookup is broadcast if it is within Spark's
    limit; otherwise it uses a shuffle join with hot keys salted.

    Pages with null, empty or boilerplate-only HTML get an empty text. If a page has no host in its
    `url`, or is the only page on its host, extraction uses its markup alone. Duplicate rows count
    as separate pages and are all returned.
    """

    def extract_batch(batch: pa.RecordBatch) -> Columns:
        parser, host_trees, texts = PageParser(), {}, []
        hosts = batch["host"].to_pylist()
        html_docs = batch["html"].to_pylist()
        for row_index, (host, markup) in enumerate(zip(hosts, html_docs)):
            if host not in host_trees:
                host_trees[host] = _read_tree(batch, row_index, _TREE_COLUMNS)
            rare_tree = (
                _read_tree(batch, row_index, _RARE_TREE_COLUMNS)
                if has_rare_nodes
                else {}
            )
            tree = host_trees[host] | rare_tree if rare_tree else host_trees[host]
            texts.append(extract_main_text(parser.parse(markup), tree, threshold))
        return [texts]

    trees = build_style_trees(pages) if trees is None else trees
    is_common = col("share") >= _COMMON_SHARE
    common_nodes = _aggregate_nodes(trees.filter(is_common), "host", _TREE_COLUMNS)
    rare_nodes = trees.filter(~is_common)
    join_keys = {"host": _extract_host()}
    lookups = {
        "host": materialise_and_clean_up(
            pages.sparkSession, "common-nodes", lambda: common_nodes
        )
    }
    if has_rare_nodes := not rare_nodes.isEmpty():
        join_keys["page"], lookups["page"] = _page(), _nodes_by_page(pages, rare_nodes)
    df = with_carried_columns(pages, keep, **join_keys, html=to_valid_utf8("html"))
    df = left_join(df, lookups, "many_to_one", salt_from=["html"])
    return map_rows(df, extract_batch, "text string", "html")


def _extract_host() -> Column:
    return nullif(lower(regexp_extract(to_valid_utf8("url"), _HOST, 1)), lit(""))


def _page() -> Column:
    return F.hex(row_key("url", "html"))


def _aggregate_nodes(nodes: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Collect the distinct nodes per key into path and importance arrays, named by `columns`."""
    tree = collect_set(struct("path", "importance"))
    return nodes.groupBy(key).agg(
        tree["path"].alias(columns[0]), tree["importance"].alias(columns[1])
    )


def _read_tree(
    batch: pa.RecordBatch, row_index: int, columns: Sequence[str]
) -> dict[int, float]:
    return dict(zip(*(batch[name][row_index].as_py() or [] for name in columns)))


def _nodes_by_page(pages: DataFrame, nodes: DataFrame) -> DataFrame:
    """Collect the `nodes` present on each `page`, so that row size does not grow with host size."""
    node_key = concat_ws("/", "host", "path").alias("node")

    def look_up_nodes() -> DataFrame:
        pages_with_host = pages.select("url", "html", _extract_host().alias("host"))
        pages_with_host = pages_with_host.join(
            nodes.select("host").distinct(), "host", "left_semi"
        )
        pages_with_host = pages_with_host.select(
            _page().alias("page"), "host", to_valid_utf8("html").alias("html")
        )
        paths = map_batches(
            pages_with_host,
            _extract_paths,
            "page string, host string, paths array<long>",
        )
        paths = materialise(paths, "page-paths").withColumn("path", explode("paths"))
        page_nodes = paths.select("page", "path", node_key)
        node_scores = nodes.select(node_key, "importance")
        joined = left_join(
            page_nodes, {"node": node_scores}, "many_to_one", salt_from=["page"]
        )
        return _aggregate_nodes(
            joined.filter(isnotnull("importance")), "page", _RARE_TREE_COLUMNS
        )

    by_page = materialise_and_clean_up(pages.sparkSession, "rare-nodes", look_up_nodes)
    node_count = by_page.agg(F.sum(size("rare_paths"))).first()[0] or 0
    return by_page.hint("merge") if node_count > _MAX_BROADCAST_NODES else by_page


def _extract_paths(batches: Batches) -> Iterator[Columns]:
    for batch in slices(batches, "html"):
        parsed = map(PageParser().parse, batch["html"].to_pylist())
        paths = [sorted({branch.path for branch in page.branches}) for page in parsed]
        yield batch["page"], batch["host"], paths


def _extract_features(batches: Batches) -> Iterator[Columns]:
    """Yield features per page and node: its style (`chars` = 0) and each distinct text block."""
    for batch in slices(batches, "html"):
        parser, records = PageParser(), []
        for row_index, markup in enumerate(batch["html"].to_pylist()):
            branches, blocks = parser.parse(markup)
            features = {
                (branch.path, " ".join(branch.style).encode(), 0) for branch in branches
            }
            for block in blocks:
                text = (
                    block.text.encode().translate(None, b"0123456789")
                    or block.text.encode()
                )
                features.add((branches[block.branch].path, text, len(text)))
            digest = xxhash.xxh3_64_intdigest
            records += [
                (row_index, path, digest(content) >> 1, chars)
                for path, content, chars in features
            ]
        row_indices, *columns = zip(*records)
        yield batch["host"].take(pa.array(row_indices)), *columns


def _node_entropies(features: DataFrame) -> DataFrame:
    """Compute the style entropy and mean text entropy of each node that is on multiple pages."""
    feature_counts = features.groupBy("host", "path", "feature", "chars").agg(
        count("*").alias("n")
    )
    n = col("n")
    chars = col("chars")
    is_style = col("chars") == 0
    page_count = F.sum(when(is_style, n))
    text_entropy = log(least(n, lit(_TEMPLATE_PAGES)))
    nodes = feature_counts.groupBy("host", "path").agg(
        page_count.alias("pages"),
        count_if(is_style).alias("styles"),
        (log(page_count) - F.sum(when(is_style, n * log(n))) / page_count).alias(
            "style_entropy"
        ),
        try_divide(F.sum(chars * n * text_entropy), F.sum(chars * n)).alias(
            "text_entropy"
        ),
    )
    return nodes.filter(col("pages") > 1)


def _importance() -> Column:
    """Compute node importance, normalising each entropy by its maximum possible value."""
    style_weight = 1 - F.pow(lit(_ATTENUATION), "styles")
    presentation = style_weight * col("style_entropy") / log("pages")
    max_text_entropy = log(least("host_pages", lit(_TEMPLATE_PAGES)))
    content = 1 - zeroifnull("text_entropy") / max_text_entropy
    # Variation in either style or content raises importance. Round to mask summation-order noise.
    return F.round(1 - (1 - presentation) * (1 - content), 6)
