"""Extract the main text of web pages using site style trees (Yi, Liu and Li, 2003).

A host's DOM trees are merged so that containers with the same label path become one node. Two
entropies measure how much a node varies across pages, using its page count as the logarithm base.

* Presentation importance is the entropy of the node's styles (its sequences of child labels).
* Content importance is one minus the mean entropy of its text blocks across pages. It is 0 for
  text that appears on every page, and 1 for text that appears in that node on only one page.

A subtree's importance combines its presentation importance with the importance of its contents.
Subtrees scoring far below the page's main content are pruned as template. Boilerplate that varies,
such as comments and ads, or that a host has too few pages to reveal, is detected from its markup
and given zero importance.

Trees are merged by aggregating on node, so no task has to hold all of a host's pages.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from hashlib import blake2b
from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.frames import (
    Batches,
    Columns,
    with_batch_columns,
    join_results,
    map_batches,
    split_batches,
    store,
)
from fleetlake.llm.page_pruning import ScoredPage
from fleetlake.llm.page_tree import PageTree, parse_page, unpack_page
from fleetlake.operators.frames import splittable_join

_PACKED_PAGE_SCHEMA = "tree: binary, site: long, page: long"


def extract_main_text(pages: DataFrame, min_importance: float = 0.5) -> DataFrame:
    """Add ``text``, the main content of ``html``, learning each site's template from all its pages.

    Sites are identified by the host in ``url``. A subtree is pruned if nothing in it reaches
    ``min_importance`` times the importance of the main content node, whose own paragraphs are
    always kept. Character references are decoded, whitespace within a block is collapsed, and
    blocks are joined with newlines in document order. ``site_ratings`` holds the site-level
    statistics for the page's containers.

    Null or empty HTML and boilerplate-only pages produce empty text. Pages with no host, or from a
    single-page host, are scored on markup alone. Rows with the same host and HTML count as one page
    and get the same text. Malformed markup is parsed on a best-effort basis.
    """
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    host_pattern = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#]*@)?([^/?#:]*)"
    host = F.regexp_extract(F.lower(F.col("url").cast("string")), host_pattern, 1)
    site = F.coalesce(F.nullif(host, F.lit("")), html)
    page_key = {"site": F.xxhash64(site), "page": F.xxhash64(html)}

    keyed_pages = pages.select(
        *(page_key[name].alias(name) for name in page_key), html.alias("html")
    )
    page_features = map_batches(
        keyed_pages,
        _extract_node_batches,
        "site long, page long, nodes array<struct<"
        "node: long, style: long, blocks: array<struct<block: long, length: int>>>>",
    )
    nodes = store(page_features.dropDuplicates(list(page_key))).select(
        *page_key, F.posexplode("nodes").alias("place", "described")
    )
    nodes = nodes.select(*page_key, "place", "described.*")
    node_stats = splittable_join(nodes, build_site_style_tree(nodes), ["node"], "inner")
    ratings_agg = F.collect_list(F.struct("place", "n_pages", "of_style", "of_block"))
    ratings = store(
        node_stats.groupBy(*page_key).agg(ratings_agg.alias("site_ratings"))
    )

    # Serialise the trees before the join so that html is shuffled only if the caller selects it.
    packed = with_batch_columns(
        pages,
        [html, *page_key.values()],
        _pack_pages,
        f"text struct<{_PACKED_PAGE_SCHEMA}>",
    )
    joined = join_results(
        packed, ratings, {name: F.col("text")[name] for name in page_key}
    )
    inputs = [F.col("text.tree"), F.col("site_ratings")]
    return with_batch_columns(
        joined, inputs, partial(_extract_texts, min_importance), "text string"
    )


def build_site_style_tree(nodes: DataFrame) -> DataFrame:
    """Aggregate the style and content entropy terms for each node found on multiple pages."""

    def mean_log_pages(weight: Column) -> Column:
        return F.sum(weight * F.log("pages")) / F.sum(weight)

    page_count = F.count("*").alias("pages")
    styles = nodes.groupBy("node", "style").agg(page_count)
    styles = styles.groupBy("node").agg(
        F.sum("pages").alias("n_pages"),
        mean_log_pages(F.col("pages")).alias("of_style"),
    )
    blocks = (
        nodes.select("node", F.inline("blocks"))
        .groupBy("node", "block", "length")
        .agg(page_count)
    )
    blocks = blocks.groupBy("node").agg(
        mean_log_pages(F.col("pages") * F.col("length")).alias("of_block")
    )
    return (
        styles.filter("n_pages > 1")
        .join(blocks, "node", "left")
        .fillna({"of_block": 0.0})
    )


def _extract_node_batches(batches: Batches) -> Iterator[Columns]:
    for batch in split_batches(batches, column="html"):
        pages = zip(batch["site"].to_pylist(), batch["html"].to_pylist())
        nodes = [_extract_node_features(site, parse_page(html)) for site, html in pages]
        yield batch["site"], batch["page"], nodes


def _extract_node_features(site_id: int, tree: PageTree) -> list[tuple]:
    """Return the site tree node ID, style hash and distinct text blocks of each container."""
    blocks_by_container = [set() for _ in tree.containers]
    for block in tree.blocks:
        blocks_by_container[block.container].add(
            (crc32(block.text.encode()), len(block.text))
        )
    features = []
    for container, blocks in zip(tree.containers, blocks_by_container):
        parent_id = features[container.parent][0] if features else site_id
        path_hash = blake2b(
            f"{parent_id}/{container.label}/{container.ordinal}".encode(), digest_size=8
        )
        style_hash = crc32(" ".join(container.child_labels).encode())
        features.append(
            (int.from_bytes(path_hash.digest(), signed=True), style_hash, list(blocks))
        )
    return features


def _pack_pages(htmls: pa.Array, sites: pa.Array, pages: pa.Array) -> Columns:
    trees = [parse_page(html).pack() for html in htmls.to_pylist()]
    return [list(zip(trees, sites.to_pylist(), pages.to_pylist()))]


def _extract_texts(
    min_importance: float, trees: pa.Array, ratings: pa.Array
) -> Columns:
    texts = []
    for tree, page_ratings in zip(trees.to_pylist(), ratings.to_pylist()):
        page = ScoredPage(unpack_page(tree), page_ratings or [])
        texts.append("\n".join(page.main_blocks(min_importance)))
    return [texts]
