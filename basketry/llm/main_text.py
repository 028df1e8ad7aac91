"""Main text extraction with site style trees (Yi, Liu and Li, "Eliminating Noisy Information in Web Pages", 2003).

Each host's pages are merged into one tree. A node is important if its text or the layout of its children varies
across pages. Branches with no important nodes are the site's template and are pruned from every page. The tree is a
node table built with aggregations, so a host's pages never have to be collected in a single task. Duplicate pages
count once, since text that repeats only as part of a duplicate page is not evidence of a template.

Entropy cannot distinguish an article from other page-specific text, such as reader comments, and gives no signal for
single-page hosts. Node importance is therefore also weighted by semantic markup (`nav`, `article`, a "comments" class).
"""

from collections import defaultdict
from collections.abc import Container, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_set,
    count_distinct,
    explode,
    lit,
    log,
    struct,
    try_divide,
    try_element_at,
    when,
)
from pyspark.sql.types import StructType

from basketry.llm.batches import Columns, map_batches, to_string_array
from basketry.llm.corpus import ROW_KEY_TYPE, row_key
from basketry.llm.expressions import text_or_empty
from basketry.llm.page_tree import (
    ARTICLE,
    FURNITURE,
    Block,
    PageTree,
    read_page,
    stable_hash,
)
from basketry.llm.urls import extract_host
from basketry.operators.joins import join_lookup
from basketry.operators.partitioning import coalesce_by_row_count
from basketry.storage.scratch import materialize, materialize_with_count

MIN_IMPORTANCE = 0.6
# At this limit, the broadcast noisy node ids take 32 MB.
MAX_BROADCAST_NODES = 4_000_000

# Pseudo-count added to a node's page count when normalizing entropy, so two identical pages are weaker evidence than 20.
_SMOOTHING_PAGES = 2
# Fraction of (1 - importance) added for a parent whose layout always varies, and for article markup, respectively.
_PRESENTATION_WEIGHT, _ARTICLE_WEIGHT = 0.5, 0.57
# A side branch has less than `_SIDE_BRANCH_SHARE` of an average page's information. Any repetition marks a short text
# box as boilerplate, whereas an article may legitimately be duplicated. A side branch's content score is therefore
# multiplied by its novelty (the fraction of its blocks that are not repeats) raised to `_NOVELTY_POWER`.
_SIDE_BRANCH_SHARE, _NOVELTY_POWER = 0.25, 6
_NODE_COLUMNS = ["host", "path", "label", "role"]


def _with_host(pages: DataFrame) -> DataFrame:
    host = extract_host(text_or_empty("url"))
    return pages.select(
        "page_id", "url", host.alias("host"), text_or_empty("html").alias("text")
    )


def _parse_pages(batch: pa.RecordBatch) -> Iterator[PageTree]:
    return map(
        read_page, to_string_array(batch["host"]), to_string_array(batch["text"])
    )


def _fingerprint_page(tree: PageTree) -> int:
    """Hash each block's text and position to identify duplicate pages, ignoring blocks marked up as boilerplate."""
    fingerprint = 0
    for block in tree.blocks:
        if tree.elements[block.node].role != FURNITURE:
            fingerprint = stable_hash(block.text, fingerprint ^ block.node)
    return fingerprint


def _aggregate_page_nodes(batch: pa.RecordBatch) -> Columns:
    """Collect page fingerprints for each style and text variant of each node. One row per node carries its metadata."""
    pages = defaultdict(set)
    char_counts = {}
    node_metadata = {}
    for host, tree in zip(
        to_string_array(batch["host"]), _parse_pages(batch), strict=True
    ):
        fingerprint = _fingerprint_page(tree)
        for node, element in tree.elements.items():
            pages[node, True, stable_hash(" ".join(element.style))].add(fingerprint)
            node_metadata[node] = (host, element.path, element.label, element.role)
        for block in tree.blocks:
            key = block.node, False, stable_hash(block.text, block.link_chars)
            pages[key].add(fingerprint)
            char_counts[key] = len(block.text), block.link_chars
    rows = [
        (
            *key,
            list(fingerprints),
            *char_counts.get(key, (0, 0)),
            node_metadata.pop(key[0], None),
        )
        for key, fingerprints in pages.items()
    ]
    return list(zip(*rows, strict=True))


def _compute_node_entropies(pages: DataFrame) -> DataFrame:
    """Compute each node's page count (`n_pages`), style entropy (`presentation`) and content importance (`content`)."""
    partial_aggregates = map_batches(
        pages.select("host", "text"),
        _aggregate_page_nodes,
        """node bigint, is_style boolean, variant bigint, pages array<bigint>, chars bigint, link_chars bigint,
        about struct<host: string, path: array<bigint>, label: string, role: string>""",
    )
    page_nodes = materialize(partial_aggregates, "page-nodes")
    variant_keys = ["node", "is_style", "variant", "chars", "link_chars"]
    occurrences = page_nodes.select(*variant_keys, explode("pages").alias("page"))
    variants = occurrences.groupBy(*variant_keys).agg(
        count_distinct("page").alias("pages")
    )
    is_style = col("is_style")
    page_count = col("pages")
    nodes = variants.groupBy("node").agg(
        F.sum(when(is_style, page_count)).alias("n_pages"),
        F.sum(when(is_style, page_count * log(page_count))).alias("style_sum"),
        avg(when(~is_style, log(page_count))).alias("text_entropy"),
        F.sum("chars").alias("distinct_chars"),
        (1 / avg(when(~is_style, page_count))).alias("novelty"),
        try_divide(F.sum("link_chars"), F.sum("chars")).alias("link_share"),
    )
    node_metadata = (
        page_nodes.filter(col("about").isNotNull()).select("node", "about.*").distinct()
    )
    max_entropy = log(col("n_pages") + _SMOOTHING_PAGES)
    node_metrics = nodes.join(node_metadata, "node").select(
        "node",
        *_NODE_COLUMNS,
        "n_pages",
        "distinct_chars",
        "novelty",
        ((log("n_pages") - col("style_sum") / col("n_pages")) / max_entropy).alias(
            "presentation"
        ),
        ((1 - col("text_entropy") / max_entropy) * (1 - col("link_share"))).alias(
            "content"
        ),
    )
    return materialize(
        coalesce_by_row_count(node_metrics, page_nodes.count()), "style-nodes"
    )


def _with_context_features(nodes: DataFrame) -> DataFrame:
    """Add the parent's presentation entropy and the per-page information of the parent's branch and of the site."""
    contributions = nodes.select(
        explode("path").alias("node"),
        (col("distinct_chars") * col("content")).alias("own"),
    )
    subtree_totals = nodes.join(
        contributions.groupBy("node").agg(F.sum("own").alias("information")), "node"
    )
    information_per_page = (col("information") / col("n_pages")).alias("information")
    branches = materialize(
        coalesce_by_row_count(
            subtree_totals.select("node", information_per_page, "presentation"),
            nodes.count(),
        ),
        "branches",
    )
    with_ancestors = nodes.withColumns(
        {"parent": try_element_at("path", lit(-2)), "root": col("path")[0]}
    )
    parents = branches.toDF("parent", "parent_information", "parent_presentation")
    roots = branches.drop("presentation").toDF("root", "site_information")
    return join_lookup(
        join_lookup(with_ancestors, parents, ["parent"], "left"), roots, ["root"]
    )


def _boost_importance(importance: Column, weight: Column | float) -> Column:
    return importance + (1 - importance) * weight


def build_site_style_trees(pages: DataFrame) -> DataFrame:
    """Build a style tree for each host from pages (`page_id`, `url`, `html`), returning one row per node.

    `presentation` is the entropy of the node's child layouts. `content` is 1 minus the mean entropy of its texts
    across pages, discounted by link density. `importance` is the content score, penalized in side branches, boosted by
    the parent's presentation entropy and weighted by `role`. `branch_importance` is the maximum importance in the
    node's subtree. Duplicate pages count once in all of these metrics and in `n_pages`.
    """
    nodes = _compute_node_entropies(_with_host(pages))
    with_context = _with_context_features(nodes)
    is_side_branch = col("parent_information") < _SIDE_BRANCH_SHARE * col(
        "site_information"
    )
    role = col("role")
    discount = when(
        is_side_branch & (role != ARTICLE), col("novelty") ** _NOVELTY_POWER
    ).otherwise(1)
    base_score = _boost_importance(
        col("content") * discount, _PRESENTATION_WEIGHT * col("parent_presentation")
    )
    weighted_score = (
        when(role == FURNITURE, 0)
        .when(role == ARTICLE, _boost_importance(base_score, _ARTICLE_WEIGHT))
        .otherwise(base_score)
    )
    scored_nodes = with_context.select(
        *nodes.columns, coalesce(weighted_score, lit(0.0)).alias("importance")
    )
    subtree_scores = scored_nodes.select(explode("path").alias("node"), "importance")
    return scored_nodes.join(
        subtree_scores.groupBy("node").agg(
            F.max("importance").alias("branch_importance")
        ),
        "node",
    )


def _is_mostly_links(block: Block) -> bool:
    return 2 * block.link_chars > len(block.text)


def _prune(tree: PageTree, noisy: Container[int]) -> str:
    """Return the text outside noisy branches, restricted to blocks marked up as an article if any remain.

    If every block is noisy, fall back to dropping only blocks that are marked up as boilerplate or mostly link text.
    """
    roles = {node: element.role for node, element in tree.elements.items()}
    content_blocks = [block for block in tree.blocks if block.node not in noisy]
    content_blocks = content_blocks or [
        block
        for block in tree.blocks
        if roles[block.node] != FURNITURE and not _is_mostly_links(block)
    ]
    content_blocks = [
        block for block in content_blocks if roles[block.node] == ARTICLE
    ] or content_blocks
    return "\n".join(block.text for block in content_blocks)


def _prune_by_broadcast(
    pages: DataFrame, noisy: DataFrame, schema: StructType
) -> DataFrame:
    noisy_ids = np.sort(
        np.append(noisy.toArrow()["node"].to_numpy(), np.iinfo(np.int64).max)
    )
    broadcast_ids = pages.sparkSession.sparkContext.broadcast(noisy_ids)

    def prune_page(tree: PageTree) -> str:
        candidate_ids = broadcast_ids.value[
            np.searchsorted(broadcast_ids.value, list(tree.elements))
        ]
        return _prune(tree, set(candidate_ids.tolist()))

    return map_batches(
        pages,
        lambda batch: [
            batch["page_id"],
            batch["url"],
            list(map(prune_page, _parse_pages(batch))),
        ],
        schema,
    )


def _prune_by_join(pages: DataFrame, noisy: DataFrame, schema: StructType) -> DataFrame:
    def list_leaves(batch: pa.RecordBatch) -> Columns:
        return [
            batch["row_key"],
            [
                list({block.node for block in tree.blocks})
                for tree in _parse_pages(batch)
            ],
        ]

    def prune_batch(batch: pa.RecordBatch) -> Columns:
        noisy_sets = (set(nodes or ()) for nodes in batch["noisy"].to_pylist())
        return [
            batch["page_id"],
            batch["url"],
            list(map(_prune, _parse_pages(batch), noisy_sets)),
        ]

    keyed_pages = pages.withColumn(
        "row_key", row_key(struct("page_id", "host"), col("text"))
    )
    leaves_by_page = map_batches(
        keyed_pages, list_leaves, f"row_key {ROW_KEY_TYPE}, ids array<bigint>"
    )
    leaves = materialize(
        leaves_by_page.select("row_key", explode("ids").alias("node")), "leaves"
    )
    noisy_by_page = (
        join_lookup(leaves, noisy, ["node"])
        .groupBy("row_key")
        .agg(collect_set("node").alias("noisy"))
    )
    return map_batches(
        keyed_pages.join(noisy_by_page, "row_key", "left"), prune_batch, schema
    )


def extract_main_text(
    pages: DataFrame,
    min_importance: float = MIN_IMPORTANCE,
    broadcast_nodes: int = MAX_BROADCAST_NODES,
) -> DataFrame:
    """Return each page's `page_id`, `url` and the `text` of its full `html` after pruning low-importance branches.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with newlines.
    Up to `broadcast_nodes` noisy nodes are broadcast to avoid shuffling the pages. Larger sets use an equivalent join.

    Null or empty HTML yields an empty string. Pages without a host are treated as one site. Null ids and duplicate
    rows are preserved, and empty input returns an empty DataFrame. Branches scoring exactly `min_importance` are kept.
    Other columns are not read.
    """
    low_importance_nodes = build_site_style_trees(pages).filter(
        col("branch_importance") < min_importance
    )
    noisy, noisy_count = materialize_with_count(
        low_importance_nodes.filter(col("content").isNotNull()).select("node"),
        "noisy-nodes",
    )
    pages_with_host = _with_host(pages)
    prune_fn = _prune_by_broadcast if noisy_count <= broadcast_nodes else _prune_by_join
    return prune_fn(pages_with_host, noisy, pages_with_host.drop("host").schema)
