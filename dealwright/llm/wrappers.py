"""Extract the main text of web pages using wrapper induction.

Pages on the same host share a template. Each page's tree is aligned with the host's most common tree using simple
tree matching, and Spark counts the values in each text slot across the host's pages. Slots that mostly hold the same
text are template. Varying slots are content, and the container that groups them is the article. The process is
repeated for each of a host's layouts, using only that layout's pages. The learned wrappers are then joined back to
the pages. Induction shuffles only tree shapes and hashes, and no step needs all of a host's pages in one task.
"""

import json
from collections.abc import Iterator, Mapping
from itertools import accumulate
from zlib import crc32

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealwright.llm.html_tree import (
    HEADLINE,
    TEXT_NODE,
    Node,
    parse,
    paths,
    get_tree_shape,
    subtree_sums,
)
from dealwright.llm.tasks import Batches, map_batches, portions, utf8
from dealwright.llm.tree_matching import Shape, align, weighted_cache
from dealwright.operators.skew import skew_safe_join, repartition_small_input
from dealwright.sources.files import materialize

# A text is constant if it fills its slot on more than this fraction of distinct pages with that slot (at least two).
CONSTANT_SLOT_RATIO = 0.5

# The article is the deepest container holding the headline and more than this fraction of the varying text.
_ARTICLE_CONTENT_RATIO = 0.6
_MENU_LINK_PERCENT = 70

# Pages sharing more than this fraction of their article are near-duplicates, so the shared text is not template.
_DUPLICATE_RATIO = 0.5

# Page deduplication ignores headlines and slots with less prose than this, such as dates and counters.
_MIN_BODY_CHARS = 50

# Sentinel layout that groups all pages of a host. Real layout hashes are never negative.
_HOST_LEVEL_LAYOUT = -1
_BATCH_BYTES = 2 * 2**20
_MAX_CACHED_CHARS = 2 * 2**20
_HOST_PATTERN = (
    r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:\s]*)"
)


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Return ``(page_id, url, text)`` for every ``(page_id, url, html)`` row.

    ``text`` holds the article's blocks in document order, one per line, with character references decoded and
    whitespace collapsed. It excludes the host's template, everything outside the article, link lists, and elements
    marked up as a menu, header, footer, sidebar, notice, advert, form or comment. ``wrappers`` defaults to
    ``induce_wrappers(pages)``.

    Null or empty HTML yields empty text. If the host is null or unknown, or no wrapper matches, extraction falls back
    to the page's own structure. Rows with null ids and duplicate rows are preserved, and empty input returns no rows.
    Pages of any length and depth are parsed in full, in linear time and memory; aligning two containers with different
    children costs the product of their child counts.
    """
    wrappers = materialize(induce_wrappers(pages)) if wrappers is None else wrappers
    host_wrappers = wrappers.filter(F.col("layout") == _HOST_LEVEL_LAYOUT).drop(
        "layout"
    )
    layout_wrappers = wrappers.filter(
        F.col("layout") != _HOST_LEVEL_LAYOUT
    ).withColumnRenamed("wrapper", "layout_wrapper")
    with_host = _with_host(pages)
    spread_by = ["page_id", "url"]
    if layout_wrappers.isEmpty():
        joined = with_host.withColumn("layout_wrapper", F.lit(None).cast("string"))
    else:
        with_layout = map_batches(
            with_host,
            _with_layouts,
            "page_id long, url string, host string, html binary, layout long",
        )
        joined = skew_safe_join(
            with_layout,
            layout_wrappers,
            ["host", "layout"],
            "left",
            spread_by=spread_by,
        )
    joined = skew_safe_join(
        joined,
        host_wrappers,
        ["host"],
        "left",
        spread_by=spread_by,
        key_source=with_host,
    )

    def extract(batches: Batches):
        for batch in portions(batches, "html", _BATCH_BYTES):
            trees = map(_parse_html, batch["html"].to_pylist())
            texts = map(
                _extract_page_text,
                trees,
                batch["wrapper"].to_pylist(),
                batch["layout_wrapper"].to_pylist(),
            )
            yield {
                "page_id": batch["page_id"],
                "url": batch["url"],
                "text": list(texts),
            }

    return map_batches(
        joined.drop("host", "layout"), extract, "page_id long, url string, text string"
    )


def induce_wrappers(pages: DataFrame) -> DataFrame:
    """Learn wrappers from all pages that have a host and return ``(host, layout, wrapper)``.

    Pages share a layout if their text appears under the same DOM paths, in the same order of first occurrence. Each
    host gets one wrapper for all its pages, stored under layout -1. If it has several layouts, each one with at least
    two distinct pages and a constant slot also gets its own wrapper. Duplicates and near-duplicates, which differ only
    in a headline, short lines or a small edit, count as one page.

    A wrapper is a JSON object holding the pages' most common ``shape`` (ties broken by smallest hash) and its
    ``slots``, each with the amount of varying text and the hash of the constant text, if any.
    """
    outlines = map_batches(
        _with_host(pages).filter("host != ''").select("host", "html"),
        _extract_outlines,
        "host string, gist long, layout long, shape string, slots array<struct<node: int, value: long, chars: long>>",
    )
    deduplicated = outlines.groupBy("host", "gist").agg(
        F.expr("min(struct(layout, shape, slots)) AS page")
    )
    outlines = materialize(deduplicated.select("host", "page.*"))
    keys = ["host", "layout"]
    outlines = outlines.withColumn(
        "layout", F.expr(f"explode(array(layout, {_HOST_LEVEL_LAYOUT}))")
    )
    shape_counts = outlines.groupBy(*keys, "shape").count()
    common_shapes = materialize(
        shape_counts.groupBy(*keys).agg(
            F.expr("min_by(shape, struct(-count, xxhash64(shape))) AS common"),
            F.expr("sum(count) AS pages"),
        )
    )
    host_counts = common_shapes.filter(
        F.col("layout") == _HOST_LEVEL_LAYOUT
    ).selectExpr("host", "pages AS host_pages")
    common_shapes = materialize(
        skew_safe_join(
            common_shapes, host_counts, ["host"], "inner", spread_by=["layout"]
        )
        .filter(f"layout = {_HOST_LEVEL_LAYOUT} OR (pages > 1 AND pages < host_pages)")
        .select(*keys, "common")
    )
    with_common_shape = skew_safe_join(
        outlines, common_shapes, keys, "inner", spread_by=["slots"]
    )

    value_counts = (
        map_batches(
            with_common_shape,
            _align_slots,
            "host string, layout long, node int, value long, chars long",
        )
        .groupBy(*keys, "node", "value", "chars")
        .count()
    )
    slots = (
        value_counts.groupBy(*keys, "node")
        .agg(
            F.expr("sum(count) AS pages"),
            F.expr("sum(chars) AS chars"),
            F.expr("max(struct(count, value, chars)) AS top"),
        )
        .withColumn(
            "top",
            F.expr(
                f"if(top.count > 1 AND top.count > {CONSTANT_SLOT_RATIO} * pages, top, NULL)"
            ),
        )
        .selectExpr(
            *keys,
            "struct(node, chars - coalesce(top.chars, 0) AS varying, top.value AS constant) AS slot",
        )
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list("slot")).alias("slots"))
        .filter(
            f"layout = {_HOST_LEVEL_LAYOUT} OR exists(slots, slot -> slot.constant IS NOT NULL)"
        )
    )
    return common_shapes.join(slots, keys).selectExpr(
        *keys, "to_json(struct(common AS shape, slots)) AS wrapper"
    )


def _with_host(pages: DataFrame) -> DataFrame:
    host = F.regexp_extract(F.lower(F.coalesce("url", F.lit(""))), _HOST_PATTERN, 1)
    return repartition_small_input(
        pages.select(
            F.col("page_id").cast("long"), "url", host.alias("host"), utf8("html")
        )
    )


def _parse_html(markup: bytes) -> list[Node]:
    return parse(markup.decode("utf-8-sig", errors="replace"))


def _hash_slot_text(slot: Node) -> int:
    return xxhash.xxh3_64_intdigest("\n".join(slot.blocks).encode()) >> 1


def _count_prose_chars(nodes: list[Node]) -> dict[int, int]:
    """Map the node index of each non-boilerplate slot to its character count, excluding link text."""
    return {
        index: node.prose_chars
        for index, node in enumerate(nodes)
        if node.blocks and not node.furniture
    }


def _is_body_slot(nodes: list[Node], slot: int) -> bool:
    return (
        nodes[slot].prose_chars >= _MIN_BODY_CHARS and nodes[slot - 1].tag != HEADLINE
    )


def _content_fingerprint(nodes: list[Node]) -> int:
    """Compute a near-duplicate fingerprint from the three-word shingle starting at each body slot's min-hash word."""
    sampled_words = []
    for slot in _count_prose_chars(nodes):
        if _is_body_slot(nodes, slot):
            words = (
                " ".join(nodes[slot].blocks)
                .encode()
                .translate(None, b"0123456789")
                .split()
            )
            start = words.index(min(words, key=crc32)) if words else 0
            sampled_words += words[start : start + 3]
    return xxhash.xxh3_64_intdigest(b" ".join(sampled_words)) >> 1


def _hash_layout(nodes: list[Node]) -> int:
    node_paths = paths(get_tree_shape(nodes))
    text_paths = dict.fromkeys(node_paths[index] for index in _count_prose_chars(nodes))
    return (
        xxhash.xxh3_64_intdigest(b"".join(path.to_bytes(8) for path in text_paths)) >> 1
    )


def _with_layouts(batches: Batches):
    for batch in portions(batches, "html", _BATCH_BYTES):
        layouts = [
            _hash_layout(_parse_html(markup)) for markup in batch["html"].to_pylist()
        ]
        yield dict(zip(batch.schema.names, batch.columns)) | {"layout": layouts}


def _extract_outlines(batches: Batches):
    for batch in portions(batches, "html", _BATCH_BYTES):
        rows = []
        for host, nodes in zip(
            batch["host"].to_pylist(), map(_parse_html, batch["html"].to_pylist())
        ):
            slots = [
                (index, _hash_slot_text(nodes[index]), chars)
                for index, chars in _count_prose_chars(nodes).items()
            ]
            shape = json.dumps(get_tree_shape(nodes), separators=(",", ":"))
            rows.append(
                {
                    "host": host,
                    "gist": _content_fingerprint(nodes),
                    "layout": _hash_layout(nodes),
                    "shape": shape,
                    "slots": slots,
                }
            )
        yield rows


def _align_slots(batches: Batches):
    for batch in portions(batches, "shape", _BATCH_BYTES):
        rows = []
        for page in batch.to_pylist():
            alignment = align(
                _deserialise_shape(page["shape"]), _deserialise_shape(page["common"])
            )
            matched_slots = [
                slot for slot in page["slots"] if slot["node"] in alignment
            ]
            group_key = {"host": page["host"], "layout": page["layout"]}
            rows += [
                slot | group_key | {"node": alignment[slot["node"]]}
                for slot in matched_slots
            ]
        yield rows


@weighted_cache(len, _MAX_CACHED_CHARS)
def _deserialise_shape(serialised: str) -> Shape:
    return tuple(map(tuple, json.loads(serialised)))


@weighted_cache(len, _MAX_CACHED_CHARS)
def _deserialise_wrapper(serialised: str) -> tuple[Shape, set[tuple[int, int]], int]:
    """Return a wrapper's tree shape, the path and text hash of each template slot, and the article's node index.

    Constants are keyed by path, so they match regardless of how many similar siblings precede them.
    """
    wrapper = json.loads(serialised)
    shape = _deserialise_shape(wrapper["shape"])
    slots = wrapper["slots"]
    node_paths = paths(shape)
    constants = {
        (node_paths[slot["node"]], slot["constant"])
        for slot in slots
        if "constant" in slot
    }
    return (
        shape,
        constants,
        _find_article_node(shape, {slot["node"]: slot["varying"] for slot in slots}),
    )


def _extract_page_text(
    nodes: list[Node], host_wrapper: str | None, layout_wrapper: str | None
) -> str:
    shape = get_tree_shape(nodes)
    prose_chars = _count_prose_chars(nodes)
    node_paths = paths(shape)
    signatures = {
        index: (node_paths[index], _hash_slot_text(nodes[index]))
        for index in prose_chars
    }

    def align_wrapper(wrapper: str) -> tuple[set, int | None]:
        """Return the wrapper's constants and the index of the page node aligned with its article, if any."""
        wrapper_shape, constants, article = _deserialise_wrapper(wrapper)
        return constants, next(
            (
                index
                for index, match in align(shape, wrapper_shape).items()
                if match == article
            ),
            None,
        )

    def select_content(constants: set, article: int | None) -> tuple[int, list[int]]:
        """Return the article's node index and the indices of its content slots."""
        content, template = prose_chars, {
            index for index in prose_chars if signatures[index] in constants
        }
        # An all-template page is duplicated across most of its host, so keep its text. Also keep headlines, which
        # near-duplicates share.
        if template != prose_chars.keys():
            template -= {
                index
                for index in template
                if article and nodes[index - 1].tag == HEADLINE
            }
            content = {
                index: chars
                for index, chars in prose_chars.items()
                if index not in template
            }
        if article is None or content.keys().isdisjoint(
            range(article, article + nodes[article].size)
        ):
            article = _find_article_node(shape, content)
        return article, [
            slot for slot in _iter_non_menu_slots(nodes, article) if slot in content
        ]

    constants, host_article = (
        align_wrapper(host_wrapper) if host_wrapper else (set(), None)
    )
    if constants:
        # Keep an <article> whose entire body is constant: most of the host repeats it with different surrounding text.
        candidate, slots = select_content(set(), None)
        body_signatures = {
            signatures[slot] for slot in slots if _is_body_slot(nodes, slot)
        }
        if nodes[candidate].tag == "article" and set() < body_signatures <= constants:
            return "\n".join(block for index in slots for block in nodes[index].blocks)
    article, slots = select_content(constants, host_article)
    if layout_wrapper:
        layout_constants, layout_article = align_wrapper(layout_wrapper)
        # Near-duplicates of one article can form their own layout. Detecting this requires a known article node.
        matches_host = (
            article == host_article
            and (article or constants)
            and constants.issubset(signatures.values())
        )
        is_article_known = matches_host or nodes[article].tag == "article"
        shared_chars = sum(
            prose_chars[index]
            for index in slots
            if signatures[index] in layout_constants
        )
        is_near_duplicate = is_article_known and shared_chars > _DUPLICATE_RATIO * sum(
            prose_chars[index] for index in slots
        )
        constants = constants | layout_constants
        if not is_near_duplicate and not constants.issuperset(signatures.values()):
            _, slots = select_content(
                constants, article if is_article_known else layout_article
            )
    return "\n".join(block for index in slots for block in nodes[index].blocks)


def _iter_non_menu_slots(nodes: list[Node], container: int) -> Iterator[int]:
    """Yield the indices of a container's slots, skipping nested containers with high link density."""
    excess_links = subtree_sums(
        nodes, lambda node: 100 * node.link_chars - _MENU_LINK_PERCENT * node.chars
    )
    index = container + 1
    end = container + nodes[container].size
    while index < end:
        node = nodes[index]
        if node.tag == TEXT_NODE:
            yield index
        index += node.size if excess_links[index] > 0 and node.tag != HEADLINE else 1


def _find_article_node(shape: Shape, content_chars: Mapping[int, int]) -> int:
    """Return the index of the node containing the article, given each slot's content character count."""
    tags = [label.partition(".")[0] for label, _ in shape]
    spans = [range(index, index + size) for index, (_, size) in enumerate(shape)]
    prefix_sums = list(
        accumulate(
            (content_chars.get(index, 0) for index in range(len(shape))), initial=0
        )
    )
    weights = [prefix_sums[span.stop] - prefix_sums[span.start] for span in spans]

    def find_largest_node(tag: str) -> int | None:
        candidates = (
            index
            for index, weight in enumerate(weights)
            if weight and tags[index] == tag
        )
        return max(candidates, key=weights.__getitem__, default=None)

    article = find_largest_node("article")
    headline = find_largest_node(HEADLINE)
    if article and (
        headline in spans[article]
        or weights[article] >= (1 - _ARTICLE_CONTENT_RATIO) * weights[0]
    ):
        return article
    search_root = find_largest_node("main") or 0
    return max(
        index
        for index in spans[search_root]
        if index == search_root
        or (
            tags[index] not in (TEXT_NODE, HEADLINE, "ol", "ul")
            and weights[index] > _ARTICLE_CONTENT_RATIO * weights[search_root]
            and (headline in spans[index] or headline not in spans[search_root])
        )
    )
