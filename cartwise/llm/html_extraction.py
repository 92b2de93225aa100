"""Extract the main text of web pages using wrapper induction.

1. Parse each page once, and group each host's pages into layouts by the tree path that holds the
   most text.
2. Merge a sample of each layout's pages into a pattern tree, whose nodes are the layout's slots.
   Align every page with its pattern to assign each text block to a slot.
3. Aggregate over all pages to find the texts that are constant in their slot: these form the
   template. Treat the remaining text as content, and compute its mean length per slot.
4. Extract each page's article from the subtree around the slots with the most content.
"""

from collections.abc import Iterable
from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    collect_list,
    count,
    expr,
    lit,
    lower,
    nullif,
    pmod,
    regexp_extract,
    struct,
    to_json,
    xxhash64,
)

from cartwise.llm.columns import to_utf8_bytes, with_fields
from cartwise.llm.html_tree import (
    Node,
    match_trees,
    parse,
    group_sibling_runs,
    count_chars_by_path,
)
from cartwise.llm.html_wrapper import (
    MIN_TEMPLATE_PAGES,
    MIN_TEMPLATE_PARAGRAPH_PAGES,
    extract_article_text,
)
from cartwise.llm.tasks import make_column_udf
from cartwise.operators.groups import sorted_list
from cartwise.operators.joins import selective_semi_join, lookup_join
from cartwise.sources.scratch import materialize

# Size limits for a pattern tree. Unmatched nodes inherit their parent's slot.
SEED_PAGES = 8
MAX_SLOTS = 500
MAX_CHILDREN = 50

# A text is constant if it appears in its slot on at least these fractions of the pages that use
# the slot and of all pages in the layout, respectively.
CONSTANT_IN_SLOT = 0.8
CONSTANT_IN_LAYOUT = 0.2

_HOST = r"^\s*(?:(?:[A-Za-z][\w+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:\s]+)"
_WHOLE_PAGE = -1
# Join key for looking up a page's layout.
_LAYOUT_KEY = ["host", "main_path"]


def extract_main_text(pages: DataFrame, seed_pages: int = SEED_PAGES) -> DataFrame:
    """Return each row's ``page_id``, ``url``, ``host`` and the main ``text`` of its full ``html``.

    Blocks are joined in document order with blank lines, and whitespace within them is collapsed.
    Null or empty HTML yields an empty string. A page with no host, or the only page on its host, is
    processed without a template. Duplicate rows are kept but count once towards the template. If
    two parts of a page have the same amount of content, both are kept. Empty input returns no
    rows, and extra columns are ignored.

    Each layout's pattern is built from up to ``seed_pages`` pages. Template and content statistics
    are computed over all pages.
    """
    spark = pages.sparkSession
    host = nullif(lower(regexp_extract("url", _HOST, 1)), lit(""))
    pages = pages.select(
        "page_id", "url", host.alias("host"), to_utf8_bytes("html").alias("html")
    )
    parse_udf = make_column_udf(
        spark, _read, "tree string, paths array<long>, main_path long"
    )
    trees = materialize(with_fields(pages, parse_udf("html")).drop("html"))

    layouts = find_layouts(trees)
    patterns = materialize(
        lookup_join(layouts, induce_patterns(trees, layouts, seed_pages), ["layout"])
    )
    list_blocks_udf = make_column_udf(
        spark,
        lambda page: sorted(
            {
                (b.slot, b.digest, b.own_chars)
                for b in _align_to_pattern(**page).blocks()
            }
        ),
        "array<struct<slot: int, digest: long, chars: long>>",
    )
    blocks = list_blocks_udf(struct("tree", "pattern")).alias("blocks")
    wrappers = induce_wrappers(
        lookup_join(trees, patterns, _LAYOUT_KEY).select("layout", blocks)
    )

    extract_text_udf = make_column_udf(
        spark,
        lambda page: extract_article_text(
            _align_to_pattern(page["tree"], page["pattern"]), page["wrapper"]
        ),
        "string",
    )
    layout_lookup = materialize(lookup_join(patterns, wrappers, ["layout"], "left"))
    text = extract_text_udf(struct("tree", "pattern", "wrapper")).alias("text")
    return lookup_join(trees, layout_lookup, _LAYOUT_KEY, "left").select(
        "page_id", "url", "host", text
    )


def _read(html: bytes) -> tuple[str, list[int], int | None]:
    page = parse(html.decode(errors="replace"))
    chars_by_path = count_chars_by_path(page)
    return (
        page.to_json(),
        list(chars_by_path),
        max(chars_by_path, key=chars_by_path.get, default=None),
    )


def find_layouts(trees: DataFrame) -> DataFrame:
    """Assign a ``layout`` to each ``host`` and ``main_path``, the path with the most text in a page.

    A path gets its own layout if at most half of the host's pages have text there, and it is the
    main path of enough pages to infer a template. All other paths share the host's default layout.
    Duplicate pages count once.
    """
    valid_pages = trees.dropna(subset=_LAYOUT_KEY)
    distinct_pages = valid_pages.select(
        *_LAYOUT_KEY, "paths", xxhash64("tree")
    ).distinct()
    page_paths = distinct_pages.selectExpr(
        *_LAYOUT_KEY, f"explode(array_append(paths, {_WHOLE_PAGE})) AS path"
    )
    agg_exprs = [
        count("*").alias("pages"),
        expr("count_if(path = main_path) AS main_in"),
    ]
    path_counts = materialize(page_paths.groupBy("host", "path").agg(*agg_exprs))

    host_counts = path_counts.filter(f"path = {_WHOLE_PAGE}").selectExpr(
        "host", "pages AS host_pages"
    )
    has_own_layout = (
        f"2 * pages <= host_pages AND main_in >= {MIN_TEMPLATE_PARAGRAPH_PAGES}"
    )
    layout_sql = f"xxhash64(host, if({has_own_layout}, path, {_WHOLE_PAGE})) AS layout"
    main_paths = lookup_join(path_counts.filter("main_in > 0"), host_counts, ["host"])
    return materialize(main_paths.selectExpr("host", "path AS main_path", layout_sql))


def induce_patterns(trees: DataFrame, layouts: DataFrame, seed_pages: int) -> DataFrame:
    """Build the ``pattern`` tree for each ``layout``.

    Pages are bucketed by a hash of their id and URL, and the page with the lowest hash in each
    bucket is a seed. A min aggregation reduces large hosts before the shuffle and avoids sorting
    the page trees.
    """
    spark = trees.sparkSession
    bucket = pmod("draw", lit(seed_pages))
    merge_udf = make_column_udf(
        spark,
        lambda pages: _merge_trees(map(Node.from_json, pages)).to_json(),
        "string",
    )
    hashed_pages = trees.dropna(subset=_LAYOUT_KEY).withColumn(
        "draw", xxhash64("page_id", "url")
    )
    min_hashes = hashed_pages.groupBy(*_LAYOUT_KEY, bucket).agg(
        F.min("draw").alias("draw")
    )
    shape = merge_udf(array("tree")).alias("shape")
    shapes = materialize(
        selective_semi_join(hashed_pages, min_hashes, ["draw"]).select(
            *_LAYOUT_KEY, "draw", shape
        )
    )

    seed_shape = F.min(struct("draw", "shape"))["shape"].alias("shape")
    seeds = (
        lookup_join(shapes, layouts, _LAYOUT_KEY)
        .groupBy("layout", bucket)
        .agg(seed_shape)
    )
    seeds_by_layout = seeds.groupBy("layout").agg(sorted_list("shape").alias("shapes"))
    return materialize(
        seeds_by_layout.select("layout", merge_udf("shapes").alias("pattern"))
    )


def _merge_trees(pages: Iterable[Node]) -> Node:
    """Merge pages into one pattern tree without text, inserting unmatched nodes in order."""
    pattern, n_slots = Node("body"), 1
    for page in pages:
        pattern_nodes = {
            page_node: pattern_node
            for pattern_node, page_node in match_trees(pattern, page)
        }
        queue = [page]
        for node in queue:
            siblings = pattern_nodes[node].children
            position = 0
            for child, *_ in group_sibling_runs(node):
                if (
                    child not in pattern_nodes
                    and n_slots < MAX_SLOTS
                    and len(siblings) < MAX_CHILDREN
                ):
                    pattern_nodes[child] = Node(child.tag, child.style, slot=n_slots)
                    siblings.insert(position, pattern_nodes[child])
                    n_slots += 1
                if child in pattern_nodes:
                    position = siblings.index(pattern_nodes[child]) + 1
                    queue.append(child)
    return pattern


_pattern_from_json = lru_cache(maxsize=256)(Node.from_json)


def _align_to_pattern(tree: str, pattern: str | None) -> Node:
    """Deserialise a page tree and assign each node a slot from the pattern."""
    page = Node.from_json(tree)
    pairs = match_trees(_pattern_from_json(pattern), page) if pattern else []
    slot_by_node = {page_node: pattern_node.slot for pattern_node, page_node in pairs}
    for node in page.walk():
        for run in group_sibling_runs(node):
            for child in run:
                child.slot = slot_by_node.get(run[0], node.slot)
    return page


def induce_wrappers(aligned_pages: DataFrame) -> DataFrame:
    """Build the ``wrapper`` for each ``layout``: constant texts and mean content length per slot.

    A slot is flagged as rotating if nearly all of its non-constant text recurs on several pages, as
    adverts do. A layout has at most `MAX_SLOTS` slots, and about as many constants as one of its
    pages has blocks.
    """
    distinct_pages = materialize(aligned_pages.distinct())
    explode_slots_sql = (
        f"explode(array_append(array_distinct(blocks.slot), {_WHOLE_PAGE})) AS slot"
    )
    blocks = distinct_pages.selectExpr("layout", "inline(blocks)")
    slot_usage = distinct_pages.selectExpr(
        "layout", explode_slots_sql, "1 AS pages"
    ).unionByName(blocks, True)
    agg_exprs = [F.sum("pages").alias("slot_pages"), F.sum("chars").alias("slot_chars")]
    slot_stats = slot_usage.groupBy("layout", "slot").agg(*agg_exprs)
    slot_stats = slot_stats.selectExpr(
        "*", "max(slot_pages) OVER (PARTITION BY layout) AS all_pages"
    )
    slot_stats = materialize(
        slot_stats.filter(f"slot != {_WHOLE_PAGE} AND all_pages > 1")
    )

    text_stats = blocks.groupBy("layout", "slot", "digest").agg(
        count("*").alias("pages"), F.sum("chars").alias("chars")
    )
    is_constant = f"pages >= {CONSTANT_IN_SLOT} * slot_pages AND pages >= {CONSTANT_IN_LAYOUT} * all_pages"
    recurring_texts = lookup_join(
        text_stats.filter("pages > 1"), slot_stats, ["layout", "slot"]
    )
    template_stats = recurring_texts.groupBy("layout", "slot").agg(
        expr(
            f"collect_list(array(digest, pages)) FILTER (WHERE {is_constant}) AS constants"
        ),
        expr(f"sum(chars) FILTER (WHERE {is_constant}) AS constant_chars"),
        expr(
            f"sum(chars) FILTER (WHERE pages >= {MIN_TEMPLATE_PAGES} AND NOT ({is_constant})) AS recur"
        ),
    )
    content_chars_sql = "slot_chars - nvl(constant_chars, 0)"
    mean_content_chars = expr(f"({content_chars_sql}) / slot_pages AS content")
    is_rotating = expr(
        f"recur >= {CONSTANT_IN_SLOT} * ({content_chars_sql}) AS rotates"
    )
    slots_by_layout = slot_stats.join(
        template_stats, ["layout", "slot"], "left"
    ).groupBy("layout")
    wrapper_json = to_json(
        collect_list(struct("slot", mean_content_chars, is_rotating, "constants"))
    )
    return materialize(slots_by_layout.agg(wrapper_json.alias("wrapper")))
