"""Tests for main text extraction. All pages, including the malformed ones, are synthetic."""

import json
import random
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from dealwright.llm import queries
from dealwright.llm.html_tree import parse
from dealwright.llm.tree_matching import align
from dealwright.llm.wrappers import extract_main_text, induce_wrappers
from tests.llm.support import make_df, random_text, write_folder
from tests.support import sort_rows, collect_tuples

HTML_FRAGMENTS = """<div> </div> <p> <h1> </a> <a <!-- --> <script> ' " = > < & &#x110000; x <svg/> <svg>""".split()
TREE_SHAPES = st.recursive(
    st.tuples(st.sampled_from("ab"), st.just(())),
    lambda subtrees: st.tuples(
        st.sampled_from("ab"), st.lists(subtrees, max_size=3).map(tuple)
    ),
    max_leaves=8,
)


def random_line(seed: int, n_words: int = 12) -> str:
    return random_text(seed, n_words).replace("\n", " ")


def make_web_page(
    page_id: int | None, html: str | None, host: str | None = "a.example"
) -> dict:
    return {
        "page_id": page_id,
        "url": host and f"https://{host}/{page_id}",
        "html": html,
    }


def collect_main_texts(spark, pages: list[dict], **options) -> dict:
    return dict(
        collect_tuples(
            extract_main_text(make_df(spark, pages, "pages"), **options),
            "page_id",
            "text",
        )
    )


def reference_tree_matching(left: tuple, right: tuple) -> int:
    """Return the maximum matching size of two forests by plain recursion, without dynamic programming."""
    if not left or not right:
        return 0
    head_score = left[0][0] == right[0][0] and 1 + reference_tree_matching(
        left[0][1], right[0][1]
    )
    paired_score = head_score + reference_tree_matching(left[1:], right[1:])
    return max(
        paired_score,
        reference_tree_matching(left[1:], right),
        reference_tree_matching(left, right[1:]),
    )


def labels_and_parents(
    tree: tuple, parent: int | None = None, index: int = 0
) -> list[tuple]:
    nodes = [(tree[0], parent)]
    for child in tree[1]:
        nodes += labels_and_parents(child, index, index + len(nodes))
    return nodes


def flatten_tree(tree: tuple) -> tuple:
    descendants = [node for child in tree[1] for node in flatten_tree(child)]
    return (tree[0], 1 + len(descendants)), *descendants


@given(TREE_SHAPES, TREE_SHAPES)
def test_alignment_is_maximum_matching_preserving_labels_parents_and_order(left, right):
    pairs = align(flatten_tree(left), flatten_tree(right))
    left_nodes = labels_and_parents(left)
    right_nodes = labels_and_parents(right)
    assert len(pairs) == reference_tree_matching((left,), (right,))
    assert [pairs[node] for node in sorted(pairs)] == sorted(set(pairs.values()))
    assert all(
        right_nodes[j] == (left_nodes[i][0], pairs.get(left_nodes[i][1]))
        for i, j in pairs.items()
    )


@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_html_parses_to_valid_tree(fragments):
    subtree_ends = [
        index + node.size for index, node in enumerate(parse("".join(fragments)))
    ]
    assert subtree_ends[0] == len(subtree_ends) and all(
        max(subtree_ends[index:end]) == end for index, end in enumerate(subtree_ends)
    )


@pytest.mark.usefixtures("no_broadcast")
def test_learns_unmarked_template_from_pages_of_same_host(spark):
    footer_text = random_line(0, 200)

    def make_html(n: int) -> str:
        banner = "<section><p>Today only</p></section>" * (n % 5 == 0)
        return (
            f"<div><div>Site of {random_line(1, 5)}</div></div>{banner}"
            f"<div><div><p>{random_line(10 + n)}<p>The end.</div><div>Tell a friend</div><div>{random_line(100 + n)}</div></div>"
            f"<div>{footer_text}</div>"
        )

    pages = [
        make_web_page(n, make_html(n), ("a.example", "WWW.A.example:80")[n % 2])
        for n in range(30)
    ]
    pages.append(make_web_page(99, f"<div>{footer_text}</div>", "other.example"))
    expected = {
        n: f"{random_line(10 + n)}\nThe end.\n{random_line(100 + n)}" for n in range(31)
    }
    assert collect_main_texts(spark, pages) == {n: expected[n] for n in range(30)} | {
        99: footer_text
    }

    wrappers_df = induce_wrappers(make_df(spark, pages, "pages"))
    assert collect_main_texts(
        spark, [make_web_page(30, make_html(30))], wrappers=wrappers_df
    ) == {30: expected[30]}


def test_wide_trees_are_aligned_child_by_child():
    def make_wide_tree(names: list) -> tuple:
        return flatten_tree(
            ("div", tuple((f"div.{name}", (("#text", ()),)) for name in names))
        )

    pairs = align(
        make_wide_tree(["first", *range(0, 900, 2)]),
        make_wide_tree([*range(0, 900, 3), "last"]),
    )
    assert pairs == {0: 0} | {
        3 + n + offset: 1 + 2 * n // 3 + offset
        for n in range(0, 900, 6)
        for offset in (0, 1)
    }


def test_removes_template_regardless_of_block_count(spark):
    def make_blocks(n: int, count: int) -> list[str]:
        return [random_line(1000 * (n + 1) + block) for block in range(count)]

    def make_html(n: int, count: int) -> str:
        body = "".join(f"<div>{block}</div>" for block in make_blocks(n, count))
        return f"<div>The Site</div><ul><li><a href=/>Page {n}</a></ul>{body}<div>Small print</div>"

    hosts = [
        (f"{count}.example", count) for count in (61, 64, 65, 500) for _ in range(3)
    ] + [("61.example", 500)]
    pages = [
        make_web_page(n, make_html(n, count), host)
        for n, (host, count) in enumerate(hosts)
    ]
    assert collect_main_texts(spark, pages) == {
        n: "\n".join(make_blocks(n, count)) for n, (_, count) in enumerate(hosts)
    }


@pytest.mark.usefixtures("no_broadcast")
def test_learns_all_host_layouts_and_preserves_near_duplicate_text(spark):
    layouts = (
        ["<div>The Site</div><div><div>{}</div></div>"] * 9
        + ["<table><tr><td>The Shop<td>{}<td>" + random_line(0, 200) + "</table>"] * 3
        + ["<section>The Blog</section><section>{}</section>"] * 2
        + [
            "<div>The Site</div><div><div>{}<section>Tell a friend</section></div></div>"
        ]
        * 2
    )
    pages = [
        make_web_page(n, layout.format(random_line(n + 1, 30)))
        for n, layout in enumerate(layouts)
    ]
    expected = {n: random_line(n + 1, 30) for n in range(len(layouts))}
    for n in (50, 51):
        pages.append(
            make_web_page(
                n,
                f"<div>The Site</div><div><div>{random_line(50, 30)}<ol><li>Edition {n}</ol></div></div>",
            )
        )
        expected[n] = f"{random_line(50, 30)}\nEdition {n}"
    assert collect_main_texts(spark, pages) == expected


def test_constant_site_name_is_not_treated_as_headline(spark):
    pages = [
        make_web_page(
            n, f"<h1>The Site</h1><p>{random_line(n, 40)}<p>{random_line(n + 9, 3)}"
        )
        for n in range(3)
    ]
    assert collect_main_texts(spark, pages) == {
        n: f"{random_line(n, 40)}\n{random_line(n + 9, 3)}" for n in range(3)
    }


def test_removes_boilerplate_that_varies_between_pages(spark):
    def make_html(n: int) -> str:
        return f"""<!DOCTYPE html><html><head><title>{random_line(n)}</title><script>a = "</p><p>code"</script></head>
            <body class="has-sidebar"><header><h1>Site</h1></header><nav><a href="/?a>b">{random_line(n + 1)}</a></nav>
            <div class="cookie-notice">{random_line(n + 2)}</div><!-- <p>hidden -->
            <main><article><header><h1>Title {n}</h1></header><p>Fish &amp; <b>chi</b>ps&#33;\n  {n}<br>Next
            <div class="ad">{random_line(n + 3)}</div><ul><li>One<li>Two, see <a href="#">{n}</a></ul>
            <ul><li><a href="/x">{random_line(n + 4)}</a></ul><p hidden>{n}<form><label>Mail {n}</label></form></article>
            <section id="comments"><article><p>{random_line(n + 5, 300)}</article></section></main>
            <aside>{random_line(n + 6, 100)}</aside><footer>&copy; {n}</footer>"""

    pages = [
        make_web_page(n, make_html(n), host)
        for n, host in enumerate(["a.example"] * 3 + ["alone.example", None])
    ]
    assert collect_main_texts(spark, pages) == {
        n: f"Title {n}\nFish & chips! {n}\nNext\nOne\nTwo, see {n}" for n in range(5)
    }


def test_duplicates_and_shared_lines_are_not_treated_as_template(spark):
    bodies = [random_line(1)] * 6 + [random_line(2), random_line(3)]
    pages = [
        make_web_page(
            n,
            f"<div class=ad>{n}</div><article><h1>Same</h1><p>{body}<p>Shared line</article>",
        )
        for n, body in enumerate(bodies)
    ]
    assert collect_main_texts(spark, pages) == {
        n: f"Same\n{body}\nShared line" for n, body in enumerate(bodies)
    }


def test_removes_boilerplate_regardless_of_nesting_depth(spark):
    def make_html(n: int, depth: int) -> str:
        boilerplate = (
            f"<nav>Menu {n}</nav>" * (1 + n % 2)
            + f"<div class=comment>{random_line(-n)}</div>"
        )
        return f"{'<div>' * depth}<div>The Site</div>{boilerplate}<div><h1>Title {n}</h1><p>{random_line(n)}</div>Small print"

    depths = [depth for depth in (5, 59, 5000) for _ in range(3)]
    pages = [
        make_web_page(n, make_html(n, depth), f"{depth}.example")
        for n, depth in enumerate(depths, 1)
    ]
    assert collect_main_texts(spark, pages) == {
        n: f"Title {n}\n{random_line(n)}" for n in range(1, 10)
    }


def test_preserves_article_when_host_has_only_near_duplicates(spark):
    first_paragraph = random_line(1, 60)
    second_paragraph = random_line(2, 60)
    cases = {
        "<h1>T</h1><div>{first}</div><div>Views: {n}</div>": "T\n{first}\nViews: {n}",
        "<h1>{other}</h1><div>{first}</div>": "{other}\n{first}",
        "<div>{first}</div><div>{second} edition{n}</div>": "{first}\n{second} edition{n}",
        "<article><h1>T</h1><p>{first}</article><div>{other}</div>": "T\n{first}",
    }
    pages, expected = [], {}
    for n, (html_template, text_template) in enumerate([*cases.items()] * 2):
        fields = {
            "first": first_paragraph,
            "second": second_paragraph,
            "n": n,
            "other": random_line(10 + n),
        }
        pages.append(
            make_web_page(
                n, html_template.format(**fields), f"{n % len(cases)}.example"
            )
        )
        expected[n] = text_template.format(**fields)
    assert collect_main_texts(spark, pages) == expected


def test_class_id_and_inline_element_rules_remove_only_boilerplate(spark):
    body = random_line(1, 40)
    comments = random_line(2, 400)
    expected = {
        f'<body class="page sidebar-left"><p>{body}<div class="sidebar-left">Tags</div>': body,
        f'<div class="page sidebar-left"><p>{body}<div id=main-menu>Home</div></div><footer>End</footer>': body,
        f'<p>{body}<div class="comments-area">{comments}</div>': body,
        f'<div class="cookie-notice">{body}</div>': "",
        f'<article><p>{body}<section id="market-share">Up</section><p class=share-buttons>x</article>': f"{body}\nUp",
        '<p>One <span class="ad">Buy <span>it</span> now</span>two<span hidden>x</span>.': "One two.",
        "<p>Press <svg><svg/><text>icon</text></svg> to <button>OK</button> go on.": "Press to go on.",
        "<div>One <a class=ad href=/x><div>Buy</div></a> two<noscript><p>Scripts</noscript></div>": "One two",
        "<p>One <span class=ad>never closed<p>Two <svg>never closed</p>Three": "One\nTwo\nThree",
        '<pre><code>x = 1 <span class="comment"># one</span></code></pre>': "x = 1 # one",
    }
    actual = collect_main_texts(
        spark, [make_web_page(n, html, None) for n, html in enumerate(expected)]
    )
    assert dict(zip(expected, actual.values())) == expected


def test_random_hosts_yield_expected_articles_and_constant_slot_counts(spark):
    rng = random.Random(8)
    pages = []
    expected_articles = {}
    expected_constant_counts = {}
    for host in range(25):
        template_lines = [
            random_line(1000 + 10 * host + k, rng.choice([2, 6, 40]))
            for k in range(rng.randint(1, 5))
        ]
        article_position, depth, text_counts = (
            rng.randint(0, len(template_lines)),
            rng.randint(0, 80),
            Counter(),
        )
        for article in range(rng.randint(2, 6)):
            body = random_line(2000 + 10 * host + article, rng.randint(15, 90))
            text_counts.update([*template_lines, body])
            for _ in range(rng.choice([1, 1, 8])):
                title = f"Title {len(pages)}"
                blocks = [f"<div>{text}</div>" for text in template_lines]
                blocks.insert(article_position, f"<div><h1>{title}</h1><p>{body}</div>")
                expected_articles[len(pages)] = f"{title}\n{body}"
                pages.append(
                    make_web_page(
                        len(pages), "<div>" * depth + "".join(blocks), f"{host}.example"
                    )
                )
        expected_constant_counts[f"{host}.example"] = sum(
            count > 1 for count in text_counts.values()
        )
    assert collect_main_texts(spark, pages) == expected_articles
    wrappers = collect_tuples(
        induce_wrappers(make_df(spark, pages, "pages")), "host", "wrapper"
    )
    assert {
        host: sum("constant" in slot for slot in json.loads(text)["slots"])
        for host, text in wrappers
    } == expected_constant_counts


def test_layout_tie_break_is_independent_of_page_order(spark):
    pages = [
        make_web_page(n, f"<{tag}>{random_line(n)}</{tag}>")
        for n, tag in enumerate(["div", "section"] * 2)
    ]
    forward_result, reversed_result = (
        collect_tuples(induce_wrappers(make_df(spark, rows, "pages")))
        for rows in (pages, pages[::-1])
    )
    assert forward_result == reversed_result and len(forward_result) == 1


def test_handles_edge_case_pages(spark, tmp_path):
    lines = [random_line(n, 3) for n in range(5000)]
    cases = [
        (1, None, ""),
        (2, "", ""),
        (3, "plain 🙂 < text", "plain 🙂 < text"),
        (3, "plain 🙂 < text", "plain 🙂 < text"),
        (None, "<p>kept<a href='never closed", "kept"),
        (4, "<div>" * 5000 + "deep", "deep"),
        (5, "".join(f"<div>{text}</div>" for text in lines), "\n".join(lines)),
        (6, "a&#" + "9" * 5000 + ";", "a�"),
    ]
    folder = write_folder(
        tmp_path, pages=[make_web_page(page_id, html) for page_id, html, _ in cases]
    )
    actual = collect_tuples(
        queries.main_texts(spark, folder), "page_id", "text", "n_chars"
    )
    assert actual == sort_rows((page_id, text, len(text)) for page_id, _, text in cases)
