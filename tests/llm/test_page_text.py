import html
import random
import re
from functools import reduce
from itertools import groupby
from unittest.mock import patch

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import prose, unordered, with_conflicting_columns
from vitrine.llm.corpus import read
from vitrine.llm.page_patterns import Node, merge
from vitrine.llm.page_reading import parse_page
from vitrine.llm.page_text import extract_main_text, infer_wrappers
from vitrine.llm.queries import page_main_text

# Synthetic sites. The first uses semantic markup; the others offer only DOM structure and repeated content as signals.
SITE_TEMPLATES = {
    "named": """<header><h1>The Site</h1><nav>{menu}</nav></header><div class="cookie-bar">{notice}</div>
        <div class="page has-sidebar"><main><article><header><h1>{title}</h1></header>{body}
        <div class="adSlot">{advert}</div><form><p>{advert}</p></form></article>
        <section id="comments">{comments}</section></main><aside>{advert}</aside></div><footer>{notice}</footer>""",
    "nameless": """<div class="q"><div class="w">{menu}</div></div><div class="e">{advert}</div>
        <div class="r"><div class="t"><h1>{title}</h1><div class="y">{body}<div class="u">{notice}</div></div></div>
        <div class="i">{comments}</div></div><div class="o">{notice}</div>""",
    "tabled": """<form><table><tr><td>{menu}<td><h1>{title}</h1>{body}<td><div>{advert}</div>
        <tr><td>{notice}</table></form>""",
    "flat": """<div class="k">{notice}</div><div class="l"><h2>{title}</h2>{body}<div>{comments}</div></div>
        <div class="m"><p>{advert} {advert} {advert} {advert} {advert} {advert}</p></div>""",
    "split": """<div>{menu}</div><div class="a"><h1>{title}</h1></div><div class="b">{body}</div><div>{advert}</div>""",
    "ruled": """{menu}<h1>{title}</h1>{body}<hr><p>{notice}</p>""",
    "listed": """<div><h1>{title}</h1>{body}<h3>Your words</h3><ol>{listed_comments}</ol></div>""",
    "onward": """<div><h1>{title}</h1>{body}<div class="m"><h3>Read next</h3>{headlines}</div></div>""",
    "veiled": """<article><h1>{title}</h1>{body}<div aria-hidden="true">{advert}</div>
        <p style="VISIBILITY: hidden">{advert}</p></article>""",
}


def make_page(site: str, page_id: int) -> tuple[str, str]:
    """Return a page's HTML and its expected article text."""
    blocks = [prose(100 * page_id + block, 25) for block in range(2 + page_id % 4)]
    body = "".join(f"<p>{block}</p>" for block in blocks)
    if page_id % 3 == 0:
        blocks += [
            prose(-page_id - 1, 3),
            prose(-page_id - 2, 6),
            prose(-page_id - 3, 6),
        ]
        body += "<h2 id=related-work>{}</h2><ul><li>{}<li>{}</ul>".format(*blocks[-3:])
    comment_template = '<div class="p"><div class="s">{}</div><p>{}</p></div>'
    comments = [
        (prose(page_id + n, 1), prose(8000 + page_id + n, 30))
        for n in range(page_id % 5)
    ]
    source = SITE_TEMPLATES[site].format(
        menu="<ul>"
        + "".join(
            f'<li><a href="/{n}">{prose(page_id + n, 2)}</a></li>' for n in range(4)
        )
        + "</ul>",
        notice=prose(5000, 120),
        advert=prose(6000 + page_id, 12),
        title=(title := prose(7000 + page_id, 6)),
        body=body,
        comments="".join(comment_template.format(*comment) for comment in comments),
        listed_comments="".join(
            "<li><div>{}</div><p>{}</li>".format(*comment) for comment in comments
        ),
        headlines="".join(
            f'<h4><a href="/{n}">{prose(9000 + page_id + n, 6)}</a></h4>'
            for n in range(3)
        ),
    )
    return f"<title>{title} - Site</title>{source}", "\n\n".join([title, *blocks])


def make_section_page(page_id: int) -> tuple[str, str]:
    """Return a page's HTML and expected article text. Four pages share each template; no three share a layout."""
    class_name = "".join(chr(ord("q") + int(digit)) for digit in f"{page_id // 4:03}")
    blocks = [prose(100 * page_id + block, 25 if block else 6) for block in range(8)]
    article = "<h1>{}</h1><p>{}<p>{}<h2>{}</h2><pre>{}</pre><h3>{}</h3><ul><li>{}</ul><h4>{}</h4>".format(
        *blocks
    )
    comment = '<div class="p"><div class="s">{}</div><p>{}</p></div>'
    comments = "".join(
        comment.format(prose(page_id + n, 2), prose(-page_id - n, 9))
        for n in range(page_id % 4)
    )
    notice = f'<div class="u">{prose(5000, 20)}</div>'
    return (
        f'<div class="{class_name}">{article}{notice}<div>{comments}</div></div>',
        "\n\n".join(blocks),
    )


def make_edge_case_articles(page_id: int) -> dict[str, tuple[str, list[str]]]:
    """Return synthetic pages with misleading markup and their expected article blocks, keyed by case name."""
    title, first, second, third, fourth, fifth = blocks = [
        prose(100 * page_id + n, 25 if n else 5) for n in range(6)
    ]
    body = f"<p>{first}</p><p>{second}</p>"
    head = f"<h1>{title}</h1>"
    steps = [text for n in range(3) for text in (f"Step {n + 1}", blocks[3 + n])]
    links = [prose(-page_id - n, 3) for n in range(3)]
    link_list = (
        "<ul>"
        + "".join(f'<li><a href="/x">{link}</a></li>' for link in links)
        + "</ul>"
    )
    widget = '<div class="elementor-widget-container">{}</div>'.format

    def render_comments(template: str) -> str:
        seeds = range(99 * page_id, 99 * page_id + 6 + 9 * page_id % 40)
        return "".join(
            template.format(prose(seed, 2), f"May {seed}", prose(-seed, 40))
            for seed in seeds
        )

    code_comment = (
        '<span class="hljs-comment">#</span> <span class="token comment">b</span>'
    )
    step = '<div class="step"><div>{}</div><p>{}</p></div>'
    fields = "<div class=a>{}</div><div class=b>{}</div><div class=c>{}</div><div class=d>Answer</div>"
    return {
        "category": (
            f'<article class="post category-social-media"><h2>{title}</h2>{body}</article>',
            blocks[:3],
        ),
        "widget": (head + widget(body), blocks[:3]),
        "widgets": (
            widget(head)
            + widget(body)
            + widget(f"<h2>{third}</h2>")
            + widget(f"<p>{fourth}"),
            blocks[:5],
        ),
        "shared": (
            f'{head}<div class="entry-content share-enabled">{body}</div>',
            blocks[:3],
        ),
        "misnamed": (
            f'{head}<div class="sidebar">{body}</div><div class=ad>{prose(page_id, 9)}</div>',
            blocks[:3],
        ),
        "section": (
            f'<article>{head}{body}<section id="related-work"><h2>{third}</h2><p>{fourth}',
            blocks[:5],
        ),
        "code": (
            f"{head}{body}<pre><code>{third} {code_comment}</code></pre>",
            [*blocks[:3], f"{third} # b"],
        ),
        "steps": (f"<div>{head}{body}" + (3 * step).format(*steps), blocks[:3] + steps),
        "links": (
            f"{link_list}{head}{body}{link_list}<p>{third}",
            [*blocks[:3], *links, third],
        ),
        "sources": (
            f"<div>{link_list}</div><article>{head}{body}{link_list}</article>",
            blocks[:3] + links,
        ),
        "grouped": (
            f"<div><h2>{title}</h2>{body}</div><div class=x>{render_comments(fields)}</div>",
            blocks[:3],
        ),
        "boxed": (
            f"<div><h2>{title}</h2>{body}</div>{render_comments(f'<div class=x>{fields}</div>')}",
            blocks[:3],
        ),
        "recipe": (
            f"<article>{head}<h2>Ingredients</h2><ul><li>{third}<li>{fourth}</ul><h2>Method</h2>{body}<div>Share</div>",
            [title, "Ingredients", third, fourth, "Method", first, second],
        ),
        "table": (
            f"{head}{body}<table><tr><th>Kind<th>Use<tr><td>{third}<td>{fourth}</table><p>{fifth}",
            [*blocks[:3], "Kind", "Use", *blocks[3:]],
        ),
    }


def matches(pattern: Node, page: Node) -> bool:
    """Return whether the pattern matches the page, using an exhaustive search of all paths."""

    def match_repeated(step, positions: set[int]) -> set[int]:
        reachable = step(positions)
        while not (next_positions := step(reachable)) <= reachable:
            reachable |= next_positions
        return reachable

    def advance(nodes: list[Node], positions: set[int]) -> set[int]:
        for node in nodes:
            matching_positions = {
                i for i, child in enumerate(page.children) if matches(node, child)
            }

            def match_once(
                starts: set[int], matching_positions=matching_positions
            ) -> set[int]:
                return {i + 1 for i in starts & matching_positions}

            reachable = (
                match_repeated(match_once, positions)
                if node.repeated
                else match_once(positions)
            )
            positions = reachable | positions if node.optional else reachable
        return positions

    if pattern.label != page.label:
        return False
    ends = {0}
    for group, run in (
        (group, list(run))
        for group, run in groupby(pattern.children, lambda node: node.group)
    ):
        ends = (
            match_repeated(lambda starts, run=run: advance(run, starts), ends)
            if group
            else advance(run, ends)
        )
    return len(page.children) in ends


def pages(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(list(rows), "page_id long, url string, html string")
    )


def test_extracts_article_blocks_from_sample_pages(spark, sample_dir):
    expected = []
    for page_id, url, source in read(spark, sample_dir, "pages").collect():
        article = "".join(
            re.findall("<article>(.*)</article>", source or "", re.DOTALL)
        )
        blocks = (
            html.unescape(re.sub("<[^>]*>", "", block)).split()
            for block in re.split("</?(?:p|h1)>", article)
        )
        text = "\n\n".join(" ".join(words) for words in blocks if words)
        expected.append((page_id, url, text, len(text)))
    assert unordered(page_main_text(spark, sample_dir)) == unordered(expected)


def test_extracts_articles_from_all_site_templates(spark, either_limits):
    cases = [
        (n, f"https://{site}.example/{n}", *make_page(site, n))
        for site in SITE_TEMPLATES
        for n in range(24)
    ]
    result_df = extract_main_text(pages(spark, (row[:3] for row in cases)))
    assert unordered(result_df) == unordered(
        (page_id, url, text) for page_id, url, _, text in cases
    )


@pytest.mark.parametrize("site", ["named", "tabled", "flat", "split"])
def test_extracts_article_from_single_page_host(spark, site):
    source, text = make_page(site, 3)
    assert (
        extract_main_text(pages(spark, [(1, "//only.example", source)])).first().text
        == text
    )


def test_large_wrapper_preserves_all_articles(spark):
    cases = [
        (page_id, "//named.example", *make_page("named", page_id))
        for page_id in range(12)
    ]
    cases += [
        (page_id, "//named.example", *make_section_page(page_id))
        for page_id in range(12, 1212)
    ]
    result_df = extract_main_text(pages(spark, (row[:3] for row in cases)))
    assert unordered(result_df) == unordered(
        (page_id, url, text) for page_id, url, _, text in cases
    )


@pytest.mark.parametrize("sections", [1, 300])
def test_excludes_notices_and_single_comments_regardless_of_template_count(
    spark, sections
):
    cases = [
        (page_id, "//large.example", *make_section_page(page_id))
        for page_id in range(4 * sections)
    ]
    result_df = extract_main_text(pages(spark, (row[:3] for row in cases)))
    assert unordered(result_df) == unordered(
        (page_id, url, text) for page_id, url, _, text in cases
    )


def test_handles_misleading_markup_at_any_depth_or_page_count(spark):
    cases = [
        (
            page_id,
            f"//{name}-{count}-{depth}.example",
            "<div>" * depth + source,
            "\n\n".join(blocks),
        )
        for count, depth in [(2, 0), (6, 0), (200, 0), (3, 10), (3, 50), (2, 2000)]
        for page_id in range(count)
        for name, (source, blocks) in make_edge_case_articles(page_id).items()
    ]
    actual = {
        row[:2]: row.text
        for row in extract_main_text(pages(spark, (row[:3] for row in cases))).collect()
    }
    assert (
        sorted({url for page_id, url, _, text in cases if actual[page_id, url] != text})
        == []
    )


def test_selects_first_candidate_when_weights_tie(spark):
    source = "".join(
        f"<div class={name}><h1>{name}</h1><p>{name} one<p>{name} two</div>"
        for name in "ab"
    )
    assert (
        extract_main_text(pages(spark, [(1, "//tie.example", source)])).first().text
        == "a\n\na one\n\na two"
    )


@pytest.mark.parametrize("seed", range(40))
def test_every_page_matches_its_host_wrapper(seed):
    rng = random.Random(seed)
    fragments = [
        "<p>x",
        "<h2>x",
        "<hr>",
        "x<br><br>",
        "<ul><li>x</ul>",
        "<div>",
        "<div class=a>",
        "</div>",
        "</div>",
    ]
    runs = [
        "".join(rng.choices(fragments, k=rng.randint(1, 7))) * rng.randint(1, 3)
        for _ in range(40)
    ]
    sources = ["".join(rng.choices(runs, k=rng.randint(0, 6))) for _ in range(12)]
    wrapper = reduce(merge, (parse_page(source)[0] for source in sources))
    for source in sources:
        page_pattern = parse_page(source)[0]
        with patch("vitrine.llm.page_reading.folded", list):
            page = parse_page(source)[0]
        assert matches(page_pattern, page) and matches(wrapper, page)
    assert not matches(wrapper, parse_page("<h3>x</h3>")[0])


@pytest.mark.parametrize("period, copies", [(2, 2), (5, 2), (5, 9), (40, 3)])
def test_collapses_repeated_records_of_any_length(period, copies):
    class_names = ["x" * (i + 1) for i in range(period)]
    pattern = parse_page(
        "".join(f"<div class={name}>a</div>" for name in class_names) * copies
    )[0]
    assert (
        str(pattern)
        == "<page>("
        + " ".join(f"<div.{name}>#text</>" for name in class_names)
        + ")+</>"
    )


def test_wrapper_size_is_bounded_with_mixed_blocks_and_page_specific_ids(spark):
    rng = random.Random(0)
    tags = ["p", "h2", "pre", "blockquote", "h3"]

    def make_html(page_id: int, num_blocks: int) -> str:
        body = "".join(
            f"<{tag}>{page_id} {i}</{tag}>"
            for i, tag in enumerate(rng.choices(tags, k=num_blocks))
        )
        return f'<div class=t><div id="{"".join(rng.choices("qxzjkv", k=12))}"><h1>{page_id}</h1>{body}</div></div>'

    rows = [
        (page_id, "//long.example", make_html(page_id, 8000)) for page_id in range(4)
    ]
    rows += [
        (page_id, "//many.example", make_html(page_id, 5 + page_id % 40))
        for page_id in range(2000)
    ]
    assert (
        max(len(wrapper) for _, wrapper in infer_wrappers(pages(spark, rows)).collect())
        < 400
    )


def test_mismatches_become_optional_and_repeated_groups(spark):
    sources = [
        "<h1>a</h1><dl><dt>b<dd>c</dl><p>d",
        "<h1>e</h1><div class=tip7>f</div><dl><dt>g<dd>h<dt>i<dd>j</dl><p>k<p>l",
        "<h1>m</h1><dl><dt>n<dd>o</dl>",
    ]
    wrapper = "<page><h1>#text</> <div.tip>#text</>? <dl>(<dt>#text</> <dd>#text</>)+</> <p>#text</>*</>"
    assert str(reduce(merge, (parse_page(source)[0] for source in sources))) == wrapper
    rows = [
        (page_id, "HTTP://user@One.Example:80/", source)
        for page_id, source in enumerate(sources)
    ]
    assert infer_wrappers(pages(spark, rows)).first().wrapper == wrapper.replace(
        "div.tip", "div"
    )
    # A class name becomes part of the template once it appears in a second article.
    rows.append(
        (3, "//one.example", "<h1>p</h1><div class=tip8>q</div><dl><dt>r<dd>s</dl>")
    )
    assert unordered(infer_wrappers(pages(spark, rows))) == [("one.example", wrapper)]


@pytest.mark.parametrize(
    "source, blocks",
    [
        ("<p>a<b>b</b>\n c&amp;lt;&nbsp;&#x1F600;<br>d</p>", ["ab c&lt; 😀 d"]),
        ("a<br> <BR/>b&#" + "9" * 5000 + ";&#0065;", ["a", "b\ufffdA"]),
        ("<P title='a > b'>1 < 2<p>next</div></p>last", ["1 < 2", "next", "last"]),
        (
            "<script>let p = '</p>'</script><style>p {}</style><!-- <p>no</p> --><svg/>yes<!-- never closed",
            ["yes"],
        ),
        (
            "<p>a <span class='ad'>b <span>c</span> d</span>e <button>f</button></p>",
            ["a e"],
        ),
    ],
)
def test_parsing_strips_markup_and_returns_text_blocks(source, blocks):
    assert [text for text, _ in parse_page(source)[1]] == blocks


@given(
    st.lists(
        st.sampled_from(
            ["<p>", "</p>", "<div>", "</div>", "<li>", "<h2>", "<td>", "<hr>", "x"]
        ),
        max_size=80,
    )
)
@settings(max_examples=300, deadline=None)
def test_collapsing_repeats_assigns_each_block_to_exactly_one_slot(tokens):
    pattern, blocks, _ = parse_page("".join(tokens))
    assert sorted(index for slot in pattern.slots() for index in slot.content) == list(
        range(len(blocks))
    )
    assert "".join(text for text, _ in blocks) == "x" * tokens.count("x")


@pytest.mark.parametrize("depth", [50, 70, 2000])
def test_matches_tags_and_removes_boilerplate_at_any_depth(spark, depth):
    title, *blocks = (prose(block, 12) for block in range(depth))
    opened, closed = "<div>" * depth, "</div>" * depth
    boilerplate = f"<div class=ad>buy</div><aside>{opened}see also{closed}</aside><footer>imprint</footer>"
    boilerplate += "<div class=comment>nice" * depth
    full = "\n\n".join([title, *blocks])
    short = "\n\n".join([title, *blocks[:2]])
    cases = [
        (
            1,
            "//unclosed.example",
            f"<h1>{title}</h1><div>{'<div>'.join(blocks)}{boilerplate}",
            full,
        ),
        (
            2,
            "//nested.example",
            f"{opened}<h1>{title}</h1><p>{blocks[0]}<p>{blocks[1]}{boilerplate}",
            short,
        ),
        (
            3,
            "//paired.example",
            f"<h1>{title}</h1><p>{blocks[0]}<div id=ad>{opened}a{closed}b</div>{blocks[1]}",
            short,
        ),
        (
            4,
            "//wrapped.example",
            f"{opened}<form>{'<main>' * depth}<p>{blocks[0]}{boilerplate}",
            blocks[0],
        ),
    ]
    result_df = extract_main_text(pages(spark, (row[:3] for row in cases)))
    assert unordered(result_df) == unordered(
        (page_id, url, text) for page_id, url, _, text in cases
    )


def test_returns_one_row_per_edge_case_page(spark):
    long_blocks = [prose(block, 20) for block in range(5000)]
    duplicate_html, duplicate_text = make_page("named", 1)
    cases = [
        (1, None, None, ""),
        (2, "", "", ""),
        (None, "no host", "just text", "just text"),
        (4, "//deep.example", "<div>" * 5000 + "deep", "deep"),
        (
            5,
            "//long.example",
            "<article><p>" + "<p>".join(long_blocks),
            "\n\n".join(long_blocks),
        ),
        (
            6,
            "//empty.example",
            "<nav>menu</nav><article></article><div class=ad>buy</div>",
            "",
        ),
        (7, "//broken.example", "<p>kept</p><a href='" + "<" * 5000, "kept"),
        *[(8, "//copies.example", duplicate_html, duplicate_text)] * 5,
    ]
    result_df = extract_main_text(pages(spark, (row[:3] for row in cases)))
    assert unordered(result_df) == unordered(
        (page_id, url, text) for page_id, url, _, text in cases
    )
    assert extract_main_text(pages(spark, [])).isEmpty()
