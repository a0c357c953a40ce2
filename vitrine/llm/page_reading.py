"""Parse a page's HTML into text blocks and a ``page_patterns`` expression that references them."""

import html
import re
from collections import Counter
from functools import lru_cache
from itertools import pairwise

from vitrine.llm.page_patterns import LINK_SLOT, SLOT, Node, folded

# Block-level tags end a text block. All other tags are treated as inline.
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
CONTENT_TAGS = {
    "p",
    "li",
    "dt",
    "dd",
    "pre",
    "blockquote",
    "caption",
    "figcaption",
    *HEADINGS,
}
BOILERPLATE_TAGS = {"nav", "menu", "header", "footer", "aside", "dialog"}
BLOCK_TAGS = (
    CONTENT_TAGS
    | BOILERPLATE_TAGS
    | {
        "address",
        "article",
        "center",
        "details",
        "div",
        "dl",
        "fieldset",
        "figure",
        "form",
        "hgroup",
        "main",
        "ol",
        "section",
        "summary",
        "table",
        "td",
        "th",
        "tr",
        "ul",
    }
)
CONTROL_TAGS = {"button", "label", "select", "object", "audio", "video", "canvas"}
CODE_TAGS = {"pre", "code"}
VOID_TAGS = {
    "area",
    "base",
    "col",
    "embed",
    "img",
    "input",
    "link",
    "meta",
    "source",
    "track",
    "wbr",
}
# Maps a start tag to the open tags it implicitly closes, in addition to paragraphs and headings.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

# Words in a class, id or role that indicate boilerplate.
BOILERPLATE_WORDS = {
    "ad",
    "ads",
    "advert",
    "advertisement",
    "adverts",
    "banner",
    "breadcrumb",
    "breadcrumbs",
    "comment",
    "comments",
    "complementary",
    "consent",
    "contentinfo",
    "cookie",
    "cookies",
    "dialog",
    "footer",
    "header",
    "masthead",
    "menu",
    "modal",
    "nav",
    "navbar",
    "navigation",
    "newsletter",
    "notice",
    "pager",
    "pagination",
    "popup",
    "promo",
    "related",
    "replies",
    "reply",
    "share",
    "sidebar",
    "social",
    "sponsor",
    "sponsored",
    "subscribe",
    "widget",
}
# Words that only describe position or structure, and are ignored when classifying a name.
LAYOUT_WORDS = {
    "area",
    "articles",
    "bar",
    "block",
    "bottom",
    "box",
    "buttons",
    "container",
    "entry",
    "form",
    "inner",
    "item",
    "items",
    "left",
    "links",
    "list",
    "main",
    "page",
    "post",
    "posts",
    "right",
    "section",
    "site",
    "slot",
    "top",
    "wrap",
    "wrapper",
}
# Label suffixes: HIDDEN for a hidden element, NAMED for a name made up entirely of boilerplate words, and HINTED
# for a name that mixes boilerplate words with other words.
HIDDEN, NAMED, HINTED = "@", "!", "~"
LABEL_MARKERS = (HIDDEN, NAMED, HINTED)

ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    r"|(script|style|title|textarea|noscript|template|iframe|svg)(?=[\s>])[^>]*+(?<!/)>?(.*?)(?:</\1\s*>|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({ATTRIBUTES})>?"
    r"|[!?][^>]*+>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
# Python rejects integer strings with thousands of digits, and no valid code point needs more than seven.
NUMERIC_CHAR_REF = re.compile(r"(?<=&#)0*([0-9]{1,8})[0-9]*")
ATTRIBUTE = re.compile(r"""([^\s=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
NAME_WORD = re.compile(
    r"\b(?:has|no|with|without)[-_]\S*|([A-Z]+(?![a-z])|[A-Z]?[a-z]+)"
)


def parse_page(source: str) -> tuple[Node, list[tuple[str, int]], str]:
    """Parse HTML and return the page's expression, its ``(text, link_chars)`` blocks, and its title.

    Each slot stores the indices of its blocks. Missing end tags are inferred and unmatched ones are ignored.
    Elements without text are dropped, except ``<hr>``, which separates what follows from the preceding run.
    Two consecutive ``<br>`` tags end a block. A heading that repeats the title is treated as ``h1``.
    """
    stack, blocks, text_buffer, title = [Node("page")], [], [], ""
    link_chars, in_link, in_code, skipped_tag, skip_depth = 0, False, False, None, 0
    open_tags = Counter()

    def flush_block() -> None:
        nonlocal link_chars
        if text_buffer and (text := " ".join("".join(text_buffer).split())):
            label = (
                LINK_SLOT
                if 2 * link_chars > len(text) and stack[-1].tag not in CONTENT_TAGS
                else SLOT
            )
            stack[-1].children.append(Node(label, content=[len(blocks)]))
            blocks.append((text, min(link_chars, len(text))))
        text_buffer.clear()
        link_chars = 0

    def close_to_depth(depth: int) -> None:
        while len(stack) > depth:
            open_tags[stack[-1].tag] -= 1
            if (node := stack.pop()).children:
                if (
                    node.tag in HEADINGS
                    and blocks[-1][0] in title
                    and 2 * len(blocks[-1][0]) > len(title)
                ):
                    node.label = "h1" + node.label[2:]
                node.children = folded(node.children)
                stack[-1].children.append(node)

    parts = MARKUP.split(source) + [None] * 5
    tags = [tag and tag.lower() for tag in parts[4::6]]
    for i, (previous_tag, tag) in enumerate(pairwise([None, *tags])):
        text, raw_tag, raw_text, closing, _, attributes = parts[6 * i : 6 * i + 6]
        if text and not skipped_tag:
            text_buffer.append(_unescape_html(text))
            link_chars += in_link * len(text_buffer[-1].strip())
        if tag in CODE_TAGS:
            in_code = not closing
        if not tag:
            if not title and raw_tag and raw_tag.lower() == "title":
                title = " ".join(_unescape_html(raw_text).split())
        elif tag in BLOCK_TAGS:
            flush_block()
            skipped_tag = None
            if closing:
                if open_tags[tag]:
                    close_to_depth(
                        next(
                            depth
                            for depth in range(len(stack) - 1, 0, -1)
                            if stack[depth].tag == tag
                        )
                    )
                in_link = False
                continue
            while (
                (parent_tag := stack[-1].tag) == "p"
                or parent_tag in HEADINGS
                or parent_tag in IMPLIED_END_TAGS.get(tag, ())
            ):
                close_to_depth(len(stack) - 1)
            stack.append(Node(_build_tag_label(tag, attributes)))
            open_tags[tag] += 1
        elif tag == "hr":
            flush_block()
            close_to_depth(len(stack) - (stack[-1].tag == "p"))
            if stack[-1].children:
                stack[-1].children.append(Node(tag))
        elif tag == "br" and previous_tag == "br" and not text.strip():
            flush_block()
        elif tag == "br":
            text_buffer.append(" ")
        elif skipped_tag:
            skip_depth += (tag == skipped_tag) * (-1 if closing else 1)
            skipped_tag = skipped_tag if skip_depth else None
        elif not closing and _is_non_content(tag, attributes, in_code):
            skipped_tag, skip_depth = tag, 1
        elif tag == "a":
            in_link = not closing and "href" in attributes.lower()
    flush_block()
    close_to_depth(1)
    return Node("page", folded(stack[0].children)), blocks, title


def _unescape_html(text: str) -> str:
    return html.unescape(NUMERIC_CHAR_REF.sub(r"\1", text) if "&#" in text else text)


def _build_tag_label(tag: str, attributes: str) -> str:
    """Label a tag with its boilerplate word and marker, falling back to its first class, id or role without digits.

    Heading ids are ignored because they are anchors derived from the heading text and do not identify the template.
    """
    if not attributes:
        return tag
    values = {
        name.lower(): "".join(value) for name, *value in ATTRIBUTE.findall(attributes)
    }
    if (
        "hidden" in values
        or values.get("aria-hidden") == "true"
        or HIDDEN_STYLE.search(values.get("style", ""))
    ):
        return f"{tag}.{HIDDEN}"
    keys = ("class", "role") if tag in HEADINGS else ("class", "id", "role")
    names = [name for key in keys for name in values.get(key, "").split()]
    boilerplate_matches = sorted(
        filter(None, map(_find_boilerplate_word, names)),
        key=lambda word: word.endswith(HINTED),
    )
    name = (
        boilerplate_matches[0]
        if boilerplate_matches
        else re.sub(r"[^A-Za-z_-]", "", next(iter(names), ""))
    )
    return f"{tag}.{name}" if name else tag


@lru_cache(maxsize=4096)
def _find_boilerplate_word(name: str) -> str | None:
    words = [
        word
        for word in map(str.lower, NAME_WORD.findall(name))
        if word and word not in LAYOUT_WORDS
    ]
    marker = NAMED if BOILERPLATE_WORDS.issuperset(words) else HINTED
    return next((word + marker for word in words if word in BOILERPLATE_WORDS), None)


def _is_non_content(tag: str, attributes: str, in_code: bool) -> bool:
    """Return whether an inline element is a control, hidden or boilerplate.

    Class names inside code are ignored because they are only used for syntax highlighting.
    """
    if tag in VOID_TAGS or tag in ("html", "body") or attributes.endswith("/"):
        return False
    markers = (
        (HIDDEN, NAMED)
        if tag in ("a", "span", "small", "ins") and not in_code
        else HIDDEN
    )
    has_relevant_attrs = (
        "class" in attributes or "hidden" in attributes or "style" in attributes
    )
    return (
        tag in CONTROL_TAGS
        or has_relevant_attrs
        and _build_tag_label(tag, attributes).endswith(markers)
    )
