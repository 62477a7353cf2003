"""Strip HTML markup from a page, producing one line of text per block element."""

from __future__ import annotations

import re
from collections import Counter
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# Standard HTML element names, grouped by layout behaviour.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav "
    "ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_CONTAINER_TAGS = frozenset("article center div main section td".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer label menu nav object select svg template "
    "video".split()
)

# Open elements that each start tag implicitly closes, because their end tags are optional.
_IMPLIED_END_TAGS = {
    **{tag: (tag,) for tag in ("a", "li", "option")},
    **dict.fromkeys(("dd", "dt"), ("dd", "dt")),
    **dict.fromkeys(("td", "th"), ("td", "th")),
    "tr": ("td", "th", "tr"),
}

# Keywords in class, id and role attributes that identify boilerplate or main content.
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb "
    "breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright "
    "dialog discussion disqus foot footer gdpr masthead menu modal nav navbar navigation "
    "newsletter notice pagination popup promo related replies reply share sharing side sidebar "
    "signup social sponsor sponsored subscribe toolbar widget".split()
)
_HEADER_WORDS = frozenset({"head", "header"})
_CONTENT_ROLES = frozenset({"article", "articlebody", "main"})
_MODIFIER_WORDS = frozenset({"category", "free", "has", "no", "tag", "with", "without"})

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>])
            (?:[^<>]*/>|.*?(?:</(?P=raw)\s*>|\Z))
      | <(?P<end>/?)(?P<tag>[a-z][^\s/<>]*+)
            (?P<attributes>(?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)(?:>|\Z)
      | <[!?/][^>]*(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S+))?""")

# Lines are compared by their innermost containers only, to bound the cost of deep nesting.
_PATH_DEPTH = 32


class Line(NamedTuple):
    """The text of one block. ``weight`` is its length excluding links, or 0 if it is mostly links.

    ``path`` holds the ids of its ancestor containers, and ``kinds`` their tag, class, id and role.
    """

    text: str
    weight: int
    path: tuple[int, ...]
    kinds: tuple[str, ...]
    article: int
    headline: bool


class _Scope(NamedTuple):
    """Parser state inside an open element. Containers and articles are identified by offset."""

    tag: str = ""
    path: tuple[int, ...] = ()
    kinds: tuple[str, ...] = ()
    article: int = 0
    marks: frozenset[str] = frozenset()


def extract_text_lines(html: str) -> list[Line]:
    """Return the non-boilerplate lines, limited to the article or main content if it has any."""
    blocks = _parse_blocks(html)
    # Some sites wrap the whole page in a form.
    for required, excluded in (
        ("article", "form"),
        ("main", "form"),
        ("", "form"),
        ("", ""),
    ):
        lines = [
            line
            for line, marks in blocks
            if (not required or required in marks)
            and excluded not in marks
            and ("header" not in marks or (required and line.headline))
        ]
        if any(line.weight and (excluded or line.headline) for line in lines):
            return lines
    return []


def _parse_blocks(html: str) -> list[tuple[Line, frozenset[str]]]:
    blocks = []
    stack = [_Scope()]
    open_counts = Counter()
    fragments: list[tuple[str, _Scope]] = []

    def append_text(text: str) -> None:
        if text and "furniture" not in stack[-1].marks:
            fragments.append((unescape(text), stack[-1]))

    def flush_line() -> None:
        if text := " ".join("".join(text for text, _ in fragments).split()):
            scope = next(scope for text, scope in fragments if text.strip())
            link_chars = sum(
                len(text.strip()) for text, scope in fragments if "link" in scope.marks
            )
            is_headline = "headline" in scope.marks
            weight = (
                len(text)
                if is_headline
                else (len(text) - link_chars) * (3 * link_chars < 2 * len(text))
            )
            line = Line(
                text, weight, scope.path, scope.kinds, scope.article, is_headline
            )
            blocks.append((line, scope.marks))
        fragments.clear()

    def close_element(tag: str) -> None:
        while open_counts[tag]:
            closed_tag = stack.pop().tag
            open_counts[closed_tag] -= 1
            if closed_tag == tag:
                return

    position = 0
    for match in _MARKUP.finditer(html):
        append_text(html[position : match.start()])
        position, tag = match.end(), (match["tag"] or "").lower()
        if fragments and tag in _BLOCK_TAGS:
            flush_line()
        if match["end"]:
            close_element(tag)
        elif (
            tag
            and tag not in _VOID_TAGS
            and (tag in _BLOCK_TAGS or not _is_self_closing(match))
        ):
            if tag in _BLOCK_TAGS:
                close_element("p")
            while stack[-1].tag in _IMPLIED_END_TAGS.get(tag, ()):
                close_element(stack[-1].tag)
            stack.append(
                _build_child_scope(stack[-1], tag, match["attributes"], position)
            )
            open_counts[tag] += 1
    append_text(html[position:])
    flush_line()
    return blocks


def _is_self_closing(tag: re.Match) -> bool:
    return tag["attributes"] == "/" or tag["attributes"].endswith((" /", '"/', "'/"))


def _build_child_scope(
    parent: _Scope, tag: str, attributes: str, position: int
) -> _Scope:
    marks, kind = _classify_element(tag, attributes)
    path = parent.path
    kinds = parent.kinds
    article = parent.article
    if tag in _CONTAINER_TAGS:
        path = (*path[-_PATH_DEPTH:], position)
        kinds = (*kinds[-_PATH_DEPTH:], kind)
    if "article" in marks:
        # A nested article is a reader comment or a teaser, so treat it as boilerplate.
        marks |= {"furniture"} if article and tag == "article" else set()
        article = article or position
    return _Scope(
        tag, path, kinds, article, parent.marks | marks if marks else parent.marks
    )


@lru_cache(maxsize=4096)
def _classify_element(tag: str, attributes: str) -> tuple[frozenset[str], str]:
    """Return an element's content marks and kind, derived from its tag and attributes."""
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    id_without_digits = re.sub(r"\d+", "", attrs.get("id", ""))
    names = (
        f"{attrs.get('class', '')} {id_without_digits} {attrs.get('role', '')}".split()
    )
    if tag == "article":
        # Ignore an article's additional classes, which describe its topic or enabled features.
        names = names[:1]
    tokenised_names = [
        {word.lower() for word in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", name)}
        for name in names
    ]
    words = set().union(
        *(tokens for tokens in tokenised_names if not tokens & _MODIFIER_WORDS)
    )
    if tag in ("html", "body", "main"):
        words = set()
    is_hidden = (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or re.search(
            r"display\s*:\s*none|visibility\s*:\s*hidden", attrs.get("style", "")
        )
    )
    roles = {
        tag,
        attrs.get("role", "").lower(),
        attrs.get("itemprop", "").lower(),
    } & _CONTENT_ROLES
    conditions = {
        "furniture": tag in _BOILERPLATE_TAGS
        or words & _BOILERPLATE_WORDS
        or is_hidden,
        "header": tag == "header" or (tag in _CONTAINER_TAGS and words & _HEADER_WORDS),
        "form": tag == "form",
        "link": tag == "a" and "href" in attrs,
        "headline": tag == "h1",
        "article": roles - {"main"},
        "main": "main" in roles,
    }
    return frozenset(mark for mark, applies in conditions.items() if applies), " ".join(
        [tag, *names]
    )
