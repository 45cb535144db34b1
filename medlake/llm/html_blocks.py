"""Cutting one HTML page into text blocks, each with the containers it lies in."""

from __future__ import annotations

import html
import re
from typing import NamedTuple

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"""|<svg\b(?:[^>"']|"[^"]*"|'[^']*')*/>"""
    r"|<(script|style|noscript|template|svg|textarea|select|iframe|title)\b(?:.*?</\1\s*>|.*\Z)"
    r"|<[!?][^>]*>"
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>""",
    re.DOTALL | re.IGNORECASE,
)
_CLASS = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_CONTAINERS = frozenset("article body center div main section table td".split())
_CLOSED_BY_BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6".split())
#: Elements, and words in class, id or role, that mark what is not the article, unless the article lies inside.
_ASIDE_TAGS = frozenset("aside button dialog footer form header menu nav".split())
_ASIDE_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments cookie cookies disqus footer form header "
    "login masthead menu modal nav navbar navigation newsletter notice notices popup promo promoted related replies search share "
    "sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
_HEADERS = frozenset("banner header masthead".split())
#: A marked element is read if it has so many times the text that is read without it.
MUCH_MORE = 10


class Block(NamedTuple):
    text: str
    containers: tuple[int, ...]  # numbers of the containers around it, outermost first
    linked: int  # characters inside links


class _Place(NamedTuple):
    tag: str
    container: int
    marked: tuple[int, ...]  # numbers of the marked elements around it, outermost first
    in_article: bool


def blocks_of(page: str | None) -> tuple[list[Block], list[str]]:
    """The blocks of a page outside menus, adverts and the like, and the path of every container.

    A path lists the elements from the top with their classes; digits in class
    names become ``#``, so pages made from one template share their paths.

    A marked element that holds the article, such as a form around the whole page,
    is read like any other; only the marked parts inside it are left out.
    """
    blocks: list[tuple[Block, _Place]] = []
    paths = ["body"]
    stack = [_Place("", 0, (), False)]
    marks_around: list[tuple[int, ...]] = [()]  # of every container
    with_article: list[bool] = []  # of every marked element, whether an article or main heading lies inside
    around: dict[int, tuple[int, ...]] = {0: (0,)}
    pieces: list[str] = []
    headers: set[int] = set()
    linked, link_depth, at = 0, 0, 0
    page = page or ""

    def end_block() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(pieces)).split()) if pieces else ""
        if text:
            blocks.append((Block(text, around[stack[-1].container], linked), stack[-1]))
        pieces.clear()
        linked = 0

    for found in _MARKUP.finditer(page):
        if found.start() > at:
            pieces.append(page[at : found.start()])
            linked += (found.start() - at) * (link_depth > 0)
        at = found.end()
        closing, tag, attributes = found.group(2), (found.group(3) or "").lower(), found.group(4)
        if tag in _INLINE:
            if tag == "br":
                pieces.append(" ")
            elif tag == "a":
                link_depth = 0 if closing else 1
            continue
        if not tag:
            continue
        end_block()
        if closing:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag), 0)
            if depth:
                del stack[depth:]
            continue
        while stack[-1].tag in _CLOSED_BY_BLOCKS or (tag == "li" == stack[-1].tag):
            stack.pop()
        if tag in _VOID or attributes.endswith("/"):
            continue
        _, container, marked, in_article = stack[-1]
        names = _names(attributes) & _ASIDE_NAMES if attributes and tag not in ("body", "head", "html") else frozenset()
        if tag in ("article", "main") and not names:
            in_article = True
        if in_article or (tag == "h1" and not (marked and marked[-1] in headers)):
            for mark in marked:
                with_article[mark] = True
        if names or tag in _ASIDE_TAGS:
            marked = (*marked, len(with_article))
            if tag == "header" or names & _HEADERS:
                headers.add(len(with_article))
            with_article.append(False)
        if tag in _CONTAINERS and tag != "body":
            paths.append(f"{paths[container]}>{_general(tag, attributes)}")
            around[len(paths) - 1] = (*around[container], len(paths) - 1)
            container = len(paths) - 1
            marks_around.append(marked)
        stack.append(_Place(tag, container, marked, in_article))
    pieces.append(page[at:])
    end_block()

    read = _marked_but_read(blocks, with_article)
    numbers = {old: new for new, old in enumerate(i for i, marks in enumerate(marks_around) if read.issuperset(marks))}
    kept = [
        block._replace(containers=tuple(numbers[i] for i in block.containers)) for block, place in blocks if read.issuperset(place.marked)
    ]
    return kept, [paths[i] for i in numbers]


def _marked_but_read(blocks: list[tuple[Block, _Place]], with_article: list[bool]) -> set[int]:
    """Numbers of the marked elements that hold the article or most of the page's text outside links."""
    sizes = [0] * len(with_article)
    worths = [(max(0, len(block.text) - block.linked), place) for block, place in blocks]
    for worth, place in worths:
        for mark in place.marked:
            sizes[mark] += worth
    total = sum(worth for worth, _ in worths)
    plain = sum(worth for worth, place in worths if not place.marked)
    plain_article = sum(worth for worth, place in worths if place.in_article and not place.marked)
    read: set[int] = set()
    for mark in sorted(range(len(sizes)), key=lambda i: (not with_article[i], -sizes[i], i)):  # outer ones first
        most = sizes[mark] * 2 > total and sizes[mark] > MUCH_MORE * plain
        if most or (with_article[mark] and sizes[mark] > max(plain, MUCH_MORE * plain_article)):
            read.add(mark)
            inside = [(worth, place) for worth, place in worths if read.issuperset(place.marked)]
            plain = sum(worth for worth, _ in inside)
            plain_article = sum(worth for worth, place in inside if place.in_article)
    return read


def _names(attributes: str) -> set[str]:
    values = " ".join("".join(found[1:]) for found in _CLASS.findall(attributes))
    return set(re.split(r"[^a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", values).lower()))


def _general(tag: str, attributes: str) -> str:
    classes = next(("".join(found[1:]) for found in _CLASS.findall(attributes) if found[0].lower() == "class"), "")
    return ".".join([tag, *sorted(re.sub(r"\d+", "#", classes).split())])
