"""Cut HTML into text blocks, each with the tags it stands in."""

from __future__ import annotations

import functools
import re
from html import unescape
from typing import NamedTuple

HIDDEN = frozenset("head template noscript svg annotation annotation-xml iframe object".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
FORMULA = "math semantics annotation annotation-xml mrow mi mn mo ms mtext mspace mfrac msqrt mroot msub msup msubsup munder mover munderover mtable mtr mtd mstyle mpadded mphantom menclose".split()
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split() + FORMULA)
#: These end a drawing that was left open.
PROSE = frozenset("p div h1 h2 h3 h4 h5 h6 ul ol dl li table blockquote pre body".split())
CLOSED_BY_SAME = frozenset("li dt dd td th tr option".split())
LISTS = frozenset("ul ol dl table select".split())

#: Comments, elements whose content is no markup, tags, a tag cut off by the page's end, and text.
PIECES = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style|title)\b.*?(?:</\1\s*>|\Z)|<(/?)([a-z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|</?[a-z][^>]*(?:>|\Z)|<[!?/][^>]*>?|(<?[^<]*)""",
    re.DOTALL | re.IGNORECASE,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)


class Block(NamedTuple):
    text: str
    path: tuple[str, ...]
    linked: float


@functools.lru_cache(maxsize=50_000)
def _step(tag: str, attributes: str) -> tuple[str, ...]:
    """The tag, and the words of its class, id and role."""
    names = " ".join(NAMES.findall(attributes)).lower()
    return (tag, *("." + word for word in re.findall("[a-z]+", names)))


def text_blocks(html: str) -> list[Block]:
    """The visible text between block tags, in page order, with white space made single.

    Character references are decoded.  A block tag ends an open paragraph, a
    list item or cell ends the one before it, and an end tag closes whatever
    was left open inside its element.  An element hides its content only if it
    ends somewhere, so a page that leaves out ``</head>`` keeps its text.
    """
    blocks: list[Block] = []
    tags: list[str] = []
    steps: list[tuple[str, ...]] = []
    pieces: list[str] = []
    linked = 0

    def end_block() -> None:
        nonlocal linked
        text = " ".join("".join(pieces).split())
        if text:
            blocks.append(Block(text, tuple(name for step in steps for name in step), min(1.0, linked / len(text))))
        pieces.clear()
        linked = 0

    def close_last(tag: str, within: frozenset[str] = frozenset()) -> None:
        for k in range(len(tags) - 1, -1, -1):
            if tags[k] == tag:
                del tags[k:], steps[k:]
                return
            if tags[k] in within:
                return

    lower = html.lower()
    last_end = {tag: lower.rfind(f"</{tag}") for tag in HIDDEN}
    for found in PIECES.finditer(html):
        _, closing, tag, attributes, text = found.groups()
        if text:
            if HIDDEN.isdisjoint(tags):
                text = unescape(text) if "&" in text else text
                pieces.append(text)
                linked += len(text) if "a" in tags else 0
        elif tag:
            tag = tag.lower()
            if tag in HIDDEN and not closing and last_end[tag] < found.start():
                continue
            if tag in PROSE and "svg" in tags and "foreignobject" not in tags:
                close_last("svg")
            if tag not in INLINE:
                if pieces:
                    end_block()
                if not closing:
                    close_last("p", LISTS)
                    if tag in CLOSED_BY_SAME:
                        close_last(tag, LISTS)
            elif tag == "br":
                pieces.append(" ")
            if closing:
                close_last(tag)
            elif tag not in VOID and not attributes.endswith("/"):
                tags.append(tag)
                steps.append(_step(tag, attributes))
    end_block()
    return blocks
