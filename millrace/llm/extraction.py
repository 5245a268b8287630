"""Main text of web pages by two-pass block rules.

Markup is cut into blocks of text.  The first pass decides the clear ones: text inside
page furniture (menus, headers, footers, sidebars, notices, adverts, forms, comments) is
out, text inside an article or main element is in, and elsewhere long blocks with many stop
words are in while link lists are out.  Where a page is in a language whose stop words are
not known, length and whole sentences count instead.  The second pass gives each remaining short block
the label of its nearest decided neighbour.

Defined cases: a null or empty page has an empty text; unclosed elements end with the
element around them; repeated rows give equal texts; other columns are left alone.
"""

from __future__ import annotations

import html
import re

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Function words of the languages the rules know.
STOP_WORDS = frozenset(
    "the of and to in a is that it for was on are as with be at by this from or have not but "
    "der die das und in zu den von mit ist des im für auf ein eine als auch nicht sich dem "
    "le la les de des du et un une est en que qui dans pour sur au pas par avec ce "
    "el los las y en un una es que por con para no se del al lo como su".split()
)
SHORT, LONG = 70, 200
MANY_STOP_WORDS, SOME_STOP_WORDS, MANY_LINKS = 0.30, 0.15, 0.33

SENTENCE_ENDS = tuple(".!?…。！？؟।")

#: A tag whose quotes do not match ends at the next ">", one that is cut off at the end of the page.
MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+'|["'])*+(?=>)|[^>]*+)(?:>|\Z)""", re.DOTALL)
UNREAD = {name: re.compile(rf"</{name}\b", re.IGNORECASE) for name in
          ("script", "style", "title", "textarea", "noscript", "iframe", "template", "svg", "select", "object")}
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp "
                   "small span strike strong sub sup time tt u var wbr input".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
FURNITURE = frozenset("nav footer aside form menu dialog button fieldset head".split())
CONTENT = frozenset(("article", "main"))
ATTRIBUTE = re.compile(r"""(?:^|\s)(class|id|role|style|hidden|aria-hidden)\s*(?:=\s*("[^"]*"|'[^']*'|[^\s>]+))?""", re.IGNORECASE)
FURNITURE_NAME = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisements?|advertising|banner|promos?|promotion|sponsor(?:ed)?|cookies?|consent|gdpr|"
    r"notices?|alert|popup|modal|overlay|newsletter|subscribe|subscription|signup|share|sharing|social|related|recommended|"
    r"comments?|commentlist|disqus|repl(?:y|ies)|respond|sidebar|widgets?|menu|nav|navbar|navigation|breadcrumbs?|pagination|"
    r"pager|footer|masthead|toolbar|login|search|complementary|contentinfo|banner)(?:$|[\s_-])", re.IGNORECASE)
#: Names that are furniture in an article as well, unless they are a section's; others may be its subject.
FOREIGN_NAME = re.compile(r"(?:^|\s)(?:ads?|adverts?|advertisements?|advertising|sponsored|comments?|comment-?list|comments-(?:area|section)|disqus_thread|respond)(?:$|\s)", re.IGNORECASE)
HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

IN, OUT, OPEN = 1, 0, None
#: Labels from here on number the elements in an article whose name is one of furniture.
DOUBT = 2


def _label(name: str, attributes: str, around: int | None, in_sentence: bool = False) -> int | None:
    """What an element says about its text, given what the element around it says.

    Classes of the whole page speak of its layout, and those within a sentence of its words.
    """
    if name in ("html", "body"):
        return around
    if around == OUT or name in FURNITURE or (name == "header" and around is OPEN):
        return OUT
    doubt = False
    if attributes:
        for key, value in ATTRIBUTE.findall(attributes):
            key, value = key.lower(), value.strip("\"'")
            if key in ("class", "id", "role") and not in_sentence and FURNITURE_NAME.search(value) and not (key == "id" and name in HEADINGS):
                if around is OPEN or name == "a" or (name != "section" and FOREIGN_NAME.search(value)):
                    return OUT
                doubt = name not in INLINE
            if key == "hidden" or (key == "aria-hidden" and value == "true") or (key == "style" and HIDDEN_STYLE.search(value)):
                return OUT
    if doubt:
        return DOUBT
    return IN if name in CONTENT and around is OPEN else around


def _settled(found: list[tuple[str, int, int | None]]) -> list[tuple[str, int, int | None]]:
    """Blocks with every doubt decided: an element is furniture if its text is short or
    mostly links, as its name says, and else part of the article."""
    sizes: dict[int, list[int]] = {}
    for text, linked, label in found:
        if label is not OPEN and label >= DOUBT:
            size = sizes.setdefault(label, [0, 0])
            size[0] += len(text)
            size[1] += linked
    says = {label: OUT if length < LONG or linked > MANY_LINKS * length else IN for label, (length, linked) in sizes.items()}
    return [(text, linked, says.get(label, label)) for text, linked, label in found]


def blocks(page: str) -> list[tuple[str, int, int | None]]:
    """A page's blocks in order: text, characters inside links, and what markup says."""
    found, parts, linked = [], [], 0
    stack: list[tuple[str, int | None]] = [("", OPEN)]
    links = at = 0
    doubts = DOUBT

    def close() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            found.append((text, linked, stack[-1][1]))
        parts.clear()
        linked = 0

    while at < len(page):
        tag = MARKUP.search(page, at)
        text = page[at:tag.start() if tag else len(page)]
        parts.append(text)
        linked += len(text) if links else 0
        if not tag:
            break
        at = tag.end()
        if not tag[2]:
            continue
        ends, name = tag[1], tag[2].lower()
        if name == "a":
            links = 0 if ends else 1
        if name in INLINE:
            label = OPEN if ends or name in VOID else _label(name, tag[3], stack[-1][1], any(map(str.strip, parts)))
            if name == "br":
                parts.append(" ")
            if ends and stack[-1][0] == name:
                close()
                stack.pop()
            elif not ends and label == OUT != stack[-1][1]:
                close()
                stack.append((name, OUT))
            continue
        close()
        if ends:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth][0] == name:
                    del stack[depth:]
                    break
        elif name in UNREAD:
            end = UNREAD[name].search(page, at)
            at = end.start() if end else len(page)
        elif name not in VOID and not tag[3].endswith("/"):
            if name in ("p", "li") and stack[-1][0] == name:
                stack.pop()
            label = _label(name, tag[3], stack[-1][1])
            if label == DOUBT:
                label = doubts = doubts + 1
            stack.append((name, label))
    close()
    return _settled(found)


def stop_word_share(text: str) -> float:
    words = text.lower().split()
    return sum(word.strip(".,;:!?\"'()") in STOP_WORDS for word in words) / len(words)


def is_familiar(cut: list[tuple[str, int, int | None]]) -> bool:
    """Whether stop words tell prose on a page: the blocks that markup leaves open and that
    are no link lists have some."""
    texts = [text for text, linked, markup in cut if markup is OPEN and len(text) >= SHORT and linked <= MANY_LINKS * len(text)]
    return not texts or stop_word_share(" ".join(texts)) >= SOME_STOP_WORDS


def first_pass(text: str, linked: int, markup: int | None, familiar: bool = True) -> int | None:
    """Whether a block is in, out or open, by markup, links, length and stop words."""
    if markup is not OPEN:
        return markup
    if linked > MANY_LINKS * len(text):
        return OUT
    if len(text) < SHORT:
        return OPEN
    share = stop_word_share(text)
    if share >= MANY_STOP_WORDS or (len(text) >= LONG and (share >= SOME_STOP_WORDS or not familiar)):
        return IN
    return IN if not familiar and text.endswith(SENTENCE_ENDS) else OPEN


def second_pass(labels: list[int | None]) -> list[int]:
    """Open blocks take the label of the nearest decided block; between two equally near
    ones a block is in only if both are, and without any it is out."""
    def nearest(order) -> list[tuple[int, int]]:
        seen, last, away = [], OUT, len(labels)
        for label in order:
            last, away = (last, away + 1) if label is OPEN else (label, 0)
            seen.append((away, last))
        return seen

    before, after = nearest(labels), nearest(reversed(labels))[::-1]
    return [min(b, a)[1] if b[0] != a[0] else b[1] & a[1] for b, a in zip(before, after)]


def main_text(page: str | None) -> str:
    """The blocks that belong to a page's main text, one per line."""
    cut = blocks(page or "")
    familiar = is_familiar(cut)
    kept = second_pass([first_pass(*block, familiar) for block in cut])
    return "\n".join(block[0] for block, label in zip(cut, kept) if label)


@F.pandas_udf(T.StringType())
def extract_text(pages: pd.Series) -> pd.Series:
    return pd.Series([main_text(page) for page in pages], dtype=object)
