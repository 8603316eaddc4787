"""Main text of web pages by two passes of block rules.

A page is cut into blocks at its block-level tags. The first pass decides what it can: where
a block stands (menus, footers, adverts, comments and the like, or the article element),
how much of it is link text and how long it is. Long blocks are text in any language; stop
words only help to decide shorter ones. Short blocks that stay open take the label of the
nearest decided block in the second pass.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Frequent function words of English, French, German and Spanish.
STOP_WORDS = frozenset("""
a an and are as at be but by for from had has have he her his i in is it its not of on or she that the their they
this to was we were which with you
au aux avec ce dans de des du elle en est et il la le les leur mais ne nous on ou par pas pour que qui sa se ses son
sont sur un une vous
aber als am auch auf aus bei das dem den der die ein eine er es für hat ich im ist mit nach nicht sich sie sind so und
von war werden wie wir zu zum zur
al como con del el ella esta este fue ha las lo los más no o para pero por sin sobre su sus una y ya
""".split())

LONG_WORDS, SOME_WORDS, STOP_SHARE, LINK_SHARE = 25, 10, 0.2, 0.5
#: Two characters of scripts without blanks between words (Thai, Lao, Burmese, Khmer, kana, Han) count as a word.
_UNSPACED = re.compile(r"[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\U00020000-\U0003ffff]{2}")

#: Elements whose content is no text of the page. Without an end tag the first ones reach to the
#: page's end, as in a browser; of the others only the tag itself is left out.
_HIDDEN = "script|style|title|textarea|iframe|noscript"
_PARTS = "svg|math|template|object|canvas|audio|video|select|button"
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?P<hidden>{_HIDDEN})\b[^>]*>.*?(?:</(?P=hidden)\s*>|\Z)"
    rf"|<(?:svg|math)\b[^>]*/>|<(?P<part>{_PARTS})\b[^>]*>.*?</(?P=part)\s*>|</?(?:{_PARTS})\b[^>]*>"
    r"""|<(?P<close>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<rest>(?:[^>"']|"[^"]*"|'[^']*')*+)>|</?[a-z!?][^>]*(?:>|\Z)""",
    re.I | re.S)
_INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span "
                    "strike strong sub sup time tt u var wbr br input".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_OUTSIDE = frozenset("nav header footer aside form dialog menu head".split())
_MAIN = frozenset(("article", "main"))
_NAME = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Elements that hold the article whatever their names say of the parts within (``has-comments``).
_WHOLE = _MAIN | {"html", "body"}
#: Words that name a part outside the article wherever they stand in a class, id or role (``post-comments``),
#: unless the name speaks of what holds such a part or lacks it (``has-comments``, ``content-sidebar-wrap``).
_TELLING_NAMES = re.compile(
    r"ads?|advert\w*|sponsored|cookies?|breadcrumbs?|sidebar|comments?|replies|disqus|newsletter", re.I)
_LAYOUT = frozenset("no not without with has free layout page content".split())
#: Words that name such a part alone or beside each other and the words below (``site-footer``).
_OUTSIDE_NAMES = re.compile(
    _TELLING_NAMES.pattern + r"|sponsor\w*|promo\w*|banner|consent|notices?|alert|popup|modal|overlay"
    r"|nav\w*|menu|footer|header|masthead|share|sharing|social"
    r"|subscribe|signup|login|related|recommended|search|pagination|complementary|contentinfo", re.I)
_BESIDE = frozenset("site global list link links bar button buttons section area box widget".split())


@lru_cache(1 << 12)
def _outside_name(name: str) -> bool:
    parts = [part for part in re.split("[_-]+", re.sub("([a-z])([A-Z])", r"\1-\2", name).lower()) if part]
    if any(map(_TELLING_NAMES.fullmatch, parts)) and not _LAYOUT & {*parts}:
        return True
    named = [bool(_OUTSIDE_NAMES.fullmatch(part)) for part in parts]
    return any(named) and all(known or part in _BESIDE for known, part in zip(named, parts))


def _outside(tag: str, attributes: str) -> bool:
    if tag in _OUTSIDE:
        return True
    if tag in _WHOLE or not attributes:
        return False
    return any(_outside_name(name) for names in _NAME.findall(attributes) for name in "".join(names).split())


def blocks(page: str) -> Iterator[tuple[str, str | None, float]]:
    """Text of each block, its label if its place decides it, and the share of link text."""
    open_tags: list[tuple[str, bool | None]] = []  # with True inside the article, False outside
    pieces: list[str] = []
    linked = in_link = at = 0

    def block() -> Iterator[tuple[str, str | None, float]]:
        text = " ".join(html.unescape("".join(pieces)).split())
        if text:
            places = [place for _, place in open_tags]
            label = "outside" if False in places else "main" if True in places else None
            yield text, label, linked / max(1, sum(map(len, pieces)))
        pieces.clear()

    for match in [*_TOKEN.finditer(page), None]:
        piece = page[at:match.start() if match else len(page)]
        if piece:
            pieces.append(piece)
            linked += len(piece) * (in_link > 0)
        if not match:
            break
        at = match.end()
        tag = (match["tag"] or "").lower()
        if not tag:
            continue
        closing = bool(match["close"])
        if tag == "a":
            in_link = 0 if closing else 1
        place = None if closing else False if _outside(tag, match["rest"]) else True if tag in _MAIN else None
        if tag == "header" and any(inside for _, inside in open_tags):
            place = None  # an article's own header holds its headline
        if tag in _INLINE and place is None and not (closing and any(tag == name for name, _ in open_tags)):
            if tag == "br":
                pieces.append(" ")
            continue
        yield from block()
        linked = 0
        if closing:
            for k in range(len(open_tags) - 1, -1, -1):
                if open_tags[k][0] == tag:
                    del open_tags[k:]
                    break
        else:
            if open_tags and open_tags[-1][0] == "p" and tag not in _INLINE:
                open_tags.pop()  # a paragraph ends where the next block begins
            if tag == "body":
                open_tags.clear()
            if tag not in _VOID:
                open_tags.append((tag, place))
    yield from block()


def main_text(page: str | None) -> str:
    """The article's blocks, joined by empty lines."""
    found = list(blocks(page or ""))
    labels: list[bool | None] = []
    some: list[int] = []  # open blocks of a few words
    for text, place, links in found:
        words = [word.strip(".,;:!?\"'()*#%$&|").lower() for word in text.split()]
        size = len(words) + (0 if text.isascii() else len(_UNSPACED.findall(text)))
        if place:
            labels.append(place == "main")
        elif links > LINK_SHARE:
            labels.append(False)
        elif size >= LONG_WORDS:
            labels.append(True)
        elif size >= SOME_WORDS:
            labels.append(sum(word in STOP_WORDS for word in words) >= STOP_SHARE * len(words) or None)
            if labels[-1] is None:
                some.append(len(labels) - 1)
        else:
            labels.append(None)
    if True not in labels:  # perhaps in a language without stop words here
        for k in some:
            labels[k] = True
    decided = [k for k, label in enumerate(labels) if label is not None]
    kept, after = [], 0
    for k, label in enumerate(labels):
        if label is None:
            while after < len(decided) and decided[after] < k:
                after += 1
            near = decided[max(0, after - 1):after + 1]
            # Of two equally near blocks, the one that is text decides; with none, all is text.
            label = not near or min((abs(n - k), not labels[n]) for n in near)[1] is False
        if label:
            kept.append(found[k][0])
    return "\n\n".join(kept)


def extract_main_text(pages: DataFrame, page: str = "html", keep: list[str] | None = None) -> DataFrame:
    """``row`` (a struct of the ``keep`` columns, by default all) and ``text``, the page's main text.

    Character references are decoded and white space inside a block becomes one blank. The
    text of null and empty pages, and of pages without a main text, is empty. An undecided
    block between two equally near ones is text if either is. Equal pages have equal texts.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(value.as_py()).encode("utf-8", "replace") for value in batch["html"]]
            yield pa.record_batch([batch["row"], pa.array(texts, pa.binary()).cast(pa.string())], ["row", "text"])

    rows = pages.select(F.struct(*(keep or ["*"])).alias("row"), F.col(page).alias("html"))
    return rows.mapInArrow(run, f"row {rows.schema['row'].dataType.simpleString()}, text string")
