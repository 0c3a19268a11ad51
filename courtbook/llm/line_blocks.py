"""Main text of web pages by the distribution of text over their lines.

Mark-up is stripped so that every block of the page becomes a line. A line weighs as much as it has
text outside links; links weigh against it, and so does all text in elements that by their tag, role or
class stand around an article. Weights are summed over a sliding window of lines: the article
starts where these sums surge and ends where they dive for good, and all text between stays.
"""

from __future__ import annotations

import html as html_lib
import re
from bisect import bisect
from collections.abc import Iterator
from itertools import accumulate, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_NO_TEXT = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|iframe)\b.*?(?:</\1\s*>|\Z)|<[!?][^>]*>", re.S | re.I)
_TAG = re.compile(r"""<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^<>"']|"[^"]*"|'[^']*')*)>""")
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
#: Elements whose text isn't shown on the page. All else that a head may hold has no text.
_HIDDEN = frozenset("title svg noscript template object".split())
#: Elements around the article. The first ones may also hold the whole page.
_WRAPPERS = frozenset("form header".split())
_AROUND = _WRAPPERS | frozenset("nav footer aside menu dialog button select textarea".split())
#: Names in class, id or role that mark parts around the article. The first ones may also be those of a page's frame.
_FRAME_NAMES = frozenset("ad ads adv advert banner header modal newsletter notice popup share sharing signup social toolbar widget".split())
_AROUND_NAMES = _FRAME_NAMES | frozenset("""advertisement advertising breadcrumb breadcrumbs comment comments contentinfo cookie cookies disqus
    footer menu nav navbar navigation promo related sidebar sponsored subscribe""".split())
#: Those of them that mark other pieces, which may be articles too.
_OTHER_PIECES = frozenset("comment comments disqus promo related sponsored".split())
#: Words that say in a name how a part is laid out, not what it is.
_LAYOUT = frozenset("area bar block box button buttons container form inner items links list posts section slot wrap wrapper".split())
#: Words that say in a name that a header is that of the article.
_ARTICLE_WORDS = frozenset("article content entry headline main post story title".split())
#: Elements that do not end a line.
_INLINE = frozenset("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt
    ruby s samp small span strike strong sub sup time tt u var wbr""".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_ARTICLE = frozenset(("article", "main"))
#: How much a character in links or around the article weighs against a line. In an article links count a little for it.
_AGAINST = 0.5


def _named_parts(attributes: str) -> Iterator[tuple[str, list[str]]]:
    """What each name in class, id or role stands for, its last word that is not about layout, and all its words."""
    for name in " ".join("".join(m) for m in _NAMED.findall(attributes)).lower().split():
        words = [w for w in re.split(r"[^a-z0-9]+", name) if w]
        told = [w for w in words if w not in _LAYOUT]
        if told:
            yield told[-1], words


def _is_around(name: str, attributes: str, in_article: bool, has_article: bool, most_text: bool) -> bool:
    """Whether an element stands around the article; one with most of the text may be the page's frame."""
    if name in _AROUND and not (name == "header" and in_article):
        return not (name in _WRAPPERS and (has_article or most_text))
    if name in _ARTICLE or name in ("body", "html") or not attributes:
        return False
    marks = _OTHER_PIECES if has_article else _AROUND_NAMES - _FRAME_NAMES if most_text else _AROUND_NAMES
    return any(part in marks and not (part == "header" and (in_article or not _ARTICLE_WORDS.isdisjoint(words)))
               for part, words in _named_parts(attributes))


def _closing_tags(tags: list[re.Match[str]]) -> dict[int, int]:
    """The place of the end tag of each element that has one; a self-closed drawing ends where it starts."""
    closing: dict[int, int] = {}
    opened: dict[str, list[int]] = {}
    for k, tag in enumerate(tags):
        name = tag[2].lower()
        if name == "svg" and tag[3].endswith("/"):
            closing[k] = k
        elif not tag[1]:
            opened.setdefault(name, []).append(k)
        elif opened.get(name):
            closing[opened[name].pop()] = k
    return closing


def _free_text(page: str, tags: list[re.Match[str]], closing: dict[int, int]) -> list[int]:
    """Characters outside links before each tag and before the end of the page."""
    sums, total, at, links, hidden = [], 0, 0, False, -1
    for k, tag in enumerate(tags):
        if k > hidden:
            total += 0 if links else len(page[at:tag.start()].strip())
            name = tag[2].lower()
            if name in _HIDDEN:
                hidden = closing.get(k, k) if not tag[1] else k
            elif name == "a":
                links = not tag[1]
        sums.append(total)
        at = tag.end()
    return [*sums, total + len(page[at:].strip())]


def _lines(page: str) -> Iterator[tuple[str, float, bool]]:
    """Each line's text, its weight, and whether it is in an article; text around the article has weight only."""
    page = _NO_TEXT.sub(" ", page)
    tags = list(_TAG.finditer(page))
    closing = _closing_tags(tags)
    sums = _free_text(page, tags, closing)
    starts = [k for k, tag in enumerate(tags) if not tag[1] and tag[2].lower() in _ARTICLE]
    largest = max(starts, key=lambda k: sums[closing.get(k, -1)] - sums[k], default=-1)

    def left_out(k: int, in_article: bool) -> bool:
        """Whether the element is around the article; one with the largest article never is."""
        end = closing.get(k, k)
        if end == k or k < largest < end:
            return False
        has_article = bisect(starts, k) < bisect(starts, end)
        return _is_around(tags[k][2].lower(), tags[k][3], in_article, has_article, 2 * (sums[end] - sums[k]) > sums[-1])

    parts: list[str] = []
    weight = 0.0
    articles = links = at = k = 0

    def line() -> tuple[str, float, bool]:
        nonlocal weight
        found = " ".join(html_lib.unescape("".join(parts)).split()), weight, articles > 0
        parts.clear()
        weight = 0.0
        return found

    def take(text: str) -> None:
        nonlocal weight
        parts.append(text)
        weight += (1 if not links else 0.1 if articles else -_AGAINST) * len(text.strip())

    while k < len(tags):
        tag = tags[k]
        take(page[at:tag.start()])
        name, at = tag[2].lower(), tag.end()
        if name == "br" or name in _HIDDEN:
            parts.append(" ")
        elif name not in _INLINE:
            yield line()
        if not tag[1] and k in closing and (name in _HIDDEN or left_out(k, articles > 0)):
            if name not in _HIDDEN:
                yield "", 0 if articles else _AGAINST * (sums[k] - sums[closing[k]] - 1), False
            k = closing[k]
            at = tags[k].end()
        elif name in _ARTICLE:
            articles = max(0, articles + (-1 if tag[1] else 1))
        elif name == "a":
            links = 0 if tag[1] else 1
        k += 1
    take(page[at:])
    yield line()


def surge_and_dive(weights: list[float], window: int) -> tuple[int, int]:
    """The first and next-to-last line between which the window sums add up to most; (0, 0) if none is above 0."""
    totals = [0.0, *accumulate(weights)]
    size, half = len(weights), window // 2
    best, found, total, surge = 0.0, (0, 0), 0.0, 0
    for k in range(size):
        total += totals[min(size, k + half + 1)] - totals[max(0, k - half)]
        if total <= 0:
            total, surge = 0.0, k + 1
        elif total > best:
            best, found = total, (surge, k + 1)
    return found


def main_text(page: str | None, window: int = 3) -> str:
    """The page's article: its blocks in order, parted by an empty line.

    ``window`` lines are summed at a time, and so many lines of links in a row are a menu. In a page with text in an ``article`` or ``main`` element, other text weighs
    against a line. Equal pages have equal texts. A missing page has no text, nor has one with links only.
    """
    lines = [line for line in _lines(page or "") if line[0] or line[1]]
    has_article = any(inside and weight > 0 for _, weight, inside in lines)
    weights = [-_AGAINST * abs(weight) if has_article and not inside else weight for _, weight, inside in lines]
    surge = dive = 0
    for size in (window, 1):  # a text shorter than what is around it shows line by line only
        if surge == dive:
            surge, dive = surge_and_dive(weights, size)
        # The sums blur the edges: they move out of what has no text and to the end of what has.
        while surge < dive and weights[surge] <= 0:
            surge += 1
        while surge < dive and weights[dive - 1] <= 0:
            dive -= 1
    while 0 < surge < dive and weights[surge - 1] > 0:
        surge -= 1
    while surge < dive < len(weights) and weights[dive] > 0:
        dive += 1
    kept: list[str] = []
    for is_text, group in groupby(range(surge, dive), lambda k: weights[k] >= 0):
        texts = [lines[k][0] for k in group if lines[k][0]]
        kept += texts if is_text or len(texts) < window else []
    return "\n\n".join(kept)


def extract_main_text(pages: DataFrame, html_col: str = "html", **options: float) -> DataFrame:
    """``pages`` with ``html_col`` replaced by ``text``, the main text of each whole page.

    Every row stays; pages that are null, empty or without an article have an empty text.
    Other columns pass through, but one already called ``text`` is replaced.
    """
    rest = [c for c in pages.columns if c not in (html_col, "text")]
    fields = [pages.schema[c] for c in rest]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(p.as_py(), **options) for p in batch.column(len(rest))], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], texts], names=[*rest, "text"])

    schema = pages.select(*rest).schema.add("text", "string") if fields else "text string"
    return pages.select(*rest, F.col(html_col)).mapInArrow(extract, schema)
