"""The main text of web pages by tag-path ratios.

Text length and punctuation are summed per path of tags from the root to a block of text.  Articles
put much text and punctuation on few paths, menus and footers little on many.  Path scores are smoothed with those
of neighbouring paths and fused with what the page itself marks as its article.  The paths near the best score show
which element holds the content, and all blocks in it are kept, short ones too.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from math import log1p
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

_MARKUP = re.compile(
    r"<!--.*?(?:-->|$)"
    r"|<(script|style|noscript|template|textarea|title|svg|iframe|select|button)\b.*?(?:</\1\s*>|$)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*+)(?:>|$)"
    r"|<[!?/][^>]*(?:>|$)", re.IGNORECASE | re.DOTALL)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_WORD = re.compile(r"[a-z]+")
_PUNCTUATION = re.compile(r"[.,;:!?…。，、！？]")

#: Elements inside a line of text; all others begin and end blocks.
_INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label mark q s samp "
              "small span strike strong sub sup time tt u var wbr".split())
_VOID = set("area base br col embed hr link meta param source track".split())
#: Elements that an opening tag of the same group ends.
_SIBLINGS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
             "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}, "body": {"head"}}
_CONTAINERS = {"ul", "ol", "dl", "table", "div", "section", "article", "main", "body", "blockquote"}
#: Elements, and words in class, id or role, that are not part of an article.
_ASIDE_TAGS = {"head", "nav", "footer", "aside", "menu", "dialog"}
_ASIDE_WORDS = set("ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments contentinfo cookie "
                   "cookies consent disqus footer menu nav navbar navigation newsletter notice popup promo related search "
                   "share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
#: Words that such names are combined with; inside the article any other word makes it a name of content.
_PLAIN_WORDS = set("area articles bar block bottom box button buttons container content footer form group header icons inline "
                   "inner item items left links list media outer panel posts right section signup small stories this top "
                   "unit wrap wrapper".split())
_ARTICLE_TAGS = {"article", "main"}
#: Comments can be longer than the article, so only with this share of a page's text are they taken for its wrapper.
_COMMENT_WORDS, _MOST_COMMENTS = {"comment", "comments", "disqus"}, 0.9

#: Weight of text that the page marks as its article, and the share of the best score that shows where content is.
_MARKED, _THRESHOLD = 3.0, 1 / 3


class Element(NamedTuple):
    """An element of a page; ``parent`` is its parent's number, and parents come first."""

    parent: int
    tag: str
    names: list[str]
    words: list[str]
    marked: bool


def _is_aside(element: Element, in_article: bool) -> bool:
    """Whether an element is a form or named like a part beside the article.

    Inside the article a name such as ``social-policy`` is that of a chapter, while ``share-buttons`` is not.
    """
    if element.tag == "form":
        return True
    if element.tag in {"html", "body"} or _ASIDE_WORDS.isdisjoint(element.words):
        return False
    known = _ASIDE_WORDS | _PLAIN_WORDS
    return not in_article or any(known.issuperset(words) and not _ASIDE_WORDS.isdisjoint(words)
                                 for words in map(_WORD.findall, element.names))


def _last_inside(elements: list[Element]) -> list[int]:
    """The number of the last element inside each; an element's own number if it holds none."""
    last = list(range(len(elements)))
    for i in range(len(elements) - 1, 0, -1):
        last[elements[i].parent] = max(last[elements[i].parent], last[i])
    return last


def discarded_elements(elements: list[Element], blocks: list[tuple[int, str, int]]) -> list[bool]:
    """Whether each element is, or lies in, one that its names set apart from the article.

    Names such as ``has-sidebar`` also stand on the article and its wrappers, and forms can hold a whole page.  So an element stays if it is or
    holds the page's article or, on a page that marks none, most of the text.
    """
    sizes = [0] * len(elements)
    for at, text, _ in blocks:
        sizes[at] += len(text)
    for i in range(len(elements) - 1, 0, -1):
        sizes[elements[i].parent] += sizes[i]
    # The page's article: the largest marked element, or one inside it that has most of its text.
    article, last = 0, _last_inside(elements)
    for i, element in enumerate(elements):
        if element.marked and sizes[i] > (sizes[article] / 2 if article and i <= last[article] else
                                          sizes[article] if article else 0):
            article = i
    around, outer = set(), article
    while outer:
        around.add(outer)
        outer = elements[outer].parent
    discarded = [False]
    for i, element in enumerate(elements[1:], 1):
        share = _MOST_COMMENTS if not _COMMENT_WORDS.isdisjoint(element.words) else 0.5
        stays = i in around if around else sizes[i] > share * sizes[0]
        in_article = 0 < article < i <= last[article]
        discarded.append(discarded[element.parent] or not stays and _is_aside(element, in_article))
    return discarded


def text_blocks(page: str) -> tuple[list[Element], list[tuple[int, str, int]]]:
    """The elements of a page, and its blocks in order: number of the element, text, characters of it in links."""
    elements, blocks, open_tags, parts, links, in_link = [Element(0, "", [], [], False)], [], [], [], 0, False
    opened: Counter[str] = Counter()
    aside = article = 0

    def end_block() -> None:
        nonlocal links
        text = " ".join("".join(parts).split())
        if text and not aside:
            blocks.append((open_tags[-1][1] if open_tags else 0, text, links))
        parts.clear()
        links = 0

    def close(count: int) -> None:
        nonlocal aside, article
        for _ in range(count):
            tag, number, was_aside = open_tags.pop()
            opened[tag] -= 1
            aside -= was_aside
            article -= elements[number].marked

    def add(text: str) -> None:
        nonlocal links
        if text and not aside:
            parts.append(html.unescape(text))
            links += len(parts[-1]) * in_link

    at = 0
    for found in _MARKUP.finditer(page):
        add(page[at:found.start()])
        at = found.end()
        tag = (found[3] or "").lower()
        if not tag or tag in _INLINE:
            in_link = not found[2] if tag == "a" else in_link
            continue
        if tag == "br":
            parts.append(" ")
            continue
        end_block()
        if found[2]:
            if opened[tag]:
                close(next(i for i, x in enumerate(reversed(open_tags), 1) if x[0] == tag))
        elif tag not in _VOID:
            if tag in _SIBLINGS or tag in _CONTAINERS:
                ends = _SIBLINGS.get(tag, {"p"})
                for depth, x in enumerate(reversed(open_tags) if any(opened[x] for x in ends) else (), 1):
                    if x[0] in ends:
                        close(depth)
                        break
                    if x[0] in _CONTAINERS:
                        break
            names = " ".join("".join(x) for x in _NAMES.findall(found[4])).lower()
            words, names = _WORD.findall(names), names.split()
            is_aside = tag in _ASIDE_TAGS or tag == "header" and not article
            elements.append(Element(open_tags[-1][1] if open_tags else 0, tag, names, words,
                                    not aside and not is_aside and (tag in _ARTICLE_TAGS or "main" in words)))
            open_tags.append((tag, len(elements) - 1, is_aside))
            opened[tag] += 1
            aside += is_aside
            article += elements[-1].marked
    add(page[at:])
    end_block()
    return elements, blocks


def _paths(elements: list[Element]) -> list[tuple[int, int, bool]]:
    """Per element the number of its tag path from the root, that of its parent, and whether it lies in a marked one.

    Elements with equal tags and names on the way share a path.
    """
    numbers: dict[tuple, int] = {}
    paths = [(0, 0, False)]
    for element in elements[1:]:
        above, _, marked = paths[element.parent]
        number = numbers.setdefault((above, element.tag, *element.words), len(numbers) + 1)
        paths.append((number, above, marked or element.marked))
    return paths


def content_elements(elements: list[Element], best: list[int]) -> list[bool] | None:
    """Whether each element lies in the smallest one that holds all of ``best``, or in the marked one around that.

    None if only the page or its body holds them all.
    """
    if not best:
        return [False] * len(elements)
    content, last = min(best), _last_inside(elements)
    while last[content] < max(best):
        content = elements[content].parent
    if content in best and elements[content].tag not in _CONTAINERS:
        content = elements[content].parent
    around = content
    while around and not elements[around].marked:
        around = elements[around].parent
    content = around or content
    if elements[content].tag in {"", "html", "body"}:
        return None
    inside = [False] * len(elements)
    for i in range(content, len(elements)):
        inside[i] = i == content or inside[elements[i].parent]
    return inside


def main_text(page: str | None) -> str:
    """The article of one page, a line per block."""
    elements, found = text_blocks(page or "")
    discarded = discarded_elements(elements, found)
    paths = _paths(elements)
    found = [x for x in found if not discarded[x[0]]]
    blocks = [(paths[at], text, links) for at, text, links in found]
    sums: dict[tuple[int, int, bool], list[int]] = defaultdict(lambda: [0, 0, 0, 0])
    for path, text, links in blocks:
        total = sums[path]
        for i, x in enumerate((1, len(text), len(_PUNCTUATION.findall(text)), min(links, len(text)))):
            total[i] += x
    ratios = {path: (log1p(chars / n) + log1p(points / n)) * (1 - links / chars)
              for path, (n, chars, points, links) in sums.items()}
    beside = defaultdict(list)
    for (_, above, marked), ratio in ratios.items():
        beside[above, marked].append(ratio)
    near = {key: sum(x) / len(x) for key, x in beside.items()}
    scores = {path: (ratio + near[path[1:]]) / 2 * (_MARKED if path[2] else 1) for path, ratio in ratios.items()}
    least = max(scores.values(), default=0) * _THRESHOLD
    numbers = [at for at, _, _ in found]
    best = [i for i, (path, _, _) in enumerate(blocks) if scores[path] >= least]
    inside = content_elements(elements, [numbers[i] for i in best])
    # Content right in the page's body has no element of its own; it goes from its first to its last block.
    whole = set(best) | {i for i, at in enumerate(numbers) if (inside[at] if inside else best[0] < i < best[-1])}
    return "\n".join(blocks[i][1] for i in sorted(whole))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` per row of ``pages``, from the whole ``html``.

    Character references are decoded, white space inside a block is one space, and blocks are joined by line
    feeds in page order.  Null or empty html, and pages without content, give an empty text.  Broken markup is read
    as browsers do: unclosed elements end with their parents.  Repeated rows are each returned.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py()) for page in batch.column("html")]
            yield pa.record_batch({"page_id": batch.column("page_id"), "url": batch.column("url"),
                                   "text": pa.array(texts, pa.string()),
                                   "n_chars": pa.array([len(x) for x in texts], pa.int64())})

    return pages.select("page_id", "url", "html").mapInArrow(
        extract, "page_id long, url string, text string, n_chars long")
