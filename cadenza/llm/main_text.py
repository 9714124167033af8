"""Main text of web pages as the maximum-scoring stretch of words and tags.

A page is a sequence of words and tags. Words score by where they stand, tags mostly below
zero, with weights learned from pages whose markup names the article; a linear scan finds the
contiguous region with the highest sum. The region is then widened to the element that holds
it, and what pages put inside articles without being part of them is left out.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from cadenza.llm.frames import append_columns, bounded_sample, texts_of

#: Labelled pages that the weights are learned from, and the longest one used, in characters.
TRAINING_PAGES, TRAINING_LENGTH = 1_000, 100_000

_TOKEN = re.compile(
    r"<!--.*?(?:-->|$)|<(script|style|template|textarea|iframe|noscript|svg)\b[^>]*?(?:/>|>.*?(?:</\1\s*>|$))"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?/][^>]*>|[^<]+|<", re.S | re.I)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)(?:hidden(?=[\s/=]|$)|aria-hidden\s*=\s*["']?true)|display\s*:\s*none""", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Names that say what stands in or beside a container, not what it is: has-sidebar, no-comments.
_ABOUT = re.compile(r"(?<!\S)(?:has|no|with|without)[-_]\S*", re.I)
#: Elements that start and end a line of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol optgroup option p pre section summary table "
    "tbody td tfoot th thead title tr ul".split())
#: Elements that hold others and whose place decides what their words are.
CONTAINERS = frozenset(
    "article aside body button details dialog div dl fieldset figure footer form head header html main menu nav ol "
    "section select table title ul".split())
#: Elements that are not part of an article; a form is if it holds most of the page.
APART = frozenset("aside button dialog footer form head menu nav select title".split())
#: Words in class, id and role that mark the same.
APART_NAMES = frozenset(
    "ad ads advert advertisement adverts advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "copyright discussion disqus footer menu modal nav navbar navigation newsletter notice notices pager pagination popup "
    "promo promoted promotion recommended related replies reply respond search share sharing sidebar signup skip social "
    "sponsor sponsored subscribe toolbar widget widgets".split())
#: Those among them that may hold more words than the article itself.
WORDY_NAMES = frozenset("comment comments consent cookie cookies discussion disqus notice notices replies reply respond".split())


@dataclass
class Segment:
    """A run of text (``tag`` is empty) or a tag, and the container it stands in."""

    tag: str
    text: str
    box: int
    apart: bool
    linked: bool
    block: int
    words: int = 0


@dataclass
class Box:
    """A container element: its segments are ``start`` to ``end``; ``marks`` are the names that set it apart."""

    tag: str
    parent: int
    apart: bool
    start: int
    end: int = field(default=1 << 60)
    marks: frozenset[str] = frozenset()


def parse(html: str) -> tuple[list[Segment], list[Box]]:
    """Segments of a page in order, from markup that may be broken or cut off.

    Containers whose names set them apart, and forms, are part of the page's text all the same
    if they hold its article.
    """
    kept: set[int] = set()
    while True:
        segments, boxes = _scan(html, kept)
        more = _misnamed(segments, boxes)
        if not more:
            return segments, boxes
        kept |= more


def _misnamed(segments: list[Segment], boxes: list[Box]) -> set[int]:
    """Containers set apart by name only that hold the page's main element, its one article or most of its words."""
    doubtful = [k for k, b in enumerate(boxes) if b.marks and b.apart and not boxes[b.parent].apart]
    if not doubtful:
        return set()
    words = [0, *accumulate(0 if s.linked else s.words for s in segments)]
    articles = [b for b in boxes if b.tag == "article"]
    sure = [b for b in boxes if b.tag == "main"] + (articles if len(articles) == 1 else [])
    found = set()
    for k in doubtful:
        box = boxes[k]
        end = min(box.end, len(segments))
        most = 2 * (words[end] - words[box.start]) > words[-1]
        if WORDY_NAMES.isdisjoint(box.marks):
            fine = most or any(box.start <= b.start < end for b in sure)
        else:
            fine = most and any(s.tag in ("h1", "main") for s in segments[box.start:end])
        if fine:
            found.add(k)
    return found


def _scan(html: str, kept: set[int]) -> tuple[list[Segment], list[Box]]:
    """What :func:`parse` returns, where the containers ``kept`` are not set apart by their names."""
    boxes, stack, segments = [Box("", -1, False, 0)], [0], []
    block = links = 0
    heading = ""
    for match in _TOKEN.finditer(html):
        name = match[3]
        if name is None:
            text = match[0]
            if text[0] != "<" or text == "<":
                box = boxes[stack[-1]]
                apart = box.apart
                if box.tag == "header":  # a site's header, or an article's with its heading
                    inner = any(boxes[b].tag in ("article", "main") for b in stack)
                    apart = apart or not (inner and heading)
                segments.append(Segment("", text, stack[-1], apart, links > 0, block, len(text.split())))
            continue
        tag, closing = name.lower(), match[2]
        if tag in BLOCKS:
            block += 1
        if tag == "a":
            links = 0 if closing else 1
        elif tag[0] == "h" and tag[1:].isdigit():
            heading = "" if closing else tag
        elif tag in CONTAINERS:
            if not closing and not match[4].endswith("/"):
                marks = frozenset()
                if match[4] and tag not in ("html", "body", "article", "main"):
                    marks = APART_NAMES.intersection(w.lower() for m in _NAMES.finditer(match[4])
                                                     for w in _WORD.findall(_ABOUT.sub("", m[1] or m[2] or m[3] or "")))
                hidden = bool(match[4] and _HIDDEN.search(match[4]))
                never = hidden or (tag in APART and tag != "form")
                if tag == "form":
                    marks |= {tag}
                apart = boxes[stack[-1]].apart or never or (bool(marks) and len(boxes) not in kept)
                boxes.append(Box(tag, stack[-1], apart, len(segments), marks=frozenset() if never else marks))
                stack.append(len(boxes) - 1)
            elif closing and any(boxes[b].tag == tag for b in stack):
                while True:
                    shut = boxes[stack.pop()]
                    shut.end = len(segments) + 1
                    if shut.tag == tag:
                        break
                links = 0
        segments.append(Segment(" " if tag in ("br", "wbr", "img") else tag, " " if tag == "br" else "", stack[-1],
                                boxes[stack[-1]].apart, links > 0, block))
    return segments, boxes


def _kind(segment: Segment) -> str:
    """What a weight belongs to: a tag, or words by where they stand."""
    return segment.tag.strip() and f"<{segment.tag}>" or ("apart" if segment.apart else "link" if segment.linked else "text")


#: Counts in and outside articles from which learning starts, for words and for tags.
PRIOR = {"text": (20.0, 5.0), "link": (5.0, 8.0), "apart": (0.5, 50.0), "<>": (2.0, 8.0)}


def _weight(kind: str, inside: float, outside: float) -> float:
    """Log odds of standing in an article; tags stay below zero."""
    a, b = PRIOR["<>" if kind[0] == "<" else kind]
    odds = float(np.clip(np.log((inside + a) / (outside + b)), -3, 3))
    return min(odds, -0.02) / 3 if kind[0] == "<" else odds


def learn_weights(pages: list[str]) -> dict[str, float]:
    """Weights of tags and words from pages with one ``article`` element, which is the label itself."""
    inside, outside = Counter(), Counter()
    for html in pages:
        segments, boxes = parse(html)
        articles = [b for b in boxes if b.tag == "article"]
        if len(articles) != 1:
            continue
        for k, segment in enumerate(segments):
            if segment.tag != "article":
                (inside if articles[0].start <= k < articles[0].end else outside)[_kind(segment)] += segment.words or 1
    return {kind: _weight(kind, inside[kind], outside[kind])
            for kind in {*inside, *outside, "text", "link", "apart"} if kind}


def best_region(scores: list[float]) -> tuple[int, int] | None:
    """The first contiguous range with the largest sum, if that is above zero."""
    best, found, total, start = 0.0, None, 0.0, 0
    for k, score in enumerate(scores):
        if total <= 0:
            total, start = 0.0, k
        total += score
        if total > best:
            best, found = total, (start, k + 1)
    return found


def main_text(html: str, weights: dict[str, float]) -> str:
    """The article's text, one line per block; empty if nothing on the page scores above zero."""
    segments, boxes = parse(html)
    tag_weight = _weight("<>", 0, 0)
    region = best_region([weights.get(kind := _kind(s), tag_weight) * (s.words if kind[0] != "<" else 1) for s in segments])
    if not region:
        return ""
    start, end = region
    held = [b for b in boxes if b.start <= start and end <= b.end and b.tag not in ("", "html", "body")]
    if held:  # the innermost element around the region
        start, end = held[-1].start, held[-1].end
    else:
        first, last = segments[start].block, segments[end - 1].block
        while start and segments[start - 1].block == first:
            start -= 1
        while end < len(segments) and segments[end].block == last:
            end += 1
    lines, block, line = [], -1, []
    for segment in segments[start:end]:
        if segment.apart:
            continue
        if segment.block != block:
            lines.append("".join(line))
            line, block = [], segment.block
        line.append(segment.text)
    lines.append("".join(line))
    return "\n".join(clean for text in lines if (clean := " ".join(unescape(text).split())))


def extract_main_text(pages: DataFrame, html: str = "html", output: str = "text") -> DataFrame:
    """Add the main text of whole pages; null, empty and text-free pages give an empty string.

    Weights are learned from at most ``TRAINING_PAGES`` pages that name their article, a choice
    by hash; without any, the priors decide.
    """
    page = F.col(html)
    named = pages.select(page.alias("html")).filter((F.length(page) <= TRAINING_LENGTH) & page.ilike("%<article%"))
    sample = bounded_sample(named, TRAINING_PAGES).collect()
    weights = learn_weights([r.html for r in sample])

    def compute():
        return lambda column: [pa.array([main_text(t, weights) for t in texts_of(column)], pa.string())]

    return append_columns(pages, html, [StructField(output, StringType())], compute)
