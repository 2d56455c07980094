"""The main text of web pages, by rules on blocks in two passes.

A page is split into blocks at its block-level tags.  Containers that say what
they are, such as menus, forms or reader comments, are left out at once.  The
first pass decides on the clear blocks: prose is long, has many stop words and
few links; link lists and long runs without stop words are furniture.  Short
blocks are ambiguous, and in the second pass they take the label of the nearest
decided block.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Frequent function words of English, German, French, Spanish, Portuguese and Italian.
STOP_WORDS = frozenset(
    """
    a an and are as at be but by for from has have he in is it not of on or that the they this to was we were which with you
    als auch auf aus bei das dem den der des die ein eine er es für ich im ist mit nicht sich sie sind und von werden wie wird zu
    au aux avec ce cette dans de du elle en est et il la le les leur mais ne nous ou par pas plus pour que qui se son sont sur un une
    al como con del el está las lo los más no para pero por se sin su sus una y
    ao com da do dos e em mais na não o os que são sua um uma
    che ci di gli i il non per più sono una uno
    """.split()
)
MANY_STOP_WORDS = 0.12
PROSE_CHARS = 70
MOST_LINKED = 0.4
WORDS_UNSPACED = 25  # characters a word on average, beyond which a script is taken to have no spaces

BLOCK_TAGS = frozenset(
    """
    address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form
    h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol optgroup option p pre section summary table tbody td tfoot th thead tr ul
    """.split()
)
UNSEEN_TAGS = frozenset("button canvas datalist head iframe noscript object script select style svg template textarea title".split())
FURNITURE_TAGS = frozenset("aside dialog footer form menu nav".split())
FURNITURE_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split())
# Parts of class names and ids by which pages mark what is not their article.
FURNITURE_NAMES = frozenset(
    """
    ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disclaimer disqus footer gdpr
    login masthead menu modal nav navbar navigation newsletter notice notices pagination popup promo promotion recommended related respond
    share sharing sidebar signup social sponsor sponsored subscribe toolbar widget
    """.split()
)
NAMES = re.compile(r"[A-Za-z]+")
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
WORDS = re.compile(r"[^\W\d_]+")
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LEAF_TAGS = HEADINGS | {"p", "hr"}  # hold no other blocks
RAW_TAGS = frozenset("script style textarea title".split())  # hold no markup, and all up to the end if they are not closed
UNSEEN_ENDS = {tag: re.compile(rf"</{tag}\b[^>]*+(?:>|\Z)", re.I) for tag in UNSEEN_TAGS}
# Comments, tags and declarations.  Whatever starts one is taken up to its end or that of the page, so no part is read twice.
MARKUP = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
    |(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<rest>(?:[^>=]++|=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))?+)*+)(?:>|\Z)
    |[!?/][^>]*+(?:>|\Z))""",
    re.I | re.S | re.X,
)
ATTRIBUTES = re.compile(r"""(?P<name>[^\s=/"'>]++)(?:\s*+=\s*+(?:"(?P<double>[^"]*+)"?|'(?P<single>[^']*+)'?|(?P<bare>[^\s>]++)))?+""")


@dataclass(slots=True)
class Block:
    text: str
    linked: float  # share of the characters that are in links
    heading: bool
    article: int  # number of the marked article it is in, or 0


class BlockReader:
    """Collects the blocks of a page outside of its marked furniture, in one pass over the page."""

    def __init__(self, page: str):
        self.blocks: list[Block] = []
        self.open: list[tuple[str, bool, int]] = []  # tag, whether in furniture, article
        self.counts: Counter[str] = Counter()
        self.parts: list[str] = []
        self.linked = 0
        self.link: int | None = None  # how many containers are open around the current link
        self.heading = False
        self.articles = 0
        at, unclosed = 0, set()
        while mark := MARKUP.search(page, at):
            self.text(page[at : mark.start()])
            at = mark.end()
            end, tag = mark["end"], (mark["tag"] or "").lower()
            if tag in UNSEEN_TAGS and not end:
                close = None if tag in unclosed else UNSEEN_ENDS[tag].search(page, at)
                if close:
                    at = close.end()
                elif tag in RAW_TAGS:
                    at = len(page)
                else:
                    unclosed.add(tag)
            elif tag == "a":
                self.link = None if end else len(self.open)
            elif tag == "br":
                self.parts.append(" ")
            elif tag in BLOCK_TAGS:
                self.flush()
                self.heading = tag in HEADINGS and not end
                if tag not in LEAF_TAGS:
                    self.leave(tag) if end else self.enter(tag, mark["rest"])
        self.text(page[at:])
        self.flush()

    def text(self, data: str) -> None:
        if data:
            data = unescape(data)
            self.parts.append(data)
            if self.link is not None:
                self.linked += len(data) - data.count(" ")

    def flush(self) -> None:
        """End the current block."""
        text = " ".join("".join(self.parts).split())
        _, furniture, article = self.open[-1] if self.open else ("", False, 0)
        if text and not furniture:
            size = sum(len(p) - p.count(" ") for p in self.parts)
            self.blocks.append(Block(text, self.linked / max(size, 1), self.heading, article))
        self.parts, self.linked = [], 0

    def enter(self, tag: str, rest: str) -> None:
        _, furniture, article = self.open[-1] if self.open else ("", False, 0)
        named = False
        if rest and tag not in ("html", "body", "main"):
            attributes = {m["name"].lower(): m["double"] or m["single"] or m["bare"] or "" for m in ATTRIBUTES.finditer(rest)}
            names = f"{attributes.get('class')} {attributes.get('id')}"
            named = any(n.lower() in FURNITURE_NAMES for parts in (NAMES, NAME_PARTS) for n in parts.findall(names)) or attributes.get("role") in FURNITURE_ROLES or "hidden" in attributes
        marked = tag in ("main", "article") and not named
        if marked and not self.articles:
            furniture = False  # a frame named after its side bar still holds the article
        furniture |= named or tag in FURNITURE_TAGS or (tag == "header" and not article)
        if marked and not furniture and not article:
            self.articles += 1
            article = self.articles
        self.open.append((tag, furniture, article))
        self.counts[tag] += 1

    def leave(self, tag: str) -> None:
        while self.counts[tag]:
            last = self.open.pop()[0]
            self.counts[last] -= 1
            if last == tag:
                break
        if self.link is not None and self.link > len(self.open):
            self.link = None


def first_label(block: Block) -> bool | None:
    """True for prose, False for furniture, None for an ambiguous block."""
    if block.heading:
        return None
    if block.linked > MOST_LINKED:
        return False
    words = WORDS.findall(block.text)
    if len(block.text) < PROSE_CHARS or not words:
        return None
    if sum(map(len, words)) > WORDS_UNSPACED * len(words):
        return True
    if sum(w.lower() in STOP_WORDS for w in words) >= MANY_STOP_WORDS * len(words):
        return True
    return None if block.article else False


def inherited(labels: list[bool | None], headings: list[bool]) -> list[bool]:
    """Ambiguous blocks with the label of the nearest decided one; a heading looks ahead first, and prose wins a tie.

    Without any decided block all are prose.
    """
    ahead: list[tuple[int, bool] | None] = [None] * len(labels)
    near: tuple[int, bool] | None = None
    for i in range(len(labels) - 1, -1, -1):
        if labels[i] is not None:
            near = (i, labels[i])
        ahead[i] = near
    out, behind = [], None
    for i, label in enumerate(labels):
        if label is not None:
            behind = (i, label)
            out.append(label)
            continue
        after = ahead[i]
        if after is None or behind is None or headings[i]:
            found = after or behind
            out.append(found is None or found[1])
        else:
            back, forth = i - behind[0], after[0] - i
            out.append(behind[1] or after[1] if back == forth else behind[1] if back < forth else after[1])
    return out


def main_text(page: str | None) -> str:
    """The blocks of a page's main text in their order, joined by line ends; empty if there are none.

    Where a page marks its article, and the article has at least half of the
    page's prose, what is outside of it is left out.
    """
    reader = BlockReader(page or "")
    groups: dict[int, list[int]] = {}
    for i, block in enumerate(reader.blocks):
        groups.setdefault(block.article, []).append(i)
    kept: dict[int, list[int]] = {}
    for article, own in groups.items():
        blocks = [reader.blocks[i] for i in own]
        labels = inherited([first_label(b) for b in blocks], [b.heading for b in blocks])
        kept[article] = [i for i, good in zip(own, labels) if good]
    sizes = {article: sum(len(reader.blocks[i].text) for i in own) for article, own in kept.items()}
    if 2 * sizes.get(0, 0) <= sum(sizes.values()):
        kept.pop(0, None)
    return "\n".join(reader.blocks[i].text for i in sorted(i for own in kept.values() for i in own))


def main_texts(pages: DataFrame, html: str = "html") -> DataFrame:
    """``pages`` with ``text``, the main text, and ``n_chars``, its code points, in place of ``html``.

    The whole page is read, however long.  Null html gives an empty text.  Every
    row is judged alone, so repeated rows give equal results, and other columns
    pass through, except those named like the new ones.
    """
    others = [c for c in pages.columns if c not in (html, "text", "n_chars")]
    row = F.struct(F.lit(0).alias(" "), *[F.col(f"`{c}`") for c in others])
    rows = pages.select(row.alias("row"), F.col(f"`{html}`").alias("html"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page) for page in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())], ["row", "text", "n_chars"]
            )

    schema = T.StructType([rows.schema["row"], T.StructField("text", T.StringType()), T.StructField("n_chars", T.LongType())])
    found = rows.mapInArrow(read, schema)
    return found.select(*[F.col(f"row.`{c}`") for c in others], "text", "n_chars")
