"""Main text of web pages by two passes of block rules.

A page is cut into blocks at block-level tags.  The first pass judges each block by
itself: many links or boilerplate surroundings make it bad, a long text with a
natural share of stop words good, anything else stays open.  The second pass gives
open blocks the label of their nearest decided neighbours.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession, functions as F

from shelftrack.llm.arrow_rows import map_rows
from shelftrack.tables import read_table

#: The most frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
a an and are as at be but by for from has have in is it not of on or that the this to was were with
als am auf aus das dem den der des die ein eine einen für im ist mit nicht sich sie und von zu
au aux avec ce dans de du elle en est et il la le les ne par pas pour que qui sur un une
al con del el es ha las lo los no o para por se su y
""".split())

BLOCK_TAGS = frozenset("""
address article aside blockquote body caption center dd details dialog div dl dt fieldset
figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre
section summary table tbody td tfoot th thead title tr ul
""".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose content is no text.
SKIPPED_TAGS = frozenset("script style template noscript textarea iframe svg title select object".split())
#: Elements that hold something other than the page's main text.
BOILERPLATE_TAGS = frozenset("nav aside footer menu dialog button head".split())
MAIN_TAGS = frozenset(("article", "main"))
#: Words in a class, id or role that say the same.
BOILERPLATE_NAMES = frozenset("""
ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent contentinfo
cookie cookies disqus footer masthead menu modal nav navbar navigation newsletter notice notices popup
promo promoted related respond share sharing sidebar social sponsor sponsored subscribe toolbar widget
""".split())

#: A comment, declaration or tag.  Each takes one pass, also if it is never closed.
TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|</?([a-zA-Z][^\s/>]*+)
                       ((?:[^>=]++|=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))?+)*+)(?:>|\Z)""", re.S | re.X)
NAMES = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
HIDDEN = re.compile(r"(?:^|\s)(?:hidden(?:[\s=]|$)|aria-hidden\s*=\s*[\"']?true|style\s*=\s*[\"'][^\"']*display\s*:\s*none)", re.I)
WORD_SPLIT = re.compile(r"[\W_]+")


@dataclass
class Block:
    """A block of text.  ``wrapped`` says that only a form or a name around it speaks against it."""

    text: str
    link_chars: int
    boilerplate: bool
    wrapped: bool
    main: bool


def split_blocks(page: str) -> list[Block]:
    """Blocks with text, in page order.

    Unclosed elements end where an enclosing one does.  A comment, script or tag that
    is never closed hides the rest of the page, as in a browser.  Forms and names such as
    ``has-sidebar`` around the first article or main element say nothing about it.
    """
    blocks: list[Block] = []
    parts: list[str] = []
    links = 0
    # Open elements: tag, and the numbers of boilerplate elements, of wrappers that may be,
    # and of main and link elements up to it.
    stack: list[tuple[str, int, int, int, int]] = [("", 0, 0, 0, 0)]
    open_tags: Counter[str] = Counter()
    seen_main = False

    def close_block() -> None:
        nonlocal links
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            _, bad, wrappers, main, _ = stack[-1]
            blocks.append(Block(text, links, bad + wrappers > 0, not bad and wrappers > 0, main > 0))
        parts.clear()
        links = 0

    at = 0
    while True:
        token = TOKEN.search(page, at)
        end = token.start() if token else len(page)
        if end > at:
            parts.append(page[at:end])
            if stack[-1][4]:
                links += end - at
        if not token:
            break
        at = token.end()
        if not token[1]:
            continue
        tag = token[1].lower()
        closing = page[token.start() + 1] == "/"
        if tag == "br":
            parts.append(" ")
            continue
        if tag in SKIPPED_TAGS and not closing:
            found = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(page, at)
            at = found.end() if found else len(page)
            continue
        if tag in BLOCK_TAGS:
            close_block()
        if closing:
            while open_tags[tag]:
                ended = stack.pop()[0]
                open_tags[ended] -= 1
                if ended == tag:
                    break
        elif tag not in VOID_TAGS:
            if tag in ("p", "li") and stack[-1][0] == tag:
                open_tags[stack.pop()[0]] -= 1
            _, bad, wrappers, main, link = stack[-1]
            if tag in MAIN_TAGS and not seen_main:
                seen_main, wrappers = True, 0
            names = {w for n in NAMES.findall(token[2]) for w in WORD_SPLIT.split("".join(n).lower())}
            bad += (tag in BOILERPLATE_TAGS or (tag == "header" and not main)
                    or bool(token[2] and HIDDEN.search(token[2])))
            wrappers += tag == "form" or (not (tag in ("html", "body") or tag in MAIN_TAGS and not main)
                                          and not names.isdisjoint(BOILERPLATE_NAMES))
            stack.append((tag, bad, wrappers, main + (tag in MAIN_TAGS), link + (tag == "a")))
            open_tags[tag] += 1
    close_block()
    return blocks


def judge_block(block: Block, long_chars: int = 140, stop_share: float = 0.15,
                link_share: float = 0.4) -> bool | None:
    """First pass: good, bad, or None where the block alone does not tell."""
    if block.boilerplate or block.link_chars > link_share * len(block.text):
        return False
    words = [w.strip(".,;:!?\"'()").lower() for w in block.text.split()]
    if len(block.text) >= long_chars and sum(w in STOP_WORDS for w in words) >= stop_share * len(words):
        return True
    return None


def main_text(page: str) -> str:
    """Good blocks joined by line feeds.

    Open blocks take the label that both decided neighbours share.  Where these differ
    or one is missing, blocks within an ``article`` or ``main`` element are good, and so are
    those next to a good block that lies outside such elements too.  If such elements hold
    a good block, what is bad there only interrupts the text, and all their open blocks are
    good.  On a page without any good block, all open ones are kept.  If that leaves nothing,
    a form or a name around the text is no reason to drop it.
    """
    blocks = split_blocks(page)
    first = [judge_block(b) for b in blocks]
    if all(known is False for known in first):
        first = [judge_block(replace(b, boilerplate=b.boilerplate and not b.wrapped)) for b in blocks]
    if True not in first:
        return "\n".join(b.text for b, known in zip(blocks, first) if known is None)

    def nearest(order) -> list[int | None]:
        """For each block, the last decided one before it in ``order``."""
        found, last = [None] * len(blocks), None
        for k in order:
            last = k if first[k] is not None else last
            found[k] = last
        return found

    text_in_main = any(known and b.main for b, known in zip(blocks, first))
    keep = []
    for k, (before, after) in enumerate(zip(nearest(range(len(blocks))), nearest(reversed(range(len(blocks)))))):
        decided = [n for n in (before, after) if n is not None]
        labels = [first[n] for n in decided]
        if len(labels) == 2 and labels[0] == labels[1]:
            good = labels[0] or (first[k] is None and blocks[k].main and text_in_main)
        else:
            good = blocks[k].main or any(first[n] and not blocks[n].main for n in decided)
        if good:
            keep.append(blocks[k].text)
    return "\n".join(keep)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of every row; a null page has none."""
    def make_mapper():
        def mapper(page_id, url, page):
            yield page_id, url, main_text(page or "")
        return mapper
    return map_rows(pages.select("page_id", "url", "html"), make_mapper,
                    "page_id long, url string, text string")


def run_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(read_table(spark, data_dir, "pages")).withColumn(
        "n_chars", F.length("text").cast("long"))
