"""The main text of web pages.

Pages that mark their article (<article>, <main>) are taken at their word: its text
is kept whole, also where other pages repeat it. On other pages, what the host says
again and again is not main text. The token streams of a host's pages are put one
after another in a suffix array; runs that occur on several pages are removed, and
the words that are left stay, in page order. Hosts with too many pages for one array
count the pages of each run instead, with the same result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.joins import sent_if_small

#: Words that a repeated run has at least; a power of two.
REPEATED_WORDS = 8
#: Pages of a host, and characters of theirs, that are searched in one suffix array, at most.
PAGES_TOGETHER = 2_000
CHARS_TOGETHER = 50_000_000
#: Up to this number, repeated runs (8 bytes each) are sent to every task.
BROADCAST_RUNS = 2_000_000

# Elements that hold no main text, wherever they are. A head is not among them, as its end may be
# left out; all of its elements that hold text are.
_CHROME = frozenset("nav header footer aside form script style noscript template button select textarea iframe svg "
                    "canvas object audio video dialog menu title".split())
_CHROME_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert menu menubar form".split())
# Words in the class or id of an element that say the same of it. A name counts if it has no other words
# than these and _PART_WORDS: "cookie-banner" does, "has-sidebar" and "header-fixed" do not.
_CHROME_WORDS = frozenset("ad ads advert adverts advertisement advertising sponsored promo banner menu nav navbar navigation "
                          "breadcrumb breadcrumbs sidebar footer header cookie cookies consent notice notices newsletter "
                          "subscribe share sharing social related popup modal comment comments disqus".split())
# In an article, an id is often made from a heading ("related-work", "notices"). There it also needs a word
# that tells it from a heading.
_PART_WORDS = frozenset("area bar block box body bottom button buttons container content form global inner item left links list "
                        "main page panel post posts primary right secondary section signup site slot top unit widget wrap wrapper".split())
_NO_HEADINGS = frozenset("ad ads advert adverts sponsored promo nav navbar breadcrumb breadcrumbs sidebar newsletter subscribe "
                         "popup modal comment comments disqus".split())
_BOXES = frozenset("div section article ul ol li dl dt dd table tbody tr td th p span figure details fieldset".split())
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd mark q s samp small span strong sub sup "
                    "time tt u var wbr".split())
_ENDS_PARAGRAPH = frozenset("address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header "
                            "hr main menu nav ol p pre section table ul".split())


class _Page(HTMLParser):
    """Text blocks of a page, and which of them lie in its marked article."""

    def __init__(self, by_name: bool = True):
        super().__init__(convert_charrefs=True)
        self.by_name = by_name
        self.hidden = False  # an article lies in an element that is being left out
        self.blocks: list[list[str]] = [[]]
        self.main: list[list[str]] = [[]]
        self.skipped = ""  # the element that is being left out, and how deep it is nested in its like
        self.depth = 0
        self.article = 0
        self.marked = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.skipped == "p" and tag in _ENDS_PARAGRAPH:
            self.skipped = ""
        if self.skipped:
            self.depth += tag == self.skipped
            self.hidden |= tag in ("article", "main")
            return
        if tag not in _INLINE:
            self._end_block()
        if tag in _VOID:
            return
        if tag in _CHROME or self._is_chrome(tag, dict(attrs)):
            self.skipped, self.depth = tag, 1
            self._end_block()
        elif tag in ("article", "main"):
            self.article += 1
            self.marked = True

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if not self.skipped and tag not in _INLINE:
            self._end_block()

    def _is_chrome(self, tag: str, attrs: dict[str, str | None]) -> bool:
        if (attrs.get("role") or "").lower() in _CHROME_ROLES:
            return True
        if not self.by_name or tag not in _BOXES:
            return False
        names = [set(re.findall("[a-z]+", name)) for name in (attrs.get("class") or "").lower().split()]
        own = set(re.findall("[a-z]+", (attrs.get("id") or "").lower()))
        if not self.article or own & (_NO_HEADINGS | _PART_WORDS):
            names.append(own)
        return any(words <= _CHROME_WORDS | _PART_WORDS and words & _CHROME_WORDS for words in names)

    def handle_endtag(self, tag: str) -> None:
        if self.skipped:
            self.depth -= tag == self.skipped
            if not self.depth:
                self.skipped = ""
            return
        if tag not in _INLINE:
            self._end_block()
        if tag in ("article", "main") and self.article:
            self.article -= 1

    def handle_data(self, data: str) -> None:
        if not self.skipped:
            self.blocks[-1].append(data)
            if self.article:
                self.main[-1].append(data)

    def _end_block(self) -> None:
        for blocks in (self.blocks, self.main):
            if blocks[-1]:
                blocks.append([])


def _joined(blocks: list[list[str]]) -> str:
    return " ".join(" ".join("".join(parts).split()) for parts in blocks if "".join(parts).strip())


def read_page(html: str) -> tuple[str, bool]:
    """The text of a page's article and true, or all text that may be main text and false."""
    page = _Page()
    page.feed(html)
    page.close()
    if page.hidden and not page.marked:  # so a name was misleading
        page = _Page(by_name=False)
        page.feed(html)
        page.close()
    return (_joined(page.main), True) if page.marked else (_joined(page.blocks), False)


def repeated_words(streams: list[list[str]], length: int = REPEATED_WORDS, names: np.ndarray | None = None) -> list[np.ndarray]:
    """For each stream, which words lie in a run of `length` words that another stream has too.

    `names` has rows of numbers for the streams, such as one for each address and one for
    each text. Streams that agree in one of them are the same page, fetched again.

    The suffixes of all streams are sorted by their first `length` words, doubling
    the sorted prefix each time; neighbours with equal prefixes are repeats. Longer
    repeated runs are covered by their parts.
    """
    sizes = [len(s) for s in streams]
    names = np.arange(len(streams))[None] if names is None else names
    _, rank = np.unique(np.array([w for s in streams for w in s], dtype=object).astype(str), return_inverse=True)
    left = np.concatenate([np.arange(n, 0, -1) for n in sizes]) if sum(sizes) else np.empty(0, int)
    rank = rank.astype(np.int64)
    known = 1
    while known < length:
        following = np.full(len(rank), -1)
        following[:-known] = rank[known:]
        following[left <= known] = -1  # the stream ends within the prefix
        _, rank = np.unique(rank * (len(rank) + 1) + following + 1, return_inverse=True)
        known *= 2
    order = np.argsort(rank, kind="stable")
    covered = np.zeros(len(rank) + 1, np.int64)
    if len(rank):
        starts = np.flatnonzero(np.concatenate([[True], np.diff(rank[order]) != 0]))
        ends = np.concatenate([starts[1:], [len(order)]]) - 1
        owners = np.repeat(names, sizes, axis=1)[:, order]
        # Where neither all addresses nor all texts are equal, two streams differ in both.
        shared = (np.minimum.reduceat(owners, starts, axis=1) != np.maximum.reduceat(owners, starts, axis=1)).all(axis=0)
        found = order[np.repeat(shared, ends - starts + 1)]
        found = found[left[found] >= length]
        np.add.at(covered, found, 1)
        np.add.at(covered, found + length, -1)
    return np.split(np.cumsum(covered)[:-1] > 0, np.cumsum(sizes)[:-1])


def _drop_repeats(pages: pa.Table) -> pa.Table:
    texts = [t.split() for t in pages.column("text").to_pylist()]
    names = np.stack([pages.column(c).combine_chunks().dictionary_encode().indices.to_numpy(zero_copy_only=False) for c in ("address", "text")])
    masks = repeated_words(texts, REPEATED_WORDS, names)
    kept = [" ".join(w for w, again in zip(words, mask) if not again) for words, mask in zip(texts, masks)]
    return pa.table({"page": pages.column("page"), "url": pages.column("url"), "text": pa.array(kept, pa.string())})


def _drop_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take the runs that begin at the words `starts` out of each text."""
    for batch in batches:
        kept = []
        for text, starts in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
            words = text.split()
            again = np.zeros(len(words), bool)
            for start in starts or ():
                again[start:start + REPEATED_WORDS] = True
            kept.append(" ".join(w for w, a in zip(words, again) if not a))
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(kept, pa.string())], ["page", "url", "text"])


def drop_repeats_of_large_hosts(pages: DataFrame) -> DataFrame:
    """Remove runs that several pages of a host have, wherever those pages lie.

    Takes `page`, `url`, `text`, `host` and `address`, and returns the first three.
    """
    pages = pages.withColumn("row", F.monotonically_increasing_id()).checkpoint()
    words = F.split("text", " ")
    hashes = F.when(F.size("words") >= REPEATED_WORDS, F.transform(
        F.sequence(F.lit(1), F.size("words") - (REPEATED_WORDS - 1)),
        lambda i: F.xxhash64("host", *[F.element_at("words", i + k) for k in range(REPEATED_WORDS)])))
    names = [F.xxhash64(c).alias(c) for c in ("address", "text")]
    runs = pages.select("row", *names, "host", words.alias("words")).select("row", "address", "text", hashes.alias("runs"))
    several = [F.min(c) != F.max(c) for c in ("address", "text")]  # as in repeated_words
    repeated = (runs.select("address", "text", F.explode(F.array_distinct("runs")).alias("run")).groupBy("run")
                .agg((several[0] & several[1]).alias("several")).where("several").select("run").checkpoint())
    # A page has at most as many starts as words.
    starts = (runs.select("row", F.posexplode("runs").alias("start", "run"))
              .join(sent_if_small(repeated, BROADCAST_RUNS), "run", "left_semi")
              .groupBy("row").agg(F.collect_list("start").alias("starts")))
    return pages.join(starts, "row", "left").select("page", "url", "text", "starts").mapInArrow(
        _drop_runs, "page long, url string, text string")


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Extract the main text of every page from its whole HTML.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and
    comments are left out. Character references are decoded, white space within a
    block becomes one space, and blocks are joined by one space. Returns `page_id`,
    `url`, `text` (empty if there is none, also for null HTML) and `n_chars`, a row per
    row of `pages`. Rows of one address or with equal texts are one page fetched
    again, and keep what they share. Pages without an address are those of one host.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [read_page(x.as_py() or "") for x in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.bool_())],
                ["page", "url", "text", "marked"])

    read_pages = pages.select(F.col(id_col).cast("long"), F.col(url_col).cast("string"), F.col(html_col).cast("string")).mapInArrow(
        read, "page long, url string, text string, marked boolean").checkpoint()
    loose = read_pages.where("not marked").withColumn("host", F.lower(F.regexp_extract(
        F.coalesce("url", F.lit("")), "^[a-z+]+://([^/?#]*)", 1))).withColumn("address", F.coalesce("url", "text"))
    large = loose.groupBy("host").agg(F.count("page").alias("pages"), F.sum(F.length("text")).alias("chars")).where(
        (F.col("pages") > PAGES_TOGETHER) | (F.col("chars") > CHARS_TOGETHER)).select("host").checkpoint()
    cleaned = loose.join(large, "host", "left_anti").groupBy("host").applyInArrow(
        _drop_repeats, "page long, url string, text string")
    if not large.isEmpty():
        cleaned = cleaned.union(drop_repeats_of_large_hosts(
            loose.join(sent_if_small(large, BROADCAST_RUNS), "host", "left_semi").select("page", "url", "text", "host", "address")))
    return (read_pages.where("marked").select("page", "url", "text").union(cleaned)
            .select(F.col("page").alias("page_id"), "url", "text", F.length("text").cast("long").alias("n_chars")))
