"""The main text of web pages, told apart by what a site's pages have in common.

The pages of a host are laid over each other in one tree of branches, a branch
being a container element with its classes and its place in the page.  Menus,
notices and the like look and read alike from page to page; the article does
not.  The entropy of a branch's texts and of its make-up over all pages of the host
measures this.  What an element is for counts too where the markup says so, which
also settles hosts with few pages.  Branches of low importance are then cut out of
every page.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walletguard.llm.staging import staged
from walletguard.llm.url_rules import host_and_path

#: Below this importance a branch goes.
LEAST_IMPORTANCE = 0.5
#: The part of a branch's entropy that is due to its texts; the rest is due to its make-up.
TEXT_PART = 0.9
#: The part of the importance that the markup decides where it names an element's purpose.
PURPOSE_PART = 0.6
#: Pages on which entropy counts half; it counts more the more pages have the branch.
EVEN_PAGES = 3

#: Beyond this many characters the outer part of a branch's name is given by its hash.
LONGEST_BRANCH = 300

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s<>/]*+)((?:[^<>"']|"[^"]*+"|'[^']*+')*+)>|<[!?/][^<>]*+>""", re.S)
ATTRIBUTE = re.compile(r"""\b(?:class|id)\s*+=\s*+("[^"]*+"|'[^']*+'|[^\s"'>]++)""", re.I)
#: Elements without main text: those that hold no markup and last until their end tag, and those that hold elements.
RAW_TEXT, NOT_SHOWN = {"script", "style", "title", "textarea", "iframe"}, {"noscript", "template", "svg", "select", "button", "object"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
CONTAINERS = {"html", "body", "main", "article", "section", "div", "nav", "header", "footer", "aside", "form", "dialog", "menu", "ul", "ol", "dl", "table", "figure", "details", "fieldset"}
BLOCKS = CONTAINERS | {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "tr", "td", "th", "caption", "figcaption", "blockquote", "pre", "address", "hr", "summary", "legend", "center"}
SIDE_TAGS = {"nav", "header", "footer", "aside", "form", "dialog", "menu"}
#: Words in classes and ids that name what stands beside an article.
SIDE_WORDS = {
    "ad", "ads", "advert", "advertisement", "adverts", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent", "cookie", "cookies",
    "disqus", "footer", "header", "login", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo", "related",
    "replies", "search", "share", "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget",
}
#: Those of them whose texts are the same on every page where they do stand beside the article.
REPEATED_WORDS = {"banner", "consent", "cookie", "cookies", "footer", "header", "login", "masthead", "menu", "modal", "newsletter", "notice", "popup", "search", "signup", "subscribe", "toolbar", "widget"}
#: Classes such as has-sidebar tell what else is on the page, not what the element is.
OTHER_PARTS = re.compile(r"(?<![^\s])(?:(?:has|with|without|no)[-_]\S+|comments?[-_](?:status[-_])?(?:open|closed)(?![^\s]))")
COMMENT_WORDS = {"comment", "comments", "disqus", "reply", "replies"}
#: Tags and words of what stays beside the article however long it is.
FIRM_TAGS, FIRM_WORDS = {"nav", "footer", "aside", "menu"}, {"breadcrumb", "breadcrumbs", "footer", "menu", "nav", "navbar", "navigation"}


class Page:
    """The containers of a page and its blocks of text.

    `parents`, `branches` and `purposes` are by container: the one around it, its place
    in the site's tree, and 1 for an article, 0 for what stands beside one, 2 for what does
    so by its class unless its texts differ from page to page, else None.  What holds the
    main article is not beside it, and nor is what holds most of the text of a page without articles, unless it is a menu
    or a footer.  Comments are never the article, also where each is marked up as one.
    `blocks` are (container, text) in the order of the page.
    """

    def __init__(self, source: str):
        self.parents, self.branches, self.purposes = [-1], [""], [None]
        self._comments, self._firm = [False], [False]
        self.blocks: list[tuple[int, str]] = []
        self._open: list[tuple[str, int]] = []  # elements that are open, with the container that they stand in
        # Open elements of NOT_SHOWN: place in `_open`, text held before, first block, and where the first block element in it began.
        self._hidden: list[tuple[int, list[str], int, int | None]] = []
        self._held: list[str] = []
        self._here = 0
        at, end = 0, len(source)
        while at < end:
            tag = TAG.search(source, at)
            self._held.append(source[at:tag.start() if tag else end])
            if not tag:
                break
            at = tag.end()
            if name := (tag[2] or "").lower():
                if name in RAW_TEXT and not tag[1]:
                    close = re.compile(rf"</{re.escape(name)}\b[^>]*>", re.I).search(source, at)
                    at = close.end() if close else end
                elif tag[1]:
                    self._end(name)
                else:
                    self._start(name, tag[3])
        self._break()
        self._close(0)
        self._break()
        if 0 in self.purposes or 2 in self.purposes:
            self._clear_wrappers()

    def _clear_wrappers(self) -> None:
        """Forget the purpose of containers that are named as side matter but hold the main text."""
        sizes, articles = self.sizes(), [0] * len(self.parents)
        for k in range(len(self.parents) - 1, 0, -1):
            articles[self.parents[k]] += sizes[k] if self.purposes[k] == 1 else articles[k]
        # Articles that stand in nothing named as side matter.
        free, inside = 0, [False] * len(self.parents)
        for k in range(1, len(self.parents)):
            inside[k] = inside[self.parents[k]] or self.purposes[k] is not None
            if self.purposes[k] == 1 and not inside[self.parents[k]]:
                free += sizes[k]
        for k, purpose in enumerate(self.purposes):
            if purpose in (0, 2) and not self._comments[k]:
                if articles[k] > (free and sizes[0] if self._firm[k] else free) or not articles[0] and not self._firm[k] and 2 * sizes[k] > sizes[0]:
                    self.purposes[k] = None

    def sizes(self) -> list[int]:
        """Characters in each container."""
        sizes = [0] * len(self.parents)
        for k, text in self.blocks:
            sizes[k] += len(text)
        for k in range(len(self.parents) - 1, 0, -1):
            sizes[self.parents[k]] += sizes[k]
        return sizes

    def _break(self) -> None:
        if text := " ".join(html.unescape("".join(self._held)).split()):
            self.blocks.append((self._here, text))
        self._held = []

    def _start(self, name: str, attributes: str) -> None:
        if name == "br":
            self._held.append(" ")
            return
        if name in BLOCKS:
            self._break()
            if self._hidden:
                self._hidden = [(at, held, first, len(self.blocks) if inner is None else inner) for at, held, first, inner in self._hidden]
        if name in VOID or attributes.endswith("/") and name not in BLOCKS:
            return
        if name in NOT_SHOWN:
            if name in ("button", "select"):  # these don't nest: a second one ends the first
                for at, *_ in self._hidden:
                    if self._open[at][0] == name:
                        self._break()
                        self._close(at)
                        break
            self._hidden.append((len(self._open), self._held, len(self.blocks), None))
            self._held = []
        self._open.append((name, self._here))
        if name in CONTAINERS:
            marks = " ".join(m.strip("\"'") for m in ATTRIBUTE.findall(attributes)).lower() if attributes else ""
            words = set(re.findall(r"[a-z]+", OTHER_PARTS.sub("", marks)))
            comments = self._comments[self._here] or name not in ("html", "body") and bool(words & COMMENT_WORDS)
            if name in ("html", "body"):
                purpose = None
            elif name in ("main", "article"):
                purpose = 0 if comments else 1
            else:
                side = words & SIDE_WORDS
                purpose = 0 if name in SIDE_TAGS or side - REPEATED_WORDS else 2 if side else None
            self.parents.append(self._here)
            around = self.branches[self._here]
            around = around if len(around) <= LONGEST_BRANCH else xxhash.xxh64_hexdigest(around.encode("utf-8", "replace"))
            self.branches.append(f"{around}>{name}" + "".join("." + re.sub(r"\d+", "0", m) for m in marks.split()))
            self.purposes.append(purpose)
            self._comments.append(comments)
            self._firm.append(name in FIRM_TAGS or bool(words & FIRM_WORDS))
            self._here = len(self.parents) - 1

    def _end(self, name: str) -> None:
        if name in BLOCKS:
            self._break()
        for k in range(len(self._open) - 1, -1, -1):
            if self._open[k][0] == name:
                self._close(k, name in NOT_SHOWN)
                if name in BLOCKS:
                    self._break()
                return
            if name not in BLOCKS and name not in NOT_SHOWN and self._open[k][0] in BLOCKS:
                return

    def _close(self, k: int, hidden: bool = False) -> None:
        """End the open elements from the k-th on; `hidden` if that one is of NOT_SHOWN and has an end tag.

        Without an end tag only what comes before the first block element in it is
        taken for its own.
        """
        while self._hidden and self._hidden[-1][0] >= k:
            at, held, first, inner = self._hidden.pop()
            if inner is None or hidden and at == k:
                del self.blocks[first:]
                self._held = held
                self._hidden = [(a, h, f, None if i is not None and i > first else i) for a, h, f, i in self._hidden]
            else:
                self._break()
                before = " ".join(html.unescape("".join(held)).split())
                self.blocks[first:inner] = [(self._open[at][1], before)] if before else []
            self._here = self._open[at][1]
        if k < len(self._open):
            self._here = self._open[k][1]
            del self._open[k:]

    def summaries(self) -> Iterator[tuple[str, int | None, int, int]]:
        """Of each container with text: branch, purpose, and hashes of its text and of its make-up."""
        texts = [xxhash.xxh64() for _ in self.parents]
        makes = [xxhash.xxh64() for _ in self.parents]
        seen = [False] * len(self.parents)
        for k, text in self.blocks:
            texts[k].update(text.encode("utf-8", "replace"))
            makes[k].update(b"text")
            seen[k] = True
        for k in range(len(self.parents) - 1, 0, -1):
            if seen[k]:
                around = self.parents[k]
                texts[around].update(texts[k].digest())
                makes[around].update(makes[k].digest() + self.branches[k].encode("utf-8", "replace"))
                seen[around] = True
                yield self.branches[k], self.purposes[k], signed(texts[k].intdigest()), signed(makes[k].intdigest())

    def main_text(self, unimportant: set[tuple[str, int]]) -> str:
        """The blocks outside unimportant branches.

        `unimportant` has each such branch with its purpose, -1 for none.  One that is
        only known for looking alike stays where it holds most of what the page has to say.
        """
        sizes = self.sizes()
        gone, article = [False] * len(self.parents), [False] * len(self.parents)
        for k in range(1, len(self.parents)):
            article[k] = article[self.parents[k]] or self.purposes[k] == 1
            purpose = -1 if self.purposes[k] is None else self.purposes[k]
            low = (self.branches[k], purpose) in unimportant
            gone[k] = gone[self.parents[k]] or low and (purpose >= 0 or 2 * sizes[k] <= sizes[0] and not article[k])
        return "\n".join(text for k, text in self.blocks if not gone[k])


def signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def branch_importance(pages: DataFrame) -> DataFrame:
    """The style tree of every host: host, branch, purpose, n_pages and importance from 0 to 1.

    `pages` has host and html.  The entropy of a branch is that of the distribution of
    its texts (and of its make-up) over the pages that have it, 1 where all differ and 0 where
    all are the same.
    """
    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(host, *s) for host, source in zip(batch["host"].to_pylist(), batch["html"].to_pylist(), strict=True) for s in Page(source or "").summaries()]
            names = [("host", pa.string()), ("branch", pa.string()), ("purpose", pa.int32()), ("text", pa.int64()), ("make", pa.int64())]
            yield pa.record_batch([pa.array([r[k] for r in rows], t) for k, (_, t) in enumerate(names)], names=[n for n, _ in names])

    seen = pages.select("host", "html").mapInArrow(summarise, "host string, branch string, purpose int, text bigint, make bigint")
    counts = staged(seen.groupBy("host", "branch", "purpose", "text", "make").count(), "branch-counts")

    def entropy(what: str) -> DataFrame:
        each = counts.groupBy("host", "branch", "purpose", what).agg(F.sum("count").alias("c"))
        return each.groupBy("host", "branch", "purpose").agg(F.sum("c").alias("n_pages"), F.sum(F.col("c") * F.log("c")).alias("s")).select(
            "host", "branch", F.coalesce("purpose", F.lit(-1)).alias("purpose"), "n_pages",
            F.when(F.col("n_pages") < 2, 1.0).otherwise(1 - F.col("s") / F.col("n_pages") / F.log(F.greatest("n_pages", F.lit(2)))).alias(what))

    both = entropy("text").join(entropy("make").drop("n_pages"), ["host", "branch", "purpose"])
    spread = TEXT_PART * F.col("text") + (1 - TEXT_PART) * F.col("make")
    weight = F.col("n_pages") / (F.col("n_pages") + EVEN_PAGES)
    importance = F.when(F.col("purpose") == 2, weight * spread).when(F.col("purpose") >= 0, PURPOSE_PART * F.col("purpose") + (1 - PURPOSE_PART) * spread).otherwise(1 - weight * (1 - spread))
    return both.select("host", "branch", "purpose", "n_pages", importance.alias("importance"))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The main text of every page: page_id, url, text and n_chars (code points).

    `pages` has page_id, url and html.  Character references are decoded, white space within
    a block becomes one space, and blocks are joined by line feeds in page order.  A page without
    main text, or with null html, has an empty text.  Pages without a host share one tree.
    """
    named = pages.select("page_id", "url", "html", host_and_path(F.col("url"))[0].alias("host"))
    named = named.withColumn("host", F.coalesce("host", F.lit("")))
    low = branch_importance(named).where(F.col("importance") < LEAST_IMPORTANCE)
    low = staged(low.groupBy("host").agg(F.collect_list(F.struct("branch", "purpose")).alias("low")), "unimportant-branches")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [Page(source or "").main_text({(b["branch"], b["purpose"]) for b in low or []})
                     for source, low in zip(batch["html"].to_pylist(), batch["low"].to_pylist(), strict=True)]
            yield pa.record_batch({"page_id": batch["page_id"], "url": batch["url"], "text": pa.array(texts, pa.string())})

    kind = dict(pages.dtypes)["page_id"]
    return named.join(low, "host", "left").select("page_id", "url", "html", "low").mapInArrow(
        extract, f"page_id {kind}, url string, text string").withColumn("n_chars", F.length("text").cast("bigint"))
