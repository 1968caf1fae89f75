"""Main text of web pages, by wrappers inferred from the pages of each host.

A page is read as a stream of text blocks, each in a slot: the chain of structural elements around
it. Texts that most pages of a host share stand for themselves. The streams of one host are aligned
into a wrapper, a regular expression without alternatives: slots and shared texts in order, some
optional, some repeated. Each block of a page is matched with a position of its host's wrapper, and
what that position holds on the different pages of the host decides whether it is article text.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from difflib import SequenceMatcher
from functools import lru_cache
from hashlib import blake2b
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petrel.llm.arrow import slices
from petrel.llm.storage import stored
from petrel.sources.tables import read_table

#: What follows a tag's name. A tag that never ends goes no further than the next one, so that broken
#: pages take no longer than others.
ATTRIBUTES = r"""(?:"[^"]*"|'[^']*'|[^'"<>]+)*+"""
TOKEN = re.compile(
    rf"<!--.*?(?:-->|$)|<(script|style|template|noscript|textarea|title)\b{ATTRIBUTES}>.*?(?:</\1\s*>|$)"
    rf"|<(/?)([a-zA-Z][a-zA-Z0-9]*)({ATTRIBUTES})>|<[!?/][^<>]*>", re.S | re.I)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

#: Elements that run inside a line of text.
INLINE = set("a abbr b bdi bdo cite code data dfn em font i kbd label mark q s samp small span "
             "strike strong sub sup time tt u var wbr".split())
#: Elements that make up slots.
STRUCTURE = set("article aside body button dialog div dl fieldset figure footer form head header "
                "iframe li main menu nav ol section select svg table ul".split())
BOILERPLATE = set("aside button dialog footer head header iframe menu nav select svg".split())
#: Words in a class, id or role that mark boilerplate.
MARKS = set("ad ads advert advertisement advertisements adverts alert banner breadcrumb breadcrumbs "
            "comment comments consent cookie cookies disqus footer form gdpr header masthead menu "
            "modal nav navbar navigation newsletter notice notification pager pagination popup promo "
            "related replies reply share sharing sidebar social sponsor sponsored subscribe toolbar "
            "widget".split())
#: Marks that are also topics: next to another word, as in "related-work", they count only if that word is
#: one for parts of a page, as in "related-posts".
TOPICS = set("alert banner notice notification related share sharing social sponsor widget".split())
PARTS = set("area article articles bar block body bottom box button buttons container content footer grid group "
            "header icon icons inner item items left link links list media module news pages panel posts right "
            "row section stories tags text title top videos wrapper".split())
ARTICLE = {"article", "main"}
#: Different pages that must share a text, besides being most of their host's, to make it constant.
SHARED_PAGES = 3
#: Different pages after which a position that always holds the same text counts as constant.
CONSTANT_PAGES = 10
#: Share of its pages' text from which an element is no boilerplate, whatever its marks say.
MOST = 0.8


@dataclass
class Block:
    slot: str
    text: str
    linked: int

    @property
    def token(self) -> str:
        """The block's slot, with a mark if most of its text is in links."""
        return (self.slot or "-") + "~" * (self.linked * 2 > len(self.text))

    @property
    def print(self) -> int:
        data = f"{self.token} {self.text}".encode("utf-8", "replace")
        return int.from_bytes(blake2b(data, digest_size=8).digest(), signed=True)


def element(name: str, attributes: str) -> str:
    """An element's name in slots, with the word that marks it as boilerplate, if any.

    Classes of the body describe the layout of the page. A form is marked by its name, because some pages
    have all of their content in one.
    """
    if name == "body":
        return name
    for values in NAMES.findall(attributes):
        for label in "".join(values).lower().split():
            words = [w for w in re.split("[^a-z]+", label) if w]
            for word in words:
                if word in MARKS and (word not in TOPICS or MARKS.union(PARTS).issuperset(words)):
                    return f"{name}.{word}"
    return "form.form" if name == "form" else name


def blocks(html: str) -> Iterator[Block]:
    """The blocks of text in page order, white space reduced to single spaces."""
    open_elements: list[tuple[str, str]] = []
    parts: list[str] = []
    linked = at = 0
    in_link = False

    def block() -> Block | None:
        text = " ".join(unescape("".join(parts)).split())
        return Block("/".join(x for _, x in open_elements), text, linked) if text else None

    for m in TOKEN.finditer(html):
        parts.append(html[at:m.start()])
        if in_link:
            linked += m.start() - at
        at = m.end()
        name = (m[3] or "").lower()
        if name == "a":
            in_link = not m[2]
        if not name or name in INLINE:
            continue
        if found := block():
            yield found
        parts, linked = [], 0
        if name in STRUCTURE and not m[2]:
            open_elements.append((name, element(name, m[4])))
        elif m[2] and any(name == x for x, _ in open_elements):
            while open_elements.pop()[0] != name:
                pass
    parts.append(html[at:])
    if found := block():
        yield found


def marked_elements(slot: str) -> list[str]:
    """The slots of all marked elements around a block."""
    parts = slot.split("/")
    return ["/".join(parts[:i + 1]) for i, part in enumerate(parts) if "." in part]


def is_boilerplate(slot: str, unmarked: frozenset[str] = frozenset()) -> bool:
    """Whether an element of the slot is, by its name or marks, not part of an article.

    A header inside the article holds its title and counts as part of it. Marks of the elements
    in ``unmarked`` do not count.
    """
    inside = False
    for part in slot.split("/"):
        name = part.partition(".")[0]
        if name in BOILERPLATE and not (inside and name == "header"):
            return True
        inside |= name in ARTICLE
    return not unmarked.issuperset(marked_elements(slot))


def in_article(slot: str) -> bool:
    return any(part.partition(".")[0] in ARTICLE for part in slot.split("/"))


def fold(wrapper: list[str]) -> tuple[list[str], list[list[int]]]:
    """The folded wrapper, and for each of its items the places of those that it stands for."""
    bare = [item.strip("?+") for item in wrapper]
    places = [[i] for i in range(len(wrapper))]
    size = 1
    while size <= min(8, len(bare) // 2):
        at = 0
        while at + 2 * size <= len(bare):
            if bare[at:at + size] == bare[at + size:at + 2 * size]:
                group = [("?" if a[0] == b[0] == "?" else "") + name + "+" for name, a, b in
                         zip(bare[at:at + size], wrapper[at:at + size], wrapper[at + size:])]
                wrapper = wrapper[:at] + group + wrapper[at + 2 * size:]
                for i in range(at, at + size):
                    places[i] += places[i + size]
                del places[at + size:at + 2 * size], bare[at:at + size]
            else:
                at += 1
        size += 1
    return wrapper, places


def folded(wrapper: list[str]) -> list[str]:
    """The wrapper with groups of slots that follow themselves made into repeated ones.

    Slots end in ``+`` if repeated and start with ``?`` if optional.
    """
    return fold(wrapper)[0]


def aligned(one: list[str], other: list[str]) -> list[str]:
    """A wrapper for all pages of both: slots that only one of them has become optional."""
    a, b = ([item.strip("?+") for item in w] for w in (one, other))
    merged: list[str] = []
    for what, i, j, k, m in SequenceMatcher(None, a, b, autojunk=False).get_opcodes():
        if what == "equal":
            for x, y, name in zip(one[i:j], other[k:m], a[i:j]):
                merged.append("?" * ("?" in (x[0], y[0])) + name + "+" * ("+" in (x[-1], y[-1])))
        else:
            merged += ["?" + item.lstrip("?") for item in one[i:j] + other[k:m]]
    return folded(merged)


def infer_wrapper(table: pa.Table) -> pa.Table:
    """One wrapper for all rows of a group."""
    wrapper: list[str] | None = None
    for text in sorted(table.column("wrapper").to_pylist()):
        page = text.split(" ") if text else []
        wrapper = page if wrapper is None else aligned(wrapper, page)
    return pa.table({"host": table.column("host").slice(0, 1),
                     "wrapper": pa.array([" ".join(wrapper or [])])})


def stream(tokens: list[str], prints: list[int], shared: frozenset[int]) -> list[str]:
    """A page as items of a wrapper before folding: shared texts by their prints, others by slot."""
    return [f"{t}={p}" if p in shared else t for t, p in zip(tokens, prints)]


@lru_cache(maxsize=64)
def numbers(text: str) -> frozenset[int]:
    return frozenset(map(int, text.split()))


@lru_cache(maxsize=64)
def wrapper_matcher(wrapper: str) -> tuple[SequenceMatcher, dict[str, list[int]]]:
    names = [item.strip("?+") for item in wrapper.split(" ")]
    found: dict[str, list[int]] = defaultdict(list)
    for i, name in enumerate(names):
        found[name].append(i)
    return SequenceMatcher(None, (), names, autojunk=False), found


@lru_cache(maxsize=4096)
def positions(page: tuple[str, ...], wrapper: str) -> list[int]:
    """The wrapper's position of every item of a page's stream.

    Items that the alignment leaves over go to the next position of the same slot or text; the
    wrapper has one, as it was made from this stream too.
    """
    items, places = fold(list(page))
    names = [item.strip("?+") for item in items]
    matcher, found = wrapper_matcher(wrapper)
    matcher.set_seq1(names)
    match = {i + k: j + k for i, j, n in matcher.get_matching_blocks() for k in range(n)}
    result, last = [0] * len(page), 0
    for i, name in enumerate(names):
        last = match[i] if i in match else min(found[name], key=lambda j: abs(j - last))
        for place in places[i]:
            result[place] = last
    return result


def article_positions(table: pa.Table) -> pa.Table:
    """The positions of one host's wrapper that hold article text.

    An element whose marks speak against it is believed only if other elements hold a fair share
    of the changing text on its pages. Outside article elements, positions with constant text or
    links are left out. Where pages share more text than they differ in, they are versions of one
    article, and constant text stays.
    """
    rows = table.to_pylist()
    unmarked = frozenset(r["slot"] for r in rows if r["position"] < 0 and r["chars"] >= MOST * r["among"])
    rows = [r for r in rows if r["position"] >= 0 and not is_boilerplate(r["slot"], unmarked)]
    kept = [r["position"] for r in rows if in_article(r["slot"])]
    rows = [r for r in rows if not in_article(r["slot"]) and not r["links"]]
    constant = [r for r in rows if r["shared"] or r["same"] and r["pages"] >= CONSTANT_PAGES]
    changing = [r for r in rows if r not in constant]
    kept += [r["position"] for r in changing]
    if sum(r["chars"] for r in constant) > sum(r["chars"] for r in changing):
        kept += [r["position"] for r in constant]
    return pa.table({"host": table.column("host").slice(0, 1),
                     "kept": pa.array([" ".join(map(str, sorted(kept)))])})


def host_wrappers(pages: DataFrame) -> DataFrame:
    """The wrapper of each host, the prints of its shared texts and its positions of article text.

    ``pages`` has the columns host and html. Pages with the same blocks count once. They are reduced
    to distinct streams, and a host with very many of them is merged in two steps.
    """
    def outline(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            found = [list(blocks(html or "")) for html in batch.column("html").to_pylist()]
            prints = [[b.print for b in page] for page in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column("host"),
                 pa.array([blake2b(repr(p).encode(), digest_size=16).digest() for p in prints], pa.binary()),
                 pa.array([" ".join(b.token for b in page) for page in found], pa.string()),
                 pa.array(prints, pa.list_(pa.int64())),
                 pa.array([[len(b.text) for b in page] for page in found], pa.list_(pa.int64()))],
                ["host", "page", "tokens", "prints", "chars"])

    def streams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wrappers = [" ".join(folded(stream(r["tokens"].split(), r["prints"], numbers(r["shared"]))))
                        for r in batch.to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("host"), pa.array(wrappers, pa.string())],
                                             ["host", "wrapper"])

    def contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for r in batch.to_pylist():
                tokens, shared = r["tokens"].split(), numbers(r["shared"])
                at = positions(tuple(stream(tokens, r["prints"], shared)), r["wrapper"])
                under: dict[str, int] = defaultdict(int)
                among = [0, 0]
                for i, token, p, n in zip(at, tokens, r["prints"], r["chars"]):
                    slot, links = token.rstrip("~"), token[-1] == "~"
                    rows.append((r["host"], i, slot, links, p in shared, p, n, 0))
                    if not links and p not in shared and not is_boilerplate(
                            slot, frozenset(marked_elements(slot))):
                        among[in_article(slot)] += n
                        for outer in marked_elements(slot):
                            under[outer, in_article(slot)] += n
                rows += [(r["host"], -1 - inside, outer, False, False, 0, n, among[inside])
                         for (outer, inside), n in under.items()]
            yield pa.RecordBatch.from_pylist([dict(zip(content.names, row)) for row in rows], content)

    content = pa.schema([("host", pa.string()), ("position", pa.int64()), ("slot", pa.string()),
                         ("links", pa.bool_()), ("shared", pa.bool_()), ("print", pa.int64()),
                         ("chars", pa.int64()), ("among", pa.int64())])
    seen = stored(pages.mapInArrow(
        outline, "host string, page binary, tokens string, prints array<bigint>, chars array<bigint>")
        .dropDuplicates(["host", "page"]), "outlines")
    hosts = seen.groupBy("host").agg(F.count("*").alias("pages"))
    shared = seen.select("host", F.explode(F.array_distinct("prints")).alias("print")).groupBy(
        "host", "print").agg(F.count("*").alias("n")).where(F.col("n") >= SHARED_PAGES).join(
        hosts, "host").where(F.col("n") * 2 > F.col("pages")).groupBy("host").agg(
        F.array_join(F.sort_array(F.collect_list("print")), " ").alias("shared"))
    shared = stored(hosts.join(shared, "host", "left").select(
        "host", F.coalesce("shared", F.lit("")).alias("shared")), "shared-texts")
    parts = seen.join(shared, "host").select("host", "tokens", "prints", "shared").mapInArrow(
        streams, "host string, wrapper string").distinct().groupBy(
        "host", F.pmod(F.xxhash64("wrapper"), F.lit(64)).alias("part"))
    wrappers = stored(parts.applyInArrow(infer_wrapper, "host string, wrapper string").groupBy(
        "host").applyInArrow(infer_wrapper, "host string, wrapper string").join(shared, "host"), "wrappers")
    kept = seen.drop("page").join(wrappers, "host").mapInArrow(
        contents, "host string, position bigint, slot string, links boolean, shared boolean, "
                  "print bigint, chars bigint, among bigint").groupBy(
        "host", "position", "slot", "links", "shared").agg(
        F.count("*").alias("pages"), (F.min("print") == F.max("print")).alias("same"),
        F.sum("chars").alias("chars"), F.sum("among").alias("among")).groupBy("host").applyInArrow(
        article_positions, "host string, kept string")
    return wrappers.join(kept, "host", "left")


def article_text(html: str, wrapper: str, shared: str, kept: str) -> str:
    """The blocks in positions of article text, one per line; only those in article elements, if any."""
    page = list(blocks(html))
    if not page:
        return ""
    items = stream([b.token for b in page], [b.print for b in page], numbers(shared))
    text = [b for b, at in zip(page, positions(tuple(items), wrapper)) if at in numbers(kept)]
    return "\n".join(b.text for b in [b for b in text if in_article(b.slot)] or text)


def extract_articles(pages: DataFrame) -> DataFrame:
    """Main text of every page.

    ``pages`` has the columns page_id, url and html; others are not read. Returns page_id, url,
    ``text`` (blocks in page order joined by a line feed; empty if there is none) and ``n_chars``.
    One row per input row. A null html is empty; pages with a null url count as one host.
    """
    rows = pages.select("page_id", "url", "html", F.coalesce(F.lower(F.regexp_extract(
        "url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)), F.lit("")).alias("host"))
    wrappers = stored(host_wrappers(rows.select("host", "html")), "article-positions")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            texts = [article_text(r["html"] or "", r["wrapper"], r["shared"], r["kept"] or "")
                     for r in batch.select(["html", "wrapper", "shared", "kept"]).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                 pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    kind = rows.schema["page_id"].dataType.simpleString()
    return rows.join(wrappers, "host", "left").select(
        "page_id", "url", "html", "wrapper", "shared", "kept").mapInArrow(
        extract, f"page_id {kind}, url string, text string, n_chars bigint")


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of all web pages."""
    return extract_articles(read_table(spark, data_dir, "pages"))
