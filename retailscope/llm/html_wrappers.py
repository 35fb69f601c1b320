"""Main text of web pages through wrappers inferred per host.

A page is a stream of text slots, each named by the elements around it. A slot
whose text is the same on nearly all pages of a host is named by that text too.
The streams of a host's pages are aligned one after another: slots that repeat
fold into repeated groups, and slots that some pages lack become optional. The
result is a union-free regular expression, the host's wrapper. Its slots with a
fixed text are the template; the others tell the region that holds most of their
text. That region is the article, without the template's texts at its two ends.
"""

from __future__ import annotations

import html
import math
import re
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import lru_cache
from hashlib import blake2b
from itertools import groupby

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType, LongType, StringType, StructField, StructType)

from retailscope.llm.storage import stored

#: Raw elements with their content, comments, and tags; an unclosed comment runs to the end.
MARKUP = re.compile(
    r"<(script|style|noscript|template|svg|iframe|textarea|head)\b.*?</\1\s*>|<!--.*?(?:-->|\Z)|<[!?][^>]*>"
    r"""|<(/?)([a-zA-Z][a-zA-Z0-9-]*)((?:[^<>"']|"[^"]*"|'[^']*')*)>""", re.DOTALL | re.IGNORECASE)
NAMED = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "br", "cite", "code", "del", "em", "font", "i", "img", "ins", "kbd", "mark", "q", "s",
          "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "label", "td", "th"}
OUTSIDE = {"nav", "footer", "aside", "form", "button", "select", "dialog", "menu"}
ARTICLE = {"article", "main"}
#: Names of menus, adverts and the like; "has-sidebar" or "no-comments" describe a layout instead.
OUTSIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?<!no[_-])(?<!has[_-])(?<!with[_-])(?<!without[_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|side-?bar|menu|nav\w*|foot\w*|masthead|cookies?|consent"
    r"|notice|alert|comments?|disqus|share|social|related|recommended|subscribe|newsletter|breadcrumbs?|widget|popup"
    r"|modal|login|search)(?:$|[\s_-])", re.IGNORECASE)
#: Words that say no more than where an element is or that it holds something. Inside an article, a
#: class marks a menu or the like only if it has no other words: "share-buttons" does, "social-history" doesn't.
PLAIN_WORDS = re.compile(
    r"area|article|bar|block|blog|body|bottom|box|button|container|content|entry|form|group|header|inline|inner|item|left"
    r"|link|list|main|outer|page|panel|post|primary|right|secondary|section|site|slot|text|top|unit|wrap|wrapper", re.IGNORECASE)
HEADING = re.compile(r"h[1-6]", re.IGNORECASE)


#: A text belongs to the template if this share of a host's pages has it, and at least so many pages.
TEMPLATE_SHARE = 0.9
TEMPLATE_PAGES = 3
#: A host's pages that share more of their text than this are versions of one page, and have no template.
MOST_TEMPLATE = 0.75

#: Streams that are aligned in one group.
GROUP = 64


def wholly_outside(name: str) -> bool:
    """Whether one class or id says menu, advert or the like, and nothing else."""
    words = [word for word in re.split(r"[_-]+", name) if word and not PLAIN_WORDS.fullmatch(word.removesuffix("s"))]
    return bool(words and OUTSIDE_NAMES.search(name)) and all(map(OUTSIDE_NAMES.search, words))


@lru_cache(maxsize=10_000)
def described(attributes: str) -> tuple[str, bool, bool]:
    """An element's classes, as they are in slots, and whether a name marks a menu, advert or the like.

    The first mark holds outside articles, the second inside them. Ids are left
    out and digits are equal, as both may differ from page to page.
    """
    names = [(key.lower(), a or b or c) for key, a, b, c in NAMED.findall(attributes)]
    classes = " ".join(name for key, name in names if key == "class").split()
    label = "".join("." + re.sub(r"[^\w-]+", "_", re.sub(r"\d+", "0", name)) for name in classes)
    return (label, any(OUTSIDE_NAMES.search(name) for _, name in names),
            any(wholly_outside(word) for _, name in names for word in name.split()))


def text_slots(page: str) -> Iterator[tuple[str, str]]:
    """The page's blocks of text in order, each with its slot: the path of its elements.

    A path that starts with "-" lies in a menu, footer, form, advert or the like.
    Elements that only their name puts there end in "!", and an article inside
    them counts as one, unless it is part of another article.
    """
    stack: list[tuple[str, str, bool, bool]] = []  # tag, path, outside by an element, outside by a name
    parts: list[str] = []
    path, at = "", 0

    def block() -> Iterator[tuple[str, str]]:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            yield path, text

    for found in MARKUP.finditer(page):
        if found.start() > at:
            parts.append(page[at:found.start()])
        at = found.end()
        closing, tag, attributes = found.group(2, 3, 4)
        if tag is None:
            continue
        tag = tag.lower()
        if tag in INLINE:
            if tag in ("br", "td", "th"):
                parts.append(" ")
            continue
        yield from block()
        if tag in VOID:
            continue
        if closing:
            if any(tag == element[0] for element in stack):
                while stack.pop()[0] != tag:
                    pass
        else:
            if stack and stack[-1][0] == "p":
                stack.pop()
            _, above, by_element, by_name = stack[-1] if stack else ("", "", False, False)
            around = {element[0] for element in stack} if attributes or tag in ARTICLE or tag == "header" else set()
            if tag in ARTICLE or tag in ("html", "body"):
                label = tag
                by_name = by_name and (tag not in ARTICLE or "article" in around)
            else:
                classes, *marks = described(attributes) if attributes else ("", False, False)
                named = marks[bool(around & ARTICLE)]
                label = tag + classes + "!" * named
                by_element = by_element or tag in OUTSIDE or (tag == "header" and not around & ARTICLE)
                by_name = by_name or named
            stack.append((tag, f"{above}/{label}" if above else label, by_element, by_name))
        path = "-" * (stack[-1][2] or stack[-1][3]) + stack[-1][1] if stack else ""
    parts.append(page[at:])
    yield from block()


def folded(slots: list[str], longest: int = 6) -> list[str]:
    """A stream with runs of equal groups, of up to longest slots, folded into (group)+."""
    for size in range(1, longest + 1):
        result, at = [], 0
        while at < len(slots):
            group, end = slots[at:at + size], at + size
            while slots[end:end + size] == group:
                end += size
            if end > at + size:
                result.append(f"({' '.join(group)})+")
                at = end
            else:
                result.append(slots[at])
                at += 1
        slots = result
    return slots


def parsed(item: str) -> tuple[str, bool, bool]:
    """An item's group, and whether it may repeat and be absent."""
    group = item.rstrip("+?*")
    mark = item[len(group):]
    return group[1:-1] if mark else group, mark in ("+", "*"), mark in ("?", "*")


def condensed(items: list[tuple[str, bool, bool]]) -> list[tuple[str, bool, bool]]:
    """A wrapper in which slots that pages have in varying order and number appear once.

    Equal neighbours become one repeated group. A run of optional items that
    names a slot twice becomes a repeated group of its slots, each optional, so a
    wrapper grows with the slots of a host and not with its pages.
    """
    merged: list[tuple[str, bool, bool]] = []
    for group, repeats, optional in items:
        if merged and merged[-1][0] == group:
            optional = optional and merged.pop()[2]
            repeats = True
        merged.append((group, repeats, optional))
    result: list[tuple[str, bool, bool]] = []
    for optional, run in groupby(merged, key=lambda item: item[2]):
        run = list(run)
        slots = [slot for group, _, _ in run for slot in re.findall(r"[^\s()?+*]+", group)]
        distinct = dict.fromkeys(slots)
        if optional and len(run) > 1 and len(distinct) < len(slots):
            run = [(" ".join(f"({slot})?" for slot in distinct), True, True)]
        result += run
    return result


def aligned(wrapper: list[str], stream: list[str]) -> list[str]:
    """A wrapper of this form that accepts what either of the two accepts."""
    a, b = [list(map(parsed, items)) for items in (wrapper, stream)]
    result: list[tuple[str, bool, bool]] = []
    matcher = SequenceMatcher(None, [x[0] for x in a], [x[0] for x in b], autojunk=False)
    for kind, a1, a2, b1, b2 in matcher.get_opcodes():
        if kind == "equal":
            result += [(x[0], x[1] or y[1], x[2] or y[2]) for x, y in zip(a[a1:a2], b[b1:b2])]
        else:
            result += [(group, repeats, True) for group, repeats, _ in a[a1:a2] + b[b1:b2]]
    marks = {(False, False): "", (True, False): "+", (False, True): "?", (True, True): "*"}
    return [f"({g}){marks[r, o]}" if r or o else g for g, r, o in condensed(result)]


def align_all(streams: pd.DataFrame) -> pd.DataFrame:
    """One wrapper for all the distinct streams of a group."""
    ordered = sorted(map(list, streams["stream"]), key=lambda s: (-len(s), s))
    wrapper = ordered[0]
    for stream in ordered[1:]:
        wrapper = aligned(wrapper, stream)
    return pd.DataFrame({"host": [streams["host"].iloc[0]], "stream": [wrapper]})


def text_key(slot: str, text: str) -> int:
    """A 64-bit hash of a text and its slot."""
    return int.from_bytes(blake2b(f"{slot}\n{text}".encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


BLOCKS = StructType([
    StructField("slots", ArrayType(StringType())), StructField("keys", ArrayType(LongType())),
    StructField("sizes", ArrayType(LongType()))])


@F.arrow_udf(BLOCKS)
def page_blocks(pages: pa.Array) -> pa.Array:
    """Slot, key and characters of each block of text outside menus and the like."""
    slots, keys, sizes = [], [], []
    for page in pages.to_pylist():
        blocks = [(slot, text) for slot, text in text_slots(page or "") if not slot.startswith("-")]
        slots.append([slot for slot, _ in blocks])
        keys.append([text_key(slot, text) for slot, text in blocks])
        sizes.append([len(text) for _, text in blocks])
    return pa.StructArray.from_arrays(
        [pa.array(slots, pa.list_(pa.string())), pa.array(keys, pa.list_(pa.int64())), pa.array(sizes, pa.list_(pa.int64()))],
        ["slots", "keys", "sizes"])


@F.arrow_udf(ArrayType(StringType()))
def page_stream(slots: pa.Array, keys: pa.Array, shared: pa.Array) -> pa.Array:
    """The folded slot stream of each page; texts that the host's pages share are part of their slot's name."""
    return pa.array([
        folded([f"{slot}={key}" if key in common else slot for slot, key in zip(of_page, of_texts)])
        for of_page, of_texts, common in zip(slots.to_pylist(), keys.to_pylist(), map(set, shared.to_pylist()))],
        pa.list_(pa.string()))


@F.arrow_udf(ArrayType(LongType()))
def template_of(wrappers: pa.Array) -> pa.Array:
    """Keys of the fixed texts in each wrapper."""
    return pa.array([
        sorted({int(key) for item in wrapper for key in re.findall(r"=(-?\d+)", item)}) for wrapper in wrappers.to_pylist()],
        pa.list_(pa.int64()))


def main_region(slots: list[str], sizes: list[int]) -> str:
    """Path of the element that holds the article: a marked one, or the deepest with most of the text.

    Marked ones count a quarter for each element around them that is named like
    a menu or the like: reader comments may be marked as articles too.
    """
    inner = {slot: size for slot, size in zip(slots, sizes) if not slot.startswith("-")}
    regions: dict[str, int] = {}
    for slot, size in inner.items():
        labels = slot.split("/")
        for depth in range(1, len(labels) + 1):
            region = "/".join(labels[:depth])
            regions[region] = regions.get(region, 0) + size
    for tag in ("article", "main"):
        marked = {r: n / 4 ** r.count("!") for r, n in regions.items() if r.rpartition("/")[2].split(".")[0] == tag}
        if marked:
            return max(marked, key=lambda r: (marked[r], r))
    most = [r for r, n in regions.items() if n >= 0.7 * sum(inner.values())]
    holders = [r for r in most if r.rpartition("/")[2].split(".")[0] not in ("p", "li", "ul", "ol", "h1", "h2")]
    return max(holders, key=lambda r: r.count("/"), default="")


@F.arrow_udf(StringType())
def region_of(slots: pa.Array, sizes: pa.Array) -> pa.Array:
    return pa.array(map(main_region, slots.to_pylist(), sizes.to_pylist()), pa.string())


def without_template(blocks: list[tuple[str, str]], fixed: set[int]) -> list[str]:
    """Texts of an article's blocks, without the template's before the first and after the last text of its own.

    A heading stays with the block below it. An article of nothing but the template's texts is kept.
    """
    own = [text_key(slot, text) not in fixed for slot, text in blocks]
    if any(own):
        first, last = own.index(True), len(own) - own[::-1].index(True)
        kept = [first <= i < last for i in range(len(own))]
        for i in reversed(range(len(own))):
            heading = HEADING.fullmatch(blocks[i][0].rpartition("/")[2].split(".")[0])
            kept[i] = kept[i] or bool(heading) and (i + 1 == len(own) or kept[i + 1])
        blocks = [block for block, keep in zip(blocks, kept) if keep]
    return [text for _, text in blocks]


@F.arrow_udf(StringType())
def variable_text(pages: pa.Array, regions: pa.Array, templates: pa.Array) -> pa.Array:
    """Article of each page, inside its host's region; a page that lacks the region has one of its own."""
    texts = []
    for page, region, template in zip(pages.to_pylist(), regions.to_pylist(), templates.to_pylist()):
        blocks = [(slot, text) for slot, text in text_slots(page or "") if not slot.startswith("-")]
        within = lambda region, slot: not region or f"{slot}/".startswith(f"{region}/")
        lacks = not any(within(region, slot) for slot, _ in blocks)
        fixed = set(template or ())
        if lacks:
            own = [(slot, text) for slot, text in blocks if not fixed or text_key(slot, text) not in fixed] or blocks
            region = main_region([slot for slot, _ in own], [len(text) for _, text in own])
        article = [(slot, text) for slot, text in blocks if within(region, slot)]
        texts.append("\n".join(without_template(article, fixed) if fixed else [text for _, text in article]))
    return pa.array(texts, pa.string())


def host_of(url: str) -> Column:
    return F.coalesce(F.regexp_extract(F.col(url), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1), F.lit(""))


def shared_texts(blocks: DataFrame) -> DataFrame:
    """Keys of the texts that nearly all pages of a host have; pages with equal texts count once."""
    texts = F.array_distinct(F.arrays_zip(F.col("keys").alias("key"), F.col("sizes").alias("size")))
    pages = blocks.select("host", texts.alias("texts")).where(F.size("texts") > 0).distinct()
    length = F.aggregate("texts", F.lit(0).cast("long"), lambda total, text: total + text["size"])
    hosts = pages.groupBy("host").agg(F.count("*").alias("pages"), F.sum(length).alias("length")).where(
        F.col("pages") >= TEMPLATE_PAGES)
    shared = pages.select("host", F.inline("texts")).groupBy("host", "key").agg(
        F.count("*").alias("n"), F.sum("size").alias("size")).where(F.col("n") >= TEMPLATE_PAGES)
    return shared.join(hosts, "host").where(F.col("n") >= TEMPLATE_SHARE * F.col("pages")).groupBy("host").agg(
        F.sort_array(F.collect_list("key")).alias("shared"),  # no more than a page has, by their share
        F.sum("size").alias("size"), F.first("length").alias("length"),
    ).where(F.col("size") <= MOST_TEMPLATE * F.col("length")).select("host", "shared")


def align_streams(streams: DataFrame) -> DataFrame:
    """One wrapper per host from its distinct streams, aligned in groups of about GROUP, and these again."""
    most = streams.groupBy("host").count().agg(F.max("count")).first()[0] or 0
    while True:
        groups = math.ceil(most / GROUP)
        part = F.pmod(F.xxhash64("stream"), F.lit(max(groups, 1)))
        streams = streams.withColumn("part", part).groupBy("host", "part").applyInPandas(
            align_all, "host string, stream array<string>")
        if groups <= 1:
            return streams.withColumnRenamed("stream", "wrapper")
        most = groups


def infer_wrappers(pages: DataFrame, url: str = "url", source: str = "html") -> DataFrame:
    """A row per host: its wrapper, as a list of slots and groups, its template's texts and its main region."""
    blocks = stored(pages.select(host_of(url).alias("host"), page_blocks(F.col(source)).alias("b")).select(
        "host", "b.*"), "page-blocks")
    shared = stored(shared_texts(blocks), "shared-texts")
    named = blocks.join(shared, "host", "left").withColumn("shared", F.coalesce("shared", F.array().cast("array<long>")))
    streams = stored(named.select("host", page_stream("slots", "keys", "shared").alias("stream")).distinct(), "page-streams")
    variable = named.select("host", "shared", F.explode(F.arrays_zip("slots", "keys", "sizes")).alias("x")).where(
        ~F.array_contains("shared", F.col("x.keys")))
    sizes = variable.groupBy("host", F.col("x.slots").alias("slot")).agg(F.sum("x.sizes").alias("size"))
    regions = sizes.groupBy("host").agg(F.sort_array(F.collect_list(F.struct("slot", "size"))).alias("x")).select(
        "host", region_of("x.slot", "x.size").alias("region"))
    wrappers = align_streams(streams).withColumn("template", template_of("wrapper"))
    return stored(wrappers.join(regions, "host", "left"), "wrappers")


def extract_main_text(pages: DataFrame, url: str = "url", source: str = "html") -> DataFrame:
    """Every page as struct page with its main text; null and empty pages have an empty text.

    Character references are decoded, white space within a block becomes one
    space, and blocks are joined by line feeds. Pages without a url share a host.
    """
    wrappers = infer_wrappers(pages, url, source).select("host", "region", "template")
    rows = pages.select(F.struct("*").alias("page"), F.col(source).alias("source"), host_of(url).alias("host"))
    return rows.join(wrappers, "host", "left").select("page", variable_text("source", "region", "template").alias("text"))
