"""Main text of web pages by wrappers inferred from pages of the same host.

A page is read as a stream of text slots, each named by the elements around
it. The streams of a host are aligned one after another into a wrapper, a
regular expression without unions: slots that some pages lack become optional,
runs and groups of slots that recur become repeated. Text that most pages of a
host have in the same slot, beside other text that differs, belongs to the
template; copies of a page count once. A wrapper's main slots are
those of the article, or, where no article is marked, all that is neither
template text nor in an element for menus, notices, adverts, forms, comments
and the like. They are then read from each page of the host.
"""

from __future__ import annotations

import difflib
import hashlib
import html as entities
import re
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.sources.checkpoints import write_shared

# Elements that never hold main text
SIDE_TAGS = {
    "aside", "button", "dialog", "fieldset", "footer", "head", "iframe", "label", "menu", "nav", "noscript",
    "object", "option", "select", "svg", "template",
}
# Words in class, id and role that mark such elements
SIDE_WORDS = {
    "ad", "ads", "advert", "advertisement", "adverts", "alert", "banner", "breadcrumb", "breadcrumbs", "comment",
    "comments", "complementary", "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "login", "menu",
    "modal", "nav", "navbar", "navigation", "newsletter", "notice", "notices", "pagination", "popup", "promo",
    "promotion", "recommended", "related", "search", "share", "sharing", "sidebar", "signup", "social", "sponsor",
    "sponsored", "subscribe", "teaser", "teasers", "toolbar", "widget",
}
# Those of them whose elements often hold articles other than the page's own
LIST_WORDS = {
    "ad", "ads", "advert", "advertisement", "adverts", "comment", "comments", "disqus", "promo", "promotion",
    "recommended", "related", "sponsor", "sponsored", "teaser", "teasers", "widget",
}
# Words in a class name of its own that mark main text, whatever else an element is called
MAIN_WORDS = {"article", "entry", "post", "story"}
# Elements inside a line of text; all others begin and end a block
INLINE_TAGS = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i",
    "img", "ins", "kbd", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub",
    "sup", "time", "tt", "u", "var", "wbr",
}
VOID_TAGS = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# Elements that end when one of the same kind begins
_CLOSES = {"p": {"p"}, "li": {"li"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
           "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}}

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|title|textarea|xmp)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?/][^>]*>|<[a-z/!?][^<>]*\Z",
    re.I | re.S,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_VALUES = re.compile(r"=\s*(?:\"[^\"]*\"|'[^']*')")
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|/|$)", re.I)
_STYLE = re.compile(r"\bstyle\s*=\s*(?:\"[^\"]*|'[^']*)\bdisplay\s*:\s*none", re.I)
# Class names that say what stands elsewhere on the page or can be done there, such as has-sidebar or share-enabled
_STATE = re.compile(r"(?:has|have|with|without|no|not)(?:[-_]|(?=[A-Z]))|.*[-_](?:enabled|disabled|open|closed|on|off)$")
_IN_ARTICLE = re.compile(r"(?:^|>)article\b")
_TEXT_SLOT = re.compile(r">(?:p|h[1-6])\b[^>]*$")
_WORD = re.compile(r"[a-z]+|[A-Z]+(?![a-z])|[A-Z][a-z]*")

_DIGITS = re.compile(r"\d+")

TEMPLATE_PAGES = 3  # template text stands in at least so many different pages
TEMPLATE_SHARE = 0.5  # and in this share of a host's different pages


class Block(NamedTuple):
    """Text between two block-level tags; kind is article, side or plain."""

    slot: str
    kind: str
    text: str


class _Element(NamedTuple):
    """An open element; besides a block's kinds it can be one of these.

    named, listed: side by its class, id or role only, listed for LIST_WORDS.
    inner: an article in a named one, which is main text if no other article is.
    form: in a form, which is main text if the form holds most of the page's text.
    """

    tag: str
    slot: str
    kind: str


def _enter(tag: str, attributes: str, outer: _Element) -> _Element:
    names = [a or b or c for a, b, c in _NAMES.findall(attributes)] if attributes else []
    words = {w.lower() for name in names for w in _WORD.findall(name)}
    kind = outer.kind
    marks = words & SIDE_WORDS
    if marks:
        own = [{w.lower() for w in _WORD.findall(n)} for name in names for n in name.split() if not _STATE.match(n)]
        marks = set().union(*own) & SIDE_WORDS
        if not marks & LIST_WORDS and any(n & MAIN_WORDS and not n & SIDE_WORDS for n in own):
            marks = set()
    if kind == "side":
        pass
    elif tag == "main":  # a page has one, whatever the elements around it are called
        kind = "article"
    elif tag == "article" and (marks & LIST_WORDS or _IN_ARTICLE.search(outer.slot)):
        kind = "side"  # comments and teasers are articles too
    elif tag == "article" or "main" in names:
        kind = {"plain": "article", "form": "article", "named": "inner"}.get(kind, kind)
    elif tag in SIDE_TAGS or (attributes and (_HIDDEN.search(_VALUES.sub("=", attributes)) or _STYLE.search(attributes))):
        kind = "side"
    elif tag == "form":
        kind = "form" if kind == "plain" and not marks else "side"
    elif tag != "body" and marks:
        kind = "listed" if kind == "listed" or marks & LIST_WORDS else "named"
    elif tag == "header" and kind in ("plain", "named", "form"):
        kind = "side"
    label = ".".join([tag, *sorted(words)[:4]])
    return _Element(tag, f"{outer.slot}>{label}" if outer.slot else label, kind)


def page_blocks(page: str) -> list[Block]:
    """The blocks of a page in order, with character references decoded and white space joined."""
    stack, out, held, at = [_Element("", "", "plain")], [], [], 0

    def close_block() -> None:
        text = " ".join(entities.unescape("".join(held)).split())
        if text:
            out.append(Block(stack[-1].slot, stack[-1].kind, text))
        held.clear()

    for match in _MARKUP.finditer(page):
        held.append(page[at : match.start()])
        at = match.end()
        tag = (match[3] or "").lower()
        if not tag:
            continue
        if tag in INLINE_TAGS:
            if tag == "br":
                held.append(" ")
            continue
        close_block()
        if match[2]:
            depth = next((k for k in range(len(stack) - 1, 0, -1) if stack[k].tag == tag), 0)
            if depth:
                del stack[depth:]
        elif tag not in VOID_TAGS:
            if stack[-1].tag == "p" or stack[-1].tag in _CLOSES.get(tag, ()):
                stack.pop()
            stack.append(_enter(tag, match[4], stack[-1]))
    held.append(page[at:])
    close_block()
    size = {kind: sum(len(b.text) for b in out if b.kind == kind) for kind in ("article", "inner", "plain", "form")}
    # some systems put a form around whole pages; a form to fill in has little text, and no paragraphs
    whole = size["form"] > size["plain"] + size["article"] + size["inner"] and any(
        b.kind == "form" and _TEXT_SLOT.search(b.slot) for b in out)
    kinds = {"named": "side", "listed": "side", "inner": "side" if size["article"] else "plain", "form": "plain" if whole else "side"}
    return [b._replace(kind=kinds.get(b.kind, b.kind)) for b in out]


class Slot(NamedTuple):
    """One part of a wrapper."""

    name: str
    optional: bool = False
    repeated: bool = False


def fold(slots: Iterable[Slot]) -> list[Slot]:
    """``slots`` with neighbouring repeats of a slot, or of a group of up to six, joined into repeated ones."""
    out: list[Slot] = []
    for slot in slots:
        out.append(slot)
        size = 1
        while size <= min(6, len(out) // 2):
            first, second = out[-2 * size : -size], out[-size:]
            if [s.name for s in first] == [s.name for s in second]:
                out[-2 * size :] = [Slot(a.name, a.optional or b.optional, True) for a, b in zip(first, second)]
                size = 1
            else:
                size += 1
    return out


def align(wrapper: list[Slot], other: list[Slot]) -> list[Slot]:
    """The wrapper of all pages that either fits: what only one of them has is optional."""
    out: list[Slot] = []
    names = [s.name for s in wrapper], [s.name for s in other]
    for how, a, b, c, d in difflib.SequenceMatcher(None, *names, autojunk=False).get_opcodes():
        if how == "equal":
            out += [Slot(x.name, x.optional or y.optional, x.repeated or y.repeated) for x, y in zip(wrapper[a:b], other[c:d])]
        else:
            out += [s._replace(optional=True) for s in (*wrapper[a:b], *other[c:d])]
    return fold(out)


def _written(slots: list[Slot]) -> str:
    return " ".join(s.name + "+" * s.repeated + "?" * s.optional for s in slots)


def _read(text: str) -> list[Slot]:
    return [Slot(t.rstrip("+?"), t.endswith("?"), "+" in t[-2:]) for t in text.split(" ") if t]


def _merge(streams: DataFrame, keys: list[str]) -> DataFrame:
    """One wrapper per ``keys`` from the wrappers (or single pages' streams) in column wrapper."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, key = None, None
        for batch in batches:
            key = key or [c[0].as_py() for c in batch.select(keys).columns]
            for text in batch.column("wrapper").to_pylist():
                found = _read(text) if found is None else align(found, _read(text))
        fields = [pa.array([k]) for k in (*(key or []), _written(found or []))]
        yield pa.RecordBatch.from_arrays(fields, [*keys, "wrapper"])

    schema = ", ".join([f"{k} {streams.schema[k].dataType.simpleString()}" for k in keys] + ["wrapper string"])
    return streams.groupBy(*keys).applyInArrow(merge, schema)


def _slot(block: Block) -> str:
    return f"{block.kind}:{block.slot}"


def _content(blocks: list[Block]) -> int | None:
    """A digest of a page's text outside side elements, the same for copies whose dates or counters differ."""
    texts = {_DIGITS.sub("0", b.text) for b in blocks if b.kind != "side"}
    joined = "\n".join(sorted(texts)).encode("utf-8", "replace")
    return int.from_bytes(hashlib.blake2b(joined, digest_size=8).digest(), "big", signed=True) if texts else None


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """For each host of ``pages`` (host, html): its wrapper, and the checksums of its template text.

    Equal streams are counted once, and those of one host are aligned in up to
    32 parts before the parts are, so a host with very many pages is shared out.
    """
    text = "array<struct<slot: string, sum: bigint>>"

    @F.arrow_udf(f"struct<wrapper: string, texts: {text}, content: bigint>")
    def stream(pages: pa.Array) -> pa.Array:
        out = []
        for page in pages:
            blocks = page_blocks(page.as_py() or "")
            plain = set() if any(b.kind == "article" for b in blocks) else {
                (_slot(b), zlib.crc32(b.text.encode("utf-8", "replace"))) for b in blocks if b.kind == "plain"}
            out.append({"wrapper": _written(fold(Slot(_slot(b)) for b in blocks)),
                        "texts": [{"slot": s, "sum": t} for s, t in plain], "content": _content(blocks)})
        kind = pa.list_(pa.struct([("slot", pa.string()), ("sum", pa.int64())]))
        return pa.array(out, pa.struct([("wrapper", pa.string()), ("texts", kind), ("content", pa.int64())]))

    found = write_shared(pages.select("host", stream("html").alias("s")).select("host", "s.*"))
    streams = found.select("host", "wrapper").distinct().withColumn("part", F.pmod(F.xxhash64("wrapper"), F.lit(32)))
    wrappers = _merge(_merge(streams, ["host", "part"]), ["host"])
    sizes = found.groupBy("host").agg(F.count_distinct("content").alias("pages"))
    # a page with one text only has no other text that could differ
    texts = found.filter("size(texts) > 1").select("host", "content", F.explode("texts").alias("t"))
    texts = texts.groupBy("host", "t").agg(F.count_distinct("content").alias("n"))
    texts = texts.filter(F.col("n") >= TEMPLATE_PAGES).join(sizes, "host").filter(F.col("n") >= TEMPLATE_SHARE * F.col("pages"))
    # at most 1 / TEMPLATE_SHARE texts for each slot of a page
    template = texts.groupBy("host").agg(F.collect_list(F.concat_ws("#", "t.slot", "t.sum")).alias("template"))
    return write_shared(wrappers.join(template, "host", "left"))


def extract_text(pages: DataFrame) -> DataFrame:
    """``pages`` (url, html) with text, the main text: its blocks in page order with an empty line between.

    Character references are decoded and white space inside a block is one
    space. A null or empty html, or a page without main text, gives an empty
    text. Pages without a host in their url are one group. A column of
    ``pages`` named text is replaced.
    """
    host = F.lower(F.coalesce(F.regexp_extract("url", r"://([^/?#]*)", 1), F.lit("")))
    wrappers = infer_wrappers(pages.select(host.alias("host"), "html"))

    @F.arrow_udf("string")
    def read(pages: pa.Array, wrappers: pa.Array, templates: pa.Array) -> pa.Array:
        known, out = {}, []
        for page, wrapper, template in zip(pages, wrappers, templates.to_pylist()):
            wrapper = wrapper.as_py()
            if wrapper not in known:
                known[wrapper] = {s.name for s in _read(wrapper) if not s.name.startswith("side:")}
            blocks, fixed = page_blocks(page.as_py() or ""), set(template or ())
            article = any(b.kind == "article" for b in blocks)
            out.append("\n\n".join(
                b.text for b in blocks if _slot(b) in known[wrapper] and (
                    b.kind == "article" if article
                    else f"{_slot(b)}#{zlib.crc32(b.text.encode('utf-8', 'replace'))}" not in fixed)))
        return pa.array(out, pa.string())

    joined = pages.withColumn("page_host", host).join(wrappers.withColumnRenamed("host", "page_host"), "page_host")
    return joined.withColumn("text", read("html", "wrapper", "template")).drop("page_host", "wrapper", "template")
