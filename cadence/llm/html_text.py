"""Main text of web pages, by a wrapper inferred from the pages of each host.

Pages of one host come from one template. Their element trees are aligned into
a wrapper, a regular expression without alternatives: neighbours that repeat
become a repeated group, what some pages lack becomes optional, and text becomes
a slot that counts its characters. The wrapper shows which region of the
template holds the article. Merging is associative: wrappers are built per
batch and merged in stages, so a host with very many pages needs no task of its
own for them.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import lru_cache
from html import unescape

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.operators.timeseries import bounded_broadcast

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|iframe|svg|textarea|select|object|math)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*+)>|<[/!?a-zA-Z][^>]*+>|([^<]++|<)", re.S | re.I)
NAMED = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|$)|aria-hidden\s*=\s*\W?true|display\s*:\s*none", re.I)
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark output q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
SPACED = frozenset("br td th".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Open elements that the start of another one ends.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "option": {"option"}}
BOILERPLATE = frozenset("head nav footer aside form button dialog menu title".split())
#: Words in class, id or role that mark what is not the article.
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts advertising banner breadcrumb breadcrumbs comment comments complementary consent contentinfo "
    "cookie cookies disqus footer gdpr menu modal nav navbar navigation newsletter notice notices pagination popup promo promoted related "
    "replies search share sharing sidebar social sponsor sponsored subscribe subscription toolbar widget".split())
#: Some of these also begin names of ordinary sections; there they count only beside words of the second list.
AMBIGUOUS_WORDS = frozenset("social share sharing search notice notices related banner menu".split())
PART_WORDS = frozenset(
    "area articles bar block box btn button buttons container content icons inner items links list main media outer panel posts row section "
    "site stories top bottom wrap wrapper".split())
#: Beginnings of class names that describe a page's layout, not the element itself.
MODIFIERS = ("has-", "with-", "no-", "without-")
ARTICLE = frozenset(["article", "main"])
MAX_DEPTH = 100  # of the wrapper; deeper elements count as part of the one above


@lru_cache(100_000)
def _named_words(name: str) -> frozenset[str]:
    """Words of one class, id or role that say what its element is."""
    if name.startswith(MODIFIERS):
        return frozenset()
    words = {w for w in re.split(r"[^a-z]+", name) if w}
    if words - BOILERPLATE_WORDS - PART_WORDS:
        words -= AMBIGUOUS_WORDS
    return frozenset(words)


class _Open:
    """An open element: its tag, its label in the wrapper, and whether its text is left out.

    A form around the whole page leaves out its fields, but not an article in it.
    """

    __slots__ = ("tag", "label", "left_out", "in_form", "path")

    def __init__(self, tag: str, attributes: str, parent: "_Open | None"):
        words = {w for m in NAMED.finditer(attributes) for name in (m[2] or m[3] or m[4] or "").lower().split() for w in _named_words(name)} if attributes else set()
        above = parent.path if parent else ()
        article = tag in ARTICLE or "main" in words and tag == "div"
        self.tag, self.label = tag, "article" if article else tag
        own = bool(
            tag in BOILERPLATE or words & BOILERPLATE_WORDS and tag not in ("html", "body", *ARTICLE)
            or tag == "header" and "article" not in above or attributes and HIDDEN.search(attributes))
        outside = bool(parent and parent.left_out)
        if outside and parent.in_form and article:
            outside = False
        self.in_form = tag == "form" and not outside or outside and parent.in_form and not own
        self.left_out = own or outside
        self.path = (*above, self.label) if len(above) < MAX_DEPTH else above


def blocks(html: str | None) -> Iterator[tuple[tuple[str, ...], bool, str]]:
    """``(path, left out, text)`` of each block of text, white space as it is."""
    stack, text = [_Open("", "", None)], []
    stack[0].path = ()
    for match in TOKEN.finditer(html or ""):
        end, tag, said = match[2], match[3], match[5]
        if said is not None:
            text.append(unescape(said) if "&" in said else said)
            continue
        tag = (tag or "").lower()
        if not tag or tag in INLINE:
            continue
        if tag in SPACED:
            text.append(" ")
            continue
        if text:
            yield stack[-1].path, stack[-1].left_out, "".join(text)
            text = []
        if end:
            if any(e.tag == tag for e in stack):
                while stack.pop().tag != tag:
                    pass
        elif tag not in VOID:
            while stack[-1].tag == "p" or stack[-1].tag in ENDS.get(tag, ()):
                stack.pop()
            stack.append(_Open(tag, match[4], stack[-1]))
    if text:
        yield stack[-1].path, stack[-1].left_out, "".join(text)


# A wrapper is a list [label, quantifier, characters of its text slot, children]; quantifiers are "", "?", "+" and "*".


def _joined(a: str, b: str) -> str:
    optional, repeated = a in ("?", "*") or b in ("?", "*"), a in ("+", "*") or b in ("+", "*")
    return {(False, False): "", (True, False): "?", (False, True): "+", (True, True): "*"}[optional, repeated]


def _merged(a: list, b: list) -> list:
    return [a[0], _joined(a[1], b[1]), a[2] + b[2], aligned(a[3], b[3])]


def folded(children: list) -> list:
    """Neighbours of one label as a repeated group."""
    out: list = []
    for child in children:
        if out and out[-1][0] == child[0]:
            out[-1] = _merged(out[-1], child)
            out[-1][1] = "*" if out[-1][1] in ("?", "*") else "+"
        else:
            out.append(child)
    return out


def aligned(a: list, b: list) -> list:
    """Align two lists of children; what one of them lacks becomes optional."""
    out: list = []
    for _, i, i_end, j, j_end in SequenceMatcher(None, [x[0] for x in a], [x[0] for x in b], autojunk=False).get_opcodes():
        if _ == "equal":
            out += [_merged(x, y) for x, y in zip(a[i:i_end], b[j:j_end])]
        else:
            out += [[x[0], _joined(x[1], "?"), *x[2:]] for x in a[i:i_end] + b[j:j_end]]
    return folded(out)


def page_wrapper(html: str | None) -> list:
    """The wrapper that one page alone gives; text that is left out does not count."""
    root = ["", "", 0, []]
    for path, left_out, text in blocks(html):
        node, new = root, not path
        for label in path:
            new = not node[3] or node[3][-1][0] != label
            if new:
                node[3].append([label, "", 0, []])
            node = node[3][-1]
        if not new and not node[3]:
            node[1] = "+"
        if not left_out:
            node[2] += len(text.strip())
    return root


def article_region(wrapper: list) -> str:
    """Path of the region with the article: of those marked as one, that with most text; else the whole body."""
    best, todo = (0, ""), [((), wrapper)]

    def amount(node: list) -> int:
        return node[2] + sum(amount(c) for c in node[3])

    while todo:
        path, node = todo.pop()
        if path and path[-1] == "article":
            best = max(best, (amount(node), "/".join(path)))
        else:
            todo += [((*path, c[0]), c) for c in node[3]]
    return best[1]


def main_text(html: str | None, region: str) -> str:
    """Text of the blocks in ``region``, one per line; all of the body's where the page has no such region."""
    wanted = tuple(region.split("/")) if region else ()
    inside, outside = [], []
    for path, left_out, text in blocks(html):
        plain = "" if left_out else " ".join(text.split())
        if plain:
            (inside if path[: len(wanted)] == wanted else outside).append(plain)
    return "\n".join(inside or outside)


def _batch_wrappers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for number, batch in enumerate(batches):
        found: dict[str, list] = {}
        for host, html in zip(batch.column(0).to_pylist(), batch.column(1)):
            own = page_wrapper(html.as_py())
            found[host] = _merged(found[host], own) if host in found else own
        yield pa.RecordBatch.from_arrays(
            [pa.array(found, pa.string()), pa.array([(TaskContext.get().partitionId() + number) % 64] * len(found), pa.int32()),
             pa.array(map(json.dumps, found.values()), pa.string())], ["host", "share", "wrapper"])


def _one_wrapper(frame: pd.DataFrame) -> pd.DataFrame:
    merged = None
    for text in frame["wrapper"]:
        merged = _merged(merged, json.loads(text)) if merged else json.loads(text)
    return frame.head(1).assign(wrapper=json.dumps(merged))


def host_wrappers(pages: DataFrame) -> DataFrame:
    """``(host, share, wrapper)``, one wrapper as JSON for each host of ``pages(host, html)``."""
    kind = "host string, share int, wrapper string"
    parts = pages.select("host", "html").mapInArrow(_batch_wrappers, kind)
    return parts.groupBy("host", "share").applyInPandas(_one_wrapper, kind).groupBy("host").applyInPandas(_one_wrapper, kind)


def _regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([article_region(json.loads(w)) for w in batch.column(1).to_pylist()], pa.string())], ["host", "region"])


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(html.as_py(), region or "") for html, region in zip(batch.column(2), batch.column(3).to_pylist())]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
            ["page_id", "url", "text", "n_chars"])


def extract_text(pages: DataFrame) -> DataFrame:
    """Main text of each row of ``pages(page_id, url, html)``.

    Returns ``page_id``, ``url``, ``text`` and ``n_chars``. Menus, page headers
    and footers, sidebars, notices, adverts, forms, scripts and comments are left
    out. Each block is one line with single spaces. NULL and empty pages give an
    empty text; pages without a host in their url share one wrapper; repeated
    rows give equal rows.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.col("html").cast("string").alias("html"),
                        F.lower(F.coalesce(F.regexp_extract("url", r"^\w+://([^/:?#]+)", 1), F.lit(""))).alias("host"))
    regions = host_wrappers(rows).select("host", "wrapper").mapInArrow(_regions, "host string, region string")
    return rows.join(bounded_broadcast(regions), "host", "left").select("page_id", "url", "html", "region").mapInArrow(
        _texts, "page_id long, url string, text string, n_chars long")


def page_texts(spark, tables_dir: str) -> DataFrame:
    """Main text of every row of ``pages``."""
    return extract_text(spark.read.parquet(f"{tables_dir}/pages.parquet"))
