"""Main-text extraction from web pages through wrappers inferred for each host.

A page becomes a stream of container tags and text slots. Streams of one host
are aligned one after another into a union-free regular expression, the host's
wrapper: what only some pages have becomes an optional group, what recurs next
to itself a repeated group, and running text a slot. Each slot has a path, the containers around it. A wrapper
says which of its slots may carry the host's articles; extraction reads those
slots from each page, without the containers whose text is the same on most of
the host's pages.
"""

from __future__ import annotations

import hashlib
import html
import json
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace
from difflib import SequenceMatcher
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketmine.session import written

#: A comment, an element whose content is no markup, another declaration, or a tag with its attributes.
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(?P<raw>script|style|title|textarea|noscript|template|svg|iframe|select|xmp)\b.*?(?:</(?P=raw)\s*>|\Z)
      | <[!?][^>]*+>
      | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:"[^"]*+"|'[^']*+'|[^'">])*+)>""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: Elements that build a page's structure; text outside of all but these belongs to the paragraph around it.
CONTAINERS = frozenset("""article aside blockquote body center details dialog div dl fieldset figure footer form head
    header html main menu nav ol section table ul""".split())
#: Elements that start or end a block of text, besides the containers.
BLOCKS = frozenset("""address caption dd dt figcaption h1 h2 h3 h4 h5 h6 hr legend li p pre summary tbody td tfoot th
    thead tr""".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that never hold the article.
CHROME_TAGS = frozenset("aside button dialog footer form head header menu nav".split())
#: Words in a class, id or role that mark a part of the page besides the article.
CHROME_WORDS = frozenset("""ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment
    comments consent cookie cookies disclaimer discussion disqus feedback footer form gdpr header login masthead menu
    modal nav navbar navigation newsletter notice notices notification pager pagination popup promo promotion
    recommended related replies reply search share sharing sidebar signup social sponsor sponsored subscribe subscription
    teaser toolbar topbar widget""".split())
#: A name with one of these words tells how a page is set up, not what the element holds ("has-sidebar", "comments-open").
STATE_WORDS = frozenset("closed disabled enabled has hide is no off on open show with without".split())
#: So does a wrapper that is named for the content, whatever else is inside.
WRAP_WORDS, INSIDE_WORDS = frozenset(("wrap", "wrapper")), frozenset(("content", "main"))
#: Elements that stand for the article itself, whatever names an editor gave them.
ARTICLE_TAGS = frozenset(("article", "main"))
#: A form with one of these inside is wrapped around the page; a real form has none.
PAGE_TAGS = frozenset("article aside footer header main nav section".split())
#: Words and elements that mark the article itself.
ARTICLE_WORDS = frozenset("article content entry main post story".split())
#: Without such a mark, the article is the innermost container that holds this share of a host's text.
MAIN_SHARE = 0.9
#: Containers that are part of an article, never the whole.
PARTS = frozenset("blockquote dl figure ol table ul".split())
#: A container is part of a host's template if its text is the same on more than this share of the host's pages ...
TEMPLATE_SHARE = 0.5
#: ... and on this many at least; fewer do not tell a template from a repeated article.
TEMPLATE_PAGES = 3
#: Containers nested deeper than this are read as part of the one around them, but for the first that is no article.
DEEPEST = 100
SLOT = "#"


def label(tag: str, attributes: str) -> str:
    """A tag with the words of its class, id and role that say what it holds."""
    if tag in ("html", "body") or "=" not in attributes:
        return tag
    words = set()
    for found in NAMES.finditer(attributes):
        for name in "".join(filter(None, found.groups())).split():
            parts = [w.lower() for w in NAME_WORD.findall(name)]
            if tag in ARTICLE_TAGS and (found[0][:2].lower() == "id" or parts[:1] != parts):
                # Ids and compound names of an article often come from its title or topics.
                continue
            whole = WRAP_WORDS.intersection(parts) and INSIDE_WORDS.intersection(parts)
            chrome = frozenset() if whole or STATE_WORDS.intersection(parts) else CHROME_WORDS
            words |= (chrome | ARTICLE_WORDS).intersection(parts)
    return ".".join([tag, *sorted(words)])


def is_chrome(step: str) -> bool:
    tag, *words = step.split(".")
    return tag in CHROME_TAGS or not CHROME_WORDS.isdisjoint(words)


def is_header(step: str) -> bool:
    """Whether a step is a header and nothing else that stands besides an article."""
    tag, *words = step.split(".")
    return (CHROME_TAGS & {tag}) | CHROME_WORDS.intersection(words) == {"header"}


def is_article(step: str) -> bool:
    tag, *words = step.split(".")
    return tag in ("article", "main") or not ARTICLE_WORDS.isdisjoint(words)


def blocks(page: str | None) -> Iterator[tuple[tuple[str, ...], tuple[int, ...], str]]:
    """(path, places, text) of each block in page order: references decoded, white space turned into single spaces.

    ``places`` has a number for each container on the path, which tells it from others of the same tag.
    """
    path: list[str] = []
    places: list[int] = []
    held: list[str] = []
    # Open containers that are nested too deep for the path, by tag.
    deeper: Counter = Counter()
    at, page = 0, page or ""

    def block() -> Iterator[tuple[tuple[str, ...], tuple[int, ...], str]]:
        text = " ".join(html.unescape("".join(held)).split())
        held.clear()
        if text:
            yield tuple(path), tuple(places[:len(path)]), text

    for m in MARKUP.finditer(page):
        held.append(page[at:m.start()])
        at, tag = m.end(), (m["tag"] or "").lower()
        if not tag:
            continue
        if tag == "br":
            held.append(" ")
        structural = tag in CONTAINERS or tag in BLOCKS
        if structural:
            yield from block()
            if path and path[-1].partition(".")[0] == "p":
                path.pop()
        if m["end"] and deeper[tag]:
            deeper[tag] -= 1
        elif m["end"]:
            open_tags = [step.partition(".")[0] for step in path]
            if tag in open_tags and (tag in CONTAINERS or open_tags[-1] == tag):
                yield from block()
                del path[len(path) - 1 - open_tags[::-1].index(tag):]
                deeper.clear()
        elif tag not in VOID and not m["attributes"].endswith("/"):
            # Names of inline elements, such as colours of program code, say nothing about the page.
            step = label(tag, m["attributes"]) if structural else tag
            if tag == "body":
                path = [s for s in path if s == "html"]
                deeper.clear()
            if tag in CONTAINERS or is_chrome(step):
                yield from block()
                if len(path) < DEEPEST or is_chrome(step) and not any(map(is_chrome, path)):
                    places[len(path):] = [at]
                    path.append(step)
                else:
                    deeper[tag] += 1
    held.append(page[at:])
    yield from block()


def container_texts(found: list[tuple[tuple[str, ...], tuple[int, ...], str]]) -> dict[int, int]:
    """A fingerprint of the path and whole text of each container on a page; that of the page itself is at 0."""
    texts = {0: hashlib.blake2b(digest_size=8)}
    for path, places, text in found:
        data = f"\n{text}".encode()
        texts[0].update(data)
        for depth, place in enumerate(places, 1):
            if place not in texts:
                texts[place] = hashlib.blake2b("\n".join(path[:depth]).encode(), digest_size=8)
            texts[place].update(data)
    return {place: int.from_bytes(t.digest(), "big", signed=True) for place, t in texts.items()}


@dataclass(frozen=True)
class Group:
    """A part of a wrapper: a container with what it holds, or a text slot; it may recur or be left out."""
    tag: str
    inside: tuple[Group, ...] = ()
    repeated: bool = False
    optional: bool = False

    def __str__(self) -> str:
        text = SLOT if self.tag == SLOT else f"<{self.tag}>{''.join(map(str, self.inside))}</{self.tag}>"
        mark = ("", "?", "+", "*")[self.optional + 2 * self.repeated]
        return f"({text}){mark}" if mark else text


def page_wrapper(paths: list[tuple[str, ...]]) -> tuple[Group, ...]:
    """The wrapper that matches one page, from the paths of its blocks in order."""
    groups = []
    for tag, run in groupby(paths, key=lambda p: p[0] if p else SLOT):
        rest = [p[1:] for p in run]
        groups.append(Group(SLOT, repeated=len(rest) > 1) if tag == SLOT else Group(tag, page_wrapper(rest)))
    return tuple(groups)


def joined(a: Group, b: Group, *, repeated: bool, optional: bool) -> Group:
    return Group(a.tag, align(a.inside, b.inside), a.repeated or b.repeated or repeated, optional)


def align(a: tuple[Group, ...], b: tuple[Group, ...]) -> tuple[Group, ...]:
    """The wrapper that matches all that ``a`` and ``b`` match.

    Mismatches next to a group of the same tag show that the group recurs;
    others are optional groups.
    """
    if a == b:
        return a
    found: list[Group] = []
    for kind, i, j, k, l in SequenceMatcher(None, [g.tag for g in a], [g.tag for g in b], autojunk=False).get_opcodes():
        if kind == "equal":
            found += [joined(x, y, repeated=False, optional=x.optional or y.optional) for x, y in zip(a[i:j], b[k:l])]
        else:
            found += [replace(g, optional=True) for g in (*a[i:j], *b[k:l])]
    out: list[Group] = []
    for group in found:
        if out and out[-1].tag == group.tag and (out[-1].optional or group.optional):
            out[-1] = joined(out[-1], group, repeated=True, optional=out[-1].optional and group.optional)
        else:
            out.append(group)
    return tuple(out)


def slots(wrapper: tuple[Group, ...], path: tuple[str, ...] = ()) -> Iterator[tuple[str, ...]]:
    """The path of every text slot in a wrapper."""
    for group in wrapper:
        if group.tag == SLOT:
            yield path
        else:
            yield from slots(group.inside, (*path, group.tag))


def article_slots(wrapper: tuple[Group, ...], sizes: dict[tuple[str, ...], int]) -> list[set[tuple[str, ...]]]:
    """Paths of the slots that may carry a host's articles, as choices from narrow to wide.

    ``sizes`` has the characters seen in each slot. The choices are the slots
    inside marked articles, those of the smallest container that covers the
    articles as a whole, and all slots that do not stand besides an article.
    """
    clean, paths = set(), set(slots(wrapper))
    around = {path[:i + 1] for path in paths for i, s in enumerate(path) if s.partition(".")[0] == "form" and any(
        below.partition(".")[0] in PAGE_TAGS or is_article(below) for below in path[i + 1:])}
    for path in paths:
        inside = next((i for i, s in enumerate(path) if is_article(s) and not is_chrome(s)), len(path))
        # An article's own header holds its headline; any other part besides the article counts against the slot.
        if not any(is_chrome(s) and not (i > inside and is_header(s)) and path[:i + 1] not in around for i, s in enumerate(path)):
            clean.add(path)
    marked = {p for p in clean if any(map(is_article, p))}
    root: tuple[str, ...] = ()
    while True:
        inner = Counter()
        for path in clean:
            if path[:len(root)] == root and len(path) > len(root):
                inner[path[:len(root) + 1]] += sizes.get(path, 0)
        best = max(inner, key=lambda p: (inner[p], p), default=None)
        if (best is None or inner[best] <= MAIN_SHARE * sum(sizes.get(p, 0) for p in clean)
                or best[-1].partition(".")[0] in PARTS or any(p[:len(best)] != best for p in marked)):
            return [marked, {p for p in clean if p[:len(root)] == root}, clean]
        root = best


def article_of(found: list[tuple[tuple[str, ...], str]], choices: list[set[tuple[str, ...]]]) -> list[str]:
    """The article's blocks on a page: the narrowest choice that holds most of the page's text besides its furniture."""
    texts = [[text for path, text in found if path in paths] for paths in choices]
    sizes = [sum(map(len, t)) for t in texts]
    return next((t for t, n in zip(texts, sizes) if 2 * n > sizes[-1]), [])


def to_lists(wrapper: tuple[Group, ...]) -> list:
    return [[g.tag, to_lists(g.inside), g.repeated, g.optional] for g in wrapper]


def from_lists(lists: list) -> tuple[Group, ...]:
    return tuple(Group(tag, from_lists(inside), repeated, optional) for tag, inside, repeated, optional in lists)


class Inference:
    """A host's wrapper so far, and how much text each slot has held."""

    def __init__(self):
        self.wrapper: tuple[Group, ...] | None = None
        self.seen: set[tuple[Group, ...]] = set()
        self.sizes: Counter = Counter()

    def add(self, wrapper: tuple[Group, ...], sizes: dict[tuple[str, ...], int]) -> None:
        self.sizes.update(sizes)
        if wrapper not in self.seen:
            self.seen.add(wrapper)
            self.wrapper = wrapper if self.wrapper is None else align(self.wrapper, wrapper)

    def row(self) -> tuple[str, str]:
        return json.dumps(to_lists(self.wrapper or ())), json.dumps([[list(p), n] for p, n in sorted(self.sizes.items())])


def infer_wrappers(pages: DataFrame, host: str, page: str) -> DataFrame:
    """(host, wrapper, article) for each host: its wrapper as an expression and its article paths as JSON.

    Each task aligns its own pages; the partial wrappers are then aligned in
    two steps, so no task sees more than a share of them.
    """
    def of_pages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hosts: dict[str, Inference] = defaultdict(Inference)
        for batch in batches:
            for name, text in zip(batch["host"], batch["page"]):
                sizes: Counter = Counter()
                paths = []
                for path, _, block in blocks(text):
                    sizes[path] += len(block)
                    paths.append(path)
                hosts[name].add(page_wrapper(paths), sizes)
        if hosts:
            yield pd.DataFrame([(n, *h.row()) for n, h in hosts.items()], columns=["host", "wrapper", "sizes"])

    def together(parts: pd.DataFrame) -> pd.DataFrame:
        whole = Inference()
        for wrapper, sizes in sorted(zip(parts["wrapper"], parts["sizes"])):
            whole.add(from_lists(json.loads(wrapper)), {tuple(p): n for p, n in json.loads(sizes)})
        return pd.DataFrame([(parts["host"].iloc[0], *whole.row())], columns=["host", "wrapper", "sizes"])

    def finish(parts: pd.DataFrame) -> pd.DataFrame:
        whole = together(parts)
        article = article_slots(from_lists(json.loads(whole["wrapper"][0])), {tuple(p): n for p, n in json.loads(whole["sizes"][0])})
        expression = "".join(map(str, from_lists(json.loads(whole["wrapper"][0]))))
        return whole[["host"]].assign(wrapper=expression, article=json.dumps([sorted(map(list, paths)) for paths in article]))

    schema = "host string, wrapper string, sizes string"
    partial = pages.select(F.col(host).alias("host"), F.col(page).alias("page")).mapInPandas(of_pages, schema)
    return (partial.withColumn("part", F.spark_partition_id() % 200).groupBy("host", "part").applyInPandas(together, schema)
            .groupBy("host").applyInPandas(finish, "host string, wrapper string, article string"))


def host_templates(pages: DataFrame, host: str, page: str) -> DataFrame:
    """(host, template) for each host that has one: fingerprints of the containers whose text most of its pages share.

    Pages with equal texts count once, so copies of an article do not make it a template.
    """
    def of_pages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for name, text in zip(batch["host"], batch["page"]):
                texts = container_texts(list(blocks(text)))
                whole = texts.pop(0)
                # Container 0 stands for the page, so that pages are counted too.
                rows += [(name, whole, t) for t in {0, *texts.values()}]
            yield pd.DataFrame(rows, columns=["host", "page", "container"])

    seen = pages.select(F.col(host).alias("host"), F.col(page).alias("page")).mapInPandas(of_pages, "host string, page bigint, container bigint")
    counts = written(seen.distinct().groupBy("host", "container").agg(F.count("*").alias("pages")).where(F.col("pages") >= TEMPLATE_PAGES), "page-containers")
    totals = counts.where("container = 0").select("host", F.col("pages").alias("total"))
    return (counts.where("container <> 0").join(totals, "host").where(F.col("pages") > TEMPLATE_SHARE * F.col("total"))
            .groupBy("host").agg(F.collect_list("container").alias("template")))


def extract_main_text(pages: DataFrame, *, url: str, page: str) -> DataFrame:
    """Add ``main_text``: the article's blocks in page order, joined by empty lines.

    A null or empty page, and one without an article, gives an empty text.
    Pages with a null or unreadable address are taken as one host. Containers
    whose text most pages of a host share are left out, unless a page has no
    other text. Nothing else is dropped or cut. An existing column ``main_text`` is replaced.
    """
    pages = pages.drop("main_text")
    host = F.coalesce(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1)), F.lit(""))
    located = pages.withColumn("_host", host)
    wrappers = infer_wrappers(located, "_host", page).join(host_templates(located, "_host", page), "host", "left")
    wrappers = written(wrappers.select(F.col("host").alias("_of"), F.col("article").alias("_article"),
                                       F.to_json(F.coalesce("template", F.array().cast("array<bigint>"))).alias("_template")), "wrappers")

    def read(text: str | None, article: list[set[tuple[str, ...]]], template: set[int]) -> str:
        found = list(blocks(text))
        shared = {place for place, t in container_texts(found).items() if t in template} if template else set()
        own = [(path, block) for path, places, block in found if shared.isdisjoint(places)]
        return "\n\n".join(article_of(own, article) or article_of([(path, block) for path, _, block in found], article))

    @F.pandas_udf("string")
    def main_text(texts: pd.Series, articles: pd.Series, templates: pd.Series) -> pd.Series:
        known = {a: [{tuple(p) for p in paths} for paths in json.loads(a)] for a in articles.unique()}
        shared = {t: set(json.loads(t)) for t in templates.unique()}
        return pd.Series([read(x, known[a], shared[t]) for x, a, t in zip(texts, articles, templates)], dtype=object)

    return located.join(wrappers, F.col("_host") == F.col("_of")).select(
        *pages.columns, main_text(page, "_article", "_template").alias("main_text"))
