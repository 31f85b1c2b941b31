"""Main text of web pages.

Markup settles part of a page: text inside ``article`` or ``main`` is kept, except for
menus, headers, footers, sidebars, notices, adverts, forms, comments and the like. It leaves
open whether other text matters: the heading before an article that has none, or, on
pages without such an element, all that remains. For that all pages of a host are compared:
blocks that mostly consist of runs of words which another page has too, or which any page
marks as a notice, advert, form or footer, are taken for boilerplate, and so are short blocks, such
as menus, that another page has word for word. What only one page says is kept. Articles may
repeat each other and are never cut for it.

Repeated runs come from suffix arrays over the joined words of a host's pages. A task sorts
a slice of them; what the slices found is then compared by hash, so a host of any size is
never gathered in one task. Defined cases: a null or empty page has an empty text; a page cut off
inside a tag ends before that tag; pages without a URL form a host of their own;
pages of a host with equal texts count as one page and get the same text.
"""

from __future__ import annotations

import html
import re
from collections.abc import Collection, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagewise.llm.common import read, saved, text_slices
from stagewise.llm.shingle_join import MIX, mixed, word_hashes

PIECE = re.compile(
    r"<!--.*?(?:-->|\Z)|<![^>]*>?|<\?[^>]*>?"
    r"|<(?P<close>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<more>(?:[\s/]++|=|[^\s/>=]++(?:\s*+=\s*+(?:\"[^\"]*+\"|'[^']*+'|[^\s>]++)?)?)*+)(?P<end>>|\Z)"
    r"|</?\Z|(?P<text>[^<]+|<)", re.DOTALL)
ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")

CONTENT = {"article", "main"}
FRAME = {"html", "body"}
#: Elements whose text is never part of an article.
ASIDE = {"nav", "header", "footer", "aside", "form", "menu", "dialog", "head", "title", "button", "select", "template", "noscript", "object", "svg", "iframe"}
#: Elements whose content is no markup.
RAW = {"script", "style", "textarea"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements that don't interrupt a word.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "mark", "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "u", "var", "wbr"}
#: Elements whose end tag may be left out, by the start tags that end them. A list or table around them holds that off.
BLOCKS = {"address", "article", "aside", "blockquote", "div", "dl", "fieldset", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "main", "menu", "nav", "ol", "p", "pre", "section", "table", "ul"}
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"td", "th", "tr"}, **dict.fromkeys(BLOCKS, {"p"})}
HOLDS = {"ul", "ol", "dl", "menu", "table", "article", "main", "section"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Names that mark an element as something beside the article. One like has-sidebar or
#: no-comments tells what else the page has, not what the element is.
NAMES = re.compile(
    r"(?:^|\s)(?!(?:has|with|no|without|show|hide)[_-])(?:\S*[_-])?(?:ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|consent|disclaimer|footer|header|menu|nav\w*|newsletter|notices?|popup|promo\w*"
    r"|related|share|sharing|sidebar|social|sponsor\w*|subscribe|widget|complementary|contentinfo|search|alert|reply|replies|discussion)"
    r"(?:[_-](?:area|bar|block|bottom|box|buttons?|container|content|form|icons?|inner|items?|left|links?|list|main|right|section|slot|top|unit|wrap\w*|\d+))*(?:$|\s)", re.IGNORECASE)

#: Elements and names of text that belongs to the site. Menus, sidebars and comments may announce or quote a page instead.
NOTICES = {"footer", "form", "dialog"}
NOTICE_NAMES = re.compile(r"(?<![^\s_-])(?:ads?|advert\w*|banner|cookies?|consent|disclaimer|footer|newsletter|notices?|popup|sponsor\w*|subscribe|contentinfo|alert)(?![^\s_-])", re.IGNORECASE)

#: Words that a repeated run has at least.
RUN = 8


def attributes(more: str) -> dict[str, str]:
    """Attributes of a tag by lower-case name; the first of a name counts."""
    found: dict[str, str] = {}
    for name, *values in ATTRIBUTE.findall(more) if more else ():
        found.setdefault(name.lower(), "".join(values))
    return found


def beside(tag: str, has: dict[str, str], frame: bool) -> bool:
    """Whether an element is no part of the main text, by its name and attributes.

    Class and id of a ``frame``, an element that holds the page or the whole article,
    describe the page and don't count.
    """
    if tag in ASIDE or "hidden" in has or has.get("aria-hidden", "").lower() == "true":
        return True
    return any(NAMES.search(has[name]) for name in (("role",) if frame else ("role", "class", "id")) if name in has)


def split_page(page: str, notices: list[str] | None = None) -> tuple[str | None, str]:
    """Text inside article elements (None without any), and the lines of other text that may matter.

    Beside an article without a heading of its own, the latter are the last main heading before it and
    what stands between them. ``notices`` receives the lines of notices, adverts, forms and footers,
    without their links, which may hold other pages' headings.
    """
    inside, outside, site, found = [], [[]], [[]], False
    open_tags: list[tuple[str, bool, bool, bool]] = []
    skip = within = told = 0
    heading, opening, link = None, [], False
    at = 0
    while m := PIECE.match(page, at):
        at = m.end()
        if (text := m["text"]) is not None:
            if not skip:
                (inside if within else outside[-1]).append(html.unescape(text))
            elif told == skip and not link:
                site[-1].append(html.unescape(text))
            continue
        tag = (m["tag"] or "").lower()
        if not tag or not m["end"]:
            continue
        if tag not in INLINE:
            inside.append(" ")
            outside.append([])
            site.append([])
        if tag == "a":
            link = not m["close"]
        if m["close"]:
            if any(t == tag for t, *_ in open_tags):
                while True:
                    name, hidden, notice, content = open_tags.pop()
                    skip, told, within = skip - hidden, told - notice, within - content
                    if name == tag:
                        break
        elif tag in RAW:
            close = re.compile(rf"</{tag}\s*>", re.IGNORECASE).search(page, at)
            at = close.end() if close else len(page)
        elif tag not in VOID and not m["more"].endswith("/"):
            for k in reversed(range(len(open_tags))) if tag in ENDS else ():
                if open_tags[k][0] in ENDS[tag]:
                    skip -= sum(hidden for _, hidden, _, _ in open_tags[k:])
                    told -= sum(notice for _, _, notice, _ in open_tags[k:])
                    within -= sum(content for _, _, _, content in open_tags[k:])
                    del open_tags[k:]
                    break
                if open_tags[k][0] in HOLDS:
                    break
            has = attributes(m["more"])
            content = tag in CONTENT or has.get("role", "").lower() == "main"
            frame = tag in FRAME or content and (tag != "article" or all(t != "article" for t, *_ in open_tags))
            hidden = beside(tag, has, frame)
            notice = hidden and (tag in NOTICES or any(NOTICE_NAMES.search(has.get(name, "")) for name in ("role", "class", "id")))
            if tag == "h1" and not skip and not within and not hidden:
                heading = len(outside) - 1
            if opening and within and not skip and (tag == "h1" or tag in HEADINGS and not any(map(str.strip, inside))):
                opening = []  # the article has a heading of its own
            if content and not skip and not hidden and not found:
                found, opening = True, [] if heading is None else outside[heading:]
            # Only elements that decide something need their end.
            if hidden or content or tag in HOLDS or tag in ("div", "p", "li"):
                open_tags.append((tag, hidden, notice, content))
                skip, told, within = skip + hidden, told + notice, within + content
    if notices is not None:
        notices.extend(filter(None, (" ".join("".join(block).split()) for block in site)))
    lines = [" ".join("".join(block).split()) for block in (opening if found else outside)]
    return " ".join("".join(inside).split()) if found else None, "\n".join(filter(None, lines))


def sorted_suffixes(words: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffix array of ``words`` by the first ``depth`` words: places in order, and the rank of each.

    Suffixes that begin with the same ``depth`` words share a rank; shorter ones are left out.
    """
    if len(words) < depth:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    rank, known = np.unique(words, return_inverse=True)[1], 1
    while known < depth:
        # Ranks of two neighbouring stretches give the rank of both together.
        step = min(known, depth - known)
        rank = np.unique(rank[:-step] * len(words) + rank[step:], return_inverse=True)[1]
        known += step
    order = np.argsort(rank, kind="stable")
    return order, rank[order]


def suffix_groups(texts: DataFrame, run: int) -> DataFrame:
    """run (a hash), several, pages and starts: where each run of words stands in a slice of a host's pages.

    The words of a slice's pages form one stream with one suffix array, where equal runs are
    neighbours. ``several`` tells whether more than one page of the slice has the run.
    """

    def group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            page, host = (part.column(k).to_numpy() for k in (0, 1))
            word, bounds = word_hashes(part.column(2))
            owner = np.repeat(np.arange(len(page)), np.diff(bounds))
            word = mixed(word + host.view(np.uint64)[owner])
            order, rank = sorted_suffixes(word, run)
            inside = owner[order] == owner[order + run - 1]
            order, rank = order[inside], rank[inside]
            ends = np.append(np.flatnonzero(np.diff(rank, prepend=-1)), len(order))
            first, last = order[ends[:-1]], order[ends[1:] - 1]
            name = word[first]
            for k in range(1, run):
                name = mixed(name * MIX + word[first + k])
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(x, pa.int64())) for x in (page[owner[order]], order - bounds[owner[order]])]
            yield pa.RecordBatch.from_arrays([pa.array(name.view(np.int64)), pa.array(owner[first] != owner[last]), *lists], ["run", "several", "pages", "starts"])

    # Ranges keep a host's pages together and still split a large host.
    dealt = texts.dropDuplicates(["page"]).select("page", F.xxhash64("host").alias("host"), "text").repartitionByRange("host", "page")
    return dealt.mapInArrow(group, "run long, several boolean, pages array<long>, starts array<long>")


def repeated_runs(texts: DataFrame, run: int = RUN) -> DataFrame:
    """page and starts: the places of words where a run begins that another text of the host has too.

    ``texts`` has page (a key of host and text), host and text; pages without such a run are left
    out. The case of A-Z doesn't count.
    """
    groups = saved(suffix_groups(texts, run), "suffix_groups")
    # A page is in one slice only, so a run found in two slices is on two pages.
    shared = groups.groupBy("run").agg((F.bool_or("several") | (F.count("*") > 1)).alias("shared")).where("shared").select("run")
    found = groups.join(shared, "run").select(F.explode(F.arrays_zip("pages", "starts")).alias("at"))
    return found.groupBy(F.col("at.pages").alias("page")).agg(F.collect_list("at.starts").alias("starts"))


def repeated_lines(texts: DataFrame, run: int = RUN) -> DataFrame:
    """page and lines: its lines too short to hold a run, such as menus, that another text of the host has too."""
    short = F.filter(F.split("text", "\n"), lambda line: F.size(F.split(line, " ")) < run)
    lines = texts.dropDuplicates(["page"]).select("page", "host", F.explode(F.array_distinct(short)).alias("line"))
    shared = lines.groupBy("host", "line").count().where("count > 1").drop("count")
    return lines.join(shared, ["host", "line"]).groupBy("page").agg(F.collect_list("line").alias("lines"))


def own_text(text: str, starts: np.ndarray, repeated: Collection[str] = (), run: int = RUN) -> str:
    """The lines of ``text`` that aren't ``repeated`` and don't mostly consist of the runs beginning at ``starts``, as one line."""
    lines = [line.split(" ") for line in text.split("\n")]
    ends = np.cumsum([0, *map(len, lines)])
    change = np.zeros(ends[-1] + 1, np.int64)
    change[starts] += 1
    change[starts + run] -= 1
    covered = np.concatenate([[0], np.cumsum(np.cumsum(change[:-1]) > 0)])[ends]
    return " ".join(" ".join(line) for line, n in zip(lines, np.diff(covered), strict=True) if 2 * n <= len(line) and " ".join(line) not in repeated)


def page_texts(pages: DataFrame, page_id: str = "page_id", url: str = "url", page: str = "html") -> DataFrame:
    """id, url and main text of every page."""
    kind = pages.schema[page_id].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "page"):
            notices: list[list[str]] = [[] for _ in range(part.num_rows)]
            split = [split_page(p or "", lines) for p, lines in zip(part.column(2).to_pylist(), notices, strict=True)]
            # Shorter lines hold no run.
            notices = [[line for line in lines if line.count(" ") >= RUN - 1] for lines in notices]
            texts = [pa.array([inside or "" for inside, _ in split], pa.string()), pa.array([other for _, other in split], pa.string())]
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), *texts, pa.array(notices, pa.list_(pa.string()))], ["id", "url", "article", "text", "notices"])

    narrow = pages.select(F.col(page_id).alias("id"), F.col(url).cast("string").alias("url"), F.col(page).alias("page"))
    split = saved(narrow.mapInArrow(run, f"id {kind}, url string, article string, text string, notices array<string>"), "page_parts")
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^\w+://([^/?#]*)", 1), F.lit(""))).alias("host")
    left_open = split.where("text <> ''").select("id", "url", "article", "text", host).withColumn("page", F.xxhash64("host", "text", "article"))
    notices = split.select(host, F.explode("notices").alias("text")).distinct().select(F.xxhash64("host", "text", F.lit("notice")).alias("page"), "host", "text")

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            rows = zip(*(part.column(k).to_pylist() for k in (2, 3, 4, 5)), strict=True)
            texts = [f"{own_text(t, np.array(starts or [], np.int64), set(lines or ()))} {article}".strip(" ") for article, t, starts, lines in rows]
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(texts, pa.string())], ["id", "url", "text"])

    runs = repeated_runs(left_open.select("page", "host", "text").union(notices))
    found = left_open.join(runs, "page", "left").join(repeated_lines(left_open), "page", "left")
    decided = found.select("id", "url", "article", "text", "starts", "lines").mapInArrow(decide, f"id {kind}, url string, text string")
    return split.where("text = ''").select("id", "url", "article").union(decided).toDF(page_id, "url", "text")


def page_texts_query(spark: SparkSession, folder: str) -> DataFrame:
    return page_texts(read(spark, folder, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))
