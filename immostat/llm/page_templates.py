"""Main text of web pages, by deducing the template that pages of a host share.

The pages of a host come from a template that is filled with data. Tokens of
the template (elements at their place in the page, and fixed texts) occur in
the same pattern on every page; tokens with the same vector of occurrences form
an equivalence class. A class that is large enough and on enough pages of a
host is part of a template. Its tokens must follow each other in one order and
classes must nest; tokens that break this leave their class. A token that occurs
in several gaps of the template has another role in each, so classes are
searched again with these roles until the template grows no more. What the template does not fix are its slots; the main text lies in the slots of
the article, or, where pages mark none, in the smallest element whose slots hold
nearly all text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from immostat.llm.components import stored
from immostat.llm.word_arrays import in_pieces

# elements that never hold main text, and those that have no end tag
ASIDE = set("aside button dialog footer form head iframe menu nav noscript object script select style svg template textarea".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# elements inside a line of text; all others end a block
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong "
    "sub sup time tt u var wbr".split()
)
# words in class, id or role that mark page furniture and reader comments
FURNITURE = set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer "
    "masthead menu nav navbar navigation newsletter notice popup promo related share sharing sidebar social sponsor sponsored "
    "subscribe toolbar widget".split()
)
# elements that the start of another one closes
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}


class Page(HTMLParser):
    """Elements and blocks of text in page order, each with its path and whether it is aside; elements have no text."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, str, bool]] = []
        self.items: list[tuple[str, str, bool]] = []
        self.parts: list[str] = []
        self.feed(html)
        self.close()
        self.end_block()

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        self.parts = []
        if text:
            path, aside = (self.open[-1][1], self.open[-1][2]) if self.open else ("", False)
            self.items.append((path, text, aside))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in INLINE:
            return
        self.end_block()
        if tag in VOID:
            return
        if tag == "p" or tag in CLOSES:
            while self.open and self.open[-1][0] in CLOSES.get(tag, {"p"}):
                self.open.pop()
        marks = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role")).lower()
        words = set(marks.replace("-", " ").replace("_", " ").split())
        above, aside = (self.open[-1][1], self.open[-1][2]) if self.open else ("", False)
        path = f"{above}/{tag}" + (f".{'.'.join(sorted(words))}" if words else "")
        site_header = tag == "header" and "/article" not in above and "/main" not in above
        aside = aside or tag in ASIDE or site_header or bool(words & FURNITURE) and tag not in ("html", "body")
        self.items.append((path, "", aside))
        self.open.append((tag, path, aside))

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE:
            return
        self.end_block()
        if any(name == tag for name, _, _ in self.open):
            while self.open.pop()[0] != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self.open or self.open[-1][0] not in ("script", "style"):
            self.parts.append(data)

    def tokens(self) -> list[int]:
        return [token(path, text) for path, text, _ in self.items]


NEARLY_ALL = 0.98
HEADINGS = {f"h{k}" for k in range(1, 7)}


def main_text(page: Page, template: list[list[list[int]]]) -> str:
    """The text in the page's main slots; a marked article loses no text to the host's template."""
    slots = [(path, text) for path, text, aside in page.items if text and not aside]
    for name in ("article", "main"):
        marked = [text for path, text in slots if any(part.split(".")[0] == name for part in path.split("/"))]
        if marked:
            return " ".join(marked)
    fixed = in_template(page.tokens(), template)
    slots = [(path, text) for (path, text, aside), known in zip(page.items, fixed) if text and not aside and not known]
    size: Counter[str] = Counter()
    for path, text in slots:
        while path:
            path = path.rpartition("/")[0]
            size[path] += len(text)
    # elements that hold so much lie in each other, so the longest path is the smallest
    best = max((path for path in size if size[path] >= NEARLY_ALL * size[""]), key=len, default="")
    heading = lambda path: path.rpartition("/")[2].split(".")[0] in HEADINGS
    return " ".join(text for path, text in slots if (path + "/").startswith(best + "/") or not best or heading(path))


def token(path: str, text: str = "") -> int:
    """64-bit hash of an element's path, or of a text at its place."""
    return int.from_bytes(blake2b(f"{path}\n{text}".encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def host_of(url):
    """Host name of a URL column in lower case; empty if there is none."""
    return F.lower(F.coalesce(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1), F.lit("")))


SMALLEST_CLASS = 3


def walk(roles: list[int | None], classes: list[list[int]]) -> tuple[list[int | None], set[int]]:
    """The page's tokens with the roles that their gaps in the template give them, and the template's tokens out of place.

    ``classes`` hold all frequent tokens in their order; small ones are no part
    of the template. Other tokens come back as None. Tokens are out of place if
    they break their class's order, or if another class parts them from it.
    """
    place = {role: (k, n) for k, tokens in enumerate(classes) for n, role in enumerate(tokens)}
    found: list[int | None] = []
    misplaced: set[int] = set()
    within: list[tuple[int, int]] = []  # classes begun and not ended, each with the place of its last token
    for role in roles:
        k, n = place.get(role, (-1, 0))
        if k < 0:
            found.append(None)
            continue
        if len(classes[k]) < SMALLEST_CLASS:
            found.append(token(str(role), str(classes[within[-1][0]][within[-1][1]])) if within else role)
            continue
        found.append(role)
        depth = next((d for d, (other, _) in enumerate(within) if other == k), None)
        if n and (depth is None or within[depth][1] >= n):
            misplaced.add(role)
            continue
        del within[len(within) if depth is None else depth :]
        if n < len(classes[k]) - 1:
            within.append((k, n))
    return found, misplaced


def in_template(roles: list[int | None], template: list[list[list[int]]]) -> list[bool]:
    """Which tokens of a page its template fixes; ``template`` has the classes of every search."""
    for classes in template[:-1]:
        roles, _ = walk(roles, classes)
    fixed = {role for tokens in (template or [[]])[-1] if len(tokens) >= SMALLEST_CLASS for role in tokens}
    return [role in fixed for role in roles]


def few_rows(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of few rows, as each row brings the classes of its host."""
    for batch in batches:
        for low in range(0, batch.num_rows, rows):
            yield batch.slice(low, rows)


def with_host(pages: DataFrame, hosts: DataFrame) -> DataFrame:
    """Pages (host, part, ...) with the row of their host; a host with very many pages is met in parts."""
    return pages.join(pages.select("host", "part").distinct().join(hosts, "host"), ["host", "part"], "left")


def deduce_templates(pages: DataFrame, smallest_support: int = 10, smallest_share: float = 0.1) -> DataFrame:
    """(host, template): the equivalence classes of every host's tokens, from each search for them.

    ``pages`` has host, part, url and html. Occurrence vectors are compared by a
    sum of hashes over the pages, which tasks add up before they shuffle. Tokens
    count if they occur on ``smallest_support`` pages and on ``smallest_share``
    of the host's pages or more. So a host may have several templates, which
    together are no larger than 1 / ``smallest_share`` pages. Pages are read
    once; later searches see only the frequent tokens.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches, "html"):
            roles = [Page(html or "").tokens() for html in batch.column("html").to_pylist()]
            yield pa.record_batch([*batch.columns[:3], pa.array(roles, pa.list_(pa.int64()))], ["host", "part", "page", "roles"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches):
            rows = []
            for host, page, roles in zip(*(batch.column(c).to_pylist() for c in ("host", "page", "roles"))):
                first = {role: len(roles) - k for k, role in enumerate(reversed(roles), 1)}
                rows += [(host, page, role, n, first[role]) for role, n in Counter(roles).items()]
            columns = zip(*rows) if rows else [[]] * 5
            kinds = (pa.string(), *[pa.int64()] * 4)
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, kinds)], ["host", "page", "role", "n", "at"])

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches):
            rows = {
                (host, role)
                for host, roles, classes in zip(*(batch.column(c).to_pylist() for c in ("host", "roles", "classes")))
                for role in walk(roles, classes or [])[1]
            }
            columns = zip(*rows) if rows else [[]] * 2
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64()))], ["host", "role"])

    def refine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches):
            found = [
                [role for role in walk(roles, classes or [])[0] if role is not None]
                for roles, classes in zip(*(batch.column(c).to_pylist() for c in ("roles", "classes")))
            ]
            yield pa.record_batch([*batch.columns[:3], pa.array(found, pa.list_(pa.int64()))], ["host", "part", "page", "roles"])

    schema = "host string, part long, page long, roles array<long>"
    pages = stored(pages.select("host", "part", F.xxhash64("url", "html").alias("page"), "html").mapInArrow(read, schema))
    sizes = pages.groupBy("host").agg(F.count("*").alias("all_pages")).where(F.col("all_pages") >= smallest_support)
    vector = F.sum(F.xxhash64("page", "n").cast("decimal(20,0)")).alias("vector")
    templates, size = None, 0
    while True:
        common = (
            pages.mapInArrow(count, "host string, page long, role long, n long, at long")
            .groupBy("host", "role").agg(F.count("*").alias("pages"), vector, F.sum("at").alias("at"))
            .where(F.col("pages") >= smallest_support)
            .join(sizes, "host")
            .where(F.col("pages") >= smallest_share * F.col("all_pages"))
        )
        # tokens in one order on all pages are in that order by the sum of their places, too
        ordered = F.sort_array(F.collect_list(F.struct("at", "role")))["role"].alias("class")
        classes = stored(common.groupBy("host", "vector").agg(ordered).groupBy("host").agg(F.collect_list("class").alias("classes")))
        misplaced = with_host(pages, classes).select("host", "roles", "classes").mapInArrow(check, "host string, role long")
        misplaced = misplaced.groupBy("host").agg(F.collect_set("role").alias("misplaced"))
        kept = F.transform("classes", lambda c: F.array_except(c, "misplaced"))
        alone = F.transform("misplaced", lambda role: F.array(role))
        valid = F.when(F.col("misplaced").isNull(), F.col("classes")).otherwise(F.concat(kept, alone))
        classes = stored(classes.join(misplaced, "host", "left").select("host", valid.alias("classes")))
        in_classes = F.aggregate("classes", F.lit(0), lambda n, c: n + F.when(F.size(c) >= SMALLEST_CLASS, F.size(c)).otherwise(0))
        found = classes.agg(F.sum(in_classes)).first()[0] or 0
        if templates is not None and found <= size:
            return templates
        size, last = found, F.array("classes")
        if templates is None:
            templates = classes.select("host", last.alias("template"))
        else:
            templates = templates.join(classes, "host").select("host", F.concat("template", last).alias("template"))
        pages = stored(with_host(pages, classes).where("classes is not null").select("host", "part", "page", "roles", "classes").mapInArrow(refine, schema))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """One row per page: page_id, url, text and n_chars.

    ``pages`` has page_id (long), url and html; other columns are not read.
    Blocks are joined in page order by one space, with white space in them
    turned into one space and character references decoded. A null or empty
    html has an empty text; pages without a host count as one host. A host with
    fewer than ten pages has no template, so its pages are told by their tags and names alone. Pages meet
    their host's template in parts, so a host with very many pages is spread.
    """
    parts = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    part = F.pmod(F.xxhash64("page_id", "url"), F.lit(parts)).alias("part")
    pages = pages.select("page_id", "url", "html", host_of(F.col("url")).alias("host"), part)
    templates = deduce_templates(pages)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches, "html"):
            htmls, templates = batch.column("html").to_pylist(), batch.column("template").to_pylist()
            texts = [main_text(Page(html or ""), template or []) for html, template in zip(htmls, templates)]
            yield pa.record_batch(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"]
            )

    return (
        with_host(pages, templates)
        .select("page_id", "url", "html", "template")
        .mapInArrow(extract, "page_id long, url string, text string")
        .withColumn("n_chars", F.length("text").cast("long"))
    )
