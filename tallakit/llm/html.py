"""Main text of web pages by wrapper induction.

Pages of a host are built from one template. Their whole block trees are aligned in pairs by simple tree
matching: blocks that keep place and text from page to page are the host's template, slots that
vary are content. The main text is the page's article (else its main part, else its body) without
template blocks and without the parts that markup declares to be something else. Such declarations are
hints: where they would leave nothing of a page, the largest part they rule out is looked at again.
"""

from __future__ import annotations

import html as entities
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallakit.llm.common import stored

#: A block is template if it stays the same in at least this share of a host's page pairs.
CONSTANT_SHARE = 0.5
MIN_PAIRS = 4
#: Pages of a host that are aligned in one task, about; larger hosts are split.
GROUP_PAGES = 300
#: Elements nested deeper than this count as children of the last one that isn't.
DEEPEST = 100

TOKEN = re.compile(r"<!--.*?(?:-->|$)|<(script|style|noscript|template|textarea|title|iframe|svg)\b[^>]*>.*?(?:</\1\s*>|$)"
                   r"|<[!?][^>]*>|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?>=\s*(?:\"[^\"]*\"|'[^']*')|[^>])*+)>", re.S | re.I)
ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset(("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong "
                    "sub sup time tt u var wbr br").split())
#: Elements that are not part of an article's text, and words that class, id or role use for such parts.
OTHER = frozenset("nav header footer aside form button select dialog menu".split())
OTHER_WORDS = frozenset(("ad ads advert advertisement adverts advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies "
                         "disclaimer footer form header menu modal nav navbar navigation newsletter notice notices popup promo promoted related "
                         "respond search share sharing sidebar social sponsor sponsored subscribe widget complementary contentinfo").split())
#: Elements that may hold a whole page, whatever their names say.
WRAPPERS = frozenset("form div section table tbody tr td".split())
#: An open element ends when one of these begins inside it.
CLOSED_BY = {"p": frozenset(("address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main "
                             "nav ol p pre section table ul").split()),
             "li": frozenset(["li"]), "dt": frozenset(["dt", "dd"]), "dd": frozenset(["dt", "dd"]), "tr": frozenset(["tr"]),
             "td": frozenset(["td", "th", "tr"]), "th": frozenset(["td", "th", "tr"]), "option": frozenset(["option"])}


@dataclass
class Node:
    """A block element, or with ``text`` a block of running text."""

    label: str
    other: bool = False
    text: str = ""
    children: list[Node] = field(default_factory=list)


def parse(html: str | None) -> Node:
    """The page's tree of blocks; inline markup is dropped, character references are decoded."""
    root = Node("page")
    stack, run, at = [root], [], 0
    html = html or ""

    def flush() -> None:
        if run:
            if text := " ".join(entities.unescape("".join(run)).split()):
                stack[-1].children.append(Node("text", text=text))
            run.clear()

    for m in TOKEN.finditer(html):
        run.append(html[at:m.start()])
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            if tag == "br":
                run.append(" ")
            continue
        flush()
        if m[2]:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].label.split(".")[0] == tag:
                    del stack[depth:]
                    break
            continue
        while len(stack) > 1 and tag in CLOSED_BY.get(stack[-1].label.split(".")[0], ()):
            stack.pop()
        if tag in VOID:
            continue
        names = [w for _, v in ATTRIBUTE.findall(m[4]) for w in re.split(r"[^a-z0-9]+", v.lower()) if w]
        other = tag in OTHER or (tag not in ("html", "body", "article", "main") and not OTHER_WORDS.isdisjoint(names))
        node = Node(".".join([tag, *names[:2]]), other)
        if len(stack) > DEEPEST and (stack[-1].other or not other):
            node.other, node.children = stack[-1].other, stack[-1].children  # stands for the element around it
        else:
            stack[-1].children.append(node)
        if not m[4].endswith("/"):
            stack.append(node)
    run.append(html[at:])
    flush()
    return root


def match(a: Node, b: Node) -> tuple[int, list[tuple[Node, Node]]]:
    """Simple tree matching: the most pairs of nodes in the same order under matched parents.

    Equal texts count double, so that they are aligned where there is a choice.
    """
    if a.label != b.label:
        return 0, []
    own = 1 + (bool(a.text) and a.text == b.text)
    total, pairs = aligned(a.children, b.children)
    return own + total, [(a, b), *pairs]


def aligned(left: list[Node], right: list[Node]) -> tuple[int, list[tuple[Node, Node]]]:
    """The best matching of two lists of children."""
    if not left or not right:
        return 0, []
    texts = {x.text for x in left} & {x.text for x in right}
    if all(x.label == "text" for x in left) and all(x.label == "text" for x in right) and not texts:
        return min(len(left), len(right)), list(zip(left, right))  # any order is as good
    cells = [[match(x, y) if x.label == y.label else (0, []) for y in right] for x in left]
    best = [[0] * (len(right) + 1) for _ in range(len(left) + 1)]
    for i, row in enumerate(cells):
        above, here = best[i], best[i + 1]
        for j, (n, _) in enumerate(row):
            here[j + 1] = max(above[j] + n, above[j + 1], here[j])
    pairs, i, j = [], len(left), len(right)
    while i and j:
        if best[i][j] == best[i - 1][j]:
            i -= 1
        elif best[i][j] == best[i][j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            pairs += cells[i][j][1]
    return best[-1][-1], pairs


def block_key(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode("utf-8", "replace")) >> 1


def main_part(root: Node) -> Node:
    """The article with the most text, else the main element, else the page.

    Elements declared to be something else are searched too if there is neither outside them. If all text
    lies in such elements, the page's main part is the largest of them.
    """
    def size(node: Node) -> int:
        return 0 if node.other else len(node.text) + sum(map(size, node.children))

    def find(node: Node, tag: str, anywhere: bool) -> Iterator[Node]:
        if node.label.split(".")[0] == tag:
            yield node
        elif anywhere or not node.other:
            for child in node.children:
                yield from find(child, tag, anywhere)

    for anywhere in (False, True):
        for tag in ("article", "main"):
            if found := list(find(root, tag, anywhere)):
                return max(found, key=size)
    while not size(root):
        inner = [Node(c.label, children=c.children) for c in declared(root)]
        if not inner:
            break
        root = max(inner, key=size)
    return root


def declared(node: Node) -> Iterator[Node]:
    """The outermost containers below a node that names alone declare to be something else."""
    for child in node.children:
        if child.other:
            if child.label.split(".")[0] in WRAPPERS:
                yield child
        else:
            yield from declared(child)


def blocks(node: Node, template: frozenset[int] = frozenset()) -> Iterator[str]:
    """Texts of the content blocks below a node, in page order."""
    if node.text and block_key(node.text) not in template:
        yield node.text
    for child in node.children:
        if not child.other:
            yield from blocks(child, template)


def outline(node: Node, depth: int = 0) -> Iterator[str]:
    """A line per node of the tree: depth, key of its text (else 0) and label."""
    yield f"{depth} {block_key(node.text) if node.text else 0} {node.label}"
    for child in node.children:
        yield from outline(child, depth + 1)


def outlined(lines: str) -> Node:
    """The tree of an outline, with the keys of texts in place of the texts."""
    path: list[Node] = []
    for line in lines.split("\n"):
        depth, key, label = line.split(" ")
        node = Node(label, text="" if key == "0" else key)
        del path[int(depth):]
        if path:
            path[-1].children.append(node)
        path.append(node)
    return path[0]


def host_templates(pages: DataFrame) -> DataFrame:
    """``host, template``: keys of the blocks that stay the same from page to page.

    The pages of a host are brought together as outlines, those of a large host in groups, and each
    is aligned with the one before it. Pages with equal main parts are copies, which say nothing about
    the template: one of them is kept. Groups and order follow from the texts alone, so the templates
    don't depend on how the table is stored.
    """
    def outlines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            trees = [parse(html) for html in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([block_key("\n".join(blocks(main_part(tree)))) for tree in trees], pa.int64()),
                pa.array(["\n".join(outline(tree)) for tree in trees], pa.string())], ["host", "content", "outline"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, last = None, Node("")
        for batch in batches:
            same: Counter[tuple[str, int]] = Counter()
            for host, part, lines in zip(*(column.to_pylist() for column in batch.columns)):
                page = outlined(lines)
                if group == (host, part):
                    same[host, 0] += 1
                    same.update({(host, int(a.text)) for a, b in match(last, page)[1] if a.text and a.text == b.text})
                group, last = (host, part), page
            yield pa.RecordBatch.from_arrays([pa.array([h for h, _ in same], pa.string()), pa.array([k for _, k in same], pa.int64()),
                                              pa.array(list(same.values()), pa.int64())], ["host", "block", "n"])

    found = pages.where("host IS NOT NULL").select("host", "html").mapInArrow(outlines, "host string, content bigint, outline string")
    distinct = stored(found.groupBy("host", "content").agg(F.min("outline").alias("outline")), "page-outlines")
    groups = distinct.groupBy("host").agg(F.ceil(F.count("*") / GROUP_PAGES).alias("groups"))
    dealt = distinct.join(stored(groups.where("groups > 1"), "large-hosts"), "host", "left").select(
        "host", F.expr("pmod(content, coalesce(groups, 1))").alias("part"), "content", "outline")
    together = dealt.repartition("host", "part").sortWithinPartitions("host", "part", "content")
    counts = together.select("host", "part", "outline").mapInArrow(run, "host string, block bigint, n bigint")
    counts = counts.groupBy("host", "block").agg(F.sum("n").alias("n"))
    pairs = counts.where("block = 0").select("host", F.col("n").alias("pairs"))
    constant = counts.where("block <> 0").join(pairs, "host").where((F.col("pairs") >= MIN_PAIRS) & (F.col("n") >= CONSTANT_SHARE * F.col("pairs")))
    # at most as many as two pages have blocks, as each is in half of all pairs
    return constant.groupBy("host").agg(F.collect_list("block").alias("template"))


def extract(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` for every page: its main text, one line per block.

    Inside a block, white space is one space. A null or empty page, and one without an article's
    text, gives an empty text. Repeated rows are extracted each; an empty table gives no rows. Other
    columns are ignored.
    """
    host = F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/@?#]*@)?([^/:?#]+)", 1))
    placed = pages.select("page_id", "url", "html", F.nullif(host, F.lit("")).alias("host"))
    templates = stored(host_templates(placed), "host-templates")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = ["\n".join(blocks(main_part(parse(html)), frozenset(known or ())))
                     for html, known in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return placed.join(templates, "host", "left").select("page_id", "url", "html", "template").mapInArrow(
        run, f"page_id {kind}, url string, text string")
