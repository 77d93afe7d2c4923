"""Extract the main text of web pages by inferring each host's template.

Implements Arasu and Garcia-Molina, "Extracting structured data from web pages" (SIGMOD 2003).
Tokens that a template emits together occur equally often on each page of a host, so they share an
occurrence vector and form an equivalence class. The template consists of the classes that are
frequent, ordered and properly nested. The gaps between its tokens are the slots that hold the data.
"""

import json
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    inline,
    lit,
    lower,
    make_valid_utf8,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import StructType

from sluiceway.llm.batches import Batches, column, map_batches, slice_batches
from sluiceway.llm.markup import KIND_BITS, START, TEXT, Block, Page, PageParser
from sluiceway.operators.lookup import Lookup
from sluiceway.workspace import Workspace

# Score multiplier for slots that are marked up as an article.
_ARTICLE_WEIGHT = 8
# Article sections with a lower ratio of non-link text are treated as link lists.
_MIN_PROSE_RATIO = 0.2


@dataclass(frozen=True)
class TemplateSettings:
    """Thresholds for including an equivalence class in a host's template.

    A class must occur on at least ``min_pages`` pages and ``min_share`` of the host's pages. It
    must be properly nested and consistently ordered on ``min_agreement`` of those, which tolerates
    the occasional malformed page. ``min_share`` also limits the template size to ``1 / min_share``
    times the host's mean token count per page.
    """

    min_pages: int = 4
    min_share: float = 0.1
    min_agreement: float = 0.9


def extract_main_text(
    pages: DataFrame,
    *,
    settings: TemplateSettings = TemplateSettings(),
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Return the id, URL and article ``text`` of each page, with one text block per line.

    The article is the template slot with the most variable prose, excluding template boilerplate
    and anything marked up as a menu, advert, form or comment. Character references are decoded,
    and whitespace within a block is collapsed to a single space.

    A page is processed without a template if its URL is null, has no host, or has a host with too
    few pages. If a host's pages are duplicates of one article, that article is not treated as
    boilerplate. A null or empty page produces empty text. Every input row, including duplicates,
    produces one output row. Other columns are ignored.
    """
    input_df = pages.select(
        column(id_col).alias("id"),
        column(url_col).alias("url"),
        coalesce(make_valid_utf8(column(html_col)), lit("")).alias("html"),
    )

    def extract(batches: Batches) -> Iterator[tuple]:
        parser = PageParser()
        load_template = lru_cache(256)(_Template)
        for batch in slice_batches(batches, "html"):
            rows = zip(batch["html"].to_pylist(), batch["template"].to_pylist())
            texts = [
                load_template(spec).main_text(parser.read(html)) for html, spec in rows
            ]
            yield batch["id"], batch["url"], texts

    templates = infer_templates(input_df, settings).withColumn(
        "template", to_json("template")
    )
    with_templates = Lookup(templates, "host").enrich(input_df, _extract_host())
    schema = StructType([input_df.schema["id"], input_df.schema["url"]]).add(
        "text", "string"
    )
    return map_batches(with_templates, extract, schema).toDF(id_col, url_col, "text")


def infer_templates(
    pages: DataFrame, settings: TemplateSettings = TemplateSettings()
) -> DataFrame:
    """Infer a ``template`` per ``host`` from ``url`` and ``html``, omitting hosts without one.

    A template lists each ``token`` with its ``class_id``, the preceding token of the enclosing
    class (``nested``), its containing ``slot``, and its mean ``prose`` and ``repeats`` per page.
    All pages are used, but none is shuffled: occurrence vectors are aggregated as hashes, so a
    host's pages never need to be colocated, however many there are.
    """
    workspace = Workspace(pages.sparkSession)
    outlines = workspace.keep(
        map_batches(
            pages.select(_extract_host().alias("host"), "html").where(
                col("host").isNotNull()
            ),
            _extract_page_outlines,
            "host string, tokens array<bigint>, "
            "counts array<struct<token: bigint, n: int, slot: bigint, prose: int>>",
        ).withColumn("page", monotonically_increasing_id())
    )
    token_stats = (
        outlines.select("host", "page", inline("counts"))
        .groupBy("host", "token")
        .agg(
            bit_xor(xxhash64("page", "n")).alias("class_id"),
            count("*").alias("n_pages"),
            F.min("slot").alias("slot"),
            avg("prose").alias("prose"),
            avg("n").alias("repeats"),
        )
        .where(col("n_pages") >= settings.min_pages)
    )
    page_counts = Lookup(workspace.keep(outlines.groupBy("host").count()), "host")
    # Recurring text with no markup of its own is a quotation, not template boilerplate.
    has_markup = exists(
        "members", lambda member: member["token"].bitwiseAND(KIND_BITS) != TEXT
    )
    classes = workspace.keep(
        page_counts.matches(token_stats, col("host"))
        .where(col("n_pages") >= settings.min_share * col("count"))
        .groupBy("host", "class_id", "n_pages")
        .agg(collect_list(struct("token", "slot", "prose", "repeats")).alias("members"))
        .where(has_markup)
    )
    members = classes.select("host", "class_id", "n_pages", inline("members"))
    classes_json = to_json(collect_list(array("token", "class_id"))).alias("classes")
    candidates = Lookup(
        workspace.keep(members.groupBy("host").agg(classes_json)), "host"
    )
    layout_counts = map_batches(
        candidates.matches(outlines.select("host", "tokens"), col("host")),
        _count_class_layouts,
        "host string, class_id bigint, ordering bigint, nested bigint, n bigint",
    )
    valid_members = (
        layout_counts.groupBy("host", "class_id", "ordering")
        .agg(F.sum("n").alias("n_agreeing"), F.min("nested").alias("nested"))
        .join(members, ["host", "class_id"])
        .where(col("n_agreeing") >= settings.min_agreement * col("n_pages"))
    )
    template = collect_list(
        struct("token", "class_id", "nested", "slot", "prose", "repeats")
    )
    return workspace.keep(valid_members.groupBy("host").agg(template.alias("template")))


def _extract_host() -> Column:
    host = regexp_extract("url", r"^\s*(?:[^:/?#]+:)?//(?:[^/?#]*@)?([^/?#:]*)", 1)
    return nullif(lower(host), lit(""))


def _extract_page_outlines(batches: Batches) -> Iterator[tuple]:
    """Yield each page's token sequence and each distinct token's count, slot and prose length."""
    parser = PageParser()
    for batch in slice_batches(batches, "html", max_bytes=1 << 20):
        sequences, stats = [], []
        for html in batch["html"].to_pylist():
            page, slots, prose_lengths = parser.read(html or ""), {}, defaultdict(int)
            for block in page.blocks:
                element = page.elements[block.element]
                if not element.is_furniture:
                    slot = slots[block.token] = page.elements[element.container].role
                    prose_lengths[slot] += block.n_prose
                    prose_lengths[block.token] += block.n_prose
            counts = Counter(page.tokens).items()
            sequences.append(page.tokens)
            stats.append(
                [
                    (token, n, slots.get(token), prose_lengths[token])
                    for token, n in counts
                ]
            )
        yield batch["host"], sequences, stats


def _count_class_layouts(batches: Batches) -> Iterator[list]:
    """Count pages by host, class, token order and nesting position."""
    parse_classes = lru_cache(256)(lambda classes_json: dict(json.loads(classes_json)))
    for batch in slice_batches(batches, "tokens", "classes", max_bytes=4 << 20):
        layout_counts = Counter(
            (host, *layout)
            for host, tokens, classes_json in zip(
                batch["host"].to_pylist(),
                batch["tokens"].to_numpy(zero_copy_only=False),
                batch["classes"].to_pylist(),
            )
            for layout in _extract_class_layouts(
                tokens.tolist(), parse_classes(classes_json)
            )
        )
        if layout_counts:
            yield [*zip(*layout_counts), list(layout_counts.values())]


def _extract_class_layouts(
    tokens: list[int], class_by_token: dict[int, int]
) -> Iterator[tuple[int, int, int]]:
    """Return (class id, token order hash, preceding enclosing token) for each class on a page.

    A class is skipped if its tokens do not repeat in a consistent order, or if it starts in one
    gap of another class and does not end in the same gap.
    """
    tokens = [token for token in tokens if token in class_by_token]
    tokens_by_class = defaultdict(list)
    for token in tokens:
        tokens_by_class[class_by_token[token]].append(token)
    orders = {}
    for class_id, class_tokens in tokens_by_class.items():
        order = list(dict.fromkeys(class_tokens))
        if class_tokens == order * (len(class_tokens) // len(order)):
            orders[class_id] = order
    # Stack of open classes, outermost first, each mapped to its most recent token.
    open_classes, parent_tokens = {None: 0}, {}
    for token in tokens:
        class_id = class_by_token[token]
        if class_id not in orders:
            continue
        if class_id in open_classes:
            while next(reversed(open_classes)) != class_id:
                del orders[open_classes.popitem()[0]]
        else:
            parent_tokens.setdefault(class_id, next(reversed(open_classes.values())))
        open_classes[class_id] = token
        if token == orders[class_id][-1]:
            del open_classes[class_id]
    return (
        (class_id, hash(tuple(order)), parent_tokens[class_id])
        for class_id, order in orders.items()
    )


class _Template:
    """A host's template: its boilerplate text and the mean variable prose length of each slot."""

    def __init__(self, template_json: str | None):
        entries = json.loads(template_json or "[]")
        prose = {
            e["token"]: e["prose"] for e in entries if e["token"] & KIND_BITS == START
        }
        text_entries = [
            entry for entry in entries if entry["token"] & KIND_BITS == TEXT
        ]
        fixed = Counter()
        for entry in text_entries:
            fixed[entry.get("slot")] += entry["prose"]
        self._fixed_text = {entry["token"] for entry in text_entries}
        self._slots = {
            role: n - fixed[role] for role, n in prose.items() if n >= fixed[role] + 1
        }
        self._repeats = {
            e["token"]: e["repeats"] for e in entries if e["token"] in self._slots
        }
        self._mostly_varying = {
            role for role, n in self._slots.items() if n > fixed[role]
        }

    def main_text(self, page: Page) -> str:
        elements = page.elements
        blocks = [block for block in page.blocks if self._is_data(page, block)]
        prose_lengths, text_lengths = Counter(), Counter()
        for block in blocks:
            prose_lengths[elements[block.element].container] += block.n_prose
            text_lengths[elements[block.element].container] += len(block.text)
        main_idx = self._main_slot(page, prose_lengths)
        in_article = self._region(page, main_idx, prose_lengths)
        link_lists = {
            c
            for c in prose_lengths
            if c != main_idx and prose_lengths[c] < _MIN_PROSE_RATIO * text_lengths[c]
        }
        content = [
            block
            for block in blocks
            if in_article[block.element]
            and elements[block.element].container not in link_lists
        ]
        # The title often comes just before the element that contains the article body.
        if content and not any(
            elements[block.element].name == "h1" for block in content
        ):
            preceding = blocks[: blocks.index(content[0])]
            content[:0] = [
                block for block in preceding if elements[block.element].name == "h1"
            ][-1:]
        return "\n".join(block.text for block in content)

    def _is_data(self, page: Page, block: Block) -> bool:
        element = page.elements[block.element]
        if element.is_furniture or block.token not in self._fixed_text:
            return not element.is_furniture
        # Little variation across a host, or within its article element, indicates duplicate pages.
        container = page.elements[element.container]
        is_duplicate = (
            container.name == "article" and container.role not in self._mostly_varying
        )
        return is_duplicate or not self._mostly_varying

    def _main_slot(self, page: Page, prose_lengths: Counter) -> int:
        """Return the index of the container with the most prose.

        Template slots use the host's mean prose length; other containers use this page's. Slots
        that repeat within a page are down-weighted, because they are more often a list of comments
        or teasers than a multi-part article.
        """

        def score_container(idx: int) -> tuple[float, int]:
            element = page.elements[idx]
            n_chars = self._slots.get(element.role, prose_lengths[idx]) + 1
            n_chars /= self._repeats.get(element.role, 1) ** 0.5
            return (
                n_chars * (_ARTICLE_WEIGHT if element.article else 1),
                prose_lengths[idx],
            )

        slots = [
            idx for idx, elem in enumerate(page.elements) if elem.role in self._slots
        ]
        return max([*slots, *prose_lengths], key=score_container, default=0)

    def _region(self, page: Page, main_idx: int, prose_lengths: Counter) -> list[bool]:
        """Return a mask of the elements inside the article that contains the main slot."""
        elements = page.elements
        roots = {elements[main_idx].article}
        if roots == {0}:
            # A container that is not in the template may be only part of a slot.
            parent = elements[elements[main_idx].parent].container
            is_partial = (
                elements[main_idx].role not in self._slots and prose_lengths[parent]
            )
            root = (
                parent
                if is_partial and elements[parent].name not in ("", "body")
                else main_idx
            )
            roots = {
                idx
                for idx, elem in enumerate(elements)
                if elem.role == elements[root].role
            }
        in_article = []
        for idx, element in enumerate(elements):
            in_article.append(idx in roots or idx > 0 and in_article[element.parent])
        return in_article
