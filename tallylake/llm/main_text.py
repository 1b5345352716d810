"""Main text extraction from web pages using two-pass, rule-based block classification (after Pomikálek, 2011).

The first pass classifies each block independently by link density, length and stop word density. The second
resolves uncertain blocks from their nearest good or bad neighbours. Semantic markup is used where available:
menus, adverts and comments are always dropped as boilerplate. If the page marks up its article, only that region
is extracted, and uncertain blocks inside it are biased towards being kept.
"""

import re
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from enum import Enum, IntEnum
from html.parser import HTMLParser
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.llm.corpus import read_table, with_text_metrics

# The most frequent function words of English, German, French, Spanish and Portuguese, one language per line.
STOP_WORDS = frozenset("""
    a an and are as at be but by for from had has have he i in is it not of on or she that the they this to was we with
    als auch auf das dem den der des die ein eine er es für im in ist mit nicht sich sie und von war wie zu
    à au avec ce dans de des du elle en est et il la le les ne par pas pour que qui se sur un une
    al como con de del el en es la las lo los más no para por que se su un una y
    ao as com da das de do dos e é em na não no o os para por que se um uma
    """.split())

# HTML tags, grouped by their role in text extraction.
_BLOCK_TAGS = frozenset("""
    address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p pre section summary table td th tr ul
    """.split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_ITEM_TAGS = frozenset("dd dt li td th".split())

# Keywords in a class, id or role that indicate boilerplate, and modifiers that mean a class only describes state.
_BOILERPLATE_NAMES = frozenset("""
    ad ads advert advertisement advertising adverts aside banner breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies foot footer gdpr header login masthead menu modal nav navbar navigation
    newsletter notice pagination popup promo related replies reply search share side sidebar signup social sponsor
    sponsored subscribe toolbar topbar topnav widget
    """.split())
_STATE_NAMES = frozenset("category has no tag with without".split())
_MAIN_NAME = re.compile(
    r"content|entry|main|post|story|(main|page)[-_]*(body|content|text)", re.IGNORECASE
)
_ARTICLE_NAME = re.compile(
    r"article|(article|entry|post|story)[-_]*(body|content|header|text)", re.IGNORECASE
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_OVERLONG_CHAR_REF = re.compile(r"&#[0-9]{100,};?")
_MIN_REGION_TEXT_SHARE = 0.2


@dataclass(frozen=True)
class BlockThresholds:
    """First-pass thresholds. Lengths are in characters, and densities are fractions of characters or words."""

    short: int = 70
    long: int = 200
    few_stop_words: float = 0.08
    many_stop_words: float = 0.2
    link_density: float = 0.5
    stop_words: frozenset[str] = STOP_WORDS


def extract_main_text(
    pages: DataFrame, thresholds: BlockThresholds = BlockThresholds()
) -> DataFrame:
    """Add a ``text`` column with the main text extracted from each page's full ``html``, one block per line.

    Character references are decoded and whitespace within a block is collapsed. Null, empty and boilerplate-only
    pages produce an empty string. Malformed HTML is parsed on a best-effort basis. Rows are processed
    independently, so duplicates get the same text.
    """

    def extract_batch(documents: list[bytes]) -> dict[str, list[str]]:
        return {
            "text": [
                main_text(html.decode(errors="replace"), thresholds)
                for html in documents
            ]
        }

    return with_text_metrics(pages, "html", extract_batch, "text string")


def main_text(html: str, thresholds: BlockThresholds = BlockThresholds()) -> str:
    """Extract the main text from a single HTML page."""
    classified = [
        _ClassifiedBlock(block, _classify_block(block, thresholds))
        for block in _BlockParser().read(html)
    ]
    article_blocks = _select_article_blocks(classified)
    page_blocks = [
        entry._replace(label=_Label.BAD) if entry.block.place.wrapped else entry
        for entry in classified
    ]
    content_blocks = (
        _filter_article_blocks(article_blocks)
        if article_blocks
        else _filter_page_blocks(page_blocks)
    )
    return "\n".join(block.text for block in content_blocks)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's ``url``, main ``text`` and text length in characters."""
    pages = extract_main_text(read_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


class _Label(Enum):
    BAD, DOUBTFUL, LIKELY, GOOD = range(4)


class _Region(IntEnum):
    PAGE, MAIN, ARTICLE = range(3)


class _ElementContext(NamedTuple):
    """Context that text inherits from its enclosing elements. Block-level elements get sequential IDs.

    ``furniture`` holds boilerplate markers and is reset on entering the outermost content region. ``wrapped`` means
    that region is itself nested in boilerplate.
    """

    block_tag: str = "body"
    block_number: int = 0
    parent_number: int = 0
    furniture: str = ""
    region: _Region = _Region.PAGE
    wrapped: bool = False
    link: bool = False
    unseen: bool = False


class _Block(NamedTuple):
    position: int
    text: str
    link_density: float
    place: _ElementContext


class _ClassifiedBlock(NamedTuple):
    block: _Block | None
    label: _Label


def _classify_block(block: _Block, thresholds: BlockThresholds) -> _Label:
    text, context = block.text, block.place
    if context.furniture or (
        "©" in text and len(text) <= thresholds.long and not context.region
    ):
        return _Label.BAD
    if block.link_density > thresholds.link_density:
        is_prose = context.region and (
            context.block_tag == "p" or context.block_tag in _HEADING_TAGS
        )
        return _Label.DOUBTFUL if is_prose else _Label.BAD
    if len(text) < thresholds.short:
        return _Label.DOUBTFUL
    words = text.lower().split()
    density = sum(map(thresholds.stop_words.__contains__, words)) / len(words)
    if density >= thresholds.many_stop_words and len(text) > thresholds.long:
        return _Label.GOOD
    # A long block without stop words may be in a language the stop word list does not cover.
    return (
        _Label.LIKELY
        if density >= thresholds.few_stop_words or len(text) > thresholds.long
        else _Label.DOUBTFUL
    )


def _select_article_blocks(
    classified: Sequence[_ClassifiedBlock],
) -> list[_ClassifiedBlock]:
    """Return the blocks of the narrowest content region that contains the title or enough of the surrounding text.

    This avoids mistaking a teaser for the article. Regions nested in boilerplate are considered only if the title
    appears in one of them and nowhere else.
    """

    def has_title(entries: Iterable[_ClassifiedBlock]) -> bool:
        return any(block.place.block_tag == "h1" for block, _ in entries)

    def count_chars(entries: Iterable[_ClassifiedBlock]) -> int:
        return sum(
            len(block.text) for block, label in entries if label is not _Label.BAD
        )

    non_boilerplate = [entry for entry in classified if not entry.block.place.furniture]
    candidates = [entry for entry in non_boilerplate if not entry.block.place.wrapped]
    if has_title(non_boilerplate) and not has_title(candidates):
        candidates = non_boilerplate
    selected = []
    for region in (_Region.MAIN, _Region.ARTICLE):
        in_region = [
            entry for entry in candidates if entry.block.place.region >= region
        ]
        if in_region and (
            has_title(in_region)
            or count_chars(in_region)
            >= _MIN_REGION_TEXT_SHARE * count_chars(candidates)
        ):
            # The title may be in the main region, before the element that contains the article body.
            titles = (
                []
                if has_title(in_region)
                else [entry for entry in selected if has_title([entry])]
            )
            selected = candidates = sorted(
                titles + in_region, key=lambda entry: entry.block.position
            )
    return selected


def _zip_with_neighbours(classified: Sequence[_ClassifiedBlock], edge: _Label) -> zip:
    """Zip each block with the nearest GOOD or BAD block on each side, defaulting to a sentinel labelled ``edge``."""

    def forward_fill(entries: Sequence[_ClassifiedBlock]) -> list[_ClassifiedBlock]:
        def keep_last_resolved(
            previous: _ClassifiedBlock, entry: _ClassifiedBlock
        ) -> _ClassifiedBlock:
            return entry if entry.label in (_Label.GOOD, _Label.BAD) else previous

        return list(
            accumulate(
                entries[:-1], keep_last_resolved, initial=_ClassifiedBlock(None, edge)
            )
        )

    return zip(
        classified, forward_fill(classified), reversed(forward_fill(classified[::-1]))
    )


def _filter_article_blocks(classified: Sequence[_ClassifiedBlock]) -> list[_Block]:
    """Drop an article's BAD blocks and any DOUBTFUL blocks whose neighbours are both BAD."""
    return [
        block
        for (block, label), before, after in _zip_with_neighbours(
            classified, edge=_Label.GOOD
        )
        if label is not _Label.BAD
        and (label is not _Label.DOUBTFUL or _Label.GOOD in (before.label, after.label))
    ]


def _filter_page_blocks(classified: Sequence[_ClassifiedBlock]) -> list[_Block]:
    """Return the content blocks of a page with no article region.

    A LIKELY block needs one GOOD neighbour. A DOUBTFUL block needs two, unless it shares a container with a GOOD
    block or is a heading followed by one.
    """
    candidates = [entry for entry in classified if entry.label is not _Label.BAD]
    best = max(
        candidates,
        key=lambda entry: (entry.label.value, len(entry.block.text)),
        default=None,
    )
    classified = [
        _ClassifiedBlock(entry.block, _Label.GOOD) if entry is best else entry
        for entry in classified
    ]

    def reclassify(
        label: _Label, before: _ClassifiedBlock, after: _ClassifiedBlock
    ) -> _Label:
        if label is not _Label.LIKELY:
            return label
        return (
            _Label.GOOD
            if _Label.GOOD in (before.label, after.label)
            else _Label.DOUBTFUL
        )

    classified = [
        _ClassifiedBlock(block, reclassify(label, *neighbours))
        for (block, label), *neighbours in _zip_with_neighbours(classified, _Label.BAD)
    ]
    # Track containers so that an advert between two sibling paragraphs does not truncate the text.
    good_containers = {
        _get_container_id(block) for block, label in classified if label is _Label.GOOD
    }

    def should_keep(
        block: _Block, before: _ClassifiedBlock, after: _ClassifiedBlock
    ) -> bool:
        is_lead_in = (
            before.label is _Label.GOOD or block.place.block_tag in _HEADING_TAGS
        )
        return _get_container_id(block) in good_containers or (
            is_lead_in and after.label is _Label.GOOD
        )

    return [
        block
        for (block, label), *neighbours in _zip_with_neighbours(classified, _Label.BAD)
        if label is _Label.GOOD
        or (label is _Label.DOUBTFUL and should_keep(block, *neighbours))
    ]


def _get_container_id(block: _Block) -> int:
    """Return the parent element's ID for paragraphs and headings, or the block's own element ID otherwise."""
    context = block.place
    return (
        context.parent_number
        if context.block_tag == "p" or context.block_tag in _HEADING_TAGS
        else context.block_number
    )


class _BlockParser(HTMLParser):
    """Splits a page's visible text into blocks at block-level elements and consecutive ``<br>`` tags."""

    def __init__(self) -> None:
        super().__init__()
        self.open_elements = [("", _ElementContext())]
        self.open_tags = Counter()
        self.blocks: list[_Block] = []
        self.parts: list[str] = []
        self.linked = self.numbered = 0
        self.after_break = False

    @property
    def place(self) -> _ElementContext:
        return self.open_elements[-1][1]

    def read(self, html: str) -> list[_Block]:
        # close() is not called, so an unterminated tag or comment is dropped, as in a browser.
        self.feed(_OVERLONG_CHAR_REF.sub("\ufffd", html.removeprefix("\ufeff")) + "\n")
        self._end_block()
        return self.blocks

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if not self.place.unseen:
            if tag in _BLOCK_TAGS or (tag == "br" and self.after_break):
                self._end_block()
            if tag == "br":
                self.parts.append(" ")
                self.after_break = True
            elif tag == "a":
                self._close("a")
            elif tag in _BLOCK_TAGS:
                self._close("p")
                if tag in _ITEM_TAGS and self.place.block_tag in _ITEM_TAGS:
                    self._close(self.place.block_tag)
        if tag not in _VOID_TAGS:
            self.open_elements.append((tag, self._place_inside(tag, dict(attrs))))
            self.open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self._close(tag)

    def handle_data(self, data: str) -> None:
        context = self.place
        if not context.unseen:
            self.parts.append(data)
            self.linked += len(" ".join(data.split())) if context.link else 0
            self.after_break &= data.isspace()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        return self.parse_bogus_comment(i)

    def _place_inside(
        self, tag: str, attributes: dict[str, str | None]
    ) -> _ElementContext:
        context = self.place
        if tag in ("html", "body"):
            return context
        names = " ".join(
            attributes.get(key) or "" for key in ("class", "id", "role", "itemprop")
        ).split()
        is_main = tag == "main" or attributes.get("role") == "main"
        markers = (
            set()
            if is_main or tag in _HEADING_TAGS
            else set().union(*map(_match_boilerplate_names, names))
        )
        hidden = "hidden" in attributes or _HIDDEN_STYLE.search(
            attributes.get("style") or ""
        )
        if (
            tag in _NON_TEXT_TAGS
            or hidden
            or (markers and tag not in _BLOCK_TAGS and not self.open_tags["pre"])
        ):
            return context._replace(unseen=True)
        if tag not in _BLOCK_TAGS:
            return (
                context._replace(link=True)
                if tag == "a" and "href" in attributes
                else context
            )

        region = (
            _Region.MAIN
            if is_main or any(map(_MAIN_NAME.fullmatch, names))
            else _Region.PAGE
        )
        if tag == "article" or any(map(_ARTICLE_NAME.fullmatch, names)):
            region = _Region.ARTICLE
        if region and not context.region:
            context = context._replace(
                furniture="", wrapped=bool(context.furniture) and not is_main
            )
        is_title = (
            tag in _HEADING_TAGS and context.region and context.furniture == "header"
        )
        boilerplate = (
            ""
            if is_title
            else context.furniture
            or " ".join(sorted(markers | _BOILERPLATE_TAGS & {tag}))
        )
        self.numbered += 1
        element_ids = {
            "block_number": self.numbered,
            "parent_number": context.block_number,
        }
        return context._replace(
            block_tag=tag,
            furniture=boilerplate,
            region=max(region, context.region),
            **element_ids,
        )

    def _close(self, tag: str) -> None:
        closed_tag = None
        while self.open_tags[tag] and closed_tag != tag:
            if self.open_elements[-1][0] in _BLOCK_TAGS and not self.place.unseen:
                self._end_block()
            closed_tag, _ = self.open_elements.pop()
            self.open_tags[closed_tag] -= 1

    def _end_block(self) -> None:
        if text := " ".join("".join(self.parts).split()):
            self.blocks.append(
                _Block(len(self.blocks), text, self.linked / len(text), self.place)
            )
        self.parts, self.linked, self.after_break = [], 0, False


def _match_boilerplate_names(name: str) -> set[str]:
    words = {word.lower() for word in _NAME_WORD.findall(name)}
    return set() if words & _STATE_NAMES else words & _BOILERPLATE_NAMES
