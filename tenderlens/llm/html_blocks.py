"""Parse a web page into a flat list of text blocks and extract shallow features for each."""

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np

# Tag categories for text extraction: non-content, inline, void and heading elements.
NON_CONTENT_TAGS = set(
    "button canvas iframe noscript object script select style svg template textarea title".split()
)
INLINE_TAGS = set(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr picture q"
    " rp rt ruby s samp small source span strike strong sub sup time tt u var wbr".split()
)
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}

# Tags, roles and id/class keywords that identify ads, other boilerplate, and article content.
AD_MARKERS = set(
    "ad ads adsbygoogle advert advertisement adverts promo sponsor sponsored".split()
)
BOILERPLATE_MARKERS = AD_MARKERS | set(
    "alert aside banner breadcrumb breadcrumbs button comment comments complementary consent"
    " contentinfo cookie cookies dialog disqus footer form gdpr header masthead menu modal nav"
    " navbar navigation newsletter notice pagination popup related replies reply respond search"
    " share sharing sidebar signup social subscribe toolbar widget".split()
)
# Boilerplate markers that are common words and could equally name an article section.
AMBIGUOUS_MARKERS = {
    "consent",
    "notice",
    "related",
    "search",
    "share",
    "sharing",
    "social",
}
ARTICLE_MARKERS = {"article", "articlebody", "entry", "post", "story"}

FEATURES = (
    "markup",
    "link_density",
    "words",
    "is_heading",
    "previous_link_density",
    "previous_words",
    "next_link_density",
    "next_words",
    "stretch_words",
    "ambiguous_passage_words",
    "in_plain_furniture",
    "markup_leaves_no_prose",
)

# Elements with optional end tags, mapped to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}}
_IMPLICITLY_CLOSED_BY |= {
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Names that describe an element's state or topic rather than its role, e.g. "has-sidebar".
_QUALIFIER_PATTERN = re.compile(
    r"(?<!\S)(?:(?:tag|category|has|with|no)[-_]\S*|\S*[-_](?:open|closed|enabled|free)(?!\S))"
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Bit flags for the landmarks that enclose an element.
_IN_MAIN, _IN_ARTICLE = 1, 2

# Minimum fraction of the page's prose required of a landmark that does not contain the title.
_LEAST_SHARE = 0.02
_LEAST_SHARE_BESIDE_TITLE = 0.25


@dataclass
class _BoilerplateRegion:
    """An element marked as boilerplate, with snapshots of the page counts at its start and end."""

    at_start: Counter
    is_ambiguous: bool
    at_end: Counter | None = None

    def is_furniture(self, page_counts: Counter) -> bool:
        """Return true unless this wraps the content, like a page-wide form or "sidebar-layout"."""
        counts = (page_counts if self.at_end is None else self.at_end) - self.at_start
        return not (
            counts["main"]
            or (counts["h1"] and 2 * counts["prose"] > page_counts["prose"])
        )


class _Element(NamedTuple):
    """An open element and the state inherited by its descendants."""

    tag: str = ""
    is_unseen: bool = False
    landmarks: int = 0
    region: _BoilerplateRegion | None = None


class _Block(NamedTuple):
    text: str
    words: int
    link_density: float
    element: _Element

    @property
    def prose(self) -> float:
        """Estimated number of words outside links."""
        return self.words * (1 - self.link_density)


def blocks_of(html: str) -> tuple[list[str], np.ndarray]:
    """Return the block texts in document order and a matrix with a row of ``FEATURES`` for each.

    ``markup`` is 1 inside the article, or the main landmark if there is no article. It is -1
    outside that landmark and in boilerplate, and otherwise 0 on pages with neither landmark.
    Markers can be misleading, so ``in_plain_furniture`` indicates whether a block is in boilerplate
    with an unambiguous marker.
    """
    parser = _BlockParser()
    parser.feed(html)
    parser.close()
    blocks, page_counts = parser.blocks, parser.seen

    regions = {
        id(b.element.region): b.element.region for b in blocks if b.element.region
    }
    boilerplate_ids = {
        key for key, region in regions.items() if region.is_furniture(page_counts)
    }
    in_boilerplate = [id(block.element.region) in boilerplate_ids for block in blocks]
    landmark = _find_main_landmark(
        [block for block, flag in zip(blocks, in_boilerplate) if not flag]
    )
    padded_stats = [
        (0.0, 0),
        *((block.link_density, block.words) for block in blocks),
        (0.0, 0),
    ]
    markup = [
        (
            -1
            if flag or block.element.landmarks & landmark != landmark
            else min(landmark, 1)
        )
        for block, flag in zip(blocks, in_boilerplate)
    ]
    content_words = sum(
        b.prose
        for b, score in zip(blocks, markup)
        if score >= 0 and b.element.tag not in HEADING_TAGS
    )
    is_ambiguous = [
        flag and block.element.region.is_ambiguous
        for block, flag in zip(blocks, in_boilerplate)
    ]
    passage_words = list(_passage_word_counts(blocks))
    rows = [
        (
            markup[i],
            *padded_stats[i + 1],
            block.element.tag in HEADING_TAGS,
            *padded_stats[i],
            *padded_stats[i + 2],
            run_words,
            is_ambiguous[i] * passage_words[i],
            in_boilerplate[i] and not is_ambiguous[i],
            content_words == 0,
        )
        for i, (block, run_words) in enumerate(
            zip(blocks, _plain_run_word_counts(blocks, in_boilerplate))
        )
    ]
    return [block.text for block in blocks], np.array(rows, float).reshape(
        -1, len(FEATURES)
    )


def _find_main_landmark(blocks: Sequence[_Block]) -> int:
    """Return the narrowest landmark with the title or enough prose to rule out a teaser, or 0."""
    titles = [block.element for block in blocks if block.element.tag == "h1"]
    threshold = sum(b.prose for b in blocks) * (
        _LEAST_SHARE_BESIDE_TITLE if titles else _LEAST_SHARE
    )
    for landmark in (_IN_ARTICLE, _IN_MAIN):
        prose_words = sum(
            block.prose for block in blocks if block.element.landmarks & landmark
        )
        if prose_words > threshold or any(
            title.landmarks & landmark for title in titles
        ):
            return landmark
    return 0


def _extract_markers(tag: str, attributes: dict[str, str | None]) -> set[str]:
    """Return an element's tag and the keywords in its id, class, role and itemprop attributes."""
    if not attributes or tag in ("html", "body"):
        return {tag}
    names = " ".join(
        attributes.get(name) or "" for name in ("id", "class", "role", "itemprop")
    )
    return {
        tag,
        *(
            word.lower()
            for word in _NAME_WORD_PATTERN.findall(_QUALIFIER_PATTERN.sub("", names))
        ),
    }


def _plain_run_word_counts(
    blocks: Sequence[_Block], in_boilerplate: Sequence[bool]
) -> Iterator[int]:
    """For each block, yield the word count of its run of mostly plain-text blocks, or 0."""
    plain_flags = (
        b.link_density < 0.5 and not flag for b, flag in zip(blocks, in_boilerplate)
    )
    for is_plain, run in groupby(zip(plain_flags, blocks), itemgetter(0)):
        word_counts = [block.words for _, block in run]
        yield from [is_plain * sum(word_counts)] * len(word_counts)


def _passage_word_counts(blocks: Sequence[_Block]) -> Iterator[float]:
    """For each block, yield the non-link word count of its run, grouped by region and landmarks."""
    for _, run in groupby(
        blocks, lambda b: (id(b.element.region), b.element.landmarks)
    ):
        word_counts = [block.prose for block in run]
        yield from [sum(word_counts)] * len(word_counts)


class _BlockParser(HTMLParser):
    """Splits text into blocks at block-level tags, tolerating unclosed and unmatched tags."""

    def __init__(self):
        super().__init__()
        self.blocks: list[_Block] = []
        self.seen = Counter()
        self._stack = [_Element()]
        self._open = Counter()
        self._link_depth = (
            0  # Stack depth where the current link opened, or 0 outside a link
        )
        self._pieces: list[str] = []
        self._linked: list[str] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attributes = dict(attrs)
        is_hidden = "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
            attributes.get("style") or ""
        )
        if tag == "br":
            self.handle_data(" ")
        elif tag == "a":
            self._link_depth = len(self._stack) if "href" in attributes else 0
        elif tag not in INLINE_TAGS and tag not in NON_CONTENT_TAGS:
            self._end_block()
            while (
                open_tag := self._stack[-1].tag
            ) == "p" or tag in _IMPLICITLY_CLOSED_BY.get(open_tag, ()):
                self.handle_endtag(open_tag)

        if tag in VOID_TAGS:
            return
        # Inline ads do not form blocks that could be classified later, so drop them here.
        is_inline_ad = (
            tag in INLINE_TAGS and _extract_markers(tag, attributes) & AD_MARKERS
        )
        if (
            is_hidden
            or is_inline_ad
            or tag in NON_CONTENT_TAGS
            or self._stack[-1].is_unseen
        ):
            self._push(self._stack[-1]._replace(tag=tag, is_unseen=True))
        elif tag not in INLINE_TAGS:
            self._push(self._block_element(tag, attributes))

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE_TAGS and tag not in NON_CONTENT_TAGS:
            self._end_block()
        target_open_count = self._open[tag] - 1
        while 0 <= target_open_count < self._open[tag]:
            closed = self._stack.pop()
            self._open[closed.tag] -= 1
            if closed.region is not self._stack[-1].region:
                closed.region.at_end = self.seen.copy()
        if tag == "a" or len(self._stack) < self._link_depth:
            self._link_depth = 0

    def handle_data(self, data: str) -> None:
        if not self._stack[-1].is_unseen:
            self._pieces.append(data)
            if self._link_depth:
                self._linked.append(data)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...`` as a comment, as browsers do; the base class may raise."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        self._stack[-1] = self._stack[-1]._replace(is_unseen=False)
        self._end_block()

    def _push(self, element: _Element) -> None:
        self._stack.append(element)
        self._open[element.tag] += 1

    def _block_element(self, tag: str, attributes: dict[str, str | None]) -> _Element:
        *_, landmarks, region = self._stack[-1]
        markers = _extract_markers(tag, attributes)
        # A header inside an article or main landmark holds the content's title, not the site's.
        if (
            matched := (markers - {"header"} if landmarks else markers)
            & BOILERPLATE_MARKERS
        ):
            is_ambiguous = matched <= AMBIGUOUS_MARKERS and (
                region is None or region.is_ambiguous
            )
            region = _BoilerplateRegion(self.seen.copy(), is_ambiguous)
        is_main = tag == "main" or attributes.get("role") == "main"
        self.seen["main"] += is_main
        self.seen["h1"] += tag == "h1"
        landmarks |= (_IN_MAIN if is_main else 0) | (
            _IN_ARTICLE if markers & ARTICLE_MARKERS else 0
        )
        return _Element(tag, False, landmarks, region)

    def _end_block(self) -> None:
        element = self._stack[-1]
        if element.is_unseen or not self._pieces:
            return
        if words := "".join(self._pieces).split():
            link_density = len("".join("".join(self._linked).split())) / len(
                "".join(words)
            )
            self.blocks.append(
                _Block(" ".join(words), len(words), link_density, element)
            )
            if element.tag not in HEADING_TAGS:
                self.seen["prose"] += self.blocks[-1].prose
        self._pieces, self._linked = [], []
