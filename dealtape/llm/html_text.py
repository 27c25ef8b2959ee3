"""Extract the main content of a web page using text-to-tag ratios (Weninger et al., CETR, 2010).

The standard library's parser streams events, which are segmented into lines at block tags, so the
result is independent of source line wrapping. A line's ratio is its non-link character count
divided by its tag count. The ratios are Gaussian-smoothed and split into two clusters, and runs of
lines in the upper cluster form the content regions. Every region is kept and expanded to its
containing elements and its headline. This recovers short lines that can't be distinguished from
captions by ratio alone.

Boilerplate (menus, ads, comments and so on) gets a ratio of zero, whether it is identified by
markup or by a label such as "Advertisement". So does an isolated dense line outside `main`, above
the headline, or in a column or comment thread with less text than the headline's container.
"""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealtape.llm.corpus import sanitized_text

SMOOTHING_SIGMA = 1.0

# Element categories, based on the HTML standard.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
TEXT_BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address blockquote caption dd dl dt figcaption figure hgroup li ol p pre summary ul".split()
)
BLOCK_TAGS = TEXT_BLOCK_TAGS | frozenset(
    "article aside body center details dialog div fieldset footer form header hr html main menu "
    "nav section table tbody td tfoot th thead tr".split()
)
INVISIBLE_TAGS = frozenset(
    "audio canvas datalist iframe noscript object script style svg template title video".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_FORM_CONTROL_TAGS = frozenset("button label select textarea".split())
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_CONTENT_ROOT_TAGS = frozenset("article body html main".split())
_WIDGET_ROLES = frozenset("alert alertdialog menubar search".split())
# Synthetic tag for an inline element promoted to a block. No real end tag can match it.
_PLACEHOLDER_TAG = "#block"
# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords in a class, id or role that indicate boilerplate.
_BOILERPLATE_NAME = re.compile(
    r"(?<![a-z])(?<!has-)(?<!with-)(?<!no-)(?<!tag-)(?<!category-)"
    r"(?:ad(?:box|sby\w+|slot|unit|vert\w*)?|aside|banner|breadcrumb|comment|complementary|consent"
    r"|contentinfo|cookie|copyright|dialog|discussion|foot|footer"
    r"|(?<!article-)(?<!entry-)(?<!post-)header|login"
    r"|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|pagination|popup|promo\w*"
    r"|recommend\w*|related|repl(?:y|ies)|respond|response|share|side|sidebar|signup|social"
    r"|sponsor\w*|subscribe|toolbar|topbar|widget)s?(?![a-z])"
)
_COLUMN_NAME = re.compile(r"(?i)(?<![a-z])(?:col|column|left|right)(?![a-z])")
# Phrases that introduce comments, boxes and notices, in English, French, German and Spanish.
_COMMENTS_HEADING = re.compile(
    r"(?i)(?:(?:readers?['’]? |user )?(?:comments|commentaires|kommentare|comentarios)"
    r"|\d+ (?:comments?|repl(?:y|ies)|responses?|commentaires?|kommentare?|comentarios?)"
    r"|leave a (?:comment|reply))[ :(\d)]*"
)
_BOX_LABEL = re.compile(
    r"(?i)(?:advertisements?|publicité|anzeige|publicidad|sponsored(?: content| links)?"
    r"|related (?:articles|posts|stories)|share this(?: \w+)?|you (?:may|might) also like):?"
)
_NOTICE = re.compile(
    r"(?i)(?:we|this (?:web)?site) uses? cookies|©|copyright (?:©|\(c\)|\d{4})"
)
# Maximum length of a box that starts with one of these phrases, unless the phrase is a heading.
_BOX_CHARS = 400
# Maximum length of the author name at the start of a user comment.
_BYLINE_CHARS = 40
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class LenientParser(HTMLParser):
    """An HTML parser that doesn't raise or hang on malformed input."""

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        return self.parse_bogus_comment(i, report)

    def read(self, html: str):
        # Truncate decimal character references, since `int` rejects thousands of digits.
        self.feed(re.sub(r"&#0*(\d{1,8})\d*", r"&#\1", html) if "&#" in html else html)
        # Drop an unterminated tag or comment, as browsers do. Otherwise the parser would emit it
        # as text and rescan the rest of the page for every "<" in it.
        if self.rawdata.startswith("<") and self.rawdata != "<":
            self.rawdata = ""
        self.close()
        return self


@dataclass(eq=False, slots=True)
class _Block:
    """A block element spanning the page's lines from `first` to `end` (exclusive).

    `is_furniture` flags boilerplate. `anchor` is the block's id if the id alone set that flag.
    """

    tag: str
    name: str
    parent: "_Block | None"
    is_furniture: bool
    first: int
    end: int = 0
    has_groups: bool = False
    anchor: str = ""

    @property
    def is_header(self) -> bool:
        return self.tag == "header" or "header" in self.name

    @property
    def outline_place(self) -> tuple:
        """Grouping key shared by the headings of sibling sections, with or without wrappers."""
        return self.tag, self.parent.tag, self.parent.name, self.parent.parent


class _Element(NamedTuple):
    """An open element. `mark` holds the classes and id of an inline element hidden only by them."""

    tag: str
    hides: bool = False
    mark: tuple[str, str] | None = None


class _Line(NamedTuple):
    text: str
    link_chars: int
    tags: int
    block: _Block


def _is_boilerplate_name(name: str) -> bool:
    return bool(
        name
        and _BOILERPLATE_NAME.search(re.sub("(?<=[a-z])(?=[A-Z])", "-", name).lower())
    )


def _is_hidden(attributes: dict[str, str]) -> bool:
    return bool(
        "hidden" in attributes
        or attributes.get("role") in _WIDGET_ROLES
        or _HIDDEN_STYLE.search(attributes.get("style", ""))
        or _BOX_LABEL.fullmatch(attributes.get("aria-label", ""))
        or _COMMENTS_HEADING.fullmatch(attributes.get("aria-label", ""))
    )


class _LineSegmenter(LenientParser):
    """Segments parser events into `lines` and their containing `blocks`, parents first."""

    def __init__(self):
        super().__init__()
        self.block = _Block("html", "", None, False, 0)
        self.blocks, self.lines = [self.block], []
        self.stack: list[_Element] = []
        self.open, self.hiding = Counter(), 0
        self.pieces, self.link_chars, self.tags = [], 0, 0

    def _end_line(self) -> None:
        if self.pieces:
            if text := " ".join("".join(self.pieces).split()):
                self.lines.append(_Line(text, self.link_chars, self.tags, self.block))
                self.tags = 0
            self.pieces, self.link_chars = [], 0

    def _push(self, element: _Element) -> None:
        self.stack.append(element)
        self.open[element.tag] += 1
        self.hiding += element.hides

    def _close(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag:
            closed_tag, was_hidden, _ = self.stack.pop()
            self.open[closed_tag] -= 1
            self.hiding -= was_hidden
            if closed_tag in BLOCK_TAGS or closed_tag == _PLACEHOLDER_TAG:
                self._end_line()
                self.block.end = len(self.lines)
                self.block = self.block.parent

    def _open_block(self, tag: str, classes: str, element_id: str) -> None:
        name = f"{classes} {element_id}".strip()
        can_be_boilerplate = tag not in ("html", "body", "main")
        is_boilerplate = (
            tag in _BOILERPLATE_TAGS
            or can_be_boilerplate
            and _is_boilerplate_name(classes)
        )
        # Per the HTML standard, a nested article represents a comment on the outer article.
        is_boilerplate |= tag == "article" and self.open[tag] > 0
        self.block.has_groups |= tag not in TEXT_BLOCK_TAGS
        self.block = _Block(tag, name, self.block, is_boilerplate, len(self.lines))
        if (
            can_be_boilerplate
            and not is_boilerplate
            and _is_boilerplate_name(element_id)
        ):
            self.block.is_furniture, self.block.anchor = True, element_id
        self.blocks.append(self.block)

    def _promote(self) -> None:
        """Promote a flagged inline element containing blocks to a block, as it may be a wrapper."""
        inline = self.stack[-1]
        self._close(inline.tag)
        self._push(_Element(inline.tag))
        self._open_block(_PLACEHOLDER_TAG, *inline.mark)
        self._push(_Element(_PLACEHOLDER_TAG))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        classes = ""
        element_id = ""
        is_hidden = tag in INVISIBLE_TAGS or tag in _FORM_CONTROL_TAGS
        if attrs:
            attributes = {key: value or "" for key, value in attrs}
            classes = " ".join(
                attributes[key] for key in ("class", "role") if key in attributes
            )
            element_id = attributes.get("id", "")
            is_hidden = is_hidden or _is_hidden(attributes)
            # A named anchor is a link target, so don't count it as a link.
            if (
                tag == "a"
                and "name" in attributes
                and "href" not in attributes
                and not (is_hidden or classes)
            ):
                return

        if tag in BLOCK_TAGS:
            self._end_line()
            while self.block.tag == "p" or self.block.tag in _IMPLIED_END_TAGS.get(
                tag, ()
            ):
                self._close(self.block.tag)
            if self.stack and self.stack[-1].mark:
                self._promote()
        elif tag == "br":
            self.pieces.append(" ")
        elif tag == "a" and self.stack and self.stack[-1].tag == "a":
            self._close("a")
        self.tags += 1
        if tag in _VOID_TAGS:
            return
        boilerplate_attrs = None
        if tag in BLOCK_TAGS:
            self._open_block(tag, classes, element_id)
        # Names such as "comment" are only syntax highlighting in code, and anchors in headings.
        elif not (
            is_hidden
            or self.open["pre"]
            or self.open["code"]
            or self.block.tag in HEADING_TAGS
        ):
            if is_hidden := _is_boilerplate_name(classes) or _is_boilerplate_name(
                element_id
            ):
                boilerplate_attrs = classes, element_id
        self._push(_Element(tag, is_hidden, boilerplate_attrs))

    def handle_endtag(self, tag: str) -> None:
        if tag in HEADING_TAGS and self.block.tag in HEADING_TAGS:
            tag = self.block.tag
        if self.open[tag]:
            self._close(tag)
        elif tag == "p":
            self._end_line()
        elif tag == "br":
            self.pieces.append(" ")

    def handle_data(self, data: str) -> None:
        if not self.hiding:
            self.pieces.append(data)
            if self.open["a"]:
                self.link_chars += len(" ".join(data.split()))

    def close(self) -> None:
        super().close()
        while self.stack:
            self._close(self.stack[-1].tag)
        self._end_line()
        self.block.end = len(self.lines)


def _with_ancestors(blocks: list[_Block]) -> set[_Block]:
    visited = set()
    for block in blocks:
        while block and block not in visited:
            visited.add(block)
            block = block.parent
    return visited


def _find_content_wrappers(blocks: list[_Block], lines: list[_Line]) -> set[_Block]:
    """Return the blocks that wrap the main content, such as a form or a "sidebar-left" layout.

    A wrapper contains `main` or the article with the first headline. A block also qualifies if it
    contains a headline or the only article, and has more unflagged prose than the page has outside
    all boilerplate blocks.
    """
    prose_chars = Counter()
    for line in lines:
        prose_chars[line.block] += (len(line.text) - line.link_chars) * (
            line.block.tag not in HEADING_TAGS
        )
    for block in reversed(blocks):
        prose_chars[block.parent] += 0 if block.is_furniture else prose_chars[block]

    mains, articles, headlines = (
        [block for block in blocks if block.tag == tag]
        for tag in ("main", "article", "h1")
    )
    headline_articles = [
        block for block in _with_ancestors(headlines[:1]) if block.tag == "article"
    ]
    candidates = _with_ancestors(headlines or (articles if len(articles) == 1 else []))
    text_heavy = {
        block
        for block in candidates
        if prose_chars[block] > prose_chars[blocks[0]] and not block.is_header
    }
    return _with_ancestors(mains + headline_articles) | text_heavy


def _is_section_anchor(block: _Block, lines: list[_Line]) -> bool:
    """Return whether the block's id (e.g. "side-effects") is just a slug of its opening heading."""
    if (
        not block.anchor
        or block.first == block.end
        or lines[block.first].block.tag not in HEADING_TAGS
    ):
        return False
    anchor_words, heading_words = (
        re.findall(r"[^\W_]+", text.lower())
        for text in (block.anchor, lines[block.first].text)
    )
    return len(anchor_words) > 1 and anchor_words == heading_words


def _find_boilerplate_blocks(blocks: list[_Block], lines: list[_Line]) -> set[_Block]:
    """Return the blocks flagged as boilerplate and their descendants.

    Content wrappers, section anchors and headings in an article's header are exempt.
    """
    wrappers = _find_content_wrappers(blocks, lines)
    article_blocks = set()
    boilerplate = set()
    for block in blocks:
        if block.tag in ("article", "main") or block.parent in article_blocks:
            article_blocks.add(block)
        is_exempt = (
            block in wrappers
            or block in article_blocks
            and _is_section_anchor(block, lines)
        )
        is_article_heading = (
            block.tag in HEADING_TAGS
            and block.parent.is_header
            and block in article_blocks
            and block.parent.parent not in boilerplate
        )
        if (
            block.is_furniture
            and not is_exempt
            or block.parent in boilerplate
            and not is_article_heading
        ):
            boilerplate.add(block)
    return boilerplate


def _find_comment_sections(lines: list[_Line]) -> Iterator[slice]:
    """Yield line ranges from a heading such as "3 comments" to the end of its enclosing block.

    The heading is treated as article content if it comes first or a sibling section follows it.
    """
    headings = [i for i, line in enumerate(lines) if line.block.tag in HEADING_TAGS]
    comment_headings = {
        i for i in headings[1:] if _COMMENTS_HEADING.fullmatch(lines[i].text)
    }
    section_headings = (
        i
        for i in headings
        if not (i in comment_headings or _BOX_LABEL.fullmatch(lines[i].text))
    )
    last_section = {lines[i].block.outline_place: i for i in section_headings}
    for i in comment_headings:
        block = lines[i].block
        if last_section.get(block.outline_place, 0) < i:
            while block.end - block.first == 1:
                block = block.parent
            yield slice(i, block.end)


def _find_labelled_boxes(lines: list[_Line]) -> Iterator[slice]:
    """Yield the line range of each box that starts with a label or notice and has no headline."""
    cumulative_chars = np.cumsum([0, *(len(line.text) for line in lines)])
    cumulative_headlines = np.cumsum([0, *(line.block.tag == "h1" for line in lines)])
    for i, line in enumerate(lines):
        is_label = _BOX_LABEL.fullmatch(line.text)
        box = line.block
        if not (is_label or _NOTICE.match(line.text)):
            continue
        while box.tag in TEXT_BLOCK_TAGS and box.first == i:
            box = box.parent
        starts_box = box.first == i and box.tag not in _CONTENT_ROOT_TAGS
        is_box_sized = (
            line.block.tag in HEADING_TAGS
            or cumulative_chars[box.end] - cumulative_chars[i] <= _BOX_CHARS
        )
        if (
            starts_box
            and is_box_sized
            and cumulative_headlines[box.end] == cumulative_headlines[i]
        ):
            yield slice(i, box.end)
        elif is_label and line.block.tag == "p":
            yield slice(i, i + 1)


def _boilerplate_mask(blocks: list[_Block], lines: list[_Line]) -> np.ndarray:
    """Return a boolean mask of the lines that markup or labels identify as boilerplate."""
    boilerplate_blocks = _find_boilerplate_blocks(blocks, lines)
    mask = np.array([line.block in boilerplate_blocks for line in lines], bool)
    for span in (*_find_comment_sections(lines), *_find_labelled_boxes(lines)):
        mask[span] = True
    return mask


def gaussian_smooth(ratios: np.ndarray, sigma: float = SMOOTHING_SIGMA) -> np.ndarray:
    """Smooth the ratios with a Gaussian kernel, zero-padding both ends."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return np.convolve(ratios, kernel / kernel.sum())[radius:-radius]


def cluster_threshold(values: np.ndarray) -> float:
    """Return the two-cluster threshold that minimizes within-cluster variance (Otsu's method).

    A zero is added to the values to anchor the lower cluster.
    """
    sorted_values = np.sort(np.append(values, 0))
    sums = sorted_values.cumsum()
    counts = np.arange(1, len(sorted_values))
    lower_means = sums[:-1] / counts
    upper_means = (sums[-1] - sums[:-1]) / counts[::-1]
    best_split = np.argmax(counts * counts[::-1] * (upper_means - lower_means) ** 2)
    return (lower_means[best_split] + upper_means[best_split]) / 2


def _map_blocks_to_containers(blocks: list[_Block]) -> dict[_Block, _Block]:
    """Map each block to its enclosing article, or else to the nearest grouping (non-text) block."""
    containers = {blocks[0]: blocks[0]}
    for block in blocks[1:]:
        parent_container = containers[block.parent]
        containers[block] = (
            parent_container
            if block.tag in TEXT_BLOCK_TAGS or parent_container.tag == "article"
            else block
        )
    return containers


def _find_comment_threads(blocks: list[_Block], lines: list[_Line]) -> set[_Block]:
    """Return the blocks made up solely of multiple posts, each a short bare byline plus text."""
    post_counts = Counter()
    post_line_counts = Counter()
    for block in blocks:
        if block.end - block.first > 1 and block.tag not in TEXT_BLOCK_TAGS:
            first_line = lines[block.first]
            if first_line.block is block and len(first_line.text) <= _BYLINE_CHARS:
                post_counts[block.parent] += 1
                post_line_counts[block.parent] += block.end - block.first
    return {
        x
        for x in post_counts
        if post_counts[x] > 1 and post_line_counts[x] == x.end - x.first
    }


def _find_peripheral_ranges(
    blocks: list[_Block], lines: list[_Line], char_counts: np.ndarray
) -> Iterator[slice]:
    """Yield line ranges outside `main`, above a leading headline, or in a minor column/thread."""
    mains = (
        block for block in blocks if block.tag == "main" and block.first < block.end
    )
    main = next(mains, blocks[0])
    first, end = (
        (main.first, main.end)
        if char_counts[main.first : main.end].any()
        else (0, len(lines))
    )
    yield from (slice(0, first), slice(end, len(lines)))

    headings = (
        i
        for i in range(first, end)
        if char_counts[i] and lines[i].block.tag in HEADING_TAGS
    )
    first_heading = next(headings, first)
    if (
        lines[first_heading].block.tag != "h1"
        or not char_counts[first_heading + 1 : end].any()
    ):
        return
    yield slice(first, first_heading)
    container = lines[first_heading].block.parent
    container_chars = char_counts[container.first : container.end].sum()
    threads = _find_comment_threads(
        [block for block in blocks if block.first >= container.end], lines
    )
    for candidate in blocks:
        is_column = candidate.tag == "td" or _COLUMN_NAME.search(candidate.name)
        if is_column and candidate.parent is container.parent or candidate in threads:
            if char_counts[candidate.first : candidate.end].sum() < container_chars:
                yield slice(candidate.first, candidate.end)


def _find_upper_cluster(lines: list[_Line], char_counts: np.ndarray) -> dict[int, int]:
    """Map line index to region ID for lines in the upper cluster before and after smoothing."""
    ratios = char_counts / np.maximum([line.tags for line in lines], 1)
    smoothed = gaussian_smooth(ratios)
    threshold = cluster_threshold(smoothed)
    region_ids = np.cumsum(smoothed < threshold)
    dense_lines = np.flatnonzero(
        (smoothed >= threshold) & (ratios >= threshold)
    ).tolist()
    return {i: region_ids[i] for i in dense_lines or [ratios.argmax()]}


def _find_dense_lines(
    blocks: list[_Block], lines: list[_Line], char_counts: np.ndarray
) -> dict[int, int]:
    """Return the upper cluster after excluding peripheral ranges with at most one dense line."""
    dense_lines = _find_upper_cluster(lines, char_counts)
    filtered_counts = char_counts.copy()
    for span in _find_peripheral_ranges(blocks, lines, char_counts):
        if sum(i in dense_lines for i in range(span.start, span.stop)) <= 1:
            filtered_counts[span] = 0
    return (
        dense_lines
        if np.array_equal(filtered_counts, char_counts)
        else _find_upper_cluster(lines, filtered_counts)
    )


def _expand_to_similar_siblings(
    blocks: list[_Block], containers: set[_Block], headline_containers: set[_Block]
) -> Iterator[slice]:
    """Yield each container's line range, plus the range from its first to last similar sibling."""
    sibling_groups = {}
    for block in containers:
        yield slice(block.first, block.end)
        under_headline = (
            block.parent in headline_containers
            and block.parent.tag not in ("html", "body")
        )
        if block.tag != "article" and (
            block.name or block.tag == "section" or under_headline
        ):
            sibling_groups[block.parent, block.tag, block.name] = []
    for block in blocks:
        group_key = block.parent, block.tag, block.name
        if group_key in sibling_groups and (
            block in containers or not block.has_groups
        ):
            sibling_groups[group_key].append(block)
    yield from (
        slice(siblings[0].first, siblings[-1].end)
        for siblings in sibling_groups.values()
    )


def _find_headline_and_lead(
    headline: int,
    content_start: int,
    line_containers: list[_Block],
    char_counts: np.ndarray,
) -> slice:
    """Return the headline and lead range, unless other text separates it from `content_start`."""
    container = line_containers[headline]
    if container.tag == "article":
        return slice(container.first, container.end)
    if container.tag in ("html", "body"):
        is_separated = any(
            char_counts[i] and line_containers[i] is not container
            for i in range(headline, content_start)
        )
    else:
        is_separated = char_counts[container.end : content_start].any()
    return slice(
        headline, headline if is_separated else min(container.end, content_start)
    )


def _content_mask(
    blocks: list[_Block], lines: list[_Line], char_counts: np.ndarray
) -> np.ndarray:
    """Return a boolean mask of the lines in content regions, expanded using the DOM structure."""
    containers = _map_blocks_to_containers(blocks)
    dense_lines = _find_dense_lines(blocks, lines, char_counts)
    line_containers = [containers[line.block] for line in lines]
    container_chars = Counter()
    mask = np.zeros(len(lines), bool)
    last_line_by_region = {}
    for i, region in dense_lines.items():
        mask[last_line_by_region.get(region, i) : i + 1] = True
        last_line_by_region[region] = i
        container_chars[line_containers[i]] += char_counts[i]

    # An ancestor of the largest container may span the whole page, so add only its direct lines.
    main_ancestors = _with_ancestors(
        [max(container_chars, key=container_chars.__getitem__).parent]
    )
    headlines = [
        i for i, line in enumerate(lines) if line.block.tag == "h1" and char_counts[i]
    ]
    for span in _expand_to_similar_siblings(
        blocks,
        container_chars.keys() - main_ancestors,
        {line_containers[i] for i in headlines},
    ):
        mask[span] = True
    mask |= [container in container_chars for container in line_containers]

    # Include subheadings and short paragraphs between containers, which sit directly in an ancestor.
    first, last = np.flatnonzero(mask)[[0, -1]]
    enclosing_blocks = _with_ancestors(list(container_chars))
    mask[first : last + 1] |= [
        container in enclosing_blocks for container in line_containers[first : last + 1]
    ]

    first_dense_line = min(dense_lines)
    headlines_above = [i for i in headlines if i <= first_dense_line]
    if headlines_above and not mask[headlines_above[-1]]:
        mask[
            _find_headline_and_lead(
                headlines_above[-1],
                headlines_above[-1] + mask[headlines_above[-1] :].argmax(),
                line_containers,
                char_counts,
            )
        ] = True
    elif headlines and not mask[headlines].any():
        mask[
            _find_headline_and_lead(headlines[0], first, line_containers, char_counts)
        ] = True
    return mask


def html_to_main_text(html: str) -> str:
    """Return the main text in document order, one block per line, separated by blank lines."""
    page = _LineSegmenter().read(html)
    lines = page.lines
    is_boilerplate = _boilerplate_mask(page.blocks, page.lines)
    char_counts = (
        np.array([len(line.text) - line.link_chars for line in lines], int)
        * ~is_boilerplate
    )
    if not (char_counts > 0).any():
        return ""

    def should_keep(line: _Line) -> bool:
        is_prose = line.block.tag == "p" or line.block.tag in HEADING_TAGS
        is_mostly_links = 5 * line.link_chars > 4 * len(line.text)
        return is_prose or not is_mostly_links

    content_indices = np.flatnonzero(
        _content_mask(page.blocks, lines, char_counts)
    ).tolist()
    return "\n\n".join(
        lines[i].text
        for i in content_indices
        if not is_boilerplate[i] and should_keep(lines[i])
    )


def extract_main_text(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """Replace the HTML column with `text` and `n_chars`, keeping every row and without a shuffle.

    Existing columns with those names are overwritten. The text is empty if the HTML is null, empty
    or has no content. Malformed markup is parsed best-effort, and line breaks become spaces.
    """

    @F.arrow_udf("string")
    def extract_text_udf(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [html_to_main_text(html.as_py()) for html in html_batch], pa.string()
        )

    extracted_df = pages.withColumn(
        "text", extract_text_udf(sanitized_text(html_column))
    )
    result_df = extracted_df.withColumn("n_chars", F.length("text").cast("bigint"))
    return result_df if html_column == "text" else result_df.drop(html_column)
