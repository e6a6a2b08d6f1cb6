"""Extract the main text of web pages by diffing each page against its nearest neighbours on the same site.

Adjacent pages in a host's URL tree share a template. Aligning their lines by longest common subsequence (LCS)
identifies the template, and the remaining lines are page-specific content. A neighbour may also be another version
of the same story, so a second neighbour must agree, and one of the two must be dissimilar to the page.
Markup corrects the two cases that a diff misclassifies: adverts and comments that vary between pages,
and paragraphs of a marked-up article that also happen to appear in the neighbours' articles.

Only line hashes are sorted and paired, range-partitioned by path so that hosts of any size can be handled.
The line text is shuffled once, compressed, to join it with the selected line indices.
"""

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from enum import IntFlag
from functools import lru_cache
from html import unescape

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    coalesce,
    col,
    concat,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from lossbook.llm.arrays import Texts
from lossbook.llm.corpus import read_corpus
from lossbook.llm.url_filter import url_host, url_path
from lossbook.scans import SLICE, scan
from lossbook.session import ship_library
from lossbook.storage import releasing_shuffles, scratch_path

# Lines of at least this many characters count as prose, which needs more evidence to remove than a short label.
MIN_PROSE_LENGTH = 80

_PAGE_KEYS = ["host", "path", "digest"]
_LINE_DTYPE = np.dtype([("hash", "<u8"), ("length", "<u4"), ("role", "u1")])
_PARSED_PAGE_TYPE = pa.struct([("lines", pa.binary()), ("outline", pa.binary())])
_LINE_SELECTION_TYPE = pa.struct(
    [("kept", pa.list_(pa.int32())), ("deleted", pa.int64())]
)


def extract_page_texts(spark: SparkSession, source: str) -> DataFrame:
    """Read the corpus pages and extract the main text of each."""
    pages = read_corpus(spark, source, "pages")
    return extract_main_text(pages.select("page_id", "url", "html"))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Replace each page's `html` with its main `text`: its blocks in document order, one per line.

    `n_chars` is the text length in code points. `n_template_lines` is the number of lines removed because they
    are shared with the page's neighbours: the two preceding and two following pages in path order.
    A page with no host, or the only page on its host, is classified by markup alone. Null or empty `html` yields
    empty text, very long `html` is not truncated, and empty input yields no rows. Rows with the same host, path
    and lines are treated as one page and get the same result, so a page is never diffed against itself. IDs are
    not used, and other columns pass through regardless of their names.
    """
    spark = pages.sparkSession
    ship_library(spark)

    @arrow_udf(from_arrow_type(_PARSED_PAGE_TYPE))
    def parse_html(column: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_parse_pages(batch) for batch in Texts.of(column).slices()]
        )

    @arrow_udf(from_arrow_type(_LINE_SELECTION_TYPE))
    def select_lines(page_outlines: pa.Array, neighbour_outlines: pa.Array) -> pa.Array:
        return pa.array(
            map(
                _select_main_lines,
                page_outlines.to_pylist(),
                neighbour_outlines.to_pylist(),
            ),
            _LINE_SELECTION_TYPE,
        )

    @arrow_udf("string")
    def assemble_text(lines: pa.Array, kept_indices: pa.Array) -> pa.Array:
        decompress = zstandard.ZstdDecompressor().decompress
        decompressed = (decompress(page).split(b"\n") for page in lines.to_pylist())
        texts = (
            b"\n".join(page[i] for i in indices)
            for page, indices in zip(decompressed, kept_indices.to_pylist())
        )
        return pa.array(texts, pa.string())

    # Nest the input columns in a struct to avoid name collisions with intermediate columns.
    parsed = pages.select(
        struct("*").dropFields("html").alias("row"),
        url_host("url").alias("host"),
        url_path("url").alias("path"),
        parse_html("html").alias("parsed"),
    ).withColumn("digest", xxhash64("parsed.outline"))

    scratch_dir = scratch_path(spark, "page-differences")
    with releasing_shuffles(spark):
        outlines = (
            parsed.select(*_PAGE_KEYS, "parsed.outline")
            .dropDuplicates(_PAGE_KEYS)
            .repartitionByRange(*_PAGE_KEYS)
        )
        outlines.withColumn(SLICE, spark_partition_id()).write.parquet(
            f"{scratch_dir}/outlines"
        )
        outlines = spark.read.parquet(f"{scratch_dir}/outlines")

        page = col("outline")
        before = col("before")
        after = col("after")
        order_cols = ["path", "digest"]
        paired = scan(
            outlines,
            ["host"],
            order_cols,
            previous={"before": page},
            following={"after": page},
        )
        previous_two = {"back": array(page, before)}
        next_two = {"on": array(page, after)}
        paired = scan(
            paired, ["host"], order_cols, previous=previous_two, following=next_two
        )
        neighbours = array_compact(
            concat(coalesce("back", array()), coalesce("on", array()))
        )
        neighbours = when(col("host") != "", neighbours).otherwise(array())
        paired.select(
            *_PAGE_KEYS, select_lines(page, neighbours).alias("chosen")
        ).write.parquet(f"{scratch_dir}/chosen")
        selections = spark.read.parquet(f"{scratch_dir}/chosen")

    # Force a sort-merge join: the selections grow with the page count and compress so well in Parquet that
    # file size underestimates the cost of a broadcast.
    texts = (
        parsed.select("row", *_PAGE_KEYS, "parsed.lines")
        .join(selections.hint("merge"), _PAGE_KEYS)
        .withColumn("text", assemble_text("lines", "chosen.kept"))
    )
    output_row = (
        col("row")
        .withField("text", col("text"))
        .withField("n_chars", F.length("text").cast("long"))
        .withField("n_template_lines", col("chosen.deleted"))
    )
    return texts.select(output_row.alias("row")).select("row.*")


def _parse_pages(pages: Texts) -> pa.Array:
    """Parse each page into compressed `lines` and an `outline` of each line's hash, length and role.

    Lines that can never be kept are stored as empty strings.
    """
    compress = zstandard.ZstdCompressor().compress
    rows = []
    for html in pages.column().view(pa.binary()).to_pylist():
        lines, roles = extract_visible_lines(html.decode(errors="replace"))
        outline = np.array(
            list(zip(map(xxhash.xxh3_64_intdigest, lines), map(len, lines), roles)),
            _LINE_DTYPE,
        )
        is_boilerplate = (_text_lengths(outline) == 0).tolist()
        text = "\n".join(
            "" if dropped else line for line, dropped in zip(lines, is_boilerplate)
        )
        rows.append((compress(text.encode()), outline.tobytes()))
    return pa.array(rows, _PARSED_PAGE_TYPE)


def _select_main_lines(
    outline: bytes, neighbours: list[bytes]
) -> tuple[np.ndarray, int]:
    """Return the indices of the page's main-content lines and the number of template lines removed."""
    lines = np.frombuffer(outline, _LINE_DTYPE)
    is_prose, in_main, in_article, is_boilerplate, is_wrapped = (
        lines["role"] & role.value > 0 for role in Role
    )
    is_template = template_line_mask(
        lines, [np.frombuffer(neighbour, _LINE_DTYPE) for neighbour in neighbours]
    )
    is_candidate = ~is_template | is_prose & (in_main | in_article)

    # A wrapper that holds most of the page-specific content is not boilerplate.
    content_lengths = lines["length"] * (
        is_candidate & (in_main | in_article | (lines["length"] >= MIN_PROSE_LENGTH))
    )
    if content_lengths[is_wrapped].sum() > content_lengths[~is_boilerplate].sum():
        is_boilerplate &= ~is_wrapped
    is_content = is_candidate & ~is_boilerplate
    is_selected = next(
        (
            mask
            for mask in (is_content & in_article, is_content & in_main)
            if mask.any()
        ),
        is_content,
    )
    return np.flatnonzero(is_selected).astype(np.int32), int(np.sum(~is_candidate))


def template_line_mask(
    lines: np.ndarray, neighbours: Sequence[np.ndarray]
) -> np.ndarray:
    """Return a mask of the lines that align with at least two neighbours, including one dissimilar to the page.

    A neighbour is dissimilar if at most half of the longer text is shared. Neighbours that share no lines
    (a different template) or all of the text (a duplicate) are ignored. With weaker evidence, only short lines
    are flagged: those matching a single dissimilar neighbour, or else those matching all of several similar ones.
    """
    weights = _text_lengths(lines)
    total_length = weights.sum()
    match_masks = []
    dissimilar_masks = []
    for neighbour in neighbours:
        is_shared = lcs_mask(lines["hash"], neighbour["hash"])
        shared_length = weights[is_shared].sum()
        if is_shared.any() and shared_length < total_length:
            match_masks.append(is_shared)
            if 2 * shared_length <= max(total_length, _text_lengths(neighbour).sum()):
                dissimilar_masks.append(is_shared)
    votes = np.sum(match_masks, axis=0)
    is_short = lines["length"] < MIN_PROSE_LENGTH
    if not dissimilar_masks:
        return is_short & (votes == len(match_masks)) & (len(match_masks) > 1)
    return np.any(dissimilar_masks, axis=0) & (
        votes > 1 if len(match_masks) > 1 else is_short
    )


def _text_lengths(lines: np.ndarray) -> np.ndarray:
    """Return each line's length, or 0 if its markup alone excludes it."""
    return lines["length"] * (
        lines["role"] & (_IS_FURNITURE | _IS_WRAPPED) != _IS_FURNITURE
    )


def lcs_mask(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return a mask of the values in `left` that belong to a longest common subsequence with `right`."""
    in_both = set(left.tolist()).intersection(right.tolist()).__contains__
    left_mask, right_mask = (
        np.fromiter(map(in_both, side.tolist()), bool, len(side))
        for side in (left, right)
    )
    if not np.array_equal(left[left_mask], right[right_mask]):
        candidates = np.flatnonzero(left_mask)
        left_mask = np.zeros(len(left), bool)
        left_mask[
            list(_lcs_positions(candidates, left[candidates], right[right_mask]))
        ] = True
    return left_mask


def _lcs_positions(
    positions: np.ndarray, left: np.ndarray, right: np.ndarray
) -> Iterator[int]:
    """Yield the `positions` of the `left` values in an LCS, using Hirschberg's linear-memory algorithm.

    The common prefix and suffix are matched directly.
    """
    prefix_len = _common_prefix_length(left, right)
    suffix_len = _common_prefix_length(
        left[prefix_len:][::-1], right[prefix_len:][::-1]
    )
    yield from positions[:prefix_len]
    yield from positions[len(left) - suffix_len :]
    positions, left, right = (
        values[prefix_len : len(values) - suffix_len]
        for values in (positions, left, right)
    )
    if len(left) <= 1 or not len(right):
        yield from positions[np.isin(left, right)] if len(left) and len(right) else ()
        return
    mid = len(left) // 2
    split = np.argmax(
        _lcs_lengths(left[:mid], right)
        + _lcs_lengths(left[mid:][::-1], right[::-1])[::-1]
    )
    yield from _lcs_positions(positions[:mid], left[:mid], right[:split])
    yield from _lcs_positions(positions[mid:], left[mid:], right[split:])


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    mismatches = np.flatnonzero(left[:length] != right[:length])
    return mismatches[0] if len(mismatches) else length


def _lcs_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the LCS length of `left` with each prefix of `right`."""
    lengths = np.zeros(len(right) + 1, np.int32)
    for value in left:
        np.maximum.accumulate(
            np.maximum(lengths[1:], lengths[:-1] + (right == value)), out=lengths[1:]
        )
    return lengths


class Role(IntFlag):
    """Line roles derived from markup. No flags are set on a page without semantic markup."""

    # A paragraph, heading, list item or table cell.
    PROSE = 1
    MAIN = 2
    ARTICLE = 4
    # Boilerplate: a menu, header, footer, sidebar, notice, advert, form or reader comment.
    FURNITURE = 8
    # Marked as boilerplate only by a form, or by a label on an article's ancestor. Either may wrap the whole page.
    WRAPPED = 16


def _names(text: str) -> frozenset[str]:
    return frozenset(text.split())


# Tag names by category, from the HTML standard.
_VOID_TAGS = _names(
    "area base br col embed hr img input link meta param source track wbr"
)
_HEADING_TAGS = _names("h1 h2 h3 h4 h5 h6")
_PROSE_TAGS = _HEADING_TAGS | _names(
    "article blockquote caption dd dt figcaption li p pre td th"
)
_BOILERPLATE_TAGS = _names("aside dialog footer form header menu nav")
_CONTAINER_TAGS = _names(
    "address body br center details div dl fieldset figure hgroup hr html main ol section summary"
)
_BLOCK_TAGS = (
    _PROSE_TAGS
    | _BOILERPLATE_TAGS
    | _CONTAINER_TAGS
    | _names("table tbody tfoot thead tr ul")
)
_IGNORED_TAGS = _names("audio button canvas label object select svg template video")
# The open elements that each start tag implicitly closes. Every block also closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": "li",
    "dt": "dt dd",
    "dd": "dt dd",
    "td": "td th",
    "th": "td th",
    "tr": "td th tr",
}

# Words that commonly identify boilerplate in IDs, classes and ARIA roles.
_BOILERPLATE_WORDS = _names(
    """ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies dialog disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice
    pager pagination popup promo related replies reply respond share sharing side sidebar signup social sponsor
    sponsored subscribe topbar widget"""
)
# Boilerplate words that are also ordinary words, as in "side-effects", and the layout words that disambiguate them.
_AMBIGUOUS_WORDS = _names(
    "alert complementary dialog menu modal notice related replies reply respond share sharing side social"
)
_LAYOUT_WORDS = _names(
    """area article articles bar block bottom box buttons container content form inline item items left link links list
    main media page panel post posts reader right section site slot stories this thread top unit user wrap wrapper"""
)
_COMMENT_WORDS = _names("comment comments disqus replies")
_CONTENT_NAMES = re.compile(
    r"(?:article|entry|post|story)(?:[-_]*(?:body|content|text))?|(main[-_]?)?content|main"
)
# A label with one of these before its last word describes the layout or the topic, as in "has-sidebar".
_QUALIFIERS = _names("category has is no tag with without")

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1[^>]*>?|\Z)
    | <(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?
    | <[!?/][^>]*>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NOT_DISPLAYED = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")

# State flags of an open element, in addition to its roles. _SUSPECT marks a label that may just name a topic,
# so article prose inside it is kept. _CERTAIN marks boilerplate that is never a page wrapper, so an article
# inside it is a teaser or a comment.
_HIDDEN = 32
_LINK = 64
_ARTICLE_HEADER = 128
_SUSPECT = 256
_CERTAIN = 512
_IS_PROSE, _IS_MAIN, _IS_ARTICLE, _IS_FURNITURE, _IS_WRAPPED = map(int, Role)
_NON_CONTENT_FLAGS = _LINK | _IS_FURNITURE | _SUSPECT


def extract_visible_lines(html: str) -> tuple[list[str], list[int]]:
    """Return each block's text and `Role` in document order, with entities decoded and whitespace collapsed.

    Malformed HTML is handled much as in browsers: unmatched end tags are ignored and unclosed elements end with
    their parent.
    """
    parser = _PageParser()
    parts = _MARKUP.split(html)
    parser.add_text(parts[0])
    for slash, name, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if slash:
            parser.close(name.lower())
        elif name:
            parser.open(name.lower(), attributes)
        if text:
            parser.add_text(text)
    parser.end_line()
    return parser.lines, parser.roles


class _PageParser:
    def __init__(self) -> None:
        self.lines: list[str] = []
        self.roles: list[int] = []
        # Open elements as (tag name, state flags, stack index of the innermost block at that depth).
        self._stack = [("", 0, 0)]
        self._open_names: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._only_links = True
        self._seen = 0

    def add_text(self, text: str) -> None:
        state = self._stack[-1][1]
        if not state & _HIDDEN:
            self._pieces.append(unescape(text))
            if self._only_links and not state & _NON_CONTENT_FLAGS:
                self._only_links = not any(map(str.isalnum, self._pieces[-1]))
            self._seen |= state

    def end_line(self) -> None:
        if line := " ".join("".join(self._pieces).split()):
            block_tag, state, _ = self._stack[self._stack[-1][2]]
            in_article_prose = state & _IS_PROSE and state & (_IS_ARTICLE | _IS_MAIN)
            is_menu = (
                self._only_links and self._seen & _NON_CONTENT_FLAGS or state & _SUSPECT
            ) and not in_article_prose
            if is_menu or state & _ARTICLE_HEADER and block_tag not in _HEADING_TAGS:
                state |= _IS_FURNITURE
            self.lines.append(line)
            self.roles.append(state % _HIDDEN)
        self._pieces, self._only_links, self._seen = [], True, 0

    def open(self, name: str, attributes: str) -> None:
        is_block = name in _BLOCK_TAGS
        if is_block:
            if self._pieces:
                self.end_line()
            tags_to_close = _tags_closed_by(name)
            while self._stack[block_index := self._stack[-1][2]][0] in tags_to_close:
                self._close_from(block_index)
        if name not in _VOID_TAGS and (
            is_block or name == "a" or not attributes.endswith("/")
        ):
            _, inherited, block_index = self._stack[-1]
            state = _element_state(
                name, inherited, _attribute_flags(attributes) if attributes else 0
            )
            self._stack.append(
                (name, state, len(self._stack) if is_block else block_index)
            )
            self._open_names[name] += 1

    def close(self, name: str) -> None:
        is_block = name in _BLOCK_TAGS
        if is_block and self._pieces:
            self.end_line()
        if self._open_names[name]:
            index = len(self._stack) - 1
            while self._stack[index][0] != name:
                index -= 1
            # Closing a formatting-only element, as in <b><p></b>, does not close the blocks inside it.
            if (
                is_block
                or index > self._stack[-1][2]
                or self._stack[index][1] != self._stack[index - 1][1]
            ):
                if index <= self._stack[-1][2]:
                    self.end_line()
                self._close_from(index)

    def _close_from(self, index: int) -> None:
        while len(self._stack) > index:
            self._open_names[self._stack.pop()[0]] -= 1


@lru_cache(maxsize=None)
def _tags_closed_by(block: str) -> frozenset[str]:
    return (
        frozenset()
        if block == "br"
        else _names("p " + _IMPLIED_END_TAGS.get(block, ""))
    )


@lru_cache(maxsize=4096)
def _element_state(name: str, inherited: int, declared: int) -> int:
    """Compute an element's state flags from its tag, its parent's state and the flags its attributes declare."""
    if name in ("html", "body"):
        return inherited
    if name not in _BLOCK_TAGS:
        return (
            inherited
            | declared
            | (_HIDDEN if name in _IGNORED_TAGS else _LINK if name == "a" else 0)
        )
    in_content = inherited & (_IS_ARTICLE | _IS_MAIN)
    if name == "header" or declared & _ARTICLE_HEADER:
        declared |= _ARTICLE_HEADER if in_content else _IS_FURNITURE
    elif name in _BOILERPLATE_TAGS or declared & _SUSPECT and not in_content:
        declared |= _IS_FURNITURE
    state = (
        inherited & ~_IS_PROSE | declared | (_IS_PROSE if name in _PROSE_TAGS else 0)
    )
    if declared & _IS_FURNITURE:
        state &= ~_IS_WRAPPED
    if name == "main":
        return (
            state
            & ~(_IS_FURNITURE | _IS_WRAPPED | _ARTICLE_HEADER | _SUSPECT | _CERTAIN)
            | _IS_MAIN
        )
    if name == "article":
        is_wrapped = state & _IS_FURNITURE and not state & _CERTAIN
        return (
            state & ~(_ARTICLE_HEADER | _SUSPECT)
            | _IS_ARTICLE
            | (_IS_WRAPPED if is_wrapped else 0)
        )
    if name == "form":
        return state | (0 if inherited & (_IS_FURNITURE | _IS_ARTICLE) else _IS_WRAPPED)
    return state | (_CERTAIN if name in _BOILERPLATE_TAGS else 0)


def _attribute_flags(attributes: str) -> int:
    flags = 0
    for name, *values in _ATTRIBUTE.findall(attributes.lower()):
        value = "".join(values)
        if name in ("class", "id", "role", "itemprop"):
            for label in value.split():
                flags |= _label_flags(label, name == "id")
        elif name == "hidden" or name == "style" and _NOT_DISPLAYED.search(value):
            flags |= _HIDDEN
    return flags


@lru_cache(maxsize=4096)
def _label_flags(label: str, is_id: bool) -> int:
    """Return the flags implied by a class, id, role or itemprop label.

    IDs are often generated from headings, so all of their words are treated as ambiguous.
    """
    words = re.findall("[a-z]+", label)
    if not words or not _QUALIFIERS.isdisjoint(words[:-1]):
        return 0
    if matches := _BOILERPLATE_WORDS.intersection((words[0], words[-1])):
        if (is_id or matches <= _AMBIGUOUS_WORDS) and not (
            _BOILERPLATE_WORDS | _LAYOUT_WORDS
        ).issuperset(words):
            return _SUSPECT
        return _IS_FURNITURE | (_CERTAIN if matches & _COMMENT_WORDS else 0)
    if "header" in (words[0], words[-1]):
        return _ARTICLE_HEADER
    return _IS_MAIN if _CONTENT_NAMES.fullmatch(label) else 0
