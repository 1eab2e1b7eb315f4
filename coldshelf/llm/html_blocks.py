"""Segment HTML into text blocks annotated with text metrics and ancestor element context."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from html.parser import HTMLParser
from itertools import count
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from coldshelf.llm.frames import sanitize_text

# Tag groups: headings, block-level elements, block containers, void elements, elements not rendered
# as text, boilerplate around an article, and inline boxes.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset("""
    address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr html legend li main menu nav ol p pre section
    summary table tbody td tfoot th thead tr ul
    """.split())
CONTAINER_TAGS = frozenset("article div main section td".split())
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title"
    " video".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
INLINE_BOX_TAGS = frozenset("ins small span".split())

# Keywords in a class, id or role that indicate boilerplate, and patterns that identify the article.
BOILERPLATE_WORDS = frozenset("""
    ad ads adsbygoogle advert advertisement advertising adverts banner breadcrumb breadcrumbs
    comment commentlist comments complementary consent contentinfo cookie cookies copyright dialog
    disclaimer footer gdpr masthead menu modal nav navbar navigation newsletter notice pager
    pagination popup promo related replies reply share sharing sidebar signup social sponsor
    sponsored subscribe toolbar widget
    """.split())
ARTICLE_NAME_PATTERN = re.compile(
    r"article|(article|entry|post|story)[-_]*(body|content|text)"
)
ARTICLE_HEADER_NAME_PATTERN = re.compile(r"(article|entry|post|story)[-_]*header")
MAIN_NAME_PATTERN = re.compile(r"main([-_]?content)?")
# Matches a comment section heading in English, German, French or Spanish.
COMMENTS_HEADING_PATTERN = re.compile(
    r"[\W\d]*((readers?'? |user )?comments?|replies|(add|leave|post|write) a (comment|reply)"
    r"|(leser)?kommentare?|commentaires?|comentarios?)[\W\d]*"
)
# Modifier classes such as "has-sidebar" or "tag-cookies" do not identify an element's purpose.
MODIFIER_CLASS_PATTERN = re.compile(
    r"(^|[-_])(has|with|without|no|is|tag|category)[-_]"
)
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

NO_FURNITURE, FORM = "", "form"

_BLOCK_TYPE = pa.struct(
    {
        "text": pa.string(),
        "length": pa.int64(),
        "link_density": pa.float64(),
        "stop_density": pa.float64(),
        "container": pa.int64(),
        "article": pa.int64(),
        "furniture": pa.string(),
        "is_heading": pa.bool_(),
        "is_title": pa.bool_(),
        "in_main": pa.bool_(),
        "in_article": pa.bool_(),
    }
)


def extract_page_blocks(html: Column | str, stop_words: Iterable[str]) -> Column:
    """Extract a page's text blocks in document order, dropping any that cannot be article content.

    ``container`` and ``article`` are the IDs of the nearest ancestor of each type, or 0 if there is
    none. ``furniture`` is the innermost element name that indicates boilerplate, or `FORM`.
    """
    lowercase_stop_words = frozenset(word.lower() for word in stop_words)

    @arrow_udf(from_arrow_type(pa.list_(_BLOCK_TYPE)))
    def parse_blocks(pages: pa.Array) -> pa.Array:
        blocks = (
            _BlockParser(lowercase_stop_words).blocks_of(page.as_py()) for page in pages
        )
        return pa.array(blocks, pa.list_(_BLOCK_TYPE), size=len(pages))

    return parse_blocks(sanitize_text(html))


class _ElementContext(NamedTuple):
    """Context that text inherits from its enclosing element and that element's ancestors."""

    tag: str = ""
    is_unshown: bool = False
    is_surrounding: bool = False
    is_link: bool = False
    is_code: bool = False
    container: int = 0
    article: int = 0
    furniture: str = NO_FURNITURE
    block_tag: str = ""
    in_main: bool = False
    in_article: bool = False
    in_header: bool = False
    heads_article: bool = False

    def enter(
        self, tag: str, attributes: dict[str, str | None], element_id: int
    ) -> _ElementContext:
        is_link = tag == "a" and "href" in attributes
        # Links are scored by link density, and classes in code blocks are only syntax highlighting.
        use_names = attributes and not (
            is_link or self.is_code or tag in ("html", "body")
        )
        names = _tokenize_element_names(tag, attributes) if use_names else {}
        is_main = any(map(MAIN_NAME_PATTERN.fullmatch, [tag, *names]))
        is_article = any(map(ARTICLE_NAME_PATTERN.fullmatch, [tag, *names]))
        is_content = is_main or is_article
        is_header = tag == "header" or any(
            "header" in words for words in names.values()
        )
        boilerplate_names = " ".join(
            name for name, words in names.items() if words & BOILERPLATE_WORDS
        )
        is_excluded = tag in NON_TEXT_TAGS or bool(
            boilerplate_names and tag in INLINE_BOX_TAGS
        )
        # Ancestors of the main element are layout wrappers, even if they are named like a sidebar.
        parent_context = (
            _ElementContext() if "main" in (tag, attributes.get("role")) else self
        )
        return _ElementContext(
            tag=tag,
            is_unshown=self.is_unshown or is_excluded or _is_hidden(attributes),
            is_surrounding=parent_context.is_surrounding or tag in BOILERPLATE_TAGS,
            is_link=self.is_link or is_link,
            is_code=self.is_code or tag == "pre",
            container=element_id if tag in CONTAINER_TAGS else self.container,
            article=element_id if tag == "article" else self.article,
            furniture=boilerplate_names
            or (FORM if tag == "form" else parent_context.furniture),
            block_tag=tag if tag in BLOCK_TAGS else self.block_tag,
            in_main=self.in_main or is_main,
            in_article=self.in_article or is_article,
            in_header=not is_content and (self.in_header or is_header),
            heads_article=(
                self.heads_article
                or is_content
                or any(map(ARTICLE_HEADER_NAME_PATTERN.fullmatch, names))
            ),
        )


def _tokenize_element_names(
    tag: str, attributes: dict[str, str | None]
) -> dict[str, set[str]]:
    """Map each element name to its tokens, skipping heading IDs since they only repeat the text."""
    keys = ("class", "role", "itemprop", *(() if tag in HEADING_TAGS else ("id",)))
    names = " ".join(attributes.get(key) or "" for key in keys)
    names = re.sub("(?<=[a-z])(?=[A-Z])", "-", names).lower().split()
    return {
        name: set(re.findall("[a-z]+", name))
        for name in names
        if not MODIFIER_CLASS_PATTERN.search(name)
    }


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    if "hidden" in attributes or attributes.get("aria-hidden") == "true":
        return True
    return bool(HIDDEN_STYLE_PATTERN.search(attributes.get("style") or ""))


class _BlockParser(HTMLParser):
    """Splits a single page into text blocks at block-level tags and consecutive line breaks."""

    def __init__(self, stop_words: frozenset[str]):
        super().__init__()
        self._stop_words = stop_words
        self._open = [_ElementContext()]
        self._open_tags = Counter()
        self._pieces: list[tuple[str, _ElementContext]] = []
        self._blocks: list[dict] = []
        self._is_after_break = False
        self._numbers = count(1)

    def blocks_of(self, html: str) -> list[dict]:
        # HTMLParser fails on "<![" (a comment to browsers) and on very long character references.
        html = re.sub(r"&#[0-9]{99,};?", "\ufffd", html.replace("<![", "<! ["))
        self.feed(html.removeprefix("\ufeff"))
        # Flush the remaining input as text, unless the page is truncated inside a tag or comment.
        if not re.match("<[a-zA-Z/!?]", self.rawdata):
            self.close()
        self._end_block()
        return self._blocks

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS and self._open[-1].tag not in NON_TEXT_TAGS:
            self.handle_endtag("p")
        if tag == "a" or (
            tag in ("li", "dd", "dt", "td", "th") and self._open[-1].tag == tag
        ):
            self.handle_endtag(tag)
        if tag == "br":
            if self._is_after_break:
                self._end_block()
            self.handle_data(" ")
            self._is_after_break = True
        elif tag not in VOID_TAGS:
            self._open.append(
                self._open[-1].enter(tag, dict(attrs), next(self._numbers))
            )
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        target_open_count = self._open_tags[tag] - 1
        while self._open_tags[tag] > max(target_open_count, 0):
            self._open_tags[self._open.pop().tag] -= 1
        if tag in BLOCK_TAGS and not self._open[-1].is_unshown:
            self._end_block()

    def handle_data(self, data: str) -> None:
        if not (self._open[-1].is_unshown or self._open[-1].is_surrounding):
            self._pieces.append((data, self._open[-1]))
            self._is_after_break &= data.isspace()

    def _end_block(self) -> None:
        fragments, self._pieces = self._pieces, []
        words = "".join(text for text, _ in fragments).split()
        if not words:
            return
        text = " ".join(words)
        _, context = max(fragments, key=lambda fragment: len(fragment[0].strip()))
        link_length = sum(
            len(" ".join(data.split()))
            for data, element in fragments
            if element.is_link
        )
        is_heading = context.block_tag in HEADING_TAGS
        if (
            is_heading
            and not link_length
            and COMMENTS_HEADING_PATTERN.fullmatch(text.lower())
        ):
            self._skip_rest_of(context.container)
        elif not context.in_header or (is_heading and context.heads_article):
            stop_word_count = sum(
                word.strip(".,;:!?") in self._stop_words
                for word in text.lower().split()
            )
            self._blocks.append(
                {
                    **context._asdict(),
                    "text": text,
                    "length": len(text),
                    "link_density": link_length / len(text),
                    "stop_density": stop_word_count / len(words),
                    "is_heading": is_heading,
                    "is_title": context.block_tag == "h1" and link_length < len(text),
                }
            )

    def _skip_rest_of(self, container_id: int) -> None:
        for depth in reversed(range(len(self._open))):
            if self._open[depth].container != container_id:
                break
            self._open[depth] = self._open[depth]._replace(is_surrounding=True)
