"""Extract the main text of web pages with two-pass, rule-based block classification.

The first pass classifies each block independently by length, link density and stop-word density.
The second resolves ambiguous blocks from their nearest good or bad neighbours (based on
Pomikalek, "Removing Boilerplate and Duplicate Content from Web Corpora", 2011). Python only parses
the HTML into blocks and their features; both passes are column expressions and need no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_union,
    arrays_zip,
    col,
    concat,
    exists,
    explode,
    lit,
    regexp_extract_all,
    repeat,
    reverse,
    right,
    size,
    split,
    struct,
    transform,
    translate,
    when,
)

from coldshelf.llm.frames import repartition_if_small, evaluate_once
from coldshelf.llm.html_blocks import FORM, NO_FURNITURE, extract_page_blocks

# The most common function words of English, German, French and Spanish, in that order.
STOP_WORDS = frozenset("""
    a about all an and are as at be been but by can for from had has have he her his i if in is it
    its not of on or our she so that the their there they this to was we were which will with you
    aber als am auch auf aus bei das dass dem den der des die ein eine einen er es für hat ich im
    ist mit nach nicht oder sich sie sind und von war wie wir wird zu
    à au aux avec ce dans de du elle en est et il je la le les mais ne nous ou par pas plus pour que
    qui sa se son sont sur un une vous
    al como con del el este las lo los más no o para pero por sin su sus una y ya
    """.split())

# Sentence-ending punctuation in Latin, East Asian, Arabic and Indic scripts.
SENTENCE_END_PATTERN = r"[.!?…。！？؟।]\P{Alnum}*$"
# Common phrases in copyright and cookie notices.
LEGAL_NOTICE_PATTERN = "(?i)©|all rights reserved|(we use|site uses) cookies"

_GOOD, _BAD, _NEAR_GOOD, _SHORT = "GBNS"
_IS_TITLE = itemgetter("is_title")


@dataclass(frozen=True)
class BlockRules:
    """Thresholds for block classification.

    Lengths are in characters; densities are fractions of a block's characters or words.
    """

    short_length: int = 70
    long_length: int = 200
    low_stop_density: float = 0.1
    high_stop_density: float = 0.2
    max_link_density: float = 0.3
    max_article_link_density: float = 0.7
    stop_words: Iterable[str] = STOP_WORDS


def extract_main_text(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Replace ``html`` with ``text``: the content blocks in page order, separated by blank lines.

    Character references are decoded, and whitespace within a block is collapsed to one space. A
    null or empty page, or one without content blocks, yields an empty string. Pages are parsed in
    full, regardless of length or malformed nesting. All rows and other columns are preserved,
    except that an existing ``text`` is overwritten. If the stop words do not cover a page's
    language, its sentences are classified by length and link density only.

    Markup is used to prefilter blocks. Scripts, hidden elements and the rest of an element after a
    heading like "Comments" are excluded. So are forms and elements with boilerplate names, unless
    they wrap the content. If a page marks its article, everything outside it is excluded too.
    """
    # Each step is a separate projection, so it is evaluated once rather than once per reference.
    current = col("html")
    steps = (
        extract_page_blocks("html", rules.stop_words),
        _drop_boilerplate(current, rules),
        _restrict_to_zone_if(
            current, "in_main", array_contains(current["in_main"], True)
        ),
        _drop_secondary_articles(current),
        _include_article_title(current),
        _restrict_to_zone_if(current, "in_article", _has_main_article(current)),
        _apply_stop_word_fallback(current, rules),
        _with_context_flags(current, rules),
        struct(
            current.alias("blocks"), _classify_blocks(current, rules).alias("labels")
        ),
        _resolve_by_neighbors(current["blocks"], current["labels"]),
    )
    pages = repartition_if_small(pages.drop("text"))
    for step in steps:
        pages = pages.withColumn("html", step)
    # The generator blocks pushdown of filters on the text, whose expressions would otherwise
    # multiply in size at each step.
    text = explode(array(array_join(current, "\n\n")))
    return pages.withColumn("text", text).drop("html")


def _drop_boilerplate(blocks: Column, rules: BlockRules) -> Column:
    """Drop boilerplate, but keep content wrappers with boilerplate-like names, e.g. "sidebar-left".

    An element is a wrapper if it has a title and a body, and there is no title or article outside
    the boilerplate. A form needs no title if it contains an article, or if only links are outside.
    """

    def is_body(block: Column) -> Column:
        is_substantial = block["in_article"] | (block["length"] >= rules.long_length)
        return (
            is_substantial & ~block["is_heading"] & _has_low_link_density(block, rules)
        )

    def any_block_in(name: str, predicate: Callable[[Column], Column]) -> Column:
        return exists(
            blocks, lambda block: (block["furniture"] == name) & predicate(block)
        )

    with_title = _distinct_values_where(blocks, "furniture", _IS_TITLE)
    has_text = any_block_in(NO_FURNITURE, partial(_has_low_link_density, rules=rules))
    form_may_wrap = ~has_text | any_block_in(FORM, itemgetter("in_article"))
    candidates = when(form_may_wrap, array_append(with_title, FORM)).otherwise(
        with_title
    )
    wrappers = array_intersect(
        candidates, _distinct_values_where(blocks, "furniture", is_body)
    )
    has_content = any_block_in(
        NO_FURNITURE, lambda block: block["is_title"] | block["in_article"]
    )
    allowed = array_append(when(has_content, array()).otherwise(wrappers), NO_FURNITURE)
    return _filter_by_values(blocks, "furniture", allowed)


def _drop_secondary_articles(blocks: Column) -> Column:
    """Drop articles lacking a title or body (teasers, comments) if another article has both."""
    with_title = _distinct_values_where(blocks, "article", _IS_TITLE)
    with_body = _distinct_values_where(
        blocks, "article", lambda block: ~block["is_heading"]
    )
    complete = array_intersect(with_title, with_body)
    filtered = _filter_by_values(
        blocks, "article", array_append(complete, lit(0).cast("long"))
    )
    return when(array_max(complete) > 0, filtered).otherwise(blocks)


def _include_article_title(blocks: Column) -> Column:
    """Add the title to the article when markup like "entry-content" covers only its body."""

    def is_in_full_article(block: Column) -> Column:
        return block["in_article"] & (block["is_title"] | (block["article"] > 0))

    def include_title(block: Column) -> Column:
        return block.withField("in_article", block["in_article"] | block["is_title"])

    is_body_only = ~exists(blocks, is_in_full_article) & _has_main_article(blocks)
    return when(is_body_only, transform(blocks, include_title)).otherwise(blocks)


def _restrict_to_zone_if(blocks: Column, zone: str, condition: Column) -> Column:
    """Keep only blocks in ``zone`` if ``condition`` holds; otherwise clear the flag on all."""
    unmarked = transform(blocks, lambda block: block.withField(zone, lit(False)))
    return when(condition, F.filter(blocks, lambda block: block[zone])).otherwise(
        unmarked
    )


def _has_main_article(blocks: Column) -> Column:
    """Check whether article blocks contain the title or at least a fifth of the text.

    This rules out teasers, which are also marked as articles.
    """
    has_title = exists(blocks, lambda block: block["in_article"] & block["is_title"])
    balance = _weighted_length(
        blocks, lambda block: when(block["in_article"], 4).otherwise(-1)
    )
    return has_title | (balance >= 0)


def _apply_stop_word_fallback(blocks: Column, rules: BlockRules) -> Column:
    """Exempt sentences from the stop-word check if most of them, by length, fail it.

    In that case the stop-word list is assumed not to cover the page's language.
    """

    def weight(block: Column) -> Column:
        is_low = block["stop_density"] < rules.high_stop_density
        return when(~_is_sentence_block(block, rules), 0).when(is_low, 1).otherwise(-1)

    def override_density(block: Column) -> Column:
        density = when(_is_sentence_block(block, rules), 1.0).otherwise(
            block["stop_density"]
        )
        return block.withField("stop_density", density)

    is_unsupported_language = _weighted_length(blocks, weight) > 0
    return when(is_unsupported_language, transform(blocks, override_density)).otherwise(
        blocks
    )


def _with_context_flags(blocks: Column, rules: BlockRules) -> Column:
    """Add the ``is_marked`` (marked up as content) and ``is_near_prose`` flags to each block.

    A block is near prose if it is marked, or if its container holds either prose or both the title
    and a sentence.
    """

    def add_flags(containers: Column, block: Column) -> Column:
        is_marked = block["in_main"] | block["in_article"]
        in_container = (block["container"] > 0) & array_contains(
            containers, block["container"]
        )
        flagged = block.withField("is_marked", is_marked)
        return flagged.withField("is_near_prose", is_marked | in_container)

    predicates = (partial(_is_prose, rules=rules), _ends_sentence, _IS_TITLE)
    prose, sentences, titles = (
        _distinct_values_where(blocks, "container", p) for p in predicates
    )
    container_ids = array_union(prose, array_intersect(titles, sentences))
    return evaluate_once(
        container_ids,
        lambda ids: transform(blocks, lambda block: add_flags(ids, block)),
    )


def _has_low_link_density(block: Column, rules: BlockRules) -> Column:
    return block["link_density"] <= rules.max_link_density


def _ends_sentence(block: Column) -> Column:
    return right(block["text"], lit(3)).rlike(SENTENCE_END_PATTERN)


def _is_sentence_block(block: Column, rules: BlockRules) -> Column:
    is_long = block["length"] >= rules.short_length
    return is_long & _has_low_link_density(block, rules) & _ends_sentence(block)


def _is_prose(block: Column, rules: BlockRules) -> Column:
    has_stop_words = block["stop_density"] >= rules.high_stop_density
    return (
        (block["length"] >= rules.long_length)
        & _has_low_link_density(block, rules)
        & has_stop_words
    )


def _distinct_values_where(
    blocks: Column, field: str, predicate: Callable[[Column], Column]
) -> Column:
    return array_distinct(F.filter(blocks, lambda block: predicate(block))[field])


def _filter_by_values(blocks: Column, field: str, values: Column) -> Column:
    def filter_blocks(allowed: Column) -> Column:
        return F.filter(blocks, lambda block: array_contains(allowed, block[field]))

    return evaluate_once(values, filter_blocks)


def _weighted_length(blocks: Column, weight: Callable[[Column], Column]) -> Column:
    zero = lit(0).cast("long")
    return aggregate(
        blocks, zero, lambda acc, block: acc + block["length"] * weight(block)
    )


def _classify_blocks(blocks: Column, rules: BlockRules) -> Column:
    """Return a string with one label character per block.

    For blocks near prose, low stop-word density gives near-good rather than bad.
    """

    def classify(block: Column) -> Column:
        length = block["length"]
        link_density = block["link_density"]
        stop_density = block["stop_density"]
        is_isolated = ~block["is_near_prose"]
        is_notice = (length < rules.long_length) & block["text"].rlike(
            LEGAL_NOTICE_PATTERN
        )
        return (
            when(link_density > rules.max_article_link_density, _BAD)
            .when(is_isolated & (link_density > rules.max_link_density), _BAD)
            .when(~block["is_marked"] & is_notice, _BAD)
            .when(block["is_title"] & ~is_isolated, _NEAR_GOOD)
            .when((length < rules.short_length) | block["is_heading"], _SHORT)
            .when(_is_prose(block, rules), _GOOD)
            .when(is_isolated & (stop_density < rules.low_stop_density), _BAD)
            .otherwise(_NEAR_GOOD)
        )

    return array_join(transform(blocks, classify), "")


def _resolve_by_neighbors(blocks: Column, labels: Column) -> Column:
    """Return the text of each block that is good or promoted by its neighbours, otherwise null.

    Near-good blocks, and short blocks near prose, need one good neighbour. Other short blocks need
    a good neighbour on one side and a good or near-good one on the other; a heading only needs good
    text after it, and a sentence good text before it. Page boundaries count as bad neighbours,
    unless the content is marked or no block is labelled good or bad, in which case they count as
    good. If there are no good blocks, near-good blocks are promoted to good.
    """
    is_marked = exists(blocks, lambda block: block["is_marked"])
    edge = when(is_marked | ~labels.rlike(f"[{_GOOD}{_BAD}]"), _GOOD).otherwise(_BAD)
    promoted = translate(labels, _NEAR_GOOD, _GOOD)
    padded = concat(
        edge, when(labels.contains(_GOOD), labels).otherwise(promoted), edge
    )

    def to_label_array(padded_labels: Column, name: str) -> Column:
        return F.slice(split(padded_labels, ""), 2, size(blocks)).alias(name)

    def find_nearest(target_labels: str, name: str) -> list[Column]:
        before = _fill_forward(padded, target_labels)
        after = reverse(_fill_forward(reverse(padded), target_labels))
        return [
            to_label_array(before, f"{name}_before"),
            to_label_array(after, f"{name}_after"),
        ]

    def text_if_content(x: Column) -> Column:
        good_before = x["decided_before"] == _GOOD
        good_after = x["decided_after"] == _GOOD
        is_enclosed = (x["solid_before"] != _BAD) & (x["solid_after"] != _BAD)
        inherits_good = (good_before | good_after) & (
            x["block"]["is_near_prose"] | is_enclosed
        )
        precedes_good = x["block"]["is_heading"] & good_after
        follows_good = good_before & _ends_sentence(x["block"])
        return when(inherits_good | precedes_good | follows_good, x["block"]["text"])

    decided = find_nearest(_GOOD + _BAD, "decided")
    non_short = find_nearest(_GOOD + _BAD + _NEAR_GOOD, "solid")
    return transform(
        arrays_zip(blocks.alias("block"), *decided, *non_short), text_if_content
    )


def _fill_forward(labels: Column, target_labels: str) -> Column:
    """Replace each label with the nearest one at or before it that is in ``target_labels``."""
    runs = regexp_extract_all(labels, lit(f"[{target_labels}][^{target_labels}]*"), 0)
    return array_join(transform(runs, lambda run: repeat(run[1:1], F.length(run))), "")
