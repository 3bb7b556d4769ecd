"""Derive training labels from crawled page content, so a URL filter can classify other URLs before fetching them."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    greatest,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    when,
)

from shelfrank.llm.tables import text_or_empty

# Keywords typical of gambling, pharmacy, adult and loan spam.
SPAM_WORDS = tuple(
    "adult bets betting casino jackpot loans payday pills poker porn spam viagra xxx".split()
)

# Unclosed elements match to the end of the page, so the patterns never rescan the same input.
_HIDDEN_CONTENT_PATTERN = r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)"
_PROMINENT_TAG_PATTERN = r"(?is)<(title|h1|footer)\b[^<>]*>(.*?)(?:</\1|\z)"
_MARKUP_PATTERN = r"<[^<>]*>|&#?\w+;"


@dataclass(frozen=True)
class SpamRule:
    """Flag a page if its title, h1 or footer contains any of `words`, or their density is at least `min_share`."""

    words: tuple[str, ...] = SPAM_WORDS
    min_share: float = 0.02

    def __post_init__(self):
        if not self.words or not all(self.words) or self.min_share <= 0:
            raise ValueError("a spam rule needs words and a positive share")

    def fits(self, html: Column) -> Column:
        """Return whether the page is spam.

        Keywords match case-insensitively as whole words, ignoring tags, scripts, styles and comments.
        """
        keyword_pattern = lit(rf"(?iu)\b(?:{'|'.join(map(re.escape, self.words))})\b")
        visible_html = regexp_replace(html, _HIDDEN_CONTENT_PATTERN, " ")
        prominent_text = array_join(
            regexp_extract_all(visible_html, lit(_PROMINENT_TAG_PATTERN), 2), " "
        )
        prominent_text, text = (
            regexp_replace(fragment, _MARKUP_PATTERN, " ")
            for fragment in (prominent_text, visible_html)
        )
        word_count = greatest(regexp_count(text, lit(r"\S+")), lit(1))
        is_keyword_dense = regexp_like(text, keyword_pattern) & (
            regexp_count(text, keyword_pattern) >= self.min_share * word_count
        )
        return regexp_like(prominent_text, keyword_pattern) | is_keyword_dense


def label_pages(pages: DataFrame, rule: SpamRule = SpamRule()) -> DataFrame:
    """Return the url and `blocked` label for each row of `pages` (url, html), based on the full HTML, never the URL.

    Null or empty HTML gets a null label. Duplicate rows are preserved, other columns are ignored, and empty input
    yields empty output.
    """
    html = text_or_empty("html")
    return pages.select("url", when(html != "", rule.fits(html)).alias("blocked"))
