"""Column expressions for cleaning and tokenising text.

All of them are built-in Spark SQL expressions, so they run inside whole-stage code
generation and never leave the JVM.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from kindred.functions.stopwords import ENGLISH_STOP_WORDS

# Markup removed from Q&A text: script and style elements with their content, comments,
# and any tag. Each match is replaced by one space.
MARKUP_PATTERN = r"(?is)<script\b.*?</script>|<style\b.*?</style>|<!--.*?-->|<[/!?]?[a-z][^>]*>"

# Entities decoded after markup removal, in this order; '&amp;' goes last so that
# '&amp;lt;' becomes '&lt;' and not '<'.
ENTITY_DECODING = (
    ("&lt;", "<"),
    ("&gt;", ">"),
    ("&quot;", '"'),
    ("&#39;", "'"),
    ("&nbsp;", " "),
    ("&amp;", "&"),
)

# A token is a maximal run of ASCII letters, digits and '_' ('café' gives 'caf').
TOKEN_PATTERN = r"[A-Za-z0-9_]+"

# Each kind of markup that MARKUP_PATTERN removes: what shows that a text leaves it open, and what
# closes it in a later text.
MARKUP_KINDS = (
    (r"(?is)<script\b(?!.*?</script>)", r"(?i)</script>"),
    (r"(?is)<style\b(?!.*?</style>)", r"(?i)</style>"),
    (r"(?s)<!--(?!.*?-->)", "-->"),
    (r"(?i)<[/!?]?[a-z][^>]*\z", ">"),
)

PROFILE_URL_PREFIX = "https://forum.example.com/user/"
MESSAGE_URL_PREFIX = "https://forum.example.com/message/compose/?to="


def strip_markup(text: Column) -> Column:
    """Replace markup by a space, then decode the common entities."""
    out = F.regexp_replace(text, MARKUP_PATTERN, " ")
    for entity, char in ENTITY_DECODING:
        out = F.replace(out, F.lit(entity), F.lit(char))
    return out


def may_open_markup(text: Column) -> Column:
    """Whether text leaves markup open, so that cleaning it could depend on what follows."""
    left_open = [text.rlike(opening) for opening, _ in MARKUP_KINDS]
    return F.coalesce(left_open[0] | left_open[1] | left_open[2] | left_open[3], F.lit(False))


def tokenize(text: Column) -> Column:
    """Lower-case, then split into maximal runs of ASCII word characters, in order."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(TOKEN_PATTERN), 0)


@dataclass(frozen=True)
class TokenRules:
    """How a document becomes tokens.

    ``strip_markup`` removes HTML first; ``min_length`` drops short tokens and
    ``drop_underscore_only`` drops tokens made only of '_'. Stop words are always removed.
    """

    strip_markup: bool
    min_length: int
    drop_underscore_only: bool

    def raw_tokens(self, text: Column) -> Column:
        cleaned = strip_markup(text) if self.strip_markup else text
        return tokenize(cleaned)

    def keep(self, token: Column) -> Column:
        """Predicate on one token: not a stop word and long enough."""
        cond = ~token.isin(*ENGLISH_STOP_WORDS)
        if self.min_length > 1:
            cond = cond & (F.length(token) >= self.min_length)
        if self.drop_underscore_only:
            cond = cond & ~token.rlike("^_+$")
        return cond

    def tokens(self, text: Column) -> Column:
        """Ordered token array of a text, repeats kept."""
        return F.filter(self.raw_tokens(text), self.keep)

    def terms(self, text: Column) -> Column:
        """Same tokens as :meth:`tokens`, meant for ``explode``; the filter is applied after it."""
        return self.raw_tokens(text)


# Q&A preset: markup removed, tokens of 3 characters or more, '_'-only tokens dropped.
QA_RULES = TokenRules(strip_markup=True, min_length=3, drop_underscore_only=True)
# Forum preset: no markup removal and no length rule.
FORUM_RULES = TokenRules(strip_markup=False, min_length=1, drop_underscore_only=False)


def host_of(source_file: Column) -> Column:
    """Host of a dump file path: the part between 'allsites/' and '.7zFOLDER'."""
    return F.regexp_extract(source_file, r"(?:^|/)([^/]*)\.7zFOLDER/", 1)


def is_meta_host(host: Column) -> Column:
    """A host is a meta site when one of its dot-separated labels is exactly 'meta'."""
    return F.array_contains(F.split(host, r"\."), "meta")


def site_label(host: Column) -> Column:
    """Site label: the host up to its first dot."""
    return F.substring_index(host, ".", 1)


def clean_tags(tags: Column) -> Column:
    """Tag list '<a><b-c>' as words: each '<' and '>' becomes a space."""
    return F.translate(tags, "<>", "  ")


def profile_url(name: Column, prefix: str = PROFILE_URL_PREFIX) -> Column:
    """Profile link of a forum author; the name is not URL-encoded."""
    return F.concat(F.lit(prefix), name)


def message_url(name: Column, prefix: str = MESSAGE_URL_PREFIX) -> Column:
    """Compose-message link of a forum author; the name is not URL-encoded."""
    return F.concat(F.lit(prefix), name)


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
