"""Column expressions for search terms, post entities and tag lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    concat,
    get,
    lit,
    lower,
    regexp_extract_all,
    transform,
    upper,
    when,
)

# Use a possessive quantifier so that very long lists do not overflow the regex engine's stack.
_TAG_LIST_PATTERN = r"^\[(?:'[^']*'(?:, '[^']*')*+)?\]\z"


def hashtag_term(code: Column) -> Column:
    """Build the hashtag search term by prefixing the ticker code with ``#``."""
    return concat(lit("#"), code)


def cashtag_term(code: Column) -> Column:
    """Build the cashtag search term by prefixing the ticker code with ``$``."""
    return concat(lit("$"), code)


def hashtag_texts(entities: Column) -> Column:
    """Extract a post's raw hashtags, preserving order, case, duplicates and nulls."""
    return entities["hashtags"]["text"]


def cashtag_texts(entities: Column) -> Column:
    """Extract a post's raw symbols, including those not listed on the exchange."""
    return entities["symbols"]["text"]


def first_mention(entities: Column) -> Column:
    """Return the ``id`` and ``screen_name`` of a post's first mention, or null if it has none."""
    return get(entities["user_mentions"], 0)


def first_url(entities: Column) -> Column:
    """Return a post's first expanded URL, or null if it has none."""
    return get(entities["urls"]["expanded_url"], 0)


def distinct_upper(tags: Column | str) -> Column:
    """Drop nulls, uppercase and deduplicate tags. Used to normalise symbols for comparison and counting."""
    return array_distinct(transform(array_compact(tags), upper))


def distinct_lower(tags: Column | str) -> Column:
    """Drop nulls, lowercase and deduplicate tags. Used to normalise hashtags for comparison and counting."""
    return array_distinct(transform(array_compact(tags), lower))


def format_tag_list(tags: Column) -> Column:
    """Serialise tags as ``['A', 'b']`` or ``[]``. Null tags are dropped and values are not escaped."""
    formatted = concat(lit("['"), array_join(tags, "', '"), lit("']"))
    return when(array_max(tags).isNotNull(), formatted).when(tags.isNotNull(), "[]")


def parse_tag_list(text: Column) -> Column:
    """Parse the output of :func:`format_tag_list`. Returns null for malformed input, such as a truncated list."""
    return when(
        text.rlike(_TAG_LIST_PATTERN), regexp_extract_all(text, lit("'([^']*)'"), 1)
    )


def matching_condition_names(conditions: dict[str, Column]) -> Column:
    """Return an array of the names of the conditions that are true for the row, in input order."""
    return array_compact(
        array(*(when(condition, name) for name, condition in conditions.items()))
    )
