"""Text cleaning for names, headlines and search phrases."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    create_map,
    lit,
    regexp_replace,
    replace,
    size,
    split,
    translate,
    try_element_at,
    when,
)

# Edition markers in product names, such as "A ver." and "Type B", in the order they are removed.
EDITION_PATTERNS = (
    r"\s+[A-Za-z]\s*(ver|type|edition)\.?",
    r"\s+(ver|version|type|edition)\.?\s*[A-Za-z]?",
)
KEYWORD_WORDS = 3


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def first_non_empty(preferred: Column, fallback: Column) -> Column:
    """Return ``preferred`` unless it is null or empty, otherwise ``fallback``, defaulting to an empty string."""
    return when(preferred != "", preferred).otherwise(null_to_empty(fallback))


def strip(text: Column | str) -> Column:
    """Strip all leading and trailing Unicode whitespace; ``trim`` only removes spaces."""
    return regexp_replace(text, r"(?U)^\s+|(?<!\s)\s++\z", "")


def strip_markup(text: Column) -> Column:
    """Remove HTML tags from a search result, unescape quote and ampersand entities, and trim whitespace."""
    without_tags = regexp_replace(text, "<[^>]+>", "")
    quotes_unescaped = replace(without_tags, lit("&quot;"), lit('"'))
    return strip(replace(quotes_unescaped, lit("&amp;"), lit("&")))


def core_keyword(product_name: Column | str) -> Column:
    """Derive a search keyword from a product name: remove edition markers and brackets, and keep up to three words."""
    text = product_name
    for pattern in EDITION_PATTERNS:
        text = regexp_replace(text, f"(?iU){pattern}", "")
    text = strip(translate(text, "()[]{}", ""))
    words = split(text, r"(?U)\s+")
    truncated = array_join(F.slice(words, 1, KEYWORD_WORDS), " ")
    return when(size(words) > KEYWORD_WORDS, truncated).otherwise(text)


def map_code_to_label(code: Column | str, labels: Mapping[str, str]) -> Column:
    """Look up the label for a code, returning null for unmapped codes."""
    return try_element_at(
        create_map(*(lit(text) for pair in labels.items() for text in pair)), code
    )
