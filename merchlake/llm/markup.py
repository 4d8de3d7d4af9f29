"""Infer the role of an HTML element from its markup.

Roles do not remove any content. They only distinguish template slots whose content varies in similar ways.
"""

import re

ARTICLE = "article"
MAIN = "main"
HEADER = "header"
SIDE = "side"

# Semantic HTML tags and ARIA roles that declare an element's role.
EXPLICIT_ROLES = {
    "article": ARTICLE,
    "main": MAIN,
    **dict.fromkeys(("header", "banner"), HEADER),
    **dict.fromkeys(
        "aside complementary contentinfo dialog footer form menu nav navigation".split(),
        SIDE,
    ),
}

# Keywords in class names and ids. A boilerplate word marks any class as SIDE, unless a modifier shows that it only
# describes the element's contents or topic. An ambiguous word does so only alone or alongside layout words:
# "related-posts" matches, but "related-work" does not.
BOILERPLATE_WORDS = frozenset(
    "ads advert advertisement breadcrumb breadcrumbs comment comments consent cookie cookies footer nav navbar "
    "newsletter pagination popup promo replies sidebar sponsored".split()
)
AMBIGUOUS_WORDS = frozenset(
    "ad banner menu navigation notice related reply share social sponsor subscribe".split()
)
HEADER_WORDS = frozenset(("header", "masthead"))
LAYOUT_WORDS = frozenset(
    "area article articles bar block bottom box buttons container content entry inline item left links list main page "
    "panel post posts reader right section site slot stories thread top unit user widget wrap wrapper".split()
)
MODIFIER_WORDS = frozenset("category has no tag topic with without".split())


def split_identifiers(names: str) -> tuple[str, ...]:
    """Split class names or ids into lowercase words at delimiters and camelCase boundaries."""
    return tuple(word.lower() for word in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", names))


def infer_role(tag: str, classes: str, element_id: str, aria_role: str) -> str:
    """Return `ARTICLE`, `MAIN`, `HEADER` or `SIDE`, or '' if the element's markup indicates no role."""
    for name in (*classes.split(), *element_id.split()):
        keywords = set(split_identifiers(name)) - LAYOUT_WORDS
        if keywords and keywords <= HEADER_WORDS:
            return HEADER
        if keywords and keywords <= BOILERPLATE_WORDS | AMBIGUOUS_WORDS | HEADER_WORDS:
            return SIDE
        # Skip partial matches on the id, which often just repeats the text of a heading.
        if (
            name != element_id
            and keywords & BOILERPLATE_WORDS
            and not keywords & MODIFIER_WORDS
        ):
            return SIDE
    return EXPLICIT_ROLES.get(aria_role) or EXPLICIT_ROLES.get(tag, "")
