"""Classify HTML elements by tag, ARIA role and common class names."""

import re
from typing import Literal

# `furniture` is boilerplate, never main text. `doubtful` is treated as boilerplate unless it wraps the page's content.
Role = Literal["article", "main", "header", "furniture", "doubtful"]


def _name_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# Tags grouped by their behaviour in the HTML standard.
DOCUMENT_TAGS = _name_set("html head body")
VOID_TAGS = _name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
INLINE_TAGS = _name_set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr picture q rp rt ruby s samp"
    " small span strike strong sub sup time tt u var"
)
NON_CONTENT_TAGS = _name_set(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video"
)
PARAGRAPH_TAGS = _name_set("p h2 h3 h4 h5 h6 pre")
PROSE_TAGS = PARAGRAPH_TAGS | _name_set(
    "h1 blockquote ul ol li dl dt dd figure figcaption"
)
# Open elements that each start tag implicitly closes. Other block tags close only an open <p>.
IMPLIED_END_TAGS = {
    "li": ("p", "li"),
    "dt": ("p", "dt", "dd"),
    "dd": ("p", "dt", "dd"),
    "td": ("p", "td", "th"),
    "th": ("p", "td", "th"),
    "tr": ("p", "td", "th", "tr"),
}

_ROLES: dict[str, Role] = {
    **dict.fromkeys(_name_set("nav aside footer menu dialog"), "furniture"),
    **dict.fromkeys(
        _name_set("navigation complementary contentinfo search alert alertdialog"),
        "furniture",
    ),
    **{
        "article": "article",
        "main": "main",
        "header": "header",
        "banner": "header",
        "form": "doubtful",
    },
}
# Words in class names and ids that commonly indicate boilerplate.
_BOILERPLATE_WORDS = _name_set(
    "ad ads adv advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments consent"
    " cookie cookies copyright disqus foot footer gdpr masthead menu modal nav navbar navigation newsletter notice"
    " pager pagination popup promo related replies reply share sharing side sidebar signup social sponsor sponsored"
    " subscribe toolbar widget"
)
_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


def is_non_content(tag: str, attributes: dict[str, str | None]) -> bool:
    """Return whether the element is hidden or its text is not rendered as prose."""
    return (
        tag in NON_CONTENT_TAGS
        or "hidden" in attributes
        or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style") or ""))
    )


def infer_role(tag: str, attributes: dict[str, str | None]) -> Role | None:
    """Infer an element's role from its tag and attributes.

    A class or id equal to a boilerplate word gives `furniture`. One that only contains such a word, like
    `has-sidebar`, gives `doubtful`.
    """
    declared_role = _ROLES.get(attributes.get("role") or "") or _ROLES.get(tag)
    if not attributes or declared_role == "furniture":
        return declared_role
    # Ignore heading ids, which are usually slugs of the heading text.
    element_id = "" if tag in PARAGRAPH_TAGS | {"h1"} else attributes.get("id") or ""
    names = f"{attributes.get('class') or ''} {element_id}"
    words = {word.lower() for word in _WORD_PATTERN.findall(names)}
    if _BOILERPLATE_WORDS.intersection(names.lower().split()):
        return "furniture"
    if _BOILERPLATE_WORDS & words:
        return "doubtful"
    return declared_role or ("header" if "header" in words else None)
