"""Classify HTML elements as article content or boilerplate based on their start tags."""

from __future__ import annotations

import re
from dataclasses import dataclass

from aulario.functions.markup import HEADING_TAGS, StartTag

# Elements whose content is not rendered as page text.
_NON_CONTENT_TAGS = frozenset(
    "audio button canvas datalist noscript object select svg textarea title video".split()
)
# Tags, and keywords in classes, ids and ARIA roles, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_COMMENT_WORDS = frozenset(
    """comentario comentarios comment commentaire commentaires commenti commentlist comments disqus kommentar
    kommentare""".split()
)
_BOILERPLATE_WORDS = _COMMENT_WORDS.union(
    """ad ads advert advertisement advertising adverts alert alertdialog anuncio anuncios anzeige aside banner
    breadcrumb breadcrumbs complementary consent contentinfo cookie cookies copyright dialog discussion foot footer gdpr
    header login masthead menu modal nav navbar navigation newsletter notice notification pager pagination popup promo
    publicidad publicite recommended related replies reply respond search share sharing side sidebar signup social
    sponsor sponsored subscribe toolbar topbar werbung widget""".split()
)
# Words that only describe an element's position or layout, as in ``comments-area``.
_LAYOUT_WORDS = frozenset(
    """area bar block bottom box buttons container form left links list main page post posts reader right section site
    slot thread top user wrap wrapper""".split()
)
# Words indicating that a class describes the element's context or topic, as in ``has-sidebar`` and ``tag-social``.
_QUALIFIERS = frozenset(("category", "has", "no", "tag", "with"))
_ARTICLE_WORDS = frozenset(("article", "entry", "post", "story"))
_MAIN_WORDS = frozenset(("content", "main"))
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_PAGE_SPECIFIC = re.compile(r"\d.*\d.*\d|^(?:category|tag)-")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(frozen=True, slots=True)
class Role:
    """An element's DOM path segment (``step``) and the content and boilerplate signals in its start tag.

    Classes come from the site template, but an id may be an anchor derived from a heading, such as
    ``related-work``. An id with a boilerplate keyword (``hints_furniture``) therefore counts only outside
    the article, unless its other words are all layout words (``names_furniture``). A section's id can only
    indicate comments, and a heading's id is ignored.
    """

    step: str
    is_unshown: bool
    is_furniture: bool
    names_furniture: bool
    hints_furniture: bool
    is_header: bool
    is_article: bool
    is_main: bool

    @classmethod
    def of(cls, start_tag: StartTag) -> Role:
        tag = start_tag.tag
        attributes = start_tag.attributes
        element_id = "" if tag in HEADING_TAGS else attributes.get("id", "")
        words = _words(
            *start_tag.classes,
            *attributes.get("role", "").split(),
            *attributes.get("itemprop", "").split(),
        )
        id_words = _words(element_id)
        is_comments = _matches_only_keywords(id_words, _COMMENT_WORDS)
        if tag == "section":
            element_id, id_words = "", set()
        classes = sorted(
            name for name in set(start_tag.classes) if not _PAGE_SPECIFIC.search(name)
        )
        if not classes and re.fullmatch(r"\D+", element_id):
            classes = ["#" + element_id]
        is_hidden = "hidden" in attributes or attributes.get("aria-hidden") == "true"
        boilerplate_markers = words & _BOILERPLATE_WORDS | {tag} & _BOILERPLATE_TAGS
        return cls(
            step=".".join([tag, *classes]),
            is_unshown=tag in _NON_CONTENT_TAGS
            or is_hidden
            or bool(_HIDDEN_STYLE.search(attributes.get("style", ""))),
            is_furniture=is_comments or bool(boilerplate_markers) and tag != "h1",
            names_furniture=_matches_only_keywords(id_words, _BOILERPLATE_WORDS),
            hints_furniture=not id_words.isdisjoint(_BOILERPLATE_WORDS),
            is_header=boilerplate_markers | id_words & _BOILERPLATE_WORDS == {"header"},
            is_article=tag == "article"
            or not _ARTICLE_WORDS.isdisjoint(words | id_words),
            is_main=tag == "main" or not _MAIN_WORDS.isdisjoint(words | id_words),
        )


def _words(*names: str) -> set[str]:
    tokenized_names = (
        [word.lower() for word in _NAME_WORD.findall(name)] for name in names
    )
    return {
        word
        for words in tokenized_names
        if _QUALIFIERS.isdisjoint(words)
        for word in words
    }


def _matches_only_keywords(words: set[str], keywords: frozenset[str]) -> bool:
    return bool(words & keywords) and words - keywords <= _LAYOUT_WORDS
