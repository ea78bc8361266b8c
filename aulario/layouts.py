"""Extraction layouts for the supported sites. Pass custom layouts to parse other sites."""

from typing import NamedTuple

from aulario.functions.selectors import Each, Labelled, Layout, Link, Selector, Text

_ANCHOR = Selector("a", attribute="href")
_CARD_BODY = Selector(classes="card-body")
_ANY_CARD_BODY = Selector(classes="card-body", inside=Selector("li", "item-programa"))

# Extraction rules for a catalog listing page.
LISTING_PAGE: Layout = {
    "first_title": Text(
        Selector("b", "card-title", inside=_ANY_CARD_BODY), separator=""
    ),
    "cards": Each(
        Selector("li", "item-programa ais-Hits-item"),
        {
            "badge": Text(Selector("div", "card-type"), separator=""),
            "card_title": Text(
                Selector("b", "card-title", inside=_CARD_BODY), separator=""
            ),
            "url": Link(Selector("a", attribute="href", inside=_CARD_BODY), _ANCHOR),
        },
    ),
}


def _sidebar_rule(label: str) -> Labelled:
    return Labelled(
        label,
        heading=Selector("h6", "font-title-color m-0", exact=True),
        row=Selector(classes="row"),
        value=Selector("div", child_of=Selector(classes="col")),
    )


def _section_rule(classes: str) -> Text:
    header = Selector(classes="font-weight-bold text-primary", exact=True)
    return Text(Selector(classes=classes), without=header)


# Extraction rules for a course detail page, including its labelled sidebar fields.
COURSE_PAGE: Layout = {
    "title": Text(
        Selector("h2", "font-weight-bold mb-md-0"),
        Selector("h1", "font-weight-bold"),
        Selector("h1 h2"),
    ),
    "category": _sidebar_rule("nivel"),
    "duration": _sidebar_rule("duración"),
    "price": Text(Selector("span", "course-price")),
    "start_date": _sidebar_rule("inicio"),
    "value_proposal": _section_rule(
        "course-wrapper-seccion course-wrapper-content--proposal"
    ),
    "tutoria": _sidebar_rule("tutoría"),
    "description": _section_rule(
        "course-wrapper-seccion course-wrapper-content--presentation"
    ),
}


class SiteLayout(NamedTuple):
    """The layouts for the two page types parsed during a load."""

    listing: Layout = LISTING_PAGE
    course: Layout = COURSE_PAGE


# Extraction rules for a generic article page with a navigation menu and an advertisement.
ARTICLE_PAGE: Layout = {
    "title": Text(Selector("h1")),
    "notice": Text(Selector("div", "ad")),
    "body": Text(Selector("article"), without=Selector("h1")),
    "menu": Each(Selector("li", inside=Selector("nav")), {"url": Link(_ANCHOR)}),
}
