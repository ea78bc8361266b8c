"""Selectors and extraction rules that compile to Spark SQL over a page's flat node array.

A layout maps column names to extraction rules. An element's descendants lie between its ``id`` and
``stop``, so a selector is an array filter, and the matches inside an element are a slice of its result.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import KW_ONLY, dataclass
from typing import Protocol

from aulario.functions.sql import let, literal
from aulario.functions.urls import resolve_url_sql

# Elements set every field except ``text``; text nodes set only ``text``, stripped. Blank text and comments are null.
# In ``classes`` and ``attributes``, each name has a space on both sides.
NODE_TYPE = """struct<
    id: int, stop: int, parent: int, depth: int,
    tag: string, classes: string, attributes: string, href: string, text: string
>"""


@dataclass(frozen=True)
class Selector:
    """A CSS-like element selector. ``tags`` and ``classes`` are space-separated names.

    An element matches if it has one of the tags (when given) and all of the classes. With ``exact``,
    it must have only those classes, in that order.
    """

    tags: str = ""
    classes: str = ""
    _: KW_ONLY
    exact: bool = False
    attribute: str | None = None
    child_of: Selector | None = None
    inside: Selector | None = None


class PageSqlBuilder:
    """Builds SQL over the ``nodes`` column. ``lists`` aliases selector results, computed once and shared by all rules.

    A ``scope`` is a SQL expression for the element to search within, or None for the whole page.
    """

    def __init__(self, base_url: str = "url"):
        self.base_url = base_url
        self.lists: dict[str, str] = {}
        self.wanted_names: set[frozenset[str]] = set()

    def matches(self, selector: Selector, node: str, level: int = 0) -> str:
        """Return a SQL predicate that checks whether ``node`` matches ``selector``."""
        tags = selector.tags.split()
        classes = selector.classes.split()
        conditions = [
            (
                f"{node}.tag IN ({', '.join(map(literal, tags))})"
                if tags
                else f"{node}.id > 0"
            )
        ]
        names = classes
        if selector.exact and classes:
            names = [f" {' '.join(classes)} "]
            conditions.append(f"{node}.classes = {literal(names[0])}")
        else:
            conditions += [
                f"contains({node}.classes, {literal(f' {name} ')})" for name in classes
            ]
        if selector.attribute:
            names = [*names, f"@{selector.attribute}"]
            conditions.append(
                f"contains({node}.attributes, {literal(f' {selector.attribute} ')})"
            )
        if selector.child_of:
            conditions.append(
                self.matches(selector.child_of, f"nodes[{node}.parent]", level)
            )
        if selector.inside:
            conditions.append(
                f"{self.around(selector.inside, node, level)} IS NOT NULL"
            )
        self.wanted_names.add(frozenset(names))
        return f"IF({conditions[0]}, {' AND '.join(conditions[1:]) or 'true'}, false)"

    def around(self, selector: Selector, node: str, level: int = 0) -> str:
        """Return SQL for the nearest ancestor of ``node`` that matches ``selector``."""
        acc = f"above_{level}"
        step_sql = f"({acc}, step) -> IF({self.matches(selector, f'nodes[{acc}]', level + 1)}, {acc}, nodes[{acc}].parent)"
        return f"nodes[aggregate(array_repeat(0, {node}.depth), {node}.parent, {step_sql})]"

    def elements(self, selector: Selector) -> str:
        """Return the column alias for all matches, in document order. A cheap class or tag prefilter drops most nodes."""
        if selector.classes:
            field = "classes"
            prefilter = f"contains(own, {literal(f' {selector.classes.split()[-1]} ')})"
        else:
            field = "tags"
            prefilter = (
                " OR ".join(f"own = {literal(tag)}" for tag in selector.tags.split())
                or "true"
            )
        indices = f"array_remove(transform(names.{field}, (own, at) -> IF({prefilter}, at, 0)), 0)"
        matched = f"filter(transform({indices}, at -> nodes[at]), node -> {self.matches(selector, 'node')})"
        return self.lists.setdefault(matched, f"elements_{len(self.lists)}")

    def listing(self) -> list[str]:
        """Return the select expressions, if any, that add each entry of ``lists`` as a column."""
        columns = ", ".join(f"{expr} AS {alias}" for expr, alias in self.lists.items())
        names = "array(struct(nodes.tag AS tags, nodes.classes AS classes))"
        return (
            [f"inline(transform({names}, names -> struct({columns})))"]
            if columns
            else []
        )

    def all_in(self, scope: str | None, selector: Selector) -> str:
        """Return SQL for the matching descendants of ``scope``, in document order."""
        matched = self.elements(selector)
        if scope is None:
            return matched
        start = _count_before_sql(matched, f"{scope}.id + 1")
        stop = _count_before_sql(matched, f"{scope}.stop")
        return let(
            "n_before", start, f"slice({matched}, n_before + 1, {stop} - n_before)"
        )

    def first_in(self, scope: str | None, selectors: Sequence[Selector]) -> str:
        """Return SQL for the first match inside ``scope``. Later selectors are fallbacks."""

        def get_first_match(matched: str) -> str:
            if scope is None:
                return f"get({matched}, 0)"
            candidate = (
                f"get({matched}, {_count_before_sql(matched, f'{scope}.id + 1')})"
            )
            return let(
                "candidate",
                candidate,
                f"IF(candidate.id < {scope}.stop, candidate, NULL)",
            )

        return f"coalesce({', '.join(get_first_match(self.elements(selector)) for selector in selectors)})"

    def record(self, layout: Layout, scope: str | None = None) -> str:
        """Return SQL for a struct with one field per rule in ``layout``, evaluated inside ``scope``."""
        fields = [
            f"{literal(name)}, {rule.sql(self, scope)}" for name, rule in layout.items()
        ]
        return f"named_struct({', '.join(fields)})"


def _count_before_sql(elements: str, node_id: str) -> str:
    """Return SQL that counts the elements preceding ``node_id``, using binary search."""
    next_count = "n + shiftleft(1, bit)"
    step_sql = f"(n, bit) -> IF(get({elements}, {next_count} - 1).id < {node_id}, {next_count}, n)"
    return (
        f"aggregate(sequence(int(log2(array_size({elements}) + 1)), 0), 0, {step_sql})"
    )


class Rule(Protocol):
    def sql(self, builder: PageSqlBuilder, scope: str | None) -> str:
        """Return SQL that extracts this rule's value from ``scope``."""


Layout = Mapping[str, Rule]


class Text:
    """Extracts the text of the first matching element, or null if none matches. Later selectors are fallbacks.

    Text nodes are stripped and joined with ``separator``. The first descendant matching ``without``,
    such as a heading, is excluded.
    """

    def __init__(
        self,
        *selectors: Selector,
        without: Selector | None = None,
        separator: str = " ",
    ):
        self.selectors = selectors
        self.without = without
        self.separator = separator

    def sql(self, builder: PageSqlBuilder, scope: str | None) -> str:
        return self.of(builder, builder.first_in(scope, self.selectors))

    def of(self, builder: PageSqlBuilder, element: str) -> str:
        """Return SQL for the text of an already selected element."""
        text = (
            "IF(at > omitted.id AND at < omitted.stop, NULL, nodes[at].text)"
            if self.without
            else "nodes[at].text"
        )
        joined = f"array_join(transform(sequence(found.id, found.stop - 1), at -> {text}), {literal(self.separator)})"
        if self.without:
            joined = let("omitted", builder.first_in("found", [self.without]), joined)
        return let("found", element, joined)


class Link:
    """Extracts the absolute ``href`` of the first matching element, or null if it is blank or unresolvable."""

    def __init__(self, *selectors: Selector):
        self.selectors = selectors

    def sql(self, builder: PageSqlBuilder, scope: str | None) -> str:
        return resolve_url_sql(
            builder.base_url, f"{builder.first_in(scope, self.selectors)}.href"
        )


class Labelled:
    """Extracts ``value`` from the ``row`` enclosing the first ``heading`` whose only text node contains ``label``.

    The text node may be a direct child of the heading or wrapped in other elements.
    """

    def __init__(
        self, label: str, *, heading: Selector, row: Selector, value: Selector
    ):
        self.label = label.lower()
        self.heading = heading
        self.row = row
        self.value = Text(value)

    def sql(self, builder: PageSqlBuilder, scope: str | None) -> str:
        has_single_leaf = "forall(sequence(heading.id, heading.stop - 2), at -> nodes[at].stop <=> heading.stop)"
        has_label = f"IF(contains(lower(nodes[heading.stop - 1].text), {literal(self.label)}), {has_single_leaf}, false)"
        heading = f"get(filter({builder.all_in(scope, self.heading)}, heading -> {has_label}), 0)"
        row = let("heading", heading, builder.around(self.row, "heading"))
        return let("labelled", row, self.value.sql(builder, "labelled"))


class Each:
    """Extracts one struct per matching element by applying a nested layout inside it."""

    def __init__(self, selector: Selector, layout: Layout):
        self.selector, self.layout = selector, layout

    def sql(self, builder: PageSqlBuilder, scope: str | None) -> str:
        return f"transform({builder.all_in(scope, self.selector)}, item -> {builder.record(self.layout, 'item')})"
