"""Parse an HTML page with the browser tree-construction rules needed for text extraction.

Handles void and raw-text elements, templates, implied and unmatched tags, unclosed formatting elements,
misplaced table content and truncated pages, at any nesting depth. The result is a flat list of nodes
whose size is linear in the page length.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Collection
from html import unescape
from html.entities import html5

# Element categories from the HTML standard's parsing rules.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_FORMATTING_TAGS = frozenset(
    "a b big code em font i nobr s small strike strong tt u".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS.union(
    "address article aside blockquote center dd details dialog div dl dt fieldset figcaption "
    "figure footer form header hgroup hr li main menu nav ol p pre section summary table ul".split()
)
TABLE_PART_TAGS = frozenset("caption col colgroup tbody td tfoot th thead tr".split())
_TABLE_STRUCTURE_TAGS = frozenset("table tbody tfoot thead tr".split())
_CELL_SCOPE_TAGS = frozenset("applet caption marquee object td template th".split())
_SCOPE_TAGS = _CELL_SCOPE_TAGS | {"button", "table"}
_SPECIAL_TAGS = BLOCK_TAGS | _SCOPE_TAGS
_LIST_ITEM_SCOPE_TAGS = _SPECIAL_TAGS - {"address", "div", "p"}
# Start tag -> (open elements it implicitly closes, scope boundaries that stop the search).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, _LIST_ITEM_SCOPE_TAGS),
    "option": ({"option"}, _SPECIAL_TAGS),
    "table": ({"table"}, _CELL_SCOPE_TAGS),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, _LIST_ITEM_SCOPE_TAGS)),
}
_TABLE_PARENTS = {
    "td": _TABLE_STRUCTURE_TAGS,
    "th": _TABLE_STRUCTURE_TAGS,
    "tr": _TABLE_STRUCTURE_TAGS - {"tr"},
}
# End tag -> scope boundaries that stop the search for the matching open element.
_END_TAG_SCOPES = {
    **dict.fromkeys(_SPECIAL_TAGS, _SCOPE_TAGS - {"button"}),
    **dict.fromkeys(_TABLE_STRUCTURE_TAGS, {"table", "template"}),
    "li": _SCOPE_TAGS | {"ol", "ul"},
    "template": (),
}
_HIDDEN_TAGS = frozenset("iframe noembed noframes script style".split())
_RAW_TEXT_TAGS = _HIDDEN_TAGS | {"textarea", "title"}
_FOREIGN_TAGS = ("math", "svg")
_DOCUMENT_TAGS = frozenset(("html", "head", "body"))

# A token is a text run followed by a start tag, an end tag, a comment, or end of input (with any truncated markup).
_TAG_REST = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?+|'[^']*+'?+|[^\s>]*+))*+>"""
_TOKEN = re.compile(
    rf"""([^<]*+(?:<(?![A-Za-z/!?])[^<]*+)*+)
    (?: (<[A-Za-z]{_TAG_REST}) | </([A-Za-z][^\s/>]*+){_TAG_REST} | </>
      | (<!--(?:-?>|.*?--!?>) | <(?!!--)[/!?](?!(?<=/)[A-Za-z])[^>]*+>) | .*+ )""",
    re.ASCII | re.DOTALL | re.VERBOSE,
)
_RAW_CONTENT = {
    tag: re.compile(rf"(?:[^<]++|<(?!/{tag}[\s/>]))*+", re.ASCII | re.IGNORECASE)
    for tag in _RAW_TEXT_TAGS
}
_TAG_NAME = re.compile(r"<([^\s/>]*)", re.ASCII)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_ENTITY = re.compile(r"&(#\w+;?|\w++(?:;|(?!=)))", re.ASCII)
_MAX_KNOWN_TAGS, _MAX_KNOWN_LENGTH = 1 << 13, 200


class StartTag:
    """A parsed start tag. ``class_list`` pads each class with spaces; ``names`` holds the keys selectors match on."""

    def __init__(self, markup: str):
        tag_match = _TAG_NAME.match(markup)
        attrs = reversed(_ATTRIBUTE.findall(markup, tag_match.end(), len(markup) - 1))
        self.tag = tag_match[1].lower()
        self.is_empty = markup.endswith("/>")
        self.attributes = {
            key.lower(): _ENTITY.sub(_unescape_attribute_entity, "".join(value))
            for key, *value in attrs
        }
        self.classes = self.attributes.get("class", "").split()
        self.class_list, self.attribute_list = (
            f" {' '.join(names)} " for names in (self.classes, self.attributes)
        )
        self.names = {
            self.class_list,
            *self.classes,
            *(f"@{name}" for name in self.attributes),
        }


def _unescape_attribute_entity(match: re.Match) -> str:
    """Decode an entity in an attribute value, leaving URL parameters like ``&copy=1`` and ``&region`` intact."""
    return unescape(match[0]) if match[1][0] == "#" or match[1] in html5 else match[0]


class Element:
    """An element node at index ``id``. Its descendants lie between ``id`` and ``stop``, both exclusive."""

    def __init__(self, start_tag: StartTag, depth: int):
        self.tag = start_tag.tag
        self.start_tag = start_tag
        self.depth = depth
        self.children = []
        self.is_open = True
        self.n_folded = 0
        self.id = self.stop = self.parent = None


Nodes = list[Element | str | None]
_ROOT = StartTag("<>")


class Reader:
    """HTML parser that caches parsed start tags, since they repeat across pages.

    Browsers reopen every unclosed formatting element in each subsequent block, which takes quadratic
    space. To avoid that, elements that no name set in ``wanted`` can distinguish are merged into one.
    """

    def __init__(self, wanted: Collection[frozenset[str]] = ()):
        self.wanted = {frozenset(), *wanted}
        self.known = {}

    def __call__(self, html: str) -> Nodes:
        """Return the root followed by all elements, text nodes and comments (None). Truncated markup is ignored."""
        stack = _OpenElementStack(self.wanted)
        html = html.replace("\r\n", "\n").replace("\r", "\n")
        pos = 0
        while pos < len(html):
            token = _TOKEN.match(html, pos)
            (text, start_markup, end_tag, comment), pos = token.groups(), token.end()
            if text:
                stack.add_text(text)
            if end_tag:
                stack.end_tag(end_tag.lower())
            elif comment:
                stack.open[-1].children.append(())
            elif start_markup and (
                raw_tag := stack.start_tag(
                    self.known.get(start_markup) or self.start_tag(start_markup)
                )
            ):
                content = _RAW_CONTENT[raw_tag].match(html, pos)[0]
                if content and raw_tag not in _HIDDEN_TAGS:
                    stack.add_text(content)
                pos += len(content)
        return _flatten_tree(stack.open[0])

    def start_tag(self, markup: str) -> StartTag:
        if len(self.known) >= _MAX_KNOWN_TAGS:
            self.known.clear()
        return (
            StartTag(markup)
            if len(markup) > _MAX_KNOWN_LENGTH
            else self.known.setdefault(markup, StartTag(markup))
        )


def _flatten_tree(root: Element) -> Nodes:
    """Flatten the tree in document order. A tuple child separates text nodes and lists misnested elements ending there."""
    root.id, nodes, stack = 0, [root], [(root, iter(root.children))]
    while stack:
        parent, children = stack[-1]
        for child in children:
            if type(child) is str:
                nodes.append(child)
            elif type(child) is Element:
                child.id, child.parent = len(nodes), parent
                nodes.append(child)
                stack.append(
                    (child, iter(() if child.tag == "template" else child.children))
                )
                break
            else:
                for closed_element in child:
                    closed_element.stop = len(nodes)
                nodes.append(None)
        else:
            parent.stop, parent.children = parent.stop or len(nodes), None
            stack.pop()
    return nodes


class _OpenElementStack:
    """The parser's stack of open elements, also indexed by tag so that lookups avoid scanning it."""

    def __init__(self, wanted: Collection[frozenset[str]]):
        self.wanted = wanted
        self.open = [Element(_ROOT, 0)]
        self.open_by_tag: dict[str, list[Element]] = defaultdict(list)
        self.interrupted: list[Element] = []

    def add_text(self, text: str) -> None:
        text = unescape(text) if "&" in text else text
        if self.open[-1].tag not in _TABLE_STRUCTURE_TAGS or text.strip(" \t\n\f"):
            if self.interrupted:
                self._resume_formatting()
            self._insert(text)

    def end_tag(self, tag: str) -> None:
        if tag in _FORMATTING_TAGS:
            self._end_formatting(tag)
        elif self.open[-1].tag == tag:
            self._end(self.open[-1])
        elif not self._close(
            HEADING_TAGS if tag in HEADING_TAGS else (tag,),
            _END_TAG_SCOPES.get(tag, _SPECIAL_TAGS),
        ):
            # An unmatched </p> or </br> acts as an empty element; other unmatched end tags are ignored.
            self.open[-1].children += [()] * (tag in ("p", "br"))

    def start_tag(self, start_tag: StartTag) -> str | None:
        """Open an element, returning its tag name if its content is raw text."""
        tag = start_tag.tag
        if (
            tag in _DOCUMENT_TAGS
            or tag in TABLE_PART_TAGS
            and not self.open_by_tag["table"]
        ):
            return None
        is_foreign = (
            tag in _FOREIGN_TAGS or self.open_by_tag["svg"] or self.open_by_tag["math"]
        )
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        if tag in BLOCK_TAGS:
            is_foreign = is_foreign and not self._close(_FOREIGN_TAGS, ())
            if self.open_by_tag["p"]:
                self._close(("p",), _SCOPE_TAGS)
            if tag in HEADING_TAGS and self.open[-1].tag in HEADING_TAGS:
                self._end(self.open[-1])
        elif tag in TABLE_PART_TAGS:
            self._end_inside(
                self._innermost({"table", "template", *_TABLE_PARENTS.get(tag, ())}, ())
            )
        else:
            if tag == "a":
                self._end_formatting(tag)
            self._resume_formatting()
        element = self._push(start_tag)
        if tag in _VOID_TAGS or start_tag.is_empty and is_foreign:
            self._end(element)
        return (
            tag
            if tag in (_HIDDEN_TAGS if is_foreign else _RAW_TEXT_TAGS)
            and element.is_open
            else None
        )

    def _insert(self, node: Element | str) -> None:
        """Insert a node, moving misplaced table content before the table (foster parenting)."""
        siblings = self.open[-1].children
        offset_from_end = 0
        if self.open[-1].tag in _TABLE_STRUCTURE_TAGS and (
            type(node) is str or node.tag not in TABLE_PART_TAGS
        ):
            siblings = self.open[self.open_by_tag["table"][-1].depth - 1].children
            offset_from_end = 1
        index = len(siblings) - offset_from_end
        if type(node) is str and index and type(siblings[index - 1]) is str:
            siblings[index - 1] += node
        else:
            siblings.insert(index, node)

    def _push(self, start_tag: StartTag) -> Element:
        element = Element(start_tag, len(self.open))
        parent = self.open[-1]
        if parent.tag in _TABLE_STRUCTURE_TAGS:
            self._insert(element)
        else:
            parent.children.append(element)
        self.open.append(element)
        self.open_by_tag[element.tag].append(element)
        if element.tag in _CELL_SCOPE_TAGS:
            element.outer_formatting, self.interrupted = self.interrupted, []
        return element

    def _end(self, element: Element) -> None:
        """Close ``element``, which must be the innermost open element with its tag."""
        element.is_open = False
        self.open_by_tag[element.tag].pop()
        if element.tag in _CELL_SCOPE_TAGS:
            self.interrupted = element.outer_formatting
        while not self.open[-1].is_open:
            self.open.pop()

    def _innermost(self, tags, scope_tags) -> Element | None:
        """Return the innermost open element matching ``tags``, or None if any of ``scope_tags`` is open inside it."""
        innermost = None
        for tag in tags:
            if (elements := self.open_by_tag.get(tag)) and (
                innermost is None or elements[-1].depth > innermost.depth
            ):
                innermost = elements[-1]
        boundary = (
            innermost
            and innermost is not self.open[-1]
            and scope_tags
            and self._innermost(scope_tags, ())
        )
        return None if boundary and boundary.depth > innermost.depth else innermost

    def _close(self, tags, scope_tags) -> bool:
        if element := self._innermost(tags, scope_tags):
            self._end_inside(element)
            self._end(element)
        return element is not None

    def _end_inside(self, ancestor: Element) -> None:
        """Close open descendants of ``ancestor``. Queue unclosed formatting for reopening, merging redundant elements."""
        if self.open[-1] is ancestor:
            return
        while (element := self.open[-1]) is not ancestor:
            self._end(element)
            self.interrupted += [element] * (element.tag in _FORMATTING_TAGS)
        deduplicated = []
        seen_keys = set()
        last_by_tag = {}
        for element in reversed(self.interrupted):
            match_keys = {
                (element.tag, names)
                for names in self.wanted
                if names <= element.start_tag.names
            }
            if match_keys <= seen_keys:
                last_by_tag[element.tag].n_folded += 1 + element.n_folded
            else:
                deduplicated, seen_keys, last_by_tag[element.tag] = (
                    [element, *deduplicated],
                    seen_keys | match_keys,
                    element,
                )
        self.interrupted = deduplicated

    def _end_formatting(self, tag: str) -> None:
        pending = [element for element in self.interrupted if element.tag == tag]
        element = pending[0] if pending else self._innermost((tag,), _SCOPE_TAGS)
        if element and element.n_folded:
            element.n_folded -= 1
            self.open[-1].children.append(())
        elif pending:
            self.interrupted.remove(element)
        elif element and not self._close((tag,), _SPECIAL_TAGS):
            self.open[-1].children.append((element,))
            self._end(element)

    def _resume_formatting(self) -> None:
        while self.interrupted:
            element = self.interrupted.pop()
            self._push(element.start_tag).n_folded = element.n_folded
