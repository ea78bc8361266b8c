"""Extract a page outline: its text blocks, with marked boilerplate removed, and the groups that contain them."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from itertools import accumulate

import xxhash

from aulario.functions.markup import (
    BLOCK_TAGS,
    HEADING_TAGS,
    TABLE_PART_TAGS,
    Element,
    Nodes,
    Reader,
    StartTag,
)
from aulario.llm.page_roles import Role

# Lists and tables have a null score, as they are never the article. ``title`` is the block index of a heading
# just outside the group. ``digest`` is a hash of all the page's text at the group's path.
_GROUP_TYPE = "struct<path: bigint, score: double, first: int, stop: int, title: int, digest: bigint>"
OUTLINE_TYPE = f"struct<blocks: array<string>, groups: array<{_GROUP_TYPE}>, best: bigint, boxes: array<{_GROUP_TYPE}>>"

_BREAK_TAGS = BLOCK_TAGS | TABLE_PART_TAGS | {"br"}
_CONTAINER_TAGS = frozenset(
    ("", "article", "center", "div", "form", "main", "section", "td")
)
_GROUP_TAGS = _CONTAINER_TAGS | {"dl", "ol", "table", "ul"}
# Match the start of a site navigation menu and of a copyright notice, respectively.
_HOME_PATTERN = re.compile(r"(?:accueil|home|inicio|startseite)\W*$", re.IGNORECASE)
_COPYRIGHT_PATTERN = re.compile(r"©|copyright (?:©|\(c\)|\d{4})", re.IGNORECASE)

# Fraction of a container's score that propagates to its parent.
_SCORE_PROPAGATION_FACTOR = 0.5
_ARTICLE_BONUS, _MAIN_BONUS = 3.0, 1.5
_MENU_LINK_DENSITY = 0.7
_MAX_CACHED_TAGS = 1 << 14
_INT63_MASK = (1 << 63) - 1


@dataclass(slots=True)
class _GroupFrame:
    """Stack frame for an open group of blocks, with its running totals."""

    element: Element
    role: Role
    path: int
    first_block: int
    first_group: int
    in_article: bool
    title: int | None = None
    has_container: bool = False
    has_article: bool = False
    n_chars: int = 0
    n_link_chars: int = 0
    n_links: int = 0
    n_cells: int = 0
    score: float = 0


class Outliner:
    """Builds page outlines. Roles are cached per start tag, since pages from one host repeat the same tags."""

    def __init__(self) -> None:
        self.read = Reader()
        self.roles: dict[StartTag, Role] = {}

    def __call__(self, html: str) -> dict:
        """Return an ``OUTLINE_TYPE`` record.

        ``best`` is the path of the highest-scoring container, and ``boxes`` are the minor groups inside it.
        """
        blocks, groups = _PageWalker(self.read(html), self._role).outline()
        hash_prefix_sums = [
            0,
            *accumulate(xxhash.xxh3_64_intdigest(block.encode()) for block in blocks),
        ]
        char_offsets = [0, *accumulate(map(len, blocks))]
        digests = Counter()
        n_chars = Counter()
        for group in groups:
            digests[group["path"]] += (
                hash_prefix_sums[group["stop"]] - hash_prefix_sums[group["first"]]
            )
            n_chars[group["path"]] += (
                char_offsets[group["stop"]] - char_offsets[group["first"]]
            )
        for group in groups:
            group["digest"] = group["path"] + digests[group["path"]] & _INT63_MASK
        containers = [group for group in groups if group["score"] is not None]
        best = max(containers, key=lambda group: group["score"], default={"path": None})
        nested = (
            group
            for group in groups
            if best["first"] <= group["first"] < group["stop"] <= best["stop"]
        )
        boxes = {
            group["path"]: group
            for group in nested
            if 2 * n_chars[group["path"]] < n_chars[best["path"]]
        }
        return {
            "blocks": blocks,
            "groups": groups,
            "best": best["path"],
            "boxes": list(boxes.values()),
        }

    def _role(self, element: Element) -> Role:
        if element.start_tag not in self.roles:
            if len(self.roles) >= _MAX_CACHED_TAGS:
                self.roles.clear()
            self.roles[element.start_tag] = Role.of(element.start_tag)
        return self.roles[element.start_tag]


class _PageWalker:
    """Single-pass traversal of a page's nodes.

    A container's score is the number of non-link characters directly inside it, plus half the score of its
    child containers, or their full score if they are its sections. An article counts all its text at full
    weight regardless of nesting, as does a ``main`` element that contains no article.
    """

    def __init__(self, nodes: Nodes, get_role: Callable[[Element], Role]):
        self.nodes, self.role_of = nodes, get_role
        self.frames = [_GroupFrame(nodes[0], get_role(nodes[0]), 0, 0, 0, False)]
        self.blocks = []
        self.groups = []
        self.line = []
        self.last_title = None

    def outline(self) -> tuple[list[str], list[dict]]:
        """Return the blocks in document order and the groups in post-order."""
        nodes = self.nodes
        frames = self.frames
        block_ends = set()
        link_end = 0
        pos = 1
        wrappers = self._wrappers()
        while pos < len(nodes):
            if pos in block_ends:
                self._end_block()
            while frames[-1].element.stop <= pos:
                self._end_frame()
            node, frame, pos = nodes[pos], frames[-1], pos + 1
            if type(node) is str:
                self.line.append(node)
                n_chars = len(node.strip())
                frame.n_chars += n_chars
                if pos <= link_end:
                    frame.n_link_chars += n_chars
                else:
                    frame.score += n_chars
            elif node is not None:
                if node.tag in _BREAK_TAGS:
                    self._end_block()
                    block_ends.add(node.stop)
                role = self.role_of(node)
                if (
                    role.is_unshown
                    or node not in wrappers
                    and self._is_furniture(node, role)
                ):
                    pos = node.stop
                elif node.tag in _GROUP_TAGS:
                    self._start_frame(node, role)
                elif node.tag == "a" and "href" in node.start_tag.attributes:
                    frame.n_links, link_end = frame.n_links + 1, node.stop
                elif node.tag == "h1":
                    frame.title = self.last_title = len(self.blocks)
                elif node.tag == "tr":
                    frame.n_cells = 0
        while frames:
            self._end_frame()
        return self.blocks, self.groups

    def _wrappers(self) -> set[Element]:
        """Return the elements that wrap the main content and must be kept even if marked as boilerplate.

        These contain the first ``main`` or, failing that, the last ``h1`` and most of the page's text besides it.
        """
        landmarks = [
            node
            for node in self.nodes
            if type(node) is Element and node.tag in ("main", "h1")
        ]
        landmark = element = next(
            (node for node in landmarks if node.tag == "main"),
            landmarks[-1] if landmarks else None,
        )
        candidates = set()
        while element is not None:
            if (
                self.role_of(element).is_furniture
                or self.role_of(element).hints_furniture
            ):
                candidates.add(element)
            element = element.parent
        if not candidates or landmark.tag == "main":
            return candidates
        char_offsets = [
            0,
            *accumulate(
                len(node.strip()) if type(node) is str else 0 for node in self.nodes
            ),
        ]

        def count_chars(el: Element) -> int:
            return char_offsets[el.stop] - char_offsets[el.id]

        return {
            el
            for el in candidates
            if el.tag == "article"
            or count_chars(el) - count_chars(landmark) > char_offsets[-1] / 2
        }

    def _is_furniture(self, element: Element, role: Role) -> bool:
        """Check for boilerplate, exempting an article's own header and marked text inside a paragraph or listing."""
        if not (role.is_furniture or role.hints_furniture):
            return False
        in_article = self.frames[-1].in_article
        if role.is_header and (in_article or role.is_article):
            return False
        if not role.is_furniture and (
            in_article and not role.names_furniture or self._is_chapter(element)
        ):
            return False
        return element.tag in _BREAK_TAGS or element.parent.tag in _GROUP_TAGS

    def _is_chapter(self, element: Element) -> bool:
        """Return whether the element's id is just a slug of its leading heading."""
        descendants = (self.nodes[pos] for pos in range(element.id + 1, element.stop))
        first = next(
            (
                node
                for node in descendants
                if type(node) is Element and node.stop > node.id + 1
            ),
            None,
        )
        if first is None or first.tag not in HEADING_TAGS:
            return False
        heading = "".join(
            node for node in self.nodes[first.id : first.stop] if type(node) is str
        )
        return re.findall("[a-z]", heading.lower()) == re.findall(
            "[a-z]", element.start_tag.attributes["id"].lower()
        )

    def _end_block(self) -> None:
        if self.line:
            if text := " ".join("".join(self.line).split()):
                self.blocks.append(text)
            self.line.clear()

    def _start_frame(self, element: Element, role: Role) -> None:
        """Push a group frame. Bare ``td`` cells add their column index to the path to distinguish them within a row."""
        parent = self.frames[-1]
        parent.n_cells += element.tag == "td"
        segment = f"td:{parent.n_cells}" if role.step == "td" else role.step
        path = xxhash.xxh3_64_intdigest(segment.encode(), parent.path) & _INT63_MASK
        in_article = parent.in_article or role.is_article or element.tag == "main"
        self.frames.append(
            _GroupFrame(
                element, role, path, len(self.blocks), len(self.groups), in_article
            )
        )

    def _end_frame(self) -> None:
        self._end_block()
        frame = self.frames.pop()
        role = frame.role
        tag = frame.element.tag
        has_text = len(self.blocks) > frame.first_block
        if has_text and self._is_menu_or_imprint(frame):
            del self.blocks[frame.first_block :], self.groups[frame.first_group :]
            return
        if role.is_article or tag == "main" and not frame.has_article:
            frame.score = frame.n_chars - frame.n_link_chars
        if has_text or role.is_article and tag in _CONTAINER_TAGS:
            bonus = (
                _ARTICLE_BONUS
                if role.is_article
                else _MAIN_BONUS if role.is_main else 1
            )
            score = bonus * frame.score + has_text if tag in _CONTAINER_TAGS else None
            title = (
                self.last_title
                if self.frames and self.frames[-1].title == self.last_title
                else None
            )
            extent = {
                "first": frame.first_block,
                "stop": len(self.blocks),
                "title": title,
            }
            self.groups.append({"path": frame.path, "score": score, **extent})
            frame.has_container |= score is not None
        if self.frames:
            self._pass_on(frame, self.frames[-1])

    def _is_menu_or_imprint(self, frame: _GroupFrame) -> bool:
        """Return whether the group is a navigation menu or a copyright notice.

        A link list inside an article, such as its references, counts as content unless it starts like a site menu.
        """
        if frame.role.is_article or frame.has_container:
            return False
        first_text = self.blocks[frame.first_block]
        if (
            frame.n_links > 1
            and frame.n_link_chars > _MENU_LINK_DENSITY * frame.n_chars
        ):
            return not frame.in_article or bool(_HOME_PATTERN.match(first_text))
        is_one_line = len(self.blocks) == frame.first_block + 1
        return (
            is_one_line
            and not frame.in_article
            and bool(_COPYRIGHT_PATTERN.match(first_text))
        )

    @staticmethod
    def _pass_on(frame: _GroupFrame, parent: _GroupFrame) -> None:
        is_section = (
            frame.role.step == "section"
            or frame.element.tag == "section"
            and parent.title is not None
        )
        parent.score += frame.score * (
            _SCORE_PROPAGATION_FACTOR
            if frame.element.tag in _CONTAINER_TAGS and not is_section
            else 1
        )
        parent.n_chars += frame.n_chars
        parent.n_link_chars += frame.n_link_chars
        parent.n_links += frame.n_links
        parent.has_container |= frame.has_container
        parent.has_article |= frame.has_article or frame.element.tag == "article"
