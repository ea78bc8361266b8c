"""Naive reference implementations of the library's computations, sharing no code with it."""

import math
import re
import unicodedata
from collections import Counter, defaultdict
from functools import cache
from html.parser import HTMLParser
from urllib.parse import urljoin

FIELDS = (
    "title",
    "category",
    "duration",
    "price",
    "start_date",
    "value_proposal",
    "tutoria",
    "description",
)


class Node:
    def __init__(self, tag, attributes, parent):
        self.tag = tag
        self.attributes = attributes
        self.parent = parent
        self.children = []
        self.classes = (attributes.get("class") or "").split()

    def descendants(self):
        for child in self.children:
            if isinstance(child, Node):
                yield child
                yield from child.descendants()

    def find(self, tag, *classes):
        return [
            node
            for node in self.descendants()
            if tag in (None, node.tag) and set(classes) <= set(node.classes)
        ]

    def strings(self, omitted):
        if self is not omitted and self.tag not in ("script", "style"):
            for child in self.children:
                yield from (
                    child.strings(omitted)
                    if isinstance(child, Node)
                    else [child.strip()]
                )

    def sole_string(self):
        if len(self.children) != 1:
            return ""
        return (
            self.children[0].sole_string()
            if isinstance(self.children[0], Node)
            else self.children[0]
        )


class TreeBuilder(HTMLParser):
    def __init__(self, html):
        super().__init__()
        self.root = self.current = Node("", {}, None)
        self.feed(html or "")
        self.close()

    def handle_starttag(self, tag, attrs):
        if tag in ("li", "p") and self.current.tag == tag:
            self.current = self.current.parent
        node = Node(tag, dict(attrs), self.current)
        self.current.children.append(node)
        if tag not in ("br", "img", "meta"):
            self.current = node

    def handle_endtag(self, tag):
        node = self.current
        while node and node.tag != tag:
            node = node.parent
        self.current = node.parent if node else self.current

    def handle_data(self, data):
        if self.current.children and isinstance(self.current.children[-1], str):
            self.current.children[-1] += data
        else:
            self.current.children.append(data)

    def handle_comment(self, data):
        self.current.children.append(Node("!", {}, self.current))


def extract_text(nodes, separator=" ", omitted=None):
    return separator.join(filter(None, nodes[0].strings(omitted))) if nodes else None


def extract_link(anchors, base_url):
    hrefs = [
        anchor.attributes["href"].strip()
        for anchor in anchors
        if "href" in anchor.attributes
    ]
    return urljoin(base_url, hrefs[0]) if base_url and hrefs and hrefs[0] else None


@cache
def page_fields(html):
    if html is None:
        return dict.fromkeys(FIELDS)
    root = TreeBuilder(html).root

    def extract_labelled_value(label):
        for heading in root.find("h6"):
            if (
                heading.classes == ["font-title-color", "m-0"]
                and label in heading.sole_string().lower()
            ):
                row = heading.parent
                while row and "row" not in row.classes:
                    row = row.parent
                return row and extract_text(
                    [div for div in row.find("div") if "col" in div.parent.classes]
                )
        return None

    def extract_section(kind):
        blocks = root.find(
            None, "course-wrapper-seccion", f"course-wrapper-content--{kind}"
        )
        descendants = blocks[0].descendants() if blocks else []
        header = next(
            (
                node
                for node in descendants
                if node.classes == ["font-weight-bold", "text-primary"]
            ),
            None,
        )
        return extract_text(blocks, omitted=header)

    headings = root.find("h2", "font-weight-bold", "mb-md-0") + root.find(
        "h1", "font-weight-bold"
    )
    return {
        "title": extract_text(
            headings + [node for node in root.descendants() if node.tag in ("h1", "h2")]
        )
        or "",
        "category": extract_labelled_value("nivel"),
        "duration": extract_labelled_value("duración"),
        "price": extract_text(root.find("span", "course-price")),
        "start_date": extract_labelled_value("inicio"),
        "value_proposal": extract_section("proposal"),
        "tutoria": extract_labelled_value("tutoría"),
        "description": extract_section("presentation"),
    }


def records(captures):
    """Return one record per capture ID, oldest first."""
    result = []
    for capture in {capture["capture_id"]: capture for capture in captures}.values():
        fields = page_fields(capture["html"])
        status = {None: "error", "": "skipped"}.get(fields["title"], "saved")
        metadata = {
            "status": status,
            "last_crawled_at": capture["fetched_at"].replace(microsecond=0),
        }
        result.append(
            capture
            | fields
            | metadata
            | dict.fromkeys(("modality", "location", "raw_html"))
        )
    return sorted(
        result, key=lambda record: (record["fetched_at"], record["capture_id"])
    )


def saved_records(captures):
    return [record for record in records(captures) if record["status"] == "saved"]


def deduplicate_pages(listing_pages):
    return [
        page
        for _, page in sorted(
            {
                (page["crawl_id"], page["page_no"]): page for page in listing_pages
            }.items()
        )
    ]


def cards(listing_pages):
    result = []
    for page in deduplicate_pages(listing_pages):
        for position, card in enumerate(
            TreeBuilder(page["html"]).root.find("li", "item-programa", "ais-Hits-item"),
            1,
        ):
            bodies, badge = card.find(None, "card-body"), extract_text(
                card.find("div", "card-type"), ""
            )
            anchors = [
                anchor for body in bodies for anchor in body.find("a")
            ] + card.find("a")
            details = {
                "card_pos": position,
                "badge": badge,
                "card_title": extract_text(
                    [
                        title
                        for body in bodies
                        for title in body.find("b", "card-title")
                    ],
                    "",
                ),
                "is_course": "curso" in (badge or "").lower(),
                "url": extract_link(anchors, page["start_url"]),
            }
            result.append(page | details)
    return result


def links(listing_pages, all_pages=False):
    course_cards = [
        card for card in cards(listing_pages) if card["is_course"] and card["url"]
    ]
    return [card for card in course_cards if all_pages or 1 <= card["page_no"] <= 69]


def group_by(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item) if callable(key) else item[key]].append(item)
    return groups


def site(url):
    return re.split("[/?#]", url.partition("://")[2])[0].lower()


def pesos(price):
    match = re.fullmatch(
        r"\$\s*([0-9]+|[0-9]{1,3}(\.[0-9]{3})+)", (price or "").strip()
    )
    return match and int(match[1].replace(".", ""))


def term_counts(courses, stop_words=()):
    """Return term counts by course ID, omitting courses with no terms."""
    counts = {}
    for course in courses:
        text = " ".join(
            course.get(name) or ""
            for name in ("title", "description", "value_proposal", "tutoria")
        )
        normalized = "".join(
            c
            for c in unicodedata.normalize("NFKD", text.lower())
            if not unicodedata.combining(c)
        )
        if terms := [
            term for term in re.findall(r"\w{2,}", normalized) if term not in stop_words
        ]:
            counts[course["course_id"]] = Counter(terms)
    return counts


def similarity(a, b):
    def tfidf_norm(counts, other_counts):
        return math.hypot(
            *(
                n if term in other_counts else n * (1 + math.log(1.5))
                for term, n in counts.items()
            )
        )

    dot = sum(a[term] * b[term] for term in a.keys() & b.keys())
    return min(1.0, dot / tfidf_norm(a, b) / tfidf_norm(b, a)) if dot else 0.0


def find_related(counts, k, scope=lambda course_id: 0, seeds=None):
    related = []
    for a in seeds or counts:
        scores = [
            (b, similarity(counts[a], counts[b]))
            for b in counts
            if b != a and scope(a) == scope(b)
        ]
        top_k = sorted(
            (pair for pair in scores if pair[1]),
            key=lambda pair: (-round(pair[1], 9), pair[0]),
        )[:k]
        related += [
            {"course_id": a, "rank": rank, "related_id": b, "similarity": score}
            for rank, (b, score) in enumerate(top_k, 1)
        ]
    return related


INDEXED_FIELDS = ("title", "description", "category", "value_proposal", "tutoria")
RAW_TOKEN_PATTERN = re.compile("[^\\W_](?:[^\\W_]|[\u0300-\u036f])*")


@cache
def tokens(text):
    """Split text into index tokens. Supports Latin script only."""
    words = RAW_TOKEN_PATTERN.findall(
        unicodedata.normalize("NFD", (text or "").lower())
    )
    return ["".join(c for c in word if not unicodedata.combining(c)) for word in words]


def places(course, phrase):
    """Return ``(field, start, stop)`` for every occurrence of a phrase in a course."""
    query = tokens(phrase)
    fields = {field: tokens(course.get(field)) for field in INDEXED_FIELDS}
    spans = (
        (field, pos, pos + len(query))
        for field, terms in fields.items()
        for pos in range(len(terms))
    )
    return [
        (field, start, stop)
        for field, start, stop in spans
        if query and fields[field][start:stop] == query
    ]


def expand_interests(interests, terms, synonyms):
    """Return ``(group_no, phrase)`` for each interest and each of its synonyms."""
    expanded = []
    for group_no, interest in enumerate(
        filter(None, map(str.strip, (interests or "").lower().split(","))), 1
    ):
        term_id = min(
            (entry_id for entry_id, term in terms if term.lower() == interest),
            default=None,
        )
        term_synonyms = {
            synonym.strip().lower()
            for _, parent_id, synonym in synonyms
            if parent_id == term_id
        }
        expanded += [
            (group_no, phrase)
            for phrase in sorted({interest, *term_synonyms})
            if tokens(phrase)
        ]
    return expanded


def contributions(courses, phrase):
    """Return a phrase's contribution to the BM25 score of each course that contains it."""
    lengths = {
        course["course_id"]: sum(
            len(tokens(course.get(name))) for name in INDEXED_FIELDS
        )
        for course in courses
    }
    hits = {
        course["course_id"]: n
        for course in courses
        if (n := len(places(course, phrase)))
    }
    idf = math.log((len(courses) - len(hits) + 0.5) / (len(hits) + 0.5))
    mean_length = sum(lengths.values()) / len(courses)
    return {
        course_id: -(idf if idf > 0 else 1e-6)
        * 2.2
        * n
        / (n + 1.2 * (0.25 + 0.75 * lengths[course_id] / mean_length))
        for course_id, n in hits.items()
    }


def rank_courses(courses, phrases):
    """Return courses matching any phrase, most relevant first, with ``rank`` and ``score``."""
    scores = Counter()
    for phrase in phrases:
        scores.update(contributions(courses, phrase))
    matching = [
        course | {"score": scores[course["course_id"]]}
        for course in courses
        if course["course_id"] in scores
    ]
    matching.sort(
        key=lambda course: (float(f"{course['score']:.9e}"), course["course_id"])
    )
    return [course | {"rank": rank} for rank, course in enumerate(matching, 1)]


def snippet(course, phrases, width=20):
    """Find the best snippet by brute force over all token windows and highlight its matches."""
    unique_phrases = {" ".join(tokens(phrase)) for phrase in phrases}
    hits = group_by(
        (
            (*span, phrase)
            for phrase in unique_phrases
            for span in places(course, phrase)
        ),
        0,
    )
    windows = [
        (
            field,
            start,
            [hit for hit in hits[field] if start <= hit[1] and hit[2] <= start + width],
        )
        for field in INDEXED_FIELDS
        for start in range(
            max(
                len(tokens(course.get(field))) - width + 1,
                bool(tokens(course.get(field))),
            )
        )
    ]
    field, start, window_hits = max(
        windows, key=lambda window: (len({hit[3] for hit in window[2]}), len(window[2]))
    )
    highlights = []
    for _, first, stop, _ in sorted(window_hits):
        if highlights and first < highlights[-1][1]:
            highlights[-1][1] = max(highlights[-1][1], stop)
        else:
            highlights.append([first, stop])
    text = list(course[field])
    raw_tokens = list(RAW_TOKEN_PATTERN.finditer(course[field]))
    for first, stop in highlights:
        text[raw_tokens[first].start()] = "[" + text[raw_tokens[first].start()]
        text[raw_tokens[stop - 1].end() - 1] += "]"
    selected = raw_tokens[start : start + width]
    return {
        "field": field,
        "start_pos": start,
        "snippet": "".join(text[selected[0].start() : selected[-1].end()]),
    }
