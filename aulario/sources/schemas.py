"""Input table schemas and course column groups shared across jobs."""

# Schema of a crawled course record: the ``courses`` schema without ``course_id``.
_RECORD_SCHEMA = (
    "url string, title string, category string, modality string, duration string, price string, "
    "start_date string, location string, value_proposal string, tutoria string, "
    "description string, raw_html string, last_crawled_at timestamp"
)

SCHEMAS = {
    "listing_pages": (
        "crawl_id bigint, page_no int, start_url string, html string, fetched_at timestamp"
    ),
    "detail_pages": (
        "capture_id bigint, crawl_id bigint, url string, html string, fetched_at timestamp"
    ),
    "courses": f"course_id bigint, {_RECORD_SCHEMA}",
    "course_changes": f"change_id bigint, change_kind string, {_RECORD_SCHEMA}",
    "terms": "term_id bigint, term string",
    "synonyms": "synonym_id bigint, term_id bigint, synonym string",
    "thesaurus_edits": "edit_id bigint, edit_kind string, term string, synonym string",
    "search_requests": "query_id bigint, interests string, top_k int, requested_at timestamp",
    "compare_requests": (
        "pair_id bigint, compare_by string, id_a bigint, id_b bigint, "
        "value_a string, value_b string"
    ),
    "word_lookups": (
        "lookup_id bigint, kind string, needle string, phrases array<string>, "
        "field_names array<string>, max_gap int"
    ),
    "column_lookups": "lookup_id bigint, needle string",
    "featured_courses": "course_id bigint, placement string",
    "stop_words": "word string",
    "documents": "doc_id bigint, text string",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}


def column_types(schema: str) -> dict[str, str]:
    """Map column names to data types. Supports only the flat DDL schemas declared in this package."""
    return dict(field.split() for field in schema.split(","))


RECORD_COLUMNS = tuple(column_types(_RECORD_SCHEMA))
COURSE_COLUMNS = ("course_id", *RECORD_COLUMNS)

INDEXED_FIELDS = ("title", "description", "category", "value_proposal", "tutoria")
SIMILARITY_FIELDS = ("title", "description", "value_proposal", "tutoria")
