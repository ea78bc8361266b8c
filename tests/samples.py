"""Small synthetic datasets for tests."""

import random
from datetime import UTC, datetime, timedelta

START = datetime(2025, 3, 3, tzinfo=UTC)


def at(hours):
    return START + timedelta(hours=hours)


def url(name):
    return f"https://example.com/c/{name}"


def course(course_id, title, description=None, category=None, **overrides):
    base_fields = {"course_id": course_id, "url": url(course_id), "title": title}
    return base_fields | {"description": description, "category": category} | overrides


def upsert(change_id, name, title, **overrides):
    return {
        "change_id": change_id,
        "change_kind": "upsert",
        "url": name and url(name),
        "title": title,
    } | overrides


def delete(change_id, name):
    return {"change_id": change_id, "change_kind": "delete", "url": name and url(name)}


def make_capture(capture_id, name, hours, title, price=""):
    html = (
        None
        if title is None
        else f'<h1>{title}</h1><span class="course-price">{price}</span>'
    )
    return {
        "capture_id": capture_id,
        "crawl_id": 1,
        "url": url(name),
        "html": html,
        "fetched_at": at(hours),
    }


def listing(crawl_id, page_no, *names):
    cards = "".join(
        '<li class="item-programa ais-Hits-item"><div class="card-type">Curso</div>'
        f'<div class="card-body"><a href="/c/{name}"><b class="card-title">{name}</b></a></div>'
        for name in names
    )
    page = {
        "crawl_id": crawl_id,
        "page_no": page_no,
        "start_url": "https://example.com/cat/list",
    }
    return page | {"html": f"<ol>{cards}</ol>", "fetched_at": at(crawl_id)}


COURSES = [
    course(1, "Analítica de datos", "Datos y Python para negocios", "Básico"),
    course(2, "Ética digital", "Inteligencia emocional y vida artificial"),
    course(
        3,
        "Inteligencia artificial",
        "Modelos de inteligencia artificial con Python",
        "Avanzado",
        value_proposal="Aprende IA",
        tutoria="Virtual",
    ),
    course(4, "Marketing digital", "Campañas y redes", "Básico", tutoria="Virtual"),
    course(
        5,
        "Neuromarketing e inteligencia",
        "Artificial o natural",
        "Intermedio",
        value_proposal="",
    ),
    course(6, "De la", None, "Básico"),
]
TERMS = [(1, "IA"), (2, "data")]
SYNONYMS = [
    (1, 1, " Inteligencia Artificial "),
    (2, 1, "inteligencia artificial"),
    (3, 1, " "),
    (4, 2, "datos"),
    (5, 2, "analítica"),
    (6, 2, "analitica"),
]


def make_skewed_catalog(n_courses=240, seed=1):
    """Generate a catalog skewed by one large site, one exact-duplicate group and one near-duplicate group."""
    rng = random.Random(seed)
    common = [f"comun{n}" for n in range(12)]
    rare = [f"raro{n}" for n in range(150)]
    template = " ".join(rng.sample(rare, 25))

    def make_description(course_id):
        if course_id % 6 == 0:
            return "copia copia exacta comun1 comun2"
        if course_id % 6 == 1:
            return f"{template} edicion{course_id} {rng.choice(common)}"
        return " ".join(
            rng.choices(common, k=rng.randrange(9))
            + rng.choices(rare, k=rng.randrange(6))
        )

    sites = ["grande", "grande", "grande", "medio", "chico"]
    return [
        course(
            course_id,
            "",
            make_description(course_id),
            url=f"https://{rng.choice(sites)}.example/{course_id}",
        )
        for course_id in rng.sample(range(-50, 5 * n_courses), n_courses)
    ]


def make_themed_catalog(n_themes=4, per_theme=60, seed=2):
    """Generate a catalog where course ``i`` samples its description only from theme ``i % n_themes``."""
    rng = random.Random(seed)
    return [
        course(
            i,
            "curso",
            " ".join(f"tema{i % n_themes}_{rng.randrange(30)}" for _ in range(14)),
        )
        for i in range(n_themes * per_theme)
    ]
