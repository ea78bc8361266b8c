"""Small test corpora and reference implementations. All texts are synthetic."""

import math
import os
import random
import re
from collections import Counter
from functools import cache

from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"
# Names of the operators' output and intermediate columns, used to test for collisions.
CLASHING_COLUMNS = """carried key size shard slot score labels matches words votes n_words n_tokens prefix_tokens fingerprint
    lang_pred guess lot turn epoch weight position kept class_id tile lane ids start length offset host path""".split()
# Text fragments that trigger edge cases in tokenizer splitting.
EDGE_CASE_FRAGMENTS = [
    *"the The ing aaaa 12 'r 're 'll 'v e l 's ' , . ... ! é ß ΑΣ İ 漢 🙂 <| |> endoftext <|endoftext|> </w>".split(),
    *(
        " ",
        " ",
        "  ",
        "\n",
        "\n\n",
        "\t",
        "\r",
        "\x1c",
        "\x85",
        "\xa0",
        "\u2003",
        "\u3000",
        "\u180e",
        "\u0301",
    ),
]


def random_text(seed, n_words):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(50_000)}" for _ in range(n_words))


def ideographs(seed, n_characters):
    """Generate random text without spaces, sampled from 3,500 Chinese characters."""
    return "".join(
        map(
            chr,
            random.Random(seed).choices(range(0x4E00, 0x4E00 + 3500), k=n_characters),
        )
    )


def mutate_text(text, n_changes, seed):
    words, rng = text.split(), random.Random(seed)
    for pos in rng.sample(range(len(words)), n_changes):
        words[pos] = f"x{rng.randrange(10**9)}"
    return " ".join(words)


EDGE_CASE_ROWS = [
    (1, None, "en", "a"),
    (2, "", "en", "a"),
    (3, " \n\t", None, None),
    (4, "?! ...", "en", None),
    (5, "the same row", "en", "b"),
    (5, "the same row", "en", "b"),
    (6, "the same row", "en", "b"),
    (None, "a row without an id", "en", "b"),
    (-7, "Ünïcödé 漢字 🙂 e\N{COMBINING ACUTE ACCENT}\0", None, "a"),
    (1 << 62, random_text(0, 150_000), "en", "a"),
]


def documents(spark, texts):
    """Build a documents DataFrame with IDs from 0. The coalesce stops Spark from evaluating it at planning time."""
    return make_df(spark, DOCUMENTS_SCHEMA, list(enumerate(texts))).coalesce(4)


def with_clashing_columns(df):
    return df.withColumns(dict.fromkeys([*CLASHING_COLUMNS, "odd.name"], lit("mine")))


def edge_case_documents(spark):
    return with_clashing_columns(make_df(spark, DOCUMENTS_SCHEMA, EDGE_CASE_ROWS))


def tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def load_reference_encoder(name):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def reference_connected_components(ids, edges):
    """Map each ID to the smallest ID in its connected component, by brute force."""
    labels = {node: node for node in ids}
    while mismatched_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in mismatched_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


@cache
def _shingle_weights(text, n_words):
    words = re.findall(r"[^\W_]+", text.lower())
    counts = Counter(
        tuple(words[i : i + n_words]) for i in range(max(1, len(words) - n_words + 1))
    )
    return {shingle: 1 + math.log(count) for shingle, count in counts.items()}


def weighted_jaccard(text_a, text_b, n_words=5):
    """Compute the exact weighted Jaccard similarity over word shingles. Both texts must contain words."""
    a = _shingle_weights(text_a, n_words)
    b = _shingle_weights(text_b, n_words)
    intersection = sum(min(a[shingle], b[shingle]) for shingle in a.keys() & b.keys())
    return intersection and intersection / (
        sum(a.values()) + sum(b.values()) - intersection
    )
