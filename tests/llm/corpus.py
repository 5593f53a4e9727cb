"""Small test corpora. All prose, junk and toxic text is synthetic."""

import random
import re
import string

DOCS_SCHEMA = "doc_id bigint, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "One  two\tTHREE ",
    "ÉCOLE école İstanbul ß 東京 🙂 no break   em\x85space \x1c\x00 end",
    "same line\nsame line\nsame line \n\n\nsame line\r\n",
    "a b c d e a b c d e f ### <|endoftext|> 'll ▁literal ▁",
    "x" * 3000,
    " leading and trailing \n\n  ",
]

_SYLLABLES = ["ka", "lo", "mi", "ren", "tu", "sha", "ne", "or", "pi", "vel", "é", "an"]


def split_into_words(text: str | None, lower: bool = False) -> list[str]:
    table = (
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase) if lower else {}
    )
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(table))


def make_random_words(rng: random.Random, n_words: int) -> list[str]:
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    ]


def prose(rng: random.Random, n_lines: int = 5) -> str:
    return "\n".join(
        " ".join(make_random_words(rng, rng.randint(8, 25))).capitalize() + "."
        for _ in range(n_lines)
    )


def junk(rng: random.Random, n_lines: int = 5) -> str:
    """Generate low-quality text with all caps, symbols, menu separators or repeated words."""
    corrupt_word = rng.choice(
        [
            lambda word: f"{word.upper()}!!",
            "{}###".format,
            "{} |".format,
            "{0} {0} {0} {0}".format,
        ]
    )
    return "\n".join(
        " ".join(map(corrupt_word, make_random_words(rng, rng.randint(8, 25))))
        for _ in range(n_lines)
    )


def make_graded_documents(n_docs: int) -> list[tuple[int, str, int]]:
    """Generate (doc_id, text, quality) rows, a quarter of which are low quality."""
    rng = random.Random(n_docs)
    return [
        (n, (prose if n % 4 else junk)(rng, rng.randint(2, 8)), int(n % 4 > 0))
        for n in range(n_docs)
    ]


def brute_force_components(ids: list, is_linked) -> list:
    """Return the minimum id in each row's connected component. ``is_linked`` defines the edges between row indices."""
    component_ids = [None] * len(ids)
    unvisited = set(range(len(ids)))
    while unvisited:
        members = [unvisited.pop()]
        for member in members:
            neighbors = [
                candidate for candidate in unvisited if is_linked(member, candidate)
            ]
            unvisited.difference_update(neighbors)
            members += neighbors
        for member in members:
            component_ids[member] = min(
                (ids[i] for i in members if ids[i] is not None), default=None
            )
    return component_ids
