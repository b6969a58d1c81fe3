"""Synthetic texts and languages for the corpus tests."""

import random

from hypothesis import strategies as st

DOCUMENTS_SCHEMA = "doc_id long, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two Words",
    "12 345 !!! ...",
    "  padded   with\tblanks \n\n and lines\n",
    "it's they'll 'S we've.it's, a.b,c 3.14",
    "Ünïcödé ΟΔΥΣΣΕΥΣ İstanbul e\u0301 . \u0301 ß 漢字かな 🙂🙂",
    "no\u00a0break\u2003em \u00a0 \u3000x\n\u2028y \x85 z\x1c \x1fw\x00",
    "a special <|endoftext|> spelling <|startoftext|>",
    "x" * 5_000,
    "again " * 300,
]

# Fragments around which tokenizers split, merge or normalise differently.
_FRAGMENTS = [
    *" \n\t\r.,'!1=aAsßÀ×ÿé漢\u0301Σ\u00a0\u2003\u3000\x85\x1c🙂 \n",
    "'ll",
    "the",
]
EDGE_CASE_TEXT_STRATEGY = st.lists(st.sampled_from(_FRAGMENTS), max_size=25).map(
    "".join
)

SYLLABLES = {
    "aa": "ka lo mi ra tu ne so".split(),
    "bb": "sch ung ei ber tz ü keit".split(),
    "cc": "жи ва ло ки ст ень ра".split(),
}


def prose(draw: random.Random, words: int, language: str = "aa") -> str:
    def generate_word() -> str:
        return "".join(draw.choices(SYLLABLES[language], k=draw.randint(1, 4)))

    return " ".join(
        generate_word() + draw.choice(["."] + [""] * 9) for _ in range(words)
    )


def junk(draw: random.Random, words: int) -> str:
    """Generate low-quality text: all caps, symbol-heavy, or a single repeated word."""
    base_words = prose(draw, words).split()
    variants = [
        [f"{w.upper()}!!" for w in base_words],
        [f"{w}###" for w in base_words],
        base_words[:1] * words,
    ]
    return " ".join(draw.choice(variants))


def make_edge_case_documents() -> list[tuple]:
    """Return edge-case documents and a very long one, with null, negative, huge and duplicate IDs."""
    rng = random.Random(1)
    documents = list(enumerate([*EDGE_CASE_TEXTS, prose(rng, 200_000)]))
    edge_case_id_documents = [
        (None, prose(rng, 30)),
        (-5, prose(rng, 30)),
        (2**62, prose(rng, 30)),
    ]
    return [
        *documents,
        *edge_case_id_documents,
        documents[4],
        (3, "another text under the same id"),
    ]
