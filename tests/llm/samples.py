"""Synthetic text data for testing the corpus operators."""

import random

DOCUMENTS_SCHEMA = "doc_id LONG, text STRING, lang STRING, source STRING, n_chars LONG"
LABELS_SCHEMA = "doc_id LONG, quality INT, toxic INT"
BENCHMARK_SCHEMA = "item_id LONG, text STRING"

# Column names that the operators also use, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "score kept row row_key key spans found ids size vertex label statistics fingerprint a.b"
).split()

_SYLLABLES = "ka lo mi ne su ta ri vo pe da zu fé".split()


def generate_text(num_words: int, seed: int) -> str:
    """Generate random pseudo-words with punctuation and line breaks."""
    rng = random.Random(seed)
    separators = rng.choices([" ", ", ", ". ", ".\n"], [24, 2, 2, 1], k=num_words)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) + sep
        for sep in separators
    )
    return "".join(words).strip()


def replace_random_words(text: str, num_edits: int, seed: int) -> str:
    """Return ``text`` with ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = rng.choice(["the", "of", f"new{rng.random()}"])
    return " ".join(words)


LONG_TEXT = generate_text(30_000, 1)

# Nulls, blanks, special characters, a very long text, duplicate rows, and duplicate or extreme IDs.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c "),
    (4, "x"),
    (5, "12 345 ... !!!"),
    (6, "ΟΔΟΣ İstanbul J̌ é ß no break \x00\x1f 日本語 🙂🙂"),
    (7, "It's <|endoftext|>A<|ENDOFTEXT|> </w> <S> </S> they'll. 'Tis, The End."),
    (8, LONG_TEXT),
    (9, generate_text(80, 2)),
    (9, generate_text(80, 2)),
    (10, generate_text(60, 3)),
    (10, generate_text(70, 4)),
    (None, generate_text(90, 5)),
    (None, None),
    (-(2**62), "a" * 3000),
    (2**63 - 1, generate_text(80, 2)),
]
