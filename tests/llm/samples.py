"""Small test corpora and helpers. All prose is synthetic, generated from syllables."""

import random
import re

from tallymill.sources.tables import literal_table

SYLLABLES = {
    "north": ["sk", "vin", "hol", "ur", "gard", "mo", "ell", "brø"],
    "south": ["la", "ci", "que", "ro", "ña", "mi", "tes", "do"],
    "east": ["ши", "ко", "да", "ле", "во", "мир", "ну", "ят"],
}

# Edge cases every text operator must handle: nulls, blanks, duplicates and unusual bytes.
EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\n\v\f\r"),
    (903, "One"),
    (903, "One"),
    (904, "same id, first text"),
    (904, "same id, SECOND text"),
    (None, "a text without an id"),
    (905, "ÀB\u00a0c \0 d\u3000e 😀 it's  <|endoftext|>\r\n\r\n end "),
    (906, "x" * 300 + " " + "x" * 299 + "y"),
]


def generate_text(seed, num_words, language="north"):
    """Generate ``num_words`` random words in a synthetic language."""
    rng = random.Random(seed)
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_random_words(text, seed, num_edits):
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{rng.randrange(50)}"
    return " ".join(words)


def create_documents_df(spark, rows):
    """Create a DataFrame from ``(doc_id, text)`` rows."""
    return literal_table(spark, rows, "doc_id bigint, text string")


def words_of(text, lower=False):
    """Reference tokenizer: split on ASCII whitespace, optionally lowercasing ASCII letters."""
    normalized = (
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        if lower
        else text or ""
    )
    return re.findall(r"[^\x20\x09-\x0D]+", normalized)


def find_connected_components(num_nodes, edges):
    """Return each node's connected component as a set, indexed by node ID."""
    components = [{node} for node in range(num_nodes)]
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            for node in components[dst]:
                components[node] = components[src]
    return components


def sort_null_safe(rows):
    """Return the rows as tuples, sorted by ``repr`` so that nulls are comparable."""
    return sorted(map(tuple, rows), key=repr)
