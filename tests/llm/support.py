"""Synthetic texts for the corpus tests, and naive reference implementations of the operators."""

import random
import re
from itertools import combinations

from pyspark.sql import functions as F

from riskloom.runtime import create_small_dataframe

# Syllables for each synthetic test language.
SYLLABLES = {
    "north": "sk vr ulf ok thr eng bj ald ung fy",
    "south": "la mi ño ce ra pi do sa ti bu",
    "east": "ко ша ры зь на ще вл ду ми ст",
}


def generate_text(seed, n_words, language="north"):
    rng = random.Random(seed)
    syllables = SYLLABLES[language].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "ONE",
    "Ünï cödé\xa0stays 😀 whole\x00 中文",
    "1234 5678 !!!",
    "x" * 3_000,
    generate_text("very long", 60_000),
]


def documents(spark, texts, *conflicting_columns):
    """Build a DataFrame from texts (ids from 0) or (id, text) pairs, plus dummy-valued columns."""
    rows = [
        text if isinstance(text, tuple) else (i, text) for i, text in enumerate(texts)
    ]
    df = create_small_dataframe(spark, rows, "doc_id long, text string").coalesce(2)
    return df.withColumns({name: F.lit("junk") for name in conflicting_columns})


def split_into_words(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowercased)


def shingles_of(text, width=5):
    words = split_into_words(text)
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def find_similar_pairs(sets, min_jaccard_percent=80):
    return [
        (a, b)
        for (a, x), (b, y) in combinations(sets.items(), 2)
        if x
        and 100 * len(x & y) >= min_jaccard_percent * (len(x) + len(y) - len(x & y))
    ]


def reference_connected_components(nodes, edges):
    roots = {node: node for node in nodes}
    changed = True
    while changed:
        changed = [(a, b) for a, b in edges if roots[a] != roots[b]]
        for a, b in changed:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


def perturb_text(text, seed, n_changes):
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_changes):
        words[index] = f"new{rng.random()}"
    return " ".join(words)
