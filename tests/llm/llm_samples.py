"""Invented texts for the tests of the corpus operators."""

from __future__ import annotations

import random

SYLLABLES = {"north": ["ka", "lo", "mi", "ta", "ren", "sol"], "south": ["zu", "bri", "ox", "fle", "gam", "dra"]}


def sentence(rng: random.Random, lang: str, words: int = 9) -> str:
    """An invented sentence in one of two invented languages."""
    made = ["".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randint(1, 3))) for _ in range(words)]
    return " ".join(made).capitalize() + "."


def prose(seed: int, lang: str = "north", sentences: int = 8) -> str:
    rng = random.Random(seed)
    return " ".join(sentence(rng, lang, rng.randint(4, 14)) for _ in range(sentences))


ODD_TEXTS = [None, "", "   \n", "!!! 123 ...", "é", "Kalo", "KALO lo\tmi ta\nren", "x" * 30_000, "ta " * 20_000]
