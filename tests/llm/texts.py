"""Helpers for generating synthetic test text."""

import random


def generate_text(seed: int, num_words: int) -> str:
    """Generate seeded random text in which word trigrams are unlikely to repeat."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("bcdfghjklmnpqrstvwxzéß", k=rng.randint(4, 9)))
        for _ in range(num_words)
    )


def replace_word(text: str, position: int, word: str) -> str:
    words = text.split()
    words[position] = word
    return " ".join(words)
