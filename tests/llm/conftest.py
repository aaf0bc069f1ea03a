"""Small tables made up for the tests of the text operators."""

import random

import pytest

WORDS = "sun moon river stone green paper walks under quickly seven window garden table bright old new".split()


def prose(seed: int, words: int) -> str:
    """Made-up text: random words with a line break now and then."""
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + ("\n" if draw.random() < 0.03 else "") for _ in range(words))


@pytest.fixture(scope="session")
def odd_texts() -> list[tuple[int, str | None]]:
    """Texts with copies, shared passages, and the odd cases: null, empty, blank, one word, no spaces."""
    passage, long = prose(1, 120), prose(2, 1500)
    return [
        (0, long), (1, long), (2, None), (3, ""), (4, " \n\t "), (5, "word"), (6, prose(3, 300)), (7, prose(4, 90) + " " + passage + " " + prose(5, 60)),
        (8, passage + " " + prose(6, 200)), (9, long.replace("moon", "mars", 3)), (10, "x" * 2500), (11, "Été à l’île — 日本 😀  ▁ <s>\xa0\x00 end "), (12, prose(3, 300) + " more"), (13, "!? 12 .."),
    ]
