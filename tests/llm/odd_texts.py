"""Synthetic edge-case texts for testing tokenization and encoding."""

import random

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two  WORDS ",
    "ÉCOLE école İstanbul ß\u00a0no-break\u2003wide\u0085next",
    "line\n\nbreaks \n and\r\nmore.\n",
    "it's they'll 'quoted' a.b,c ... 12,345.6",
    "日本語のテキスト 😀🧑‍🚀 \U00020000 \x00 \ufeff",
    "a  <|endoftext|>  b <s> </s> <0x41>",
    "x" * 5000,
    "word after word " * 3000,
]


def random_texts(count: int, seed: int = 1) -> list[str]:
    """Generate short random strings of letters, symbols and assorted whitespace."""
    rng = random.Random(seed)
    fragments = [
        *"abet sn.,'<é日😀1  \n\t\u00a0\u2003\u3000",
        "the",
        "'s",
        "ing",
        "<|endoftext|>",
    ]
    return ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(count)]
