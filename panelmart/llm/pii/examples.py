"""Generate training examples for an unlabelled corpus by injecting synthetic PII into its passages.

The injected values cover both standard formats and those the patterns miss. Non-PII values are also
injected as unlabelled hard negatives, so that the tagger does not classify every digit as PII.
"""

import random
import string
from collections.abc import Sequence
from typing import NamedTuple

from panelmart.llm.pii.patterns import KINDS, Span, base_spans

# Template placeholders: # is a digit, % a hex digit, * a letter or digit, ^ an integer from 0 to 255
# and ~ a word. All other characters are literals.
PII_TEMPLATES = {
    "email": [
        "~@~.com",
        "~.~@~.org",
        "~.##@~#.~.com",
        "~_~#@~.co.uk",
        "~ [at] ~ [dot] com",
        "~.~(at)~.de",
        "~[at]~[dot]net",
        "~ @ ~.com",
    ],
    "ip": [
        "^.^.^.^",
        "^.^.^.^",
        "^[.]^[.]^[.]^",
        "2###:%%%%:%%%:%%%%:%%%%:%%:%%%%:%%%%",
        "fe80::%%%%:%%%:%%%%:%%%%",
    ],
    "card": [
        "#" * 16,
        "#" * 16,
        "#" * 15,
        "#### #### #### ####",
        "####-####-####-####",
        "3### ###### #####",
    ],
    "phone": [
        "+# (###) ###-####",
        "+## ## #### ####",
        "+###########",
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "0# ## ## ## ##",
        "0### #######",
    ],
    "secret": ["%" * 32, "%" * 40, "*" * 24, "*" * 36, "~_" + "*" * 28],
}
NON_PII_TEMPLATES = [
    "#",
    "##",
    "^",
    "19##",
    "20##",
    "#####",
    "#.#",
    "#.##",
    "v#.#.##",
    "~-#.#",
    "$##.##",
    "#,###,###",
    "20##-0#-1#",
    "20##-0#-2# 1#:3#",
    "1#/0#/20##",
    "1#:4#:0#",
    "19##-20##",
    "(20##)",
    "^, ^, ^",
    "~#",
    "@~",
    "~.~",
    "www.~.com/~",
    "~_~_~",
]
_CONTEXT_TEMPLATES = [
    "{}",
    "{}",
    "{}",
    "{}.",
    "{},",
    "{}\n",
    ": {}",
    "({})",
    '= "{}"',
    "<{}>",
]


class Example(NamedTuple):
    """A text annotated with all of its PII spans."""

    text: str
    spans: Sequence[Span]


def generate_synthetic_examples(
    passages: Sequence[str], n_examples: int, seed: int = 0
) -> list[Example]:
    """Interleave short passage excerpts with synthetic values. Pattern matches in the excerpts are labelled too."""
    rng = random.Random(seed)
    word_lists = [
        words for passage in passages if (words := passage.split(" ")) != [""]
    ]
    word_lists += [[_random_word(rng) for _ in range(20)] for _ in range(20)]
    return [_generate_example(rng, rng.choice(word_lists)) for _ in range(n_examples)]


def _generate_example(rng: random.Random, words: list[str]) -> Example:
    text, spans = "", []
    for _ in range(rng.randint(1, 4)):
        word_index = rng.randrange(len(words))
        excerpt = "".join(
            word + " " for word in words[word_index : word_index + rng.randint(0, 9)]
        )
        spans += [
            Span(kind, len(text) + start, len(text) + end)
            for kind, start, end in base_spans(excerpt)
        ]
        kind = rng.choice([*KINDS, None, None, None])
        value = _fill_template(
            rng, rng.choice(PII_TEMPLATES[kind] if kind else NON_PII_TEMPLATES), words
        )
        prefix, suffix = rng.choice(_CONTEXT_TEMPLATES).split("{}")
        if rng.random() < 0.1:
            value = value.upper()
            suffix = suffix + rng.choice(string.punctuation) * rng.randint(0, 3)
        text += excerpt + prefix
        if kind:
            spans.append(Span(kind, len(text), len(text) + len(value)))
        text += value + suffix + " "
    return Example(text[:-1], spans)


def _fill_template(rng: random.Random, template: str, words: list[str]) -> str:
    def sample_word() -> str:
        candidate = rng.choice(words).lower()
        return (
            candidate
            if candidate.isascii() and candidate.isalpha() and rng.random() < 0.5
            else _random_word(rng)
        )

    generators = {
        "#": lambda: rng.choice(string.digits),
        "%": lambda: rng.choice("0123456789abcdef"),
        "*": lambda: rng.choice(string.ascii_letters + string.digits),
        "^": lambda: str(rng.randrange(256)),
        "~": sample_word,
    }
    return "".join(
        generators[char]() if char in generators else char for char in template
    )


def _random_word(rng: random.Random) -> str:
    return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 8)))
