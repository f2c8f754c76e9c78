"""Building blocks for synthetic training texts.

Real personal data and real credentials cannot be shipped as training data, so the built-in scanners
are trained on texts generated from a seed: random values in realistic formats and contexts.
"""

import random
import re
import string
from collections.abc import Callable, Mapping

from cohortcast.llm.spans import Example, Span

_SYLLABLES = "a an ar be ca de do el en er es fa ge ing is ke la ly ma ne on ou pa re sch st ta th tion un ve".split()
_EXTENDED_SYLLABLES = [*_SYLLABLES, "é", "ñ", "ü", "語"]
_STOP_WORDS = "a and at by de der for from in is it la my no of on or st the this to und was with".split()
_PLACEHOLDERS = {
    "#": string.digits,
    "%": string.digits[1:],
    "^": string.ascii_uppercase,
    "~": string.ascii_lowercase,
    "&": string.hexdigits[:16],
    "!": string.ascii_uppercase + string.digits,
    "*": string.ascii_letters + string.digits,
    "?": string.ascii_letters + string.digits + "+/",
    "|": string.ascii_letters + string.digits + "-_",
}


class TextGenerator(random.Random):
    """A random generator of synthetic text."""

    def fill(self, *formats: str) -> str:
        """Pick one of ``formats`` and fill its placeholders with random characters; ``#{4}`` expands to ``####``."""
        expanded = re.sub(
            r"(.)\{(\d+)\}",
            lambda match: match[1] * int(match[2]),
            self.choice(formats),
        )
        return "".join(
            self.choice(_PLACEHOLDERS.get(character, character))
            for character in expanded
        )

    def word(self, syllables: int | None = None) -> str:
        """Generate a pronounceable ASCII word."""
        return "".join(self.choices(_SYLLABLES, k=syllables or self.randint(2, 4)))

    def prose(self, num_words: int) -> str:
        """Generate words with sentence-like capitalization and punctuation."""
        parts = []
        for _ in range(num_words):
            length = self.choice((1, 1, 2, 2, 3, 3, 4, 5, 6, 8, 12))
            word = (
                self.choice(_STOP_WORDS)
                if self.random() < 0.3
                else "".join(self.choices(_EXTENDED_SYLLABLES, k=length))
            )
            capitalize = self.random() < (
                0.1 if parts and parts[-1][-1] != "." else 0.5
            )
            parts.append(
                (word.title() if capitalize else word)
                + self.choice([""] * 7 + [".", ","])
            )
        return " ".join(parts)

    def surround(self, *phrases: str) -> str:
        """Embed phrases in prose, sometimes mimicking scraped pages with all caps, table cells or symbol noise."""
        all_caps = self.random() < 0.12
        parts = []
        for phrase in ("", *phrases):
            prose = self.prose(self.choice((0, 1, 2, 3, 5)))
            parts += [phrase, *(prose.upper() if all_caps else prose).split()]
        noise = self.choice("!#$%&*?;") * self.randint(1, 3) + " "
        return self.choice([" "] * 9 + [" | ", noise, noise]).join(
            filter(None, parts)
        ) + self.choice(("", "", "."))


def annotate(
    template: str, generators: Mapping[str, Callable[[], str]], kinds: Mapping[str, str]
) -> Example:
    """Replace each ``«name»`` with a generated value, labelled as a span if the name is in ``kinds``."""
    text, *rest = re.split("«(\\w+)»", template)
    spans = []
    for name, suffix in zip(rest[::2], rest[1::2]):
        value = generators[name]()
        if name in kinds:
            spans.append(Span(kinds[name], len(text), len(text) + len(value)))
        text += value + suffix
    return Example(text, spans)
