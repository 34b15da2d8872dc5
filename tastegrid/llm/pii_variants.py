"""Augment the tagger's training data with obfuscated PII variants that the regex patterns do not match."""

import random

import xxhash

from tastegrid.llm.pii_patterns import pattern_spans
from tastegrid.llm.tagging import Span

_OBFUSCATION_RATE = 0.5
# Common replacements for "@" and "." used to hide email addresses from scrapers.
_EMAIL_SEPARATORS = (
    (" [at] ", " [dot] "),
    (" (at) ", " (dot) "),
    ("[at]", "."),
    ("(at)", "."),
)
# Formats for a ten-digit phone number without a country code.
_PHONE_FORMATS = ("({}) {}-{}", "{}-{}-{}", "{}.{}.{}")


def with_variants(text: str) -> tuple[str, list[Span]]:
    """Obfuscate about half of the regex matches and return the new text with all of its spans.

    The result is deterministic for a given text. When spans overlap, only the first is labelled.
    """
    regex_spans = pattern_spans(text)
    if not regex_spans:
        return text, []
    rng = random.Random(xxhash.xxh3_64_intdigest(text))
    parts, spans, position, offset = [], [], 0, 0
    for kind, start, end in regex_spans:
        if start >= position:
            replacement = (
                _obfuscate(kind, text[start:end], rng)
                if rng.random() < _OBFUSCATION_RATE
                else text[start:end]
            )
            parts += [text[position:start], replacement]
            spans.append(Span(kind, start + offset, start + offset + len(replacement)))
            position, offset = end, spans[-1].end - end
    return "".join([*parts, text[position:]]), spans


def _obfuscate(kind: str, value: str, rng: random.Random) -> str:
    if kind == "email":
        at, dot = rng.choice(_EMAIL_SEPARATORS)
        local_part, domain = value.split("@")
        return local_part + at + domain.replace(".", dot)
    if kind == "phone":
        digits = "".join(filter(str.isdigit, value))
        return rng.choice(_PHONE_FORMATS).format(
            digits[-10:-7], digits[-7:-4], digits[-4:]
        )
    return value.replace(".", "[.]") if kind == "ip" else value
