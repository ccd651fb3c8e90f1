r"""License signatures, in priority order.

A signature is a regular expression over lowercase words separated by single spaces, so ``GPL-3.0``
is written ``gpl 3 0``. It matches whole words only, and ``\w+`` matches any single word. Its
keywords appear in every match. ``license_signatures.txt`` lists the signatures by tier.
"""

from importlib.resources import files
from typing import NamedTuple


class Signature(NamedTuple):
    label: str
    keywords: tuple[str, ...]
    pattern: str
    confidence: float


# Confidence that a text is under the matched license, by signature tier.
CONFIDENCE = {"wording": 0.98, "version": 0.9, "name": 0.75, "family": 0.6, "hint": 0.3}

_SHORTHANDS = {
    "<license>": "licen[cs]e",
    "<v>": "(?:version |ver |v ?)?",
    "<later>": "or (?:at your option )?(?:any )?(?:later|newer|higher)(?: version)?",
    "<fsf>": "(?:as published by the free software foundation (?:either )?)?",
    "<under>": "(?:licen[cs]ed|released|distributed|published|available) under (?:the |an? )?",
    "<cc>": "(?: [1-4] [05])?",
    "<nc>": "non ?commercial",
    "<nd>": "no ?deriv(?:s|atives|ative works)",
    "<sa>": "share ?alike",
}


def _load_signatures() -> tuple[Signature, ...]:
    signatures = []
    content = (
        files(__package__)
        .joinpath("license_signatures.txt")
        .read_text(encoding="utf-8")
    )
    for shorthand, expression in _SHORTHANDS.items():
        content = content.replace(shorthand, expression)
    for line in content.splitlines():
        if line.startswith("["):
            confidence = CONFIDENCE[line.strip("[]")]
        elif line and not line.startswith("#"):
            label, keywords, pattern = line.split(maxsplit=2)
            signatures.append(
                Signature(label, tuple(keywords.split(",")), pattern, confidence)
            )
    return tuple(signatures)


SIGNATURES = _load_signatures()

# Indices of the signatures for the four most common license families, regardless of version.
FAMILY_RULES = [
    idx
    for idx, signature in enumerate(SIGNATURES)
    if signature.confidence == CONFIDENCE["family"]
]
