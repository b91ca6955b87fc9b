"""Rules for finding candidate PII spans, and the labellers that vote on them."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from string import ascii_letters, digits
from typing import NamedTuple

from cohortscore.llm.weak_labels import encode_votes

LABELLERS = ("format", "validity", "gazetteer", "context")

# Gazetteers: common given names, top-level domains, card issuer prefixes, country calling codes,
# access key prefixes, and non-public IP ranges, which do not identify a person.
GIVEN_NAMES = frozenset(
    """Ahmed Aisha Alice Amit Ana Andreas Anna Anne Antonio Barbara Carlos Carmen Charles Chen Claire Daniel David
    Elena Elizabeth Emily Emma Fatima Francisco Hans Isabel James Jane Jean Jennifer Jessica John Jorge José Joseph
    Juan Julia Karen Klaus Laura Linda Lisa Lucas Luis Manuel Maria María Marie Mary Michael Michel Mohammed Monika
    Nathalie Nicolas Olga Olivia Patricia Paul Pedro Peter Petra Philippe Pierre Priya Rahul Richard Robert Sabine
    Sarah Sophie Stefan Susan Thomas Ursula Wei William Wolfgang Yuki""".split()
)
EMAIL_TLDS = tuple(
    "au br ca ch cn co com de edu es eu fr gov in info io it jp net nl org ru uk us".split()
)
CARD_PREFIXES = tuple("22 23 24 25 26 27 34 35 37 4 51 52 53 54 55 6011 62 65".split())
CALLING_CODES = tuple(
    "+1 +20 +27 +31 +32 +33 +34 +39 +41 +43 +44 +46 +48 +49 +52 +55 +61 +7 +81 +82 +86 +91".split()
)
KEY_PREFIXES = tuple("AIza AKIA ASIA ghp_ gho_ glpat- sk- sk_live_ xoxb- xoxp-".split())
NON_PUBLIC_IP_PREFIXES = tuple("0. 10. 127. 169.254. 192.168. 255. fe80:".split())

_CONTEXT_CHARACTERS = 32
_LOCAL_PART_CHARS = frozenset(ascii_letters + digits + "._%+-")
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
_IPV4_PATTERN = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_DIGIT_GROUPS_PATTERN = re.compile(r"[0-9]++(?:[ -][0-9]++)*")
_INTL_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT_PATTERN = re.compile(r"[0-9]")
_WORD_PATTERN = re.compile(r"\w+")
_HONORIFIC_PATTERN = re.compile(r"\b(?:Mr|Mrs|Ms|Mx|Dr|Prof|Herr|Frau|Mme|Sr|Sra)\.? $")
_NON_PII_CONTEXT_PATTERN = re.compile(
    r"(?i)\b(?:version|build|release|isbn|sku|order|invoice|serial|tracking|commit|sha\d*|md5|checksum|the)\W{1,4}$"
)


class Span(NamedTuple):
    """A text span from code point ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


def _extract_digits(value: str) -> str:
    return "".join(_DIGIT_PATTERN.findall(value))


def _passes_luhn(value: str) -> bool:
    reversed_digits = list(map(int, reversed(_extract_digits(value))))
    return (
        sum(reversed_digits[::2])
        + sum(sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2])
    ) % 10 == 0


def _is_ip_address(value: str) -> bool:
    octets = [octet.lstrip("0") for octet in value.split(".")]
    return ":" in value or all(
        len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets
    )


def _looks_random(value: str) -> bool:
    return len(set(value)) >= 6 and _DIGIT_PATTERN.search(value) is not None


@dataclass(frozen=True)
class PiiRule:
    """The candidate pattern and labeller checks for one PII kind. A check may return None to abstain."""

    proposal: str
    usual_format: str
    is_valid: Callable[[str], bool | None]
    is_listed: Callable[[str], bool | None]
    cues: str
    needs_one_of: str = digits


PII_RULES = {
    "email": PiiRule(
        r"(?<![\w.+-])[\w.+-]++ ?[\[(]at[\])] ?[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)+",
        r"\w.*[A-Za-z]{2}",
        lambda value: len(value) <= 254 and ".." not in value,
        lambda value: value.lower().endswith(EMAIL_TLDS),
        "e-?mail|mailto|contact|write|courriel|correo",
        needs_one_of="[(",
    ),
    "ip": PiiRule(
        r"(?<![\w.:])(?:[0-9]{1,4}(?:\.[0-9]{1,4}){3}|[0-9a-fA-F]{1,4}(?::[0-9a-fA-F]{1,4}){7})\b",
        r"[1-9][0-9]{0,2}(?:\.[0-9]{1,3}){3}|.*:.*",
        _is_ip_address,
        lambda value: (
            False
            if value.startswith(NON_PUBLIC_IP_PREFIXES) or not _is_ip_address(value)
            else None
        ),
        "ip|address|host|client|login",
    ),
    "card": PiiRule(
        r"(?<![\w.-])(?:[0-9]{13,19}|[0-9]{4}([ -])(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{5}))\b",
        r"[2-6](?:[ -]?[0-9]){14,15}",
        _passes_luhn,
        lambda value: value.startswith(CARD_PREFIXES),
        "card|visa|mastercard|amex|credit|debit|karte|carte|tarjeta",
    ),
    "phone": PiiRule(
        r"(?<![\w.+-])(?:\+[0-9]{1,3} )?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}\b",
        r".*[0-9]{3}[.-][0-9]{4}|\+.*",
        lambda value: 8 <= len(_extract_digits(value)) <= 15
        and len(set(_extract_digits(value))) > 1,
        lambda value: value.startswith(CALLING_CODES) or None,
        "phone|tel|call|mobile|fax|telefon|téléphone|teléfono",
    ),
    "ssn": PiiRule(
        r"(?<![\w.-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        r"...-(?!00)..-(?!0000)....",
        lambda value: None,
        lambda value: False if value.startswith(("000", "666", "9")) else None,
        "ssn|social security",
    ),
    "secret": PiiRule(
        r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[A-Za-z0-9_-]{16,}+(?!\w)|(?<=password=)[^\s\"'&]{6,}",
        r"[0-9a-f]{16,64}|[0-9A-Z]{16,64}|[A-Za-z_]{2,8}[_-][\w-]{16,}|(?=.*[A-Z])(?=.*[a-z])\S{8,64}(?<![a-z]{5})",
        _looks_random,
        lambda value: value.startswith(KEY_PREFIXES) or None,
        "token|password|passwd|secret|key|bearer",
    ),
    "name": PiiRule(
        r"[A-ZÀ-Þ](?<!\w.)[a-zß-ÿ]++ [A-ZÀ-Þ][a-zß-ÿ]++\b(?! [A-ZÀ-Þ][a-zß-ÿ])",
        "",
        lambda value: None if len(set(value.split())) > 1 else False,
        lambda value: value.split()[0] in GIVEN_NAMES,
        "mr|mrs|ms|dr|prof|name|dear|author|signed|regards|contact",
        needs_one_of=" ",
    ),
}


def find_strict_spans(text: str) -> Iterator[Span]:
    """Yield spans that are treated as PII regardless of the model, leftmost and non-overlapping per kind.

    Matches email addresses, IPv4 addresses, 16 to 19 digits that pass the Luhn check, and 8 to 15
    digits after a plus sign. A match that fails validation is discarded entirely. Runs in time linear
    in the text length.
    """
    last_end = 0
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(text):
        start = domain.start()
        while start > last_end and text[start - 1] in _LOCAL_PART_CHARS:
            start -= 1
        if start < domain.start():
            yield Span("email", start, last_end := domain.end())
    if any(digit in text for digit in digits):
        for kind, pattern, is_valid in (
            ("ip", _IPV4_PATTERN, _is_ip_address),
            (
                "card",
                _DIGIT_GROUPS_PATTERN,
                lambda value: 16 <= len(_extract_digits(value)) <= 19
                and _passes_luhn(value),
            ),
            (
                "phone",
                _INTL_PHONE_PATTERN,
                lambda value: 8 <= len(_extract_digits(value)) <= 15,
            ),
        ):
            yield from (
                Span(kind, *match.span())
                for match in pattern.finditer(text)
                if is_valid(match[0])
            )


def find_candidate_spans(text: str) -> Iterator[Span]:
    """Yield spans that match the permissive candidate pattern of any PII rule."""
    for kind, rule in PII_RULES.items():
        if any(character in text for character in rule.needs_one_of):
            yield from (
                Span(kind, *match.span()) for match in re.finditer(rule.proposal, text)
            )


def extract_votes_and_features(text: str, span: Span) -> tuple[str, str]:
    """Return the encoded ``LABELLERS`` votes for a span and its features as a space-separated string."""
    rule = PII_RULES[span.kind]
    value = text[span.start : span.end]
    left_context = text[max(0, span.start - _CONTEXT_CHARACTERS) : span.start]
    right_context = text[span.end : span.end + _CONTEXT_CHARACTERS]
    if rule.usual_format:
        format_vote = re.fullmatch(rule.usual_format, value) is not None
    else:
        format_vote = True if _HONORIFIC_PATTERN.search(left_context) else None
    cue_match = re.search(
        rf"(?i)(?<![a-zß-ÿ])(?:{rule.cues})(?![a-zß-ÿ])", left_context
    )
    context_vote = (
        False
        if _NON_PII_CONTEXT_PATTERN.search(left_context)
        else True if cue_match else None
    )
    votes = encode_votes(
        [format_vote, rule.is_valid(value), rule.is_listed(value), context_vote]
    )

    shape = re.sub(r"[0-9]+", "0", re.sub(r"[^\W\d_]+", "a", value)).replace(" ", "_")
    value_features = [
        "",
        f"shape={shape[:16]}",
        f"length={len(value).bit_length()}",
        f"head={value.split()[0][:4]}",
    ]
    features = [
        *(f"{span.kind}:{feature}" for feature in value_features),
        *(
            f"{labeller}{vote}"
            for labeller, vote in zip(LABELLERS, votes)
            if vote != "."
        ),
        *(
            f"before={word}"
            for word in _WORD_PATTERN.findall(left_context.lower())[-2:]
        ),
        *(f"after={word}" for word in _WORD_PATTERN.findall(right_context.lower())[:1]),
    ]
    return votes, " ".join(features)
