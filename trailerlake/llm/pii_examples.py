"""Synthetic training examples for the PII tagger, generated from an unannotated corpus.

Random names, secrets and numbers are inserted into corpus passages, once after a cue phrase and
then as bare mentions, whose labels can only be inferred through a skip edge. Decoys (negative
examples) are inserted the same way without the cue, so the model can't rely on capitals or digits
alone. Each example also gets names and secrets that have neither, in lowercase or a caseless script.
"""

from __future__ import annotations

import random
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline

from trailerlake.llm.batches import map_text_batches
from trailerlake.llm.pii_patterns import (
    SPAN_TYPE,
    SPANS_SCHEMA,
    Span,
    luhn_sum,
    find_pattern_spans,
)
from trailerlake.llm.tables import sample_training_texts

MAX_PASSAGES = 600
EXAMPLES_PER_PASSAGE = 3
PASSAGE_WORDS = 80

# Cue phrases that introduce each kind of entity, in English, German, French and Spanish.
PHRASES = {
    "name": (
        "Mr. {}",
        "Mr {}",
        "Mrs. {}",
        "Ms. {}",
        "Dr. {}",
        "Dr {}",
        "Prof. {}",
        "Dear {},",
        "my name is {}",
        "Name: {}",
        "signed by {}",
        "Regards, {}",
        "Herr {}",
        "Frau {}",
        "ich heiße {}",
        "Monsieur {}",
        "Madame {}",
        "je m'appelle {}",
        "Señor {}",
        "Señora {}",
        "me llamo {}",
    ),
    "secret": (
        'token = "{}"',
        'password = "{}"',
        "password: {}",
        "password is {}",
        "api_key={}",
        "secret: {}",
        "Bearer {}",
        "Passwort: {}",
        "mot de passe: {}",
        "contraseña: {}",
    ),
    "number": (
        "call {}",
        "phone: {}",
        "Tel. {}",
        "mobile {}",
        "my number is {}",
        "account number {}",
        "passport {}",
        "SSN {}",
        "Telefon: {}",
        "téléphone {}",
        "teléfono {}",
    ),
}
DECOY_PHRASES = (
    "{}",
    "the {}",
    "is {}",
    "by {}",
    "in {}",
    "({})",
    '"{}"',
    "Note: {}",
    "id = {}",
)
CASELESS_ALPHABETS = (
    "ابتجحدرسعفقكلمنهوي",
    "אבגדהוזחטילמנסעפקרשת",
    "कगचजतदनपबमयरलवसह",
    "王李张刘陈伟芳娜敏静",
)

_PHRASE_PREFIXES = (
    phrase.partition("{}")[0] for phrases in PHRASES.values() for phrase in phrases
)
_CUE_PATTERN = re.compile("|".join(map(re.escape, _PHRASE_PREFIXES)))

# (phrase template, value, entity kind). The kind is None for a decoy.
Mention = tuple[str, str, str | None]


def generate_synthetic_examples(
    docs: DataFrame, max_passages: int = MAX_PASSAGES, text: str = "text"
) -> DataFrame:
    """Generate annotated examples (`text`, `spans`) from a bounded, reproducible sample of `docs`."""

    def generate_batch(texts: pa.Array) -> pa.Array:
        example_type = pa.struct({"text": pa.string(), "spans": pa.list_(SPAN_TYPE)})
        return pa.array(
            [_make_examples(doc) for doc in texts.to_pylist()], pa.list_(example_type)
        )

    schema = f"array<struct<text: string, spans: {SPANS_SCHEMA}>>"
    examples = map_text_batches(col("text"), lambda: generate_batch, schema)
    return sample_training_texts(docs, max_passages, text).select(inline(examples))


def _make_examples(text: str) -> list[tuple[str, list[Span]]]:
    # Truncate at the first cue phrase: the rest may contain real entities that would go unlabelled.
    rng = random.Random(text)
    words = _CUE_PATTERN.split(text, maxsplit=1)[0].split(" ")
    return [_make_example(words, rng) for _ in range(EXAMPLES_PER_PASSAGE)]


def _make_example(words: list[str], rng: random.Random) -> tuple[str, list[Span]]:
    offset = rng.randrange(max(len(words) - PASSAGE_WORDS, 1))
    # Vary the casing: title-case and all-caps text contain no more names than other text.
    (apply_case,) = rng.choices([str, str.title, str.upper], [18, 1, 1])
    parts = [
        ("{}", apply_case(word[:64]), None) for word in words[offset:][:PASSAGE_WORDS]
    ]
    factories = rng.choices(
        [_make_person_mentions, _make_secret_mentions, _make_number_mentions],
        [3, 2, 2],
        k=3,
    )
    for factory in factories + rng.choices(
        [_make_plain_person_mentions, _make_plain_secret_mentions], [2, 1], k=2
    ):
        for mention in factory(rng):
            parts.insert(rng.randint(0, len(parts)), mention)

    text, spans = "", []
    for phrase, value, kind in parts:
        prefix, suffix = phrase.split("{}")
        start = len(text) + len(prefix)
        text += f"{prefix}{value}{suffix} "
        if kind:
            spans.append(Span(kind, start, start + len(value)))
    number_spans = [
        span for span in find_pattern_spans(text) if span.kind in ("card", "phone")
    ]
    return text, spans + [span._replace(kind="number") for span in number_spans]


def _make_mentions(
    kind: str, value: str, variants: list[str], rng: random.Random
) -> list[Mention]:
    """Generate one introductory mention plus bare mentions of an entity or (50%) a decoy."""
    phrases, label = rng.choice([(PHRASES[kind], kind), (DECOY_PHRASES, None)])
    return [
        (rng.choice(phrases), value, label),
        *_make_bare_mentions(label, variants, rng),
    ]


def _make_bare_mentions(
    kind: str | None, variants: list[str], rng: random.Random
) -> list[Mention]:
    phrases = rng.choices(
        ["{}", "{}", "{},", "{}."], k=rng.choice([0, 0, 1, 1, 2, 3, 8])
    )
    return [(phrase, rng.choice(variants), kind) for phrase in phrases]


def _make_person_mentions(rng: random.Random) -> list[Mention]:
    given_name, surname = (
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 10))).capitalize()
        for _ in range(2)
    )
    full_name = f"{given_name} {surname}"
    if rng.random() < 0.4:
        return _make_mentions("name", surname, [surname, surname, surname.lower()], rng)
    variants = [
        full_name,
        given_name,
        surname,
        surname,
        surname.upper(),
        surname.lower(),
    ]
    return _make_mentions("name", full_name, variants, rng)


def _make_plain_person_mentions(rng: random.Random) -> list[Mention]:
    is_caseless = rng.random() < 0.3
    alphabet = rng.choice(CASELESS_ALPHABETS) if is_caseless else string.ascii_lowercase
    given_name, surname = (
        "".join(rng.choices(alphabet, k=rng.randint(3 - is_caseless, 10)))
        for _ in range(2)
    )
    full_name = f"{given_name} {surname}"
    if rng.random() < 0.4:
        # Without capitals, only punctuation distinguishes a surname from the start of a full name.
        (phrase, *entity), *bare_mentions = _make_mentions(
            "name", surname, [surname], rng
        )
        return [(phrase.removesuffix(",") + rng.choice(",."), *entity), *bare_mentions]
    return _make_mentions(
        "name", full_name, [full_name, given_name, surname, surname], rng
    )


def _make_plain_secret_mentions(rng: random.Random) -> list[Mention]:
    value = "".join(rng.choices(string.ascii_lowercase, k=rng.randint(5, 20)))
    return _make_mentions("secret", value, [value], rng)


def _make_secret_mentions(rng: random.Random) -> list[Mention]:
    alphabet = rng.choice(["0123456789abcdef", string.ascii_letters + string.digits])
    value = "".join(rng.choices(alphabet, k=rng.randint(6, 64))) + str(
        rng.randrange(10)
    )
    return _make_mentions("secret", value, [value], rng)


def _make_number_mentions(rng: random.Random) -> list[Mention]:
    def fill_digits(template: str) -> str:
        return re.sub("#", lambda _: rng.choice(string.digits), template)

    if rng.random() < 0.7:
        value = fill_digits(
            rng.choice(["###-####", "###-###-####", "###-##-####", "#" * 9])
        )
        return _make_mentions("number", value, [value], rng)
    card = fill_digits("#" * 15)
    card += str(-luhn_sum(card + "0") % 10)
    phone = fill_digits(
        rng.choice(["+# (###) ###-####", "+## ### ### ####", "+###########"])
    )
    value, suffix = rng.choice([(card, card[-4:]), (phone, phone[-8:])])
    return [
        ("and {} and", value, "number"),
        *_make_bare_mentions("number", [suffix], rng),
    ]
