"""Synthetic training examples for the PII model, for corpora without annotations.

Synthetic entities and hard negatives are injected into corpus passages, so the model learns
entity formats in the context of the corpus's own vocabulary.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from faultcast.llm.arrays import Batches, rows_to_batches
from faultcast.llm.frames import bounded_sample, select_id_and_text
from faultcast.sources.workspace import materialize

# Template syntax: # is a digit, {name} is a slot filled from SLOT_VALUES or generated at random,
# and « » delimit the entity.
ENTITY_TEMPLATES = {
    "email": (
        "«{word}.{number}@{word}#.{word}.{domain}»",
        "«{word}@{word}.{domain}»",
        "«{Word}.{Word}@{word}.{domain}»",
        "«{word}_{word}#@{word}-{word}.{domain}»",
        "«{word} at {word} dot {domain}»",
        "«{word} [at] {word} [dot] {domain}»",
        "«{word}(at){word}(dot){domain}»",
    ),
    "ip": (
        "«{octet}.{octet}.{octet}.{octet}»",
        "«{octet}.{octet}.{octet}.{octet}»:####",
        "«{hex4}:{hex4}:{hex4}:{hex4}:{hex4}:{hex4}:{hex4}:{hex4}»",
    ),
    "card": (
        "«################»",
        "«#### #### #### ####»",
        "«####-####-####-####»",
        "«#### ###### #####»",
    ),
    "phone": (
        "«+# (###) ###-####»",
        "«+## ### #######»",
        "«+## ## #### ####»",
        "«+###########»",
        "«(###) ###-####»",
        "«###-###-####»",
        "«###.###.####»",
    ),
    "ssn": ("«###-##-####»", "SSN: «###-##-####»"),
    "secret": (
        '{credential} = "«{hex40}»"',
        '{credential} = "«{base62}»"',
        "{credential}: «{base62}»",
        "{credential}=«{hex16}»",
        "«{key_prefix}{BASE32}»",
    ),
    "name": (
        "{title}. «{Word} {Word}»",
        "{title} «{Word} {Word}»",
        "{title}. «{Word}»",
        "{greeting} «{Word} {Word}»",
    ),
    "address": ("«{number} {Word} {street}»", "«#### {Word} {Word} {street}»"),
}
HARD_NEGATIVE_TEMPLATES = (
    "version #.#",
    "{Word} #.#.",
    "v#.##.#",
    "####-##-##",
    "##/##/####",
    "##:##:##",
    "in 19##",
    "$###.##",
    "#,###,###",
    "{number}",
    "{number}%",
    "{number} {Word}",
    "{Word} {number}",
    "######",
    "9##.{octet}.{octet}.3##",
    "{octet}.4##.{octet}.{octet}",
    "ISBN 978-#-###-#####-#",
    "@{word}",
    "{word}#",
    "{WORD}{WORD}{WORD}{WORD}",
    "the {credential} {word}",
    "{word} name {word}",
    "a dot {word}",
    "dear {word}",
)
# Common top-level domains, credential names, cloud access key prefixes, titles and street types.
SLOT_VALUES = {
    "domain": ("com", "org", "net", "edu", "de", "fr", "es", "io"),
    "credential": ("token", "TOKEN", "password", "secret", "key", "api_key"),
    "key_prefix": ("AKIA", "ASIA"),
    "title": ("Mr", "Mrs", "Ms", "Dr", "Prof", "Herr", "Frau", "Mme", "Sr", "Sra"),
    "greeting": ("Dear", "my name is", "Name:", "Regards,"),
    "street": ("Street", "Road", "Avenue", "Lane", "Drive", "Boulevard"),
}

# Fallback text for an empty corpus or a passage with no usable words.
_FILLER_TEXT = "Please write to the office, or call us at home. We will answer you as soon as we can."
_PASSAGE_CHARS = 200
_CONTEXT_WORDS = 4
_LOOK_ALIKE_SHARE = 0.3
_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64(), "kind": pa.string()})
_EXAMPLE_SCHEMA = pa.schema({"text": pa.string(), "spans": pa.list_(_SPAN_TYPE)})


def generate_synthetic_examples(docs: DataFrame, num_examples: int = 3000) -> DataFrame:
    """Generate about ``num_examples`` rows of ``text`` and ``spans`` from corpus passages.

    At most ``num_examples`` documents are sampled. The result depends only on the rows of
    ``docs``, and empty input still produces the requested number of examples.
    """
    sampled = bounded_sample(
        select_id_and_text(docs).withColumn("text", _extract_passage()),
        num_examples,
        "doc_id",
    )
    filler = docs.sparkSession.range(0, 1, 1, 1).select("id", F.lit(_FILLER_TEXT))
    passages = materialize(sampled.union(filler))
    variants = F.explode(
        F.sequence(F.lit(1), F.lit(max(1, round(num_examples / passages.count()))))
    )
    seeded = passages.withColumn("variant", variants).select(
        F.xxhash64("*").alias("seed"), "text"
    )

    def generate_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        return rows_to_batches(
            (inject_entities(text, random.Random(seed)) for seed, text in rows),
            _EXAMPLE_SCHEMA,
        )

    return materialize(
        seeded.mapInArrow(generate_batches, from_arrow_schema(_EXAMPLE_SCHEMA))
    )


def inject_entities(
    passage: str, rng: random.Random
) -> tuple[str, list[tuple[int, int, str]]]:
    """Insert one or two rendered templates into a short excerpt; return text and entity spans."""
    # Drop words containing a digit or "@": they may be real PII, which would go unlabelled.
    words = [word for word in passage.split()[1:-1] if not re.search(r"[\d@]", word)]
    if not any(word.isalpha() for word in words):
        words = _FILLER_TEXT.split()
    vocabulary = [word.lower() for word in words if word.isalpha()]
    insert_at = rng.randrange(len(words) + 1)
    left_context = words[max(0, insert_at - rng.randint(0, _CONTEXT_WORDS)) : insert_at]
    right_context = words[insert_at : insert_at + rng.randint(0, _CONTEXT_WORDS)]

    text, spans = " ".join(left_context), []
    for _ in range(rng.choice((1, 1, 1, 2))):
        kind = rng.choice(list(ENTITY_TEMPLATES))
        template = rng.choice(
            HARD_NEGATIVE_TEMPLATES
            if rng.random() < _LOOK_ALIKE_SHARE
            else ENTITY_TEMPLATES[kind]
        )
        rendered = " " + re.sub(
            r"#|\{(\w+)\}",
            lambda match: _fill_slot(match[1], vocabulary, rng),
            template,
        )
        if "«" in template:
            spans.append(
                (
                    len(text) + rendered.index("«"),
                    len(text) + rendered.index("»") - 1,
                    kind,
                )
            )
        text += re.sub("[«»]", "", rendered) + rng.choice(
            ("", "", "", "", ".", ",", "!")
        )
    return " ".join([text, *right_context]), spans


def _extract_passage() -> Column:
    max_start = F.greatest(F.length("text") - _PASSAGE_CHARS, F.lit(1))
    start = (F.pmod(F.xxhash64("doc_id", F.lit("passage")), max_start) + 1).cast("int")
    return F.substr("text", start, F.lit(_PASSAGE_CHARS))


def _fill_slot(slot: str | None, vocabulary: list[str], rng: random.Random) -> str:
    def generate_string(alphabet: str, length: int) -> str:
        return "".join(rng.choices(alphabet, k=length))

    match slot:
        case None:
            return generate_string(string.digits, 1)
        case "word":
            return rng.choice(vocabulary)
        case "Word":
            return rng.choice(vocabulary).capitalize()
        case "WORD":
            return rng.choice(vocabulary).upper()
        case "number":
            return str(rng.randrange(10 ** rng.randint(1, 3)))
        case "octet":
            return str(rng.randrange(rng.choice((10, 256, 256, 256))))
        case "hex4" | "hex16" | "hex40":
            return generate_string("0123456789abcdef", int(slot[3:]))
        case "BASE32":
            return generate_string(string.ascii_uppercase + "234567", 16)
        case "base62":
            return generate_string(
                string.ascii_letters + string.digits, rng.randint(16, 48)
            )
    return rng.choice(SLOT_VALUES[slot])
