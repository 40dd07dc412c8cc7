"""Synthetic training examples for the PII model, for corpora without annotated spans.

Random values of each PII kind are generated in common formats and inserted into corpus text,
along with hard negatives that resemble PII. No value comes from a real person.
"""

import random
import re
import string
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from wardstar.llm.identifier_patterns import PREFILTER_PATTERN, Span
from wardstar.llm.tasks import select_id_and_text

N_EXAMPLES = 4000
CONTEXT_DOCUMENTS = 1000

_CONTEXT_CHARACTERS = 300

# Placeholders: # is a digit, N a number up to 255, W a word, C a capitalized word, H a hexadecimal
# group and K a long key. Braces enclose the PII span, and | separates templates.
_TEMPLATES = {
    "email": "{W@W.W}|{W.W@W.W}|{W.##@W#.W.W}|{W##@W.W.W}|{W_W@W-W.W}|{C.C@W.W}|{W at W dot W}"
    "|{W.W at W dot W}|{W dot W at W dot W}|{W [at] W [dot] W}|{W.W [at] W [dot] W}"
    "|{W (at) W (dot) W}|{W[at]W[dot]W}|{W @ W.W}",
    "ip": "{N.N.N.N}|{N.N.N.N}:####|{N.N.N.N}/##|{H:H:H:H:H:H:H:H}",
    "card": "{################}|{#### #### #### ####}|{####-####-####-####}|{####.####.####.####}"
    "|{#### ###### #####}|card {###############}|visa: {################}",
    "phone": "{+# (###) ###-####}|{+## ## #### ####}|{+## ### #######}|{+###########}"
    "|{(###) ###-####}|{###-###-####}|{###.###.####}|{## ## ## ## ##}|tel: {#### #######}"
    "|call {###-####}|phone {### ### ####}",
    "national_id": "{###-##-####}|ssn {###-##-####}|ssn: {### ## ####}|ssn {#########}",
    "secret": 'token = "{K}"|password: {K}|api_key={K}|"secret": "{K}"|bearer {K}',
    "person": "{Mr. C}|{Mrs. C C}|{Dr. C C}|{Ms C}|{Prof. C}|{Mme C C}|{Sra. C C}|{Frau C}",
    "harmless": "####-##-##|##/##/####|##.##.####|##:##|##:##:##|####-####|#|##|###|####|#####"
    "|#.#|##.##|#,###,###|# ### ###|$##.##|##%|###-###|#.#.#|version #.#.#.#|version #.#|C #.#"
    "|version #|page ##|order ##########|invoice ####-######|isbn ###-#-###-#####-#|##########"
    "|#############|commit K|sha K|W##|@W|## ms|the dot|at ##|dr W|## ### # ##|N N N N N N"
    "|(####)|#.## #.## #.##|N, N, N|##-##",
}
_COMMON_WORDS = "the of and to in is that for with was".split()
_LEFT_DELIMITERS = " ", " ", " ", " ", "\n", ": ", " (", ' "'
_RIGHT_DELIMITERS = " ", " ", " ", " ", "\n", ". ", ".\n", ", ", ") ", '" ', "!! ", "; "


class Example(NamedTuple):
    """A text annotated with all of its PII spans."""

    text: str
    spans: list[Span]


def _fill_template(template: str, words: list[str], rng: random.Random) -> str:
    generators = {
        "#": lambda: rng.choice(string.digits),
        "N": lambda: str(rng.randrange(rng.choice([10, 100, 256, 256]))),
        "W": lambda: rng.choice(words),
        "C": lambda: rng.choice(words).title(),
        "H": lambda: f"{rng.getrandbits(16):04x}",
        "K": lambda: f"{rng.getrandbits(rng.randrange(80, 256)):x}",
    }
    return "".join(
        generators[symbol]() if symbol in generators else symbol for symbol in template
    )


def _generate_example(context: list[str], rng: random.Random) -> Example:
    words = [
        word for word in context if re.fullmatch("[a-z]{4,}", word)
    ] or _COMMON_WORDS

    def sample_context() -> str:
        start = rng.randrange(len(context))
        return " ".join(context[start : start + rng.choice([0, 2, 3, 4, 5, 6])])

    text, spans = sample_context(), []
    for _ in range(rng.choice([1, 1, 2])):
        kind = "harmless" if rng.random() < 0.3 else rng.choice(list(_TEMPLATES))
        parts = re.split(
            "[{}]", _fill_template(rng.choice(_TEMPLATES[kind].split("|")), words, rng)
        )
        text = text.rstrip(" ") + rng.choice(_LEFT_DELIMITERS) + parts[0]
        if len(parts) > 1:
            spans.append(Span(kind, len(text), len(text) + len(parts[1])))
        text += "".join(parts[1:]) + rng.choice(_RIGHT_DELIMITERS) + sample_context()
    return Example(text, spans)


def generate_synthetic_examples(
    passages: list[str], n_examples: int = N_EXAMPLES
) -> list[Example]:
    """Generate examples using `passages` as context, excluding any words that might be PII."""
    contexts = [
        [word for word in passage.split() if not re.search(PREFILTER_PATTERN, word)]
        for passage in passages
    ]
    contexts = [context for context in contexts if context] or [_COMMON_WORDS]
    rng = random.Random(0)
    return [_generate_example(rng.choice(contexts), rng) for _ in range(n_examples)]


def sample_passages(docs: DataFrame, n_documents: int = CONTEXT_DOCUMENTS) -> list[str]:
    """Sample up to `n_documents` documents and a short passage from each, both by `doc_id` hash."""
    start_expr = (
        f"int(pmod(draw, greatest(length(text) - {_CONTEXT_CHARACTERS}, 1))) + 1"
    )
    passages = (
        select_id_and_text(docs)
        .withColumn("draw", xxhash64("doc_id"))
        .selectExpr(
            "draw", f"substring(text, {start_expr}, {_CONTEXT_CHARACTERS}) AS passage"
        )
    )
    return [
        row.passage for row in passages.orderBy("draw", "passage").take(n_documents)
    ]
