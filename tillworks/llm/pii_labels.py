"""Generate weakly labelled training passages for the PII tagger from an unannotated corpus.

Corpus passages are labelled by the rules. To cover what the rules miss, passages are augmented
with synthetic PII in other formats and with hard negatives that only resemble PII.
"""

import re
from collections.abc import Iterator
from random import Random
from string import ascii_letters, digits, punctuation

from tillworks.llm.pii_rules import Span, match_rules

PASSAGE_CHARS = 80

# Format templates for each PII kind. N is a digit, H a hex digit, B a number up to 255, W a word
# from the passage, T a top-level domain, A a letter or digit, and P a punctuation mark.
PII_TEMPLATES = {
    "email": [
        "W@W.T",
        "W.W@W.T",
        "W.NN@WN.W.T",
        "W_WN@W-W.T",
        "W+W@W.W.T",
        "W(at)W.T",
        "W.W[at]W[dot]T",
        "W [at] W [dot] T",
        "W (at) W (dot) T",
    ],
    "ip": [
        "B.B.B.B",
        "B.B.B.B",
        "B[.]B[.]B[.]B",
        "HHHH:HHHH:HHH:HHHH:HHHH:HH:HHHH:HHHH",
    ],
    "card": [
        "NNNNNNNNNNNNNNNN",
        "NNNNNNNNNNNNNNN",
        "NNNN NNNN NNNN NNNN",
        "NNNN-NNNN-NNNN-NNNN",
        "NNNN.NNNN.NNNN.NNNN",
        "NNNN NNNNNN NNNNN",
    ],
    "phone": [
        "+N (NNN) NNN-NNNN",
        "+NN NN NNNNNNN",
        "+NN N NN NN NN NN",
        "+NNNNNNNNNNN",
        "(NNN) NNN-NNNN",
        "NNN-NNN-NNNN",
        "NNN.NNN.NNNN",
    ],
}
HARD_NEGATIVE_TEMPLATES = [
    "N",
    "NNN",
    "NNNNN",
    "NNNNNNNN",
    "N.N.",
    "N.NN.N",
    "N,NNN,NNN.NN",
    "$NN.NN",
    "+NN%",
    "19NN-20NN",
    "20NN-0N-1N",
    "1N.0N.20NN",
    "0N/1N/20NN",
    "1N:NN:NN",
    "@W",
    "W.T",
    "www.W.T/W",
    "https://W.W.T/W/NNNN",
    "W.W",
    "[W]",
    "(W)",
    "WPPP",
    "WP WP",
    "P",
    'W = "HHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHH"',
    "HHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHH",
    "HHHHHHHH-HHHH-HHHH-HHHH-HHHHHHHHHHHH",
    "AAAAAAAAAAAAAAAAAAAAAAAA",
]
DOMAIN_SUFFIXES = ["com", "org", "net", "edu", "io", "de", "fr", "es", "co.uk"]


def label_passages(
    text: str, n_passages: int, rng: Random
) -> Iterator[tuple[str, list[Span]]]:
    """Yield passages with their PII spans, sampled around rule matches or at random offsets.

    The model cannot learn a checksum, so numbers are labelled as cards by length alone.
    """
    matches = match_rules(text, checksums=False)
    for _ in range(n_passages):
        use_match = bool(matches) and rng.random() < 0.5
        anchor = rng.choice(matches).start if use_match else rng.randint(0, len(text))
        start = max(0, anchor - rng.randrange(PASSAGE_CHARS // 2))
        end = start + PASSAGE_CHARS
        spans = [span for span in matches if span.start < end and span.end > start]
        start = min([start, *[span.start for span in spans]])
        passage = text[start : max([end, *[span.end for span in spans]])]
        if spans:
            yield passage, [
                Span(span.kind, span.start - start, span.end - start) for span in spans
            ]
        else:
            yield _inject_synthetic_values(passage, rng)


def _inject_synthetic_values(passage: str, rng: Random) -> tuple[str, list[Span]]:
    """Insert synthetic PII and hard negatives between the words of a passage."""
    vocabulary = re.findall(r"[^\W\d_]{2,12}", passage) or ["mail"]
    words, text, spans = passage.split(" "), "", []
    while words and len(text) < PASSAGE_CHARS - 20:
        if rng.random() < 0.7:
            text += words.pop(0) + " "
            continue
        kind = rng.choice([*PII_TEMPLATES, None, None, None])
        value = _render_template(
            rng.choice(PII_TEMPLATES.get(kind, HARD_NEGATIVE_TEMPLATES)),
            vocabulary,
            rng,
        )
        text += rng.choice(["", "", "", "", "", "(", "<", '"', "\n"])
        if kind:
            spans.append(Span(kind, len(text), len(text) + len(value)))
        suffix = rng.choice(punctuation) * rng.randint(1, 3)
        text += value + rng.choice(
            [" ", " ", " ", ", ", ". ", "\n", ".\n", f"{suffix} "]
        )
    return text + " ".join(words)[: max(0, PASSAGE_CHARS - len(text))], spans


def _render_template(template: str, vocabulary: list[str], rng: Random) -> str:
    choices = {
        "N": digits,
        "H": digits + "abcdef",
        "B": range(256),
        "W": vocabulary,
        "T": DOMAIN_SUFFIXES,
        "A": ascii_letters + digits,
        "P": rng.choice(punctuation),
    }
    value = "".join(str(rng.choice(choices.get(char, char))) for char in template)
    return value.upper() if rng.random() < 0.15 else value
