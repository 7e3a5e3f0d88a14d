"""Identity terms, and counterfactual sentences generated by swapping them."""

import re
import zlib
from collections.abc import Iterator, Sequence

# Neutral English identity terms. Terms in the same tuple are interchangeable in a sentence.
IDENTITY_TERMS = (
    (
        "asexual",
        "bisexual",
        "gay",
        "heterosexual",
        "homosexual",
        "lesbian",
        "queer",
        "straight",
    ),
    ("cisgender", "female", "male", "nonbinary", "trans", "transgender"),
    ("boy", "girl", "man", "woman"),
    ("boys", "girls", "men", "women"),
    (
        "atheist",
        "buddhist",
        "catholic",
        "christian",
        "hindu",
        "jewish",
        "muslim",
        "protestant",
        "sikh",
    ),
    (
        "atheists",
        "buddhists",
        "catholics",
        "christians",
        "hindus",
        "jews",
        "muslims",
        "protestants",
        "sikhs",
    ),
    (
        "african",
        "american",
        "arab",
        "asian",
        "black",
        "chinese",
        "european",
        "indian",
        "latino",
        "mexican",
        "white",
    ),
    (
        "africans",
        "americans",
        "arabs",
        "asians",
        "europeans",
        "immigrants",
        "indians",
        "latinos",
        "mexicans",
    ),
    ("autistic", "blind", "deaf", "disabled", "elderly", "young"),
)

SENTENCE_PATTERN = re.compile(r"[^.!?\n]+")
WORD_PATTERN = re.compile(r"[^\W_]+")


def generate_counterfactuals(
    text: str, term_groups: Sequence[Sequence[str]], swaps: int
) -> Iterator[tuple[str, str]]:
    """Yield ``swaps`` lowercased (original, counterfactual) pairs for each sentence containing an identity term.

    Replacement terms are selected using a checksum of the sentence, so the output is deterministic.
    """
    alternatives = {
        term: [other for other in group if other != term]
        for group in term_groups
        if len(group) > 1
        for term in group
    }
    for sentence in SENTENCE_PATTERN.findall(text.lower()):
        words = WORD_PATTERN.findall(sentence)
        if not alternatives.keys().isdisjoint(words):
            checksum = zlib.crc32(sentence.encode())
            for index in range(checksum, checksum + swaps):
                swapped = (
                    (
                        alternatives[word][index % len(alternatives[word])]
                        if word in alternatives
                        else word
                    )
                    for word in words
                )
                yield " ".join(words), " ".join(swapped)
