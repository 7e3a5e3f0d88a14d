"""Fill-in-the-middle (FIM) examples: move a text's middle span to the end so a left-to-right model learns to infill.

Based on Bavarian et al., "Efficient Training of Language Models to Fill in the Middle" (2022). Texts are split at unit
boundaries. A learned index maps each unit's ordinal to its character offset, using about one byte per boundary.
"""

from collections.abc import Iterator
from itertools import permutations, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from productlake.llm.arrays import get_bytes_and_offsets
from productlake.llm.expressions import text_or_empty
from productlake.llm.rank_index import RankIndex

CHUNK_BYTES = 2**16
RANDOM_HASH_DIGITS = 8
PART_ORDER_BY_FORMAT = {
    "psm": ("prefix", "suffix", "middle"),
    "spm": ("suffix", "prefix", "middle"),
}


def _is_letter(codes: np.ndarray) -> np.ndarray:
    return (codes | 0x20) - np.uint8(ord("a")) < 26


# Each rule tests whether a character starts a unit, given the preceding byte and the character's first byte.
UNIT_BOUNDARY_RULES = {
    "word": lambda prev_codes, codes: ~(_is_letter(prev_codes) & _is_letter(codes)),
    "line": lambda prev_codes, codes: prev_codes == ord("\n"),
    "character": lambda prev_codes, codes: np.ones(len(codes), bool),
}


class Sentinels(NamedTuple):
    """The sentinel tokens that precede the prefix, suffix and middle."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def check(self) -> None:
        """Reject sentinels that can overlap, because adjacent text could then complete a spurious sentinel."""
        is_nested = any(inner in outer for inner, outer in permutations(self, 2))
        has_partial_overlap = any(
            left.endswith(right[:n])
            for left, right in product(self, self)
            for n in range(1, len(right))
        )
        if is_nested or has_partial_overlap:
            raise ValueError(f"The sentinels {tuple(self)} can overlap.")


def fill_in_middle(
    docs: DataFrame,
    seed: int = 0,
    percent: int = 90,
    spm_percent: int = 50,
    unit: str = "word",
    sentinels: Sentinels = Sentinels(),
) -> DataFrame:
    """Map each (doc_id, text) row to (doc_id, units, form, prefix_chars, middle_chars, output), without a shuffle.

    Two split points are sampled from a text's unit boundaries, including both ends. A ``word`` unit is a run of ASCII
    letters or any other single character. ``percent`` of the texts are transformed: ``spm_percent`` of those as suffix,
    prefix, middle (form ``spm``), the others as prefix, suffix, middle (``psm``). The rest stay ``plain``, with null
    lengths, as do empty texts and texts that contain a sentinel. ``restore_original_text`` reverses the transformation.

    Sampling is derived from the SHA-256 of ``<seed>:<doc_id>``, so it is deterministic across reruns and duplicate rows;
    change the seed for each epoch. Null ids and null texts are treated as empty strings. Equal split points give an
    empty middle. Texts are indexed in chunks, so they can be of any length.
    """
    sentinels.check()
    digest = F.sha2(
        F.concat_ws("", F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256
    )
    hashed_docs = docs.select(
        "doc_id", text_or_empty("text").alias("text"), digest.alias("digest")
    )
    first_rand, second_rand, fim_rand, spm_rand = (
        F.conv(
            F.substring("digest", 1 + n * RANDOM_HASH_DIGITS, RANDOM_HASH_DIGITS),
            16,
            10,
        ).cast("long")
        for n in range(4)
    )
    text = F.col("text")
    start = F.col("cuts.start")
    stop = F.col("cuts.stop")
    is_ineligible = (text == "") | F.greatest(
        *(text.contains(token) for token in sentinels)
    )
    form = F.when(is_ineligible | (fim_rand % 100 >= percent), "plain").when(
        spm_rand % 100 < spm_percent, "spm"
    )
    split_docs = hashed_docs.withColumns(
        {
            "form": form.otherwise("psm"),
            "cuts": _cuts(unit, text, first_rand, second_rand),
        }
    )
    parts = dict(
        prefix=F.left(text, start),
        middle=F.substr(text, start + 1, stop - start),
        suffix=F.substr(text, stop + 1),
    )
    tagged_parts = {
        name: F.concat(F.lit(token), parts[name])
        for name, token in sentinels._asdict().items()
    }
    outputs = [
        F.when(F.col("form") == name, F.concat(*map(tagged_parts.get, order)))
        for name, order in PART_ORDER_BY_FORMAT.items()
    ]
    return split_docs.select(
        "doc_id",
        "cuts.units",
        "form",
        F.when(F.col("form") != "plain", start).alias("prefix_chars"),
        F.when(F.col("form") != "plain", stop - start).alias("middle_chars"),
        F.coalesce(*outputs, text).alias("output"),
    )


def restore_original_text(
    output: Column, form: Column, sentinels: Sentinels = Sentinels()
) -> Column:
    """Reconstruct the original text from the ``output`` and ``form`` produced by ``fill_in_middle``."""

    def reassemble(order: tuple[str, ...]) -> Column:
        tokens = [getattr(sentinels, name) for name in order]
        tails = [F.substring_index(output, token, -1) for token in tokens]
        leading_parts = [
            F.substring_index(tail, token, 1) for tail, token in zip(tails, tokens[1:])
        ]
        parts = dict(zip(order, [*leading_parts, tails[-1]]))
        return F.concat(parts["prefix"], parts["middle"], parts["suffix"])

    return F.coalesce(
        *(
            F.when(form == name, reassemble(order))
            for name, order in PART_ORDER_BY_FORMAT.items()
        ),
        output,
    )


def _cuts(unit: str, text: Column, first_rand: Column, second_rand: Column) -> Column:
    """Return a struct of the text's unit count and the start and stop character offsets of its middle span."""
    if unit not in UNIT_BOUNDARY_RULES:
        raise ValueError(f"The unit must be one of {', '.join(UNIT_BOUNDARY_RULES)}.")

    def find_split_points(
        texts: pa.Array, first: pa.Array, second: pa.Array
    ) -> pa.Array:
        index = RankIndex(_iter_unit_boundaries(texts, unit))
        char_offsets = np.append(
            0, np.cumsum(pc.utf8_length(texts).to_numpy(), dtype=np.int64)
        )
        unit_offsets = index.rank(char_offsets)
        unit_counts = np.diff(unit_offsets)
        split_indices = np.sort(
            [
                first.to_numpy() % (unit_counts + 1),
                second.to_numpy() % (unit_counts + 1),
            ],
            axis=0,
        )
        start, stop = (
            index.select(unit_offsets[:-1] + split_indices) - char_offsets[:-1]
        )
        return pa.StructArray.from_arrays(
            [unit_counts, start, stop], ["units", "start", "stop"]
        )

    return F.arrow_udf(find_split_points, "units long, start long, stop long")(
        text, first_rand, second_rand
    )


def _iter_unit_boundaries(texts: pa.Array, unit: str) -> Iterator[np.ndarray]:
    """Yield, in chunks, the code point offset of each unit in the concatenated texts, followed by the end offset."""
    data, byte_offsets = get_bytes_and_offsets(texts)
    char_offset = 0
    for start in range(0, len(data), CHUNK_BYTES):
        codes = data[start : start + CHUNK_BYTES]
        is_boundary = UNIT_BOUNDARY_RULES[unit](
            np.append(data[start - 1], codes[:-1]), codes
        )
        is_boundary[
            byte_offsets[
                slice(*np.searchsorted(byte_offsets, [start, start + len(codes)]))
            ]
            - start
        ] = True
        is_boundary = is_boundary[codes & 0xC0 != 0x80]
        yield char_offset + np.flatnonzero(is_boundary)
        char_offset += len(is_boundary)
    yield np.array([char_offset])
