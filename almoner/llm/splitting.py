"""Split texts into the words that byte-pair encoding works on, where tiktoken would split them.

Which characters are letters and digits depends on the edition of Unicode, and the ``regex``
package may know a later one than tiktoken. Characters added since then count as neither.
"""

import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken

# A code point that no edition of Unicode will ever assign.
_NONCHARACTER = "\uffff"
_LETTER_OR_DIGIT = r"[\p{L}\p{N}]"

# Filled on first use. A function under ``functools.cache`` could not travel with a task.
_UNASSIGNED_CHARS_CACHE: list[str] = []


@dataclass(frozen=True)
class PreTokenizer:
    """Finds the matches of a pattern, with the characters of the class ``unassigned`` masked."""

    pattern: str
    unassigned: str

    def split(self, texts: pa.BinaryArray) -> pa.ListArray:
        """The words of each text, both in UTF-8."""
        pattern = regex.compile(self.pattern)

        def words(encoded: bytes, needs_mask: bool) -> list[str]:
            text = encoded.decode(errors="replace")
            if not needs_mask:
                return pattern.findall(text, concurrent=False)
            masked = regex.sub(self.unassigned, _NONCHARACTER, text)
            return [
                text[match.start() : match.end()] for match in pattern.finditer(masked)
            ]

        has_unassigned = pc.match_substring_regex(
            texts.view(pa.string()), self.unassigned
        )
        split = list(map(words, texts.to_pylist(), has_unassigned.to_pylist()))
        return pa.array(split, pa.list_(pa.binary()))


def build_pre_tokenizer(pattern: str) -> PreTokenizer:
    """A splitter that reads the pattern with the Unicode tables of the installed tiktoken."""
    if not _UNASSIGNED_CHARS_CACHE:
        _UNASSIGNED_CHARS_CACHE.append(_get_unassigned_char_class())
    return PreTokenizer(pattern, _UNASSIGNED_CHARS_CACHE[0])


def _get_unassigned_char_class() -> str:
    """A character class of the letters and digits that tiktoken does not know as such."""
    everything = "".join(map(chr, range(sys.maxunicode + 1)))
    letters = "".join(regex.findall(_LETTER_OR_DIGIT, everything))
    # Without merges, an encoding only lets through the bytes of what its pattern matches.
    single_bytes = {bytes([byte]): byte for byte in range(256)}
    sieve = tiktoken.Encoding(
        "sieve",
        pat_str=_LETTER_OR_DIGIT,
        mergeable_ranks=single_bytes,
        special_tokens={},
    )
    newer = {*letters, _NONCHARACTER} - set(
        sieve.decode(sieve.encode_ordinary(letters))
    )
    codes = np.array(sorted(map(ord, newer)))
    runs = np.split(codes, np.flatnonzero(np.diff(codes) > 1) + 1)
    return "[" + "".join(f"{chr(run[0])}-{chr(run[-1])}" for run in runs) + "]"
