"""Allow or block URLs using glob rules, matching all rules in a single pass over each URL.

The globs are compiled into the bit vectors of one multiword Shift-And automaton (Baeza-Yates and Gonnet,
"A New Approach to Text Searching", 1992). Each URL byte advances every glob with one shift and two masks.
"""

from __future__ import annotations

import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgemart.llm import ragged
from lodgemart.llm.tasks import Columns, text_or_empty, with_computed_columns

ALLOW, BLOCK = "allow", "block"
# The automaton uses 68 bytes per state, so this caps the broadcast size at about 70 MB.
MAX_STATES = 2**20
# URLs are matched in batches whose state vectors fit in this many 64-bit words.
STATE_WORDS = 2**18

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_GLOB_PART = re.compile(r"\*\*|\[!?[^\]]+\]|\\.|.", re.DOTALL)
_BYTES = np.arange(256)
_IS_UTF8_CONTINUATION = _BYTES & 0xC0 == 0x80
_IS_NOT_SLASH = _BYTES != ord("/")
_EMPTY_BYTE_MASK = np.zeros(256, bool)


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for URLs whose canonical form (host + path) fully matches one of `globs`.

    In a glob, `*` matches any sequence without a slash, `**` any sequence, `?` one non-slash character, and
    `[a-z]` or `[!a-z]` one character in or outside an ASCII character class. A backslash escapes the next character.
    """

    name: str
    verdict: str
    globs: tuple[str, ...]

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"rule {self.name} must {ALLOW} or {BLOCK}, not {self.verdict}"
            )

    @classmethod
    def glob(cls, verdict: str, pattern: str) -> Rule:
        """Create a rule from a single glob, such as `*casino*/**`."""
        return cls(pattern, verdict, (pattern,))

    @classmethod
    def site(cls, verdict: str, host: str, path: str = "") -> Rule:
        """Create a rule for a host and its subdomains, optionally restricted to the prefix `path`."""
        escaped = re.sub(r"[*?\[\\]", r"\\\g<0>", host + path)
        suffixes = ["**"] if path else ["", "/**"]
        return cls(
            host + path,
            verdict,
            tuple(
                prefix + escaped + suffix
                for prefix in ("", "*.")
                for suffix in suffixes
            ),
        )


def _compile_glob(glob: str) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Compile a glob into per-state byte masks for transitions from the previous state and for self-loops."""
    enter_masks = [_EMPTY_BYTE_MASK]
    loop_masks = [_EMPTY_BYTE_MASK]
    for token in _GLOB_PART.findall(glob):
        if token in ("*", "**"):
            loop_masks[-1] = loop_masks[-1] | _IS_NOT_SLASH | (token == "**")
        elif token == "?" or (token[0] == "[" and len(token) > 1):
            enter_masks.append(
                _parse_character_class(token) & _IS_NOT_SLASH & ~_IS_UTF8_CONTINUATION
            )
            loop_masks.append(_IS_UTF8_CONTINUATION)
        else:
            enter_masks += [_BYTES == byte for byte in token[-1].encode()]
            loop_masks += [_EMPTY_BYTE_MASK] * (len(enter_masks) - len(loop_masks))
    return enter_masks, loop_masks


def _parse_character_class(token: str) -> np.ndarray:
    if token == "?":
        return ~_EMPTY_BYTE_MASK
    if not token.isascii():
        raise ValueError(f"the set {token} may list only ASCII characters")
    mask = _EMPTY_BYTE_MASK
    for low, high in re.findall(
        r"(.)(?:-(.))?", token[1:-1].removeprefix("!"), re.DOTALL
    ):
        mask = mask | ((_BYTES >= ord(low)) & (_BYTES <= ord(high or low)))
    return ~mask if token[1] == "!" else mask


def _pack_states(states: np.ndarray) -> np.ndarray:
    """Pack the flags along the last axis into 64-bit words, with the first state in the least significant bit."""
    padding = [(0, 0)] * (states.ndim - 1) + [(0, 64 - states.shape[-1] % 64)]
    return np.ascontiguousarray(
        np.packbits(np.pad(states, padding), axis=-1, bitorder="little")
    ).view("<u8")


class ShiftAndAutomaton:
    """Bit-parallel multi-pattern matcher that finds the first glob matching a text."""

    def __init__(self, globs: Sequence[str]) -> None:
        compiled = [_compile_glob(glob) for glob in globs]
        state_counts = np.array([len(enter_masks) for enter_masks, _ in compiled], int)
        if state_counts.sum() > MAX_STATES:
            raise ValueError(
                f"the rules need more than {MAX_STATES} states; apply them as several lists"
            )
        enter_masks, loop_masks = (
            np.array([mask for glob in compiled for mask in glob[i]], bool)
            for i in (0, 1)
        )
        state_ids = np.arange(state_counts.sum())
        glob_offsets = ragged.lengths_to_offsets(state_counts)
        self._enter = _pack_states(enter_masks.reshape(-1, 256).T)
        self._stay = _pack_states(loop_masks.reshape(-1, 256).T)
        self._initial = _pack_states(np.isin(state_ids, glob_offsets[:-1]))
        self._accepting = _pack_states(np.isin(state_ids, glob_offsets[1:] - 1))
        self._undecided = ~(self._accepting & np.bitwise_and.reduce(self._stay))
        self._glob_of_state = ragged.row_indices(state_counts).astype(np.int32)

    def first_matches(self, texts: pa.Array) -> np.ndarray:
        """Return the index of the first matching glob for each text, or -1 if none matches."""
        batch_size = max(1, STATE_WORDS // len(self._initial))
        glob_indices = np.full(len(texts), -1)
        for start in range(0, len(texts), batch_size):
            accepted = (
                self._final_states(texts[start : start + batch_size]) & self._accepting
            )
            matched = np.flatnonzero(accepted.any(axis=1))
            word_indices = (accepted[matched] != 0).argmax(axis=1)
            bits = accepted[matched, word_indices]
            glob_indices[start + matched] = self._glob_of_state[
                64 * word_indices + np.bitwise_count(~bits & (bits - 1))
            ]
        return glob_indices

    def _final_states(self, texts: pa.Array) -> np.ndarray:
        """Run all texts through the automaton byte by byte, stopping each early once its state can no longer change."""
        data, offsets = ragged.from_strings(texts)
        symbols = np.frombuffer(data, np.uint8)
        states = np.tile(self._initial, (len(texts), 1))
        active = np.flatnonzero(np.diff(offsets))
        position = 0
        while len(active):
            state = states[active]
            symbol = symbols[offsets[active] + position]
            shifted = state << 1
            shifted[:, 1:] |= state[:, :-1] >> 63
            states[active] = state = (shifted & self._enter[symbol]) | (
                state & self._stay[symbol]
            )
            position += 1
            active = active[
                (offsets[active] + position < offsets[active + 1])
                & (state & self._undecided).any(axis=1)
            ]
        return states


def judge_urls(
    pages: DataFrame, rules: Sequence[Rule], url: str = "url", default: str = ALLOW
) -> DataFrame:
    """Add each URL's `host`, `path`, matching `rule` name and `verdict`, without a shuffle.

    The host runs from the first `://` to the next `/`, `?` or `#`, with ASCII letters lowercased. The path runs from
    there to `?` or `#`. Both are empty if the URL is null or has no `://`. If several rules match, precedence goes
    to the longest name, then to block rules, then to the first name in sort order. If none matches, `rule` is null
    and the verdict is `default`.
    """
    ranked_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    )
    rule_by_glob = [rule for rule in ranked_rules for _ in rule.globs]
    broadcast_rules = pages.sparkSession.sparkContext.broadcast(
        (
            ShiftAndAutomaton([glob for rule in ranked_rules for glob in rule.globs]),
            pa.array([None, *(rule.name for rule in rule_by_glob)], pa.string()),
            pa.array([default, *(rule.verdict for rule in rule_by_glob)]),
        )
    )

    def match_rules(canonical_urls: pa.Array) -> Columns:
        automaton, names, verdicts = broadcast_rules.value
        match_indices = automaton.first_matches(canonical_urls) + 1
        return names.take(match_indices), verdicts.take(match_indices)

    host, path = (
        F.regexp_extract(text_or_empty(url), _HOST_AND_PATH, group) for group in (1, 2)
    )
    lower_host = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    parsed = pages.withColumns({"host": lower_host, "path": path})
    return with_computed_columns(
        parsed, F.concat("host", "path"), match_rules, "rule string, verdict string"
    )
