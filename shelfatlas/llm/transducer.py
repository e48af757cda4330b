"""A finite-state transducer for BPE merges, and an incremental UTF-8 decoder for its tokens."""

from collections.abc import Mapping

# A candidate tokenization of the bytes read so far: the ids of the tokens not yet emitted, followed by the
# byte prefix of the next token.
_Tokenization = tuple[*tuple[int, ...], bytes]


class MergeTransducer:
    """Tokenizes bytes in a single pass, with the same output as rank-ordered BPE merging.

    A token sequence is valid BPE output if and only if every adjacent pair, re-encoded in isolation, yields the
    same pair. This defines a nondeterministic finite automaton over token boundaries. It is determinized by subset
    construction with delayed output: a state is the set of remaining candidate tokenizations, and a token is emitted
    once all candidates agree on it. The vocabulary bounds the required lookahead (Berglund and van der Merwe,
    2023). The full transducer is far too large, so transitions are built lazily and cached, and the cache is
    cleared when it reaches ``max_transitions``.
    """

    def __init__(self, ranks: Mapping[bytes, int], max_transitions: int = 400_000):
        self._ranks = ranks
        self._tokens = {rank: token for token, rank in ranks.items()}
        self._prefixes = {
            token[:end] for token in ranks for end in range(1, len(token))
        }
        self._max_transitions = max_transitions
        self._forget()

    def encode(self, piece: bytes) -> list[int]:
        if len(self._transitions) >= self._max_transitions:
            self._forget()
        state = 0
        ids = []
        get_transition = self._transitions.get
        for byte in piece:
            state, emitted_ids = get_transition(state << 8 | byte) or self._build(
                state, byte
            )
            ids += emitted_ids
        ids += self._readings[state][-1][:-1]
        return ids

    def lookahead(self) -> int:
        """Return the maximum number of bytes buffered by any state built so far."""
        return max(
            sum(len(self._tokens[rank]) for rank in tokenizations[-1][:-1])
            for tokenizations in self._readings
        )

    def _forget(self) -> None:
        """Clear the caches, keeping only start state 0. Every state's last tokenization ends on a token boundary."""
        self._readings: list[tuple[_Tokenization, ...]] = [((b"",),)]
        self._states = {self._readings[0]: 0}
        self._transitions: dict[int, tuple[int, tuple[int, ...]]] = {}
        self._stable: dict[tuple[int, ...], bool] = {}

    def _build(self, state: int, byte: int) -> tuple[int, tuple[int, ...]]:
        extended = [
            (tokenization[:-1], tokenization[-1] + bytes((byte,)))
            for tokenization in self._readings[state]
        ]
        completions = (
            (*ids, self._ranks[token])
            for ids, token in extended
            if token in self._ranks
        )
        completed_ids = next(ids for ids in completions if self._is_stable(ids[-2:]))
        candidates = [
            (ids, prefix) for ids, prefix in extended if prefix in self._prefixes
        ] + [(completed_ids, b"")]
        common_ids = completed_ids
        for ids, _ in candidates:
            while ids[: len(common_ids)] != common_ids:
                common_ids = common_ids[:-1]
        tokenizations = tuple(
            [(*ids[len(common_ids) :], prefix) for ids, prefix in candidates]
        )
        next_state = self._states.setdefault(tokenizations, len(self._readings))
        if next_state == len(self._readings):
            self._readings.append(tokenizations)
        return self._transitions.setdefault(state << 8 | byte, (next_state, common_ids))

    def _is_stable(self, ids: tuple[int, ...]) -> bool:
        """Return whether re-encoding the bytes of these one or two tokens yields the same tokens."""
        if ids not in self._stable:
            tokens = [self._tokens[rank] for rank in ids]
            parts = [bytes((byte,)) for byte in b"".join(tokens)]
            while merges := [
                (self._ranks[left + right], idx)
                for idx, (left, right) in enumerate(zip(parts, parts[1:]))
                if left + right in self._ranks
            ]:
                idx = min(merges)[1]
                parts[idx : idx + 2] = [parts[idx] + parts[idx + 1]]
            self._stable[ids] = parts == tokens
        return self._stable[ids]


# Valid continuation byte ranges for each lead byte of a multi-byte UTF-8 character.
_CONTINUATION_BYTES = range(0x80, 0xC0)
_CONTINUATIONS_BY_LEAD_BYTE = {
    **dict.fromkeys(range(0xC2, 0xE0), (_CONTINUATION_BYTES,)),
    **dict.fromkeys(range(0xE1, 0xF0), (_CONTINUATION_BYTES, _CONTINUATION_BYTES)),
    **dict.fromkeys(
        range(0xF1, 0xF4),
        (_CONTINUATION_BYTES, _CONTINUATION_BYTES, _CONTINUATION_BYTES),
    ),
    0xE0: (range(0xA0, 0xC0), _CONTINUATION_BYTES),
    0xED: (range(0x80, 0xA0), _CONTINUATION_BYTES),
    0xF0: (range(0x90, 0xC0), _CONTINUATION_BYTES, _CONTINUATION_BYTES),
    0xF4: (range(0x80, 0x90), _CONTINUATION_BYTES, _CONTINUATION_BYTES),
}


class Utf8StreamDecoder:
    """Decodes UTF-8 incrementally, buffering any character that is split across a token boundary.

    Invalid bytes become U+FFFD, exactly as if the stream had been decoded in one call.
    """

    def __init__(self):
        self._held = b""

    def feed(self, chunk: bytes) -> str:
        """Consume a chunk and return the characters it completes."""
        data = self._held + chunk
        expected, char_start = (), 0
        # Every lead byte resets the state machine, so its final state depends only on the last three bytes.
        for position in range(max(0, len(data) - 3), len(data)):
            if expected and data[position] in expected[0]:
                expected = expected[1:]
            else:
                expected = _CONTINUATIONS_BY_LEAD_BYTE.get(data[position], ())
                char_start = position
        decode_end = char_start if expected else len(data)
        self._held = data[decode_end:]
        return data[:decode_end].decode(errors="replace")

    def finish(self) -> str:
        """Flush any buffered bytes and reset the decoder for a new stream."""
        pending, self._held = self._held, b""
        return pending.decode(errors="replace")
