"""Secret detection: regex rules match known patterns, and automata inferred from those matches detect the rest."""

import math
import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfatlas.llm.automata import ALPHABET, Automaton
from shelfatlas.llm.batches import map_values, encode_utf8
from shelfatlas.llm.sampling import sample_per_label
from shelfatlas.storage.scratch import store

# Maps each kind to a regex that captures the secret and the secret's minimum length in characters.
RULES = {
    "assign": (
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}

# Minimum candidate length. Shorter strings carry too little evidence of their format.
_MIN_CANDIDATE_CHARS = 20

_MATCHES_SCHEMA = (
    "array<struct<kind: string, start: bigint, end: bigint, value: string>>"
)
_SPANS_SCHEMA = "array<struct<kind: string, start: bigint, end: bigint, secret_start: bigint, score: double>>"


@dataclass(frozen=True)
class SecretFormats:
    """One automaton per credential kind, plus a background model of long non-secret strings."""

    kinds: Mapping[str, Automaton]
    ordinary: Automaton

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        n_samples: int = 1000,
        max_chars: int = 256,
        max_kinds: int = 100,
    ) -> "SecretFormats":
        """Infer the automata from rows of ``kind`` and ``value``, where a null kind marks a negative example.

        Each kind is fitted on up to ``n_samples`` distinct values, sampled by hash. Values that are null, longer than
        ``max_chars`` or outside the credential alphabet are ignored. Exceeding ``max_kinds`` kinds is an error.
        """
        is_valid = F.col("value").rlike(
            rf"\A[{re.escape(ALPHABET)}]{{1,{max_chars}}}\z"
        )
        samples = sample_per_label(
            examples.selectExpr("kind AS label", "value").filter(is_valid),
            n_samples,
            max_kinds + 1,
        )
        negative_samples = samples.pop(None, [])
        return cls(
            {kind: Automaton.infer(samples[kind]) for kind in sorted(samples)},
            Automaton.infer(negative_samples),
        )

    def best_format(self, value: str) -> tuple[float | None, str | None]:
        """Return ``(score, kind)`` for the most likely kind.

        The score is the log-likelihood ratio, in bits, against the better of the background and uniform models.
        """
        if not self.kinds:
            return None, None
        log_likelihood, kind = max(
            (automaton.log_likelihood(value), kind)
            for kind, automaton in self.kinds.items()
        )
        uniform_log_likelihood = -len(value) * math.log2(
            10 if value.isdigit() else len(ALPHABET)
        )
        return (
            log_likelihood
            - max(uniform_log_likelihood, self.ordinary.log_likelihood(value)),
            kind,
        )


def scan_secrets(
    docs: DataFrame,
    credentials: DataFrame | None = None,
    min_score: float = 12.0,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id`` and secret ``spans``: ``kind``, ``start``, exclusive ``end`` and ``score``.

    Each rule in ``RULES`` yields its leftmost non-overlapping matches. Formats are inferred from these matches and
    the caller's ``credentials`` (``kind``, ``value``), using long strings without digits as negative examples.
    Every long string not covered by a rule is then scored, and reported with kind ``like_<kind>`` if it reaches
    ``min_score`` bits. Rule matches are reported regardless of score.

    Offsets are in code points. An assignment's span includes its key name; the secret itself begins at
    ``secret_start``. Spans are sorted by start, then by rule order, with learned formats last.

    Texts are never truncated, and null text is treated as empty. Duplicate rows and rows with a null id are each
    scanned. Other columns are ignored, and empty input returns an empty result.
    """
    matches = map_values(
        encode_utf8(text), lambda: _find_matches_and_candidates, _MATCHES_SCHEMA
    )
    matches = store(docs.select(F.col(doc_id).alias("doc_id"), matches.alias("found")))
    examples = matches.select(F.inline("found")).filter(
        "kind IS NOT NULL OR value NOT RLIKE '[0-9]'"
    )
    examples = examples.select("kind", "value")
    if credentials is not None:
        examples = examples.union(
            credentials.filter("kind IS NOT NULL").select("kind", "value")
        )
    formats = SecretFormats.fit(examples)

    def classify_candidates(candidates: list[dict]) -> list[tuple]:
        spans = []
        for kind, start, end, value in map(dict.values, candidates):
            score, best_kind = formats.best_format(value)
            if kind or (score is not None and score >= min_score):
                spans.append(
                    (kind or f"like_{best_kind}", start, end, end - len(value), score)
                )
        return spans

    return matches.select(
        "doc_id",
        map_values(F.col("found"), lambda: classify_candidates, _SPANS_SCHEMA).alias(
            "spans"
        ),
    )


def _find_matches_and_candidates(data: bytes) -> list[tuple[str | None, int, int, str]]:
    """Return rule matches and any candidates they do not fully cover (kind ``None``), sorted by start offset."""
    text = data.decode(errors="replace")
    matches = [
        (kind, *match.span(), match[1])
        for kind, (pattern, min_chars) in RULES.items()
        for match in re.finditer(pattern, text)
        if len(match[1]) >= min_chars
    ]
    covered = bytearray(len(text))
    for _, start, end, _ in matches:
        covered[start:end] = b"\1" * (end - start)
    for match in re.finditer(
        rf"[A-Za-z0-9+/_.-]{{{_MIN_CANDIDATE_CHARS},}}(?:==?(?![A-Za-z0-9]))?", text
    ):
        value, start = match[0].rstrip("."), match.start()
        if (
            len(value) >= _MIN_CANDIDATE_CHARS
            and 0 in covered[start : start + len(value)]
        ):
            matches.append((None, start, start + len(value), value))
    return sorted(matches, key=lambda candidate: candidate[1])
