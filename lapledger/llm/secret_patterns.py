"""Regex rules for high-confidence secrets and candidate spans. Offsets are measured in code points."""

import re

from lapledger.llm.char_cnn import Example

# Maps each kind to (pattern, minimum secret length). The pattern's last group captures the secret.
RULES = {
    "assign": (
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            re.A | re.I,
        ),
        6,
    ),
    "access": (re.compile(r"(AKIA[A-Z0-9]+)"), 20),
    "hex": (re.compile(r"([0-9a-f]{24,})"), 24),
}

# Text that does not match this pattern cannot contain a rule match or a candidate.
PREFILTER_PATTERN = r"[0-9:=]|[A-Za-z+/_.-][A-Z]|[a-f]{24}"

_ASSIGNED_VALUE = re.compile(
    r"""[:=] *["']?([^\x00-\x20"',:;=@&\x7f-\U0010ffff]{6,})"""
)
# Only match from the start of a run, to avoid quadratic backtracking on long sequences of dots.
_LONG_TOKEN = re.compile(
    r"(?<![A-Za-z0-9+/_.-])[A-Za-z0-9+/_.-]{11,}[A-Za-z0-9+/_-]={0,2}"
)
_DIGIT_OR_INNER_CAPITAL = re.compile(r"[0-9]|.[A-Z]")
_BEFORE, _AFTER = 24, 12


def rule_matches(text: str) -> list[tuple[int, int, str, int]]:
    """Return (start, end, kind, match_start) for each secret matched by the regex rules, in rule order."""
    return [
        (*match.span(pattern.groups), kind, match.start())
        for kind, (pattern, min_length) in RULES.items()
        for match in pattern.finditer(text)
        if len(match[pattern.groups]) >= min_length
    ]


def find_candidate_spans(text: str) -> list[tuple[int, int]]:
    """Return spans of assigned values and of long tokens with a digit or non-initial capital, outermost first."""
    spans = {match.span(1) for match in _ASSIGNED_VALUE.finditer(text)}
    spans.update(
        match.span()
        for match in _LONG_TOKEN.finditer(text)
        if _DIGIT_OR_INNER_CAPITAL.search(match[0])
    )
    return sorted(spans, key=lambda span: (span[0], -span[1]))


def extract_with_context(text: str, start: int, end: int) -> Example:
    return (
        text[max(start - _BEFORE, 0) : start],
        text[start:end],
        text[end : end + _AFTER],
    )
