"""Replace spans of text. All offsets are code point positions in the original text."""

from typing import NamedTuple


class Edit(NamedTuple):
    start: int
    end: int
    replacement: str


def normalize_edits(edits: list[dict | None], text_length: int) -> list[Edit]:
    """Convert a row's raw edits to sorted, non-overlapping, in-bounds edits with defaults filled."""
    valid_edits = [edit for edit in edits if edit and edit["start"] is not None]
    valid_edits.sort(
        key=lambda edit: (edit["start"], max(edit["start"], edit["end"] or 0))
    )
    normalized, last_end = [], 0
    for edit in valid_edits:
        start = min(max(edit["start"], last_end), text_length)
        last_end = min(max(edit["end"] or 0, start), text_length)
        normalized.append(Edit(start, last_end, edit["replacement"] or ""))
    return normalized


def splice(text: str, edits: list[Edit], start: int = 0, end: int | None = None) -> str:
    """Return ``text[start:end]`` with the edits applied. They must be sorted and within that span."""
    parts = []
    for edit in edits:
        parts += text[start : edit.start], edit.replacement
        start = edit.end
    return "".join([*parts, text[start:end]])
