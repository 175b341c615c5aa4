"""Brute-force reference implementations of text matching and CSV parsing (standard library)."""

import csv
from collections import defaultdict
from collections.abc import Callable, Iterable
from difflib import SequenceMatcher
from functools import cache
from itertools import groupby

from tests.support.tables import read_rows


@cache
def score(first: str, second: str) -> float:
    first, second = (text.lower().strip() for text in (first, second))
    return SequenceMatcher(a=first, b=second, autojunk=False).ratio()


def label(header: str | None) -> str | None:
    if header is None:
        return None
    valid_chars = (
        c for c in header.lower().strip() if c.isalnum() or c == "_" or c.isspace()
    )
    return "".join(
        " " if is_space else "".join(run)
        for is_space, run in groupby(valid_chars, str.isspace)
    )


@cache
def nearest(text: str, vocabulary: tuple) -> tuple[str | None, float]:
    exact_matches = [name for name, _ in vocabulary if name.lower() == text]
    candidates = [
        (None, 0.0),
        *((name, score(text, alias)) for name, alias in vocabulary),
    ]
    return (
        (exact_matches[0], 1.0)
        if exact_matches
        else max(candidates, key=lambda match: match[1])
    )


def match_header(
    header: str | None, vocabulary: tuple, threshold: float = 0.7
) -> tuple:
    name, best_score = (
        (None, 0.0) if header is None else nearest(label(header), vocabulary)
    )
    return (name, best_score) if name and best_score >= threshold else (None, None)


def select_best_headers(headers: list[str | None], vocabulary: tuple) -> dict[str, int]:
    """Return the index of the best-matching header for each canonical name."""
    matches = [match_header(header, vocabulary) for header in headers]
    candidates = sorted(
        (best_score, -index, name)
        for index, (name, best_score) in enumerate(matches)
        if name
    )
    return {name: -neg_index for _, neg_index, name in candidates}


def load_site_vocabulary(data_dir: str) -> tuple:
    rows = sorted(
        read_rows(data_dir, "header_aliases"), key=lambda row: row["alias_no"]
    )
    return tuple((row["canonical_name"], row["candidate"]) for row in rows)


def group_by(rows: Iterable, key: Callable) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def find_connected_components(edges: Iterable[tuple]) -> dict:
    """Map each node in the edge list to the set of nodes in its connected component."""
    components: dict = {}
    for a, b in edges:
        merged = components.get(a, frozenset([a])) | components.get(b, frozenset([b]))
        components.update(dict.fromkeys(merged, merged))
    return components


def is_blank(text: str | None) -> bool:
    return not (text or "").strip(" ")


def parse_csv_extracts(data_dir: str) -> dict[int, tuple[list, dict[int, list]]]:
    """Return each extract's header fields and its data rows keyed by line number."""
    extracts = {}
    all_lines = read_rows(data_dir, "csv_lines")
    for extract_id, rows in group_by(all_lines, lambda row: row["extract_id"]).items():
        lines = sorted(
            (r["line_no"], r["line_text"]) for r in rows if r["line_text"].strip(" \t")
        )
        fields = {
            line_no: [
                field or None for field in next(csv.reader([text], escapechar="\\"))
            ]
            for line_no, text in lines
        }
        header = fields.pop(lines[0][0]) if lines else []
        padding = [None] * len(header)
        extracts[extract_id] = header, {
            n: (f + padding)[: len(header)] for n, f in fields.items()
        }
    return extracts
