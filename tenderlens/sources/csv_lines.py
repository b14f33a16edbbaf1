"""Vectorized detection of CSV record boundaries when quoted fields span multiple lines.

A quote opens a quoted field only at the start of the field. Anywhere else in an unquoted field,
as in ``Monitor 24"``, it is a literal character.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_QUOTED_TEXT = r'(?:[^"]|"")*'
_PLAIN_TEXT = r'(?:[^,"][^,]*)?'
_UNCLOSED_RECORD_PATTERN = rf'(?:(?:"{_QUOTED_TEXT}")?{_PLAIN_TEXT},)*"{_QUOTED_TEXT}'

# Match a line that ends inside quotes, given that it starts outside or inside them, respectively.
_ENDS_IN_QUOTES_PATTERNS = (
    rf"\A{_UNCLOSED_RECORD_PATTERN}\z",
    rf'\A{_QUOTED_TEXT}(?:"{_PLAIN_TEXT},{_UNCLOSED_RECORD_PATTERN})?\z',
)


def find_record_ends(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the 1-based line numbers that end records, starting outside and inside quotes.

    Each line resets the quote state to a fixed value, preserves it or toggles it. The state after
    a line is therefore the state at the last reset, inverted once for each toggle since.
    """
    has_quote = pc.match_substring_regex(lines, '"').to_numpy(zero_copy_only=False)
    lines_with_quotes = lines.filter(has_quote)
    from_outside = np.zeros(len(lines), bool)
    from_inside = np.ones(len(lines), bool)
    for ends_in_quotes, pattern in zip(
        (from_outside, from_inside), _ENDS_IN_QUOTES_PATTERNS
    ):
        ends_in_quotes[has_quote] = pc.match_substring_regex(lines_with_quotes, pattern)

    line_numbers = np.arange(1, len(lines) + 1)
    last_reset = np.maximum.accumulate(
        np.where(from_outside == from_inside, line_numbers, 0)
    )
    toggle_counts = np.cumsum(np.append(0, from_outside & ~from_inside))
    is_toggled = (toggle_counts[1:] - toggle_counts[last_reset]) % 2 == 1
    state_if_outside = np.append(False, from_outside)[last_reset]
    state_if_inside = np.append(True, from_outside)[last_reset]
    return (
        line_numbers[state_if_outside == is_toggled],
        line_numbers[state_if_inside == is_toggled],
    )


def join_lines(lines: pa.Array, record_ends: np.ndarray) -> pa.Array:
    """Join lines with newlines into one value per record, split at ``record_ends``."""
    if len(record_ends) == len(lines):
        return lines
    groups = pa.ListArray.from_arrays(np.append(0, record_ends).astype(np.int32), lines)
    return pc.binary_join(groups, pa.scalar(b"\n", lines.type))
