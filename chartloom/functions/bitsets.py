"""Exact distinct counts of ids using 64-bit bitmaps.

Group by `id_block` and aggregate `bit_or(id_bit)`, so that each row represents up to 64 consecutive ids. Merge
bitmaps with `bit_or` and count them with `bit_count`. Person ids are dense, so common concepts shuffle up to
64 times fewer rows, while rare concepts need no extra rows.
"""


def id_block(column: str) -> str:
    """Return the index of the 64-id block that contains the id."""
    return f"shiftright({column}, 6)"


def id_bit(column: str) -> str:
    """Return the bitmask for the id within its block."""
    return f"shiftleft(1L, int({column} & 63))"
