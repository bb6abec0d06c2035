"""Industry codes: five characters that encode a path through a three-level hierarchy.

The first character is the root, the second a division within it and the other three the
activity. ``X`` stands for unknown. Codes are strings to preserve leading zeros.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Number of code characters at each level of the hierarchy.
LEVEL_WIDTHS = {1: 1, 2: 1, 3: 3}
LEVELS = tuple(LEVEL_WIDTHS)
CODE_LENGTH = sum(LEVEL_WIDTHS.values())
PLACEHOLDER = "X"


def repair(code: Column) -> Column:
    """Left-pad four-character codes to restore a leading zero stripped by a spreadsheet."""
    return F.when(
        F.length(code) == CODE_LENGTH - 1, F.concat(F.lit("0"), code)
    ).otherwise(code)


def repair_digits(code: Column) -> Column:
    """Like ``repair``, but only for codes that consist of ASCII digits."""
    return F.when(code.rlike(r"\A[0-9]+\z"), repair(code)).otherwise(code)


def root(code: Column) -> Column:
    """Return the top-level class."""
    return F.substring(code, 1, LEVEL_WIDTHS[1])


def has_known_top_level(code: Column) -> Column:
    """Check whether the top-level class is known, as required to train a hierarchical model."""
    return root(code).between("0", "9")


def verdict(code: Column) -> Column:
    """Classify a repaired code as ``missing``, ``placeholder``, ``usable`` or ``invalid``."""
    return (
        F.when(code.isNull(), "missing")
        .when(code.startswith(PLACEHOLDER), "placeholder")
        .when(has_known_top_level(code), "usable")
        .otherwise("invalid")
    )


def parent_prefix_length(level: int) -> int:
    """Return the length of the code prefix covered by the levels above ``level``."""
    return sum(width for depth, width in LEVEL_WIDTHS.items() if depth < level)


def node(code: Column, level: int) -> Column:
    """Return the prefix that selects the model at ``level``; it is empty at the root."""
    return F.substring(code, 1, parent_prefix_length(level))


def segment(code: Column, level: int) -> Column:
    """Return the code segment for ``level``, which may be partial or empty for short codes."""
    return F.substring(code, parent_prefix_length(level) + 1, LEVEL_WIDTHS[level])


def target(code: Column, level: int) -> Column:
    """Return the training label for ``level``: its segment, or the full suffix at the last level."""
    if level == LEVELS[-1]:
        return F.substr(code, F.lit(parent_prefix_length(level) + 1))
    return segment(code, level)


def common_prefix_length(left: Column, right: Column) -> Column:
    """Return the length of the longest common prefix of two codes."""
    prefix_lengths = F.sequence(F.lit(0), F.least(F.length(left), F.length(right)))
    return F.array_max(
        F.filter(prefix_lengths, lambda n: F.left(left, n) == F.left(right, n))
    )
